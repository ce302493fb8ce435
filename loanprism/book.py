"""The loan book: the loan and risk score tables shared by all jobs, and the views over them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from loanprism.operators.kpis import VIEWS
from loanprism.schemas import LOANS, TABLES
from loanprism.sources.buckets import BucketSpec, quote_identifier
from loanprism.sources.store import Change, Table, TableStore

log = logging.getLogger(__name__)

_NAMESPACE_MARKER = "view_namespace"


class LoanBook(TableStore):
    """A table store that gives readers a consistent snapshot of ``loans`` and ``risk_scores``.

    ``holdout_predictions`` stores the candidate models' predictions from every training run, and ``saved_model``
    stores the approved scorecard, if any.
    """

    def __init__(self, spark: SparkSession, root: str):
        table_names = ("loans", "risk_scores", "holdout_predictions", "saved_model")
        super().__init__(spark, root, {name: TABLES[name] for name in table_names})

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "LoanBook":
        """Open an existing book. Raise if there is none, so a mistyped path is not treated as an empty book."""
        book = cls(spark, root)
        if book.version == 0:
            raise FileNotFoundError(f"there is no loan book in {book.root}")
        return book

    @property
    def loans(self) -> DataFrame:
        return self.read("loans")

    @property
    def risk_scores(self) -> DataFrame:
        return self.read("risk_scores")

    @property
    def holdout_predictions(self) -> DataFrame:
        return self.read("holdout_predictions")

    def bucket_loans(self, num_buckets: int, namespace: str) -> None:
        """Bucket existing and future loans by id, so that views and merges shuffle only the other side of the join.

        Scores are not bucketed: their rows are narrow, and a single loan may have too many for one bucket.
        """
        with self.change() as change:
            change.tables["loans"] = Table(
                LOANS, buckets=BucketSpec("loan_id", num_buckets, namespace)
            )
            change.append("loans", self.loans)

    def publish_views(self, namespace: str) -> None:
        """Create or replace the KPI views in a catalog namespace. They are then refreshed on every commit."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {{at}}",
            at=f"{self.root}/_views",
        )
        with self.change() as change:
            change.marks[_NAMESPACE_MARKER] = namespace

    def view(self, name: str) -> DataFrame:
        """Read a published view through the catalog."""
        return self.spark.table(
            f"{quote_identifier(self.marks[_NAMESPACE_MARKER])}.{name}"
        )

    def _publish(self, change: Change) -> None:
        """Commit the change and refresh the views. Each view pins both tables' paths, so it reads one snapshot."""
        super()._publish(change)
        namespace = self.marks.get(_NAMESPACE_MARKER)
        if namespace is None:
            return
        if not self.spark.catalog.databaseExists(namespace):
            log.warning(
                "this catalog lacks %s, so its views still show the old book; publish them again",
                namespace,
            )
            return
        loans_sql, scores_sql = (
            f"({self.tables[name].query(self.spark)})"
            for name in ("loans", "risk_scores")
        )
        for name, query in VIEWS.items():
            definition = query.format(loans=loans_sql, scores=scores_sql)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quote_identifier(namespace)}.{name} AS {definition}"
            )
