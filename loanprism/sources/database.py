"""JDBC access to the relational database that exposes the loan book to reporting tools."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from loanprism import scratch
from loanprism.sources.literals import literal_table

BATCH_SIZE = 200
URL_CONFIG_KEY = "spark.loanprism.jdbc.url"

# Key ranges with too many rows for one connection are repeatedly split into this many subranges.
_RANGE_CUTS = 8


def _find_catalog_entry(
    connection: JavaObject, name: str
) -> tuple[str | None, str | None, str]:
    """Return the catalog, schema and name that identify a table or view in the database metadata."""
    stored_name = (
        name.upper() if connection.getMetaData().storesUpperCaseIdentifiers() else name
    )
    return connection.getCatalog(), connection.getSchema(), stored_name


@dataclass(frozen=True)
class Database:
    """A JDBC client. ``options`` are Spark JDBC options, such as ``user``; ``connections`` caps parallel I/O."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database in the scratch folder, for experiments in local mode."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"other processes cannot reach an embedded database; put a JDBC URL in {URL_CONFIG_KEY}"
            )
        folder = urlsplit(scratch.create_folder(spark, "database")).path
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{folder}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{folder}/data;create=true", connections=4)

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by the session's ``URL_CONFIG_KEY``, or an embedded one if it is unset."""
        url = spark.conf.get(URL_CONFIG_KEY, None)
        return cls(spark, url) if url else cls.embedded(spark)

    def create_table(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self._write(literal_table(self.spark, [], schema), name, "ignore")

    def create_index(self, table: str, key: str) -> None:
        """Create an index on ``key`` unless it is already a leading index column. Duplicates and nulls are allowed."""
        with self._transaction() as connection:
            indexes = connection.getMetaData().getIndexInfo(
                *_find_catalog_entry(connection, table), False, True
            )
            while indexes.next():
                if (
                    indexes.getInt("ORDINAL_POSITION") == 1
                    and (indexes.getString("COLUMN_NAME") or "").lower() == key
                ):
                    return
        self.execute(
            f"CREATE INDEX {table}_by_{key} ON {table} ({self.columns(table)[key]})"
        )

    def append(self, name: str, df: DataFrame, batch_size: int = BATCH_SIZE) -> None:
        """Insert rows by column name. Each task sends batches of ``batch_size`` rows in a single transaction."""
        self._write(
            df, name, "append", batchsize=batch_size, numPartitions=self.connections
        )

    def execute(self, *statements: str) -> None:
        """Execute statements in order in a single transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def empty(self, table: str) -> None:
        """Truncate a table, falling back to DELETE if that fails, e.g. due to a foreign key or missing privilege."""
        try:
            self.execute(f"TRUNCATE TABLE {table}")
        except Py4JJavaError:
            self.execute(f"DELETE FROM {table}")

    def replace_view(self, name: str, query: str) -> None:
        """Create a view, dropping any existing view of that name in the same transaction."""
        with self._transaction() as connection:
            exists = (
                connection.getMetaData()
                .getTables(*_find_catalog_entry(connection, name), None)
                .next()
            )
        self.execute(*[f"DROP VIEW {name}"] * exists, f"CREATE VIEW {name} AS {query}")

    def columns(self, table: str) -> dict[str, str]:
        """Map a table's lowercase column names to quoted SQL identifiers that preserve the database's casing."""
        names = self._reader(dbtable=table).load().columns
        return {name.lower(): self._dialect().quoteIdentifier(name) for name in names}

    def read_query(self, query: str) -> DataFrame:
        """Push a query down to the database and return its result with lowercase column names."""
        df = self._reader(query=query).load()
        return df.toDF(*[column.lower() for column in df.columns])

    def read_table(self, name: str, key: str = "loan_id") -> DataFrame:
        """Read a full table in parallel, range-partitioned on the integer column ``key`` into roughly equal sizes."""
        column = self.columns(name)[key]
        bounds = self._key_quantiles(name, column) or [0]
        predicates = [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]
        properties = {"fetchsize": "10000", **self.options}
        df = self.spark.read.jdbc(
            self.url, name, predicates=predicates, properties=properties
        )
        return df.toDF(*[column.lower() for column in df.columns]).coalesce(
            self.connections
        )

    def _key_quantiles(self, table: str, column: str) -> list[int]:
        """Return boundaries for roughly equal partitions, even with skewed keys. Rows sharing a key stay together.

        There is no portable SQL quantile function, so this counts rows in progressively smaller ranges, narrowing
        each to its minimum and maximum key.
        """
        ranges = self._count_ranges(table, column)
        total_rows = sum(count for *_, count in ranges)
        max_rows = total_rows / (4 * self.connections)
        while oversized := [
            (low, high)
            for low, high, count in ranges
            if low < high and count > max_rows
        ]:
            splits = {
                high - (high - low) * i // _RANGE_CUTS
                for low, high in oversized
                for i in range(_RANGE_CUTS)
            }
            subranges = self._count_ranges(
                table, column, sorted(splits | {low for low, _ in oversized}), oversized
            )
            ranges = sorted(
                [
                    *(
                        key_range
                        for key_range in ranges
                        if key_range[:2] not in oversized
                    ),
                    *subranges,
                ]
            )
        lower_bounds, cumulative_rows = {}, 0
        for low, _, count in ranges:
            lower_bounds.setdefault(
                cumulative_rows * self.connections // total_rows, low
            )
            cumulative_rows += count
        return list(lower_bounds.values())[1:]

    def _count_ranges(
        self,
        table: str,
        column: str,
        splits: Sequence[int] = (),
        key_ranges: Sequence[tuple[int, int]] = (),
    ) -> list[tuple[int, int, int]]:
        """Return (min key, max key, row count) per range defined by ``splits``, filtered to ``key_ranges`` if given."""

        def build_range_index_sql(first: int, last: int) -> str:
            if first == last:
                return str(first)
            middle = (first + last) // 2
            lower = build_range_index_sql(first, middle)
            upper = build_range_index_sql(middle + 1, last)
            return (
                f"CASE WHEN {column} < {splits[middle]} THEN {lower} ELSE {upper} END"
            )

        conditions = [f"{column} BETWEEN {low} AND {high}" for low, high in key_ranges]
        where = " OR ".join(conditions) or f"{column} IS NOT NULL"
        keys_sql = f"SELECT {column} AS id, {build_range_index_sql(0, len(splits))} AS part FROM {table} WHERE {where}"
        counts_sql = f"SELECT MIN(id) AS low, MAX(id) AS high, COUNT(*) AS n FROM ({keys_sql}) t GROUP BY part"
        return [
            (int(low), int(high), count)
            for low, high, count in self.read_query(counts_sql).collect()
        ]

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "unused"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        connection = self._dialect().createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _reader(self, **options: str | int) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, **{**options, **self.options}
        )

    def _write(self, df: DataFrame, name: str, mode: str, **options: int) -> None:
        df.write.format("jdbc").options(
            url=self.url, dbtable=name, **{**options, **self.options}
        ).save(mode=mode)
