"""Default risk analysis by applicant attribute. Applicants without a known outcome are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, log, shiftright, when

from loanprism.functions.measures import sum_columns
from loanprism.functions.ratios import decile, divergence, percent, smoothed_share
from loanprism.operators.decoding import recode_target
from loanprism.operators.ordering import BLOCK_COL, with_running_totals
from loanprism.schemas import CODED_FIELDS

DECILE_FIELDS = ("age", "credit_amount", "duration_months")


def filter_known_outcomes(applicants: DataFrame) -> DataFrame:
    return recode_target(applicants.filter(col("default_label").isin(1, 2)))


def _outcome_counts() -> list[Column]:
    return [
        F.count("*").alias("total_applicants"),
        F.sum("is_default").alias("total_defaults"),
    ]


def _with_default_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "default_rate_pct", percent("total_defaults", "total_applicants")
    )


def default_rate_by_label(applicants: DataFrame, code_book: DataFrame) -> DataFrame:
    """Compute the default rate and exposure per label of each coded attribute. Unknown codes get a null label.

    Applicants are pre-aggregated by raw code, so only the aggregated rows need decoding.
    """
    return _with_default_rate(
        filter_known_outcomes(applicants)
        .unpivot(
            ["is_default", "credit_amount"],
            list(CODED_FIELDS),
            "attribute_name",
            "code",
        )
        .groupBy("attribute_name", "code")
        .agg(*_outcome_counts(), F.sum("credit_amount").alias("total_exposure"))
        .join(code_book, ["attribute_name", "code"], "left")
        .groupBy("attribute_name", "label")
        .agg(*sum_columns("total_applicants", "total_defaults", "total_exposure"))
    )


def weight_of_evidence(applicants: DataFrame, code_book: DataFrame) -> DataFrame:
    """Compute each label's weight of evidence (WoE): ln(share of defaults / share of non-defaults).

    A positive WoE indicates higher risk. Window partition size is bounded by the size of the code book.
    """
    attribute_window = Window.partitionBy("attribute_name")

    def compute_share(count: Column) -> Column:
        return smoothed_share(
            count,
            F.sum(count).over(attribute_window),
            F.count("*").over(attribute_window),
        )

    default_share = compute_share(col("total_defaults"))
    non_default_share = compute_share(col("total_applicants") - col("total_defaults"))
    return default_rate_by_label(applicants, code_book).select(
        "attribute_name",
        "label",
        "total_applicants",
        log(default_share / non_default_share).alias("weight_of_evidence"),
        divergence(default_share, non_default_share).alias("information_value"),
    )


def information_value(applicants: DataFrame, code_book: DataFrame) -> DataFrame:
    """Compute the information value (IV) of each coded attribute; 0 means no predictive power."""
    woe_by_label = weight_of_evidence(applicants, code_book)
    return woe_by_label.groupBy("attribute_name").agg(
        F.count("*").cast("int").alias("label_count"), *sum_columns("information_value")
    )


def default_rate_by_decile(
    applicants: DataFrame, fields: Sequence[str] = DECILE_FIELDS
) -> DataFrame:
    """Compute the default rate per exact decile of each integer field. Ties share a decile; nulls go in decile 0."""
    has_value = isnotnull("value")
    value_counts = (
        filter_known_outcomes(applicants)
        .unpivot("is_default", list(fields), "attribute_name", "value")
        .groupBy("attribute_name", "value")
        .agg(*_outcome_counts())
        .withColumn("ranked", when(has_value, col("total_applicants")).otherwise(0))
        # The upper 16 bits of a 32-bit integer give at most 65,536 blocks of at most 65,536 distinct values.
        .withColumn(BLOCK_COL, coalesce(shiftright("value", 16), lit(0)))
    )
    decile_col = when(
        has_value, decile("ranked_so_far - ranked", "ranked_overall")
    ).otherwise(0)
    return _with_default_rate(
        with_running_totals(value_counts, ["ranked"], ["attribute_name"], "value")
        .groupBy("attribute_name", decile_col.alias("decile"))
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *sum_columns("total_applicants", "total_defaults"),
        )
    )
