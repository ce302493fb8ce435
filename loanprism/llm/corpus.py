"""Column expressions and deduplication helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    regexp_extract_all,
    size,
    struct,
    transform,
)

# Matches the same words as ``bytes.split()`` on UTF-8 text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(column: str) -> Column:
    return coalesce(col(column), lit(""))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark may otherwise inline a named column into an array function's lambda and re-evaluate it for every element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` elements. The result is empty if the array is shorter."""

    def map_windows(array: Column) -> Column:
        heads = F.slice(array, 1, greatest(size(array) - (width - 1), lit(0)))
        return transform(
            heads,
            lambda head, i: combine(
                head, *[array[i + offset] for offset in range(1, width)]
            ),
        )

    return let(items, map_windows)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", prefer: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop rows with a null ``key`` and deduplicate the rest, keeping the row whose ``prefer`` columns sort last.

    Only the key column is read and shuffled, unless duplicates are found.
    """
    keyed_df = df.filter(col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return keyed_df
    return (
        keyed_df.groupBy(key)
        .agg(max_by(struct("*"), struct(*prefer)).alias("row"))
        .select("row.*")
    )
