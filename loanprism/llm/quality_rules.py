"""Quality rules in pure Spark SQL: repetition counts and a likelihood ratio against trusted documents.

Unigrams and bigrams are hashed into buckets. Their counts in the trusted documents and in the whole corpus define two
multinomials, and a document's score is the mean log-ratio of the two over its n-grams (Xie et al., "Data
Selection for Language Models via Importance Resampling", 2023). The scoring step requires no shuffle.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from loanprism import scratch
from loanprism.llm.corpus import (
    WORD_PATTERN,
    let,
    null_to_empty,
    map_sliding_windows,
    words,
)
from loanprism.llm.joins import Lookup

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20


def score_documents(
    docs: DataFrame,
    trusted_ids: DataFrame,
    margin: float = 0.1,
    buckets: int = 1 << 16,
    prior_per_bucket: float = 4.0,
) -> DataFrame:
    """Return ``doc_id``, the counts below, ``base_failed``, ``kept`` and the ``log_ratio`` score for every row.

    ``n_words`` and ``word_chars`` count words and their code points. ``n_symbols`` counts ``SYMBOLS`` matches,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered
    by repeated 5-grams. A text fails the base rules if it has fewer than 10 words or more than 20% are repeated.
    It is kept if it passes and scores at most ``margin`` below the expected score of held-out trusted text.

    The trusted multinomial is estimated from the documents whose ``doc_id`` is in ``trusted_ids``. It is smoothed
    towards the corpus distribution with ``prior_per_bucket`` pseudocounts per bucket, capped at half the total weight.
    Without trusted documents, every score is 0.

    Null or empty text gets zero counts and a score of 0, and fails. Long text is not truncated. Duplicate rows and
    null ids are counted and preserved. Other columns are ignored, and empty input returns an empty result.
    """
    text = null_to_empty("text")
    n_words = col("n_words")
    ratios, trusted_score = _log_ratios(
        docs.select("doc_id", "text"), trusted_ids, buckets, prior_per_bucket * buckets
    )
    tokenized = docs.select(
        "doc_id", "text", words(text).alias("words"), ratios.scalar().alias("ratios")
    )
    log_ratio_sum = aggregate(
        _ngram_hashes(col("hashes")),
        lit(0.0),
        lambda acc, ngram: acc + col("ratios")[pmod(ngram, buckets)],
    )
    metrics = tokenized.withColumn("hashes", _hash_tokens(col("words"))).select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        length(array_join("words", "")).cast("long").alias("word_chars"),
        regexp_count(text, lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
        let(col("words"), partial(_repeated_words, col("hashes")))
        .cast("long")
        .alias("n_repeat_words"),
        (log_ratio_sum / greatest(2 * size("words") - 1, lit(1))).alias("log_ratio"),
    )
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    is_kept = ~base_failed & (col("log_ratio") >= trusted_score - margin)
    return metrics.select(
        *metrics.columns[:-1],
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "log_ratio"
    )


def _hash_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda word: F.hash(word))


def _ngram_hashes(hashes: Column) -> Column:
    """Return the unigram hashes followed by the bigram hashes."""
    return let(
        hashes,
        lambda unigrams: concat(unigrams, map_sliding_windows(unigrams, 2, F.hash)),
    )


def _log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, buckets: int, max_prior: float
) -> tuple[DataFrame, float]:
    """Return a single-row DataFrame with the array of per-bucket log-ratios, and the expected held-out trusted score.

    Sparse counts overfit the texts they came from, so the expected score uses leave-one-out n-gram counts.
    """
    trusted_lookup = Lookup.of(
        trusted_ids.select("doc_id").distinct().withColumn("is_trusted", lit(True))
    )
    counts = scratch.stage(
        trusted_lookup.join(docs, "doc_id", "left")
        .select(
            "is_trusted",
            explode(_ngram_hashes(_hash_tokens(words(null_to_empty("text"))))).alias(
                "ngram"
            ),
        )
        .groupBy(pmod("ngram", buckets).alias("bucket"))
        .agg(F.count("*").alias("raw"), F.count("is_trusted").alias("trusted"))
    )
    raw_total, trusted_total = (
        total or 0 for total in counts.agg(F.sum("raw"), F.sum("trusted")).first()
    )
    prior = max(min(max_prior, trusted_total), 1)

    def log_ratio(count: Column) -> Column:
        raw_frequency = col("raw") / raw_total
        return coalesce(
            log((count / raw_frequency + prior) / (trusted_total + prior)), lit(0.0)
        )

    trusted_count = col("trusted")
    # Decimal sums are order-independent, so the threshold does not depend on partitioning.
    leave_one_out_term = (
        trusted_count / trusted_total * log_ratio(trusted_count - 1)
    ).cast("decimal(24,18)")
    trusted_score = (
        counts.filter(trusted_count > 0).agg(F.sum(leave_one_out_term)).first()[0] or 0
    )
    dense_counts = (
        docs.sparkSession.range(buckets).toDF("bucket").join(counts, "bucket", "left")
    )
    ratios_by_bucket = sort_array(
        collect_list(struct("bucket", log_ratio(trusted_count).alias("ratio")))
    )
    return dense_counts.agg(ratios_by_bucket["ratio"]), float(trusted_score)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return size(
        array_remove(
            map_sliding_windows(
                sort_array(lines), 2, lambda line, next_line: line == next_line
            ),
            False,
        )
    )


def _repeated_words(hashes: Column, tokens: Column) -> Column:
    """Count the words covered by repeated windows. Only windows with matching hashes need an exact comparison."""

    def count_covered_words(window_hashes: Column) -> Column:
        # Pack the hash (high bits) and position (low bits) into a bigint, which sorts much faster than a struct.
        keys = transform(
            window_hashes,
            lambda window_hash, pos: shiftleft(window_hash.cast("long"), 32) + pos,
        )
        candidate_starts = _duplicate_positions(
            keys, lambda key: shiftright(key, 32), lambda key: key.bitwiseAND(2**32 - 1)
        )
        candidate_windows = transform(
            candidate_starts,
            lambda pos: struct(
                F.slice(tokens, pos + 1, REPEAT_WINDOW).alias("words"), pos.alias("at")
            ),
        )
        starts = _duplicate_positions(
            candidate_windows,
            lambda window: window["words"],
            lambda window: window["at"],
        )
        sorted_starts = sort_array(array_append(starts, -REPEAT_WINDOW))
        increments = map_sliding_windows(
            sorted_starts,
            2,
            lambda prev, start: least(start - prev, lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, increment: acc + increment)

    def all_distinct(window_hashes: Column) -> Column:
        return size(array_distinct(window_hashes)) == size(window_hashes)

    return let(
        map_sliding_windows(hashes, REPEAT_WINDOW, F.hash),
        lambda windows: when(all_distinct(windows), 0).otherwise(
            count_covered_words(windows)
        ),
    )


def _duplicate_positions(
    items: Column,
    get_value: Callable[[Column], Column],
    get_position: Callable[[Column], Column],
) -> Column:
    """Return the distinct positions of items whose ``get_value`` result occurs more than once."""

    def positions_if_equal(left: Column, right: Column) -> Column:
        return when(
            get_value(left) == get_value(right),
            array(get_position(left), get_position(right)).cast("array<int>"),
        )

    return array_distinct(
        flatten(
            array_compact(map_sliding_windows(sort_array(items), 2, positions_if_equal))
        )
    )
