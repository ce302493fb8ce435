"""Mix sources to target weights using systematic sampling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    floor,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from loanprism import scratch
from loanprism.llm.corpus import WORD_PATTERN, deduplicate_by_id, null_to_empty
from loanprism.llm.joins import Lookup
from loanprism.operators.ordering import with_row_number, with_preceding_sum

# Fixed-point scale for expected copy counts. Summing integers keeps the totals deterministic across runs.
_ONE_COPY = 1 << 22


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how many words to sample from each source.

    ``weights`` is either a mapping from source to weight (unlisted sources are excluded) or a sequence cycled over
    the sources in code point order, nulls last. The word budget, ``total_share`` of the corpus, is allocated by
    weight. Each source is capped at ``max_repeats`` times its own size; the excess is redistributed to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_repeats: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share) < 0 or self.max_repeats < 1:
            raise ValueError(
                "a recipe needs weights and a share that are not negative, and at least one repeat"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's ``doc_id``, ``size`` and ``copies``, with its source's ``source_size`` and ``target``.

    Within a source, documents are assigned consecutive intervals whose lengths are their expected copy counts. The
    intervals are shifted by one random offset, and a document is sampled once per integer in its interval. Documents
    are ordered by size, so a source's sampled word count differs from its target by less than its longest document,
    apart from rounding the sampling rate to a multiple of 2^-22.

    Null or empty texts have size 0, and a source with no words is not sampled. Null is treated as a regular source.
    Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored. Empty input
    returns an empty result.
    """
    deduped = deduplicate_by_id(
        docs.select("doc_id", "text", "source"), prefer=("text", "source")
    )
    size = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("long")
    doc_sizes = scratch.stage(
        deduped.select(
            "doc_id", _source_key(col("source")).alias("source"), size.alias("size")
        )
    )

    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    targets = _with_targets(_with_weights(sources, config.weights), config).withColumn(
        "expected", F.round(sampling_rate * _ONE_COPY).cast("long")
    )
    source_intervals = targets.withColumn("length", col("expected") * col("documents"))
    source_lookup = Lookup.of(
        with_preceding_sum(source_intervals, "length", "line_start", ["source"])
    )

    joined = source_lookup.join(doc_sizes, "source", spread_by="doc_id").withColumn(
        "draw", xxhash64("doc_id", lit(config.seed))
    )
    cumulative = with_preceding_sum(
        joined, "expected", "before", ["source", "size", "draw", "doc_id"]
    )
    offset = pmod(xxhash64("source", lit(config.seed)), lit(_ONE_COPY))
    remainder = (col("before") - col("line_start") + offset) % _ONE_COPY
    copies = floor((remainder + col("expected")) / _ONE_COPY)
    return cumulative.select(
        "doc_id", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each document as many times as ``plan_mix`` specifies, keeping all columns. Copies share a ``doc_id``."""
    copy_counts = Lookup.of(
        plan_mix(docs, config).filter(col("copies") > 0).select("doc_id", "copies")
    )
    rows = deduplicate_by_id(docs, prefer=("text", "source")).select(
        "doc_id", struct("*").alias("row")
    )
    return copy_counts.join(rows, "doc_id").select(
        inline(array_repeat("row", "copies"))
    )


def _source_key(source: Column) -> Column:
    """Return a non-null join key that preserves the source sort order, with nulls last."""
    return coalesce(concat(lit("="), source), lit("null"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = array([_source_key(lit(source).cast("string")) for source in weights])
        mapped_weight = try_element_at(
            map_from_arrays(keys, lit(list(map(float, weights.values())))), "source"
        )
        return scratch.stage(sources).withColumn(
            "weight", coalesce(mapped_weight, lit(0.0))
        )
    cycled_weight = lit(list(map(float, weights)))[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return (
        with_row_number(sources, "place", ["source"])
        .withColumn("weight", cycled_weight)
        .drop("place")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` word counts by water-filling: raise the words per unit weight until no new source is capped."""
    cap = (config.max_repeats * col("source_size")).cast("double")
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= scale * weight
        remaining_words = config.total_share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(cap, scale * weight)).drop(
                "weight"
            )
        scale = next_scale
