"""Near-duplicate document detection using MinHash LSH, with a star graph of candidate edges per bucket.

1. Documents with identical shingle sets are collapsed into one node.
2. Each bucket links its most central member to the others (the spokes), so a bucket of n yields n - 1 candidate
   pairs. Each pair is verified on the full shingle sets, and the verified edges are merged into groups.
3. A star graph has no edges between spokes, which matters only if the spokes end up in different groups. For those
   documents alone, an exact overlap bound finds every pair that could still merge two groups.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    max_by,
    row_number,
    struct,
)

from loanprism import scratch
from loanprism.llm.arrays import iter_utf8_texts
from loanprism.llm.components import connected_components
from loanprism.llm.corpus import deduplicate_by_id
from loanprism.llm.joins import Lookup, filter_by_doc_ids
from loanprism.llm.minhash import Banding, shingle_hashes, shingles, sketch


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate matching.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``
    percent. The default banding misses about one in eight million pairs at exactly 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    banding: Banding = Banding(bands=40, rows=5)

    def reached(
        self, overlap: Column | int, size: Column | int, other_size: Column | int
    ) -> Column | bool:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept``.

    Texts are compared without truncation, lowercasing ASCII only. A text shorter than the shingle width is a single
    shingle; a null or blank text has no shingles and matches nothing. Rows with a null id are dropped, and the rest
    are deduplicated by id. Other columns are ignored. Empty input returns an empty result.
    """
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    sketches = scratch.stage(
        sketch(texts, similarity.shingle_words, similarity.banding)
    )
    identical_sets = Lookup.of(_find_identical_sets(sketches))
    edges = scratch.stage(
        _star_edges(identical_sets.join(sketches, "doc_id", "left_anti"))
    )

    sizes = col("n_shingles"), col("other_shingles")
    candidates = (
        edges.filter(similarity.reached(least(*sizes), *sizes))
        .select("doc_id", "other_id")
        .distinct()
    )
    node_ids = edges.select(explode(array("doc_id", "other_id")).alias("doc_id"))
    text_lookup = Lookup.of(filter_by_doc_ids(texts, node_ids))
    groups = Lookup.of(
        connected_components(_verify_pairs(candidates, text_lookup, similarity))
    )

    cross_group_pairs = _find_cross_group_candidates(
        text_lookup.join(_find_unresolved_spokes(edges, groups), "doc_id"), similarity
    )
    merged = Lookup.of(
        connected_components(
            _verify_pairs(cross_group_pairs, text_lookup, similarity).select(
                "group", "other_group"
            )
        )
    )

    labelled = sketches.select("doc_id", "n_shingles", col("doc_id").alias("group"))
    for roots in (identical_sets, groups, merged):
        labelled = _merge_groups(labelled, roots)
    is_root = col("doc_id") == col("group")
    return labelled.select(
        "doc_id",
        "n_shingles",
        col("group").alias("component_id"),
        is_root.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as ``kept``, with all columns unchanged."""
    return filter_by_doc_ids(
        deduplicate_by_id(docs), find_near_duplicates(docs, similarity).filter("kept")
    )


def _merge_groups(df: DataFrame, roots: Lookup) -> DataFrame:
    joined = roots.join(df, "group", "left", spread_by="doc_id")
    return joined.withColumn("group", coalesce("root", "group")).drop("root")


def _find_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a smaller id, with the smallest such id as ``root``."""
    digests = sketches.filter(col("n_shingles") > 0).select("set_digest", "doc_id")
    per_digest = digests.groupBy("set_digest").agg(
        F.min("doc_id").alias("root"), count("*").alias("documents")
    )
    roots = Lookup.of(per_digest.filter(col("documents") > 1).drop("documents"))
    joined = roots.join(digests, "set_digest", spread_by="doc_id")
    return joined.filter(col("doc_id") != col("root")).select("doc_id", "root")


def _star_edges(sketches: DataFrame) -> DataFrame:
    """Pair each member of a bucket with the bucket's centre, ``other_id``.

    The centre is the member that shares the most buckets with other documents. Among edited copies this is the
    original, which meets the similarity threshold with the most members.
    """
    entries = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = Lookup.of(
        entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    doc_window = Window.partitionBy("doc_id")
    bucket_stats = count("*").over(doc_window), F.sum("count").over(doc_window)
    joined = shared_buckets.join(
        entries, "bucket", spread_by="doc_id", uses=shared_buckets.table
    )
    members = scratch.stage(
        joined.withColumn(
            "centrality", struct(*bucket_stats, -col("n_shingles"), "doc_id")
        )
    )
    centres = members.groupBy("bucket").agg(
        max_by("doc_id", "centrality").alias("other_id"),
        max_by("n_shingles", "centrality").alias("other_shingles"),
    )
    edges = Lookup.of(centres).join(
        members.select("bucket", "doc_id", "n_shingles"), "bucket", spread_by="doc_id"
    )
    return edges.filter(col("doc_id") != col("other_id"))


def _verify_pairs(
    pairs: DataFrame, texts: Lookup, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the (``doc_id``, ``other_id``) pairs whose full, unhashed shingle sets meet the similarity threshold."""
    pairs = scratch.stage(pairs)
    with_text = texts.join(pairs, "doc_id", spread_by="other_id").withColumnRenamed(
        "text", "own_text"
    )
    with_both_texts = texts.join(
        with_text,
        "other_id",
        spread_by="doc_id",
        uses=pairs.groupBy("other_id").count(),
    )
    text_pairs = with_both_texts.select(*pairs.columns, "own_text", "text")
    return text_pairs.mapInArrow(
        partial(_filter_similar_pairs, similarity), pairs.schema
    )


def _filter_similar_pairs(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Pairs with the same centre are usually adjacent, so a small cache avoids rebuilding its shingle set.
    get_shingles = lru_cache(maxsize=2)(
        partial(shingles, width=similarity.shingle_words)
    )
    for batch in batches:
        set_pairs = zip(
            map(get_shingles, iter_utf8_texts(batch["own_text"])),
            map(get_shingles, iter_utf8_texts(batch["text"])),
        )
        is_similar = [
            similarity.reached(len(left & right), len(left), len(right))
            for left, right in set_pairs
        ]
        yield batch.drop_columns(["own_text", "text"]).filter(
            pa.array(is_similar, pa.bool_())
        )


def _find_unresolved_spokes(edges: DataFrame, groups: Lookup) -> DataFrame:
    """Return the ``doc_id`` and ``group`` of spokes that share a bucket with a spoke from another group."""
    labelled = _merge_groups(
        edges.select("bucket", "doc_id", col("doc_id").alias("group")), groups
    )
    buckets = Lookup.of(_find_cross_group_keys(labelled, "bucket"))
    return (
        buckets.join(labelled, "bucket", spread_by="doc_id", uses=buckets.table)
        .select("doc_id", "group")
        .distinct()
    )


def _find_cross_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` value that occurs in more than one group, with its row ``count``."""
    key_stats = df.groupBy(key).agg(
        count("*").alias("count"), (F.min("group") != F.max("group")).alias("mixed")
    )
    return key_stats.filter("mixed").drop("mixed")


def _find_cross_group_candidates(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all cross-group pairs that pass the prefix and positional filters of Xiao et al. (2008).

    Each document's shingles are ordered by ascending frequency, excluding those found in no other group. The overlap
    of two documents is bounded by the number of shingles remaining in either (``left``), counting from their first
    shared one. Only a short prefix of rare shingles can therefore generate candidates, which excludes boilerplate
    shared by many documents.
    """
    add_hashes = partial(_with_shingle_hashes, similarity.shingle_words)
    hashed = docs.mapInArrow(add_hashes, "doc_id long, group long, set array<long>")
    entries = scratch.stage(hashed).select(
        "doc_id",
        "group",
        F.size("set").cast("long").alias("size"),
        explode("set").alias("shingle"),
    )
    shingle_counts = Lookup.of(_find_cross_group_keys(entries, "shingle"))
    shared = shingle_counts.join(
        entries, "shingle", spread_by="doc_id", uses=shingle_counts.table
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    remaining = col("left")
    size = col("size")
    other_size = col("other_size")
    ranked = shared.withColumn("left", row_number().over(frequency_window).cast("long"))
    probes = scratch.stage(
        ranked.filter(similarity.reached(remaining, size, remaining)).drop("count")
    )

    # To be the smaller side of a pair, a document must be able to meet the threshold against one of equal size.
    smaller = probes.filter(similarity.reached(remaining, size, size)).select(
        "shingle", "doc_id", "group", "size", "left"
    )
    smaller = smaller.toDF(
        "shingle", "other_id", "other_group", "other_size", "other_left"
    )
    can_match = (other_size <= size) & similarity.reached(
        least(remaining, col("other_left")), size, other_size
    )
    # Join probes to per-group bounds first to avoid generating pairs within a group.
    group_bounds = smaller.groupBy("shingle", "other_group").agg(
        F.min(other_size).alias("other_size"), F.max("other_left").alias("other_left")
    )
    candidates = probes.join(group_bounds, "shingle").filter(
        (col("group") != col("other_group")) & can_match
    )
    pairs = (
        candidates.drop("other_size", "other_left")
        .join(smaller, ["shingle", "other_group"])
        .filter(can_match)
    )
    return pairs.select("doc_id", "other_id", "group", "other_group").distinct()


def _with_shingle_hashes(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [
            shingle_hashes(text, width).view(np.int64)
            for text in iter_utf8_texts(batch["text"])
        ]
        yield batch.select(["doc_id", "group"]).append_column(
            "set", pa.array(hashes, pa.list_(pa.int64()))
        )
