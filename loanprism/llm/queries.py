"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and returns one row per document or page.

``data_dir`` contains ``documents.parquet``, ``labels.parquet`` (``doc_id`` and the 0/1 flags ``quality`` and ``toxic``)
and ``pages.parquet``. The tokenizer directory defaults to the ``TOKENIZER_DIR`` environment variable.
Texts and token ids are reported as digests so that runs are cheap to compare.

Each ``*_SQL`` constant is a DuckDB reference implementation of the query above it.
"""

import os
import zlib
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size, when

from loanprism import scratch
from loanprism.llm import (
    bpe,
    exact_dedup,
    license_scan,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    substring_dedup,
    token_store,
    warc_reader,
    warc_writer,
)
from loanprism.llm.corpus import WORD_PATTERN

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
STANDARD_MIX = mixing.MixConfig(weights=(5, 2, 1), total_share=1.5, max_repeats=2)

# Ordinal grades derived from the quality and toxic labels.
JUNK, TOXIC, CLEAN = 0, 1, 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map labels to grades: junk, high quality but toxic, or clean. The grade is null if a required label is null."""
    is_high_quality = col("quality") == 1
    toxic = col("toxic")
    grade = (
        when(~is_high_quality, JUNK)
        .when(is_high_quality & (toxic == 1), TOXIC)
        .when(is_high_quality & (toxic == 0), CLEAN)
    )
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", grade.alias("grade")
    )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return (
        f"{folder}/{name}"
        if folder
        else f"file://{Path(os.environ['TOKENIZER_DIR'], name).absolute()}"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    path = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    encoded = bpe.encode(read_documents(spark, data_dir), path).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        }
    )
    decoded = bpe.decode(encoded, path, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def rule_based_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as kept if they pass the length and repetition rules and resemble those labelled clean."""
    trusted_ids = read_ratings(spark, data_dir).filter(col("grade") == CLEAN)
    return quality_rules.score_documents(read_documents(spark, data_dir), trusted_ids)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.8 on four-word shingles, keeping the smallest id per cluster."""
    return near_dedup.find_near_duplicates(
        read_documents(spark, data_dir), near_dedup.SimilarityConfig(shingle_words=4)
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id,
               regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))])
                   AS shingle
        FROM split WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
    SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
           min(other) AS component_id, doc_id = min(other) AS kept
    FROM reached GROUP BY doc_id
"""


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write each document's token ids, terminated by id 2, to a compressed token store and read them back."""
    folder = scratch.create_folder(spark, "tokens")
    path = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    with scratch.scope():
        token_store.write_token_store(
            read_documents(spark, data_dir), folder, path, end_id=2
        )

    @arrow_udf("long")
    def crc32(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists],
            pa.int64(),
        )

    return token_store.read_token_store(spark, folder).select(
        "doc_id",
        "start",
        size("ids").cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, cycling source weights 5, 2, 1."""
    plan = mixing.plan_mix(read_documents(spark, data_dir), STANDARD_MIX)
    n_sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "copies",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, deduplicating payloads, and read the captures back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archives = warc_writer.write_archives(
        pages, scratch.create_folder(spark, "archives")
    )
    return warc_reader.page_captures(warc_reader.read_records(archives)).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words that also occur in a document with a smaller id."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        read_documents(spark, data_dir), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = f"""
    WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
    placed AS (
        SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word,
               unnest([words[i : i + 12] FOR i IN range(1, len(words) + 1)]) AS run
        FROM split),
    started AS (SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM placed),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM started)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents, and mark each document as kept if ``P(clean) >= 0.5``."""
    docs = read_documents(spark, data_dir)
    model = quality_classifier.fit_grade_model(docs, read_ratings(spark, data_dir))
    return quality_classifier.grade_documents(docs, model, min_grade=CLEAN)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, keeping the largest id per group."""
    return exact_dedup.find_exact_duplicates(
        read_documents(spark, data_dir), keep="largest"
    )


EXACT_DUPLICATE_GROUPS_SQL = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document, with match positions and similarity scores."""
    return license_scan.scan_licenses(read_documents(spark, data_dir))


QUERIES = (
    rule_based_quality,
    quality_grades,
    stated_licenses,
    exact_duplicate_groups,
    near_duplicate_groups,
    repeated_passages,
    source_mix,
    bpe_round_trip,
    token_store_round_trip,
    warc_round_trip,
)
