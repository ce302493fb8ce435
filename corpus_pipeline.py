"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the input columns.
See the underlying operator for how each stage handles nulls, duplicate rows and other edge cases.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from loanprism.llm import (
    bpe,
    exact_dedup,
    mixing,
    near_dedup,
    quality_classifier,
    queries,
)
from loanprism.llm.chunks import stage_and_clean_up


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out junk and toxic documents using a classifier trained on the labels in ``sf_dir``."""
    model = quality_classifier.fit_grade_model(
        docs, queries.read_ratings(spark, sf_dir)
    )
    return quality_classifier.drop_low_grades(docs, model, min_grade=queries.CLEAN)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the smallest id in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled documents keep their ids."""
    return mixing.mix_documents(docs, queries.STANDARD_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, byte-level BPE ``ids`` and the SHA-256 of the decoded text."""
    path = queries.tokenizer_path(queries.BYTE_TOKENIZER)
    return bpe.decode(bpe.encode(docs, path), path, keep=["doc_id", "ids"]).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_clean),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, mix and tokenize the documents in ``sf_dir``.

    Each stage's output is checkpointed to the shared scratch folder, so losing an executor does not recompute
    completed stages. A stage's intermediate tables are deleted as soon as it finishes.
    """
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
