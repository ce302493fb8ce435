"""Corpus-wide lookups that avoid shuffling the documents.

Shuffling one row per word moves several times the size of the corpus. Instead, documents are grouped into chunks of a
few megabytes and staged once, bucketed by ``chunk``. Each chunk requests its distinct keys once, packed into one row
per ``bucket`` of the key space. One task resolves each bucket's requests, and the responses are shuffled back to the
staged chunk. A key that appears in every document therefore costs one entry per chunk, and no task has to hold more
than one chunk or bucket.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from loanprism import scratch
from loanprism.llm.arrays import release_memory
from loanprism.operators.skew import get_shuffle_partitions

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def split_into_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Split a partition into chunks sized by the ``bytes`` column, with ids that are unique across partitions.

    A chunk includes the row that brings it to ``chunk_bytes``, so oversized documents are never split.
    """
    chunk_id = TaskContext.get().partitionId() << 32
    pending = []
    pending_bytes = 0
    for batch in batches:
        start = 0
        for end, row_bytes in enumerate(batch["bytes"].to_pylist(), start=1):
            pending_bytes += row_bytes + 1
            if pending_bytes >= chunk_bytes:
                yield chunk_id, pa.Table.from_batches([*pending, batch[start:end]])
                chunk_id = chunk_id + 1
                pending = []
                pending_bytes = 0
                start = end
                release_memory()
        pending.append(pa.concat_batches([batch[start:]]))
    if pending_bytes:
        yield chunk_id, pa.Table.from_batches(pending)


def stage_chunks(df: DataFrame) -> DataFrame:
    """Write rows to the shared scratch folder, bucketed so that grouping by ``chunk`` needs no shuffle.

    Staging also pins the chunk boundaries, which could otherwise change when a task is retried.
    """
    spark = df.sparkSession
    table_name = f"chunks_{uuid.uuid4().hex}"
    path = f"{scratch.create_folder(spark, 'chunks')}/rows"
    writer = df.write.bucketBy(get_shuffle_partitions(spark), "chunk")
    writer.saveAsTable(table_name, format="parquet", path=path, compression="zstd")
    # Spark reads bucketing metadata only from the catalog, but the entry can be dropped once the table is resolved.
    staged = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return staged


def stage_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build_df``, then immediately delete its intermediate tables and shuffle files."""
    path = f"{scratch.create_folder(spark, 'stage')}/rows"
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    with scratch.scope():
        df = build_df()
        spark.conf.set(_SHUFFLE_CLEANUP, True)
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP, original_setting)
    return spark.read.schema(df.schema).parquet(path)


def cogroup_with_responses(
    chunks: DataFrame,
    responses: DataFrame,
    combine: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each chunk's rows with its lookup responses, which may be empty, and apply ``combine``."""

    def combine_and_release(
        chunk_rows: pa.Table, chunk_responses: pa.Table
    ) -> pa.Table:
        combined = combine(chunk_rows, chunk_responses)
        release_memory()
        return combined

    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(combine_and_release, schema)
    )
