"""Read WARC archives in parallel byte ranges by validating the chain of record offsets.

A task cannot tell whether a record header in its range is real or embedded in a payload, so it emits every candidate
with the offset of the next record. Only candidates reachable from the start of the file are real records. Reachability
is computed by pointer jumping: first within each range, then across ranges in a logarithmic number of joins.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loanprism import scratch
from loanprism.llm.files import open_reader
from loanprism.llm.joins import Lookup
from loanprism.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    InvalidRecordError,
    format_sha1_digest,
    extract_payload,
    read_record,
    skip_record,
)
from loanprism.llm.warc_writer import PAGE_FIELD
from loanprism.operators.skew import get_shuffle_partitions

RANGE_BYTES = 2 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and ``length`` of each ``.warc`` and ``.warc.gz`` file in a folder without reading it."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return files_df.select("path", "length")


def read_records(
    archives_df: DataFrame, range_bytes: int = RANGE_BYTES, skip_damaged: bool = False
) -> DataFrame:
    """Return each record's ``path``, ``offset``, ``fields`` (lowercase keys), ``payload`` and ``payload_digest``.

    ``archives_df`` has a ``path`` and ``length`` per file; ``.gz`` files must contain one gzip member per record.
    A corrupt record fails the read, unless ``skip_damaged`` is set, in which case the file is read up to that record.
    """
    num_partitions = get_shuffle_partitions(archives_df.sparkSession)
    non_empty_df = archives_df.where(col("length") > 0).select("path", "length")
    range_starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    ranges_df = non_empty_df.withColumn("offset", range_starts).repartition(
        num_partitions, "path", "offset"
    )
    candidates_df = scratch.stage(
        ranges_df.mapInArrow(
            partial(_scan_ranges, range_bytes),
            "path string, length long, offset long, target long",
        )
    )
    max_length = non_empty_df.agg(F.max("length")).first()[0] or 1
    entries_df = _resolve_entry_offsets(
        non_empty_df,
        candidates_df,
        rounds=((max_length - 1) // range_bytes).bit_length(),
    )
    read_partition = partial(_read_ranges, range_bytes, skip_damaged)
    return entries_df.repartition(num_partitions, "path", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def page_captures(records_df: DataFrame) -> DataFrame:
    """Return one row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    A revisit inherits the payload size and base32 SHA-1 digest of the response it references, and ``refers_to`` is
    that response's page ID. All three are null if the response is missing from ``records_df``.
    """
    fields = col("fields")
    is_revisit = col("record_type") == "revisit"
    captures_df = scratch.stage(
        records_df.where(fields["warc-type"].isin("response", "revisit")).select(
            fields[PAGE_FIELD.lower()].try_cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            substring_index("payload_digest", ":", -1).alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-record-id"].alias("record_id"),
            fields["warc-refers-to"].alias("reference"),
        )
    )
    responses_df = captures_df.where(~is_revisit)
    revisits_df = captures_df.where(is_revisit)
    referenced_df = Lookup.of(revisits_df.select("reference").distinct()).join(
        responses_df, "record_id", "left_semi"
    )
    originals_df = referenced_df.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        col("page_id").alias("refers_to"),
    )
    resolved_df = Lookup.of(originals_df.distinct()).join(
        revisits_df.drop("payload_bytes", "payload_digest"),
        "reference",
        "left",
        spread_by="record_id",
    )
    combined_df = responses_df.unionByName(resolved_df, allowMissingColumns=True)
    return combined_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _iter_ranges(
    range_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[str, int, int, int]]:
    """Yield each row's path, file length and offset, plus the end of the byte range containing that offset."""
    for batch in batches:
        for row in batch.to_pylist():
            end = min((row["offset"] // range_bytes + 1) * range_bytes, row["length"])
            yield row["path"], row["length"], row["offset"], end


def _scan_ranges(
    range_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate record offsets, each with ``target``, the first offset in its chain beyond the range.

    ``target`` is null if the chain breaks within the range or reaches the end of the file.
    """
    for path, length, start, end in _iter_ranges(range_bytes, batches):
        offsets, next_offsets = (
            np.array(list(_find_candidate_offsets(path, start, end)), np.int64)
            .reshape(-1, 2)
            .T
        )
        next_indices = np.minimum(
            np.searchsorted(offsets, next_offsets), len(offsets) - 1
        )
        tail_indices = np.where(
            offsets[next_indices] == next_offsets, next_indices, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            tail_indices = tail_indices[tail_indices]
        targets = next_offsets[tail_indices]
        yield pa.record_batch(
            {
                "path": pa.repeat(path, len(offsets)),
                "length": pa.repeat(length, len(offsets)),
                "offset": offsets,
                "target": pa.array(targets, mask=(targets < end) | (targets >= length)),
            }
        )


def _find_candidate_offsets(
    path: str, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(offset, next_offset)`` for each position in a byte range that looks like the start of a record."""
    compressed = path.endswith(".gz")
    magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
    with open_reader(path) as stream:
        stream.seek(start)
        for match in re.finditer(
            re.escape(magic), stream.read(end - start + len(magic) - 1)
        ):
            stream.seek(start + match.start())
            with suppress(InvalidRecordError):
                yield start + match.start(), skip_record(stream, compressed)


def _resolve_entry_offsets(
    archives_df: DataFrame, candidates_df: DataFrame, rounds: int
) -> DataFrame:
    """Find the first offset in each range reachable from byte 0. Each pointer-jumping round doubles the jump length."""
    key_cols = ["path", "length", "offset"]
    targets_df = (
        candidates_df.where(col("target").isNotNull())
        .select("path", "length", "target")
        .distinct()
        .toDF(*key_cols)
    )
    entries_df = archives_df.withColumn("offset", lit(0).cast("long")).union(targets_df)
    nodes_df = entries_df.join(candidates_df, key_cols, "left").withColumn(
        "reached", col("offset") == 0
    )
    for _ in range(rounds):
        nodes_df = scratch.stage(nodes_df)
        next_hops_df = nodes_df.select("path", "offset", "target").toDF(
            "path", "target", "further"
        )
        reachable_df = (
            nodes_df.where("reached")
            .select("path", "target", "reached")
            .toDF("path", "offset", "marked")
        )
        joined_df = nodes_df.join(reachable_df, ["path", "offset"], "left").join(
            next_hops_df, ["path", "target"], "left"
        )
        is_reached = coalesce("marked", "reached")
        nodes_df = joined_df.select(
            *key_cols, col("further").alias("target"), is_reached.alias("reached")
        )
    return nodes_df.where("reached").select(key_cols)


def _read_ranges(
    range_bytes: int, skip_damaged: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, _, start, end in _iter_ranges(range_bytes, batches):
        records = []
        with open_reader(path) as stream:
            stream.seek(start)
            while (offset := stream.tell()) < end:
                try:
                    fields, block = read_record(stream, path.endswith(".gz"))
                except InvalidRecordError as error:
                    if skip_damaged:
                        break
                    raise ValueError(
                        f"{path} is damaged at byte {offset}: {error}"
                    ) from error
                payload = extract_payload(fields, block)
                digest = format_sha1_digest(hashlib.sha1(payload).digest())
                records.append(
                    dict(
                        zip(
                            _RECORD_SCHEMA.names,
                            (path, offset, fields, payload, digest),
                        )
                    )
                )
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
