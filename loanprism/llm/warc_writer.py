"""Write web pages to WARC archives with payload deduplication."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, octet_length, sha2, unhex

from loanprism import scratch
from loanprism.llm.corpus import deduplicate_by_id, null_to_empty
from loanprism.llm.files import create_output_folder, writing
from loanprism.llm.joins import Lookup
from loanprism.llm.warc_records import format_sha1_digest, serialize

# WARC extension field that stores the page ID.
PAGE_FIELD = "Page-ID"

# Standard WARC profile for a revisit record whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_ROWS_PER_BATCH = 256


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compressed: bool = True,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) into an empty or new folder, one archive per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes a ``response``
    and its duplicates become ``revisit`` records. Return each archive's ``path`` and ``length``.

    A null ``html`` is written as an empty payload, and payloads are never truncated. A null or empty ``url`` becomes
    ``about:blank``; spaces and control characters in URLs are percent-encoded. Rows with a null ID are dropped and
    the rest are deduplicated by ID. Other columns are ignored, and empty input produces no archives.
    """
    folder = create_output_folder(pages_df.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    deduped_df = deduplicate_by_id(
        pages_df.select("page_id", "url", "html"), "page_id", prefer=("html", "url")
    )
    captures_df = deduped_df.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    revisit_lookup = Lookup.of(_find_revisits(captures_df, min_revisit_bytes))
    records_df = revisit_lookup.join(captures_df, "page_id", "left_anti").unionByName(
        revisit_lookup.table, allowMissingColumns=True
    )
    write_partition = partial(_write_archive, folder, date, compressed)
    return scratch.stage(
        records_df.mapInArrow(write_partition, "path string, length long")
    )


def _find_revisits(captures_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages whose payload duplicates that of a page with a higher ID.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    digests_df = scratch.stage(
        captures_df.filter(octet_length("payload") >= min_bytes).select(
            "page_id",
            "url",
            octet_length("payload").alias("length"),
            unhex(F.sha1("payload")).alias("sha1"),
            unhex(sha2("payload", 256)).alias("sha256"),
        )
    )
    groups_df = digests_df.groupBy("sha256").agg(
        F.max("page_id").alias("response_id"),
        max_by("url", "page_id").alias("response_url"),
        count("*").alias("pages"),
    )
    response_lookup = Lookup.of(groups_df.filter(col("pages") > 1).drop("pages"))
    joined_df = response_lookup.join(digests_df, "sha256", spread_by="page_id")
    return joined_df.filter(col("page_id") != col("response_id")).drop("sha256")


def _write_archive(
    folder: str, date: str, compressed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():05d}.warc{'.gz' if compressed else ''}"
    with writing(path) as stream:
        for batch in chain([first_batch], batches):
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist():
                    stream.write(serialize(*_build_record(page, date), compressed))
        length = stream.tell()
    yield pa.record_batch({"path": [path], "length": [length]})


def _build_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    payload = page["payload"]
    is_revisit = payload is None
    length, sha1 = (
        (page["length"], page["sha1"])
        if is_revisit
        else (len(payload), hashlib.sha1(payload).digest())
    )
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % length
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], date, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": format_sha1_digest(sha1),
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: str(page["page_id"]),
    }
    if not is_revisit:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(page["response_id"], date, sha1),
        "WARC-Refers-To-Target-URI": _target_uri(page["response_url"]),
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, http_header


def _record_id(page_id: int, date: str, sha1: bytes) -> str:
    """Build a deterministic record ID, so that task retries and tasks writing revisits can recompute it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {date} {sha1.hex()}').urn}>"


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )
