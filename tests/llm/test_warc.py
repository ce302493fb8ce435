"""Archives must round-trip exactly, even when payloads look like WARC records. All pages and URLs are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from loanprism.llm import warc_reader
from loanprism.llm.warc_reader import list_archives, page_captures, read_records
from loanprism.llm.warc_records import format_sha1_digest
from loanprism.llm.warc_writer import write_archives
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    create_df_with_conflicting_columns,
)
from tests.support import rows


def build_warc_record(block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: two\r\n lines\r\ncontent-length: %d\r\n\r\n"
        % len(block)
    )
    return header + block + b"\r\n\r\n"


def create_pages_df(spark, pages: list[tuple], num_partitions: int = 2):
    schema = pa.schema({"page_id": pa.int64(), "html": pa.string(), "url": pa.string()})
    return create_df_with_conflicting_columns(
        spark, pa.table(list(zip(*pages)), schema), num_partitions
    )


@pytest.mark.parametrize(("compressed", "min_revisit_bytes"), [(False, 0), (True, 5)])
def test_round_trip_preserves_pages(
    spark, tmp_path, both_join_plans, compressed, min_revisit_bytes
):
    nested = (build_warc_record(b"inner") * 200).decode()
    # The last embedded record has no terminator, so its next offset points to the next real record.
    pages = [
        *make_edge_case_documents(),
        (50, nested),
        (51, nested[:-4]),
        *((page_id, "<p>hot</p>") for page_id in range(100, 300)),
    ]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: forged",
        "http://example.org/é",
    ]
    input_rows = [(*page, urls[i % 4]) for i, page in enumerate(pages)]
    archives = write_archives(
        create_pages_df(spark, [*input_rows, input_rows[5], (None, "no id", None)]),
        str(tmp_path),
        None,
        min_revisit_bytes,
        compressed,
    )
    captures = rows(page_captures(read_records(archives, range_bytes=5_000)))
    assert [capture[:-1] for capture in captures] == sorted(
        brute_force.build_page_captures(pages, min_revisit_bytes)
    )
    escaped_url = "http://example.org/a%20b%0D%0AWARC-Type:%20forged"
    assert {url for *_, url in captures} == {"about:blank", escaped_url, urls[3]}


def test_written_record_follows_warc_format(spark, tmp_path):
    write_archives(
        create_pages_df(spark, [(7, "é", "http://example.org/")]),
        str(tmp_path),
        datetime(2025, 1, 2, tzinfo=UTC),
    )
    (archive,) = tmp_path.iterdir()
    header, _, body = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and fields.pop("WARC-Record-ID").startswith(
        "<urn:uuid:"
    )
    assert body.startswith(b"HTTP/1.1 200 OK\r\n") and body.endswith(
        "\r\n\r\né\r\n\r\n".encode()
    )
    assert fields == {
        "WARC-Type": "response",
        "WARC-Date": "2025-01-02T00:00:00Z",
        "WARC-Target-URI": "http://example.org/",
        "WARC-Payload-Digest": format_sha1_digest(hashlib.sha1("é".encode()).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": "7",
        "Content-Length": str(len(body) - 4),
    }


@pytest.mark.parametrize("name", ["a b+c%.warc", "nested.warc.gz"])
def test_embedded_records_are_candidates_but_are_not_returned(spark, tmp_path, name):
    def encode_record(block: bytes) -> bytes:
        # At compression level 0, nested gzip members appear verbatim in the outer member.
        return (
            gzip.compress(build_warc_record(block), compresslevel=0)
            if name.endswith(".gz")
            else build_warc_record(block)
        )

    blocks = [
        b"",
        encode_record(encode_record(b"deep") * 9) * 4,
        b"WARC/1.1\r\n\x1f\x8b\x08",
        b"x" * 900,
        encode_record(b"last"),
    ]
    (path := tmp_path / name).write_bytes(b"".join(map(encode_record, blocks)))
    (tmp_path / "empty.warc").touch()
    assert (
        len(
            list(
                warc_reader._find_candidate_offsets(
                    f"file:{path}", 0, path.stat().st_size
                )
            )
        )
        == len(blocks) + 41
    )
    records = sorted(
        read_records(list_archives(spark, str(tmp_path)), range_bytes=97).collect()
    )
    assert [(row.fields["note"], row.payload) for row in records] == [
        ("two lines", block) for block in blocks
    ]


@pytest.mark.parametrize("range_bytes", [len(build_warc_record(b"one")), 10_000])
def test_corrupt_archive_raises_or_skips_rest_of_file(spark, tmp_path, range_bytes):
    # The archive is intentionally corrupted.
    (tmp_path / "damaged.warc").write_bytes(
        build_warc_record(b"one")
        + build_warc_record(b"two")
        + b"garbage"
        + build_warc_record(b"three")
    )
    archives = list_archives(spark, str(tmp_path))
    with pytest.raises(
        PythonException, match=f"damaged at byte {2 * len(build_warc_record(b'one'))}"
    ):
        read_records(archives, range_bytes).collect()
    assert rows(read_records(archives, range_bytes, skip_damaged=True), "payload") == [
        (b"one",),
        (b"two",),
    ]
