"""Substring deduplication: remove passages that occur in an earlier document, using fixed-block anchors.

Each document is indexed by non-overlapping blocks of half a window. Any duplicate window covers one such block of the
earlier document, so probing the index with every rolling block finds all duplicates. Each hit is extended to the
full windows that cover it, and windows that occur in an earlier document are merged into maximal duplicate spans.

Hits are not compared pairwise, which would be quadratic for a frequent passage. Instead, each hit emits digests of
its windows, and only the minimum id per digest is needed. Both lookups are built on the ``chunks`` module.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from loanprism.llm.arrays import (
    expand_ranges,
    hash_all,
    lengths_to_offsets,
    compress_uint32,
    rolling_hashes,
    run_starts,
    decompress_uint32,
    iter_utf8_texts,
)
from loanprism.llm.chunks import split_into_chunks, stage_chunks, cogroup_with_responses
from loanprism.llm.corpus import null_to_empty
from loanprism.operators.skew import get_shuffle_partitions

CHUNK_BYTES = 4 << 20
WORDS_PER_BUCKET = 1 << 19

_CHUNK_ROW_SCHEMA = "chunk long, row long, doc_id long, n_words long, words binary"
_MESSAGE_SCHEMA = "chunk long, bucket long, records binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"
_REPEATS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

# An anchor packs these two flags with 30 bits of a block's hash, excluding the bits used for bucketing. Anchor
# collisions add a little work but do not affect the result.
_INDEXED, _IN_SEVERAL = 1, 2
_FLAG_BITS, _ANCHOR_BITS = 2, 30

# A window is identified by 96 bits of its digest, excluding the bits used for bucketing.
_DIGEST_DTYPE = np.dtype([("route", "<u4"), ("low", "<u4"), ("high", "<u8")])
_WINDOW_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u4"), ("position", "<u4"), ("doc_id", "<i8")]
)


@dataclass(frozen=True)
class _SearchConfig:
    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    For each row, return ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (maximal duplicate spans as word ranges
    ``[start, end)``) and ``text`` (the remaining words joined by spaces). Spans are matched against the original
    input, and repetition that occurs only within a single document is not removed.

    Null text is treated as empty, and long text is not truncated. Rows with the same id are not deduplicated against
    each other, and null ids sort last. Other columns are ignored, and empty input returns an empty result.
    """
    text = null_to_empty("text")
    docs_with_size = docs.select(
        col("doc_id").cast("long"),
        text.alias("text"),
        octet_length(text).alias("bytes"),
    )
    chunks = stage_chunks(
        docs_with_size.mapInArrow(
            partial(_to_word_chunks, chunk_bytes), _CHUNK_ROW_SCHEMA
        )
    )
    total_words = chunks.agg(F.sum("n_words")).first()[0] or 0
    config = _SearchConfig(
        window,
        max(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(total_words / WORDS_PER_BUCKET),
        ),
    )

    probes = chunks.groupBy("chunk").applyInArrow(
        lambda rows: _emit_anchors(config, rows), _MESSAGE_SCHEMA
    )
    hits = probes.groupBy("bucket").applyInArrow(_find_anchor_hits, _MESSAGE_SCHEMA)
    candidates = cogroup_with_responses(
        chunks,
        hits,
        lambda rows, responses: _emit_candidate_windows(
            config, rows.sort_by("row"), responses
        ),
        _MESSAGE_SCHEMA,
    )
    duplicates = candidates.groupBy("bucket").applyInArrow(
        _find_duplicate_windows, _MESSAGE_SCHEMA
    )
    return cogroup_with_responses(
        chunks,
        duplicates,
        lambda rows, responses: _remove_duplicate_spans(
            config, rows.sort_by("row"), responses
        ),
        _RESULT_SCHEMA,
    )


def _to_word_chunks(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk_id, docs in split_into_chunks(batches, chunk_bytes):
        normalized_texts = [
            b" ".join(text.split()) for text in iter_utf8_texts(docs["text"])
        ]
        yield pa.record_batch(
            {
                "chunk": np.full(len(docs), chunk_id),
                "row": np.arange(len(docs)),
                "doc_id": docs["doc_id"].combine_chunks(),
                "n_words": [text.count(b" ") + bool(text) for text in normalized_texts],
                "words": normalized_texts,
            }
        )


def _window_starts(word_counts: np.ndarray, width: int) -> np.ndarray:
    """Return the chunk-relative start positions of all ``width``-word windows that fit within a single document."""
    return expand_ranges(
        lengths_to_offsets(word_counts)[:-1], np.maximum(word_counts - width + 1, 0)
    )


def _rolling_blocks(
    config: _SearchConfig, docs: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each rolling block's position and key. The key packs its bucket (high bits) and anchor hash (low bits)."""
    positions = _window_starts(docs["n_words"].to_numpy(), config.block)
    word_hashes = np.concatenate(
        [hash_all(text.split()) for text in iter_utf8_texts(docs["words"])]
    )
    block_hashes = rolling_hashes(word_hashes, config.block)[positions]
    return positions, (block_hashes % np.uint64(config.buckets << _ANCHOR_BITS)).view(
        np.int64
    )


def _emit_anchors(config: _SearchConfig, docs: pa.Table) -> pa.Table:
    """Emit each distinct anchor in a chunk to its bucket."""
    word_counts = docs["n_words"].to_numpy()
    positions, keys = _rolling_blocks(config, docs)
    order = np.argsort(keys)
    positions, keys = positions[order], keys[order]
    rows = np.repeat(np.arange(len(word_counts), dtype=np.int32), word_counts)[
        positions
    ]
    group_starts = run_starts(keys)
    is_indexed = np.logical_or.reduceat(
        (positions - lengths_to_offsets(word_counts)[rows]) % config.block == 0,
        group_starts,
    )
    in_multiple_docs = np.minimum.reduceat(rows, group_starts) != np.maximum.reduceat(
        rows, group_starts
    )
    anchors = (
        keys[group_starts] << _FLAG_BITS
        | is_indexed * _INDEXED
        | in_multiple_docs * _IN_SEVERAL
    )
    return _build_messages(
        docs, keys[group_starts] >> _ANCHOR_BITS, anchors.astype("<u4")
    )


def _find_anchor_hits(messages: pa.Table) -> pa.Table:
    """Return the anchors that match an indexed block and occur in more than one document."""

    def is_hit(anchors: np.ndarray) -> np.ndarray:
        _, group_ids, chunk_counts = np.unique(
            anchors >> _FLAG_BITS, return_inverse=True, return_counts=True
        )
        is_indexed, in_multiple_docs = (
            np.bincount(group_ids, anchors & flag) > 0
            for flag in (_INDEXED, _IN_SEVERAL)
        )
        return (is_indexed & (in_multiple_docs | (chunk_counts > 1)))[group_ids]

    return _build_responses(
        messages, np.dtype("<u4"), is_hit, lambda anchors: anchors >> _FLAG_BITS
    )


def _emit_candidate_windows(
    config: _SearchConfig, docs: pa.Table, hits: pa.Table
) -> pa.Table:
    """Emit each distinct window that covers a hit to its bucket, with its minimum ``doc_id`` in this chunk.

    The window's other occurrences go into a passthrough message that returns to this chunk via a negative bucket.
    Each references the emitted position whose duplicate status it inherits, or its own position if an earlier
    document in the chunk already makes it a duplicate.
    """
    word_counts = docs["n_words"].to_numpy()
    starts = _windows_covering_hits(config, docs, hits)
    digests = _window_digests(docs, starts, config.window)
    doc_ids = np.repeat(
        docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(), word_counts
    )[starts]
    buckets = digests["route"].astype(np.int64) % config.buckets
    order = np.lexsort((doc_ids, digests["low"], digests["high"], buckets))
    starts = starts[order]
    digests = digests[order]
    doc_ids = doc_ids[order]
    buckets = buckets[order]

    group_starts = run_starts(buckets, digests["high"], digests["low"])
    records = np.rec.fromarrays(
        [digests["high"], digests["low"], starts, doc_ids], _WINDOW_DTYPE
    )[group_starts]
    representatives = np.repeat(group_starts, np.diff(group_starts, append=len(starts)))
    ref_positions = np.where(
        doc_ids > doc_ids[representatives], starts, starts[representatives]
    )
    local_refs = compress_uint32(
        np.delete([starts, ref_positions], group_starts, axis=1).ravel()
    )
    chunk_id = docs["chunk"][0].as_py()
    passthrough = pa.table(
        {"chunk": [chunk_id], "bucket": [-1 - chunk_id], "records": [local_refs]}
    )
    return pa.concat_tables(
        [_build_messages(docs, buckets[group_starts], records), passthrough]
    )


def _windows_covering_hits(
    config: _SearchConfig, docs: pa.Table, hits: pa.Table
) -> np.ndarray:
    """Return the start positions of windows that cover an anchor hit."""
    word_counts = docs["n_words"].to_numpy()
    anchors, record_counts = _unpack_records(hits, np.dtype("<u4"))
    hit_keys = (
        np.repeat(hits["bucket"].to_numpy(), record_counts) << _ANCHOR_BITS | anchors
    )
    positions, keys = _rolling_blocks(config, docs)
    cumulative_hits = lengths_to_offsets(
        np.bincount(positions[np.isin(keys, hit_keys)], minlength=word_counts.sum())
    )
    starts = _window_starts(word_counts, config.window)
    return starts[
        cumulative_hits[starts + config.window - config.block + 1]
        > cumulative_hits[starts]
    ]


def _window_digests(docs: pa.Table, starts: np.ndarray, window: int) -> np.ndarray:
    chunk_text = b" ".join([b"", *filter(None, iter_utf8_texts(docs["words"])), b""])
    space_offsets = np.flatnonzero(np.frombuffer(chunk_text, np.uint8) == ord(" "))
    bounds = zip(space_offsets[starts].data, space_offsets[starts + window].data)
    return np.fromiter(
        (xxhash.xxh3_128_digest(chunk_text[start:end]) for start, end in bounds), "V16"
    ).view(_DIGEST_DTYPE)


def _find_duplicate_windows(messages: pa.Table) -> pa.Table:
    """Return the positions of windows that also occur under a smaller id. Negative buckets pass through unchanged."""
    if messages["bucket"][0].as_py() < 0:
        return messages

    def is_duplicate(windows: np.ndarray) -> np.ndarray:
        order = np.lexsort((windows["low"], windows["high"]))
        group_starts = run_starts(windows["high"][order], windows["low"][order])
        min_doc_ids = np.empty(len(order), np.int64)
        min_doc_ids[order] = np.repeat(
            np.minimum.reduceat(windows["doc_id"][order], group_starts),
            np.diff(group_starts, append=len(order)),
        )
        return windows["doc_id"] > min_doc_ids

    return _build_responses(
        messages, _WINDOW_DTYPE, is_duplicate, lambda windows: windows["position"]
    )


def _remove_duplicate_spans(
    config: _SearchConfig, docs: pa.Table, responses: pa.Table
) -> pa.Table:
    word_counts = docs["n_words"].to_numpy()
    responses = responses.sort_by("bucket")
    is_duplicate_start = np.zeros(word_counts.sum(), bool)
    is_duplicate_start[_unpack_records(responses[1:], np.dtype("<u4"))[0]] = True
    positions, ref_positions = decompress_uint32(
        responses["records"][0].as_py()
    ).reshape(2, -1)
    is_duplicate_start[positions] = (ref_positions == positions) | is_duplicate_start[
        ref_positions
    ]
    n_started = np.cumsum(is_duplicate_start)
    is_covered = (
        n_started
        > np.append(np.zeros(config.window, n_started.dtype), n_started)[
            : len(n_started)
        ]
    )

    removed_counts = []
    duplicate_spans = []
    texts = []
    for text, is_removed in zip(
        iter_utf8_texts(docs["words"]),
        np.split(is_covered, lengths_to_offsets(word_counts)[1:-1]),
    ):
        removed_counts.append(np.count_nonzero(is_removed))
        span_bounds = (
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False)).tolist()
            if removed_counts[-1]
            else []
        )
        duplicate_spans.append(list(zip(span_bounds[::2], span_bounds[1::2])))
        texts.append(_drop_word_ranges(text, span_bounds).decode(errors="replace"))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": word_counts,
            "n_removed": pa.array(removed_counts, pa.int64()),
            "repeats": pa.array(duplicate_spans, _REPEATS_TYPE),
            "text": texts,
        }
    )


def _drop_word_ranges(text: bytes, span_bounds: list[int]) -> bytes:
    """Drop the half-open word ranges given by the alternating start and end positions in ``span_bounds``."""
    if not span_bounds:
        return text
    words = text.split()
    keep_bounds = [0, *span_bounds, None]
    return b" ".join(
        word
        for start, end in zip(keep_bounds[::2], keep_bounds[1::2])
        for word in words[start:end]
    )


def _build_messages(
    docs: pa.Table, buckets: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack a chunk's records into one message row per bucket. Records must be sorted by bucket."""
    group_starts = run_starts(buckets)
    chunk_ids = np.full(len(group_starts), docs["chunk"][0].as_py())
    packed = _to_binary_array(records, np.append(group_starts, len(records)))
    return pa.table(
        {"chunk": chunk_ids, "bucket": buckets[group_starts], "records": packed}
    )


def _to_binary_array(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack_records(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of all messages and the record count per message."""
    packed = messages["records"].to_pylist()
    return (
        np.frombuffer(b"".join(packed), dtype),
        np.fromiter(map(len, packed), np.int64) // dtype.itemsize,
    )


def _build_responses(
    messages: pa.Table,
    dtype: np.dtype,
    predicate: Callable[[np.ndarray], np.ndarray],
    project: Callable[[np.ndarray], np.ndarray],
) -> pa.Table:
    """Evaluate ``predicate`` over the whole bucket, and return each chunk's matching records mapped by ``project``."""
    records, record_counts = _unpack_records(messages, dtype)
    mask = predicate(records)
    bounds = lengths_to_offsets(mask)[lengths_to_offsets(record_counts)]
    responses = messages.drop_columns("records").append_column(
        "records", _to_binary_array(project(records[mask]), bounds)
    )
    return responses.filter(np.diff(bounds) > 0)
