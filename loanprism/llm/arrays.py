"""NumPy and Arrow helpers for the work inside tasks."""

import ctypes
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard


def release_memory() -> None:
    """Hand freed memory back to the system. A worker would otherwise keep its peak, even while it waits for a task."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def iter_utf8_texts(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """The texts one at a time, with null as empty."""
    return (text.as_py() or b"" for text in column.cast(pa.large_binary()))


def hash_all(items: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values; the constant is SplitMix64's first multiplier."""
    mixed = values * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(31))


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash per row of some equally long uint64 columns, sensitive to their order."""
    state = np.zeros(1, np.uint64)
    for column in columns:
        state = mix_bits(state + column)
    return mix_bits(state)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive values."""
    count = max(len(hashes) - width + 1, 0)
    return hash_columns(hashes[step : step + count] for step in range(width))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some adjoining stretches starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indices at which a run of rows with equal values begins."""
    begins = np.ones(len(columns[0]), bool)
    begins[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(begins)


def compress_uint32(numbers: np.ndarray) -> bytes:
    """Compress unsigned 32-bit numbers. Their bytes are grouped by significance, so small numbers cost little."""
    return zstandard.compress(
        numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def decompress_uint32(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.frombuffer(planes.T.tobytes(), "<u4")


def buffer_batches(
    batches: Iterable[pa.RecordBatch], burst_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same batches, held back in compressed form until ``burst_bytes`` have gathered or no more are coming."""
    held, size = deque(), 0

    def hand_over() -> Iterator[pa.RecordBatch]:
        while held:
            schema, packed = held.popleft()
            yield pa.ipc.read_record_batch(zstandard.decompress(packed), schema)
        release_memory()

    for batch in batches:
        # The copy drops the unused room that the compressor leaves behind its result.
        packed = bytearray(zstandard.compress(batch.serialize(), 1))
        held.append((batch.schema, packed))
        size += len(packed)
        if size >= burst_bytes:
            yield from hand_over()
            size = 0
    yield from hand_over()
