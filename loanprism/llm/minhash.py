"""One-permutation MinHash with optimal densification (Shrivastava, 2017) and LSH banding."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from loanprism.llm.arrays import hash_all, hash_columns, rolling_hashes, iter_utf8_texts


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets share a bucket if all ``rows`` values match in any of their ``bands``."""

    bands: int
    rows: int

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        return (1 - similarity**self.rows) ** self.bands


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles, lowercasing ASCII only. A shorter text is a single shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of the text's ``shingles``, in ascending order."""
    word_hashes = hash_all(text.lower().split())
    hashes = np.sort(rolling_hashes(word_hashes, max(min(width, len(word_hashes)), 1)))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def probe_ranks(n_bins: int) -> np.ndarray:
    """Return a matrix whose entry ``[i, j]`` is the rank of bin ``j`` in the probe sequence of bin ``i``.

    Each bin probes itself first, then the other bins in its own pseudorandom order.
    """
    source_bins, target_bins = np.indices((n_bins, n_bins), np.uint64)
    sort_keys = hash_columns([source_bins + np.uint64(1), target_bins]) | np.uint64(1)
    np.fill_diagonal(sort_keys, 0)
    return sort_keys.argsort(axis=1).argsort(axis=1).astype(np.uint16)


def minhash_signature(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the minimum hash in each bin. ``hashes`` must be sorted in ascending order.

    An empty bin copies the first non-empty bin in its probe sequence.
    """
    bin_ids = (hashes >> np.uint64(32)) * np.uint64(len(ranks)) >> np.uint64(32)
    filled_bins, min_indices = np.unique(bin_ids, return_index=True)
    if len(filled_bins) == len(ranks):
        return hashes[min_indices]
    return hashes[min_indices][ranks[:, filled_bins].argmin(axis=1)]


def sketch(docs: DataFrame, width: int, banding: Banding) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``set_digest`` and LSH ``buckets`` per row. An empty set has no buckets."""
    schema = "doc_id long, n_shingles long, set_digest binary, buckets array<long>"
    return docs.select("doc_id", "text").mapInArrow(
        partial(_sketch_batches, width, banding), schema
    )


def _sketch_batches(
    width: int, banding: Banding, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ranks = probe_ranks(banding.bands * banding.rows)
    band_ids = np.arange(banding.bands, dtype=np.uint64)
    for batch in batches:
        sizes, digests, buckets = [], [], []
        for text in iter_utf8_texts(batch["text"]):
            hashes = shingle_hashes(text, width)
            sizes.append(len(hashes))
            digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            if len(hashes):
                signature_rows = minhash_signature(hashes, ranks).reshape(
                    banding.rows, banding.bands
                )
                buckets.append(hash_columns([band_ids, *signature_rows]).view(np.int64))
            else:
                buckets.append([])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_digest": pa.array(digests, pa.binary()),
                "buckets": pa.array(buckets, pa.list_(pa.int64())),
            }
        )
