"""Tokenize a corpus using a lookup table of its distinct words, so that each word is encoded once."""

from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, octet_length
from tokenizers import Tokenizer

from loanprism.llm.arrays import (
    expand_ranges,
    hash_all,
    lengths_to_offsets,
    compress_uint32,
    release_memory,
    run_starts,
    decompress_uint32,
)
from loanprism.llm.chunks import split_into_chunks, stage_chunks, cogroup_with_responses
from loanprism.llm.corpus import null_to_empty
from loanprism.operators.skew import get_shuffle_partitions
from loanprism.sources import filesystem

CHUNK_BYTES = 6 << 20

# A partition's word cache is cleared when it exceeds this size, so some words may be encoded again.
MAX_TABLE_WORDS = 1_000_000

# Delimits the words in a request. This byte never occurs in valid UTF-8.
_WORD_END = b"\xff"

_REQUESTS_TYPE = pa.list_(pa.struct({"bucket": pa.int32(), "words": pa.binary()}))
_LAYOUT_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "word_counts": pa.binary(),
        "slots": pa.binary(),
        "buckets": pa.binary(),
        "requests": _REQUESTS_TYPE,
    }
)
_LAYOUT_DDL = (
    "chunk long, doc_ids array<long>, word_counts binary, slots binary, buckets binary,"
    " requests array<struct<bucket: int, words: binary>>"
)

WordEncoder = Callable[[Tokenizer, bytes], list[int]]


@dataclass(frozen=True)
class EncodedChunks:
    """Each chunk's word layout and the token IDs looked up for its distinct words."""

    layouts: DataFrame
    answers: DataFrame

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id`` and token ``ids``."""
        return self.map(lambda documents: documents, "doc_id long, ids array<int>")

    def map(self, transform: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``transform`` to each chunk's documents as they are assembled, avoiding a second Python worker."""
        return cogroup_with_responses(
            self.layouts,
            self.answers,
            lambda layout, responses: transform(_assemble_token_ids(layout, responses)),
            schema,
        )


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a ``tokenizers`` JSON file with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(filesystem.read_text(spark, path))
    if getattr(tokenizer.model, "dropout", None):
        raise ValueError(f"{path} uses dropout, so its words have no fixed ids")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_by_words(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    encode_word: WordEncoder,
    split: Callable[[Column], Column] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> EncodedChunks:
    """Tokenize each document word by word, splitting on ASCII whitespace by default.

    Each chunk is dictionary-encoded, storing every word as an index into the chunk's distinct words. These are looked
    up in the word table, which is hash-partitioned by word, and the token IDs are mapped back to the word positions.
    """
    spark = docs_df.sparkSession
    text = null_to_empty("text")
    num_buckets = get_shuffle_partitions(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    content = split(text).alias("words") if split else text.alias("text")
    content_df = docs_df.select(
        col("doc_id").cast("long"), octet_length(text).alias("bytes"), content
    )
    layouts_df = stage_chunks(
        content_df.mapInArrow(
            lambda batches: (
                _build_chunk_layout(*chunk, num_buckets)
                for chunk in split_into_chunks(batches, chunk_bytes)
            ),
            _LAYOUT_DDL,
        )
    )
    requests_df = layouts_df.select("chunk", inline("requests")).repartitionById(
        num_buckets, "bucket"
    )
    encode_partition = partial(
        _encode_requests, lambda word: encode_word(broadcast_tokenizer.value, word)
    )
    responses_df = requests_df.mapInArrow(
        encode_partition, "chunk long, bucket int, ids binary"
    )
    return EncodedChunks(layouts_df.drop("requests"), responses_df)


def _build_chunk_layout(
    chunk_id: int, docs: pa.Table, num_buckets: int
) -> pa.RecordBatch:
    # Arrow's whitespace split is much faster than a regex. Leading or trailing whitespace produces an empty word.
    word_lists = (
        docs["words"]
        if "words" in docs.column_names
        else pc.ascii_split_whitespace(docs["text"])
    )
    words = word_lists.combine_chunks()
    dict_encoded = words.flatten().dictionary_encode()
    word_indices = dict_encoded.indices.to_numpy()
    # Assign the lowest indices to the most frequent words for better compression.
    frequency_order = np.argsort(-np.bincount(word_indices), kind="stable")
    distinct_words = (
        dict_encoded.dictionary.cast(pa.binary())
        .take(frequency_order)
        .to_numpy(zero_copy_only=False)
    )
    buckets = hash_all(distinct_words) % num_buckets
    bucket_order = np.argsort(buckets, kind="stable")
    layout = {
        "chunk": chunk_id,
        "doc_ids": docs["doc_id"].to_pylist(),
        "word_counts": compress_uint32(words.value_lengths().to_numpy()),
        "slots": compress_uint32(
            np.argsort(frequency_order).astype(np.uint32)[word_indices]
        ),
        "buckets": compress_uint32(buckets),
        "requests": [
            {
                "bucket": buckets[indices[0]],
                "words": zstandard.compress(_WORD_END.join(distinct_words[indices])),
            }
            for indices in np.split(bucket_order, run_starts(buckets[bucket_order]))[1:]
        ],
    }
    return pa.RecordBatch.from_pylist([layout], _LAYOUT_SCHEMA)


def _encode_requests(
    encode: Callable[[bytes], list[int]], requests: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each requested word as a zero-terminated sequence of token IDs, each incremented by one."""
    word_cache: dict[bytes, bytes] = {}
    for batch in requests:
        responses = []
        for compressed_words in batch["words"]:
            if len(word_cache) > MAX_TABLE_WORDS:
                word_cache.clear()
            words = zstandard.decompress(compressed_words.as_py()).split(_WORD_END)
            for word in filterfalse(word_cache.__contains__, words):
                word_cache[word] = array(
                    "I", [token_id + 1 for token_id in encode(word)] + [0]
                ).tobytes()
            responses.append(zstandard.compress(b"".join(map(word_cache.get, words))))
        yield batch.drop_columns("words").append_column(
            "ids", pa.array(responses, pa.binary())
        )
    word_cache.clear()
    release_memory()


def _assemble_token_ids(layout: pa.Table, responses: pa.Table) -> pa.Table:
    word_counts, word_indices, buckets = (
        decompress_uint32(layout[name][0].as_py())
        for name in ("word_counts", "slots", "buckets")
    )
    compressed_ids = responses.sort_by("bucket")["ids"].to_pylist()
    flat_ids = (
        np.frombuffer(b"".join(map(zstandard.decompress, compressed_ids)), np.int32) - 1
    )
    ends = np.flatnonzero(flat_ids < 0)
    response_indices = np.argsort(np.argsort(buckets, kind="stable"))
    lengths = (np.diff(ends, prepend=-1) - 1)[response_indices]
    starts = ends[response_indices] - lengths
    token_ids = [
        flat_ids[expand_ranges(starts[indices], lengths[indices])]
        for indices in np.split(word_indices, lengths_to_offsets(word_counts)[1:-1])
    ]
    return pa.table(
        {
            "doc_id": layout["doc_ids"][0].values,
            "ids": pa.array(token_ids, pa.list_(pa.int32())),
        }
    )
