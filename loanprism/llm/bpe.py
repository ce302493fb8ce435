"""Byte-level BPE encoding and decoding that matches the ``tokenizers`` library."""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    contains,
    exists,
    explode,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    size,
    split,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Regex, Tokenizer, pre_tokenizers

from loanprism import scratch
from loanprism.llm.arrays import buffer_batches
from loanprism.llm.corpus import words
from loanprism.llm.word_table import (
    CHUNK_BYTES,
    EncodedChunks,
    encode_by_words,
    load_tokenizer,
)

# A byte-level vocabulary maps these bytes to the same code points, and all others to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHARACTER_OF_BYTE = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + offset)
    for offset, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}

# Unicode's White_Space characters.
_SPACES = r"\x09-\x0D\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Token ids per row in the vocabulary join. Ids are batched because per-row overhead far exceeds the cost of a lookup.
_IDS_PER_ROW = 8

# A task buffers its output until it has read all its input or holds this many compressed bytes. If the JVM and the
# Python worker keep writing concurrently, the socket fills in both directions, which deadlocks on some kernels.
_BURST_BYTES = 96 << 20


def encode(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row. Spark pre-tokenizes, and each distinct word is encoded once.

    No special tokens are added, but any that appear in the text are encoded as their ids. Null or empty text yields
    no ids, and long text is not truncated. Rows are encoded independently, so duplicate rows and null document ids
    are preserved. Other columns are ignored, and empty input returns an empty result.
    """
    return encode_chunks(docs, tokenizer_path, chunk_bytes).documents()


def encode_chunks(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = CHUNK_BYTES
) -> EncodedChunks:
    """Like ``encode``, but return chunks for callers that process the token ids further in Python."""
    tokenizer = _load_byte_level_tokenizer(docs.sparkSession, tokenizer_path)
    added = {
        token.content.encode(): token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    pre_tokenize = partial(_split_words, added=[token.decode() for token in added])
    return encode_by_words(
        docs, tokenizer, partial(_encode_word, added), pre_tokenize, chunk_bytes
    )


def decode(
    encoded: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` by joining them to the vocabulary, and return the ``keep`` columns and ``text``.

    Special tokens are included in the text, unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD. A null
    array is treated as empty. Other edge cases and extra columns are handled as in ``encode``.
    """
    spark = encoded.sparkSession
    position = col("position")
    last_index = greatest(size("ids") - 1, lit(0))
    segments = encoded.select(struct(*keep).alias("kept"), "ids").withColumn(
        "position", explode(sequence(lit(0), last_index, lit(_IDS_PER_ROW)))
    )
    # The table has one row per vocabulary entry. Broadcasting it keeps each document's rows contiguous and ordered.
    vocab = broadcast(
        build_vocab_table(spark, _load_byte_level_tokenizer(spark, tokenizer_path))
    )
    for offset in range(_IDS_PER_ROW):
        with_id = segments.withColumn("id", get("ids", position + offset))
        segments = with_id.join(
            vocab.withColumnRenamed("piece", f"piece_{offset}"), "id", "left"
        )
    segment_bytes = concat(
        *[coalesce(f"piece_{offset}", lit(b"")) for offset in range(_IDS_PER_ROW)]
    )
    parts = segments.select(
        when(position == 0, col("kept")).alias("kept"), segment_bytes.alias("bytes")
    )
    schema = StructType(
        [*encoded.select(*keep).schema, StructField("text", StringType())]
    )
    return parts.mapInArrow(
        lambda batches: buffer_batches(_reassemble_documents(batches), _BURST_BYTES),
        schema,
    )


def build_vocab_table(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    """Build a lookup table that maps each token ``id`` to its bytes (``piece``)."""
    char_to_byte = {char: byte for byte, char in _CHARACTER_OF_BYTE.items()}
    vocab = tokenizer.get_vocab(with_added_tokens=True)
    pieces = [
        (
            bytes(map(char_to_byte.get, tok))
            if char_to_byte.keys() >= set(tok)
            else tok.encode()
        )
        for tok in vocab
    ]
    table = spark.createDataFrame(
        pa.table({"id": pa.array(vocab.values(), pa.int32()), "piece": pieces})
    )
    return scratch.stage(table.coalesce(1))


def _load_byte_level_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    tokenizer = load_tokenizer(spark, path)
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["model"]["type"] != "BPE"
        or config["normalizer"]
        or [pre_tokenizer.get(key) for key in ("type", "add_prefix_space", "use_regex")]
        != ["ByteLevel", False, True]
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer


def _character_class(category: str) -> str:
    """Build a regex class for a Unicode category, adding code points that ``tokenizers`` has but older JVMs lack."""
    # Only the first four planes contain letters and numbers. The surrogate range is replaced with a space.
    characters = "".join(map(chr, [*range(0xD800), 0x20, *range(0xE000, 0x40000)]))
    runs = pre_tokenizers.Split(
        Regex(rf"\P{{{category}}}+"), "removed"
    ).pre_tokenize_str(characters)
    ranges = "".join(f"{run[0]}-{run[-1]}" for run, _ in runs)
    return rf"\p{{{category}}}[\p{{Cn}}&&[{ranges}]]"


@cache
def _word_pattern() -> str:
    """Return the byte-level pre-tokenizer's regex in Java syntax."""
    letters = _character_class("L")
    numbers = _character_class("N")
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{_SPACES}{letters}{numbers}]+"
        f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
    )


def _split_words(text: Column, added: list[str]) -> Column:
    """Split text into words. Each added token is one word, and the segments between them are split separately."""
    if not added:
        return words(text, _word_pattern())
    added_pattern = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
    segment_words = zip_with(
        split(text, added_pattern),
        words(text, added_pattern),
        lambda segment, next_token: array_compact(
            array_append(words(segment, _word_pattern()), next_token)
        ),
    )
    has_added_token = exists(lit(added), lambda token: contains(text, token))
    return when(has_added_token, flatten(segment_words)).otherwise(
        words(text, _word_pattern())
    )


def _encode_word(
    added: dict[bytes, int], tokenizer: Tokenizer, word: bytes
) -> list[int]:
    if word in added:
        return [added[word]]
    return [
        token.id
        for token in tokenizer.model.tokenize(
            word.decode("latin-1").translate(_CHARACTER_OF_BYTE)
        )
    ]


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each document's rows into one. A non-null ``kept`` struct marks a document's first row."""
    pending = []
    for batch in batches:
        if len(starts := _document_starts(batch)):
            yield _merge_document_parts(
                pa.concat_batches([*pending, batch[: starts[-1]]])
            )
            pending, batch = [], batch[starts[-1] :]
        pending.append(batch)
    if pending:
        yield _merge_document_parts(pa.concat_batches(pending))


def _document_starts(parts: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(parts["kept"].is_valid())


def _merge_document_parts(parts: pa.RecordBatch) -> pa.RecordBatch:
    starts = _document_starts(parts)
    doc_bytes = pc.binary_join(
        pa.ListArray.from_arrays(np.append(starts, len(parts)), parts["bytes"]), b""
    )
    texts = pa.array(
        [text.decode(errors="replace") for text in doc_bytes.to_pylist()], pa.string()
    )
    return pa.RecordBatch.from_struct_array(parts["kept"].take(starts)).append_column(
        "text", texts
    )
