"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

A store is a folder with the following layout:

``dictionary.zdict``
    The dictionary, trained on the serialized ids of short documents, which compress poorly on their own.
``shard-00000.tokens``, ...
    ``MAGIC``, the dictionary's SHA-256 and then one frame per document, sorted by ``doc_id`` across shards.
    A frame stores the ids as little-endian uint16, or uint32 for larger vocabularies.
``index``
    A Parquet table with each document's ``shard``, byte ``offset`` and ``length``, ``n_tokens`` and global token
    offset (``start``). This allows random access to individual documents.
``manifest.json``
    The id type and the dictionary's hash. It is written last as a commit marker, so a store without it is incomplete.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, pmod, xxhash64
from tokenizers import Tokenizer

from loanprism import scratch
from loanprism.llm import bpe
from loanprism.llm.arrays import lengths_to_offsets
from loanprism.llm.chunks import split_into_chunks, stage_and_clean_up
from loanprism.llm.files import create_output_folder, open_reader, writing
from loanprism.llm.word_table import EncodedChunks, encode_by_words, load_tokenizer
from loanprism.operators.skew import get_shuffle_partitions
from loanprism.sources import filesystem

MAGIC = b"TOKZST01"

# Maximum length, in characters, of documents used to train the dictionary. Longer ones barely benefit from it.
SHORT_DOCUMENT = 4_000

_READ_BYTES = 4 << 20
_FRAME_SCHEMA = "doc_id long, n_tokens long, frame binary"
_INDEX_SCHEMA = (
    "doc_id long, shard int, offset long, length long, n_tokens long, start long"
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_bytes: int = 64 << 10,
    max_training_docs: int = 1_000,
    level: int = 3,
) -> None:
    """Tokenize every row, append ``end_id``, and write a token store to a new or empty ``folder``.

    The dictionary is trained on at most ``max_training_docs`` short documents. Null or empty text is stored as just
    ``end_id``, and long text is not truncated. Every row is stored: null ids sort first, and rows with the same id
    are ordered by frame bytes. Other columns are ignored, and empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    tokenizer = load_tokenizer(spark, tokenizer_path)
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    samples = [
        _serialize(
            tokenizer.encode(text, add_special_tokens=False).ids, end_id, id_type
        )
        for text in _sample_short_texts(docs, max_training_docs)
    ]
    dictionary = _train_dictionary(samples, dictionary_bytes)

    compress = partial(_compress_documents, dictionary, level, end_id, id_type)
    frames = stage_and_clean_up(
        spark,
        lambda: _encode(docs, tokenizer, tokenizer_path).map(compress, _FRAME_SCHEMA),
    )
    sorted_frames = frames.repartitionByRange(
        get_shuffle_partitions(spark), "doc_id"
    ).sortWithinPartitions("doc_id", "frame")
    index = scratch.stage(
        sorted_frames.mapInArrow(
            partial(_write_shard, folder, _shard_header(dictionary)), _INDEX_SCHEMA
        )
    )
    tokens_per_shard = dict(index.groupBy("shard").sum("n_tokens").collect())
    shard_starts = list(
        accumulate(
            (
                tokens_per_shard.get(shard, 0)
                for shard in range(max(tokens_per_shard, default=0))
            ),
            initial=0,
        )
    )
    index.withColumn(
        "start", col("start") + lit(shard_starts)[col("shard")]
    ).write.parquet(f"{folder}/index")

    with writing(f"{folder}/dictionary.zdict") as stream:
        stream.write(dictionary)
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    filesystem.create_text(spark, f"{folder}/manifest.json", json.dumps(manifest))


def read_token_store(
    spark: SparkSession, folder: str, index_filter: Column | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids``. If ``index_filter`` is given, read only the matching frames.

    Raise ``ValueError`` if the dictionary does not match the one used to write the store.
    """
    folder = filesystem.qualify_path(spark, folder)
    manifest = json.loads(filesystem.read_text(spark, f"{folder}/manifest.json"))
    with open_reader(f"{folder}/dictionary.zdict") as stream:
        dictionary = stream.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {folder} is not the one that its manifest names"
        )
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    filtered_index = (
        index if index_filter is None else index.filter(index_filter)
    ).withColumn("bytes", 4 * col("n_tokens"))
    # Repartition by shard: the index is so small that Spark would otherwise assign many shards to a single task.
    by_shard = filtered_index.repartitionById(
        get_shuffle_partitions(spark), "shard"
    ).sortWithinPartitions("shard", "offset")
    read_frames = partial(_read_frames, folder, dictionary, manifest["id_type"])
    return by_shard.mapInArrow(read_frames, "doc_id long, start long, ids array<int>")


def _encode(
    docs: DataFrame, tokenizer: Tokenizer, tokenizer_path: str
) -> EncodedChunks:
    """Encode each distinct word once if the tokenizer discards whitespace. Otherwise it must be byte-level BPE."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe_text = " ".join(["It's  a\ttest,\n12 (three)\r\n.\x0bx\x0cy ", *added_tokens])
    per_word_ids = [
        token_id
        for word in probe_text.encode().split()
        for token_id in _encode_word(tokenizer, word)
    ]
    if per_word_ids == tokenizer.encode(probe_text, add_special_tokens=False).ids:
        return encode_by_words(docs, tokenizer, _encode_word)
    return bpe.encode_chunks(docs, tokenizer_path)


def _encode_word(tokenizer: Tokenizer, word: bytes) -> list[int]:
    return tokenizer.encode(word.decode(), add_special_tokens=False).ids


def _serialize(ids: np.ndarray | list[int], end_id: int, id_type: str) -> bytes:
    return np.append(ids, end_id).astype(id_type).tobytes()


def _sample_short_texts(docs: DataFrame, max_samples: int) -> list[str]:
    """Sample up to ``max_samples`` short texts by id hash, oversampling because long texts are filtered out."""
    id_hash = xxhash64("doc_id")
    sampled_docs = docs.filter(
        pmod(id_hash, lit(max(docs.count() // (4 * max_samples), 1))) == 0
    )
    short_docs = sampled_docs.filter(length("text").between(1, SHORT_DOCUMENT))
    return [
        row.text
        for row in short_docs.orderBy(id_hash, "text").select("text").take(max_samples)
    ]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the concatenated samples if there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _compress_documents(
    dictionary: bytes, level: int, end_id: int, id_type: str, documents: pa.Table
) -> pa.Table:
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    id_lists = documents["ids"].combine_chunks()
    frames = [
        compressor.compress(_serialize(ids.values.to_numpy(), end_id, id_type))
        for ids in id_lists
    ]
    token_counts = id_lists.value_lengths().to_numpy().astype(np.int64) + 1
    return pa.table(
        {"doc_id": documents["doc_id"], "n_tokens": token_counts, "frame": frames}
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:05d}.tokens"


def _shard_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _write_shard(
    folder: str, header: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's frames to one shard and yield their index rows, with ``start`` relative to the shard."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    token_offset = 0
    with writing(_shard_path(folder, shard)) as stream:
        stream.write(header)
        for batch in chain([first_batch], batches):
            frames = batch["frame"].to_pylist()
            byte_offsets = stream.tell() + lengths_to_offsets(
                [len(frame) for frame in frames]
            )
            token_starts = token_offset + lengths_to_offsets(
                batch["n_tokens"].to_numpy()
            )
            stream.writelines(frames)
            token_offset = token_starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "offset": byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                    "n_tokens": batch["n_tokens"],
                    "start": token_starts[:-1],
                }
            )


def _read_frames(
    folder: str, dictionary: bytes, id_type: str, index: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header = _shard_header(dictionary)
    for _, entries in split_into_chunks(index, _READ_BYTES):
        ids = []
        for shard, shard_entries in groupby(entries.to_pylist(), itemgetter("shard")):
            with open_reader(_shard_path(folder, shard)) as stream:
                if stream.read(len(header)) != header:
                    raise ValueError(
                        f"{_shard_path(folder, shard)} was not written with this store's dictionary"
                    )
                for entry in shard_entries:
                    stream.seek(entry["offset"])
                    serialized = decompressor.decompress(stream.read(entry["length"]))
                    ids.append(np.frombuffer(serialized, id_type).astype(np.int32))
        documents = entries.select(["doc_id", "start"]).append_column(
            "ids", pa.array(ids, pa.list_(pa.int32()))
        )
        yield from documents.combine_chunks().to_batches()
