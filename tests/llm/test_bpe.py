"""Test that word-table encoding and join-based decoding match the tokenizers library."""

import json
import random

import pytest
from pyspark.sql.functions import col, length, transform
from tokenizers import Tokenizer

from loanprism.llm import bpe, word_table
from tests.llm.corpora import (
    split_on_ascii_whitespace,
    frame,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_final_plan, rows


@pytest.fixture(scope="module")
def tokenizer(byte_tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(byte_tokenizer_path)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("chunk_bytes", [200, word_table.CHUNK_BYTES])
def test_edge_case_documents_round_trip(
    spark, byte_tokenizer_path, tokenizer, chunk_bytes
):
    documents = [
        *make_edge_case_documents(),
        (None, "no id"),
        (None, None),
        (77, "twice"),
        (77, "twice"),
        (77, "same id"),
    ]
    encoded_df = bpe.encode(frame(spark, documents), byte_tokenizer_path, chunk_bytes)
    expected = [
        (doc_id, encode_text(tokenizer, text), text or "") for doc_id, text in documents
    ]
    decoded = rows(bpe.decode(encoded_df, byte_tokenizer_path, encoded_df.columns))
    assert sorted(decoded, key=repr) == sorted(expected, key=repr)


def test_pre_tokenization_matches_library_across_code_points(spark, tokenizer):
    characters = [
        chr(code_point)
        for code_point in [
            *range(0xD800),
            *range(0xE000, 0x33500),
            *range(0xE0000, 0xE0200),
        ]
    ]
    samples = [f"a{char}1{char}.{char} " for char in characters]
    texts = ["".join(samples[i : i + 2_000]) for i in range(0, len(samples), 2_000)]
    lengths = transform(bpe._split_words(col("text"), []), length)
    expected = [
        [
            end - start
            for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]
        for text in texts
    ]
    assert rows(frame(spark, list(enumerate(texts))).select("doc_id", lengths)) == list(
        enumerate(expected)
    )


def test_decode_matches_library_for_arbitrary_token_ids(
    spark, byte_tokenizer_path, tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "_BURST_BYTES", 100)
    rng = random.Random(1)
    # Random byte sequences are mostly invalid UTF-8, and id 50,257 is out of vocabulary.
    sequences = [
        [rng.randrange(256) for _ in range(rng.randrange(400))] for _ in range(200)
    ]
    sequences += [
        None,
        [],
        [50_256, 50_257, 64],
        [rng.randrange(50_257) for _ in range(200_000)],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(sequences), "doc_id long, ids array<int>"
    ).coalesce(2)
    expected = [
        (i, ids, tokenizer.decode(ids or [], skip_special_tokens=False))
        for i, ids in enumerate(sequences)
    ]
    assert (
        rows(bpe.decode(encoded_df, byte_tokenizer_path, encoded_df.columns))
        == expected
    )


def test_encodes_each_distinct_word_once_across_chunks(spark, tokenizer):
    documents = [
        (doc_id, "hot " * 20 + generate_text(doc_id, 40, vocabulary=300))
        for doc_id in range(60)
    ]
    call_count = spark.sparkContext.accumulator(0)

    def encode_as_length(_, word: bytes) -> list[int]:
        call_count.add(1)
        return [len(word)]

    encoded = word_table.encode_by_words(
        frame(spark, documents), tokenizer, encode_as_length, chunk_bytes=2_000
    )
    expected = [
        (doc_id, [len(word.encode()) for word in split_on_ascii_whitespace(text)])
        for doc_id, text in documents
    ]
    assert rows(encoded.documents()) == expected
    assert call_count.value == len(
        {word for _, text in documents for word in split_on_ascii_whitespace(text)}
    )


def test_shuffles_only_words_and_token_ids(spark, byte_tokenizer_path):
    encoded_df = bpe.encode(frame(spark, [(1, "a few words")]), byte_tokenizer_path)
    plan = get_final_plan(bpe.decode(encoded_df, byte_tokenizer_path))
    assert plan.count("- Exchange ") == 2 and "Bucketed: true" in plan


def test_ignores_truncation_and_padding_in_tokenizer_file(
    spark, byte_tokenizer_path, tokenizer, tmp_path
):
    fixed_length_tokenizer = Tokenizer.from_file(byte_tokenizer_path)
    fixed_length_tokenizer.enable_truncation(2)
    fixed_length_tokenizer.enable_padding(length=50)
    fixed_length_tokenizer.save(path := str(tmp_path / "limited.json"))
    text = generate_text(1, 5)
    assert rows(bpe.encode(frame(spark, [(1, text)]), path)) == [
        (1, encode_text(tokenizer, text))
    ]


def test_rejects_unsupported_tokenizers(
    spark, word_tokenizer_path, tokenizer, tmp_path
):
    config = json.loads(tokenizer.to_str())
    config["model"]["dropout"] = 0.1
    (dropout_path := tmp_path / "dropout.json").write_text(json.dumps(config))
    for path in (word_tokenizer_path, str(dropout_path)):
        with pytest.raises(ValueError):
            bpe.encode(frame(spark, []), path)
