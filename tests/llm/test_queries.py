"""Test every corpus query against a reference implementation, on sample and empty tables."""

import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loanprism.llm import queries
from loanprism.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.corpora import (
    split_on_ascii_whitespace,
    make_edge_case_documents,
    sha256,
)
from tests.support import data_dir, rows


def read_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def documents(folder) -> list[tuple]:
    return read_rows(folder, "documents", "doc_id", "text")


def test_bpe_round_trip(spark, folder, documents, byte_tokenizer_path):
    expected = brute_force.compute_bpe_digests(
        documents, Tokenizer.from_file(byte_tokenizer_path)
    )
    assert rows(queries.bpe_round_trip(spark, folder)) == expected


def test_rule_based_quality(spark, folder, documents):
    result = rows(queries.rule_based_quality(spark, folder))
    assert [row[:7] for row in result] == [
        (doc_id, *brute_force.evaluate_base_rules(text)) for doc_id, text in documents
    ]
    assert not any(failed and kept for *_, failed, kept, _ in result)
    quality_by_id = dict(read_rows(folder, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (quality_by_id.get(doc_id), kept)
        for doc_id, *_, failed, kept, _ in result
        if not failed
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_near_duplicate_groups(spark, folder, documents):
    assert rows(
        queries.near_duplicate_groups(spark, folder)
    ) == brute_force.find_near_duplicates(documents, width=4)


def test_token_store_round_trip(spark, folder, documents, word_tokenizer_path):
    stored_tokens = brute_force.compute_stored_tokens(
        documents, Tokenizer.from_file(word_tokenizer_path), end_id=2
    )
    expected = [
        (doc_id, start, len(ids), brute_force.crc32(ids))
        for doc_id, start, ids in stored_tokens
    ]
    assert rows(queries.token_store_round_trip(spark, folder)) == expected


def test_source_mix(spark, folder, documents):
    source_by_id = dict(read_rows(folder, "documents", "doc_id", "source"))
    sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text in documents:
        sizes[source_by_id[doc_id]] += len(split_on_ascii_whitespace(text))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = brute_force.compute_source_targets(
        sizes, weights, total_share=1.5, max_repeats=2
    )
    result = queries.source_mix(spark, folder).collect()
    assert sorted(row.doc_id for row in result) == sorted(source_by_id)
    for row in result:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source], rel=1e-12),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[source] += row.taken
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            row.size for row in result if source_by_id[row.doc_id] == source
        )


def test_warc_round_trip(spark, folder):
    expected = brute_force.build_page_captures(
        read_rows(folder, "pages", "page_id", "html")
    )
    assert rows(queries.warc_round_trip(spark, folder)) == expected


def test_repeated_passages(spark, folder, documents):
    expected = [
        (*counts, sha256(text))
        for *counts, text in brute_force.without_repeats(documents, window=13)
    ]
    assert rows(queries.repeated_passages(spark, folder)) == expected


def test_quality_grades(spark, folder, documents):
    kept_by_id = dict(rows(queries.quality_grades(spark, folder), "doc_id", "kept"))
    labels = read_rows(folder, "labels", "doc_id", "quality", "toxic")
    assert len(kept_by_id) == len(documents)
    assert sum(
        kept_by_id[doc_id] == (quality and not toxic)
        for doc_id, quality, toxic in labels
    ) >= 0.97 * len(labels)


def test_exact_duplicate_groups(spark, folder, documents):
    max_id_by_text = {text: doc_id for doc_id, text in documents}
    group_sizes = Counter(text for _, text in documents)
    expected = [
        (
            doc_id,
            max_id_by_text[text],
            group_sizes[text],
            doc_id == max_id_by_text[text],
            sha256(text),
        )
        for doc_id, text in documents
    ]
    assert rows(queries.exact_duplicate_groups(spark, folder)) == expected


def test_stated_licenses(spark, folder, documents):
    notices = {
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "gnu general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    normalized = [
        (doc_id, " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""]))
        for doc_id, text in documents
    ]
    expected = [
        (doc_id, [name for name, notice in notices.items() if f" {notice} " in text])
        for doc_id, text in normalized
    ]
    assert (
        rows(queries.stated_licenses(spark, folder), "doc_id", "licenses") == expected
    )
    assert {name for _, names in expected for name in names} == set(notices)


@pytest.fixture(scope="module")
def empty_corpus(folder, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "labels", "pages"):
        pq.write_table(
            pq.read_table(f"{folder}/{table}.parquet")[:0],
            corpus_dir / f"{table}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", queries.QUERIES)
def test_empty_tables_give_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_cli_writes_query_output_and_help_lists_all_queries(
    spark, small_dir, tmp_path, capsys
):
    main(["exact_duplicate_groups", small_dir, output_path := str(tmp_path / "groups")])
    assert rows(spark.read.parquet(output_path)) == rows(
        queries.exact_duplicate_groups(spark, small_dir)
    )
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in queries.QUERIES)


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "repeated_passages", "exact_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, small_dir, tmp_path, name):
    sample = pq.read_table(f"{small_dir}/documents.parquet")
    edge_cases = [
        {"doc_id": -1 - i, "text": text}
        for i, (_, text) in enumerate(make_edge_case_documents()[:-3])
    ]
    documents = pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_cases, sample.schema)]
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = connection.register("documents", documents).sql(
            getattr(queries, f"{name.upper()}_SQL")
        )
        result = getattr(queries, name)(spark, str(tmp_path))
        assert (result.columns, rows(result)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )
