"""Test that each pipeline stage receives the output of the previous stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loanprism import scratch
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, make_edge_case_documents, sha256
from tests.support import rows


@pytest.fixture
def outputs(monkeypatch) -> list[pa.Table]:
    """Capture the input of each stage during a pipeline run."""
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, df, input_dir: stage_inputs.append(df.toArrow()) or stage(
            spark, df, input_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_each_stage_consumes_full_output_of_previous_stage(
    spark, small_dir, tmp_path, outputs, byte_tokenizer_path
):
    sample, labels = (
        pq.read_table(f"{small_dir}/{name}.parquet") for name in ("documents", "labels")
    )
    edge_cases = [
        {"doc_id": 1_000 + i, "text": text}
        for i, (_, text) in enumerate(make_edge_case_documents())
    ] + [{"text": "no id"}]
    documents = pa.concat_tables(
        [sample, sample[:20], pa.Table.from_pylist(edge_cases, sample.schema)]
    )
    for name in CONFLICTING_COLUMN_NAMES:
        documents = documents.append_column(name, documents["lang"])
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")

    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert all(table.column_names == documents.column_names for table in outputs)
    raw, filtered, exact_deduped, near_deduped, mixed = (
        [tuple(row.values())[:2] for row in table.to_pylist()] for table in outputs
    )

    retained_ids = {doc_id for doc_id, _ in filtered}
    assert set(filtered) < set(raw)
    assert all(
        row["doc_id"] in retained_ids
        for row in labels.to_pylist()
        if row["quality"] and not row["toxic"]
    )
    assert not any(
        row["doc_id"] in retained_ids
        for row in labels.to_pylist()
        if not row["quality"]
    )
    rows_with_id = sorted(row for row in set(filtered) if row[0] is not None)
    expected_unique = sorted(
        {text or "": (doc_id, text) for doc_id, text in reversed(rows_with_id)}.values()
    )
    assert sorted(
        row for row in exact_deduped if row[0] is not None
    ) == expected_unique and len(expected_unique) < len(rows_with_id)
    root_ids = [
        doc_id
        for doc_id, *_, is_kept in brute_force.find_near_duplicates(
            expected_unique, width=5
        )
        if is_kept
    ]
    assert sorted(doc_id for doc_id, _ in near_deduped) == root_ids and len(
        root_ids
    ) < len(expected_unique)
    assert set(mixed) < set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    tokenizer = Tokenizer.from_file(byte_tokenizer_path)
    assert rows(tokens_df, "doc_id", "ids", "decoded_sha256") == sorted(
        (doc_id, tokenizer.encode(text or "").ids, sha256(text or ""))
        for doc_id, text in mixed
    )


def test_empty_corpus_produces_no_tokens(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    with scratch.scope():
        assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
