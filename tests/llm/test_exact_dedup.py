"""Test that sort-based deduplication is exact, even when duplicate groups span range partition boundaries."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from loanprism import scratch
from loanprism.llm import exact_dedup
from loanprism.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    ignoring_case_and_spacing,
)
from tests.llm.corpora import frame, make_edge_case_documents, generate_text, sha256
from tests.support import get_final_plan, rows

# A third of the rows share the same text, and the rest differ from it only by a suffix.
SKEWED_CORPUS = [
    (i, generate_text(0, 50) + ("" if i % 3 == 0 else f" {i % 250}"))
    for i in range(100, 1_000)
]


def expected_groups(documents: list[tuple], select_keep_id=min) -> list[tuple]:
    ids_by_text = {}
    for doc_id, text in documents:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return sorted(
        (
            doc_id,
            select_keep_id(group),
            len(group),
            doc_id == select_keep_id(group),
            sha256(text),
        )
        for text, group in ids_by_text.items()
        for doc_id in group
    )


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_reference(spark, both_join_plans, keep, pick):
    documents = make_edge_case_documents() + SKEWED_CORPUS
    assert rows(
        find_exact_duplicates(frame(spark, documents), keep=keep)
    ) == expected_groups(documents, pick)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_content_key", lambda content: lit("same"))
    assert rows(find_exact_duplicates(frame(spark, SKEWED_CORPUS))) == expected_groups(
        SKEWED_CORPUS
    )


def test_splits_hot_key_across_partitions_without_python_udfs(spark, monkeypatch):
    staged_dfs, original_stage = [], scratch.stage
    monkeypatch.setattr(
        scratch, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    result_df = find_exact_duplicates(frame(spark, SKEWED_CORPUS))
    partition_sizes = Counter(run_id >> 40 for (run_id,) in rows(staged_dfs[0], "run"))
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 200
    assert not any(
        re.search("Python|Arrow|Pandas", get_final_plan(df))
        for df in [*staged_dfs, result_df]
    )


def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark):
    documents = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c")]
    assert rows(
        find_exact_duplicates(frame(spark, documents)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (None, 1, 3, False),
        (1, 1, 1, True),
        (1, 1, 3, False),
        (1, 1, 3, True),
    ]


def test_normalisation_does_not_modify_retained_rows(spark):
    docs_df = frame(
        spark,
        [(1, " Two\tWords"), (2, "two words"), (3, None), (4, " "), (5, "two, words")],
    )
    deduped_df = drop_exact_duplicates(docs_df, ignoring_case_and_spacing)
    assert deduped_df.columns == docs_df.columns and rows(deduped_df) == rows(
        docs_df.where("doc_id IN (1, 3, 5)")
    )
