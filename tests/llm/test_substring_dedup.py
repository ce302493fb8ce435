"""Anchor-based substring deduplication must match a brute-force comparison of all windows."""

import pytest

from loanprism.llm import substring_dedup
from loanprism.llm.substring_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpora import frame, make_edge_case_documents, generate_text
from tests.support import get_final_plan, rows

COLUMNS = ("doc_id", "n_words", "n_removed", "text")


@pytest.mark.parametrize("chunk_bytes", [1_500, substring_dedup.CHUNK_BYTES])
def test_removes_duplicates_at_any_offset_unless_shorter_than_window(
    spark, chunk_bytes
):
    documents = make_edge_case_documents()
    for offset in range(15):
        for length in (12, 13, 14, 60):
            passage = generate_text(1_000 * length + offset, length)
            doc_id = 100 + len(documents)
            documents += [
                (
                    doc_id,
                    f"{generate_text(doc_id, offset)} {passage} {generate_text(doc_id + 500, offset % 3)}",
                ),
                (
                    doc_id + 1,
                    f"{generate_text(doc_id + 1, offset % 4)}\n{passage.replace(' ', '  ')}",
                ),
            ]
    documents += [
        (
            i,
            f"{generate_text(i, i % 9)} {generate_text(7, 55)} {generate_text(i + 900, 5)}",
        )
        for i in range(2_000, 2_080)
    ]
    result = remove_duplicate_substrings(
        frame(spark, documents), window=13, chunk_bytes=chunk_bytes
    )
    assert rows(result, *COLUMNS) == brute_force.without_repeats(documents, window=13)


@pytest.mark.parametrize("window", [1, 2, 8, 13])
def test_matches_brute_force_on_two_word_vocabulary(spark, window):
    documents = [
        (doc_id, generate_text(doc_id, 5 * doc_id % 170, vocabulary=2))
        for doc_id in range(60)
    ]
    result = remove_duplicate_substrings(
        frame(spark, documents), window, chunk_bytes=800
    )
    assert rows(result, *COLUMNS) == brute_force.without_repeats(documents, window)


def test_duplicate_spans_are_maximal_and_only_match_lower_doc_ids(spark):
    documents = [
        (1, "a b c d e"),
        (1, "a b c d e"),
        (2, "x a b c d y c d e"),
        (3, "q r s q r s"),
        (None, "q r s t"),
    ]
    result = remove_duplicate_substrings(frame(spark, documents), window=3)
    assert [
        (row.doc_id, list(map(tuple, row.repeats)), row.text)
        for row in result.orderBy("doc_id").collect()
    ] == [
        (None, [(0, 3)], "t"),
        (1, [], "a b c d e"),
        (1, [], "a b c d e"),
        (2, [(1, 5), (6, 9)], "x y"),
        (3, [], "q r s q r s"),
    ]


def test_document_text_is_not_shuffled(spark):
    plan = get_final_plan(
        remove_duplicate_substrings(frame(spark, [(1, None), (2, " ")]))
    )
    assert plan.count("- Exchange ") == 4 and plan.count("Bucketed: true") == 3
