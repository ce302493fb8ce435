"""Test that base rule counts are exact and the score is the trusted-to-raw multinomial log-likelihood ratio."""

import math
import re
from collections import Counter

import pytest

from loanprism.llm.quality_rules import score_documents
from tests.llm import brute_force
from tests.llm.corpora import frame, make_edge_case_documents, generate_text
from tests.support import get_final_plan, rows


def create_trusted_ids_df(spark, ids):
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")


def test_base_counts_match_reference_on_edge_cases(spark):
    documents = [
        *make_edge_case_documents(),
        (None, "no id"),
        (77, "#*$%&|<> [x]"),
        (77, "#*$%&|<> [x]"),
        (78, "a\r\na\n \n \na"),
    ]
    documents += [(100 + i, generate_text(i, i, vocabulary=3)) for i in range(60)]
    # The ten repeated words are exactly at the 20% threshold in the first text, and just above it in the second.
    documents += [
        (200 + n_filler, f"a b c d e {generate_text(9, n_filler)} a b c d e")
        for n_filler in (40, 39)
    ]
    result = rows(
        score_documents(frame(spark, documents), create_trusted_ids_df(spark, []))
    )
    expected = [
        (doc_id, *brute_force.evaluate_base_rules(text)) for doc_id, text in documents
    ]
    assert Counter(row[:7] for row in result) == Counter(expected)
    assert all(
        is_kept != failed and score == 0 for *_, failed, is_kept, score in result
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark, both_join_plans):
    documents = [(1, "a b a"), (2, "b c"), (3, "c c d"), (4, None)]
    ngrams = {
        doc_id: [*text.split(), *zip(text.split(), text.split()[1:])]
        for doc_id, text in documents[:3]
    }
    raw_counts = Counter(sum(ngrams.values(), []))
    trusted_counts = Counter(ngrams[1] + ngrams[2])
    prior = 2

    def compute_log_ratio(ngram) -> float:
        raw_prob = raw_counts[ngram] / raw_counts.total()
        return math.log(
            (trusted_counts[ngram] + prior * raw_prob)
            / (trusted_counts.total() + prior)
            / raw_prob
        )

    trusted_ids_df = create_trusted_ids_df(spark, [1, 2, 2, 9, None])
    result_df = score_documents(
        frame(spark, documents), trusted_ids_df, prior_per_bucket=prior / 2**16
    )
    expected = {
        doc_id: sum(map(compute_log_ratio, doc_ngrams)) / len(doc_ngrams)
        for doc_id, doc_ngrams in ngrams.items()
    } | {4: 0}
    assert dict(rows(result_df, "doc_id", "log_ratio")) == pytest.approx(expected)


def test_keeps_unlabelled_clean_texts_and_drops_junk_without_python_udfs(spark):
    clean = [(i, generate_text(i, 30 + i)) for i in range(300)]
    junk = [(i, generate_text(i, 120).replace(" ", "$$$ ")) for i in range(300, 340)]
    filtered_df = score_documents(
        frame(spark, clean + junk), create_trusted_ids_df(spark, range(0, 300, 2))
    ).where("kept")
    assert rows(filtered_df, "doc_id") == [(doc_id,) for doc_id, _ in clean]
    assert not re.search("Python|Arrow|Pandas", get_final_plan(filtered_df))
