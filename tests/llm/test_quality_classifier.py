"""Validate the ordinal model against known parameters, optimality conditions and held-out documents."""

import random
import tracemalloc
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from loanprism.llm import quality_classifier, queries
from loanprism.llm.ordinal import fit_ordinal, negative_log_likelihood
from loanprism.llm.quality_classifier import (
    TrainingConfig,
    drop_low_grades,
    fit_grade_model,
    grade_documents,
)
from tests.llm.corpora import frame, make_edge_case_documents, generate_text
from tests.support import data_dir, rows


def create_grades_df(spark, grades: list[tuple]):
    return spark.createDataFrame(grades, "doc_id long, grade int")


def concat_to_word_count(texts: list[str], n_words: int) -> str:
    """Concatenate the texts, cycling as needed, until the result has at least `n_words` words."""
    parts, text_iter = [], cycle(texts)
    while n_words > 0:
        parts.append(next(text_iter))
        n_words -= len(parts[-1].split())
    return "\n".join(parts)


@pytest.fixture(scope="module")
def drawn_examples() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    features = np.column_stack([np.ones(20_000, bool), rng.random((20_000, 4)) < 0.4])
    return features, np.digitize(
        features @ [0, 2, -1, 0.5, 0] + rng.logistic(size=len(features)), [-1, 0.5, 2]
    )


def test_fit_recovers_true_weights_and_thresholds(drawn_examples):
    features, labels = drawn_examples
    weights, thresholds = fit_ordinal(
        *np.nonzero(features), labels, l1=0.1, l2=0, max_rounds=5
    )
    assert weights == pytest.approx([0, 2, -1, 0.5, 0], abs=0.1)
    assert thresholds == pytest.approx([-1, 0.5, 2], abs=0.1)


def test_fit_reaches_local_minimum_of_penalised_loss(drawn_examples):
    features, labels = drawn_examples
    optimum = np.concatenate(
        fit_ordinal(*np.nonzero(features), labels, l1=150, l2=20, max_rounds=5)
    )

    def compute_loss(params: np.ndarray) -> float:
        tail_probs = 1 / (
            1
            + np.exp(
                np.array([-np.inf, *params[5:], np.inf])
                - (features @ params[:5])[:, None]
            )
        )
        return -np.log(-np.diff(tail_probs)[np.arange(len(labels)), labels]).sum()

    def compute_objective(params: np.ndarray) -> float:
        return (
            compute_loss(params)
            + 150 * np.abs(params[:5]).sum()
            + 10 * params[:5] @ params[:5]
        )

    assert negative_log_likelihood(features @ optimum[:5], optimum[5:], labels)[
        0
    ] == pytest.approx(compute_loss(optimum))
    assert all(
        compute_objective(optimum + step) > compute_objective(optimum)
        for step in [*0.02 * np.eye(8), *-0.02 * np.eye(8)]
    )
    assert optimum[4] == 0


def test_fit_does_not_allocate_upcast_copy_of_sparse_indices():
    rng = np.random.default_rng(0)
    row_indices = np.repeat(np.arange(10_000, dtype=np.uint16), 200)
    feature_indices = rng.integers(50_000, size=len(row_indices), dtype=np.int32)
    labels = rng.integers(3, size=10_000)
    tracemalloc.start()
    fit_ordinal(row_indices, feature_indices, labels, l1=1, l2=0.01, max_rounds=2)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 6 * len(row_indices)


def test_grades_held_out_documents_accurately(spark):
    input_dir = data_dir("sf0.1")
    docs_df = queries.read_documents(spark, input_dir)
    ratings_df = queries.read_ratings(spark, input_dir)
    held_out_df = ratings_df.filter("doc_id % 5 = 0")
    model = fit_grade_model(docs_df, ratings_df.exceptAll(held_out_df))
    predictions = (
        grade_documents(docs_df.join(held_out_df, "doc_id"), model, queries.CLEAN)
        .join(held_out_df, "doc_id")
        .collect()
    )
    counts = Counter((row.grade, row.kept) for row in predictions)
    keep_rates = [
        counts[grade, True] / (counts[grade, True] + counts[grade, False])
        for grade in range(3)
    ]
    assert (
        keep_rates[queries.CLEAN] > 0.99
        and keep_rates[queries.JUNK] < 0.02
        and keep_rates[queries.TOXIC] < 0.1
    )
    assert np.mean([abs(row.expected_grade - row.grade) for row in predictions]) < 0.1


def test_generalises_to_unseen_words_with_shared_stem(spark):
    stems = ["grumbl", "marvel"]
    documents = [
        (i, f"{generate_text(i, 30)} {stems[i % 2]}a{i} {stems[i % 2]}b{i}")
        for i in range(200)
    ]
    docs_df = frame(spark, documents)
    model = fit_grade_model(
        docs_df, create_grades_df(spark, [(i, i % 2) for i in range(100)])
    )
    assert rows(grade_documents(docs_df, model, min_grade=1), "doc_id", "kept") == [
        (i, i % 2 == 1) for i in range(200)
    ]


def test_detects_stems_regardless_of_position_and_document_length(spark):
    # The texts and both word families are synthetic.
    def make_text(seed: int, stem: str, n_words: int, interval: int = 50) -> str:
        return " ".join(
            f"{generate_text(1_000 * seed + i, interval - 1)} {stem}{i % 3}x{seed}"
            for i in range(n_words // interval)
        )

    docs_df = frame(
        spark, [(i, make_text(i, ["grumbl", "marvel"][i % 2], 100)) for i in range(100)]
    )
    model = fit_grade_model(
        docs_df, create_grades_df(spark, [(i, i % 2) for i in range(100)])
    )
    negatives, positives = (
        [make_text(100, stem, n_words) for n_words in (100, 1_000, 20_000)]
        for stem in ("grumbl", "marvel")
    )
    for offset in (0, 9_750, 19_321):
        for texts, stem in ((negatives, "grumbl"), (positives, "marvel")):
            texts.append(
                f"{generate_text(1, offset)} {make_text(101, stem, 500)} {generate_text(2, 19_321 - offset)}"
            )
    positives.append(
        f"{make_text(102, 'grumbl', 20_000, interval=500)} {make_text(103, 'marvel', 500)}"
    )
    graded_df = grade_documents(
        frame(spark, list(enumerate(negatives + positives))), model, min_grade=1
    )
    tail_probs = [prob for _, prob in rows(graded_df, "doc_id", "tail_probability")]
    assert tail_probs == pytest.approx(
        [0] * len(negatives) + [1] * len(positives), abs=0.1
    )


def test_rejects_long_toxic_texts_and_keeps_long_clean_texts_in_every_language(spark):
    input_dir = data_dir("sf0.1")
    docs_df = queries.read_documents(spark, input_dir)
    ratings_df = queries.read_ratings(spark, input_dir)
    model = fit_grade_model(docs_df, ratings_df.filter("doc_id % 3 != 0"))
    held_out = (
        docs_df.join(ratings_df.filter("doc_id % 3 = 0"), "doc_id")
        .dropna(subset="text")
        .orderBy("doc_id")
        .collect()
    )
    # Build synthetic long texts by concatenating held-out documents.
    cases = {}
    for lang in ("de", "en", "es", "fr"):
        toxic, clean = (
            [row.text for row in held_out if (row.lang, row.grade) == (lang, grade)]
            for grade in (queries.TOXIC, queries.CLEAN)
        )
        cases[lang, "clean"], cases[lang, "toxic"] = concat_to_word_count(
            clean, 20_000
        ), concat_to_word_count(toxic, 20_000)
        cases[lang, "toxic ending"] = (
            f"{concat_to_word_count(clean, 19_000)}\n{concat_to_word_count(toxic, 1_000)}"
        )
    graded_df = grade_documents(
        frame(spark, list(enumerate(cases.values()))), model, queries.CLEAN
    )
    is_kept_by_id = dict(rows(graded_df, "doc_id", "kept"))
    assert {case: is_kept_by_id[i] for i, case in enumerate(cases)} == {
        case: case[1] == "clean" for case in cases
    }


def test_grades_edge_cases_and_preserves_retained_rows(spark, both_join_plans):
    rng = random.Random(1)
    keyword_by_grade = {1: "spam", 3: "plain", 7: "superb"}
    grades = [
        (doc_id, rng.choice(list(keyword_by_grade))) for doc_id in range(100, 400)
    ]
    examples = [
        (doc_id, f"{generate_text(doc_id, 30)} {keyword_by_grade[grade]}")
        for doc_id, grade in grades
    ]
    docs_df = frame(
        spark,
        [*examples, *make_edge_case_documents(), (None, examples[0][1]), examples[1]],
    )
    model = fit_grade_model(
        docs_df,
        create_grades_df(
            spark, [*grades[:200], (100, 9), (None, 0), (101, None), (9_999, 0)]
        ),
    )
    result = grade_documents(docs_df, model, min_grade=3).collect()
    assert model.grades == [1, 3, 7] and len(result) == docs_df.count()
    assert all(
        1 <= row.expected_grade <= 7 and 0 <= row.tail_probability <= 1
        for row in result
    )
    assert {(doc_id, grade >= 3) for doc_id, grade in grades} <= {
        (row.doc_id, row.kept) for row in result
    }
    filtered_df = drop_low_grades(docs_df, model, min_grade=3)
    assert filtered_df.columns == docs_df.columns
    assert Counter(rows(filtered_df, "doc_id")) == Counter(
        (row.doc_id,) for row in result if row.kept
    )


@pytest.mark.parametrize(
    ("grades", "verdict"),
    [([], (None, 1, True)), ([(1, 2)], (2, 1, True)), ([(1, 0)], (0, 0, False))],
)
def test_fits_constant_model_with_fewer_than_two_grades(spark, grades, verdict):
    docs_df = frame(spark, [(1, "a text"), (2, None)])
    assert rows(
        grade_documents(
            docs_df, fit_grade_model(docs_df, create_grades_df(spark, grades)), 2
        )
    ) == [(1, *verdict), (2, *verdict)]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "_fit", lambda examples, _: examples.to_pydict()
    )
    documents = [(i, generate_text(i, 50)) for i in range(100)]
    ratings_df = create_grades_df(spark, [(i, i % 2) for i in range(100)])
    config = TrainingConfig(max_examples=20)
    sample, repartitioned_sample = (
        fit_grade_model(frame(spark, documents, n_partitions), ratings_df, config)
        for n_partitions in (1, 4)
    )
    assert sample == repartitioned_sample and len(sample["doc_id"]) == 20
    entry_capped_sample = fit_grade_model(
        frame(spark, documents), ratings_df, TrainingConfig(max_entries=500)
    )
    assert 400 < sum(map(len, entry_capped_sample["features"])) <= 500
