"""Tests for the incremental refresh and scorecard retraining, including reruns after an interruption."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest

from loanprism.models.classifiers import SingleClassError
from loanprism.models.features import LOAN_FEATURES
from loanprism.plans import refresh, renewal
from loanprism.queries import modelling, upkeep
from loanprism.queries import sql_fragments as sql
from loanprism.queries.workspace import unique_name
from loanprism.sources import filesystem
from loanprism.sources.tables import read_table, read_tables
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    data_dir,
    day,
    reopen_store,
    rows,
    run_sql,
    stopped_before_publishing,
    table,
)


def test_refresh_interrupted_after_each_stage_matches_uninterrupted_run(
    spark, filled_book, odd_dir
):
    batch = refresh.RefreshBatch(
        "june",
        *read_tables(spark, odd_dir, "status_updates", "score_feed", "applicants"),
    )
    refresh_args = (
        batch,
        *read_tables(spark, odd_dir, "code_book", "saved_model"),
        unique_name(),
        upkeep.RUN_TIME,
    )
    create_text = filesystem.create_text

    def commit_then_interrupt(*args):
        create_text(*args)
        raise InterruptedError

    with stopped_before_publishing():
        refresh.refresh_book(reopen_store(filled_book), *refresh_args)
    for _ in range(4):
        with mock.patch.object(
            filesystem, "create_text", commit_then_interrupt
        ), pytest.raises(InterruptedError):
            refresh.refresh_book(reopen_store(filled_book), *refresh_args)
    book = reopen_store(filled_book)
    tables_before_rerun = dict(book.tables)
    refresh.refresh_book(book, *refresh_args)
    assert book.tables == tables_before_rerun
    assert_matches_sql(
        refresh.get_refreshed_loans(book),
        upkeep.REFRESH_BOOK_INCREMENTALLY_SQL,
        odd_dir,
    )
    assert (
        book.view("vw_portfolio_overview").first().total_loans
        == book.risk_scores.count()
    )
    assert (
        not book.read("orphan_scores").isEmpty()
        and not book.read("rejected_updates").isEmpty()
    )


def test_challenger_matches_reference_fit_on_corrected_training_rows(spark):
    folder = data_dir("sf0.01")
    corrected_loans_sql = f"""
        SELECT * FROM loans
        JOIN (SELECT loan_id, {sql.IS_DEFAULT} AS is_default FROM ({upkeep.MERGE_STATUS_UPDATES_SQL}))
        USING (loan_id) WHERE {sql.IS_COMPLETE}
    """
    loans = run_sql(corrected_loans_sql, folder).to_pandas()
    result = (
        modelling.retrain_and_promote_scorecard(spark, folder)
        .toPandas()
        .merge(loans, validate="one_to_one")
    )
    design_matrix = pd.get_dummies(
        result[LOAN_FEATURES.names], columns=list(LOAN_FEATURES.categorical)
    )
    weights = brute_force.fit_logistic_regression(
        design_matrix[~result.is_test], result.is_default[~result.is_test]
    )
    assert (len(result), result.is_test.sum()) == (len(loans), -(-len(loans) // 5))
    assert (
        np.abs(
            result.probability_challenger
            - brute_force.predict_logistic_probabilities(design_matrix, weights)
        ).max()
        < 1e-3
    )

    test = result[result.is_test]
    champion_auc = brute_force.auc(test.is_default, test.probability_champion)
    challenger_auc = brute_force.auc(test.is_default, test.probability_challenger)
    assert (result.auc_champion[0], result.auc_challenger[0]) == pytest.approx(
        (champion_auc, challenger_auc)
    )
    assert set(result.is_promoted) == {challenger_auc > champion_auc}
    selected_probs = (
        result.probability_challenger
        if challenger_auc > champion_auc
        else result.probability_champion
    )
    assert list(result.risk_tier) == list(
        np.select(
            [selected_probs < 0.25, selected_probs < 0.5], ["Low", "Medium"], "High"
        )
    )


@pytest.mark.parametrize(
    ("champion_weight", "is_promoted"),
    [(-1.0, True), (1.0, False)],
    ids=["worse", "as good"],
)
def test_challenger_is_promoted_only_if_strictly_better(
    spark, book, champion_weight, is_promoted
):
    numeric_features = {"installment": 1, "open_accounts": 1, "loan_amount": 100}
    loans = [
        {"loan_id": i, "purpose": "risky" if i < 20 else "safe", **numeric_features}
        for i in range(60)
    ]
    charged_off_fields = {"loan_status": "Charged Off", "changed_at": day(1)}
    update_records = [
        {"update_id": i, "loan_id": i, **charged_off_fields} for i in range(20)
    ]
    updates = table(spark, "status_updates", update_records)
    champion = table(
        spark,
        "saved_model",
        [{"feature": "purpose", "category": "risky", "weight": champion_weight}],
    )
    with book.change() as txn:
        txn.replace("loans", table(spark, "loans", [*loans, {"loan_id": 60}]))
        txn.replace(renewal.APPROVED_MODEL_TABLE, champion)

    with stopped_before_publishing():
        renewal.retrain_scorecard(reopen_store(book), updates, "summer")
    assert rows(reopen_store(book).read(renewal.APPROVED_MODEL_TABLE)) == rows(champion)
    first_run, second_run = (
        rows(renewal.retrain_scorecard(reopen_store(book), updates, "summer"))
        for _ in range(2)
    )
    book.refresh()
    challenger = book.read(renewal.CHALLENGER_MODEL_TABLE)
    assert first_run == second_run and set(
        rows(challenger, "auc_challenger", "is_promoted")
    ) == {(1.0, is_promoted)}
    assert rows(book.read(renewal.APPROVED_MODEL_TABLE)) == rows(
        challenger if is_promoted else champion, *champion.columns
    )
    assert (
        rows(book.risk_scores, "loan_id", "risk_tier")
        == [(row[0], row[-1]) for row in first_run]
        and len(first_run) == 60
    )


def test_retraining_requires_champion_and_both_classes(spark, book, small_dir):
    updates = read_table(spark, small_dir, "status_updates")
    with pytest.raises(ValueError, match="no approved scorecard"):
        renewal.retrain_scorecard(book, updates, "summer")
    book.adopt(saved_model=f"{small_dir}/saved_model.parquet")
    with pytest.raises(SingleClassError):
        renewal.retrain_scorecard(book, updates, "summer")
