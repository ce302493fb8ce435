"""Test how batch jobs update the loan book, including after interruptions and reruns."""

import logging
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, lit, when

from loanprism.models.classifiers import BoostingSettings
from loanprism.models.evaluation import select_model
from loanprism.models.training import standard_candidates
from loanprism.operators import kpis
from loanprism.plans import end_to_end, ingest, merging, reporting, scoring
from loanprism.queries import intake, modelling
from loanprism.queries import sql_fragments as sql
from loanprism.queries.workspace import unique_name
from loanprism.schemas import LOANS, RISK_SCORES
from loanprism.sources.store import StaleStoreError
from loanprism.sources.tables import read_table
from tests import brute_force
from tests.support import (
    GOOD_LINE,
    assert_matches_sql,
    day,
    reopen_store,
    rows,
    stopped_before_publishing,
    table,
)

QUICK_CANDIDATES = standard_candidates(BoostingSettings(trees=5))


@pytest.fixture
def odd(spark, odd_dir):
    return lambda name: read_table(spark, odd_dir, name)


def collect_loans_and_scores(book):
    current = reopen_store(book)
    return rows(current.loans), rows(current.risk_scores)


JOBS = {
    "ingest": lambda book, read: ingest.ingest_lines(
        book, read("applicant_lines"), read("code_book")
    ),
    "reload": lambda book, read: ingest.reload_applicants(
        book, read("applicants"), read("code_book")
    ),
    "append": lambda book, read: ingest.append_applicants(
        book, read("applicants"), read("code_book"), "batch 1"
    ),
    "train": lambda book, read: scoring.train_and_score(
        book, QUICK_CANDIDATES, day(200)
    ),
    "rescore": lambda book, read: scoring.rescore(book, read("saved_model"), day(200)),
    "score unscored": lambda book, read: scoring.score_unscored(
        book, read("saved_model"), day(200)
    ),
    "upsert": lambda book, read: merging.upsert_scores(book, read("score_feed")),
    "merge": lambda book, read: merging.merge_status_updates(
        book, read("status_updates")
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_is_atomic_and_idempotent(filled_book, odd, name):
    before = collect_loans_and_scores(filled_book)
    with stopped_before_publishing():
        JOBS[name](filled_book, odd)
    assert collect_loans_and_scores(filled_book) == before

    JOBS[name](reopen_store(filled_book), odd)
    after = collect_loans_and_scores(filled_book)
    JOBS[name](reopen_store(filled_book), odd)
    assert collect_loans_and_scores(filled_book) == after != before

    current = reopen_store(filled_book)
    assert (current.loans.schema, current.risk_scores.schema) == (LOANS, RISK_SCORES)
    if name in ("ingest", "reload"):
        assert after[1] == []
    elif name in ("append", "merge"):
        assert after[1] == before[1]
    else:
        assert after[0] == before[0]


@pytest.mark.parametrize("is_observed_twice", [False, True])
def test_ingest_reports_loaded_and_quarantined_rows(
    spark, book, code_book, monkeypatch, is_observed_twice
):
    if is_observed_twice:
        monkeypatch.setattr(Observation, "get", {"total_rows": 6})
    # Synthetic lines: a good loan, a default, one with an unknown purpose and outcome, and a malformed one.
    undecodable = GOOD_LINE.replace("A40", "A47").replace(" 35 ", " 71 ")[:-1] + "3"
    raw_lines = [GOOD_LINE, GOOD_LINE[:-1] + "2", undecodable, "junk"]
    lines = [
        {"line_id": line_id, "source_file": "f", "line_text": text}
        for line_id, text in enumerate(raw_lines)
    ]
    report = ingest.ingest_lines(
        book, table(spark, "applicant_lines", lines), code_book
    )
    assert (report.profile["total_rows"], report.rejected_lines) == (3, 1)
    assert [
        report.profile[key] for key in ("default_rate_text", "min_age", "max_age")
    ] == ["50.0%", 35, 71]
    assert report.missing_values == {"purpose": 1, "is_default": 1}
    assert report.stored == {
        "total_loans": 3,
        "total_defaults": 1,
        "default_rate_pct": Decimal("33.33"),
    }
    assert rows(book.read(ingest.QUARANTINE_TABLE), "line_no", "line_text") == [
        (4, "junk")
    ]


@pytest.mark.parametrize(
    "kept", ["false", "line_text LIKE '%,%'"], ids=["no lines", "wrong separator"]
)
def test_ingest_without_valid_lines_raises_and_preserves_book(filled_book, odd, kept):
    before = collect_loans_and_scores(filled_book)
    with pytest.raises(ingest.LoadError, match="left as it is"):
        ingest.ingest_lines(
            filled_book, odd("applicant_lines").where(kept), odd("code_book")
        )
    assert collect_loans_and_scores(filled_book) == before


def test_append_preserves_existing_loans_and_assigns_unique_ids(filled_book, odd):
    existing = rows(filled_book.loans)
    for _ in range(2):
        ingest.append_applicants(filled_book, odd("applicants"), odd("code_book"))
    stored = rows(filled_book.loans)
    assert stored[: len(existing)] == existing
    assert (
        len({loan[0] for loan in stored})
        == len(stored)
        == len(existing) + 2 * odd("applicants").count()
    )


def test_rescore_from_stale_snapshot_is_rejected_after_reload(filled_book, odd):
    JOBS["reload"](reopen_store(filled_book), odd)
    with pytest.raises(StaleStoreError):
        JOBS["rescore"](filled_book, odd)
    assert reopen_store(filled_book).risk_scores.isEmpty()


def test_scoring_job_scores_complete_loans_once_and_reports_metrics(
    filled_book, caplog
):
    with caplog.at_level(logging.INFO, "loanprism"):
        training, report = scoring.train_and_score(
            filled_book, QUICK_CANDIDATES, day(200)
        )
    complete = filled_book.loans.where(sql.IS_COMPLETE)
    assert rows(filled_book.risk_scores, "loan_id", "scored_at") == rows(
        complete.select("loan_id", lit(day(200)))
    )
    assert report.unscorable_loans == filled_book.loans.count() - complete.count() > 0
    assert report.tier_counts == {
        tier.risk_tier: tier.total_loans for tier in report.tier_check
    }
    assert training.aucs[training.winner] == max(training.aucs.values())
    assert len(training.class_reports) == 10
    assert all(
        fragment in caplog.text
        for fragment in ("test rows", "ROC-AUC", "weighted avg", "tier_counts")
    )


def test_model_selection_is_reproducible_from_stored_holdout_predictions(filled_book):
    runs = [JOBS["train"](filled_book, None) for _ in range(2)]
    expected = [
        (training.aucs["logistic"], training.aucs["boosting"], training.winner)
        for training, _ in runs
    ]
    assert [
        row[1:] for row in rows(select_model(filled_book.holdout_predictions))
    ] == expected
    holdout_ids = filled_book.holdout_predictions.select("loan_id").distinct()
    assert rows(holdout_ids) == rows(runs[0][1].scores.where("is_test"), "loan_id")


def test_scores_with_duplicate_loan_ids_are_not_published(filled_book, odd):
    with filled_book.change() as transaction:
        transaction.append("loans", filled_book.loans.where("loan_id < 1010"))
    before = collect_loans_and_scores(filled_book)
    with pytest.raises(ingest.LoadError, match="unique"):
        JOBS["rescore"](filled_book, odd)
    assert collect_loans_and_scores(filled_book) == before


def test_stored_scores_use_model_with_best_holdout_auc(spark, small_dir):
    loans = read_table(spark, small_dir, "loans").selectExpr(
        "loan_id", f"{sql.IS_DEFAULT} AS is_default"
    )
    result = (
        modelling.train_and_score_loans(spark, small_dir)
        .join(loans, "loan_id")
        .toPandas()
    )
    ((best_model, logistic_auc, boosting_auc),) = set(
        zip(result.model_name, result.auc_logistic, result.auc_boosting)
    )
    assert best_model == ("boosting" if boosting_auc >= logistic_auc else "logistic")
    holdout = result[result.is_test]
    stored_auc = brute_force.auc(holdout.is_default, holdout.default_probability)
    assert stored_auc == pytest.approx(max(logistic_auc, boosting_auc), abs=1e-3)
    bounds = {"Low": (0, 0.25), "Medium": (0.25, 0.5), "High": (0.5, 1)}
    assert all(
        group.between(*bounds[tier]).all()
        for tier, group in result.groupby("risk_tier").default_probability
    )


def test_score_unscored_preserves_existing_scores_and_counts_remaining_loans(
    filled_book, odd
):
    existing_scores = filled_book.risk_scores
    new_scores, unscored_count = JOBS["score unscored"](filled_book, odd)
    assert rows(filled_book.risk_scores) == rows(existing_scores.union(new_scores))
    assert (
        unscored_count
        == kpis.find_unscored_loans(filled_book.loans, filled_book.risk_scores).count()
        > 0
    )


def test_status_merge_changes_only_loan_status_and_quarantines_rejected_updates(
    spark, filled_book
):
    existing_loans = filled_book.loans
    updates = [
        {
            "update_id": 1,
            "loan_id": 1000,
            "loan_status": "Charged Off",
            "changed_at": day(2),
        },
        {
            "update_id": 2,
            "loan_id": 1000,
            "loan_status": "Fully Paid",
            "changed_at": day(1),
        },
        {
            "update_id": 3,
            "loan_id": 1000,
            "loan_status": "fully paid",
            "changed_at": day(3),
        },
        {"update_id": 4, "loan_id": 1000, "loan_status": "Fully Paid"},
        {
            "update_id": 5,
            "loan_id": 7,
            "loan_status": "Fully Paid",
            "changed_at": day(3),
        },
    ]
    merging.merge_status_updates(
        filled_book, table(spark, "status_updates", updates * 2)
    )
    expected_status = when(col("loan_id") == 1000, "Charged Off").otherwise(
        col("loan_status")
    )
    assert rows(filled_book.loans) == rows(
        existing_loans.withColumn("loan_status", expected_status)
    )
    rejected = rows(
        filled_book.read(merging.REJECTED_UPDATES_TABLE), "update_id", "reason"
    )
    assert rejected == [(3, "invalid"), (4, "invalid"), (5, "unknown_loan")]


def test_upsert_writes_returned_scores_and_quarantines_orphans(filled_book, odd):
    merged = JOBS["upsert"](filled_book, odd)
    assert rows(filled_book.risk_scores) == rows(merged.drop("change"))
    all_ids = (
        odd("risk_scores").select("loan_id").union(odd("score_feed").select("loan_id"))
    )
    orphans = filled_book.read(merging.ORPHAN_SCORES_TABLE).select("loan_id").distinct()
    assert rows(orphans) == rows(all_ids.subtract(odd("loans").select("loan_id"))) != []


def test_published_views_reflect_book_updates(spark, filled_book, odd):
    namespace = unique_name()

    def assert_views_are_current():
        book = reopen_store(filled_book)
        for name in kpis.VIEWS:
            published = spark.sql(f"SELECT * FROM {namespace}.{name}")
            assert rows(published) == rows(
                kpis.view(name, book.loans, book.risk_scores)
            )

    first_result = rows(reporting.publish_kpi_views(filled_book, namespace))
    assert rows(reporting.publish_kpi_views(filled_book, namespace)) == first_result
    for job in ("reload", "rescore", "append", "score unscored"):
        JOBS[job](reopen_store(filled_book), odd)
        assert_views_are_current()


def test_refresh_overwrites_report_datasets(filled_book, odd, store):
    for _ in range(2):
        overview = reporting.refresh_overview_page(filled_book, store)
        reporting.refresh_deep_dive_page(filled_book, store)
        detail = kpis.applicant_detail(filled_book.loans, filled_book.risk_scores)
        assert rows(store.read("applicant_table")) == rows(detail)
        for slicer in ("risk_tier", "purpose", "home_ownership"):
            slicer_values = store.read("slicer_values").where(col("slicer") == slicer)
            assert rows(slicer_values, "value", "total_loans") == rows(
                detail.groupBy(slicer).count()
            )
        for visual in ("cards", "tier_share", "purpose", "employment_length"):
            assert rows(store.read(visual)) == rows(
                overview.where(col("visual") == visual).drop("visual")
            )
        JOBS["rescore"](filled_book, odd)


def test_pipeline_resumes_from_incomplete_stage(book, odd):
    namespace = unique_name()

    def run_pipeline(lines, candidates, load_name="june"):
        codes = odd("code_book")
        end_to_end.ingest_score_and_publish(
            reopen_store(book), lambda: lines, codes, load_name, namespace, candidates
        )

    def fail_training(_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_pipeline(odd("applicant_lines"), {"logistic": fail_training})
    loans, scores = collect_loans_and_scores(book)
    assert loans and not scores

    # Pass no input lines, then also a failing model, so that rerunning a completed stage would raise.
    run_pipeline(None, QUICK_CANDIDATES)
    completed_state = collect_loans_and_scores(book)
    run_pipeline(None, {"logistic": fail_training})
    assert (
        collect_loans_and_scores(book) == completed_state
        and completed_state[0] == loans
        and completed_state[1]
    )

    run_pipeline(
        odd("applicant_lines").where("line_id > 1000"), QUICK_CANDIDATES, "july"
    )
    assert 0 < len(collect_loans_and_scores(book)[1]) < len(completed_state[1])


def test_pipeline_reports_accepted_lines_by_purpose(spark, small_dir):
    report = modelling.ingest_score_and_report(spark, small_dir)
    statement = f"""
        SELECT purpose, count(*) AS total_loans, {sql.EXPOSURE} AS total_exposure, {sql.DEFAULTS} AS total_defaults,
               {sql.DEFAULT_RATE} AS default_rate_pct
        FROM (SELECT *, {sql.IS_DEFAULT} AS is_default FROM ({intake.INGEST_APPLICANT_FILES_SQL}))
        WHERE {sql.IS_COMPLETE} GROUP BY purpose
    """
    assert_matches_sql(report.drop("avg_default_prob_pct"), statement, small_dir)
    bias_expr = "sum(total_loans * (avg_default_prob_pct - default_rate_pct)) / sum(total_loans)"
    assert abs(report.selectExpr(bias_expr).first()[0]) < 2


def test_empty_input_truncates_book_with_allow_empty(filled_book, odd):
    ingest.ingest_lines(
        filled_book, odd("applicant_lines").limit(0), odd("code_book"), allow_empty=True
    )
    assert collect_loans_and_scores(filled_book) == ([], [])


def test_writer_logs_view_refresh_failure(spark, filled_book, odd, caplog):
    filled_book.publish_views(namespace := unique_name())
    spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
    scoring.rescore(filled_book, odd("saved_model"))
    assert "publish them again" in caplog.text
