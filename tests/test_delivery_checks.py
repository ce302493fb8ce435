"""Missing input columns must be detected, and duplicate scores must not distort metrics."""

import pyarrow.parquet as pq
import pytest

from loanprism.operators.policy import approval_curve
from loanprism.operators.score_checks import tier_default_z_scores
from loanprism.queries import intake
from loanprism.sources.tables import MissingColumnsError
from tests import odd_tables
from tests.support import day, rows, table, write_tables


def test_table_with_missing_columns_reports_actual_shape_and_fails_to_load(
    spark, tmp_path, book
):
    folder = write_tables(tmp_path, odd_tables.build_tables())
    path = tmp_path / "loans.parquet"
    pq.write_table(
        pq.read_table(path).drop_columns(["loan_status", "dti", "term"]), path
    )
    assert (
        dict(rows(intake.table_shapes(spark, folder), "table_name", "column_count"))[
            "loans"
        ]
        == 19
    )
    with pytest.raises(MissingColumnsError, match="term, loan_status, dti"):
        intake.verify_load(spark, folder)
    with pytest.raises(MissingColumnsError):
        book.adopt(loans=str(path))


def test_duplicate_and_superseded_scores_do_not_affect_z_scores_or_approval_curve(
    spark,
):
    statuses = ["Charged Off", None, None, None, None] * 200
    loans = [
        {"loan_id": loan_id, "loan_amount": 10, "loan_status": status}
        for loan_id, status in enumerate(statuses)
    ]
    base_score = {"default_probability": 0.2, "risk_tier": "Low", "scored_at": day(1)}
    scores = [{"loan_id": loan_id, **base_score} for loan_id in range(1_000)]
    ignored_scores = [
        scores[0] | {"default_probability": value, "scored_at": day(offset)}
        for offset, value in ((0, 0.9), (2, -1))
    ]
    portfolio = table(spark, "loans", loans), table(
        spark, "risk_scores", scores + 100 * scores[:1] + ignored_scores
    )
    assert rows(tier_default_z_scores(*portfolio)) == [
        ("Low", 1_000, 200, pytest.approx(200), pytest.approx(0, abs=1e-9))
    ]
    assert [row[1:] for row in rows(approval_curve(*portfolio))] == [
        (1_000, 1, 10_000, 200, 2_000, 20)
    ]
