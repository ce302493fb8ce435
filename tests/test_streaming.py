"""Streaming results must be correct after every micro-batch, regardless of arrival order and across restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from loanprism import scratch
from loanprism.book import LoanBook
from loanprism.plans import ingest
from loanprism.queries import streams
from loanprism.sources.store import TableStore
from loanprism.sources.tables import read_tables
from loanprism.streaming import alerts, intake, sink, summaries
from loanprism.streaming.jobs import STREAMS
from tests import odd_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    day,
    local_path,
    reopen_store,
    rows,
    stopped_after_publishing,
    stopped_before_publishing,
    work_done,
    write_tables,
)

# For each stream: a function that reads its output, and the reference SQL that the output must match.
RESULTS = {
    "loans": (
        lambda book: book.loans.select(streams.FILLED_LOAN_COLUMNS),
        streams.STREAM_INGEST_LINES_SQL,
    ),
    "applicant-scores": (
        lambda store: store.read(intake.APPLICANT_SCORES),
        streams.STREAM_SCORE_APPLICANTS_SQL,
    ),
    "daily-intake": (
        lambda store: store.read(intake.DAILY_INTAKE),
        streams.STREAM_DAILY_INTAKE_SQL,
    ),
    "tier-summary": (
        lambda store: store.read(summaries.TIER_SUMMARY),
        streams.STREAM_TIER_SUMMARY_SQL,
    ),
    "purpose-summary": (
        lambda store: store.read(summaries.PURPOSE_SUMMARY),
        streams.STREAM_DEFAULT_BY_PURPOSE_SQL,
    ),
    "alerts": (alerts.current_alerts, streams.STREAM_HIGH_RISK_ALERTS_SQL),
}


class LandingZone:
    """An input folder that receives a streaming job's source table one file at a time."""

    def __init__(self, folder: Path, stream_name: str, book: TableStore):
        self.job, self.book = STREAMS[stream_name], book
        self.result, self.statement = RESULTS[stream_name]
        self.tables = odd_tables.build_tables()
        self.folder = write_tables(
            folder, {name: self.tables[name] for name in self.job.static}
        )
        self.arrivals = folder / f"{self.job.source}.parquet"
        self.arrivals.mkdir()

    def deliver(self, records: list[dict]) -> None:
        """Add a source file with an atomic rename, so a running stream never reads a partial file."""
        staging_path = self.arrivals.with_name("draft")
        pq.write_table(make_arrow_table(self.job.source, list(records)), staging_path)
        staging_path.rename(
            self.arrivals / f"{len(list(self.arrivals.iterdir()))}.parquet"
        )

    def catch_up(self) -> DataFrame:
        """Restart the job, process pending files one per micro-batch, and return the stored output."""
        self.job.start(
            self.folder, reopen_store(self.book), batch_bytes=1
        ).awaitTermination()
        return self.result(reopen_store(self.book))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_processes_rows_exactly_once(book, tmp_path, monkeypatch, name):
    monkeypatch.setattr(sink, "FOLD_AFTER", 3)
    landing_zone = LandingZone(tmp_path, name, book)
    batches = np.array_split(landing_zone.tables[landing_zone.job.source], 5)

    landing_zone.deliver(batches[0])
    assert_matches_sql(
        landing_zone.catch_up(), landing_zone.statement, landing_zone.folder
    )

    for records, inject_failure in (
        (batches[1], stopped_before_publishing),
        (batches[2], stopped_after_publishing),
    ):
        landing_zone.deliver(records)
        with inject_failure(StreamingQueryException):
            landing_zone.catch_up()
        assert_matches_sql(
            landing_zone.catch_up(), landing_zone.statement, landing_zone.folder
        )

    for records in (batches[3], [], batches[4]):
        landing_zone.deliver(records)
    assert_matches_sql(
        landing_zone.catch_up(), landing_zone.statement, landing_zone.folder
    )
    assert all(
        len(table.folders) <= sink.FOLD_AFTER
        for table in reopen_store(book).tables.values()
    )


def test_running_stream_picks_up_new_files_and_continues_after_compaction(
    book, tmp_path
):
    landing_zone = LandingZone(tmp_path, "loans", book)
    query = landing_zone.job.start(
        landing_zone.folder, reopen_store(book), every="200 milliseconds"
    )
    try:
        for records in np.array_split(landing_zone.tables["applicant_lines"], 3):
            landing_zone.deliver(records)
            # The first call can return after a trigger that listed the folder just before the file arrived.
            for _ in range(2):
                query.processAllAvailable()
            reopen_store(book).compact()
            assert_matches_sql(
                landing_zone.result(reopen_store(book)),
                landing_zone.statement,
                landing_zone.folder,
            )
    finally:
        query.stop()


def test_every_streamed_line_is_loaded_or_quarantined(book, tmp_path):
    landing_zone = LandingZone(tmp_path, "loans", book)
    lines = landing_zone.tables["applicant_lines"]
    landing_zone.deliver(lines)
    ids = (
        landing_zone.catch_up()
        .select("loan_id")
        .union(reopen_store(book).read(intake.STREAM_QUARANTINE).select("line_id"))
    )
    assert rows(ids) == sorted((line["line_id"],) for line in lines)


def test_late_score_can_update_retract_and_restore_alert(spark, book, tmp_path):
    landing_zone = LandingZone(tmp_path, "alerts", book)
    scratch_folder = local_path(scratch.ensure_checkpoint_folder(spark))
    folders_before = set(scratch_folder.iterdir())

    def ingest_and_get_alerts(*scores):
        landing_zone.deliver(
            [
                {
                    "score_id": day_num,
                    "loan_id": 1,
                    "scored_at": day(day_num),
                    "risk_tier": tier,
                }
                for day_num, tier in scores
            ]
        )
        return rows(landing_zone.catch_up(), "score_id", "previous_tier")

    assert ingest_and_get_alerts((9, "High")) == []
    assert ingest_and_get_alerts((1, "Low")) == [(9, "Low")]
    assert ingest_and_get_alerts((2, "Medium"), (1, "Low")) == [(9, "Medium")]
    assert ingest_and_get_alerts((3, "High")) == [(3, "Medium")]
    assert ingest_and_get_alerts((4, "Low"), (9, "High")) == [(3, "Medium"), (9, "Low")]
    assert set(scratch_folder.iterdir()) == folders_before


def test_tier_summary_handles_emptied_tiers_and_null_exposure(book, tmp_path):
    landing_zone = LandingZone(tmp_path, "tier-summary", book)
    write_tables(
        tmp_path, {"loans": [{"loan_id": 1, "loan_amount": 100}, {"loan_id": 2}]}
    )

    def ingest_and_get_summary(day_num, tier_by_loan):
        landing_zone.deliver(
            [
                {
                    "score_id": 10 * day_num + loan_id,
                    "loan_id": loan_id,
                    "scored_at": day(day_num),
                    "risk_tier": tier,
                }
                for loan_id, tier in tier_by_loan.items()
            ]
        )
        return rows(
            landing_zone.catch_up(), "risk_tier", "total_loans", "total_exposure"
        )

    assert ingest_and_get_summary(1, {1: "Low", 2: "Low"}) == [("Low", 2, 100)]
    assert ingest_and_get_summary(2, {1: "High"}) == [
        ("High", 1, 100),
        ("Low", 1, None),
    ]
    assert ingest_and_get_summary(3, {2: "High"}) == [("High", 2, 100)]


@pytest.mark.parametrize(
    "other_load", [ingest.reload_applicants, ingest.append_applicants]
)
@pytest.mark.parametrize("has_streamed", [False, True])
def test_stream_rejects_book_with_loans_from_another_source(
    spark, book, tmp_path, odd_dir, other_load, has_streamed
):
    landing_zone = LandingZone(tmp_path, "loans", book)
    first_batch, second_batch = np.array_split(
        landing_zone.tables["applicant_lines"], 2
    )
    if has_streamed:
        landing_zone.deliver(first_batch)
        landing_zone.catch_up()
    other_load(
        reopen_store(book), *read_tables(spark, odd_dir, "applicants", "code_book")
    )
    version = reopen_store(book).version
    landing_zone.deliver(second_batch)
    with pytest.raises(StreamingQueryException, match="from another source"):
        landing_zone.catch_up()
    assert reopen_store(book).version == version


def test_stream_rejects_mismatched_store_and_checkpoint(spark, book, tmp_path):
    landing_zone = LandingZone(tmp_path, "loans", book)
    first_batch, second_batch, third_batch = np.array_split(
        landing_zone.tables["applicant_lines"], 3
    )
    landing_zone.deliver(first_batch)
    landing_zone.catch_up()
    backup = shutil.copytree(
        local_path(book.root),
        tmp_path / "backup",
        ignore=shutil.ignore_patterns("_streams"),
    )
    landing_zone.deliver(second_batch)
    landing_zone.catch_up()

    landing_zone.deliver(third_batch)
    landing_zone.book = LoanBook(spark, str(backup))
    with pytest.raises(sink.CheckpointMismatchError):
        landing_zone.catch_up()
    shutil.copytree(local_path(book.root) / "_streams", backup / "_streams")
    with pytest.raises(
        StreamingQueryException, match="does not match the stored tables"
    ):
        landing_zone.catch_up()


@pytest.mark.parametrize("name", ["tier-summary", "purpose-summary", "alerts"])
def test_small_batch_cost_does_not_scale_with_state_size(spark, tmp_path, name):
    def make_events(loan_ids: range, day_num: int) -> list[dict]:
        if name == "purpose-summary":
            status_fields = {"changed_at": day(day_num), "loan_status": "Fully Paid"}
            return [
                {
                    "update_id": 2 * loan_id + day_num,
                    "loan_id": loan_id,
                    **status_fields,
                }
                for loan_id in loan_ids
            ]
        score_fields = {"scored_at": day(day_num), "risk_tier": "Low"}
        return [
            {"score_id": 2 * loan_id + day_num, "loan_id": loan_id, **score_fields}
            for loan_id in loan_ids
        ]

    def count_rows_read_and_shuffled(num_loans: int) -> int:
        (folder := tmp_path / str(num_loans)).mkdir()
        landing_zone = LandingZone(folder, name, LoanBook(spark, str(folder / "book")))
        write_tables(
            folder, {"loans": [{"loan_id": loan_id} for loan_id in range(num_loans)]}
        )
        landing_zone.deliver(make_events(range(num_loans), day_num=0))
        landing_zone.catch_up()
        landing_zone.deliver(
            make_events(range(0, num_loans, num_loans // 10), day_num=1)
        )
        with work_done(spark) as stage_metrics:
            result = landing_zone.catch_up()
        assert_matches_sql(result, landing_zone.statement, landing_zone.folder)
        return sum(map(sum, stage_metrics))

    small_state_cost = count_rows_read_and_shuffled(2_000)
    large_state_cost = count_rows_read_and_shuffled(20_000)
    assert 10 <= large_state_cost <= 1.5 * small_state_cost < 500


def test_alerts_are_correct_when_dense_histories_arrive_out_of_order(book, tmp_path):
    rng = np.random.default_rng(4)
    landing_zone = LandingZone(tmp_path, "alerts", book)
    scores = [
        {
            "score_id": i,
            "loan_id": i % 12,
            "scored_at": day(int(rng.integers(9))),
            "risk_tier": tier,
        }
        for i, tier in enumerate(rng.choice(["Low", "High"], 90))
    ]
    for records in np.array_split(rng.permutation(scores + scores[:15]), 7):
        landing_zone.deliver(records)
    assert_matches_sql(
        landing_zone.catch_up(), landing_zone.statement, landing_zone.folder
    )
