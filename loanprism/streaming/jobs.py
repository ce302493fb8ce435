"""Registry of streaming jobs and the input tables each one reads from a data folder."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from loanprism.sources.store import TableStore
from loanprism.sources.tables import DEFAULT_BATCH_BYTES, read_table, stream_table
from loanprism.streaming import alerts, intake, summaries


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition.

    ``track`` takes the ``source`` table as a stream, then the ``static`` tables, a store and a trigger interval.
    Jobs that keep the static tables in state set ``in_state`` and receive them as streams that emit all rows in
    the first micro-batch.
    """

    track: Callable[..., StreamingQuery]
    source: str
    static: tuple[str, ...] = ()
    in_state: bool = False

    def start(
        self,
        data_dir: str,
        store: TableStore,
        every: str | None = None,
        batch_bytes: int = DEFAULT_BATCH_BYTES,
    ) -> StreamingQuery:
        stream = stream_table(store.spark, data_dir, self.source, batch_bytes)
        read_static = (
            partial(stream_table, batch_bytes=None) if self.in_state else read_table
        )
        return self.track(
            stream,
            *(read_static(store.spark, data_dir, name) for name in self.static),
            store,
            every
        )


STREAMS = {
    "loans": StreamJob(intake.load_lines, "applicant_lines", ("code_book",)),
    "applicant-scores": StreamJob(
        intake.score_applicants, "applicants", ("code_book", "saved_model")
    ),
    "daily-intake": StreamJob(intake.track_daily_intake, "applicants", ("code_book",)),
    "tier-summary": StreamJob(
        summaries.track_tier_summary, "score_feed", ("loans",), in_state=True
    ),
    "purpose-summary": StreamJob(
        summaries.track_default_by_purpose, "status_updates", ("loans",), in_state=True
    ),
    "alerts": StreamJob(alerts.track_high_risk_alerts, "score_feed"),
}
