"""Per-loan state, kept in Spark's state store so that each micro-batch processes only the loans it contains."""

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    lpad,
    shiftright,
    struct,
    substr,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Up to 512 consecutive IDs share a state entry to amortize the overhead of each Python call.
_NEIGHBOUR_BITS = 9
_ORDER_DIGITS = 32
_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def track_loan_transitions(
    events: DataFrame, loans: DataFrame | None = None
) -> DataFrame:
    """Return an update-mode stream of each loan in a micro-batch, with its state ``before`` and ``after`` the batch.

    ``events`` has a ``loan_id`` and an ``event`` struct whose first fields are a timestamp and an ID. ``loans`` has
    one row per loan, with a ``loan_id`` and a ``loan`` struct. Both are streams. The state holds the latest ``event``
    and the ``loan``, each null until received. Duplicate and out-of-order events are no newer than the stored
    event, so they leave the state unchanged.
    """
    event_type = events.schema["event"].dataType
    event_time, event_id = (col("event")[name] for name in event_type.names[:2])
    encoded = concat(
        _to_sortable_hex(unix_micros(event_time)),
        _to_sortable_hex(event_id),
        to_json("event", _JSON),
    )
    updates = _pre_aggregate_events(
        events.select("loan_id", encoded.alias("event"))
    ).withColumn("loan", lit(""))
    if loans is not None:
        updates = updates.union(
            loans.select("loan_id", lit(""), to_json("loan", _JSON))
        )

    def parse_state(suffix: str) -> Column:
        def parse_field(name: str, prefix_length: int, source_df: DataFrame) -> Column:
            payload = substr(f"{name}_{suffix}", lit(prefix_length + 1))
            return when(
                payload != "",
                from_json(payload, source_df.schema[name].dataType, _JSON),
            ).alias(name)

        loan_fields = [] if loans is None else [parse_field("loan", 0, loans)]
        return struct(parse_field("event", _ORDER_DIGITS, events), *loan_fields).alias(
            suffix
        )

    return _aggregate_loan_state(updates).select(
        "loan_id", parse_state("before"), parse_state("after")
    )


def _to_sortable_hex(number: Column) -> Column:
    """Encode a bigint as 16 hex digits whose lexicographic order matches the numeric order."""
    return lpad(F.hex(number.bitwiseXOR(-(1 << 63))), _ORDER_DIGITS // 2, "0")


def _pre_aggregate_events(events: DataFrame) -> DataFrame:
    """Keep the latest event per loan in each Arrow batch before the shuffle, to limit skew from hot keys."""

    def reduce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latest = (
                pa.table(batch)
                .group_by("loan_id", use_threads=False)
                .aggregate([("event", "max")])
            )
            yield from latest.rename_columns({"event_max": "event"}).to_batches()

    return events.mapInArrow(reduce_batches, "loan_id long, event string")


def _aggregate_loan_state(updates: DataFrame) -> DataFrame:
    """Track the maximum serialized ``event`` and ``loan`` per loan. An empty string represents a missing value."""
    columns = ["loan_id", "event_before", "loan_before", "event_after", "loan_after"]

    def update_state(
        _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        loan_ids, events, loans = state.getOption or ([], [], [])
        before = dict(zip(loan_ids, zip(events, loans)))
        after = {}
        for batch in batches:
            for loan_id, event, loan in zip(
                *(batch[name].tolist() for name in ("loan_id", "event", "loan"))
            ):
                current_event, current_loan = after.get(loan_id) or before.get(
                    loan_id, ("", "")
                )
                after[loan_id] = (max(current_event, event), max(current_loan, loan))
        merged = before | after
        state.update((list(merged), *map(list, zip(*merged.values()))))
        transitions = [
            (loan_id, *before.get(loan_id, ("", "")), *new_state)
            for loan_id, new_state in after.items()
        ]
        yield pd.DataFrame(transitions, columns=columns)

    grouped = updates.withColumn(
        "neighbours", shiftright("loan_id", _NEIGHBOUR_BITS)
    ).groupBy("neighbours")
    return grouped.applyInPandasWithState(
        update_state,
        ", ".join(["loan_id long", *(f"{name} string" for name in columns[1:])]),
        "loan_ids array<long>, events array<string>, loans array<string>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
