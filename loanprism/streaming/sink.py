"""The exactly-once sink shared by all streaming jobs."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanprism import scratch
from loanprism.sources import filesystem
from loanprism.sources.store import Change, TableStore

# Compact a table each time micro-batches have added this many folders to it.
FOLD_AFTER = 64


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint does not match the one its stored tables were written with."""


def _read_query_id(store: TableStore, checkpoint_dir: str) -> str | None:
    """Return the query ID from the checkpoint metadata, or ``None`` if there is no checkpoint."""
    metadata_path = f"{checkpoint_dir}/metadata"
    if not filesystem.exists(store.spark, metadata_path):
        return None
    return json.loads(filesystem.read_text(store.spark, metadata_path))["id"]


def start_stream(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame, Change], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Commit each micro-batch to ``store`` atomically, at the trigger interval ``every`` (such as '1 minute').

    Without an interval, the query processes all available data and stops. The query ID and batch ID are
    committed with the tables, so a batch that Spark replays after a restart is not applied twice.
    If the checkpoint is lost, or is older or newer than the tables, the stream fails rather than skipping or
    duplicating rows.
    """
    commit_key = f"stream:{name}"
    checkpoint_dir = f"{store.root}/_streams/{name}"
    error_message = f"{checkpoint_dir} does not match the stored tables; restore both together, or start a new store"
    if commit_key in store.marks and store.marks[commit_key]["query"] != _read_query_id(
        store, checkpoint_dir
    ):
        raise CheckpointMismatchError(error_message)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        query_id = _read_query_id(store, checkpoint_dir)
        last_commit = store.marks.get(commit_key, {"query": query_id, "batch": -1})
        if last_commit["query"] != query_id or batch_id - last_commit["batch"] not in (
            0,
            1,
        ):
            raise CheckpointMismatchError(error_message)
        if batch_id == last_commit["batch"]:
            # A replayed batch must still be evaluated so that stateful operators commit their state.
            batch_df.write.format("noop").save(mode="append")
            return
        with scratch.scope(), store.change() as change:
            process_batch(batch_df, change)
            change.marks[commit_key] = {"query": query_id, "batch": batch_id}

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)


def append_rows(change: Change, table: str, rows: DataFrame) -> DataFrame:
    """Write to an append-only table, compacting it periodically so that small folders do not accumulate."""
    if table in change.tables and len(change.tables[table].folders) % FOLD_AFTER == 0:
        change.compact(table)
    return change.append(table, rows)


def append_changes(
    change: Change,
    table: str,
    rows: DataFrame,
    compact: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append to a changelog table, where later rows supersede earlier ones, so each batch writes only its changes.

    ``compact`` periodically reduces the table to its current rows, which keeps reads cheap.
    """
    if table in change.tables and len(change.tables[table].folders) >= FOLD_AFTER:
        change.replace(table, compact(change.read(table)))
    return change.append(table, rows)
