import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from loanprism import scratch
from loanprism.schemas import RISK_SCORES
from loanprism.sources.store import StaleStoreError, TableStore
from tests.support import local_path, reopen_store, rows


def test_transaction_is_atomic_and_visible_only_after_commit(spark, store):
    with store.change() as txn:
        txn.replace("a", spark.range(2))
        txn.append("a", spark.range(2, 3))
        txn.replace("b", spark.range(1))
        txn.marks["batch"] = 7
        assert "a" not in store and "a" not in reopen_store(store)
    reopened = reopen_store(store)
    assert (rows(reopened.read("a")), rows(reopened.read("b")), reopened.marks) == (
        [(0,), (1,), (2,)],
        [(0,)],
        {"batch": 7},
    )


def test_failed_transaction_leaves_tables_unchanged(spark, store):
    with store.change() as txn:
        txn.replace("a", spark.range(2))
    with pytest.raises(InterruptedError), store.change() as txn:
        txn.replace("a", spark.range(5))
        raise InterruptedError
    assert store.read("a").count() == reopen_store(store).read("a").count() == 2
    assert len(store.unused_folders()) == 1


def test_stale_reader_keeps_snapshot_and_cannot_overwrite_newer_version(spark, store):
    with store.change() as txn:
        txn.replace("a", spark.range(1))
    reader = reopen_store(store)
    with store.change() as txn:
        txn.replace("a", spark.range(2))
    assert reader.read("a").count() == 1
    with pytest.raises(StaleStoreError), reader.change() as txn:
        txn.replace("a", spark.range(3))
    reader.refresh()
    assert reader.read("a").count() == 2


def test_rows_are_appended_by_column_name(spark, book):
    with book.change() as txn:
        txn.append("risk_scores", spark.sql("SELECT 'Low' AS risk_tier, 4 AS loan_id"))
        with pytest.raises(ValueError, match="no column tier"):
            txn.append("risk_scores", spark.sql("SELECT 'Low' AS tier"))
    assert book.risk_scores.schema == RISK_SCORES
    assert rows(book.risk_scores) == [(4, None, "Low", None)]


def test_compaction_preserves_rows(spark, store):
    for start in range(3):
        with store.change() as txn:
            txn.append("a", spark.range(start, start + 1))
    store.compact()
    assert rows(store.read("a")) == [(0,), (1,), (2,)]
    assert len(store.tables["a"].folders) == 1
    assert len(store.unused_folders()) == 3


def test_compaction_skips_large_folders(spark, store, monkeypatch):
    monkeypatch.setattr("loanprism.sources.store.SMALL_FOLDER_BYTES", 100_000)
    for size in (1, 200_000, 2):
        with store.change() as txn:
            txn.append("a", spark.range(size))
    large_folder = store.tables["a"].folders[1]
    store.compact()
    assert store.read("a").count() == 200_003
    assert (
        len(store.tables["a"].folders) == 2
        and large_folder in store.tables["a"].folders
    )


def test_store_can_be_copied_to_another_folder(spark, store, tmp_path):
    with store.change() as txn:
        txn.replace("a", spark.range(2))
    shutil.copytree(local_path(store.root), tmp_path / "copy")
    copied = TableStore(spark, str(tmp_path / "copy")).read("a")
    assert copied.count() == 2 and all("/copy/" in file for file in copied.inputFiles())


def test_scratch_folders_are_created_under_configured_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert local_path(scratch.create_folder(spark, "x")).is_relative_to(
        Path(spark.conf.get("spark.checkpoint.dir"))
    )


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    unscoped_folder = scratch.create_folder(spark, "kept")
    with scratch.scope():
        scoped_folder = scratch.create_folder(spark, "gone")
    assert (
        local_path(unscoped_folder).exists() and not local_path(scoped_folder).exists()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_exactly_one_concurrent_writer_commits(store):
    num_writers, barrier = 6, Barrier(6)

    def try_commit(writer_id: int) -> int | None:
        try:
            with reopen_store(store).change() as txn:
                txn.marks["winner"] = writer_id
                barrier.wait()
        except StaleStoreError:
            return None
        return writer_id

    with ThreadPoolExecutor(num_writers) as pool:
        for _ in range(10):
            committed_ids = [
                writer_id
                for writer_id in pool.map(try_commit, range(num_writers))
                if writer_id is not None
            ]
            assert committed_ids == [reopen_store(store).marks["winner"]]
