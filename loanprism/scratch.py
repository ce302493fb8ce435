"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory set by ``spark.checkpoint.dir``. Cleanup only deletes
directories that this module created in the current application.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loanprism.sources.filesystem import qualify_path, resolve

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, initializing it on first use."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir
        and not current_dir.startswith(qualify_path(spark, configured_dir))
    ):
        sc.setCheckpointDir(configured_dir or _create_local_folder(spark))
    return sc.getCheckpointDir()


def _create_local_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="loanprism-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def create_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the enclosing scope, or else the application, exits."""
    fs, path = resolve(
        spark, f"{ensure_checkpoint_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(path)
    if (cleanup := _scope.get()) is not None:
        cleanup.callback(fs.delete, path, True)
    else:
        fs.deleteOnExit(path)
    return path.toString()


@contextmanager
def scope() -> Iterator[None]:
    """Delete scratch directories created inside the block on exit, so streaming jobs do not leak them."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a scratch Parquet table and read it back.

    This truncates lineage like a checkpoint, while later scans keep column pruning and accurate size statistics.
    """
    spark = frame.sparkSession
    path = f"{create_folder(spark, 'stage')}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
