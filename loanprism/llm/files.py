"""Binary file I/O from within tasks, on any file system that Arrow supports (local, HDFS, S3, GCS)."""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

from loanprism.sources import filesystem

_BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its full URI. Raise ``FileExistsError`` if it exists and is not empty."""
    hadoop_fs, path = filesystem.resolve(spark, folder)
    if hadoop_fs.exists(path) and hadoop_fs.listStatusIterator(path).hasNext():
        raise FileExistsError(f"{folder} is not empty")
    hadoop_fs.mkdirs(path)
    return path.toString()


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and path. Arrow expects percent-encoding, which Hadoop paths lack."""
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))


def open_reader(uri: str, buffer_bytes: int = _BUFFER_BYTES) -> io.BufferedReader:
    arrow_fs, path = _resolve_uri(uri)
    return io.BufferedReader(arrow_fs.open_input_file(path), buffer_bytes)


@contextmanager
def writing(uri: str) -> Iterator[NativeFile]:
    """Write to a hidden temp file and rename it on success, so failed or retried tasks cannot corrupt the output."""
    arrow_fs, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    arrow_fs.move(temp_path, path)
