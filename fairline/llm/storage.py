"""Byte-stream file I/O for tasks. Files are listed with Spark and opened with Arrow."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from fairline.sources import files


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the non-empty files at a path or glob as ``file`` and ``length`` columns.

    Spark assigns files to partitions by size. Names that start with ``_`` or ``.`` are skipped.
    """
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.filter("length > 0").selectExpr("path AS file", "length")


def create_output_dir(spark: SparkSession, path: str) -> None:
    """Create an output directory, raising ``FileExistsError`` if the path already exists."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    files.ensure_dir(spark, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(directory: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task publishes no partial file."""
    filesystem, path = _resolve_filesystem(directory)
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or Hadoop-style URI to an Arrow filesystem and path."""
    uri = f"file:{uri}" if uri.startswith("/") else uri.replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(quote(uri, safe="/:@"))
