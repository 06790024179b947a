"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any supported storage."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden entry names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_filesystem(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    entry_names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in entry_names if not name.startswith(("_", ".")))


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    fs, target_path = _resolve_filesystem(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_filesystem(spark, source)[1], target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write("\n".join(lines).encode())
    finally:
        stream.close()


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Read the lines of a small text file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode().splitlines()
    finally:
        stream.close()


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
