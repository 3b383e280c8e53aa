"""File utilities built on the Hadoop FileSystem API, supporting any path Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from reeltide.session import new_work_folder

Stage = Callable[[DataFrame], DataFrame]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob."""
    return count_matching(spark, pattern) > 0


def count_matching(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match the glob."""
    fs, path = _resolve(spark, pattern)
    return len(fs.globStatus(path) or [])


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match the glob."""
    fs, path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target path must not already exist."""
    fs, path = _resolve(spark, source)
    if not fs.rename(path, _resolve(spark, target)[1]):
        raise OSError(f"{source} could not be renamed to {target}")


def make_folder(spark: SparkSession, location: str) -> str:
    """Create the directory and its parents if missing, and return its fully qualified path."""
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)
    return qualify_path(spark, location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its URI scheme, so that it resolves the same way on every node."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def write_bytes(
    spark: SparkSession, location: str, content: bytes, *, replace: bool = False
) -> None:
    """Write a small file. Fail if it already exists, unless `replace` is set."""
    fs, path = _resolve(spark, location)
    with closing(fs.create(path, replace)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _resolve(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame to shared storage and reads it back.

    Staging truncates lineage, so the data is unaffected by executor loss or overwritten inputs.
    Each context uses its own staging directory, which is deleted on exit.
    """
    staging_dir = new_work_folder(spark)

    def stage(df: DataFrame) -> DataFrame:
        path = f"{staging_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield stage
    finally:
        fs, staging_path = _resolve(spark, staging_dir)
        fs.delete(staging_path, True)


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
