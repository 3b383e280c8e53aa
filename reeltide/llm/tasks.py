"""Helpers for running this library's functions on Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from reeltide.session import new_work_folder
from reeltide.sources.files import write_bytes

Batches = Iterator[pa.RecordBatch]

# Each task holds several off-heap copies of a batch while sending it to Python, so Spark's 64 MB default is too large.
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"

_PACKAGE_NAME = __name__.partition(".")[0]
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call `mapInArrow` with a function that depends on this library."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call `applyInArrow` with a function that depends on this library. The caller must keep groups small."""
    _prepare_session(df.sparkSession)
    return df.groupBy(key).applyInArrow(func, schema)


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured, and distribute the package to the executors."""
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, _BATCH_SIZE)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per SparkContext, so that they don't need it installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files(_PACKAGE_NAME), _PACKAGE_NAME
        ):
            archive.writestr(name, source)
    path = f"{new_work_folder(spark)}-{_PACKAGE_NAME}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
