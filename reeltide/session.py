"""SparkSession creation and session-level utilities."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings do not affect results; jobs produce the same output on any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column operation dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run compiles more classes than the default codegen cache holds, and streaming jobs reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, partition discovery on a date-partitioned table launches one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "reeltide", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resource sizing come from spark-submit or `settings`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which must be accessible to all executors.

    Local sessions fall back to a temporary directory. Clusters must configure a shared one, because
    node-local files would be lost if the node failed.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that the cluster shares"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="reeltide-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory for a job's staging data and output."""
    return f"{get_checkpoint_folder(spark)}/work-{uuid.uuid4().hex}"


def run_together(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions before returning or raising, so a failure leaves no write in progress.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
