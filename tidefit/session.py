"""SparkSession creation and helpers for parallelism and size estimation."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression costs about a millisecond each.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tidefit", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The launcher configures the master, memory and shared folder."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session on the same cluster, copying the config and applying ``settings`` as overrides."""
    session = spark.newSession()
    # A builder can add core configs, such as the shared folder, to a running session, but ``conf.set`` rejects them.
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session._jconf.setConfString(key, value)
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def session_with_task_per_file(spark: SparkSession) -> SparkSession:
    """Clone the session and configure its scans to use one task per file."""
    settings = {
        "maxPartitionBytes": "1t",
        "openCostInBytes": "1t",
        "maxPartitionNum": str(2**31 - 1),
    }
    return clone_session(
        spark, {f"spark.sql.files.{name}": value for name, value in settings.items()}
    )


def packs_files(spark: SparkSession) -> bool:
    """Return whether the session's split sizes allow multiple files per task, as can happen with pinned configs."""
    return spark._jconf.filesOpenCostInBytes() < spark._jconf.filesMaxPartitionBytes()


def first_row_per_task(df: DataFrame) -> DataFrame:
    """Return each partition's first row without reading further, using only the LocalLimit of ``limit(1)``."""
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.queryExecution().analyzed().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, local_limit), spark)


def shuffle_width(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, or the default parallelism if that is higher."""
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = num_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame without scanning any data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def within_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough for Spark to broadcast automatically in a join."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
