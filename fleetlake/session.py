"""SparkSession configuration and helpers for jobs that run multiple Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# These settings affect performance and the stored timestamp type, but not query results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, file listing is cheap and small stages should still use every core.
LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local session if ``local_cores`` is set, otherwise use the ``spark-submit`` master."""
    conf = dict(SETTINGS)
    if local_cores is not None:
        conf |= LOCAL_SETTINGS
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
    conf |= settings or {}
    return SparkSession.builder.appName("fleetlake").config(map=conf).getOrCreate()


def tune_partition_sizes(
    spark: SparkSession, input_bytes: int, bytes_per_task: int
) -> None:
    """Size scan and shuffle partitions to about ``bytes_per_task`` for ``input_bytes`` of data.

    Partition sizes are only ever reduced. The settings are not restored, because DataFrames
    are planned lazily when an action runs.
    """
    n_tasks = input_bytes // bytes_per_task
    sql_conf = spark._jsparkSession.sessionState().conf()
    if n_tasks > 1 and bytes_per_task < sql_conf.filesMaxPartitionBytes():
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, bytes_per_task)
    if n_tasks > sql_conf.numShufflePartitions():
        spark.conf.set(_INITIAL_PARTITIONS_KEY, n_tasks)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently and return the results in input order.

    All actions finish before the first error is raised, so no write continues after a job fails.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave cores idle."""
    return map_concurrently(spark, lambda step: step(), steps)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
