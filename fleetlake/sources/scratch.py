"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import map_concurrently
from fleetlake.sources.files import FileStore

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if base_dir:
        return base_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_run_folder(spark: SparkSession, parent: str) -> str:
    return FileStore(spark, parent).make_temporary("fleetlake")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is valid until the application exits."""
    return f"{_get_run_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read the result back.

    This truncates the lineage in a way that survives executor loss, and gives the planner
    accurate size statistics for choosing a join strategy.
    """
    return _write_and_reload(new_scratch_path(rows.sparkSession, "rows"), rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes the files on exit."""
    spark = rows.sparkSession
    with FileStore(spark, _get_run_folder(spark, get_shared_folder(spark))).temporary(
        "step"
    ) as tmp_dir:
        yield _write_and_reload(f"{tmp_dir}/rows", rows)


def _write_and_reload(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_each(
    spark: SparkSession, dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Run :func:`materialize` on several named DataFrames concurrently."""
    return dict(zip(dfs, map_concurrently(spark, materialize, dfs.values())))
