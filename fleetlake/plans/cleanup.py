"""Cold store maintenance: expire old snapshots and list orphan files."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetlake.operators import retention
from fleetlake.schemas import INPUT_TABLES
from fleetlake.session import run_concurrently
from fleetlake.sources.dataset import Dataset
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import TableSpec

KEPT_SNAPSHOTS = TableSpec("kept_snapshots", INPUT_TABLES["cold_snapshots"])
KEPT_MANIFESTS = TableSpec("kept_manifests", INPUT_TABLES["cold_manifests"])
FILES_TO_DELETE = TableSpec(
    "files_to_delete",
    "object_path string, table_name string, size_bytes bigint, modified_at timestamp,"
    " was_referenced boolean",
)


class ColdStoreMetadata(NamedTuple):
    """The cold tables' snapshots, their file manifests and the object store listing."""

    snapshots: DataFrame
    manifests: DataFrame
    objects: DataFrame

    @classmethod
    def of(cls, dataset: Dataset) -> ColdStoreMetadata:
        """Load the cold store metadata tables from a dataset."""
        return cls(*(dataset.table(f"cold_{name}") for name in cls._fields))


def run_cleanup(
    lake: Lake,
    metadata: ColdStoreMetadata,
    now: datetime,
    snapshot_ttl: timedelta = retention.SNAPSHOT_TTL,
    min_file_age: timedelta = retention.MINIMUM_FILE_AGE,
) -> DataFrame:
    """Write the retained snapshots, their manifests and the files to delete; return a summary.

    The files are only listed. The store's owner is responsible for deleting them.
    """
    flagged = retention.flag_expired_snapshots(metadata.snapshots, now, snapshot_ttl)
    manifests = retention.kept_manifests(
        metadata.snapshots, metadata.manifests, now, snapshot_ttl
    )
    orphans = retention.orphan_files(*metadata, now, snapshot_ttl, min_file_age)
    run_concurrently(
        lake.spark,
        lambda: lake[KEPT_SNAPSHOTS].overwrite(flagged.filter("NOT expired")),
        lambda: lake[KEPT_MANIFESTS].overwrite(manifests),
        lambda: lake[FILES_TO_DELETE].overwrite(orphans),
    )
    return retention.summarize_cleanup(
        flagged, metadata.objects, lake[FILES_TO_DELETE].read()
    )
