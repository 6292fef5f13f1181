"""Identify data to archive, expire or delete from listings and logs. Nothing is deleted here."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.numbers import zero_if_null, integer_divide, total
from fleetlake.functions.times import parse_partition_date
from fleetlake.operators.frames import first_per_key, splittable_join, union_by_name
from fleetlake.settings import HOT_DAYS, LAYERS, RETENTION_DAYS

SNAPSHOT_TTL = timedelta(days=7)

# Newer files may belong to a commit that is still in progress.
MINIMUM_FILE_AGE = timedelta(hours=1)


def find_partitions_older_than(
    partitions: DataFrame, datasets: Sequence[str], days: int
) -> DataFrame:
    """Return daily partitions older than ``days`` at capture, with their date and ``age_days``."""
    return (
        partitions.filter(F.col("dataset").isin(*datasets))
        .withColumn("partition_date", parse_partition_date("partition_id"))
        .withColumn("age_days", F.datediff("captured_on", "partition_date"))
        .filter(F.col("age_days") > days)
    )


def build_archive_plan(
    partitions: DataFrame, hot_days: int = HOT_DAYS, chunk_size: int = 7
) -> DataFrame:
    """Return the silver partitions in one capture that are due for archival, chunked per table.

    Each table has one row per day, so the window size is bounded by the date range.
    """
    row_number = F.row_number().over(
        Window.partitionBy("table_name").orderBy("partition_date")
    )
    chunk_window = Window.partitionBy("table_name", "chunk_no")
    eligible = find_partitions_older_than(partitions, ["silver"], hot_days)
    return eligible.withColumn(
        "chunk_no", integer_divide(row_number - 1, chunk_size) + 1
    ).select(
        "table_name",
        "partition_date",
        "chunk_no",
        F.min("partition_date").over(chunk_window).alias("chunk_first"),
        F.max("partition_date").over(chunk_window).alias("chunk_last"),
        "total_rows",
    )


def find_expired_partitions(
    partitions: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return the daily partitions in one capture that are past retention. Cold data is exempt."""
    return find_partitions_older_than(partitions, LAYERS, retention_days).select(
        "dataset",
        "table_name",
        "partition_date",
        "age_days",
        "total_rows",
        "total_logical_bytes",
    )


def get_current_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot of each cold table."""
    latest_first = [F.desc("committed_at"), F.desc("snapshot_id")]
    latest = first_per_key(snapshots, ["table_name"], latest_first)
    return latest.select("table_name", "snapshot_id")


def flag_expired_snapshots(
    snapshots: DataFrame, now: datetime, ttl: timedelta = SNAPSHOT_TTL
) -> DataFrame:
    """Add ``is_current`` and ``expired`` flags. The current snapshot never expires."""
    current = get_current_snapshots(snapshots).select(
        "snapshot_id", F.lit(True).alias("is_current")
    )
    flagged = snapshots.join(current, "snapshot_id", "left").fillna(
        {"is_current": False}
    )
    return flagged.withColumn(
        "expired", ~F.col("is_current") & (F.col("committed_at") < now - ttl)
    )


def compute_live_table_sizes(snapshots: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compute each cold table's ``live_bytes``: the total file size of its current snapshot."""
    sizes = manifests.groupBy("snapshot_id").agg(
        F.sum("file_size_bytes").alias("live_bytes")
    )
    return (
        get_current_snapshots(snapshots)
        .join(sizes, "snapshot_id", "left")
        .select("table_name", zero_if_null("live_bytes").alias("live_bytes"))
    )


def compute_archive_status(
    partitions: DataFrame,
    snapshots: DataFrame,
    manifests: DataFrame,
    hot_days: int = HOT_DAYS,
) -> DataFrame:
    """Compare hot and cold row counts of silver partitions due for archival and set ``may_purge``.

    A single mismatch makes the table's archive unreliable and blocks purging any of its partitions.
    """
    daily_counts = manifests.groupBy(
        "snapshot_id", F.col("data_day").alias("partition_date")
    ).agg(F.sum("record_count").alias("cold_rows"))
    cold_counts = daily_counts.join(
        get_current_snapshots(snapshots), "snapshot_id"
    ).drop("snapshot_id")
    hot_counts = find_partitions_older_than(
        partitions, ["silver"], hot_days
    ).selectExpr("table_name", "partition_date", "total_rows AS hot_rows")
    status = (
        F.when(F.isnull("cold_rows"), "missing")
        .when(F.col("cold_rows") == F.col("hot_rows"), "verified")
        .otherwise("mismatch")
    )
    has_mismatch = F.bool_or(F.col("status") == "mismatch").over(
        Window.partitionBy("table_name")
    )
    return (
        hot_counts.join(cold_counts, ["table_name", "partition_date"], "left")
        .withColumn("status", status)
        .withColumn("may_purge", (F.col("status") == "verified") & ~has_mismatch)
    )


def strip_scheme(path: str) -> Column:
    """Strip the URI scheme through the first ``://``; it differs between listings and manifests."""
    return F.regexp_replace(path, r"(?s)\A.*?://", "")


def kept_manifests(
    snapshots: DataFrame,
    manifests: DataFrame,
    now: datetime,
    ttl: timedelta = SNAPSHOT_TTL,
) -> DataFrame:
    """Return the manifest rows of unexpired snapshots."""
    recent = snapshots.filter(F.col("committed_at") >= now - ttl)
    retained_ids = union_by_name(
        df.select("snapshot_id") for df in (recent, get_current_snapshots(snapshots))
    )
    return splittable_join(manifests, retained_ids, ["snapshot_id"], "left_semi")


def orphan_files(
    snapshots: DataFrame,
    manifests: DataFrame,
    objects: DataFrame,
    now: datetime,
    ttl: timedelta = SNAPSHOT_TTL,
    minimum_age: timedelta = MINIMUM_FILE_AGE,
) -> DataFrame:
    """Return listed files in no retained snapshot, aged at least ``minimum_age`` or of unknown age."""
    path = strip_scheme("file_path").alias("path")
    references = manifests.select(path, F.lit(False).alias("in_use")).unionByName(
        kept_manifests(snapshots, manifests, now, ttl).select(
            path, F.lit(True).alias("in_use")
        )
    )
    usage = references.groupBy("path").agg(F.bool_or("in_use").alias("in_use"))
    is_old_enough = F.isnull("modified_at") | (
        F.col("modified_at") <= now - minimum_age
    )
    return (
        objects.filter(F.col("is_file") & is_old_enough)
        .withColumn("path", strip_scheme("object_path"))
        .join(usage, "path", "left")
        .filter("in_use IS NOT TRUE")
        .select(
            "object_path",
            "table_name",
            zero_if_null("size_bytes").alias("size_bytes"),
            "modified_at",
            F.col("in_use").isNotNull().alias("was_referenced"),
        )
    )


def find_missing_files(
    snapshots: DataFrame, manifests: DataFrame, objects: DataFrame
) -> DataFrame:
    """Detect data loss: files in a current snapshot that are missing from the object listing."""
    listed_files = objects.filter("is_file").select(
        strip_scheme("object_path").alias("path")
    )
    live_files = splittable_join(
        manifests, get_current_snapshots(snapshots), ["snapshot_id"], "inner"
    )
    normalized = live_files.withColumn("path", strip_scheme("file_path"))
    missing = normalized.join(listed_files, "path", "left_anti")
    return missing.select(
        "table_name", "file_path", "data_day", "record_count", "file_size_bytes"
    )


def summarize_commit_changes(
    snapshots: DataFrame,
    manifests: DataFrame,
    objects: DataFrame,
    now: datetime,
    ttl: timedelta = SNAPSHOT_TTL,
) -> DataFrame:
    """Summarize added and removed files per commit and day, with row counts before and after.

    Where files were removed, the previous version is ``restorable`` if the parent snapshot has not
    expired and all its files for that day are still in the object listing.
    """
    path = strip_scheme("file_path").alias("path")
    files = manifests.select("snapshot_id", "data_day", path, "record_count")
    parent_files = splittable_join(
        files.withColumnsRenamed(
            {"snapshot_id": "parent_id", "record_count": "before"}
        ),
        snapshots.select("snapshot_id", "parent_id"),
        ["parent_id"],
        "inner",
    )
    listed_files = objects.filter("is_file").select(
        strip_scheme("object_path").alias("path"), "is_file"
    )
    file_diff = (
        union_by_name([files, parent_files], fill_missing=True)
        .groupBy("snapshot_id", "data_day", "path")
        .agg(
            F.count("*").alias("entries"),
            F.sum("before").alias("before"),
            F.sum("record_count").alias("after"),
        )
    )
    daily_changes = (
        splittable_join(file_diff, listed_files.distinct(), ["path"], "left")
        .groupBy("snapshot_id", "data_day")
        .agg(
            total("entries", F.isnull("before")).alias("files_added"),
            total("entries", F.isnull("after")).alias("files_removed"),
            total("before").alias("rows_before"),
            total("after").alias("rows_after"),
            F.bool_and(F.isnull("before") | F.isnotnull("is_file")).alias("is_intact"),
        )
        .filter("files_added + files_removed > 0")
    )
    parents = flag_expired_snapshots(snapshots, now, ttl).select(
        "snapshot_id", "expired"
    )
    commits = snapshots.join(parents.toDF("parent_id", "expired"), "parent_id", "left")
    return splittable_join(daily_changes, commits, ["snapshot_id"], "inner").selectExpr(
        "snapshot_id",
        "data_day",
        "table_name",
        "files_added",
        "files_removed",
        "rows_before",
        "rows_after",
        "rows_after < rows_before AS shrunk",
        "if(files_removed > 0, is_intact AND expired IS FALSE, NULL) AS restorable",
    )


def summarize_cleanup(
    flagged_snapshots: DataFrame, objects: DataFrame, orphans: DataFrame
) -> DataFrame:
    """Count snapshots before and after expiry, and reclaimable storage, per logged or listed table."""
    entries = union_by_name(
        [
            flagged_snapshots.select("table_name", "expired"),
            objects.select("table_name"),
            orphans.select("table_name", "size_bytes"),
        ],
        fill_missing=True,
    )
    return entries.groupBy("table_name").agg(
        F.count("expired").alias("snapshots_before"),
        F.count_if(~F.col("expired")).alias("snapshots_after"),
        F.count("size_bytes").alias("orphan_files"),
        total("size_bytes").alias("bytes_freed"),
    )
