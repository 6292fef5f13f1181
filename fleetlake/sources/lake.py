"""The data lake: silver, gold and cold tables in one database under a single root directory."""

from __future__ import annotations

import atexit
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fleetlake.functions.records import sql_literal
from fleetlake.schemas import SOURCE_SCHEMAS
from fleetlake.sources.files import FileStore
from fleetlake.sources.scratch import new_scratch_path
from fleetlake.sources.tables import Table, TableSpec

_READING_DDL = "device_id string, ts timestamp, heart_rate bigint, steps bigint, spo2 bigint, battery bigint"

USERS = TableSpec("users", SOURCE_SCHEMAS["users"], order=("user_id",))
DEVICES = TableSpec("devices", SOURCE_SCHEMAS["devices"], order=("device_id",))
READINGS = TableSpec(
    "readings",
    f"{_READING_DDL}, batch_date date, loaded_at timestamp",
    day_column="event_date",
    order=("device_id", "ts"),
    unique=True,
)
QUARANTINE = TableSpec(
    "quarantine",
    f"{_READING_DDL}, quarantine_reason string, loaded_at timestamp",
    day_column="batch_date",
    order=("quarantine_reason",),
)
SESSIONS = TableSpec(
    "sessions",
    f"{SOURCE_SCHEMAS['sessions']}, duration_min bigint, batch_date date, loaded_at timestamp",
    day_column="start_date",
    order=("device_id", "started_at", "session_id"),
    unique=True,
)
SCHEMA_EVENTS = TableSpec(
    "schema_events",
    "detected_at timestamp, table_name string, column_name string, column_type string,"
    " change string",
    day_column="batch_date",
)
QUALITY_REPORT = TableSpec(
    "quality_report",
    "check_name string, severity string, rows_evaluated bigint, rows_failed bigint,"
    " failure_rate double, threshold double, status string, checked_at timestamp",
    day_column="batch_date",
    small_days=True,
)
COST_DAILY = TableSpec(
    "cost_daily",
    "category string, component string, metric string, value double, unit string",
    day_column="cost_date",
    small_days=True,
)
USER_METRICS = TableSpec(
    "user_daily_metrics",
    "user_id string, steps bigint, hr_avg double, hr_min bigint, hr_max bigint,"
    " sleep_minutes bigint, devices_reporting bigint, published_on date",
    day_column="metric_date",
    order=("user_id",),
    unique=True,
)
DEVICE_HEALTH = TableSpec(
    "device_health",
    "device_id string, user_id string, model string, firmware string, readings_count bigint,"
    " completeness double, battery_avg double, battery_min bigint, last_reading_at timestamp,"
    " has_signal boolean, published_on date",
    day_column="metric_date",
    order=("device_id",),
    unique=True,
)
COLD_READINGS = TableSpec(
    "cold_readings",
    f"{_READING_DDL}, skin_temp double, batch_date date, archived_at timestamp",
    day_column="event_date",
    order=("device_id", "ts"),
    unique=True,
)
AUDIT_FINDINGS = TableSpec(
    "audit_findings",
    "table_name string, column_name string, rule string, rows_checked bigint, violations bigint,"
    " passed boolean",
    day_column="run_date",
)
RUN_LOG = TableSpec(
    "run_log",
    "attempt int, outcome string, failure string, readings_rows bigint, sessions_rows bigint,"
    " devices_rows bigint, users_rows bigint, archived_rows bigint, deleted_rows bigint,"
    " hot_rows bigint, cold_rows bigint, failed_stage string, error string, finished_at timestamp",
    day_column="run_date",
)

# Target silver table for each source entity.
SILVER_TABLES = {
    "readings": READINGS,
    "sessions": SESSIONS,
    "devices": DEVICES,
    "users": USERS,
}

# Data tables, grouped by the layer their cost is attributed to.
LAYER_TABLES = {
    "silver": (*SILVER_TABLES.values(), QUARANTINE),
    "gold": (QUALITY_REPORT, COST_DAILY, USER_METRICS, DEVICE_HEALTH),
    "cold": (COLD_READINGS,),
}


class Lake:
    """A database of tables under one root directory, indexed by spec, e.g. ``lake[READINGS]``.

    Tables are created on first access. Files written under the root by an earlier session are
    registered again, so a lake works with or without a persistent metastore.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str = "fleetlake"
    ) -> None:
        self.spark = spark
        self.database = database
        self._folders = FileStore(spark, root)
        self.root = self._folders.root
        self._tables: dict[TableSpec, Table] = {}
        self._opening = Lock()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {sql_literal(self.root)}"
        )
        db_location = dict(spark.sql(f"DESCRIBE DATABASE `{database}`").collect())[
            "Location"
        ]
        if unquote(db_location) != self.root:
            raise ValueError(
                f"the database {database} already belongs to {db_location}"
            )

    def __getitem__(self, spec: TableSpec) -> Table:
        with self._opening:
            if spec not in self._tables:
                self._tables[spec] = self._open(spec)
            return self._tables[spec]

    def __contains__(self, spec: TableSpec) -> bool:
        return self._folders.exists(self.folder(spec))

    def folder(self, spec: TableSpec) -> str:
        """Return the table's data directory."""
        return f"{self.root}/{spec.name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside the tables it writes."""
        return f"{self.root}/_streams/{stream_name}"

    def _open(self, spec: TableSpec) -> Table:
        path = self.folder(spec)
        in_catalog = self.spark.catalog.tableExists(f"`{self.database}`.`{spec.name}`")
        needs_recovery = not in_catalog and self._folders.exists(path)
        self._folders.make(path)
        table = Table(self.spark, self.database, spec, path)
        if needs_recovery:
            table.add_columns(self._schema_of_files(path))
            table.refresh()
        return table

    def _schema_of_files(self, path: str) -> StructType:
        try:
            return self.spark.read.parquet(path, mergeSchema=True).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return StructType()


class ScratchLake(Lake):
    """An empty, temporary lake for trial runs, whose files last until the application exits.

    It creates managed tables, so dropping a table or partition also deletes its files.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark, new_scratch_path(spark, "lake"), f"fleetlake_trial_{uuid4().hex}"
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(self._discard_if_running)

    def _open(self, spec: TableSpec) -> Table:
        if self._folders.exists(self.folder(spec)):
            return super()._open(spec)
        return Table(self.spark, self.database, spec)

    def drop(self, spec: TableSpec) -> None:
        """Drop a table if it exists."""
        with self._opening:
            self._tables.pop(spec, None)
            self.spark.sql(f"DROP TABLE IF EXISTS `{self.database}`.`{spec.name}`")

    def discard(self) -> None:
        """Drop the database and its tables. DataFrames read from it can no longer be evaluated."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")

    def _discard_if_running(self) -> None:
        if SparkSession.getActiveSession() is not None:
            self.discard()
