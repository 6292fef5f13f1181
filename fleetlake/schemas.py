"""DDL schemas for the input tables, and the key, measure and metadata columns of readings."""

from collections.abc import Iterable

READING_KEY = ("device_id", "ts")
MEASURES = ("heart_rate", "steps", "spo2", "battery")

# Inclusive bounds for the required measures. Steps are nullable but must not be negative.
VITAL_RANGES = {"heart_rate": (30, 250), "spo2": (70, 100), "battery": (0, 100)}

_METADATA_COLUMNS = ("dt", "batch_date", "event_date", "loaded_at", "quarantine_reason")

# Expected source schema for each entity, excluding the batch date column ``dt``.
SOURCE_SCHEMAS = {
    "readings": "device_id string, ts timestamp, heart_rate int, steps int, spo2 int, battery int",
    "sessions": (
        "session_id string, device_id string, kind string, started_at timestamp, ended_at timestamp"
    ),
    "devices": "device_id string, user_id string, model string, firmware string, activated_on date",
    "users": "user_id string, age_band string, city string, signup_date date",
}

# Facts arrive incrementally; registries arrive as full daily snapshots.
FACTS = ("readings", "sessions")
REGISTRIES = ("devices", "users")
ENTITIES = FACTS + REGISTRIES

INPUT_TABLES = {
    "bronze_readings": f"{SOURCE_SCHEMAS['readings']}, skin_temp double, dt date",
    "bronze_sessions": f"{SOURCE_SCHEMAS['sessions']}, dt date",
    "bronze_devices": f"{SOURCE_SCHEMAS['devices']}, dt date",
    "bronze_users": f"{SOURCE_SCHEMAS['users']}, dt date",
    "query_jobs": (
        "job_id string, creation_time timestamp, start_time timestamp, end_time timestamp,"
        " user_email string, job_type string, state string, error_reason string,"
        " total_bytes_processed bigint, total_bytes_billed bigint, total_slot_ms bigint,"
        " referenced_tables array<string>, destination_table string, workload string,"
        " run_mode string"
    ),
    "table_partitions": (
        "dataset string, table_name string, partition_id string, total_rows bigint,"
        " total_logical_bytes bigint, physical_bytes bigint, time_travel_bytes bigint,"
        " storage_tier string, last_modified_time timestamp, captured_on date"
    ),
    "scan_requests": (
        "request_id bigint, dataset string, table_name string, first_day date, last_day date"
    ),
    "cold_snapshots": (
        "snapshot_id bigint, table_name string, parent_id bigint, committed_at timestamp,"
        " operation string"
    ),
    "cold_manifests": (
        "snapshot_id bigint, file_path string, data_day date, record_count bigint,"
        " file_size_bytes bigint"
    ),
    "cold_objects": (
        "object_path string, table_name string, is_file boolean, size_bytes bigint,"
        " modified_at timestamp"
    ),
}


def get_value_columns(reading_columns: Iterable[str]) -> list[str]:
    """Return the measure columns, followed by any optional columns in ``reading_columns``."""
    known_columns = {*READING_KEY, *MEASURES, *_METADATA_COLUMNS}
    return [*MEASURES, *(name for name in reading_columns if name not in known_columns)]
