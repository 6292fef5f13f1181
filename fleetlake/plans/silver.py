"""Load delivered batches into the silver tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fleetlake.days import (
    ALL_DAYS,
    DayRange,
    Days,
    collect_distinct_days,
    date_in_days,
    get_lookback_days,
    add_days,
)
from fleetlake.functions.times import utc_day
from fleetlake.operators import drift
from fleetlake.operators.dedup import deduplicate_readings, has_key_skew
from fleetlake.operators.frames import (
    broadcast_if_small,
    create_literal_df,
    find_missing_fields,
    add_timestamp,
)
from fleetlake.operators.readings import (
    filter_accepted,
    classify_readings,
    filter_rejected,
    find_releasable_readings,
    silver_readings,
)
from fleetlake.operators.sessions import (
    clean_sessions,
    merge_sessions,
    build_silver_sessions,
)
from fleetlake.plans.archive import read_tiers
from fleetlake.schemas import READING_KEY
from fleetlake.session import run_concurrently
from fleetlake.settings import DEFAULT_RULES, LoadRules
from fleetlake.sources.dataset import Batch
from fleetlake.sources.lake import (
    DEVICES,
    QUARANTINE,
    READINGS,
    SCHEMA_EVENTS,
    SESSIONS,
    SILVER_TABLES,
    USERS,
    Lake,
)
from fleetlake.sources.landing import LandingZone, batch_days, require_registries
from fleetlake.sources.scratch import materialize, materialized
from fleetlake.sources.tables import Table

_DEVICE_DAY_KEY = ["event_date", "device_id"]


def log_new_columns(
    lake: Lake, zone: LandingZone, deliveries: Mapping[str, Days]
) -> None:
    """Log a schema drift event for each landed column missing from the entity's silver table.

    Each column is logged only once. The first batch into an empty silver table logs nothing: the
    declared columns plus any optional columns in that batch form the baseline schema.
    """
    events = []
    for entity, days in deliveries.items():
        schemas = zone.schemas(entity, days)
        silver_table = lake[SILVER_TABLES[entity]]
        known_columns = silver_table.schema.names
        if schemas and silver_table.is_empty():
            initial_columns = schemas.pop(min(schemas)).names
            known_columns = [
                *known_columns,
                *(
                    name
                    for name in initial_columns
                    if name.lower() in zone.optional_columns
                ),
            ]
        events += drift.schema_events(f"silver_{entity}", known_columns, schemas)
    if events:
        event_log = lake[SCHEMA_EVENTS]
        events_df = create_literal_df(lake.spark, [event._asdict() for event in events])
        event_log.append(
            add_timestamp(
                drift.filter_unlogged_events(events_df, event_log.read()), "detected_at"
            )
        )


def ingest_deliveries(
    lake: Lake,
    zone: LandingZone,
    deliveries: Mapping[str, Days],
    rules: LoadRules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Read each entity's landed batches, log schema drift and conform to the declared schema."""
    return _conform_entities(
        lake, zone, deliveries, zone.read_entities(deliveries), rules
    )


def _conform_entities(
    lake: Lake,
    zone: LandingZone,
    deliveries: Mapping[str, Days],
    raw_dfs: Mapping[str, DataFrame],
    rules: LoadRules,
) -> dict[str, DataFrame]:
    drifted_deliveries = {
        entity: deliveries[entity]
        for entity, df in raw_dfs.items()
        if find_missing_fields(
            df.schema, [*lake[SILVER_TABLES[entity]].schema.names, "dt"]
        )
    }
    log_new_columns(lake, zone, drifted_deliveries)
    return {
        entity: drift.conform_to_schema(
            df, entity, rules.optional_columns if entity == "readings" else ()
        )
        for entity, df in raw_dfs.items()
    }


def ingest_batch(
    lake: Lake, zone: LandingZone, days: DayRange, rules: LoadRules = DEFAULT_RULES
) -> Batch:
    """Ingest the facts for a date range and the last day's registries, which must exist."""
    raw_dfs = zone.read_entities(batch_days(days))
    require_registries(Batch(**raw_dfs), [days.last])
    return Batch(**_conform_entities(lake, zone, batch_days(days), raw_dfs, rules))


def _add_optional_columns(table: Table, readings: DataFrame, rules: LoadRules) -> None:
    table.add_columns(drift.get_optional_fields(readings, rules.optional_columns))


def _get_distinct_device_days(readings: DataFrame) -> DataFrame:
    return readings.select(utc_day("ts").alias("event_date"), "device_id").distinct()


def load_registries(lake: Lake, devices: DataFrame, users: DataFrame) -> None:
    """Overwrite the device and user tables with one batch's snapshot. No history is kept."""
    run_concurrently(
        lake.spark,
        lambda: lake[DEVICES].overwrite(devices),
        lambda: lake[USERS].overwrite(users),
    )


def load_readings(
    lake: Lake,
    readings: DataFrame,
    devices: DataFrame,
    deliveries: Days,
    rules: LoadRules = DEFAULT_RULES,
    supersede: bool = False,
) -> None:
    """Upsert valid readings and overwrite the batches' quarantine partitions with rejected rows.

    Only event date partitions with incoming rows are rewritten. An existing row is replaced only
    by one from the same or a later batch, so replaying an old batch cannot overwrite newer values.
    With ``supersede``, rows previously loaded from these batches are deleted in the same write.
    """
    for spec in (QUARANTINE, READINGS):
        _add_optional_columns(lake[spec], readings, rules)
    with materialized(
        classify_readings(readings, devices, rules.lookback_days)
    ) as classified_df:
        valid_df = filter_accepted(classified_df)
        days = set(
            collect_distinct_days(
                valid_df.select(utc_day("ts").alias("event_date")), "event_date"
            )
        )
        if supersede:
            days.update(get_lookback_days(deliveries, rules.lookback_days))
        layout = None if lake[READINGS].days(days) else READINGS.distribute
        run_concurrently(
            lake.spark,
            lambda: lake[READINGS].upsert(
                add_timestamp(
                    deduplicate_readings(valid_df, layout, has_key_skew(valid_df)),
                    "loaded_at",
                ),
                days,
                newest_by="batch_date",
                discard=date_in_days("batch_date", deliveries) if supersede else None,
                distributed=layout is not None,
                touched=_get_distinct_device_days(valid_df),
            ),
            lambda: lake[QUARANTINE].replace(
                add_timestamp(filter_rejected(classified_df), "loaded_at"), deliveries
            ),
        )


def load_sessions(
    lake: Lake, sessions: DataFrame, deliveries: Days, rules: LoadRules = DEFAULT_RULES
) -> None:
    """Upsert sessions from the given batches by session ID.

    The ID does not determine the date partition, so every partition that could contain a version
    of the session is rewritten. If its start date changes, it is removed from its old partition.
    """
    lookback = rules.lookback_days
    days = DayRange(
        add_days(min(deliveries), -lookback), add_days(max(deliveries), lookback)
    )
    table = lake[SESSIONS]
    incoming_df = add_timestamp(clean_sessions(sessions, lookback), "loaded_at")
    table.replace(merge_sessions(table.scan(days), incoming_df, lookback), days)


def load_facts(
    lake: Lake, batch: Batch, deliveries: Days, rules: LoadRules = DEFAULT_RULES
) -> None:
    """Load readings and sessions from the given batches concurrently."""
    run_concurrently(
        lake.spark,
        lambda: load_readings(lake, batch.readings, batch.devices, deliveries, rules),
        lambda: load_sessions(lake, batch.sessions, deliveries, rules),
    )


def rebuild_readings(
    lake: Lake,
    readings: DataFrame,
    devices: DataFrame,
    rules: LoadRules = DEFAULT_RULES,
) -> None:
    """Fully refresh silver readings from the given batches, using a single plan for all dates."""
    _add_optional_columns(lake[READINGS], readings, rules)
    layout = READINGS.distribute
    is_skewed = has_key_skew(readings)
    silver_df = silver_readings(
        readings, devices, rules.lookback_days, layout, is_skewed
    )
    lake[READINGS].replace(add_timestamp(silver_df, "loaded_at"), distributed=True)


def replace_quarantine(
    lake: Lake,
    readings: DataFrame,
    devices: DataFrame,
    deliveries: Days,
    rules: LoadRules = DEFAULT_RULES,
) -> None:
    """Overwrite the quarantine for ``deliveries`` with rejected rows, even if there are none."""
    _add_optional_columns(lake[QUARANTINE], readings, rules)
    classified_df = classify_readings(readings, devices, rules.lookback_days)
    lake[QUARANTINE].replace(
        add_timestamp(filter_rejected(classified_df), "loaded_at"), deliveries
    )


def rebuild_readings_and_quarantine(
    lake: Lake,
    readings: DataFrame,
    devices: DataFrame,
    rules: LoadRules = DEFAULT_RULES,
) -> None:
    """Rebuild readings and quarantine. Each scans the input, as history is too large to cache."""
    run_concurrently(
        lake.spark,
        lambda: rebuild_readings(lake, readings, devices, rules),
        lambda: replace_quarantine(lake, readings, devices, ALL_DAYS, rules),
    )


def rebuild_sessions(
    lake: Lake, sessions: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> None:
    """Fully refresh silver sessions from the given batches."""
    lake[SESSIONS].replace(
        add_timestamp(build_silver_sessions(sessions, rules.lookback_days), "loaded_at")
    )


def rebuild_facts(lake: Lake, batch: Batch, rules: LoadRules = DEFAULT_RULES) -> None:
    """Rebuild the readings, quarantine and sessions tables concurrently."""
    run_concurrently(
        lake.spark,
        lambda: rebuild_readings_and_quarantine(
            lake, batch.readings, batch.devices, rules
        ),
        lambda: rebuild_sessions(lake, batch.sessions, rules),
    )


def release_quarantine(lake: Lake) -> DataFrame:
    """Insert quarantined readings whose devices are now registered, and return the inserted rows.

    Keys already in the hot or cold tier are skipped. The quarantine is left unchanged as an audit
    record of each batch, so reconciling an affected batch again double-counts its released rows.
    """
    join_keys = list(READING_KEY)
    candidates_df = materialize(
        find_releasable_readings(lake[QUARANTINE].read(), lake[DEVICES].read())
    )
    stored_df = read_tiers(lake, collect_distinct_days(candidates_df, "event_date"))
    # Prefilter stored rows to the candidates' device-days to avoid shuffling unrelated rows.
    existing_df = stored_df.join(
        broadcast_if_small(_get_distinct_device_days(candidates_df)),
        _DEVICE_DAY_KEY,
        "left_semi",
    )
    released_df = materialize(candidates_df.join(existing_df, join_keys, "left_anti"))
    days = collect_distinct_days(released_df, "event_date")
    lake[READINGS].upsert(
        add_timestamp(released_df, "loaded_at"),
        days,
        touched=_get_distinct_device_days(released_df),
    )
    return released_df
