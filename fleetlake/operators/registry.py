"""Operators for the device and user registries, which are delivered as full daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.records import explode_records
from fleetlake.operators.frames import splittable_join

AGE_BANDS = ("18-24", "25-34", "35-44", "45-54", "55-64", "65+")

DEVICE_ATTRIBUTES = ("user_id", "model", "firmware", "activated_on")
USER_ATTRIBUTES = ("age_band", "city", "signup_date")


def active_devices(devices: DataFrame) -> DataFrame:
    """Return registry rows for devices activated on or before their delivery day."""
    return devices.filter("activated_on <= dt")


def attach_owner(facts: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``user_id`` from one registry snapshot, dropping rows of unregistered devices.

    If ``devices`` has a ``metric_date`` column, it must hold a snapshot for each date in ``facts``.
    """
    join_keys = [
        name for name in ("device_id", "metric_date") if name in devices.columns
    ]
    return facts.join(devices.select(*join_keys, "user_id"), join_keys)


def attach_profile(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Add user attributes from one registry snapshot, dropping rows of unregistered users."""
    return splittable_join(
        facts, users.select("user_id", *USER_ATTRIBUTES), ["user_id"], "inner"
    )


def join_devices_and_users(devices: DataFrame, users: DataFrame) -> DataFrame:
    """Return each device with its owner's profile, plus users who own no device.

    This full outer join is written as a left join plus an anti join, because Spark can split a
    skewed ``user_id`` in a left join but not in a full outer join.
    """
    devices_with_owners = splittable_join(devices, users, ["user_id"], "left")
    unmatched_users = users.join(
        devices.select("user_id").distinct(), "user_id", "left_anti"
    )
    return devices_with_owners.unionByName(
        unmatched_users, allowMissingColumns=True
    ).select("device_id", *DEVICE_ATTRIBUTES, *USER_ATTRIBUTES)


def detect_registry_changes(devices: DataFrame) -> DataFrame:
    """Find devices added, removed or changed between consecutive registry snapshots."""
    sorted_days = F.array_sort(F.collect_list("dt"))
    delivery_days = devices.select("dt").distinct().agg(sorted_days.alias("days"))
    calendar = delivery_days.select(
        "days", F.posexplode("days").alias("place", "dt")
    ).select(
        "dt",
        F.get("days", F.col("place") - 1).alias("previous_dt"),
        F.get("days", F.col("place") + 1).alias("next_dt"),
    )
    device_window = Window.partitionBy("device_id").orderBy("dt")
    attributes = F.struct(*DEVICE_ATTRIBUTES)
    in_previous_snapshot = F.lag("dt").over(device_window) == F.col("previous_dt")
    # Safe to broadcast: the calendar has one row per delivery day, regardless of fleet size.
    entries = devices.join(F.broadcast(calendar), "dt").withColumns(
        {
            "entry": attributes,
            "previous_entry": F.when(
                in_previous_snapshot, F.lag(attributes).over(device_window)
            ),
            "leaves": ~F.lead("dt").over(device_window).eqNullSafe(F.col("next_dt")),
        }
    )
    upsert_event = {
        "dt": F.when(F.col("previous_dt").isNotNull(), F.col("dt")),
        "old": F.col("previous_entry"),
        "new": F.col("entry"),
    }
    delete_event = {
        "dt": F.when(F.col("leaves"), F.col("next_dt")),
        "old": F.col("entry"),
        "new": None,
    }
    events = entries.select("device_id", explode_records([upsert_event, delete_event]))
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return events.filter("dt IS NOT NULL AND NOT (old <=> new)").select(
        "device_id",
        "dt",
        change_type.alias("change"),
        F.col("old.user_id").alias("old_user_id"),
        "new.user_id",
        F.col("old.firmware").alias("old_firmware"),
        "new.firmware",
    )
