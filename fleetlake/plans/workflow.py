"""Scheduled workflow: land a batch, load it, and archive if the load succeeds."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import functions as F

from fleetlake.days import parse_day
from fleetlake.functions.numbers import zero_if_null
from fleetlake.operators.frames import create_literal_df, add_timestamp
from fleetlake.plans.archive import run_archive
from fleetlake.plans.gold import Metering
from fleetlake.plans.load import DeliveryBlocked, run_daily
from fleetlake.settings import DEFAULT_RULES, HOT_DAYS, LoadRules
from fleetlake.sources.dataset import Batch
from fleetlake.sources.lake import COLD_READINGS, READINGS, RUN_LOG, Lake
from fleetlake.sources.landing import LandingZone, MissingDelivery, require_registries

log = logging.getLogger(__name__)

# Run log failure reasons for data-related exceptions. All others are logged as "error".
_FAILURE_REASONS = {
    MissingDelivery: "missing_delivery",
    DeliveryBlocked: "quality_gate",
}


def run_workflow(
    lake: Lake,
    zone: LandingZone,
    source: Batch,
    cost_inputs: Metering,
    run_date: str,
    rules: LoadRules = DEFAULT_RULES,
    hot_days: int = HOT_DAYS,
) -> None:
    """Run all stages for a ``YYYY-MM-DD`` date and append the attempt to the lake's run log.

    An invalid date is rejected before any writes, and a missing batch only updates the run log.
    If a stage fails, later stages are skipped and the error is logged and re-raised. All stages
    are idempotent, so a rerun starts again from the first stage.
    """
    day = parse_day(run_date)
    row_counts = {"archived_rows": 0, "deleted_rows": 0}

    def land() -> None:
        require_registries(source, [day])
        landed_counts = zone.land_batch(source, [day])
        row_counts.update(
            {f"{entity}_rows": count for entity, count in landed_counts.items()}
        )

    def load() -> None:
        run_daily(lake, zone, cost_inputs, day, rules)

    def archive() -> None:
        archived_count = run_archive(lake, day, hot_days).row_count
        row_counts.update(archived_rows=archived_count, deleted_rows=archived_count)

    for stage in (land, load, archive):
        log.info("%s: starting to %s", day, stage.__name__)
        try:
            stage()
        except Exception as error:
            failure_details = {
                "failure": _FAILURE_REASONS.get(type(error), "error"),
                "error": repr(error),
            }
            _append_run_log(
                lake,
                day,
                outcome="failed",
                failed_stage=stage.__name__,
                **failure_details,
                **row_counts,
            )
            raise
    _append_run_log(lake, day, outcome="succeeded", **row_counts)


def _append_run_log(lake: Lake, day: date, **fields: str | int) -> None:
    log.info("%s: the run %s", day, fields["outcome"])
    audit_columns = {
        "attempt": lake[RUN_LOG]
        .read()
        .agg(zero_if_null(F.max("attempt")) + 1)
        .scalar(),
        "hot_rows": lake[READINGS].read().agg(F.count("*")).scalar(),
        "cold_rows": lake[COLD_READINGS].read().agg(F.count("*")).scalar(),
    }
    entry_df = create_literal_df(lake.spark, [{"run_date": day, **fields}]).withColumns(
        audit_columns
    )
    lake[RUN_LOG].append(add_timestamp(entry_df, "finished_at"))
