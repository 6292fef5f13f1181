"""Command-line interface. Run with ``python -m fleetlake <command>`` or ``spark-submit``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from itertools import chain

from pyspark.sql import SparkSession

from fleetlake.days import DayRange, parse_day
from fleetlake.operators.retention import MINIMUM_FILE_AGE, SNAPSHOT_TTL
from fleetlake.plans import archive, cleanup, load, purge, silver, workflow
from fleetlake.plans.gold import Metering
from fleetlake.queries import discover_queries
from fleetlake.session import build_session
from fleetlake.settings import (
    BLOCKING_RATE,
    HOT_DAYS,
    LOOKBACK_DAYS,
    RETENTION_DAYS,
    LoadRules,
)
from fleetlake.sources.dataset import Dataset
from fleetlake.sources.lake import LAYER_TABLES, Lake
from fleetlake.sources.landing import LandingZone, MissingDelivery, require_registries
from fleetlake.streaming import device_stats, gate, signal_gaps
from fleetlake.streaming.ingest import Ingest

log = logging.getLogger("fleetlake")

Command = Callable[[SparkSession, Namespace], None]

# Data errors exit the process with a one-line message instead of a traceback.
_DATA_ERRORS = (
    MissingDelivery,
    load.DeliveryBlocked,
    load.UnbalancedDelivery,
    archive.ArchiveMismatchError,
)

_STREAM_STATE_TABLES = (
    gate.DELIVERY_PARTIALS,
    gate.GATE_VERDICTS,
    device_stats.TRACK_PARTIALS,
    device_stats.DEVICE_TRACKS,
    device_stats.DEVICE_STATS,
    signal_gaps.SPAN_PARTIALS,
    signal_gaps.SIGNAL_SPANS,
    signal_gaps.SILENCES,
)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_OPTIONS = {
    "data": {"required": True, "help": "folder of the input tables"},
    "landing": {"required": True, "help": "root of the landing zone"},
    "lake": {"required": True, "help": "root of the lake"},
    "database": {"default": "fleetlake", "help": "name of the lake in SQL"},
    "date": {"required": True, "type": parse_day, "help": "run date, as YYYY-MM-DD"},
    "since": {
        "type": parse_day,
        "help": "first day of a range that ends on the run date",
    },
    "lookback": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "days that a row may be late",
    },
    "blocking-rate": {
        "type": float,
        "default": BLOCKING_RATE,
        "help": "threshold of the gate",
    },
    "hot-days": {
        "type": int,
        "default": HOT_DAYS,
        "help": "age after which readings go cold",
    },
    "retention-days": {
        "type": int,
        "default": RETENTION_DAYS,
        "help": "age at which days expire",
    },
    "chunk-days": {
        "type": int,
        "help": "days to archive at a time; by default all at once",
    },
    "now": {
        "type": _parse_timestamp,
        "help": "the clock, in ISO format; by default the present",
    },
    "keep-days": {
        "type": float,
        "default": SNAPSHOT_TTL.days,
        "help": "life of a snapshot",
    },
    "min-age-hours": {
        "type": float,
        "default": MINIMUM_FILE_AGE / timedelta(hours=1),
        "help": "age below which no file counts as an orphan",
    },
    "every": {"help": "keep running with this trigger interval, such as '5 minutes'"},
    "files-per-batch": {"type": int, "help": "most files in one batch of the stream"},
    "name": {"required": True, "help": "name of the query; see the command 'queries'"},
    "output": {
        "help": "new folder for the result as Parquet; by default its top is shown"
    },
}
_LAKE_OPTIONS = ("lake", "database")
_RULE_OPTIONS = ("lookback", "blocking-rate")


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.database)


def _build_lake_and_landing_zone(
    spark: SparkSession, args: Namespace
) -> tuple[Lake, LandingZone]:
    return _build_lake(spark, args), LandingZone(spark, args.landing)


def _build_metering(spark: SparkSession, args: Namespace) -> Metering:
    return Metering.of(Dataset(spark, args.data))


def _build_load_rules(args: Namespace) -> LoadRules:
    return LoadRules(args.lookback, args.blocking_rate)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Write the deliveries for a date or date range to the landing zone."""
    days = DayRange(args.since or args.date, args.date)
    source = Dataset(spark, args.data)
    require_registries(source.deliveries(), days)
    LandingZone(spark, args.landing).land_batch(source.deliveries(), days)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load one landed delivery and publish the gold tables if it passes the quality gate."""
    load.run_daily(
        *_build_lake_and_landing_zone(spark, args),
        _build_metering(spark, args),
        args.date,
        _build_load_rules(args),
    )


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Replace a day's readings after a corrected delivery has been landed over the original."""
    lake, landing_zone = _build_lake_and_landing_zone(spark, args)
    batch = silver.ingest_batch(
        lake, landing_zone, DayRange.single(args.date), _build_load_rules(args)
    )
    load.reload_readings(lake, batch, args.date, _build_load_rules(args))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver and gold from a range of landed deliveries, by default from the earliest."""
    lake, landing_zone = _build_lake_and_landing_zone(spark, args)
    start_date = args.since or min(landing_zone.days("readings"), default=args.date)
    load.run_backfill(
        lake,
        landing_zone,
        _build_metering(spark, args),
        DayRange(start_date, args.date),
        _build_load_rules(args),
    )


def _release(spark: SparkSession, args: Namespace) -> None:
    """Move quarantined readings of devices that are now registered into silver and gold."""
    log.info("released %d readings", load.run_release(_build_lake(spark, args)).count())


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move old readings to cold storage."""
    result = archive.run_archive(
        _build_lake(spark, args), args.date, args.hot_days, args.chunk_days
    )
    log.info("archived %d readings of %d days", result.row_count, len(result.days))


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Drop partitions past the retention period from silver, gold and streaming state tables."""
    lake = _build_lake(spark, args)
    tables = [
        spec for spec in (*purge.EXPIRING_TABLES, *_STREAM_STATE_TABLES) if spec in lake
    ]
    report_df = purge.run_purge(lake, args.date, args.retention_days, tables)
    report_df.filter("expired").groupBy("table_name").sum(
        "rows_before", "bytes_freed"
    ).show()


def _list_retired(spark: SparkSession, args: Namespace) -> None:
    """Print the unreferenced directories of archived, expired or emptied partitions."""
    lake = _build_lake(spark, args)
    for spec in chain(*LAYER_TABLES.values(), _STREAM_STATE_TABLES):
        for folder in lake[spec].retired_folders() if spec in lake else ():
            print(folder)


def _workflow(spark: SparkSession, args: Namespace) -> None:
    """Run the land, load and archive steps for one date and record the outcome."""
    dataset = Dataset(spark, args.data)
    workflow.run_workflow(
        *_build_lake_and_landing_zone(spark, args),
        dataset.deliveries(),
        Metering.of(dataset),
        str(args.date),
        _build_load_rules(args),
        args.hot_days,
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Run streaming ingestion for deliveries completed since the last run."""
    ingest = Ingest(
        *_build_lake_and_landing_zone(spark, args),
        _build_metering(spark, args),
        rules=_build_load_rules(args),
    )
    ingest.start(args.files_per_batch, args.every).awaitTermination()
    for day in ingest.waiting():
        log.info(
            "the delivery of %s still waits for its registries or its last files", day
        )


def _cleanup(spark: SparkSession, args: Namespace) -> None:
    """Expire old cold storage snapshots and list the files to delete."""
    cleanup.run_cleanup(
        _build_lake(spark, args),
        cleanup.ColdStoreMetadata.of(Dataset(spark, args.data)),
        args.now or datetime.now(timezone.utc),
        timedelta(days=args.keep_days),
        timedelta(hours=args.min_age_hours),
    ).show(truncate=False)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output, compression="zstd")
    else:
        result_df.show(truncate=False)


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "land": (_land, ("data", "landing", "date", "since")),
    "load": (_load, ("data", "landing", *_LAKE_OPTIONS, "date", *_RULE_OPTIONS)),
    "reload": (_reload, ("landing", *_LAKE_OPTIONS, "date", *_RULE_OPTIONS)),
    "backfill": (
        _backfill,
        ("data", "landing", *_LAKE_OPTIONS, "date", "since", *_RULE_OPTIONS),
    ),
    "release": (_release, _LAKE_OPTIONS),
    "archive": (_archive, (*_LAKE_OPTIONS, "date", "hot-days", "chunk-days")),
    "purge": (_purge, (*_LAKE_OPTIONS, "date", "retention-days")),
    "retired": (_list_retired, _LAKE_OPTIONS),
    "workflow": (
        _workflow,
        ("data", "landing", *_LAKE_OPTIONS, "date", *_RULE_OPTIONS, "hot-days"),
    ),
    "ingest": (
        _ingest,
        ("data", "landing", *_LAKE_OPTIONS, *_RULE_OPTIONS, "every", "files-per-batch"),
    ),
    "cleanup": (
        _cleanup,
        ("data", *_LAKE_OPTIONS, "now", "keep-days", "min-age-hours"),
    ),
    "query": (_query, ("data", "name", "output")),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="fleetlake", description="Run the jobs of a telemetry lake."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a data error."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    if args.command == "query" and args.name not in discover_queries():
        parser.error(f"there is no query named {args.name}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.local), args)
    except _DATA_ERRORS as exc:
        log.error("%s", exc)
        return 1
    return 0
