"""Daily query cost by origin, updated incrementally from the job log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlake.days import collect_distinct_days
from fleetlake.operators.spend import compute_query_cost_by_origin
from fleetlake.session import persisted
from fleetlake.settings import LIST_PRICES, Prices
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import TableSpec

LIVE_QUERY_COST = TableSpec(
    "live_query_cost",
    "origin string, queries bigint, bytes_processed bigint, bytes_billed bigint,"
    " estimated_cost double",
    day_column="cost_date",
    order=("origin",),
    unique=True,
    small_days=True,
)
