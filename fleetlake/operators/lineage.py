"""Warehouse table lineage, derived from the job log."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.numbers import total
from fleetlake.functions.times import utc_day
from fleetlake.operators.frames import splittable_join, union_by_name
from fleetlake.sources.scratch import materialize, new_scratch_path

# Each pass runs a job with its own write, so traverse several hops per pass to amortize the cost.
_HOPS_PER_PASS = 3


def extract_table_dependencies(jobs: DataFrame) -> DataFrame:
    """Return distinct ``source`` to ``target`` edges from successful jobs, excluding self-loops."""
    successful_jobs = jobs.filter("state = 'DONE' AND error_reason IS NULL")
    edges = successful_jobs.selectExpr(
        "explode(referenced_tables) AS source", "destination_table AS target"
    )
    return edges.filter("source != target").distinct()


def compute_shortest_paths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Run multiple breadth-first searches over ``edges`` at once, with no depth limit.

    ``start_nodes`` holds one or more starting ``node`` values per ``search``. The result has one
    row per search and reachable node, with the minimum ``hops`` and, as ``origin``, the smallest
    start node at that distance. Only unvisited nodes are expanded, so the search terminates on
    cyclic graphs. Each pass appends only its new pairs to shared storage, so every pair is written
    once, the query plan stays short and progress survives executor loss.
    """
    edges = materialize(edges.selectExpr("source AS node", "target"))
    new_paths = start_nodes.selectExpr(
        "search", "node", "0 AS hops", "node AS origin"
    ).distinct()
    spark = start_nodes.sparkSession
    scratch_dir = new_scratch_path(start_nodes.sparkSession, "reached")
    for depth in count(0, _HOPS_PER_PASS):
        new_paths.write.parquet(scratch_dir, mode="append", compression="zstd")
        visited = spark.read.schema(new_paths.schema).parquet(scratch_dir)
        frontier = visited.filter(F.col("hops") == depth)
        candidates = []
        if frontier.isEmpty():
            return visited
        for _ in range(_HOPS_PER_PASS):
            frontier = _expand_frontier(frontier, edges).join(
                visited, ["search", "node"], "left_anti"
            )
            candidates.append(frontier)
        nearest = F.min(F.struct("hops", "origin")).alias("nearest")
        shortest_paths = (
            union_by_name(candidates).groupBy("search", "node").agg(nearest)
        )
        new_paths = shortest_paths.select("search", "node", "nearest.*")


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        splittable_join(frontier, edges, ["node"], "inner")
        .groupBy("search", F.col("target").alias("node"))
        .agg((F.min("hops") + 1).alias("hops"), F.min("origin").alias("origin"))
    )


def compute_failed_build_impact(jobs: DataFrame) -> DataFrame:
    """Return each day's failed tables and all downstream tables, each with its nearest failure."""
    failed_builds = jobs.dropna(subset=["error_reason", "destination_table"]).select(
        utc_day("creation_time").alias("search"),
        F.col("destination_table").alias("node"),
    )
    return compute_shortest_paths(
        failed_builds, extract_table_dependencies(jobs)
    ).selectExpr("search AS job_date", "node AS table_name", "hops", "origin AS cause")


def compute_upstream_build_cost(jobs: DataFrame) -> DataFrame:
    """Sum the bytes billed to build each table and its upstream tables, counting each once."""
    billed_bytes = total(
        "total_bytes_billed", F.expr("job_type = 'QUERY' AND state = 'DONE'")
    )
    builds = jobs.dropna(subset="destination_table").withColumnRenamed(
        "destination_table", "node"
    )
    costs = builds.groupBy("node").agg(billed_bytes.alias("bytes"))
    reversed_edges = extract_table_dependencies(jobs).selectExpr(
        "target AS source", "source AS target"
    )
    ancestors = compute_shortest_paths(
        builds.selectExpr("node AS search", "node"), reversed_edges
    )
    return (
        splittable_join(ancestors, costs, ["node"], "left")
        .groupBy(F.col("search").alias("table_name"))
        .agg(
            total("bytes", F.col("hops") == 0).alias("own_bytes"),
            (F.count("*") - 1).alias("ancestors"),
            F.max("hops").alias("depth"),
            total("bytes").alias("total_bytes"),
        )
    )
