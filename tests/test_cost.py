"""Tests for cost formulas, using hand-calculated values and custom prices."""

import pytest

from fleetlake.operators import lineage, pricing, spend
from fleetlake.plans.gold import Metering, record_cost
from fleetlake.settings import GIB, MIB, TIB, Prices, StorageClass
from fleetlake.sources.lake import COST_DAILY
from tests.builders import at, collect_column, day, make_df, collect_rows

MB = 10**6


def make_jobs_df(spark, *jobs):
    defaults = {"job_type": "QUERY", "state": "DONE", "creation_time": at(1)}
    return make_df(spark, "query_jobs", [defaults | job for job in jobs])


def test_billed_bytes_round_up_to_mib_with_10_mib_minimum_per_table(spark):
    jobs_df = make_jobs_df(
        spark,
        {"total_bytes_processed": 14_900_000, "referenced_tables": ["a"]},
        {
            "total_bytes_processed": 1,
            "referenced_tables": ["a", "b", "a"],
            "creation_time": at(2),
        },
    )
    overhead_df = pricing.compute_minimum_billing_overhead(jobs_df)
    assert collect_rows(overhead_df, "at_minimum", "modelled_bytes") == [
        (0, 15 * MIB),
        (1, 20 * MIB),
    ]


def test_cheapest_storage_class_depends_on_read_share(spark):
    sizes_df = make_df(spark, "table_name string, live_bytes bigint", [("t", 59 * MB)])
    costs_df = pricing.compare_storage_classes(sizes_df, scale=40, read_share=1 / 9)
    assert collect_column(costs_df, "monthly_usd") == pytest.approx(
        [0.014, 0.015, 0.024, 0.044], abs=5e-4
    )
    for read_share, cheapest in ((0, "archive"), (1 / 9, "coldline"), (2, "standard")):
        costs_df = pricing.compare_storage_classes(sizes_df, 1, read_share)
        assert collect_column(costs_df.filter("cheapest"), "storage_class") == [
            cheapest
        ]
    same_price_classes = [StorageClass("b", 1.0, 0.0), StorageClass("a", 1.0, 0.0)]
    tied_costs_df = pricing.compare_storage_classes(sizes_df, 1, 0, same_price_classes)
    assert collect_column(tied_costs_df.filter("cheapest"), "storage_class") == ["b"]


def test_materialization_breaks_even_when_savings_cover_build_cost(spark):
    billed_bytes = {"build": 41_900_000, "table": 21 * MB, "view": 49_300_000}
    runs = (
        {"workload": "w", "run_mode": m, "total_bytes_billed": b}
        for m, b in billed_bytes.items()
    )
    (result,) = pricing.compute_materialization_break_even(
        make_jobs_df(spark, *runs)
    ).collect()
    assert result.break_even_queries == pytest.approx(44.4, abs=0.05)


def test_budget_thresholds_determine_breach_dates(spark):
    daily_jobs = (
        {"total_bytes_billed": TIB, "creation_time": at(n)} for n in (10, 11, 12)
    )
    breaches_df = spend.find_budget_breaches(
        make_jobs_df(spark, *daily_jobs), 5.0, Prices(query_per_tib=1.0)
    )
    assert collect_rows(breaches_df, "rule", "breach_date", "spend_usd") == [
        ("actual_100", None, None),
        ("actual_50", day(12), 3.0),
        ("forecast_100", day(11), 2.0),
    ]


def test_forecast_is_constant_with_one_day_of_history(spark):
    forecast_df = spend.forecast_query_cost(
        make_jobs_df(spark, {"total_bytes_billed": TIB}), 2
    )
    assert collect_rows(forecast_df) == [
        ("manual", day(2), 6.25, 0.0),
        ("manual", day(3), 6.25, 0.0),
    ]


def test_rerun_with_new_prices_overwrites_only_target_date(spark, lake):
    partition = {
        "dataset": "gold",
        "storage_tier": "ACTIVE",
        "total_logical_bytes": GIB,
    }
    snapshots = [partition | {"captured_on": day(day_number)} for day_number in (1, 2)]
    input_dfs = make_jobs_df(spark), make_df(spark, "table_partitions", snapshots)
    for day_number, price in ((1, 1.0), (2, 1.0), (2, 3.0)):
        record_cost(
            lake, Metering(*input_dfs, Prices(logical_active=price)), [day(day_number)]
        )
    daily_cost_df = lake[COST_DAILY].read()
    assert daily_cost_df.count() == 18
    charges_df = daily_cost_df.filter("unit = 'usd' AND value > 0")
    assert collect_rows(charges_df, "cost_date", "value") == [
        (day(1), 1.0),
        (day(2), 3.0),
    ]


def test_shortest_paths_return_minimum_hops_in_cyclic_graph(spark):
    cycle_edges = [(f"t{n:02}", f"t{(n + 1) % 12:02}") for n in range(12)]
    edges_df = make_df(
        spark, "source string, target string", [*cycle_edges, ("t00", "t03")]
    )
    paths_df = lineage.compute_shortest_paths(
        make_df(spark, "search int, node string", [(1, "t00")]), edges_df
    )
    assert [hops for _, hops in collect_rows(paths_df, "node", "hops")] == [
        0,
        1,
        2,
        *range(1, 10),
    ]


def test_shortest_paths_write_each_pair_once_in_long_cycle(spark):
    num_nodes = 30
    cycle_edges = [(f"t{n:03}", f"t{(n + 1) % num_nodes:03}") for n in range(num_nodes)]
    edges_df = make_df(spark, "source string, target string", cycle_edges)
    paths_df = lineage.compute_shortest_paths(
        edges_df.selectExpr("source AS search", "source AS node"), edges_df
    )
    expected = [
        (a, b, (int(b[1:]) - int(a[1:])) % num_nodes)
        for a, _ in cycle_edges
        for b, _ in cycle_edges
    ]
    output_dir = paths_df.inputFiles()[0].rsplit("/", 1)[0]
    assert (
        collect_rows(spark.read.parquet(output_dir), "search", "node", "hops")
        == expected
    )
