"""Test that the skew-handling operators return exact results and distribute hot keys across tasks."""

import re
import statistics
from itertools import accumulate, pairwise, permutations
from random import Random

import pytest

from meterspark.functions.times import SECONDS_PER_DAY
from meterspark.operators import crowding
from meterspark.operators.cohorts import join_cohort_members, with_cohort
from meterspark.operators.components import connected_components
from meterspark.operators.crowding import (
    SKEW_THRESHOLD_KEY,
    detect_skewed_sites,
    salted_join,
)
from meterspark.operators.medians import aggregate_with_median
from meterspark.operators.relational import (
    derive,
    lookup_join,
    create_small_df,
    aggregate_by,
)
from meterspark.operators.series import TimeSeries
from meterspark.operators.shared_meters import group_shared_meters
from meterspark.plans.backfill.imports import backfill_hourly_stats
from meterspark.session import settings
from tests.support.tables import (
    make_arrow_table,
    assert_tables_equal,
    run_sql_definition,
    collect_sorted,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("condition", [None, "site_id = 1", "true"])
def test_block_partitioning_preserves_scan_results(spark, condition):
    rng = Random(1)
    rows, expected = [], []
    for site in (1, 2):
        timestamps = list(
            accumulate(
                rng.choices(
                    (1, SECONDS_PER_DAY // 3, SECONDS_PER_DAY, 40 * SECONDS_PER_DAY),
                    k=80,
                ),
                initial=-3 * SECONDS_PER_DAY,
            )
        )
        values = rng.choices((None, 1.0, 5.0, 9.0), k=len(timestamps))
        prev_values = [None, *values[:-1]]
        increases = [
            max(value - prev, 0) if value and prev else 0
            for value, prev in zip(values, prev_values, strict=True)
        ]
        rows += [(site, *row) for row in zip(timestamps, values, strict=True)]
        expected += [
            (site, *row)
            for row in zip(timestamps, prev_values, accumulate(increases), strict=True)
        ]
    series = TimeSeries(
        create_small_df(spark, rows, "site_id bigint, ts bigint, value double"),
        ("site_id",),
        "ts",
        condition,
    )
    scanned_df = series.scan(
        ["value"],
        lambda lagged_df: derive(lagged_df, rise="greatest(value - previous_value, 0)"),
        risen="rise",
    )
    assert (
        collect_sorted(scanned_df.select("site_id", "ts", "previous_value", "risen"))
        == expected
    )


def test_skewed_series_is_distributed_across_tasks(spark):
    df = spark.range(400_000).selectExpr(
        "if(id % 3 = 0, id, -1) AS site_id", "id * 60 AS ts"
    )
    assert detect_skewed_sites(df) == "site_id IN (-1)"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = TimeSeries(
            df, ("site_id",), "ts", detect_skewed_sites(df)
        ).with_totals(place="1")
        task_stats = aggregate_by(
            derive(numbered_df, task="spark_partition_id()"),
            ["task"],
            rows="count(*)",
            last="max(place)",
        ).collect()
    assert max(task.last for task in task_stats) == 266_666
    assert max(task.rows for task in task_stats) < 150_000


def test_salts_only_skewed_sites_when_many_are_skewed(spark):
    df = spark.range(1001 * 9 + 50).selectExpr(
        "if(id < 1001 * 9, id div 9, id) AS site_id", "id AS start_ts"
    )
    assert detect_skewed_sites(df) is None
    with settings(spark, {SKEW_THRESHOLD_KEY: "8"}):
        joined_df = salted_join(
            df,
            df.select("site_id").distinct(),
            ["site_id"],
            detect_skewed_sites(df),
            keep_salt=True,
        )
    salted_df = aggregate_by(
        joined_df, ["site_id"], salts="count(DISTINCT _salt)"
    ).filter("salts > 1")
    assert collect_sorted(salted_df.select("site_id")) == [
        (site,) for site in range(1001)
    ]


def test_too_many_skewed_sites_yield_bounded_predicate_and_same_import(
    spark, odd_fleet, crowded, monkeypatch
):
    monkeypatch.setattr(crowding, "MOST_LISTED", 1)
    monkeypatch.setattr(crowding, "SLOTS", 4)
    df = spark.range(200_000).selectExpr("id % 1000 AS site_id")
    condition = detect_skewed_sites(df)
    assert len(condition) < 60 and df.filter(condition).count() == 200_000
    assert_tables_equal(
        backfill_hourly_stats(spark, odd_fleet),
        run_sql_definition("backfill_hourly_stats", odd_fleet),
    )


def test_salted_join_balances_partitions(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, id % 1000, 7) AS site_id", "id AS start_ts"
    )
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            df, spark.range(1000).toDF("site_id"), ["site_id"], detect_skewed_sites(df)
        )
        sizes = [
            size
            for _, size in derive(joined_df, task="spark_partition_id()")
            .groupBy("task")
            .count()
            .collect()
        ]
    assert sum(sizes) == 300_000 and max(sizes) < 110_000


def test_lookup_join_allows_aqe_skew_join_between_aggregations(spark, capsys):
    small_partition_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        df = spark.range(100_000).selectExpr(
            "nullif(if(id % 10 = 0, id, 1), -1) AS site_id", "id"
        )
        joined_df = lookup_join(
            df, aggregate_by(df, ["site_id"], first="min(id)"), ["site_id"]
        )
        result_df = aggregate_by(joined_df, ["site_id"], span="max(id - first)").filter(
            "span > 0"
        )
        assert result_df.collect() == [(1, 99_998)]
        result_df.explain()
    assert re.search(r"Join\(skew=true\)", capsys.readouterr().out)


def test_aggregate_with_median_is_exact(spark):
    rng = Random(2)
    groups = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in (1, 2, 3, 10, 2001, 60_000)
    }
    groups[0] = [1.0] * 500 + [2.0] * 500
    df = create_small_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, value double",
    )
    actual = dict(
        aggregate_with_median(df.repartition(4), ["key"], "middle", "value").collect()
    )
    assert actual == {key: statistics.median(values) for key, values in groups.items()}


def test_large_cohort_join_returns_each_ordered_pair_once(spark):
    holdings_df = spark.range(600).selectExpr(
        "id % 200 AS holder", "id div 200 AS thing"
    )
    members_df = (
        with_cohort(holdings_df, ["thing"], "holder")
        .select("cohort", "holder")
        .distinct()
    )
    assert collect_sorted(
        join_cohort_members(members_df, members_df, "holder").drop("cohort")
    ) == list(permutations(range(200), 2))


@pytest.mark.parametrize("edges_per_task", [12, 10_000])
def test_connected_components_of_chain_and_star_graphs(
    spark, monkeypatch, edges_per_task
):
    chain = Random(3).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (999, leaf) for leaf in range(500, 510)
    ]
    monkeypatch.setattr(
        "meterspark.operators.components.EDGES_PER_TASK", edges_per_task
    )
    actual = collect_sorted(
        connected_components(
            create_small_df(spark, edges, "node bigint, parent bigint")
        )
    )
    assert actual == [(node, 0) for node in range(1, 100)] + [
        (node, 500) for node in (*range(501, 510), 999)
    ]


def test_widely_shared_readings_count_towards_link_threshold(spark, odd_fleet):
    common_readings = [(site, value) for site in range(40) for value in range(1, 24)]
    pair_readings = [(0, 50), (1, 50), (1, 51), (2, 51)]
    rows = [
        (site, "gas", "high", value, value, 1)
        for site, value in common_readings + pair_readings
    ]
    repeated_value_rows = [(site, "gas", "low", 99, 5, 1) for site in (7, 8)]
    other_channel_rows = [(site, "water", "high", 50, 50, 1) for site in (10, 11)]
    readings = make_arrow_table(
        "readings",
        [
            (n, *row)
            for n, row in enumerate(rows + repeated_value_rows + other_channel_rows)
        ],
    )
    actual_df = group_shared_meters(spark.createDataFrame(readings))
    assert collect_sorted(actual_df) == [(0, 0, 3, 1), (1, 0, 3, 2), (2, 0, 3, 1)]
    assert_tables_equal(
        actual_df,
        run_sql_definition("link_shared_meters", odd_fleet, readings=readings),
    )


def test_groups_identical_histories_without_pairwise_join(spark):
    readings_df = spark.range(5000 * 30).selectExpr(
        "id div 30 AS site_id",
        "'gas' AS channel",
        "id % 30 AS ts",
        "id % 30 + 1 AS value",
    )
    assert collect_sorted(
        group_shared_meters(readings_df).drop("site_id").distinct()
    ) == [(0, 5000, 4999)]


def test_groups_distinct_sites_sharing_a_meter_without_pairwise_join(spark):
    """Each site also shares a second meter with one other site, so at most two sites have identical histories."""
    ts_expr = "if(id % 60 < 30, 0, id div 120 + 1)"
    readings_df = spark.range(10_000 * 60).selectExpr(
        "id div 60 AS site_id",
        "'gas' AS channel",
        f"{ts_expr} AS ts",
        "id % 60 + 1 AS value",
    )
    assert collect_sorted(
        group_shared_meters(readings_df).drop("site_id").distinct()
    ) == [(0, 10_000, 9_999)]


@pytest.mark.parametrize(("period", "least_groups"), [(2000, 1), (8000, 4)])
def test_links_match_sql_definition_for_random_overlapping_ranges(
    spark, odd_fleet, period, least_groups
):
    rng = Random(8)
    range_starts = [
        (site // 2, rng.choice(("gas", "water")), rng.randrange(0, period, 20))
        for site in range(140)
    ]
    rows = [
        (site, channel, "high", ts, ts // rng.choice((1,) * 200 + (2,)), 1)
        for site, channel, start in range_starts
        for ts in range(start, start + rng.choice((25, 45, 70)))
    ]
    rows += [(site + 100, *rest) for site, *rest in rows if site % 9 == 0]
    readings = make_arrow_table("readings", [(n, *row) for n, row in enumerate(rows)])
    expected = run_sql_definition("link_shared_meters", odd_fleet, readings=readings)
    assert len(set(expected["group_id"].to_pylist())) >= least_groups
    assert_tables_equal(group_shared_meters(spark.createDataFrame(readings)), expected)
