"""Test the jobs' physical plans when no table is small enough to broadcast, as in a large fleet."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from meterspark.cli import find_jobs
from meterspark.session import settings

JOBS = find_jobs()


@pytest.fixture
def plan_of(spark, odd_fleet, capsys):
    def explain(job_name):
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.maxMetadataStringLength": "999",
            },
        ):
            JOBS[job_name](spark, odd_fleet).explain()
        return capsys.readouterr().out

    return explain


def count_shuffles_after_scans(plan, table):
    """Return the number of shuffles between each scan of the table and the plan root."""
    path, counts = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [node for node in path if node[0] < depth] + [
            (depth, "Exchange" in line)
        ]
        if f"/{table}.parquet" in line:
            counts.append(sum(is_shuffle for _, is_shuffle in path))
    return counts


@pytest.mark.parametrize(
    "name",
    [
        "timeline_repair_audit",
        "meter_lifetimes",
        "interpolate_hourly",
        "peel_reading_spikes",
    ],
)
def test_readings_are_shuffled_once(plan_of, name):
    assert count_shuffles_after_scans(plan_of(name), "readings") == [1]


@pytest.mark.parametrize(
    ("name", "shuffles_of_totals"),
    [("timeline_repair_audit", 0), ("interpolate_hourly", 0), ("meter_lifetimes", 1)],
)
def test_skewed_sites_add_no_scan_or_shuffle_of_other_readings(
    plan_of, crowded, name, shuffles_of_totals
):
    assert count_shuffles_after_scans(plan_of(name), "readings") == [
        1 + shuffles_of_totals
    ]


@pytest.mark.parametrize(
    "name", ["timeline_repair_audit", "stage_import_readings", "import_row_accounting"]
)
def test_single_pass_over_readings_finds_start_times_and_skewed_sites(
    spark, odd_fleet, monkeypatch, name
):
    write = DataFrameWriter.parquet
    collect = DataFrame.collect
    executed_dfs = []

    def spy_write(writer, *args, **kwargs):
        executed_dfs.append(writer._df)
        write(writer, *args, **kwargs)

    def spy_collect(df):
        executed_dfs.append(df)
        return collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(DataFrame, "collect", spy_collect)
    JOBS[name](spark, odd_fleet)
    assert (
        sum(
            any("/readings.parquet" in file for file in df.inputFiles())
            for df in executed_dfs
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["timeline_repair_audit", "reading_gaps", "stuck_meters", "water_leak_runs"]
)
def test_windows_partition_skewed_series_by_block_or_day(plan_of, crowded, name):
    plan = plan_of(name)
    windows = re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan)
    assert windows and all(re.search(r"_block#|_day#", window) for window in windows)
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|EvalPython", plan
    )


def test_usage_window_reuses_salted_join_shuffle(plan_of, crowded):
    plan = plan_of("tariff_split_usage")
    assert "_salt#" in plan
    assert count_shuffles_after_scans(plan, "hourly_stats") == [
        2
    ], "one for the rows, one for the monthly totals"


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    [scan] = (
        line
        for line in plan_of("daily_usage_local").splitlines()
        if "/hourly_stats.parquet" in line
    )
    assert (
        "ReadSchema: struct<site_id:bigint,metadata_id:bigint,start_ts:double,sum:double>"
        in scan
    )
    assert "GreaterThanOrEqual(start_ts,0.0)" in scan


def test_text_exports_are_scanned_once_without_python_udfs(plan_of):
    plan = plan_of("consolidate_hourly_intervals")
    assert len(count_shuffles_after_scans(plan, "text_exports")) == 1
    assert "EqualTo(layout,solar_json)" in plan and not re.search(
        "Python|InArrow", plan
    )


def test_layout_preparation_triggers_few_spark_jobs(spark, odd_fleet):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "one layout")
    try:
        JOBS["prepare_interval_csv"](spark, odd_fleet)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("one layout")) <= 15
