"""Approximate aggregates stay within their error bounds, and models outperform their baselines on held-out data."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from meterspark.definitions import get_definition_sql
from meterspark.models import day_profiles, load_forecast, load_shapes, sensor_kinds
from meterspark.models.solar_yield import fit_expected_yields
from meterspark.operators.relational import derive, create_small_df
from meterspark.plans.reports import learning
from meterspark.plans.reports.usage import approx_usage_quantiles
from meterspark.plans.staging.checks import approx_reporting_sites
from meterspark.sources.tables import read_tables
from meterspark.sources.targets import Target
from meterspark.workspace import materialize
from tests.support.tables import run_sql, collect_sorted

WHOLE_HOURS_SQL = f"""(
    SELECT *, start_ts::BIGINT AS hour_ts, hour_ts // 86400 AS day
    FROM ({get_definition_sql("counted_usage")}) WHERE start_ts % 3600 = 0
)"""
LOADS_SQL = f"""(
    SELECT site_id, hour_ts, day, sum(kwh)::DOUBLE AS load FROM {WHOLE_HOURS_SQL} u
    WHERE kwh IS NOT NULL AND starts_with(channel, 'elec_feed_in')
    GROUP BY u.site_id, hour_ts, day HAVING count(*) = (
        SELECT count(*) FROM sensors s JOIN stats_meta m ON m.site_id = s.site_id AND m.id = sensor_id
        WHERE s.site_id = u.site_id AND starts_with(channel, 'elec_feed_in')
            AND unit_of_measurement IN ('Wh', 'kWh', 'MWh')
    )
)"""
COMPLETE_DAYS_SQL = f"""(
    SELECT site_id, channel, day, sum(usage)::DOUBLE AS total FROM {WHOLE_HOURS_SQL}
    GROUP BY ALL HAVING count(*) = 24 AND total > 0
)"""


def to_pandas(table):
    return pd.DataFrame(collect_sorted(table), columns=table.schema.names)


def test_usage_quantiles(spark, any_fleet):
    query = f"""
        SELECT channel, unit_of_measurement, list(usage::DOUBLE ORDER BY usage) FROM ({get_definition_sql("hourly_usage")}) u
        JOIN sensors s ON s.site_id = u.site_id AND sensor_id = metadata_id
        JOIN stats_meta m ON m.site_id = u.site_id AND id = metadata_id
        WHERE usage > 0 AND unit_of_measurement IS NOT NULL GROUP BY ALL
    """
    for (*group_key, usages), row in zip(
        collect_sorted(run_sql(query, any_fleet)),
        collect_sorted(approx_usage_quantiles(spark, any_fleet)),
        strict=True,
    ):
        assert row[:3] == (*group_key, len(usages))
        rank_tolerance = 0.0005 * len(usages) + 1
        for quantile, estimate in zip((0.5, 0.99, 0.999), row[3:], strict=True):
            assert estimate in usages
            min_rank = bisect_left(usages, estimate) + 1
            max_rank = bisect_right(usages, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * len(usages)
                <= max_rank + rank_tolerance
            )


def test_reporting_sites(spark, any_fleet):
    query = """
        SELECT channel, period, count(DISTINCT site_id) FROM (
            SELECT *, unnest([strftime(moment, '%Y-%m'), strftime(moment, '%Y'), 'all']) AS period
            FROM (SELECT *, make_timestamp(floor(ts)::BIGINT * 1000000) AS moment
                FROM readings WHERE ts BETWEEN 0 AND 4102358400)
        ) WHERE value IS NOT NULL GROUP BY ALL
    """
    for exact, row in zip(
        collect_sorted(run_sql(query, any_fleet)),
        collect_sorted(approx_reporting_sites(spark, any_fleet)),
        strict=True,
    ):
        assert row == (*exact[:2], pytest.approx(exact[2], rel=0.03))


def test_load_shapes(spark, sample_fleet, target):
    query = f"""
        SELECT site_id, DATE '1970-01-01' + day::INTEGER AS usage_date, list(load ORDER BY hour_ts) AS loads
        FROM {LOADS_SQL} GROUP BY ALL HAVING count(*) = 24 AND sum(load) > 0
    """
    days = to_pandas(run_sql(query, sample_fleet))
    result = to_pandas(learning.cluster_load_shapes(spark, sample_fleet, target))
    assert result[["site_id", "usage_date"]].equals(days[["site_id", "usage_date"]])
    loads = np.stack(days.loads)
    np.testing.assert_allclose(result.total_kwh, loads.sum(axis=1))

    shapes = pd.DataFrame(loads / loads.sum(axis=1, keepdims=True))
    centroids = shapes.groupby(result.cluster_id).mean()
    np.testing.assert_allclose(
        result.distance,
        np.linalg.norm(shapes.values - centroids.loc[result.cluster_id].values, axis=1),
        atol=1e-12,
    )
    min_distances = np.linalg.norm(
        shapes.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert np.mean(result.distance <= min_distances + 1e-12) >= 0.98
    baseline_centroids = shapes.groupby(
        loads.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    ).transform("mean")
    assert (result.distance**2).sum() <= (
        (shapes - baseline_centroids) ** 2
    ).values.sum()
    np.testing.assert_allclose(
        np.stack(
            to_pandas(Target(spark, target).release().read("mean_shapes"))["shape"]
        ),
        centroids,
    )


def test_identical_days_form_a_single_cluster(spark):
    shapes = load_shapes.compute_daily_shapes(
        spark.range(24 * 5 + 7).selectExpr(
            "1 AS site_id", "id * 3600 AS hour_ts", "0.5D AS load"
        )
    )
    result = collect_sorted(
        load_shapes.fit_clusters(shapes)
        .assign(shapes)
        .select("total_kwh", "cluster_id", "distance")
    )
    assert result == [(12, 0, pytest.approx(0))] * 5


def test_forecast_outperforms_previous_day_baseline(spark, sample_fleet, target):
    query = f"""
        WITH loads AS (SELECT *, max(hour_ts) OVER (PARTITION BY site_id) - hour_ts < 86400 AS held_out FROM {LOADS_SQL}),
        earlier AS (SELECT site_id, avg(load) AS usual FROM loads WHERE NOT held_out
            GROUP BY ALL HAVING count(*) >= 168)
        SELECT l.site_id, l.hour_ts, l.load AS actual, coalesce(y.load, usual) AS yardstick
        FROM loads l JOIN earlier USING (site_id)
        LEFT JOIN loads y ON y.site_id = l.site_id AND y.hour_ts = l.hour_ts - 86400
        WHERE l.held_out
    """
    expected = to_pandas(run_sql(query, sample_fleet))
    result = to_pandas(learning.forecast_next_day_load(spark, sample_fleet, target))
    assert (
        result.iloc[:, :3].equals(expected.iloc[:, :3])
        and (result.predicted >= 0).all()
    )
    error = (result.predicted - result.actual).abs().sum()
    baseline_error = (expected.yardstick - result.actual).abs().sum()
    assert error <= 0.85 * baseline_error
    assert Target(spark, target).release().read(
        "forecast_errors"
    ).first() == pytest.approx((len(result), error, baseline_error))


def test_forecast_ignores_held_out_day_and_handles_unseen_hours(spark):
    def get_predictions(last_day_load):
        hours = spark.range(240).where("id % 24 != 5 OR id >= 216")
        loads = hours.selectExpr(
            "1 AS site_id",
            "id * 3600 AS hour_ts",
            f"if(id >= 216, {last_day_load}, 2D) AS load",
        )
        loads = load_forecast.hold_out_last_day(loads)
        predictions = load_forecast.predict_load(
            loads.where("held_out"),
            load_forecast.fit_load_profiles(loads.where("NOT held_out")),
        )
        return [row.predicted for row in predictions.collect()]

    assert get_predictions(0) == get_predictions(500) == pytest.approx([2] * 24)


def test_disaggregation_outperforms_uniform_baseline(spark, sample_fleet):
    query = f"""
        SELECT site_id, channel, hour_ts, usage::DOUBLE AS actual, total FROM {WHOLE_HOURS_SQL} JOIN (
            SELECT * FROM {COMPLETE_DAYS_SQL} WINDOW w AS (PARTITION BY site_id, channel)
            QUALIFY count(*) OVER w >= 5 AND day = max(day) OVER w
        ) USING (site_id, channel, day)
    """
    expected = to_pandas(run_sql(query, sample_fleet))
    result = to_pandas(learning.spread_daily_usage(spark, sample_fleet))
    assert (
        result.iloc[:, :4].equals(expected.iloc[:, :4])
        and (result.predicted >= 0).all()
    )
    np.testing.assert_allclose(
        result.groupby(["site_id", "channel"]).predicted.transform("sum"),
        expected.total,
    )
    error, baseline_error = (
        ((estimate - result.actual).abs() / expected.total).mean()
        for estimate in (result.predicted, expected.total / 24)
    )
    assert error <= 0.6 * baseline_error


def test_disaggregation_falls_back_from_site_to_fleet_to_uniform_profile(spark):
    monday = date(1970, 1, 5)
    daily_schema = "site_id bigint, channel string, usage_date date, day_total double"
    training_rows = [
        (site, "gas", monday, 3.0, [3.0 * (hour == peak_hour) for hour in range(24)])
        for site, peak_hour in ((1, 0), (2, 20))
    ]
    days = create_small_df(
        spark, training_rows, f"{daily_schema}, by_hour array<double>"
    )
    daily_totals = create_small_df(
        spark,
        [(*key, monday, 48.0, 100.0) for key in ((1, "gas"), (3, "gas"), (3, "water"))],
        f"{daily_schema}, opening double",
    )
    disaggregated = day_profiles.disaggregate_daily_totals(
        daily_totals,
        day_profiles.fit_profiles(days),
        day_profiles.fit_profiles(days, ("channel",)),
    )
    readings_at_6am = (
        day_profiles.estimate_hourly_readings(disaggregated)
        .where("hour_ts % 86400 = 6 * 3600")
        .drop("hour_ts")
    )
    assert collect_sorted(readings_at_6am) == [
        (1, "gas", 148),
        (3, "gas", 124),
        (3, "water", 112),
    ]


def test_estimated_readings_are_non_decreasing_within_each_day(spark, odd_fleet):
    query = f"""
        SELECT site_id, channel, previous_ts, previous_value, value FROM ({get_definition_sql("clean_history")})
        WHERE ts % 86400 = 0 AND ts - previous_ts = 86400 AND change BETWEEN 0 AND cutoff_invalid_value
    """
    days = to_pandas(run_sql(query, odd_fleet))
    result = to_pandas(learning.spread_daily_imports(spark, odd_fleet))
    assert (
        result.hour_ts.values.reshape(-1, 23)
        == days.previous_ts.values[:, None] + 3600 * np.arange(1, 24)
    ).all()
    assert (
        np.diff(
            np.c_[days.previous_value, result.value.values.reshape(-1, 23), days.value]
        )
        >= 0
    ).all()


def test_sensor_kind_classification_accuracy(spark, sample_fleet, target):
    query = rf"""
        SELECT u.site_id, metadata_id, (
            SELECT if(count(*) = 1,
                replace(regexp_extract(max(channel), 'feed_in|feed_out|solar|gas|water'), 'feed', 'grid'), NULL)
            FROM sensors s WHERE s.site_id = u.site_id AND sensor_id = metadata_id
        ) AS label
        FROM ({get_definition_sql("hourly_usage")}) u WHERE usage > 0 GROUP BY u.site_id, metadata_id HAVING count(*) >= 24
    """
    result = to_pandas(learning.classify_sensor_kind(spark, sample_fleet, target))
    assert result.iloc[:, :3].equals(to_pandas(run_sql(query, sample_fleet)))
    assert set(result.predicted) == set(sensor_kinds.KIND_CONDITIONS)
    accuracy = (result.label == result.predicted)[result.label.notna()].mean()
    assert accuracy >= 0.85
    report = to_pandas(Target(spark, target).release().read("accuracy"))
    assert np.average(report.accuracy, weights=report.sensor_count) == pytest.approx(
        accuracy
    )


def test_site_labels_do_not_leak_into_own_predictions(spark, sample_fleet):
    hourly, sensors = read_tables(spark, sample_fleet, "hourly_stats", "sensors")
    labelled = materialize(
        sensor_kinds.with_labels(sensor_kinds.extract_usage_features(hourly), sensors),
        "features",
    )
    site = labelled.where("label = 'solar'").first().site_id

    def get_predictions(label_expr):
        relabelled = derive(labelled, label=label_expr)
        classified = sensor_kinds.classify(
            relabelled, sensor_kinds.fit_classifier(relabelled)
        )
        return collect_sorted(
            classified.where(f"site_id = {site}").select("metadata_id", "predicted")
        )

    assert get_predictions(f"if(site_id = {site}, 'water', label)") == get_predictions(
        "label"
    )
    assert get_predictions(f"if(site_id = {site}, label, NULL)") == get_predictions(
        "string(NULL)"
    )


def fit_least_squares_yields(daily_yields):
    effects = pd.get_dummies(
        pd.DataFrame(
            {
                "site": daily_yields.site_id.astype(str),
                "day": daily_yields.district + daily_yields.usage_date.astype(str),
            }
        )
    )
    design_matrix = effects.values.astype(float)
    return np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(daily_yields.actual))[0]
    )


def test_solar_yields_are_fitted_by_least_squares(spark, any_fleet):
    query = f"""
        SELECT site_id, DATE '1970-01-01' + day::INTEGER AS usage_date, district, total AS actual
        FROM {COMPLETE_DAYS_SQL} JOIN sites USING (site_id) WHERE channel = 'elec_solar' AND district IS NOT NULL
    """
    daily_yields = to_pandas(run_sql(query, any_fleet))
    result = to_pandas(learning.solar_yield_factors(spark, any_fleet))
    assert len(daily_yields) > 0 and result.iloc[:, :4].equals(daily_yields)
    np.testing.assert_allclose(
        result.expected, fit_least_squares_yields(daily_yields), rtol=1e-10
    )
    np.testing.assert_allclose(result.performance, result.actual / result.expected)


def test_sharded_solar_fit_handles_chains_and_disconnected_components(spark):
    rng = Random(6)
    chain_edges = [(site, day) for site in range(60) for day in (site, site + 1)]
    separate_component = [
        (site, day)
        for site in range(100, 140)
        for day in range(200, 230)
        if rng.random() < 0.4
    ]
    rows = [
        (site, date(2024, 1, 1) + timedelta(day), "Noord", rng.uniform(0.001, 9000))
        for site, day in [*chain_edges, *separate_component, (500, 400)]
    ]
    yields = create_small_df(
        spark, rows, "site_id bigint, usage_date date, district string, actual double"
    )
    result = to_pandas(fit_expected_yields(yields, sites_per_shard=8))
    np.testing.assert_allclose(
        result.expected, fit_least_squares_yields(result), rtol=1e-9
    )
