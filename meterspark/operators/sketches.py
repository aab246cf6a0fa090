"""Fleet-wide statistics from fixed-size sketches, which are merged map-side before the shuffle."""

from pyspark.sql import DataFrame

from meterspark.functions.times import is_valid_timestamp, month_of
from meterspark.operators.relational import derive, aggregate_by
from meterspark.operators.settings import key_by_sensor, with_catalogue
from meterspark.operators.usage import channel_usage
from meterspark.schemas import SERIES_KEYS


def usage_quantiles(
    hourly: DataFrame, sensors: DataFrame, catalogue: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of positive hourly usage per channel and unit, with rank error at most 1 / ``accuracy``."""
    settings = with_catalogue(key_by_sensor(sensors), catalogue).filter(
        "unit IS NOT NULL"
    )
    return aggregate_by(
        channel_usage(hourly, settings).filter("usage > 0"),
        ["channel", "unit"],
        usage_count="count(*)",
        found=f"approx_percentile(usage, array(0.5, 0.99, 0.999), {accuracy})",
    ).selectExpr(
        "channel",
        "unit",
        "usage_count",
        "found[0] AS p50",
        "found[1] AS p99",
        "found[2] AS p999",
    )


def monthly_site_sketches(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of ``sites`` with history per channel and UTC month; precision 14 gives <1% error."""
    with_month = derive(
        readings.filter(f"value IS NOT NULL AND {is_valid_timestamp('ts')}"),
        month_start=month_of("ts"),
    )
    return aggregate_by(
        with_month,
        ["channel", "month_start"],
        sites=f"hll_sketch_agg(site_id, {precision})",
    )


def estimate_sites(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into a ``site_estimate`` per channel for each month, each year and all time."""
    periods = "array(left(string(month_start), 7), left(string(month_start), 4), 'all')"
    return aggregate_by(
        sketches.selectExpr("channel", f"explode({periods}) AS period", "sites"),
        ["channel", "period"],
        site_estimate="hll_sketch_estimate(hll_union_agg(sites))",
    )


def find_heavy_hitter_series(
    readings: DataFrame, min_fraction: float = 0.01
) -> DataFrame:
    """Return the series that account for at least ``min_fraction`` of all staged rows.

    Partial aggregation shuffles only one counter per series and task, so exact counts are cheap enough.
    """
    counts = aggregate_by(readings, SERIES_KEYS, row_estimate="count(*)")
    return derive(counts, total_rows=f"{readings.count()}L").filter(
        f"row_estimate >= total_rows * {min_fraction}"
    )
