"""Roll back imported history using only the contents of the statistics tables.

The recorder writes a row after its hour has ended, while an import backdates it to the start of the hour.
A sensor's imported rows are therefore its leading rows where ``created_ts`` equals ``start_ts``.
"""

from pyspark.sql import DataFrame

from meterspark.functions.numbers import INFINITY, difference
from meterspark.functions.text import identifier
from meterspark.operators.crowding import salted_join
from meterspark.operators.relational import (
    derive,
    prefilter_by_keys,
    aggregate_by,
    union,
)
from meterspark.operators.settings import handled_sensors
from meterspark.operators.upsert import find_anchors, last_non_null
from meterspark.schemas import SENSOR_KEYS
from meterspark.workspace import materialize

_IS_BACKDATED = "created_ts = start_ts"


def plan_rollback(
    hourly: DataFrame,
    short_term: DataFrame,
    sensors: DataFrame,
    skewed_sites: str | None,
) -> DataFrame:
    """Return the imported row count, ``recorded_from`` time and sum offsets per handled sensor with imported rows.

    ``hourly_carry`` is the usage that the imported rows added to all later sums. ``short_term_carry`` is the
    same value if an import could have shifted the five-minute sums by it, and null otherwise.
    """
    sensor_summary = aggregate_by(
        derive(hourly, stamped_sum=f"if({_IS_BACKDATED}, sum, NULL)"),
        SENSOR_KEYS,
        recorded_from=f"coalesce(min(start_ts) FILTER (WHERE ({_IS_BACKDATED}) IS NOT TRUE), {INFINITY})",
        deleted_rows=f"count_if({_IS_BACKDATED})",
        hourly_carry=last_non_null("stamped_sum"),
        last_stamped=f"max(start_ts) FILTER (WHERE {_IS_BACKDATED})",
    )
    handled = materialize(sensor_summary, "stamped-sensors").join(
        handled_sensors(sensors), list(SENSOR_KEYS), "left_semi"
    )
    # Only sensors with backdated rows interleaved with recorded rows need to be re-aggregated.
    interleaved = handled.filter("last_stamped >= recorded_from").select(
        *SENSOR_KEYS, "recorded_from"
    )
    backdated = salted_join(
        prefilter_by_keys(hourly.filter(_IS_BACKDATED), interleaved, SENSOR_KEYS),
        interleaved,
        SENSOR_KEYS,
        skewed_sites,
    )
    reaggregated = aggregate_by(
        backdated.filter("start_ts < recorded_from"),
        [*SENSOR_KEYS, "recorded_from"],
        deleted_rows="count(*)",
        hourly_carry=last_non_null("sum"),
    )
    import_summary = union(
        [
            handled.filter("last_stamped < recorded_from").drop("last_stamped"),
            reaggregated,
        ]
    )
    anchors = find_anchors(hourly.filter("sum IS NOT NULL"), short_term)
    return import_summary.join(anchors, list(SENSOR_KEYS), "left").selectExpr(
        *import_summary.columns,
        "if(short_term_sum IS NULL, NULL, hourly_carry) AS short_term_carry",
    )


def _prefilter_retained_rows(hourly: DataFrame, plan: DataFrame) -> DataFrame:
    """Drop most backdated rows before the shuffle, for sensors whose backdated rows will all be deleted."""
    last_backdated = aggregate_by(
        hourly.filter(_IS_BACKDATED), SENSOR_KEYS, last_stamped="max(start_ts)"
    ).join(plan, list(SENSOR_KEYS), "left")
    retained_sensors = last_backdated.filter(
        "(last_stamped < recorded_from) IS NOT TRUE"
    )
    return hourly.filter(f"({_IS_BACKDATED}) IS NOT TRUE").union(
        prefilter_by_keys(hourly.filter(_IS_BACKDATED), retained_sensors, SENSOR_KEYS)
    )


def withdraw(
    table: DataFrame, grain: str, plan: DataFrame, skewed_sites: str | None
) -> DataFrame:
    """Apply a :func:`plan_rollback` plan to one table. Only hourly rows are deleted, and only sums are updated."""
    cutoff_expr = "recorded_from" if grain == "hourly" else "double(NULL)"
    adjustments = plan.selectExpr(
        *SENSOR_KEYS, f"{cutoff_expr} AS _kept_from", f"{grain}_carry AS _carry"
    )
    candidates = _prefilter_retained_rows(table, plan) if grain == "hourly" else table
    retained = salted_join(
        candidates, adjustments, SENSOR_KEYS, skewed_sites, "left"
    ).filter("(start_ts < _kept_from) IS NOT TRUE")
    adjusted = derive(
        retained, sum=f"if(_carry IS NULL, sum, {difference('sum', '_carry', 6)})"
    )
    return adjusted.selectExpr(*map(identifier, table.columns))
