"""Upsert a timeline into the hourly and short-term statistics tables, or preview the changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterspark.functions.numbers import net_total, difference, increase_exceeds
from meterspark.functions.text import identifier
from meterspark.functions.times import epoch_day
from meterspark.operators.crowding import detect_skewed_sites, salted_join
from meterspark.operators.relational import (
    derive,
    prefilter_by_keys,
    aggregate_by,
    union,
)
from meterspark.operators.settings import handled_sensors, mark_handled
from meterspark.operators.timeline import (
    TIMELINE_INPUT_COLUMNS,
    ImportRules,
    build_timeline,
    profile_import,
)
from meterspark.schemas import CHANNEL_KEYS, SENSOR_KEYS
from meterspark.workspace import materialize

ROW_KEYS = (*SENSOR_KEYS, "start_ts")

# Rebuilt sums have 3 decimal places, so any smaller difference is rounding error.
ROUNDING_TOLERANCE = 0.0005

IS_INSERTED = "origin != 'recorded' AND repair != 'baseline'"


def last_non_null(column: str) -> str:
    """Return a SQL aggregate for the latest non-null value of a statistics column, by ``start_ts``."""
    return f"max_by({column}, start_ts) FILTER (WHERE {column} IS NOT NULL)"


def _is_changed(old: str, new: str) -> str:
    exceeds_tolerance = increase_exceeds(
        f"greatest({old}, {new})", f"least({old}, {new})", f"{ROUNDING_TOLERANCE}D"
    )
    return f"coalesce(({old} IS NULL) != ({new} IS NULL) OR {exceeds_tolerance}, false)"


def rebuild_hourly_rows(
    timeline: DataFrame, rules: ImportRules = ImportRules()
) -> DataFrame:
    """Return the post-import hourly rows of the handled sensors, each tagged with its ``action``.

    Only ``sum`` is updated on recorded rows. A recorded baseline row is left unchanged.
    """
    insert_values = {
        "state": "state" if rules.state_from == "reading" else "new_sum",
        "created_ts": "start_ts",
    }
    input_columns = timeline.columns
    return derive(
        timeline.filter(f"origin = 'recorded' OR {IS_INSERTED}"),
        action="CASE WHEN origin != 'recorded' THEN 'insert' WHEN repair = 'baseline' THEN 'keep' ELSE 'update' END",
        sum="new_sum",
        **{
            name: f"if(origin = 'recorded', {name}, {value})"
            for name, value in insert_values.items()
            if name in input_columns
        },
    )


def backfill_hourly(
    readings: DataFrame,
    sensors: DataFrame,
    hourly: DataFrame,
    rules: ImportRules = ImportRules(),
) -> DataFrame:
    """Return the full hourly table after the import. Inserted rows have a null ``id``.

    Recorded rows keep all their columns in the timeline, so the upsert is a union and
    avoids joining the result back to the table.
    """
    profile = profile_import(readings, sensors, hourly, rules)
    rebuilt = rebuild_hourly_rows(
        build_timeline(readings, sensors, hourly, rules, profile), rules
    )
    unchanged = salted_join(
        hourly,
        profile.bounds.select(*SENSOR_KEYS),
        SENSOR_KEYS,
        profile.crowded,
        "left_anti",
    )
    return union([rebuilt.select(*hourly.columns), unchanged])


def first_free_id(table: DataFrame) -> int:
    """Return the smallest positive id greater than every id in the table."""
    return table.selectExpr("greatest(max(id), 0) + 1").first()[0]


def with_new_ids(df: DataFrame, start_id: int) -> DataFrame:
    """Fill each null ``id`` with a unique value of at least ``start_id``. The ids are not consecutive."""
    return derive(df, id=f"coalesce(id, {start_id} + monotonically_increasing_id())")


def merge_rows(
    table: DataFrame, changes: DataFrame, updated: Sequence[str] | None = None
) -> DataFrame:
    """Merge changes into a statistics table, keyed on sensor and timestamp.

    The ``action`` column selects the operation: ``delete`` the row, ``update`` the columns present in
    ``changes``, or ``insert`` the row without an id. Pass ``updated`` to restrict which columns are updated.
    """
    value_columns = [
        name
        for name in changes.columns
        if name in table.columns and name not in ROW_KEYS
    ]
    updated = value_columns if updated is None else updated
    updates_and_deletes = changes.filter("action IN ('update', 'delete')").selectExpr(
        *ROW_KEYS, "action", *(f"{name} AS _new_{name}" for name in updated)
    )
    merged = derive(
        table.join(updates_and_deletes, list(ROW_KEYS), "left").filter(
            "action IS DISTINCT FROM 'delete'"
        ),
        **{name: f"if(action IS NULL, {name}, _new_{name})" for name in updated},
    )
    inserts = changes.filter("action = 'insert'").select(*ROW_KEYS, *value_columns)
    return union([merged.selectExpr(*map(identifier, table.columns)), inserts])


def apply_changes(
    table: DataFrame, changes: DataFrame, updated: Sequence[str] | None = None
) -> DataFrame:
    """Return the full statistics table after :func:`merge_rows`, with new ids assigned to inserted rows."""
    return with_new_ids(merge_rows(table, changes, updated), first_free_id(table))


def find_anchors(hourly: DataFrame, short_term: DataFrame) -> DataFrame:
    """Return each sensor's anchor: the latest timestamp in both tables, with its ``hourly_sum`` and ``short_term_sum``.

    Five-minute rows cover only a few days, so the rest of the hourly history is filtered out before the shuffle.
    """
    recent_hourly = prefilter_by_keys(
        hourly,
        short_term,
        [*(f"bigint({name})" for name in SENSOR_KEYS), epoch_day("double(start_ts)")],
    )
    matched = recent_hourly.selectExpr(*ROW_KEYS, "sum AS hourly_sum").join(
        short_term.select(*ROW_KEYS, "sum"), list(ROW_KEYS)
    )
    return aggregate_by(
        matched,
        SENSOR_KEYS,
        anchor_ts="max(start_ts)",
        hourly_sum="max_by(hourly_sum, start_ts)",
        short_term_sum="max_by(sum, start_ts)",
    )


def find_import_anchors(
    new_hourly: DataFrame, sensors: DataFrame, short_term: DataFrame
) -> DataFrame:
    """Return the anchors of the handled sensors, using only hourly rows with a non-null sum after the import."""
    anchors = find_anchors(new_hourly.filter("sum IS NOT NULL"), short_term)
    return anchors.join(handled_sensors(sensors), list(SENSOR_KEYS), "left_semi")


def _with_shifted_sum(short_term: DataFrame, anchors: DataFrame) -> DataFrame:
    anchor_sums = anchors.select(*SENSOR_KEYS, "hourly_sum", "short_term_sum")
    joined = salted_join(
        short_term, anchor_sums, SENSOR_KEYS, detect_skewed_sites(short_term), "left"
    )
    return derive(
        joined,
        new_sum=f"coalesce({net_total(['sum', 'hourly_sum'], ['short_term_sum'], 6)}, sum)",
    )


def shift_short_term(short_term: DataFrame, anchors: DataFrame) -> DataFrame:
    """Offset each sensor's five-minute sums so that they match the hourly sum at its anchor.

    Sensors with no anchor, or with a null sum at the anchor, are left unchanged.
    """
    return derive(_with_shifted_sum(short_term, anchors), sum="new_sum").select(
        *short_term.columns
    )


def compute_import_changes(
    readings: DataFrame,
    sensors: DataFrame,
    hourly: DataFrame,
    short_term: DataFrame,
    rules: ImportRules,
) -> DataFrame:
    """Return an import's inserts and sum updates for both tables, tagged with ``grain`` and ``action``.

    Measure columns hold the values to be stored, and ``old_sum`` holds the previous sum.
    """
    columns = (*ROW_KEYS, "action", "created_ts", "state", "old_sum", "sum")
    timeline = build_timeline(
        readings, sensors, hourly.select(*TIMELINE_INPUT_COLUMNS, "created_ts"), rules
    )
    changed = rebuild_hourly_rows(derive(timeline, old_sum="sum"), rules).filter(
        "action != 'keep'"
    )
    upserts = materialize(changed.select(*columns), "upserts")
    shifted = _with_shifted_sum(short_term, find_anchors(upserts, short_term)).filter(
        "new_sum != sum"
    )
    updates = derive(shifted, action="'update'", old_sum="sum", sum="new_sum").select(
        *columns
    )
    return union(
        [derive(upserts, grain="'hourly'"), derive(updates, grain="'short_term'")]
    )


def measure_offsets(hourly: DataFrame, short_term: DataFrame) -> DataFrame:
    """Return the anchor and the offset between the two tables' sums for each sensor with five-minute sums."""
    counts = aggregate_by(
        short_term, SENSOR_KEYS, short_term_rows="count(*)", sums="count(sum)"
    ).filter("sums > 0")
    return counts.join(
        find_anchors(hourly, short_term), list(SENSOR_KEYS), "left"
    ).selectExpr(
        *SENSOR_KEYS,
        "anchor_ts",
        "hourly_sum",
        "short_term_sum",
        f"{difference('hourly_sum', 'short_term_sum', 6)} AS sum_offset",
        "short_term_rows",
    )


def summarize_hourly_changes(timeline: DataFrame, short_term: DataFrame) -> DataFrame:
    """Return the ``inserted`` and ``updated`` row counts, ``new_total`` and anchor sums for each handled sensor."""
    short_term_sums = short_term.selectExpr(
        *ROW_KEYS, "sum AS short_term_sum", "true AS shared"
    )
    return aggregate_by(
        timeline.filter("repair != 'baseline'").join(
            short_term_sums, list(ROW_KEYS), "left"
        ),
        SENSOR_KEYS,
        inserted="count_if(origin != 'recorded')",
        updated=f"count_if(origin = 'recorded' AND {_is_changed('sum', 'new_sum')})",
        new_total="max_by(new_sum, start_ts)",
        hourly_sum="max_by(new_sum, start_ts) FILTER (WHERE shared)",
        short_term_sum="max_by(short_term_sum, start_ts) FILTER (WHERE shared)",
    )


def preview_import(
    change_summary: DataFrame,
    sensors: DataFrame,
    hourly: DataFrame,
    short_term: DataFrame,
) -> DataFrame:
    """Report what the import would change in both tables for every settings row, including unhandled ones."""
    shift_counts = aggregate_by(
        _with_shifted_sum(short_term, change_summary),
        SENSOR_KEYS,
        shifted=f"count_if({_is_changed('sum', 'new_sum')})",
    )
    old_totals = aggregate_by(hourly, SENSOR_KEYS, old_total=last_non_null("sum"))
    report = mark_handled(sensors)
    for metrics in (change_summary, shift_counts, old_totals):
        report = report.join(metrics, list(SENSOR_KEYS), "left")
    return report.selectExpr(
        *CHANNEL_KEYS,
        "metadata_id AS sensor_id",
        "handled",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("inserted", "updated", "shifted")
        ),
        "old_total",
        "if(handled, new_total, old_total) AS new_total",
    )


def preview_rerun(
    readings: DataFrame,
    sensors: DataFrame,
    imported: DataFrame,
    rules: ImportRules = ImportRules(),
) -> DataFrame:
    """Report per sensor what re-importing the same readings would change in the ``imported`` hourly table."""
    is_changed = f"origin = 'recorded' AND {_is_changed('sum', 'new_sum')}"
    change_summary = aggregate_by(
        build_timeline(
            readings, sensors, imported.select(*TIMELINE_INPUT_COLUMNS), rules
        ),
        SENSOR_KEYS,
        added=f"count_if({IS_INSERTED})",
        changed=f"count_if({is_changed})",
        first_changed_ts=f"min(start_ts) FILTER (WHERE {is_changed})",
    )
    row_counts = aggregate_by(imported, SENSOR_KEYS, row_count="count(*)")
    return row_counts.join(change_summary, list(SENSOR_KEYS), "left").fillna(
        0, ["added", "changed"]
    )
