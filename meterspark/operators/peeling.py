"""Iteratively remove spikes and dips until none remain.

All passes over a chunk run in a single task, on NumPy arrays. Chunks of a long series overlap with
their neighbours. The influence of data beyond the overlap advances by one remaining reading
per pass, so a chunk's result is exact for about as many passes as the overlap has readings.
Only series that need more passes than that go through another Spark iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterspark.operators.relational import derive, lookup_join, aggregate_by, union
from meterspark.operators.series import CHUNK_ROWS, TimeSeries
from meterspark.operators.sizing import (
    repartition_by_size,
    min_shuffle_partitions,
    estimate_num_partitions,
)
from meterspark.schemas import CHANNEL_KEYS
from meterspark.workspace import materialize

CHUNK_KEYS = (*CHANNEL_KEYS, "chunk")
OVERLAP_ROWS = 10_000

_READING_COLUMNS = (*CHANNEL_KEYS, "ts", "value", "cutoff_invalid_value", "passes_done")
_SPIKE_REPORT_SCHEMA = "site_id bigint, channel string, ts bigint, value double, kind string, round_no int, exact_until int"


def _compute_removal_passes(
    values: np.ndarray, cutoff: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each value, the pass that removes it (0 if it is kept) and whether it is a spike."""
    removal_pass = np.zeros(len(values), np.int32)
    is_spike = np.zeros(len(values), bool)
    prev_idx = np.arange(-1, len(values) - 1)
    next_idx = np.arange(1, len(values) + 1)
    candidates = np.arange(len(values))
    pass_no = 0
    while len(
        candidates := candidates[(candidates > 0) & (candidates < len(values) - 1)]
    ):
        pass_no += 1
        previous = values[prev_idx[candidates]]
        current = values[candidates]
        following = values[next_idx[candidates]]
        spike_mask = (np.rint((current - previous) * 1000) / 1000 > cutoff) & (
            current > following
        )
        removed_idx = candidates[
            spike_mask | ((current < previous) & (following >= previous))
        ]
        removal_pass[removed_idx] = pass_no
        is_spike[candidates[spike_mask]] = True
        # Only the values next to a removed run get new neighbours, so only they need rechecking.
        left, right = (
            neighbours[removal_pass[neighbours] == 0]
            for neighbours in (prev_idx[removed_idx], next_idx[removed_idx])
        )
        next_idx[left], prev_idx[right] = right, left
        candidates = np.union1d(left, right)
    return removal_pass, is_spike


def _count_exact_passes(overlap_passes: np.ndarray) -> int:
    """Count the passes unaffected by data beyond an overlap, given the removal pass of each of its readings, outermost first."""
    skipped = 0
    for idx in np.flatnonzero(overlap_passes):
        skipped += overlap_passes[idx] <= idx - skipped
    return len(overlap_passes) - skipped


def _detect_chunk_spikes(rows: pa.Table) -> pa.Table:
    """Return the chunk's removed readings, plus a row with the last exact pass for each side where the series continues."""
    rows = rows.sort_by("ts")
    first_row, last_row = rows.take([0, len(rows) - 1]).to_pylist()
    removal_pass, is_spike = _compute_removal_passes(
        rows["value"].to_numpy(), rows["cutoff_invalid_value"].to_numpy()[0]
    )
    owned_idx = np.flatnonzero(rows["own"].to_numpy())
    removed_idx = owned_idx[removal_pass[owned_idx] > 0]
    removed = (
        rows.select([*CHANNEL_KEYS, "ts", "value"])
        .take(removed_idx)
        .append_column(
            "kind",
            pa.array(np.where(is_spike[removed_idx], "spike", "dip"), pa.string()),
        )
        .append_column(
            "round_no",
            pa.array(removal_pass[removed_idx] + first_row["passes_done"], pa.int32()),
        )
        .append_column("exact_until", pa.nulls(len(removed_idx), pa.int32()))
    )
    overlaps = (
        (removal_pass[: owned_idx[0]], first_row["opens"]),
        (removal_pass[: owned_idx[-1] : -1], last_row["closes"]),
    )
    pass_limits = [
        first_row["passes_done"] + _count_exact_passes(overlap)
        for overlap, is_series_end in overlaps
        if not is_series_end
    ]
    limit_rows = [
        {name: first_row[name] for name in CHANNEL_KEYS} | {"exact_until": limit}
        for limit in pass_limits
    ]
    return pa.concat_tables([removed, pa.Table.from_pylist(limit_rows, removed.schema)])


def _detect_spikes_by_chunk(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy(*CHUNK_KEYS).applyInArrow(
        _detect_chunk_spikes, _SPIKE_REPORT_SCHEMA
    )


def _as_single_chunk(readings: DataFrame) -> DataFrame:
    return readings.selectExpr(
        *_READING_COLUMNS,
        "0L AS chunk",
        "true AS own",
        "true AS opens",
        "true AS closes",
    )


def _with_chunk_overlap(chunks: DataFrame, overlap_rows: int) -> DataFrame:
    """Copy readings near a chunk boundary to the adjacent chunk, and flag a series' first (``opens``) and last (``closes``) row."""
    series_window = "(PARTITION BY site_id, channel ORDER BY chunk)"
    chunk_partition = f"PARTITION BY {', '.join(CHUNK_KEYS)}"
    adjacent_chunks = {
        "earlier": f"lag(chunk) OVER {series_window}",
        "later": f"lead(chunk) OVER {series_window}",
    }
    chunk_sizes = derive(
        aggregate_by(chunks, CHUNK_KEYS, size="count(*)"), **adjacent_chunks
    )
    with_position = derive(
        chunks.join(chunk_sizes, list(CHUNK_KEYS)),
        place=f"row_number() OVER ({chunk_partition} ORDER BY ts)",
    )
    target_chunks = f"if(place <= {overlap_rows}, earlier, NULL), if(place > size - {overlap_rows}, later, NULL)"
    replicated = with_position.selectExpr(
        "*", f"explode(array_compact(array(chunk, {target_chunks}))) AS holder"
    )
    return replicated.selectExpr(
        *_READING_COLUMNS,
        "holder AS chunk",
        "holder = chunk AS own",
        "earlier IS NULL AND place = 1 AS opens",
        "later IS NULL AND place = size AS closes",
    )


def detect_spikes(history: TimeSeries, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return the readings removed as spikes or dips, each with its ``kind`` and the pass that removed it, ``round_no``.

    A spike exceeds its predecessor by more than the cutoff and is above its successor. A dip
    is below its predecessor, while its successor is not. Each pass compares all readings
    with their remaining neighbours and removes the spikes and dips simultaneously.
    """
    pending = derive(
        history.rows.select(*CHANNEL_KEYS, "ts", "value", "cutoff_invalid_value"),
        passes_done="0",
    )
    unskewed = pending.filter(f"NOT ({history.crowded or 'false'})")
    results = [
        _detect_spikes_by_chunk(
            _as_single_chunk(
                repartition_by_size(unskewed, CHANNEL_KEYS, history.row_count)
                if history.crowded
                else unskewed
            )
        )
    ]
    pending = pending.filter(history.crowded) if history.crowded else None
    while pending is not None:
        pending = materialize(pending, "peeling")
        chunks = TimeSeries(pending, CHANNEL_KEYS).with_chunks(chunk_rows)
        overlapping_chunks = _with_chunk_overlap(
            chunks.filter("chunk > 0"), min(chunk_rows, OVERLAP_ROWS)
        )
        with min_shuffle_partitions(
            pending.sparkSession, estimate_num_partitions(history.row_count)
        ):
            reports = materialize(
                _detect_spikes_by_chunk(
                    union(
                        [
                            _as_single_chunk(chunks.filter("chunk = 0")),
                            overlapping_chunks,
                        ]
                    )
                ),
                "peeled",
            )
        pass_limits = aggregate_by(
            reports, CHANNEL_KEYS, passes_done="min(exact_until)"
        )
        confirmed = lookup_join(reports, pass_limits, CHANNEL_KEYS).filter(
            "round_no <= coalesce(passes_done, round_no)"
        )
        results.append(confirmed.drop("passes_done"))
        # A series has converged if its last exact pass removed nothing.
        unconverged = (
            confirmed.filter("round_no = passes_done")
            .select(*CHANNEL_KEYS, "passes_done")
            .distinct()
        )
        remaining = lookup_join(
            pending.drop("passes_done"), unconverged, CHANNEL_KEYS
        ).join(confirmed, [*CHANNEL_KEYS, "ts"], "left_anti")
        pending = None if unconverged.isEmpty() else remaining
    return union(results).drop("exact_until")
