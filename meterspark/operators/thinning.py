"""Downsample with a deadband filter: drop readings within a tolerance of the last one kept.

Whether a reading is kept depends on the previously kept value, the anchor, so the chunks of a long
series cannot be processed independently. Each chunk is first reduced to a short summary that maps any
incoming anchor to its final anchor. Chaining the summaries gives every chunk its actual incoming anchor,
and all chunks are then downsampled in parallel, with the same result as a sequential scan.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterspark.operators.relational import derive
from meterspark.operators.series import CHUNK_ROWS, TimeSeries
from meterspark.operators.sizing import repartition_by_size
from meterspark.schemas import CHANNEL_KEYS
from meterspark.workspace import materialize

CHUNK_KEYS = (*CHANNEL_KEYS, "chunk")
_CHUNK_KEY_SCHEMA = "site_id bigint, channel string, chunk bigint"


def _get_tolerance(rows: pa.Table) -> float:
    return rows["cutoff_invalid_value"].fill_null(np.finfo(float).max)[0].as_py()


def _scale_values(rows: pa.Table) -> tuple[np.ndarray, float]:
    """Return the values and the tolerance in thousandths, with the values rounded to whole numbers."""
    return np.rint(rows["value"].to_numpy() * 1000), _get_tolerance(rows)


def _find_successors(values: np.ndarray, tolerance: float) -> np.ndarray:
    """For each reading, return the index of the first later one outside its tolerance, or ``len(values)`` if none.

    Level k of the sparse tables holds the maximum and minimum of the 2^k readings starting at each index.
    A vectorized binary lifting search then skips ranges within tolerance, from the longest to the shortest.
    """
    indices = np.arange(len(values) + 1)
    range_max = [np.append(values, np.inf)]
    range_min = [np.append(values, -np.inf)]

    def is_within_tolerance(level: int, start: np.ndarray) -> np.ndarray:
        return (range_max[level][start] - values <= tolerance) & (
            values - range_min[level][start] <= tolerance
        )

    successors = indices[1:]
    while is_within_tolerance(-1, successors).any():
        shifted_indices = np.minimum(indices + 2 ** (len(range_max) - 1), len(values))
        range_max.append(np.maximum(range_max[-1], range_max[-1][shifted_indices]))
        range_min.append(np.minimum(range_min[-1], range_min[-1][shifted_indices]))
    for level in reversed(range(len(range_max) - 1)):
        successors = successors + is_within_tolerance(level, successors) * 2**level
    return successors


def _follow_successors(
    values: np.ndarray, tolerance: float, anchor: float
) -> np.ndarray:
    """Return the indices of the readings kept after ``anchor``, using pointer doubling."""
    jumps = np.append(_find_successors(values, tolerance), len(values))
    kept_indices = np.flatnonzero(np.append(np.abs(values - anchor) > tolerance, True))[
        :1
    ]
    while kept_indices[-1] < len(values):
        kept_indices = np.concatenate([kept_indices, jumps[kept_indices]])
        jumps = jumps[jumps]
    return kept_indices[kept_indices < len(values)]


def _final_anchors(values: np.ndarray, tolerance: float) -> np.ndarray:
    """For each reading, return the chunk's final anchor if that reading is kept."""
    successors = _find_successors(values, tolerance)
    last_kept = np.where(successors < len(values), successors, np.arange(len(values)))
    while (last_kept != last_kept[last_kept]).any():
        last_kept = last_kept[last_kept]
    return values[last_kept]


def _summarize_chunk(rows: pa.Table) -> pa.Table:
    """Return the candidates for the chunk's first kept value (``entries``) and their final anchors (``exits``).

    A candidate is a new running minimum or maximum whose predecessors all fit within the tolerance of one anchor.
    """
    rows = rows.sort_by("ts")
    values, tolerance = _scale_values(rows)
    running_range = np.maximum.accumulate(values) - np.minimum.accumulate(values)
    entry_indices = np.flatnonzero(
        np.r_[
            True,
            (running_range[1:] > running_range[:-1])
            & (running_range[:-1] <= 2 * tolerance),
        ]
    )
    exit_anchors = _final_anchors(values, tolerance)[entry_indices]
    first_row = rows.select([*CHUNK_KEYS, "cutoff_invalid_value"]).slice(0, 1)
    return first_row.append_column(
        "entries", pa.array([values[entry_indices]])
    ).append_column("exits", pa.array([exit_anchors]))


def _chain_chunk_summaries(reports: pa.Table) -> pa.Table:
    reports = reports.sort_by("chunk")
    tolerance = _get_tolerance(reports)
    anchors = [np.inf]
    for entries, exits in zip(reports["entries"], reports["exits"], strict=True):
        outside_tolerance = np.flatnonzero(
            np.abs(entries.values.to_numpy() - anchors[-1]) > tolerance
        )
        anchors.append(
            exits.values.to_numpy()[outside_tolerance[0]]
            if len(outside_tolerance)
            else anchors[-1]
        )
    has_next_chunk = np.arange(len(reports)) < len(reports) - 1
    chunk_anchors = reports.select(CHUNK_KEYS).append_column(
        "anchor", pa.array(anchors[:-1])
    )
    return chunk_anchors.append_column("followed", pa.array(has_next_chunk))


def _downsample_chunk(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("ts")
    values, tolerance = _scale_values(rows)
    anchor = rows["anchor"].fill_null(np.inf)[0].as_py()
    keep_mask = np.zeros(len(rows), bool)
    for start in range(0, len(rows), CHUNK_ROWS):
        kept_indices = start + _follow_successors(
            values[start : start + CHUNK_ROWS], tolerance, anchor
        )
        keep_mask[kept_indices] = True
        anchor = values[kept_indices[-1]] if len(kept_indices) else anchor
    keep_mask[-1] |= not rows["followed"][0].as_py()
    return rows.select([*CHANNEL_KEYS, "ts", "value"]).filter(keep_mask)


def downsample_history(history: TimeSeries, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Keep each series' first and last reading, and every reading outside the tolerance of the last one kept.

    The tolerance is one thousandth of the channel's ``cutoff_invalid_value``.
    """
    history = history.transform(
        lambda rows: rows.select(*CHANNEL_KEYS, "ts", "value", "cutoff_invalid_value")
    )
    if history.crowded:
        chunks = history.transform(
            lambda rows: materialize(rows, "thinning")
        ).with_chunks(chunk_rows)
        chunks = repartition_by_size(chunks, CHUNK_KEYS, history.row_count)
        reports = (
            chunks.filter("chunk > 0")
            .groupBy(*CHUNK_KEYS)
            .applyInArrow(
                _summarize_chunk,
                f"{_CHUNK_KEY_SCHEMA}, cutoff_invalid_value double, entries array<double>, exits array<double>",
            )
        )
        anchors = reports.groupBy(*CHANNEL_KEYS).applyInArrow(
            _chain_chunk_summaries,
            f"{_CHUNK_KEY_SCHEMA}, anchor double, followed boolean",
        )
        chunks = chunks.join(materialize(anchors, "anchors"), list(CHUNK_KEYS), "left")
    else:
        chunks = derive(history.with_chunks(), anchor="double(NULL)", followed="false")
    return chunks.groupBy(*CHUNK_KEYS).applyInArrow(
        _downsample_chunk, "site_id bigint, channel string, ts bigint, value double"
    )
