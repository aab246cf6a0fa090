"""Skew-aware window calculations over time series of any length.

A window partitioned by series sorts each series in a single task. This is fastest for a typical
household and is used for sites known not to be skewed. The series of a skewed site are split into
time blocks instead, and the same windows run within each block. State from earlier blocks is
carried forward by a second window over one summary row per block. With at most one row per
second, a daily block holds at most 86,400 rows and a century produces 36,525 summary rows,
regardless of the series' share of the table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from meterspark.functions.text import identifier
from meterspark.functions.times import SECONDS_PER_DAY
from meterspark.operators.crowding import ALL_SITES
from meterspark.operators.relational import derive, lookup_join, aggregate_by
from meterspark.operators.sizing import repartition_by_size
from meterspark.workspace import materialize

CHUNK_ROWS = 100_000

# Block ID for rows with a null timestamp, which sort first.
_MIN_SENTINEL = -(2**63) + 1
# Block ID for all rows of a non-skewed series. No real timestamp maps to it.
_UNSPLIT_BLOCK = _MIN_SENTINEL + 1
_IS_SPLIT = f"_block != {_UNSPLIT_BLOCK}"

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class TimeSeries:
    """A DataFrame of time series with skew-aware window operations.

    ``keys`` identify a series and must not be null. Rows are ordered by ``time``, with ``ties`` as tiebreakers.
    ``crowded`` is an SQL condition on the keys that selects the skewed series to split into blocks, as
    returned by :func:`~meterspark.operators.crowding.detect_skewed_sites`. By default, all series are split.
    Between operations, skewed series carry an internal ``_block`` column. Unioned input may mark each branch
    with a constant ``_crowded`` column, so that non-skewed branches are pruned when reading skewed rows.
    ``row_count`` is an optional row estimate used to size the partitions for sorting.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    time: str = "ts"
    crowded: str | None = ALL_SITES
    ties: tuple[str, ...] = ()
    block_width: int = SECONDS_PER_DAY
    row_count: int = 0

    def transform(self, func: Transform) -> "TimeSeries":
        """Return a copy with ``func`` applied to the rows. It must not modify keys or timestamps."""
        return replace(self, rows=func(self.rows))

    def per_block(self, table: DataFrame) -> DataFrame:
        """Prepare a table with one row per series for :meth:`join` by replicating each row per block."""
        if not self.crowded:
            return table
        blocks = self._blocked().filter(_IS_SPLIT).select(*self._block_keys).distinct()
        replicated = derive(
            table.join(blocks, list(self.keys), "left"),
            _block=f"coalesce(_block, {_UNSPLIT_BLOCK})",
        )
        return materialize(replicated, "block-settings")

    def join(self, block_table: DataFrame) -> "TimeSeries":
        """Inner join a table prepared by :meth:`per_block`, dropping series that have no match.

        The block ID salts the join key, and subsequent windows reuse the shuffle.
        """
        repartitioned = repartition_by_size(
            self._blocked(), self._block_keys, self.row_count
        )
        return replace(self, rows=repartitioned.join(block_table, self._block_keys))

    def one_per_time(self, order_by: str, exempt: str = "false") -> "TimeSeries":
        """Deduplicate by timestamp, keeping the first row in ``order_by`` order and all rows matching ``exempt``.

        Subsequent calculations reuse this shuffle and sort.
        """
        window = f"(PARTITION BY {', '.join(self._block_keys)} ORDER BY {self.time}, {order_by})"
        flagged = derive(
            self._blocked(), _repeats=f"lag({self.time}) OVER {window} <=> {self.time}"
        )
        return replace(
            self, rows=flagged.filter(f"NOT _repeats OR {exempt}").drop("_repeats")
        )

    def with_previous(self, *columns: str) -> DataFrame:
        """Add ``previous_<column>`` for the time column and each given column; null on a series' first row."""
        return self.scan(columns)

    def with_totals(self, **amounts: str) -> DataFrame:
        """Add running totals, including the current row, of expressions that must not be null."""
        return self._run((), _identity, amounts)

    def scan(
        self,
        columns: Sequence[str] = (),
        row_transform: Transform = _identity,
        **amounts: str,
    ) -> DataFrame:
        """Apply :meth:`with_previous`, then a ``row_transform`` that adds columns row by row, then :meth:`with_totals`."""
        return self._run(
            list(dict.fromkeys((self.time, *columns))), row_transform, amounts
        )

    def with_chunks(self, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
        """Add a ``chunk`` ID for operations that need consecutive rows in the same task.

        A series that needs no splitting is entirely in chunk 0. Others are split at block boundaries into
        chunks of about ``chunk_rows`` rows, with positive IDs that increase over time.
        """
        if not self.crowded:
            return derive(self.rows, chunk="0L")
        blocked_rows = self._blocked()
        block_sizes = derive(
            aggregate_by(
                blocked_rows.filter(_IS_SPLIT), self._block_keys, size="count(*)"
            ),
            chunk=f"1 + {self._total_before_block('size')} div {chunk_rows}",
            series_size=f"sum(size) OVER (PARTITION BY {', '.join(self.keys)})",
        )
        chunk_lookup = materialize(
            block_sizes.filter(f"series_size > {chunk_rows}").select(
                *self._block_keys, "chunk"
            ),
            "chunks",
        )
        return derive(
            lookup_join(blocked_rows, chunk_lookup, self._block_keys, "left"),
            chunk="coalesce(chunk, 0)",
        ).drop("_block")

    @property
    def _block_keys(self) -> list[str]:
        return [*self.keys, "_block"] if self.crowded else list(self.keys)

    def _blocked(self) -> DataFrame:
        if not self.crowded or "_block" in self.rows.columns:
            return self.rows.drop("_crowded")
        skew_condition = "_crowded" if "_crowded" in self.rows.columns else self.crowded
        block_id = f"coalesce(floor({self.time} / {self.block_width}), {_MIN_SENTINEL})"
        return derive(
            self.rows, _block=f"if({skew_condition}, {block_id}, {_UNSPLIT_BLOCK})"
        ).drop("_crowded")

    def _within_block(self, frame: str = "") -> str:
        return f"(PARTITION BY {', '.join(self._block_keys)} ORDER BY {', '.join((self.time, *self.ties))} {frame})"

    def _across_blocks(self, frame: str = "") -> str:
        return f"(PARTITION BY {', '.join(self.keys)} ORDER BY _block {frame})"

    def _total_before_block(self, amount: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum({amount}) OVER {self._across_blocks(frame)}, 0)"

    def _lags(self, lag_columns: Sequence[str]) -> dict[str, str]:
        return {
            f"previous_{name}": f"lag({name}) OVER {self._within_block()}"
            for name in lag_columns
        }

    def _run(
        self,
        lag_columns: Sequence[str],
        row_transform: Transform,
        amounts: Mapping[str, str],
    ) -> DataFrame:
        rows = self._blocked()
        lags = self._lags(lag_columns)
        running_window = self._within_block("ROWS UNBOUNDED PRECEDING")
        totals = {
            name: f"sum({amount}) OVER {running_window}"
            for name, amount in amounts.items()
        }
        if not self.crowded:
            return derive(row_transform(derive(rows, **lags)), **totals)

        is_first_in_block = f"lag({self.time}) OVER {self._within_block()} IS NULL"
        lags = {
            name: f"if({is_first_in_block}, _forward_{name}, {lag})"
            for name, lag in lags.items()
        }
        totals = {
            name: f"coalesce(_forward_{name}, 0) + {total}"
            for name, total in totals.items()
        }
        carryover = self._brought_forward(
            rows.filter(_IS_SPLIT), lag_columns, row_transform, amounts
        )
        with_lags = derive(rows.join(carryover, self._block_keys, "left"), **lags)
        return derive(row_transform(with_lags), **totals).drop(
            "_block", *(f"_forward_{name}" for name in lags | totals)
        )

    def _brought_forward(
        self,
        rows: DataFrame,
        lag_columns: Sequence[str],
        row_transform: Transform,
        amounts: Mapping[str, str],
    ) -> DataFrame:
        """Return the state carried into each block: the preceding row's ``lag_columns`` and running totals."""
        sort_key = (
            f"struct({', '.join((self.time, *self.ties))})" if self.ties else self.time
        )
        summary_exprs = {
            f"_last_{name}": f"max_by({name}, {sort_key})" for name in lag_columns
        }
        lags = {
            f"previous_{name}": f"lag(_last_{name}) OVER {self._across_blocks()}"
            for name in lag_columns
        }
        if lag_columns and amounts:
            # A block's first row depends on a row in the previous block, so it cannot be summed within
            # the block. Keep that row in the block summary and compute its amount there instead.
            non_key_columns = [
                name for name in rows.columns if name not in self._block_keys
            ]
            summary_exprs |= {
                name: f"min_by({identifier(name)}, {sort_key})"
                for name in non_key_columns
            }
            summary_exprs |= {
                f"_total_{name}": f"sum(if(previous_{self.time} IS NULL, 0, {amount}))"
                for name, amount in amounts.items()
            }
            transformed = row_transform(derive(rows, **self._lags(lag_columns)))
            block_summaries = row_transform(
                derive(
                    aggregate_by(transformed, self._block_keys, **summary_exprs), **lags
                )
            )
            block_totals = {
                name: f"{amount} + _total_{name}" for name, amount in amounts.items()
            }
        else:
            summary_exprs |= {
                f"_total_{name}": f"sum({amount})" for name, amount in amounts.items()
            }
            block_summaries = derive(
                aggregate_by(rows, self._block_keys, **summary_exprs), **lags
            )
            block_totals = {name: f"_total_{name}" for name in amounts}
        return block_summaries.selectExpr(
            *self._block_keys,
            *(f"{name} AS _forward_{name}" for name in lags),
            *(
                f"{self._total_before_block(total)} AS _forward_{name}"
                for name, total in block_totals.items()
            ),
        )
