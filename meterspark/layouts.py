"""Declarative specs for provider export formats, so an export can be ingested without a custom reader."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame

from meterspark.functions.text import identifier, literal
from meterspark.operators.relational import derive

# Maps each container format to its upload table and default file extension.
CONTAINER_FORMATS = {
    "csv": ("text", ".csv"),
    "json": ("text", ".json"),
    "workbook": ("binary", ".xlsx"),
    "archive": ("binary", ".zip"),
}

# Pseudo-column that lets filters match on a row's source file name in a bulk delivery.
FILE_NAME = "(file name)"

_LITERAL_MATCH_FUNCTIONS = {
    ("", ""): "contains",
    ("^", ""): "startswith",
    ("", r"\z"): "endswith",
    ("^", r"\z"): "equal_null",
}


def _regex_match_sql(text: str, pattern: str) -> str:
    """Build a match predicate. Literal patterns skip the regex engine, as every channel's filters run on every row."""
    if literal_match := re.fullmatch(r"(\^?)([\w ]+)(\\z|)", pattern, re.ASCII):
        return f"{_LITERAL_MATCH_FUNCTIONS[literal_match.group(1, 3)]}({text}, {literal(literal_match[2])})"
    return f"{text} RLIKE {literal(pattern)}"


@dataclass(frozen=True)
class RowFilter:
    """Keep rows where ``column`` contains a match for the regex ``pattern``, or drop them if ``include`` is false.

    Null values never match.
    """

    column: str
    pattern: str
    include: bool = True

    @property
    def condition(self) -> str:
        """The filter as a SQL predicate."""
        is_match = f"coalesce({_regex_match_sql(f'string({identifier(self.column)})', self.pattern)}, false)"
        return is_match if self.include else f"NOT {is_match}"


@dataclass(frozen=True)
class Channel:
    """A time series to extract from an export: one value column, from the rows that pass all ``filters``.

    If ``accumulate`` is set, the column holds per-interval usage, and its cumulative sum is the reading.
    """

    name: str
    column: str
    filters: tuple[RowFilter, ...] = ()
    accumulate: bool = False
    resolution: str = "high"


@dataclass(frozen=True)
class Layout:
    """File format specification for one provider's exports.

    time_columns, time_pattern
        The columns that form the timestamp when concatenated with a space, and its Spark datetime pattern.
        Without a pattern, the timestamp is in epoch seconds.
    local_time
        Interpret timestamps in the site's time zone instead of UTC.
    skip_top, skip_bottom
        The number of lines to skip before the header, and of non-empty footer lines to skip, in each file.
    sheet, record_path, inner_archive
        The location of the data: a workbook sheet by name or index, the key path to a JSON array,
        or a nested zip file. Fields in archive members are named by position, as ``time``,
        ``value``, ``value_2`` and so on, and ``member`` holds the member's name.
    site_column
        The site id column in a bulk delivery, where each file covers many households.
    whole_history
        Each upload is a full snapshot of the history, so only a site's latest readable file is used,
        regardless of its name.
    step, step_numbers, step_labels, step_adds
        A transformation applied after timestamps are parsed and before channels are split. It receives
        ``site_id``, ``file_id``, ``position``, ``ts`` and the file's columns by name, with numbers
        parsed. Declare the additional numeric and string columns it reads, and the columns it adds.
    """

    name: str
    container: Literal["csv", "json", "workbook", "archive"]
    time_columns: tuple[str, ...]
    time_pattern: str | None
    channels: tuple[Channel, ...]
    extensions: tuple[str, ...] = ()
    local_time: bool = False
    separator: str = ","
    decimal: str = "."
    thousands: str | None = None
    skip_top: int = 0
    skip_bottom: int = 0
    sheet: str | int = 0
    record_path: tuple[str, ...] = ()
    inner_archive: str | None = None
    site_column: str | None = None
    whole_history: bool = False
    step: Callable[[DataFrame], DataFrame] | None = None
    step_numbers: tuple[str, ...] = ()
    step_labels: tuple[str, ...] = ()
    step_adds: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.container not in CONTAINER_FORMATS:
            raise ValueError(
                f"Layout {self.name}: the container must be one of {', '.join(CONTAINER_FORMATS)}"
            )
        if not self.time_columns or not self.channels:
            raise ValueError(f"Layout {self.name} needs a time column and a channel")
        if len(self.separator) != 1 or self.decimal == self.thousands:
            raise ValueError(
                f"Layout {self.name} needs a one-character separator and distinct number marks"
            )

    @property
    def store(self) -> str:
        """The storage type of the files: ``text`` or ``binary``."""
        return CONTAINER_FORMATS[self.container][0]

    @property
    def allowed_extensions(self) -> tuple[str, ...]:
        """The accepted file extensions."""
        return self.extensions or (CONTAINER_FORMATS[self.container][1],)

    @property
    def value_columns(self) -> tuple[str, ...]:
        """The source columns that provide channel values."""
        return self._in_file(channel.column for channel in self.channels)

    @property
    def number_columns(self) -> tuple[str, ...]:
        """The source columns that are parsed as numbers."""
        return self._in_file((*self.value_columns, *self.step_numbers))

    @property
    def label_columns(self) -> tuple[str, ...]:
        """The source columns that are read as strings."""
        filter_cols = (
            row_filter.column
            for channel in self.channels
            for row_filter in channel.filters
        )
        return self._in_file(
            name
            for name in (*filter_cols, *self.step_labels)
            if name not in self.number_columns
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns to select from a file, starting with the time columns."""
        site_columns = [self.site_column] if self.site_column else []
        return self._in_file(
            (
                *self.time_columns,
                *self.number_columns,
                *self.label_columns,
                *site_columns,
            )
        )

    def _in_file(self, names) -> tuple[str, ...]:
        return tuple(
            name for name in dict.fromkeys(names) if name not in self.step_adds
        )

    @classmethod
    def from_json(cls, text: str) -> "Layout":
        """Parse a JSON object with the fields of this class. Its ``step`` maps column names to SQL expressions."""
        fields = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(text).items()
        }
        fields["channels"] = tuple(
            Channel(
                **{
                    **channel,
                    "filters": tuple(
                        RowFilter(**spec) for spec in channel.get("filters", ())
                    ),
                }
            )
            for channel in fields["channels"]
        )
        if fields.get("step"):
            fields["step"] = partial(derive, **fields["step"])
        return cls(**{"time_pattern": None, **fields})
