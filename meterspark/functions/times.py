"""Date and time arithmetic on epoch seconds."""

import re
from dataclasses import dataclass

from meterspark.functions.text import literal

HOUR = 3600
SECONDS_PER_DAY = 24 * HOUR

# Valid reading timestamps range from 1970-01-01 to 2099-12-31 00:00:00, inclusive.
MAX_VALID_TS = 4102358400

# Spreadsheet serial date of 1970-01-01; spreadsheets count days from 1899-12-30.
SPREADSHEET_EPOCH_DAY = 25569


def is_valid_timestamp(ts: str) -> str:
    """Check whether a timestamp is within the valid range for meter readings."""
    return f"({ts} >= 0 AND {ts} <= {MAX_VALID_TS})"


def round_to_seconds(ts: str) -> str:
    """Round a timestamp to whole seconds, half away from zero. The result is still a double."""
    return (
        f"(if(abs({ts} - rint({ts})) = 0.5D, {ts} + signum({ts}) / 2, rint({ts})) + 0D)"
    )


def is_on_the_hour(ts: str) -> str:
    """Check whether a timestamp falls on a UTC hour boundary."""
    return f"({ts} % {HOUR} = 0)"


def hour_start(ts: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"try_multiply(floor({ts} / {HOUR}), {HOUR})"


def hour_of_day(ts: str) -> str:
    """Return the hour of the day, from 0 to 23."""
    return f"int(pmod(floor({ts} / {HOUR}), 24))"


def epoch_day(ts: str) -> str:
    """Return the number of whole days since 1970-01-01."""
    return f"floor({ts} / {SECONDS_PER_DAY})"


def weekday(ts: str) -> str:
    """Return the day of the week, with Monday as 0. The offset of 3 is because 1970-01-01 was a Thursday."""
    return f"int(pmod({epoch_day(ts)} % 7 + 3, 7))"


def date_of(ts: str) -> str:
    """Convert a timestamp to a date."""
    return f"date_from_unix_date(try_cast({epoch_day(ts)} AS INT))"


def month_of(ts: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc({date_of(ts)}, 'month')"


def utc_midnight(date: str) -> str:
    """Convert a date to epoch seconds at midnight UTC."""
    return f"(unix_date({date}) * {SECONDS_PER_DAY}L)"


def utc_to_local(ts: str, zone: str) -> str:
    """Shift a UTC timestamp so that the other functions in this module read it as local time in ``zone``."""
    return f"unix_seconds(from_utc_timestamp(timestamp_seconds(floor({ts})), {zone}))"


def local_to_utc(local_ts: str, zone: str) -> str:
    """Invert :func:`utc_to_local`. Ambiguous or nonexistent local times use the offset before the transition."""
    return f"unix_seconds(to_utc_timestamp(timestamp_seconds({local_ts}), {zone}))"


def _datetime_pattern_to_regex(pattern: str) -> str:
    """Build a regex that matches every string in a datetime pattern's format whose year has at most four digits."""
    parts = []
    for match in re.finditer(r"'([^']*)'|([A-Za-z])\2*|.", pattern):
        token, quoted, letter = match.group(0, 1, 2)
        if letter == "y":
            parts.append(r"\d{1,4}")
        elif letter:
            parts.append(
                r"\d{1,2}" if letter in "MLdHhkKms" and len(token) <= 2 else ".+?"
            )
        elif quoted is not None:
            parts.append(f"'?{re.escape(quoted)}")
        else:
            parts.append({"[": "(?:", "]": ")?"}.get(token, re.escape(token)))
    return f"(?i)^{''.join(parts)}$"


def parse_time(text: str, pattern: str) -> str:
    """Parse text into epoch seconds with a Spark datetime pattern; null if it is malformed or not a valid date.

    UTC is assumed unless the pattern includes a time zone. A trailing ``XX`` accepts ``Z``, ``+0100``
    and ``+01:00``. Signed years and years over four digits are rejected before parsing, because Spark's
    parser accepts them and then overflows, which would fail the job for all sites.
    """
    text = (
        f"if({text} RLIKE {literal(_datetime_pattern_to_regex(pattern))}, {text}, NULL)"
    )
    pattern_letters = re.sub(r"'[^']*'", "", pattern)
    if not re.search("[VzOXxZ]", pattern_letters):
        text = f"concat({text}, ' Z')"
        pattern = f"{pattern} X"
    elif re.search("(?<!X)XX$", pattern_letters):
        offset_colon_regex = literal(r"(?<=[+-]\d\d):(?=\d\d$)")
        text = f"regexp_replace({text}, {offset_colon_regex}, '')"
    return f"unix_seconds(try_to_timestamp({text}, {literal(pattern)}))"


def from_spreadsheet_days(days: str) -> str:
    """Convert a spreadsheet serial date to epoch seconds, rounded to the nearest second."""
    return f"(round({days} * {SECONDS_PER_DAY}) - {SPREADSHEET_EPOCH_DAY * SECONDS_PER_DAY})"


@dataclass(frozen=True)
class PeakHours:
    """Peak tariff schedule. Defaults to Monday (0) through Saturday, from 07:00 to 23:00 (exclusive)."""

    days: tuple[int, ...] = (0, 1, 2, 3, 4, 5)
    from_hour: int = 7
    until_hour: int = 23

    def __post_init__(self) -> None:
        if not self.days or not set(self.days) <= set(range(7)):
            raise ValueError(
                f"Peak days must be some of 0 (Monday) to 6, not {self.days}"
            )
        if not 0 <= self.from_hour < self.until_hour <= 24:
            raise ValueError(
                f"Peak hours must lie within a day, not {self.from_hour} to {self.until_hour}"
            )

    def contains(self, local_ts: str) -> str:
        """Check whether a local timestamp falls within peak hours."""
        days = ", ".join(map(str, self.days))
        hour = hour_of_day(local_ts)
        return f"({weekday(local_ts)} IN ({days}) AND {hour} >= {self.from_hour} AND {hour} < {self.until_hour})"
