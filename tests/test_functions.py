"""Test the SQL expression builders against Python's decimal, datetime and csv modules."""

import csv
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from meterspark.functions import numbers, text, times
from meterspark.operators.relational import create_small_df
from meterspark.session import settings

FEW_EXAMPLES = hypothesis_settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)

# Half of these values are exact ties when rounded to three decimal places.
READINGS = st.integers(-(10**10), 10**10).map(
    lambda number: float(Decimal(number * 5) / 10_000)
)


def evaluate_expr(spark, expression, rows, schema):
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).selectExpr(expression).collect()
    ]


def to_thousandths(number: Decimal) -> float:
    return float(number.quantize(Decimal("0.001"), ROUND_HALF_UP))


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(READINGS, READINGS, st.sampled_from([1.0, 1000.0, 0.001, 3.0, 8.0])),
        min_size=100,
        max_size=150,
    )
)
def test_arithmetic_matches_python_decimal(spark, rows):
    expressions = (
        numbers.round_to_places("a"),
        numbers.difference("a", "b"),
        numbers.quotient("a", "c"),
        numbers.product("a", "c"),
    )
    result = evaluate_expr(
        spark, f"array({', '.join(expressions)})", rows, "a double, b double, c double"
    )
    with localcontext(prec=60):
        decimals = [[Decimal(repr(number)) for number in row] for row in rows]
        assert result == [
            [*map(to_thousandths, (a, a - b, a / c)), float(a * c)]
            for a, b, c in decimals
        ]


def test_increase_equal_to_threshold_does_not_exceed_it(spark):
    pairs = [(round(tenths / 10 + 1000, 1), tenths / 10) for tenths in range(2000)]
    assert any(current - previous > 1000 for current, previous in pairs)
    result = evaluate_expr(
        spark,
        numbers.increase_exceeds("a", "b", "1000D"),
        [*pairs, (1001.101, 1.1)],
        "a double, b double",
    )
    assert result == [False] * len(pairs) + [True]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_falls_back_to_double(spark, ansi):
    expressions = (
        numbers.difference("a", "1D"),
        numbers.quotient("a", "2D"),
        numbers.product("a", "2D"),
        numbers.round_to_places("a"),
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expr(
            spark, f"array({', '.join(expressions)})", [(1e300,)], "a double"
        ) == [[1e300, 5e299, 2e300, 1e300]]


@pytest.mark.parametrize(
    ("decimal", "thousands", "cases"),
    [
        (
            ".",
            None,
            {
                " 1.5 ": 1.5,
                "-.5": -0.5,
                "1.": 1.0,
                "2E+3": 2000.0,
                "1,5": None,
                "1d": None,
                "1e999": None,
                "NaN": None,
                "": None,
            },
        ),
        (",", None, {"1,5": 1.5, "1.5": None, "--": None}),
        (".", ",", {"1,234,567.5": 1234567.5}),
        (",", ".", {"1.234,5": 1234.5}),
    ],
)
def test_parse_number(spark, decimal, thousands, cases):
    assert evaluate_expr(
        spark, numbers.parse_number("t", decimal, thousands), zip(cases), "t string"
    ) == list(cases.values())


@FEW_EXAMPLES
@given(
    st.lists(
        READINGS | st.sampled_from([1e-9, -1e-9, 20.8179999999993]),
        min_size=100,
        max_size=150,
    )
)
def test_running_totals_from_split_parts_are_exact(spark, values):
    whole_sum, remainder_sum = (
        f"sum({part('a')}) OVER (PARTITION BY 1 ORDER BY n)"
        for part in (numbers.whole_part, numbers.rest_part)
    )
    result = evaluate_expr(
        spark,
        numbers.from_parts(whole_sum, remainder_sum),
        enumerate(values),
        "n int, a double",
    )
    assert result == [
        to_thousandths(total)
        for total in accumulate(Decimal(repr(value)) for value in values)
    ]


def test_round_to_seconds_rounds_half_away_from_zero(spark):
    result = evaluate_expr(
        spark,
        times.round_to_seconds("t"),
        zip([0.5, 1.5, 2.5, -0.5, 0.49999999999999994, 7.75]),
        "t double",
    )
    assert result == [1, 2, 3, -1, 0, 8]


def test_calendar_fields(spark):
    timestamps = [-90000, 0, 1709164800, 1709251199, times.MAX_VALID_TS]
    fields = (
        times.date_of("t"),
        times.month_of("t"),
        times.weekday("t"),
        times.hour_of_day("t"),
    )
    expected = [datetime.fromtimestamp(ts, UTC) for ts in timestamps]
    assert evaluate_expr(
        spark, f"struct({', '.join(fields)})", zip(timestamps), "t bigint"
    ) == [
        (dt.date(), dt.date().replace(day=1), dt.weekday(), dt.hour) for dt in expected
    ]


def test_time_in_session_timezone_dst_gap_is_parsed_as_utc(spark):
    result = evaluate_expr(
        spark, times.parse_time("t", "d-M-yyyy H:mm"), [("10-3-2024 2:30",)], "t string"
    )
    assert result == [datetime(2024, 3, 10, 2, 30, tzinfo=UTC).timestamp()]


def test_peak_hours_are_configurable(spark):
    friday, saturday = (
        datetime(2024, 1, day, tzinfo=UTC).timestamp() for day in (5, 6)
    )
    timestamps = [
        (friday + 7 * 3600 - 1,),
        (friday + 7 * 3600,),
        (friday + 22 * 3600,),
        (friday + 23 * 3600,),
        (saturday + 9 * 3600,),
    ]
    assert evaluate_expr(
        spark, times.PeakHours().contains("t"), timestamps, "t double"
    ) == [False, True, True, False, True]
    weekday_peak = times.PeakHours((0, 1, 2, 3, 4), 6, 21)
    assert evaluate_expr(spark, weekday_peak.contains("t"), timestamps, "t double") == [
        True,
        True,
        False,
        False,
        False,
    ]
    with pytest.raises(ValueError, match="Peak days"):
        times.PeakHours((7,))


def test_split_csv_fields(spark):
    lines = [
        "a;b",
        ";;",
        '"a;b";"say ""hi""";',
        '5" pipe;x',
        '"";x',
        'x;"cut; off',
        '"' + 'long "" ' * 10_000 + '";end',
    ]
    assert evaluate_expr(
        spark, text.split_csv_fields("t", ";"), zip(lines), "t string"
    ) == [next(csv.reader([line], delimiter=";")) for line in lines]


def test_quoting(spark):
    special_chars = "it's a \\ `name`."
    row = spark.sql(
        f"SELECT {text.literal(special_chars)} AS {text.identifier(special_chars)}"
    ).first()
    assert row.asDict() == {special_chars: special_chars}
