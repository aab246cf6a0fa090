"""Decimal arithmetic on readings that are stored as doubles.

Each double is interpreted as its shortest decimal representation and rounded half away from zero.
Floating-point arithmetic gives the correct result unless it is very close to a rounding tie, so these
expressions compute in doubles and fall back to the much slower decimal type only for those rows.
"""

import re
from collections.abc import Sequence

from meterspark.functions.text import literal

EXACT_DECIMAL_TYPE = "DECIMAL(30, 15)"
INFINITY = "double('Infinity')"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({number}) < {INFINITY}, {number}, NULL)"


def exact(number: str) -> str:
    """Cast a double to decimal; null for magnitudes of 10^15 or more, where doubles cannot represent thousandths."""
    return f"try_cast({number} AS {EXACT_DECIMAL_TYPE})"


def _round_with_exact_fallback(
    estimate: str, magnitude: str, exact_expr: str, places: int
) -> str:
    """Round ``estimate``, or use ``exact_expr`` if the error, which scales with ``magnitude``, could cross a tie."""
    scaled = f"({estimate}) * 1e{places}"
    is_safe = (
        f"abs({scaled} - rint({scaled})) + ({magnitude}) * 1e{places - 15} < 0.499D"
    )
    return f"if({is_safe}, rint({scaled}) / 1e{places} + 0D, coalesce(double({exact_expr}), {estimate}))"


def round_to_places(number: str, places: int = 3) -> str:
    """Round a number to ``places`` decimal places."""
    return _round_with_exact_fallback(
        number, f"abs({number})", f"round({number}, {places})", places
    )


def net_total(
    addends: Sequence[str], subtrahends: Sequence[str], places: int = 3
) -> str:
    """Return the sum of ``addends`` minus the sum of ``subtrahends``, rounded to ``places`` decimal places."""
    estimate = " - ".join([" + ".join(addends), *subtrahends])
    exact_expr = " - ".join([" + ".join(map(exact, addends)), *map(exact, subtrahends)])
    magnitude = " + ".join(f"abs({term})" for term in (*addends, *subtrahends))
    return _round_with_exact_fallback(
        estimate, magnitude, f"round({exact_expr}, {places})", places
    )


def difference(later: str, earlier: str, places: int = 3) -> str:
    """Return ``later - earlier``, rounded to ``places`` decimal places."""
    return net_total([later], [earlier], places)


def increase_exceeds(later: str, earlier: str, threshold: str) -> str:
    """Check whether the unrounded ``later - earlier`` exceeds ``threshold``."""
    margin = f"({later} - {earlier} - {threshold})"
    is_close = f"abs({margin}) <= (abs({later}) + abs({earlier})) * 1e-15"
    exact_expr = f"{exact(later)} - {exact(earlier)} > {exact(threshold)}"
    return f"coalesce(if({is_close}, {exact_expr}, NULL), {margin} > 0)"


def quotient(number: str, divisor: str) -> str:
    """Return ``number / divisor``, rounded to 3 decimal places. The divisor must be positive."""
    estimate = f"try_divide({number}, {divisor})"
    thousandths = f"(abs({exact(number)}) * 2000 + {exact(divisor)}) div nullif({exact(divisor)} * 2, 0)"
    exact_expr = f"if(abs({estimate}) < 1e12, signum({number}) * ({thousandths}) / 1e3 + 0D, NULL)"
    return _round_with_exact_fallback(estimate, f"abs({estimate})", exact_expr, 3)


def product(number: str, factor: str) -> str:
    """Return ``number * factor``, without floating-point error if both have at most 9 decimal places."""
    left = f"try_cast({number} AS DECIMAL(21, 9))"
    right = f"try_cast({factor} AS DECIMAL(16, 9))"
    is_lossless = f"double({left}) = {number} AND double({right}) = {factor}"
    return f"if({is_lossless}, double({left} * {right}), {number} * {factor})"


def total(number: str, places: int = 3) -> str:
    """Aggregate function: sum values with ``places`` decimal places, independently of summation order."""
    return f"(sum(rint(({number}) * 1e{places})) / 1e{places})"


def whole_part(number: str) -> str:
    """Return the number in thousandths, rounded to the nearest integer.

    To sum values with any number of decimal places exactly, sum their integer-valued :func:`whole_part`
    and :func:`rest_part` separately, then pass both sums to :func:`from_parts`.
    """
    return f"rint({number} * 1e3)"


def rest_part(number: str) -> str:
    """Return the remainder after :func:`whole_part`, in units of 10^-15."""
    rounded = f"{whole_part(number)} / 1e3"
    remainder = f"CAST({exact(number)} - {exact(rounded)} AS DECIMAL(16, 15))"
    return f"if({rounded} = {number}, 0D, coalesce(double(bigint({remainder} * {10**15})), 0D))"


def from_parts(thousandths: str, remainder: str) -> str:
    """Recombine :func:`whole_part` and :func:`rest_part` values, rounding to 3 decimal places."""
    carry = f"{remainder} / 1e12"
    return f"(({thousandths} + if({thousandths} + {carry} >= 0, floor({carry} + 0.5D), ceil({carry} - 0.5D))) / 1e3)"


def parse_number(text: str, decimal: str = ".", thousands: str | None = None) -> str:
    """Parse a finite number with the given decimal and thousands separators; null for any other input."""
    if thousands:
        text = f"replace({text}, {literal(thousands)})"
    decimal_regex = re.escape(decimal)
    number_regex = literal(
        rf"^\s*[+-]?(?:\d++(?:{decimal_regex}\d*+)?|{decimal_regex}\d++)(?:[eE][+-]?\d++)?\s*$"
    )
    normalized = text if decimal == "." else f"replace({text}, {literal(decimal)}, '.')"
    return f"if({text} RLIKE {number_regex}, {finite_or_null(f'try_cast({normalized} AS DOUBLE)')}, NULL)"
