"""Display formatting: thousands separators and half-up rounded percentages.

Percentages of two counts are rounded in exact integer arithmetic on the
counts themselves, ``(20000 * a + b) div (2 * b)`` hundredths of a percent, so a
rate of exactly 3.125% shows as 3.13% whatever the floating-point value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_part(a: Column, b: Column) -> Column:
    """Integer quotient; decimal division would round after its last decimal first."""
    return F.call_function("div", a, b)


def with_thousands(value: Column | str) -> Column:
    """An integer with a comma every three digits, e.g. ``1,234,567``."""
    return F.format_number(_col(value).cast("bigint"), 0)


def percent_scaled(numerator: Column | str, denominator: Column | str, decimals: int = 2) -> Column:
    """``numerator / denominator * 100`` in units of ``10**-decimals`` percent,
    rounded half up; 0 if the denominator is 0."""
    scale = 100 * 10 ** decimals
    a, b = _col(numerator).cast("decimal(38,0)"), _col(denominator).cast("decimal(38,0)")
    return F.when(b == 0, F.lit(0).cast("bigint")).otherwise(
        whole_part(a * (2 * scale) + b, F.when(b != 0, b * 2)).cast("bigint"))


def percent_hundredths(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100`` in hundredths, rounded half up."""
    return percent_scaled(numerator, denominator, 2)


def scaled_text(value: Column | str, decimals: int = 2, suffix: str = "%") -> Column:
    """An integer in units of ``10**-decimals`` as text with that many decimals,
    e.g. 313 with two decimals -> ``3.13%``."""
    v = _col(value)
    unit = 10 ** decimals
    sign = F.when(v < 0, "-").otherwise("")
    mag = F.abs(v)
    whole = whole_part(mag.cast("bigint"), F.lit(unit)).cast("string")
    if decimals == 0:
        return F.concat(sign, whole, F.lit(suffix))
    frac = F.lpad((mag % unit).cast("string"), decimals, "0")
    return F.concat(sign, whole, F.lit("."), frac, F.lit(suffix))


def hundredths_text(hundredths: Column | str, suffix: str = "%") -> Column:
    """Hundredths as text with exactly two decimals, e.g. 313 -> ``3.13%``."""
    return scaled_text(hundredths, 2, suffix)


def percent_text(numerator: Column | str, denominator: Column | str, decimals: int = 2) -> Column:
    """The percentage of two counts with ``decimals`` decimals, rounded half up:
    two for rates, one for segment shares."""
    return scaled_text(percent_scaled(numerator, denominator, decimals), decimals)
