"""Numeric parsing, rounding and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsguard.functions.binding import bind_once
from oddsguard.functions.text import build_padded_pattern

_DECIMAL_PATTERN = build_padded_pattern(
    r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
)


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(number) < float("inf")


def finite(number: Column) -> Column:
    """Return the number, or null if it is not finite."""
    return F.when(is_finite(number), number)


def lenient_double(text: Column) -> Column:
    """Parse a finite decimal number, allowing an exponent and surrounding whitespace. Return null if invalid."""
    return bind_once(
        F.regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double"), finite
    )


def round_half_up(number: Column, decimals: int) -> Column:
    """Round with ties away from zero. Scaling first makes the result match other SQL engines."""
    scale = 10.0**decimals
    return F.round(number * scale) / scale


def round_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two non-negative integers with exact half-up rounding. Return null if the denominator is zero."""
    dividend = numerator.cast("decimal(20,0)")
    divisor = denominator.cast("decimal(20,0)")
    scaled_ratio = F.call_function(
        "div", dividend * (2 * 10**decimals) + divisor, divisor * 2
    )
    return F.when(denominator > 0, scaled_ratio / 10.0**decimals)


def format_fixed_point(number: Column, decimals: int, signed: bool = False) -> Column:
    """Format a double with exactly `decimals` decimal places, matching C's printf.

    `format_string` alone rounds the shortest decimal representation half up, so it formats 0.2205 as 0.221
    even when the double is below the midpoint. Dekker's split gives the exact rounding error of the scaling,
    which is used to break such ties.
    """
    scale = 10.0**decimals
    magnitude = F.abs(number)
    scaled = magnitude * scale
    split_product = magnitude * (2.0**27 + 1)
    high = split_product - (split_product - magnitude)
    error = (high * scale - scaled) + (magnitude - high) * scale
    tie_adjustment = F.when(scaled % 1 == 0.5, F.signum(error) / 4).otherwise(0.0)
    pattern = f"%{'+' if signed else ''}.{decimals}f"
    return F.format_string(
        pattern, F.signum(number) * F.rint(scaled + tie_adjustment) / scale
    )
