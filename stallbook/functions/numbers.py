"""Parse numbers from strings. Invalid input returns null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substr,
    try_subtract,
    when,
    zeroifnull,
)

from stallbook.functions.once import bind
from stallbook.functions.text import matches, trimmed

_INTEGER_PATTERN = r"[-+]?\d++"
_DECIMAL_PATTERN = r"[-+]?(?:\d++\.?\d*+|\.\d++)"
_STRICT_NUMBER_PATTERN = (
    rf"{_DECIMAL_PATTERN}(?:[eE]{_INTEGER_PATTERN})?|[-+]?(?i:inf|infinity)"
)


def is_finite(number: Column | str) -> Column:
    """Check whether a number is finite. NaN returns false because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def is_number(text: Column | str) -> Column:
    """Check whether `strict_number` can parse the text. Never returns null."""
    return matches(trimmed(text), _STRICT_NUMBER_PATTERN).eqNullSafe(True)


def strict_number(text: Column | str) -> Column:
    """Parse values like `12`, `-.5`, `1e3` or `inf`. Formatted numbers such as `$12.00` and `1,234` return null."""
    return _cast_if_matches(trimmed(text), _STRICT_NUMBER_PATTERN, "double")


def parse_integer(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return _cast_if_matches(trimmed(text), _INTEGER_PATTERN, "bigint")


def whole_number(text: Column | str, otherwise: Column | None = None) -> Column:
    """Parse a strict number that is exactly a 64-bit integer, such as `2.0` or `1e3`. `1.5` returns null.

    Non-numeric text returns `otherwise`.
    """
    fallback = when(
        is_number(text), bind(trimmed(text), _parse_exact_integer)
    ).otherwise(otherwise)
    return coalesce(parse_integer(text), fallback)


def parse_floored_integer(text: Column | str) -> Column:
    """Parse a strict number and floor it to a 64-bit integer. The result is exact for any number of digits."""

    def floor(number: Column) -> Column:
        pattern = r"\A[-+]?(\d*)\.?(\d*)(?:[eE](.+))?\z"
        int_part, frac_part, exponent = (
            regexp_extract(number, pattern, group) for group in (1, 2, 3)
        )
        digits = concat(int_part, frac_part)
        magnitude = F.abs(number.try_cast("double"))
        decimal_pos = when(magnitude < 0.5, 0).otherwise(
            length(int_part) + zeroifnull(exponent.try_cast("int"))
        )
        is_negative = number.startswith("-")
        truncated = concat(
            when(is_negative, "-0").otherwise("0"), rpad(digits, decimal_pos, "0")
        ).try_cast("bigint")
        needs_decrement = is_negative & substr(digits, decimal_pos + 1).rlike("[1-9]")
        return when(
            is_number(number) & (magnitude < 1e19),
            try_subtract(truncated, needs_decrement.cast("bigint")),
        )

    return bind(trimmed(text), floor)


def loose_number(text: Column | str) -> Column:
    """Parse a price, ignoring formatting: `USD 1,204.00` returns 1204.0, but the range `5.00-9.00` returns null."""
    cleaned = regexp_replace(text, r"[^0-9.+-]+", "")
    # Fast path: most prices are plain numbers and skip the regex replacement.
    return coalesce(
        _cast_if_matches(trimmed(text), _DECIMAL_PATTERN, "double"),
        _cast_if_matches(cleaned, _DECIMAL_PATTERN, "double"),
    )


def loose_count(text: Column | str) -> Column:
    """Parse an integer with optional thousands separators: `1,000` returns 1000, but `1.5` returns null."""
    return parse_integer(replace(text, lit(","), lit("")))


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    # Validate first: Spark's cast also accepts "1d", "NaN" and hexadecimal floats, and is slow on invalid input.
    return when(matches(text, pattern), text.try_cast(data_type))


def _parse_exact_integer(number: Column) -> Column:
    """Cast to bigint, or null if rounding changes a digit. Uses decimal because doubles lose precision above 2**53."""
    rounded = number.try_cast("decimal(20,0)").try_cast("bigint")
    digits = _significant_digits(number)
    in_range = F.abs(number.try_cast("double")).between(1, 1e19)
    is_exact = digits == _significant_digits(rounded.cast("string"))
    return when(digits == "", 0).when(in_range, when(is_exact, rounded))


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[eE].*|[-+.]", ""), lit("0"))
