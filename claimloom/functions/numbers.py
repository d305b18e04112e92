"""Numeric parsing, and arithmetic that does not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept 'NaN', '30d', hex floats and tabs, so validate with a regex first.
# Common formats have their own fast-path patterns, which skip the range checks.
_DIGITS = r"\A[0-9]+\z"
_PLAIN_DECIMAL = r"\A(?>[0-9]+)\.?[0-9]*\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# A number with at most this many digits cannot overflow a double.
_FINITE_DIGITS = 308

_WIDE_INTEGER = "decimal(38,0)"

# Amounts below the threshold use this type, which can sum 10 ** 13 of them without overflow.
WIDE_AMOUNT = "decimal(38,10)"
_LARGE_AMOUNT_THRESHOLD = 1e15


def parse_id(text: Column | str) -> Column:
    """Parse digits as a bigint, allowing surrounding spaces and leading zeros; null if invalid."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DIGITS), trimmed.try_cast("bigint"))


def require_id(column: str) -> Column:
    """Parse an ID like :func:`parse_id`, but fail the job on invalid non-null input."""
    error_message = F.concat(F.lit(f"{column} is not a whole number: "), column)
    return F.coalesce(
        parse_id(column),
        F.when(F.col(column).isNotNull(), F.raise_error(error_message)),
    )


def parse_amount(text: Column | str) -> Column:
    """Parse a number with optional sign, fraction and exponent as a finite double, or null."""
    trimmed = F.trim(text)
    value = trimmed.try_cast("double")
    finite_value = F.when(F.abs(value) < float("inf"), value)
    is_plain = trimmed.rlike(_PLAIN_DECIMAL) & (
        F.octet_length(trimmed) <= _FINITE_DIGITS
    )
    return F.when(is_plain, value).when(trimmed.rlike(_DECIMAL), finite_value)


def parse_count(text: Column | str) -> Column:
    """Parse a number as a bigint, rounding half away from zero; null if invalid or out of range."""
    trimmed = F.trim(text)
    # Rescaling a value such as 1e-99999999 as a decimal would take minutes.
    is_near_zero = F.abs(trimmed.try_cast("double")) < 0.25
    rounded = F.when(is_near_zero, 0).otherwise(
        trimmed.try_cast(_WIDE_INTEGER).try_cast("bigint")
    )
    return F.when(trimmed.rlike(_DIGITS), trimmed.try_cast("bigint")).when(
        trimmed.rlike(_DECIMAL), rounded
    )


def to_cents(dollars: str) -> Column:
    """Convert dollars to integer cents, rounding half away from zero.

    Integer sums are exact in any order, so equal totals compare equal, and they are several times
    faster than decimal sums. Slow decimal rounding is only used for amounts near half a cent.
    """
    scaled = F.col(dollars) * 100
    nearest = F.rint(scaled)
    decimal_rounded = F.rint(F.round(dollars, 2) * 100)
    return (
        F.when(F.abs(scaled - nearest) < 0.25, nearest)
        .otherwise(decimal_rounded)
        .cast("bigint")
    )


def to_dollars(cents: Column) -> Column:
    """Convert integer cents to dollars, as the nearest double."""
    return cents / 100


def split_amount(amount: str) -> tuple[Column, Column]:
    """Split an amount into a wide decimal, for order-independent sums, and an overflow double.

    The double is 0 unless the amount is extremely large; it keeps an overflow from failing the job.
    """
    in_range = F.abs(amount) < _LARGE_AMOUNT_THRESHOLD
    exact = F.when(in_range, F.col(amount)).otherwise(0.0).cast(WIDE_AMOUNT)
    return exact, F.when(~in_range, F.col(amount)).otherwise(0.0)


def sum_amounts(amount: str) -> Column:
    """Sum amounts that may include fractional cents, independently of row order."""
    exact, overflow = split_amount(amount)
    return F.sum(exact).cast("double") + F.sum(overflow)


def to_wide_integer(value: Column) -> Column:
    """Cast an integer to a 38-digit decimal, for products that may overflow 64 bits."""
    return value.cast(_WIDE_INTEGER)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide two integers, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_and_round(dividend: Column, divisor: Column, decimal_places: int) -> Column:
    """Divide two integers exactly and round half away from zero; null if the divisor is 0.

    Floating-point division would round some ties, such as 1.005, in the wrong direction.
    """
    scale = 10**decimal_places
    numerator = F.abs(to_wide_integer(dividend))
    denominator = F.abs(to_wide_integer(divisor))
    scaled_quotient = integer_divide(
        numerator * (2 * scale) + denominator, denominator * 2
    )
    signed = F.when((dividend < 0) != (divisor < 0), -scaled_quotient).otherwise(
        scaled_quotient
    )
    return F.when(divisor != 0, signed / scale)


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` for integers, exact to two decimals; null if ``total`` is 0."""
    return divide_and_round(to_wide_integer(part) * 100, total, 2)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
