"""Exact arithmetic. Monetary values stay decimal within a job and are cast to double only in its output."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    reverse,
    struct,
    transform,
    try_add,
    try_multiply,
    when,
)
from pyspark.sql.types import DecimalType

INTEGER_PATTERN = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^([+-]?\d+)(\.\d+)?\z"

TWO_DECIMAL_TYPE = "decimal(24,2)"


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if there are no values."""
    value = col(value) if isinstance(value, str) else value
    return or_zero(F.sum(value if where is None else when(where, value)))


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column name."""
    return [F.sum(name).alias(name) for name in columns]


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0))


def integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Perform integer division, truncating towards zero, without converting to floating point."""
    return call_function("div", dividend, divisor)


def rounded_ratio(
    dividend: Column, divisor: Column, scale: int = 0, *, half_even: bool = False
) -> Column:
    """Round the exact value of ``dividend / divisor`` to ``scale`` decimal places; null for a zero divisor.

    Dividing first would round twice, which could push a value across a rounding boundary. Ties round away from zero
    unless ``half_even`` is set. The result is a bigint if ``scale`` is 0 and a decimal otherwise.
    """
    abs_divisor = nullif(F.abs(divisor), lit(0))
    numerator = F.abs(dividend) * (2 * 10**scale) + abs_divisor
    unscaled = integer_divide(numerator, abs_divisor * 2)
    if half_even:
        is_tie_rounded_to_odd = numerator % (abs_divisor * 4) == abs_divisor * 2
        unscaled -= is_tie_rounded_to_odd.cast("int")
    unscaled *= when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    if scale == 0:
        return unscaled
    return (unscaled.cast("decimal(19,0)") / 10**scale).cast(f"decimal(19,{scale})")


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage with one decimal place, like ``7.0%``; null if ``denominator`` is 0."""
    return concat(
        rounded_ratio(numerator * 100, denominator, 1).cast("string"), lit("%")
    )


def plain_integer(text: Column) -> Column:
    """Parse an optionally signed string of digits as a bigint, returning null for anything else."""
    return when(text.rlike(INTEGER_PATTERN), text).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a string like ``-12.50`` for `multiply_and_truncate`; null for exponents, separators, padding or words.

    Any number of decimal places is supported. In the returned struct, ``head`` is the value truncated to two places,
    and ``tail`` holds the remaining digits, signed and in reverse order.
    """
    head = regexp_extract(text, r"^[+-]?\d+(?:\.\d\d?)?", 0).try_cast(TWO_DECIMAL_TYPE)
    digits = regexp_extract_all(
        reverse(regexp_extract(text, r"\.\d\d(\d+)", 1)), lit(r"\d"), 0
    )
    tail = transform(
        digits,
        lambda digit: digit.cast("int") * when(text.startswith("-"), -1).otherwise(1),
    )
    return when(
        text.rlike(DECIMAL_PATTERN), struct(head.alias("head"), tail.alias("tail"))
    )


def multiply_and_truncate(parsed_decimal: Column, factor: Column) -> Column:
    """Multiply a `parse_decimal` result by an integer exactly, then truncate to two decimal places.

    Returns null beyond 22 integer digits. Later rounding with boundaries on whole hundredths matches the full product.
    """
    factor = factor.cast("decimal(19,0)")

    def propagate_carry(carry: Column, digit: Column) -> Column:
        return integer_divide(digit * factor + carry, lit(10))

    carry = aggregate(parsed_decimal["tail"], lit(0).cast("bigint"), propagate_carry)
    return try_add(
        try_multiply(parsed_decimal["head"], factor), carry * Decimal("0.01")
    ).try_cast(TWO_DECIMAL_TYPE)


def whole_part(text: Column) -> Column:
    """Return the integer part of a plain decimal string, or null for anything else."""
    return plain_integer(regexp_extract(text, DECIMAL_PATTERN, 1))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for output."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
