"""Exact decimal arithmetic on columns.

Money is never carried in floating point.  Quotients use Spark's decimal
division (exact quotient rounded half-up at the result scale); ratios of
counts are computed in integers so that a single half-up rounding happens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schemas import AMOUNT_TYPE, DOLLAR_TYPE

_MAX_AMOUNT = "9999999999999999.99"
_MAX_RATE = "999.99"

# Decimal digits with an optional sign and fraction, nothing else.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"


def divide_money(amount: Column, rate: Column) -> Column:
    """``amount / rate`` as decimal(26,8), rounded half-up; null for a zero or null rate."""
    return F.try_divide(amount, rate).cast(DOLLAR_TYPE)


def round_money(total: Column) -> Column:
    """A decimal sum rounded half-up to cents, as decimal(18,2)."""
    return F.round(total, 2).cast(AMOUNT_TYPE)


def ratio_half_up(numerator: str, denominator: str, scale: int = 2) -> Column:
    """``numerator / denominator`` of two non-negative integer columns, rounded half-up.

    Computed as ``(2 * 10^scale * n + d) div (2 * d)`` so that the exact quotient
    is rounded once.  Null when the denominator is zero or null.
    """
    factor = 10**scale
    scaled = F.expr(f"(CAST({numerator} AS DECIMAL(38,0)) * {2 * factor} + {denominator}) div ({denominator} * 2)")
    value = (scaled.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal(18,{scale})")
    return F.when(F.col(denominator) > 0, value)


def text_to_amount(text: Column) -> Column:
    """Decimal text rounded half-up to cents; null if not a number or beyond decimal(18,2)."""
    exact = F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("decimal(38,18)"))
    rounded = F.round(exact, 2)
    return F.when(F.abs(rounded) <= F.lit(_MAX_AMOUNT).cast("decimal(18,2)"), rounded.cast(AMOUNT_TYPE))


def text_to_rate(text: Column) -> Column:
    """Decimal text rounded half-up to cents; null if not a number or beyond decimal(5,2)."""
    exact = F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("decimal(38,18)"))
    rounded = F.round(exact, 2)
    return F.when(F.abs(rounded) <= F.lit(_MAX_RATE).cast("decimal(5,2)"), rounded.cast("decimal(5,2)"))


def text_to_long(text: Column) -> Column:
    """Signed 64-bit integer text (no spaces) or null."""
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("bigint"))
