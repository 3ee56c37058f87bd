"""String column expressions: file names, identifiers and text limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake import settings

# A UUID as text: 8-4-4-4-12 hexadecimal digits, either letter case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def first_number_in_name(name: Column) -> Column:
    """The first run of ASCII digits in a name as an integer, or -1 without digits.

    A number beyond 64 bits counts as the largest one; ``load_order`` still
    tells such numbers apart.
    """
    digits = F.regexp_extract(name, r"([0-9]+)", 1)
    # Strip leading zeros so very long zero-padded runs still parse.
    value = F.regexp_replace(digits, r"^0+(?=[0-9])", "").try_cast("bigint")
    value = F.coalesce(value, F.lit(2**63 - 1))
    return F.when(digits == "", F.lit(-1).cast("bigint")).otherwise(value)


def load_order(name: Column) -> Column:
    """Sorts files by the first number in their name, of any length, then by name; unnumbered ones come first.

    Without leading zeros, the number with more digits is the larger one.
    """
    digits = F.regexp_replace(F.regexp_extract(name, r"([0-9]+)", 1), r"^0+(?=[0-9])", "")
    return F.struct(F.length(digits).alias("digits"), digits.alias("number"), name.alias("file_name"))


def route_by_name(
    name: Column,
    currencies_word: str = settings.CURRENCIES_WORD,
    transactions_word: str = settings.TRANSACTIONS_WORD,
) -> Column:
    """Staging table a landing file loads into: rates win over transactions; else null."""
    return F.when(name.contains(currencies_word), F.lit(settings.ROUTE_CURRENCIES)).when(
        name.contains(transactions_word), F.lit(settings.ROUTE_TRANSACTIONS)
    )


def is_uuid_text(text: Column) -> Column:
    """True when the text is a 36-character hexadecimal UUID (null-safe: null is false)."""
    return F.coalesce(text.rlike(UUID_PATTERN), F.lit(False))


def longer_than(text: Column, limit: int) -> Column:
    """True when the text has more than ``limit`` Unicode characters (null is false)."""
    return F.coalesce(F.length(text) > limit, F.lit(False))


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def empty_to_null(text: Column) -> Column:
    """Empty text becomes null; nothing is trimmed."""
    return F.when(text != "", text)
