"""The dollar view: settled transactions joined to same-day rates and converted.

The rates side is small (one row per day and currency pair) and is broadcast
after a size check, so the fact table is never shuffled for the join.  Filters
on status, sender and pair are applied before the join so that Parquet scans
receive them as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions.dates import calendar_day
from ledgerlake.functions.numbers import divide_money
from ledgerlake.operators.sizing import bounded_broadcast
from ledgerlake.schemas import DOLLAR_TYPE, TRANSACTION_COLUMNS

VIEW_COLUMNS = TRANSACTION_COLUMNS + ["date_update", "currency_code_with", "currency_code_div", "amount_dollars"]


def is_settled(status: str = settings.SETTLED_STATUS, system_sender: int = settings.SYSTEM_SENDER) -> Column:
    """Status exactly ``done`` and a real, non-null sender."""
    return (
        (F.col("status") == F.lit(status))
        & F.col("account_number_from").isNotNull()
        & (F.col("account_number_from") != F.lit(system_sender))
    )


def filter_settled_transactions(
    transactions: DataFrame,
    status: str = settings.SETTLED_STATUS,
    system_sender: int = settings.SYSTEM_SENDER,
) -> DataFrame:
    """Transactions that count as settled; every copy of a repeated row is kept."""
    return transactions.where(is_settled(status, system_sender))


def is_dollar_rate(dollar: str = settings.DOLLAR_CODE, anchor: str = settings.ANCHOR_CODE) -> Column:
    """A quote against the dollar, or the dollar-to-anchor pair."""
    return (F.col("currency_code_with") == F.lit(dollar)) | (
        (F.col("currency_code") == F.lit(dollar)) & (F.col("currency_code_with") == F.lit(anchor))
    )


def select_dollar_rates(
    rates: DataFrame, dollar: str = settings.DOLLAR_CODE, anchor: str = settings.ANCHOR_CODE
) -> DataFrame:
    """Rate rows that can convert a transaction to dollars, with their calendar day."""
    return rates.where(is_dollar_rate(dollar, anchor)).withColumn("day", calendar_day("date_update"))


def amount_in_dollars(
    amount: Column, rate_code: Column, rate: Column, dollar: str = settings.DOLLAR_CODE
) -> Column:
    """Dollar amounts pass through; others are divided by the rate (null on a zero rate)."""
    return F.when(rate_code == F.lit(dollar), amount.cast(DOLLAR_TYPE)).when(
        rate_code != F.lit(dollar), divide_money(amount, rate)
    )


def _rates_keyed(rates: DataFrame) -> DataFrame:
    return rates.select(
        F.col("currency_code").alias("rate_code"),
        calendar_day("date_update").alias("rate_day"),
        "date_update",
        "currency_code_with",
        "currency_code_div",
    )


def join_daily_rates(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Every transaction with each rate row of its currency and calendar day (left join)."""
    keyed = bounded_broadcast(_rates_keyed(rates))
    tx = transactions.withColumn("_tx_day", calendar_day("transaction_dt"))
    joined = tx.join(
        keyed,
        (tx["currency_code"] == keyed["rate_code"]) & (tx["_tx_day"] == keyed["rate_day"]),
        "left",
    )
    return joined.select(*TRANSACTION_COLUMNS, "rate_code", "date_update", "currency_code_with", "currency_code_div")


def convert_to_dollars(
    transactions: DataFrame, rates: DataFrame, dollar: str = settings.DOLLAR_CODE
) -> DataFrame:
    """Each (transaction, same-day rate of its currency) pair with the converted amount."""
    keyed = bounded_broadcast(_rates_keyed(rates))
    tx = transactions.select(
        "operation_id", "transaction_dt", "currency_code", "amount", calendar_day("transaction_dt").alias("_tx_day")
    )
    joined = tx.join(
        keyed,
        (tx["currency_code"] == keyed["rate_code"]) & (tx["_tx_day"] == keyed["rate_day"]),
        "inner",
    )
    return joined.select(
        "operation_id",
        "transaction_dt",
        "currency_code",
        "currency_code_with",
        "date_update",
        "amount",
        "currency_code_div",
        amount_in_dollars(F.col("amount"), F.col("rate_code"), F.col("currency_code_div"), dollar).alias(
            "amount_dollars"
        ),
    )


def transactions_dollars_view(
    transactions: DataFrame,
    rates: DataFrame,
    dollar: str = settings.DOLLAR_CODE,
    anchor: str = settings.ANCHOR_CODE,
    status: str = settings.SETTLED_STATUS,
    system_sender: int = settings.SYSTEM_SENDER,
) -> DataFrame:
    """Settled transactions paired with each qualifying same-day rate, in dollars.

    A transaction without a qualifying rate vanishes; several qualifying rates
    (two timestamps on a day, or a (420, 420) quote beside the anchor) each
    give a row.
    """
    settled = filter_settled_transactions(transactions, status, system_sender).withColumn(
        "_tx_day", calendar_day("transaction_dt")
    )
    qualifying = bounded_broadcast(_rates_keyed(rates.where(is_dollar_rate(dollar, anchor))))
    joined = settled.join(
        qualifying,
        (settled["currency_code"] == qualifying["rate_code"]) & (settled["_tx_day"] == qualifying["rate_day"]),
        "inner",
    )
    return joined.select(
        *TRANSACTION_COLUMNS,
        "date_update",
        "currency_code_with",
        "currency_code_div",
        amount_in_dollars(F.col("amount"), F.col("rate_code"), F.col("currency_code_div"), dollar).alias(
            "amount_dollars"
        ),
    )


def _restrict(df: DataFrame, time_column: str, start_day: str, end_day: str) -> DataFrame:
    start = F.lit(start_day).cast("date")
    end = F.lit(end_day).cast("date")
    in_range = (F.col(time_column) >= start.cast("timestamp_ntz")) & (
        F.col(time_column) < F.date_add(end, 1).cast("timestamp_ntz")
    )
    if "day" in df.columns:
        # A day-partitioned staging table: the same range on the partition
        # column prunes whole folders before any file is opened.
        in_range = in_range & F.col("day").between(start, end)
    return df.where(in_range)


def restrict_days(
    transactions: DataFrame, start_day: str, end_day: str, except_days: Sequence[date] = ()
) -> DataFrame:
    """Transactions whose event day lies in [start_day, end_day] but is none of ``except_days``.

    The range is a pushable filter; in a day-partitioned table, folders of
    excepted days are not opened either.
    """
    kept = _restrict(transactions, "transaction_dt", start_day, end_day)
    if not except_days:
        return kept
    day = F.col("day") if "day" in kept.columns else calendar_day("transaction_dt")
    return kept.where(~day.isin(*except_days))


def restrict_rate_days(rates: DataFrame, start_day: str, end_day: str) -> DataFrame:
    """Rates whose day lies in [start_day, end_day], as a pushable range filter."""
    return _restrict(rates, "date_update", start_day, end_day)


def filter_mart_day(transactions: DataFrame, rates: DataFrame, day: str, **codes) -> DataFrame:
    """The dollar view for one calendar day, with the day pushed into both scans."""
    view = transactions_dollars_view(restrict_days(transactions, day, day), restrict_rate_days(rates, day, day), **codes)
    return view.where(calendar_day("date_update") == F.lit(day).cast("date"))
