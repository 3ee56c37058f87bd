"""Runnable dollar-conversion reports over a folder of staged tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the staged
tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import settings
from ledgerlake.operators import conversion
from ledgerlake.sources import tables


def filter_settled_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Staged transactions that count as settled: status ``done`` and a real sender."""
    return conversion.filter_settled_transactions(tables.transactions(spark, folder))


def select_dollar_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate rows able to convert to dollars: quotes against 420 and the (420, 410) anchor."""
    return conversion.select_dollar_rates(tables.currencies(spark, folder))


def join_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged transaction with each same-currency, same-day rate row (left join)."""
    return conversion.join_daily_rates(tables.transactions(spark, folder), tables.currencies(spark, folder))


def convert_to_dollars(spark: SparkSession, folder: str) -> DataFrame:
    """Every (transaction, same-day rate) pair with the amount converted to dollars."""
    return conversion.convert_to_dollars(tables.transactions(spark, folder), tables.currencies(spark, folder))


def transactions_dollars_view(spark: SparkSession, folder: str) -> DataFrame:
    """The dollar view: settled transactions with their qualifying rate, in dollars."""
    return conversion.transactions_dollars_view(tables.transactions(spark, folder), tables.currencies(spark, folder))


def filter_mart_day(spark: SparkSession, folder: str, day: str = settings.DEFAULT_START) -> DataFrame:
    """The dollar view of one calendar day, as the mart refresh reads it."""
    return conversion.filter_mart_day(tables.transactions(spark, folder), tables.currencies(spark, folder), day)
