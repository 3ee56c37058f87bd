"""Runnable mart-figure reports over a folder of staged tables.

Every function takes ``(spark, folder)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import settings
from ledgerlake.operators import conversion, metrics
from ledgerlake.sources import tables


def _view(spark: SparkSession, folder: str) -> DataFrame:
    return conversion.transactions_dollars_view(tables.transactions(spark, folder), tables.currencies(spark, folder))


def daily_global_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The mart's daily figures for every day of the dollar view (withheld days left out)."""
    return metrics.daily_global_metrics(_view(spark, folder))


def daily_amount_total(spark: SparkSession, folder: str) -> DataFrame:
    """Daily dollar volume of settled, converted transactions."""
    return daily_global_metrics(spark, folder).select("date_update", "amount_total")


def daily_transaction_count(spark: SparkSession, folder: str) -> DataFrame:
    """Daily number of dollar-view rows."""
    return daily_global_metrics(spark, folder).select("date_update", "cnt_transactions")


def daily_distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily exact number of distinct receiving accounts."""
    return daily_global_metrics(spark, folder).select("date_update", "cnt_accounts_make_transactions")


def daily_transactions_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Daily dollar-view rows with a receiver per distinct receiver."""
    return daily_global_metrics(spark, folder).select("date_update", "avg_transactions_per_account")


def daily_distinct_accounts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Daily HyperLogLog estimate of distinct receiving accounts (well within 5%)."""
    return metrics.daily_distinct_accounts_approx(_view(spark, folder))


def daily_global_metrics_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Daily figures with estimated distinct receivers; totals and counts exact."""
    return metrics.daily_global_metrics_approx(_view(spark, folder))


def daily_metrics_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Daily figures per original transaction currency."""
    return metrics.metrics_by(_view(spark, folder), "currency_code")


def daily_metrics_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Daily figures per country exactly as stored (null is its own group)."""
    return metrics.metrics_by(_view(spark, folder), "country")


def daily_metrics_by_transaction_type(spark: SparkSession, folder: str) -> DataFrame:
    """Daily figures per transaction type exactly as stored."""
    return metrics.metrics_by(_view(spark, folder), "transaction_type")


def daily_receiver_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and dollar volume per day and receiving account."""
    return metrics.daily_receiver_counts(_view(spark, folder))


def monthly_global_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Mart figures per calendar month; receivers distinct across the month."""
    return metrics.monthly_global_metrics(_view(spark, folder))


def range_global_metrics(
    spark: SparkSession,
    folder: str,
    start: str = settings.DEFAULT_START,
    end: str = settings.DEFAULT_END,
) -> DataFrame:
    """Mart figures for a whole date range as one row; scans pruned to the range."""
    tx = conversion.restrict_days(tables.transactions(spark, folder), start, end)
    rates = conversion.restrict_rate_days(tables.currencies(spark, folder), start, end)
    return metrics.range_global_metrics(conversion.transactions_dollars_view(tx, rates), start, end)


def withheld_mart_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days of the dollar view whose figures cannot be computed, with the reason."""
    return metrics.withheld_mart_days(_view(spark, folder))


def daily_top_receiver_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the busiest receiving account and its share of rows and dollar volume."""
    return metrics.daily_top_receiver_share(_view(spark, folder))
