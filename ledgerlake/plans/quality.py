"""Runnable data-quality and calendar reports over a folder of tables.

Every function takes ``(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import settings
from ledgerlake.operators import accounts, calendar, conversion, last_rates, lifecycle, metrics, quality, reconcile
from ledgerlake.sources import tables


def unconverted_settled_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Settled transactions the dollar view drops for lack of a qualifying same-day rate."""
    return quality.unconverted_settled_transactions(tables.transactions(spark, folder), tables.currencies(spark, folder))


def missing_rate_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days and currencies whose settled transactions cannot be converted."""
    return quality.missing_rate_days(tables.transactions(spark, folder), tables.currencies(spark, folder))


def rate_fanout_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days and currencies where several rate rows qualify (rows counted several times)."""
    return quality.rate_fanout_days(tables.currencies(spark, folder))


def repeated_transaction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged transaction rows occurring more than once."""
    return quality.repeated_transaction_rows(tables.transactions(spark, folder))


def conflicting_transaction_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(operation, time) keys carrying more than one different row."""
    return quality.conflicting_transaction_keys(tables.transactions(spark, folder))


def mart_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Published mart days beside what current staging gives for them."""
    view = conversion.transactions_dollars_view(tables.transactions(spark, folder), tables.currencies(spark, folder))
    return quality.mart_drift(tables.published_mart(spark, folder), metrics.daily_global_metrics(view))


def distinct_transaction_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every day with any staged transaction, in order, with its position."""
    return calendar.distinct_transaction_dates(tables.transactions(spark, folder))


def active_dates_in_range(
    spark: SparkSession, folder: str, start: str = settings.DEFAULT_START, end: str | None = settings.DEFAULT_END
) -> DataFrame:
    """Requested backfill days with at least one staged transaction."""
    return calendar.active_dates_in_range(spark, tables.transactions(spark, folder), start, end)


def backfill_calendar(
    spark: SparkSession, folder: str, start: str = settings.DEFAULT_START, end: str | None = settings.DEFAULT_END
) -> DataFrame:
    """Every day of the backfill range, flagged by whether anything is staged that day."""
    return calendar.backfill_calendar(spark, tables.transactions(spark, folder), start, end)


def missing_mart_days(spark: SparkSession, folder: str) -> DataFrame:
    """Computed daily metric rows for days not yet in the published mart."""
    view = conversion.transactions_dollars_view(tables.transactions(spark, folder), tables.currencies(spark, folder))
    return calendar.missing_mart_days(metrics.daily_global_metrics(view), tables.published_mart(spark, folder))


def reconcile_message_and_file_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Operations delivered through the topic matched against those in landing files."""
    return reconcile.reconcile_topic_and_files(
        tables.topic_records(spark, folder), tables.landing_lines(spark, folder)
    )


def rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days and currencies with settled traffic but no quote at all, for the rates team."""
    return quality.rate_gaps(tables.transactions(spark, folder), tables.currencies(spark, folder))


def operation_lifecycles(spark: SparkSession, folder: str) -> DataFrame:
    """Where each operation stands and how long it took to settle."""
    return lifecycle.operation_lifecycles(tables.transactions(spark, folder))


def daily_volume_net_of_chargebacks(spark: SparkSession, folder: str) -> DataFrame:
    """Daily dollar volume with and without rows that were charged back later."""
    return lifecycle.daily_volume_net_of_chargebacks(
        tables.transactions(spark, folder), tables.currencies(spark, folder)
    )


def late_rows_after_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Per published day, rows staged after its publication and what they would add."""
    return lifecycle.late_rows_after_publication(
        tables.landing_lines(spark, folder),
        tables.fetch_ledger(spark, folder),
        tables.topic_records(spark, folder),
        tables.currencies(spark, folder),
        tables.publications(spark, folder),
    )


def daily_operation_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """How many operations stood in each status at the close of every day, and since when."""
    return lifecycle.daily_operation_backlog(tables.transactions(spark, folder))


def daily_volume_with_last_known_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily dollar volume, with settled rows that lack a same-day rate priced at the last earlier one."""
    return last_rates.daily_volume_with_last_known_rates(
        tables.transactions(spark, folder), tables.currencies(spark, folder)
    )


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Dollars received and sent and the running balance per account and day."""
    view = conversion.transactions_dollars_view(tables.transactions(spark, folder), tables.currencies(spark, folder))
    return accounts.account_statements(view)
