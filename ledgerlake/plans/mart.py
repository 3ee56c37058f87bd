"""Mart jobs: write, merge insert-only, refresh a date range, and the full run.

The refresh computes every requested day that is not yet published in one plan - pruned scans, filter,
broadcast join, one two-level aggregate - then inserts only the days the mart
lacks.  Published days are never rewritten, so a day loaded partly before
late rows arrived stays as first published (``mart_drift`` shows such days).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.operators import calendar, conversion, metrics
from ledgerlake.plans.ingest import (
    accepted_topic_rows,
    load_new_files,
    read_ledger,
    stage_topic_rows,
    write_topic_load,
)
from ledgerlake.schemas import MART_COLUMNS
from ledgerlake.session import new_run_folder, shared_folder
from ledgerlake.sinks import mart as mart_sink
from ledgerlake.sinks.staging import read_staging_currencies, read_staging_transactions
from ledgerlake.sources import tables, topic


@dataclass
class Refresh:
    """Outcome of one mart refresh."""

    mart: DataFrame
    days: DataFrame


@dataclass
class ScheduledRun:
    """Outcome of one scheduled run: per-file load report, per-day refresh status, the mart."""

    files: DataFrame
    rejects: DataFrame
    days: DataFrame
    mart: DataFrame


def refresh_mart_days(
    spark: SparkSession,
    transactions: DataFrame,
    rates: DataFrame,
    mart_path: str,
    start: str = settings.DEFAULT_START,
    end: str | None = settings.DEFAULT_END,
) -> Refresh:
    """Backfill the mart over [start, end]; insert days it lacks, never change a present day.

    Each candidate day (one with any staged transaction) is reported as
    ``inserted``, ``present``, ``empty`` (no dollar-view rows) or
    ``withheld`` (a zero rate divides an amount, or no row has a receiver).
    Running again with the same inputs inserts nothing.
    """
    start, end = calendar.resolve_range(start, end)
    candidates = calendar.active_dates_in_range(spark, transactions, start, end).select(
        F.col("day").alias("date_update")
    )
    present = mart_sink.read_mart(spark, mart_path).where(F.col("date_update").between(F.lit(start), F.lit(end)))
    present = present.select("date_update").distinct().checkpoint(eager=True)
    # At most one value per calendar day of the range.
    published = [row["date_update"] for row in present.collect()]
    view = conversion.transactions_dollars_view(
        conversion.restrict_days(transactions, start, end, published), conversion.restrict_rate_days(rates, start, end)
    )
    figures = metrics.daily_figures(view).checkpoint(eager=True)
    # Every day with view rows lies in the range and has a staged
    # transaction, so the offered days are candidates already; the calendar
    # scan runs only if the status report is read.
    offered = figures.where(~metrics.is_withheld()).select("date_update", *metrics.figure_columns())

    inserted = mart_sink.merge_insert_only(spark, offered, mart_path)

    days = (
        candidates.join(present.withColumn("_present", F.lit(True)), "date_update", "left")
        .join(inserted.select("date_update").withColumn("_inserted", F.lit(True)), "date_update", "left")
        .join(figures.select("date_update", metrics.is_withheld().alias("_withheld")), "date_update", "left")
        .select(
            F.col("date_update").alias("day"),
            F.when(F.col("_present"), F.lit("present"))
            .when(F.col("_inserted"), F.lit("inserted"))
            .when(F.col("_withheld"), F.lit("withheld"))
            .otherwise(F.lit("empty"))
            .alias("status"),
        )
    )
    return Refresh(mart=mart_sink.read_mart(spark, path=mart_path), days=days)


def restate_mart_days(
    spark: SparkSession, transactions: DataFrame, rates: DataFrame, mart_path: str, start: str, end: str | None
) -> Refresh:
    """Give the published days in [start, end] the figures that staging gives now.

    Days that the mart lacks are never inserted.  Each day of the range is
    reported as ``restated``, ``unchanged``, ``absent`` (not published) or
    ``not computable`` (no dollar-view rows, or withheld), which keeps its
    stored figures.  The mart has a further column ``restated``.
    """
    start, end = calendar.resolve_range(start, end)
    view = conversion.transactions_dollars_view(
        conversion.restrict_days(transactions, start, end), conversion.restrict_rate_days(rates, start, end)
    )
    shared_folder(spark)
    figures = metrics.daily_global_metrics(view).checkpoint(eager=True)
    changed = mart_sink.replace_days(spark, figures, mart_path).select("date_update", F.lit(True).alias("restated"))
    mart = mart_sink.read_mart(spark, mart_path)
    flagged = mart.join(changed, "date_update", "left").withColumn("restated", F.coalesce("restated", F.lit(False)))
    asked = calendar.date_range(spark, start, end).select(F.col("day").alias("date_update"))
    days = (
        asked.join(flagged.select("date_update", "restated"), "date_update", "left")
        .join(figures.select("date_update", F.lit(True).alias("computed")), "date_update", "left")
        .select(
            F.col("date_update").alias("day"),
            F.when(F.col("restated").isNull(), "absent")
            .when(F.col("restated"), "restated")
            .when(F.col("computed"), "unchanged")
            .otherwise("not computable")
            .alias("status"),
        )
    )
    return Refresh(mart=flagged.select(*MART_COLUMNS, "restated"), days=days)


def seed_mart(spark: SparkSession, published: DataFrame, run: str) -> str:
    """A writable mart holding the published rows (the input folder stays read-only)."""
    path = f"{run}/mart"
    mart_sink.write_mart_table(published, path)
    return path


# Runnable forms over a folder of tables -------------------------------------


def write_mart_table(spark: SparkSession, folder: str) -> DataFrame:
    """Computed daily metrics written as the typed mart table partitioned by day, read back."""
    run = new_run_folder(spark, "write_mart_table")
    view = conversion.transactions_dollars_view(tables.transactions(spark, folder), tables.currencies(spark, folder))
    path = f"{run}/mart"
    mart_sink.write_mart_table(metrics.daily_global_metrics(view), path)
    return mart_sink.read_mart(spark, path)


def merge_insert_only(spark: SparkSession, folder: str) -> DataFrame:
    """The published mart after merging every computed day: missing days inserted, none updated."""
    run = new_run_folder(spark, "merge_insert_only")
    path = seed_mart(spark, tables.published_mart(spark, folder), run)
    view = conversion.transactions_dollars_view(tables.transactions(spark, folder), tables.currencies(spark, folder))
    mart_sink.merge_insert_only(spark, metrics.daily_global_metrics(view), path)
    return mart_sink.read_mart(spark, path)


def refresh_mart(
    spark: SparkSession,
    folder: str,
    start: str = settings.DEFAULT_START,
    end: str | None = settings.DEFAULT_END,
) -> DataFrame:
    """The whole mart after backfilling [start, end] insert-only over the published mart."""
    run = new_run_folder(spark, "refresh_mart")
    path = seed_mart(spark, tables.published_mart(spark, folder), run)
    result = refresh_mart_days(
        spark, tables.transactions(spark, folder), tables.currencies(spark, folder), path, start, end
    )
    return result.mart.select(*MART_COLUMNS)


def restated_mart(spark: SparkSession, folder: str, start: str = "2022-10-01", end: str | None = "2022-10-05") -> DataFrame:
    """The published mart after restating the days from ``start`` to ``end``, each marked by whether it changed."""
    path = seed_mart(spark, tables.published_mart(spark, folder), new_run_folder(spark, "restate_mart_days"))
    return restate_mart_days(
        spark, tables.transactions(spark, folder), tables.currencies(spark, folder), path, start, end
    ).mart


def run_files_to_mart(
    spark: SparkSession,
    lines: DataFrame,
    ledger_path: str,
    base_ledger: DataFrame | None,
    base_transactions: DataFrame,
    base_rates: DataFrame,
    staging_root: str,
    mart_path: str,
    start: str = settings.DEFAULT_START,
    end: str | None = settings.DEFAULT_END,
) -> ScheduledRun:
    """One scheduled run: load new files into staging, then refresh the mart.

    New rows are appended under ``staging_root`` and read together with the
    base staging tables, so the refresh sees the enlarged staging.  A rerun
    with no new files and the same range changes nothing.
    """
    tx_path = f"{staging_root}/staging_transactions"
    rate_path = f"{staging_root}/staging_currencies"
    loaded = load_new_files(
        spark,
        lines,
        read_ledger(spark, ledger_path, base_ledger),
        base_rates,
        tx_path,
        rate_path,
        f"{staging_root}/rejects",
        ledger_path,
    )
    transactions = base_transactions.unionByName(read_or_empty(spark, tx_path, read_staging_transactions, base_transactions))
    rates = base_rates.unionByName(read_or_empty(spark, rate_path, read_staging_currencies, base_rates))
    refreshed = refresh_mart_days(spark, transactions, rates, mart_path, start, end)
    return ScheduledRun(files=loaded.report, rejects=loaded.rejects, days=refreshed.days, mart=refreshed.mart)


def run_topic_to_mart(
    spark: SparkSession,
    records: DataFrame,
    base_transactions: DataFrame,
    base_rates: DataFrame,
    load_path: str,
    staging_root: str,
    mart_path: str,
    start: str = settings.DEFAULT_START,
    end: str | None = settings.DEFAULT_END,
) -> Refresh:
    """One scheduled run from the topic: stage its new records, then refresh the mart.

    ``load_path`` receives every record of this run, refused ones with their
    reason and value.  Accepted rows are appended under ``staging_root``; a
    record staged there before is left out, so a retry or a rerun adds nothing.
    """
    tx_path = f"{staging_root}/staging_transactions"
    rate_path = f"{staging_root}/staging_currencies"
    write_topic_load(records, load_path, mode="overwrite")
    stored = base_rates.unionByName(read_or_empty(spark, rate_path, read_staging_currencies, base_rates))
    stage_topic_rows(accepted_topic_rows(spark, load_path, "topic", "timestamp"), tx_path, rate_path, stored)
    transactions = base_transactions.unionByName(read_or_empty(spark, tx_path, read_staging_transactions, base_transactions))
    rates = base_rates.unionByName(read_or_empty(spark, rate_path, read_staging_currencies, base_rates))
    return refresh_mart_days(spark, transactions, rates, mart_path, start, end)


def read_or_empty(spark: SparkSession, path: str, reader, like: DataFrame) -> DataFrame:
    if mart_sink.table_exists(spark, path):
        return reader(spark, path).select(*like.columns)
    return spark.createDataFrame([], like.schema)


def files_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run over the folder's tables: ingest new files, then refresh October."""
    run = new_run_folder(spark, "files_to_mart")
    mart_path = seed_mart(spark, tables.published_mart(spark, folder), run)
    result = run_files_to_mart(
        spark,
        tables.landing_lines(spark, folder),
        f"{run}/ledger",
        tables.fetch_ledger(spark, folder),
        tables.transactions(spark, folder),
        tables.currencies(spark, folder),
        f"{run}/staging",
        mart_path,
    )
    return result.mart.select(*MART_COLUMNS)


def messages_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run from the recorded topic: stage its records, then refresh October."""
    run = new_run_folder(spark, "messages_to_mart")
    result = run_topic_to_mart(
        spark,
        topic.read_recorded_topic(spark, tables.table_path(folder, "topic_messages")),
        tables.transactions(spark, folder),
        tables.currencies(spark, folder),
        f"{run}/load",
        f"{run}/staging",
        seed_mart(spark, tables.published_mart(spark, folder), run),
    )
    return result.mart.select(*MART_COLUMNS)
