"""Keep the stored receiver rollup current with each file load.

Figures for any period come from the rollup, without a scan of the staged
transactions: ``metrics.monthly_figures`` and ``metrics.range_figures`` take
what ``stored_figures`` returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import calendar_day
from ledgerlake.operators import conversion, metrics
from ledgerlake.operators.sizing import bounded_broadcast
from ledgerlake.plans.ingest import load_new_files, read_ledger
from ledgerlake.plans.mart import read_or_empty
from ledgerlake.session import new_run_folder, shared_folder
from ledgerlake.sinks.mart import differs, single_writer, table_exists
from ledgerlake.sinks.rollup import COLUMNS, counted_files, read_days, read_rollup, replace_rollup_days, stored_days
from ledgerlake.sinks.staging import read_staging_currencies, read_staging_transactions
from ledgerlake.sources import tables

FIGURES = COLUMNS[2:]


def rollup_rows(view: DataFrame) -> DataFrame:
    """The rollup's rows for a dollar view; a null receiver is a group of its own."""
    return metrics.receiver_rollup(view).select(
        "date_update",
        "account_number_to",
        F.col("rows").alias("transactions"),
        F.col("amount_sum").cast("decimal(36,8)").alias("amount_dollars"),
        "zero_rate_rows",
    )


def stored_figures(spark: SparkSession, path: str) -> DataFrame:
    """The stored rollup in the form that the mart's figures are computed from."""
    return read_rollup(spark, path).select(
        "date_update",
        "account_number_to",
        F.col("transactions").alias("rows"),
        F.col("amount_dollars").alias("amount_sum"),
        (F.col("zero_rate_rows") > 0).alias("zero_rate"),
    )


def update_rollup(
    spark: SparkSession,
    transactions: DataFrame,
    rates: DataFrame,
    ledger: DataFrame,
    staged_paths: list[str],
    path: str,
) -> DataFrame:
    """Bring the rollup at ``path`` up to date with staging; returns it with a column ``change``.

    Files of the ledger that the rollup doesn't cover yet are looked up in the
    staging tables ``staged_paths``, and every day that they brought
    transactions or rates for is computed anew from all of staging.  So a run
    that follows a killed one makes up for it and counts nothing twice.
    Without a stored rollup all days are computed.

    ``change`` is ``new`` for rows that the rollup lacked, ``changed`` when a
    figure differs from the stored one, else ``unchanged``.
    """
    shared_folder(spark)
    with single_writer(spark, path):
        before = stored_days(spark, path)
        pending = ledger.select("file_name").distinct().join(counted_files(spark, path), "file_name", "left_anti")
        pending = pending.checkpoint(eager=True)
        if before is None:
            replace_rollup_days(spark, rollup_rows(conversion.transactions_dollars_view(transactions, rates)), pending, path)
        elif not pending.isEmpty():
            touched = _days_of_files(spark, pending, staged_paths)
            view = conversion.transactions_dollars_view(_on_days(transactions, "transaction_dt", touched), rates)
            replace_rollup_days(spark, rollup_rows(view), pending, path)
        after = stored_days(spark, path)
    same = {day: update for day, update in after.items() if (before or {}).get(day) == update}
    rewritten = read_days(spark, path, {day: update for day, update in after.items() if day not in same}).alias("new")
    earlier = read_days(spark, path, {day: update for day, update in (before or {}).items() if day not in same}).alias("old")
    keys = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in COLUMNS[:2]]
    change = (
        F.when(F.col("old.transactions").isNull(), "new").when(differs(FIGURES, "new", "old"), "changed").otherwise("unchanged")
    )
    compared = rewritten.join(earlier, keys[0] & keys[1], "left").select("new.*", change.alias("change"))
    return read_days(spark, path, same).withColumn("change", F.lit("unchanged")).unionByName(compared)


def _days_of_files(spark: SparkSession, files: DataFrame, staged_paths: list[str]) -> list:
    """Days for which the staging tables hold rows of the given files; at most one value per calendar day."""
    days = set()
    for staged in staged_paths:
        if table_exists(spark, staged):
            rows = spark.read.schema("file_name string, day date").parquet(staged)
            found = rows.join(bounded_broadcast(files), "file_name", "left_semi").select("day").distinct()
            days |= {row["day"] for row in found.collect()}
    return sorted(days)


def _on_days(rows: DataFrame, time: str, days: list) -> DataFrame:
    """Rows of the given days; the range that they span is a pushable filter."""
    if not days:
        return rows.limit(0)
    within = conversion.restrict_days(rows, str(days[0]), str(days[-1]))
    return within.where((F.col("day") if "day" in rows.columns else calendar_day(time)).isin(days))


def run_files_to_rollup(
    spark: SparkSession,
    lines: DataFrame,
    ledger_path: str,
    base_ledger: DataFrame | None,
    base_transactions: DataFrame,
    base_rates: DataFrame,
    staging_root: str,
    rollup_path: str,
) -> DataFrame:
    """Load new landing files into staging, then bring the stored rollup up to date.

    New rows are appended under ``staging_root`` and read together with the
    base tables.  A rerun without new files leaves every row unchanged.
    """
    tx_path, rate_path = f"{staging_root}/staging_transactions", f"{staging_root}/staging_currencies"
    ledger = read_ledger(spark, ledger_path, base_ledger)
    load_new_files(spark, lines, ledger, base_rates, tx_path, rate_path, f"{staging_root}/rejects", ledger_path)
    return update_rollup(
        spark,
        base_transactions.unionByName(read_or_empty(spark, tx_path, read_staging_transactions, base_transactions)),
        base_rates.unionByName(read_or_empty(spark, rate_path, read_staging_currencies, base_rates)),
        read_ledger(spark, ledger_path, base_ledger),
        [tx_path, rate_path],
        rollup_path,
    )


def update_receiver_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup of the staged tables after the folder's new landing files were loaded."""
    run = new_run_folder(spark, "update_receiver_rollup")
    transactions, rates = tables.transactions(spark, folder), tables.currencies(spark, folder)
    ledger = tables.fetch_ledger(spark, folder)
    update_rollup(spark, transactions, rates, ledger, [], f"{run}/rollup")
    return run_files_to_rollup(
        spark,
        tables.landing_lines(spark, folder),
        f"{run}/ledger",
        ledger,
        transactions,
        rates,
        f"{run}/staging",
        f"{run}/rollup",
    )
