"""Mart figures over the dollar view.

Distinct receivers are counted with a two-level aggregation: first per
(day, receiver) - where map-side partial aggregation collapses a hot
settlement account to one row per task - then per day.  Every figure of the
mart comes out of that one shuffle of compact per-receiver rows, so the fact
rows cross the network at most once, already pre-aggregated.

Rules shared by all figures:

* amount_total: sum of amount_dollars (each already at 8 places), nulls
  ignored, rounded half-up to cents once; null when every amount is null.
* cnt_transactions: view rows, including null amounts and receivers.
* cnt_accounts_make_transactions: distinct non-null receivers.
* avg_transactions_per_account: rows with a receiver / distinct receivers,
  rounded half-up to cents; null without receivers.
* A day is withheld from the mart when a row divides a non-null amount by a
  zero rate, or when no row has a receiver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions.dates import calendar_day, month_start
from ledgerlake.functions.numbers import ratio_half_up, round_money
from ledgerlake.session import shared_folder

DAY = "date_update"
RECEIVER = "account_number_to"


def zero_rate_division(dollar: str = settings.DOLLAR_CODE) -> Column:
    """True for a view row that divides a non-null amount by a zero rate."""
    return F.coalesce(
        (F.col("currency_code") != F.lit(dollar))
        & F.col("amount").isNotNull()
        & (F.col("currency_code_div") == F.lit(0)),
        F.lit(False),
    )


def receiver_rollup(view: DataFrame, dims: list[str] | None = None, dollar: str = settings.DOLLAR_CODE) -> DataFrame:
    """Per (day, dims..., receiver): rows, summed dollars, the zero-rate flag and the rows behind it.

    The null receiver is a group of its own, so row counts stay complete.
    """
    dims = dims or []
    return (
        view.select(
            calendar_day("date_update").alias(DAY),
            *dims,
            RECEIVER,
            "amount_dollars",
            zero_rate_division(dollar).alias("_zero"),
        )
        .groupBy(DAY, *dims, RECEIVER)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("amount_dollars").alias("amount_sum"),
            F.max("_zero").alias("zero_rate"),
            F.count_if("_zero").alias("zero_rate_rows"),
        )
    )


def group_figures(rollup: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse a receiver rollup to one row of raw figures per ``keys``."""
    return rollup.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("amount_sum").alias("amount_sum"),
        F.count(RECEIVER).alias("receivers"),
        F.coalesce(F.sum(F.when(F.col(RECEIVER).isNotNull(), F.col("rows"))), F.lit(0)).alias("receiver_rows"),
        F.max("zero_rate").alias("zero_rate"),
    )


def is_withheld() -> Column:
    return F.col("zero_rate") | (F.col("receiver_rows") == 0)


def figure_columns(dollar: str | None = settings.DOLLAR_CODE) -> list[Column]:
    """Mart columns (after the key) computed from raw figures."""
    columns = []
    if dollar is not None:
        columns.append(F.lit(dollar).alias("currency_from"))
    columns += [
        round_money(F.col("amount_sum")).alias("amount_total"),
        F.col("rows").cast("bigint").alias("cnt_transactions"),
        ratio_half_up("receiver_rows", "receivers").alias("avg_transactions_per_account"),
        F.col("receivers").cast("bigint").alias("cnt_accounts_make_transactions"),
    ]
    return columns


def daily_figures(view: DataFrame, dollar: str = settings.DOLLAR_CODE) -> DataFrame:
    """Raw per-day figures of the view, including the withholding inputs."""
    return group_figures(receiver_rollup(view, dollar=dollar), [DAY])


def daily_global_metrics(view: DataFrame, dollar: str = settings.DOLLAR_CODE) -> DataFrame:
    """One mart row per day of the view; withheld days are left out."""
    figures = daily_figures(view, dollar)
    return figures.where(~is_withheld()).select(DAY, *figure_columns(dollar))


def withheld_mart_days(view: DataFrame, dollar: str = settings.DOLLAR_CODE) -> DataFrame:
    """Days whose figures cannot be computed, with the reason and the day's row count."""
    figures = daily_figures(view, dollar)
    return figures.where(is_withheld()).select(
        F.col(DAY).alias("day"),
        F.when(F.col("zero_rate"), F.lit("zero_rate")).otherwise(F.lit("no_receivers")).alias("reason"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def metrics_by(view: DataFrame, dim: str, dollar: str = settings.DOLLAR_CODE) -> DataFrame:
    """Mart figures per day and one pass-through dimension (no day is withheld)."""
    rollup = receiver_rollup(view, [dim], dollar)
    figures = group_figures(rollup, [DAY, dim])
    return figures.select(DAY, dim, *figure_columns(None))


def daily_receiver_counts(view: DataFrame) -> DataFrame:
    """Rows and dollar volume per day and non-null receiver."""
    return (
        view.where(F.col(RECEIVER).isNotNull())
        .select(calendar_day("date_update").alias(DAY), RECEIVER, "amount_dollars")
        .groupBy(DAY, RECEIVER)
        .agg(F.count(F.lit(1)).alias("transactions"), round_money(F.sum("amount_dollars")).alias("amount_total"))
    )


def daily_top_receiver_share(view: DataFrame) -> DataFrame:
    """Per day, the receiving account with the most dollar-view rows and its share.

    Ties go to the smaller account number.  Shares are of the day's rows and
    of its dollar volume (null when the day's volume is null or zero).  The
    per-receiver rollup collapses the busiest account before the per-day
    step, so a settlement account holding most rows costs one row per task.
    """
    rollup = (
        view.where(F.col(RECEIVER).isNotNull())
        .select(calendar_day("date_update").alias(DAY), RECEIVER, "amount_dollars")
        .groupBy(DAY, RECEIVER)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount_dollars").alias("amount_sum"))
    )
    per_day = rollup.groupBy(DAY).agg(
        F.sum("rows").alias("day_rows"),
        F.sum("amount_sum").alias("day_amount"),
        F.max(F.struct(F.col("rows"), (-F.col(RECEIVER)).alias("neg_account"), F.col("amount_sum"))).alias("top"),
    )
    return per_day.select(
        DAY,
        (-F.col("top.neg_account")).alias("account_number_to"),
        F.col("top.rows").alias("transactions"),
        F.col("day_rows").alias("day_transactions"),
        F.round(F.col("top.rows") / F.col("day_rows"), 6).alias("share_of_transactions"),
        F.when(F.col("day_amount") != 0, F.round(F.col("top.amount_sum") / F.col("day_amount"), 6))
        .cast("double")
        .alias("share_of_amount"),
    )


def _kept_rollup(rollup: DataFrame) -> DataFrame:
    """A stored receiver rollup without the rows of withheld days.

    The kept-days side is one row per day; adaptive execution measures it
    after its shuffle and broadcasts it.
    """
    kept_days = group_figures(rollup, [DAY]).where(~is_withheld()).select(DAY)
    return rollup.join(kept_days, DAY, "left_semi")


def _stored_rollup(view: DataFrame, dollar: str) -> DataFrame:
    """The view's receiver rollup, checkpointed once to the shared folder.

    It has one row per day and receiver, far fewer than the fact rows, so the
    withholding test and the figures read it instead of scanning those twice.
    """
    shared_folder(view.sparkSession)
    return receiver_rollup(view, dollar=dollar).checkpoint(eager=True)


def _per_receiver(kept: DataFrame, keys: list[str]) -> DataFrame:
    return kept.groupBy(*keys, RECEIVER).agg(
        F.sum("rows").alias("rows"),
        F.sum("amount_sum").alias("amount_sum"),
        F.max("zero_rate").alias("zero_rate"),
    )


def monthly_figures(rollup: DataFrame, dollar: str = settings.DOLLAR_CODE) -> DataFrame:
    """Mart figures per calendar month from a stored receiver rollup."""
    kept = _kept_rollup(rollup).withColumn("month", month_start(F.col(DAY)))
    return group_figures(_per_receiver(kept, ["month"]), ["month"]).select("month", *figure_columns(dollar))


def monthly_global_metrics(view: DataFrame, dollar: str = settings.DOLLAR_CODE) -> DataFrame:
    """Mart figures per calendar month, receivers distinct across the month."""
    return monthly_figures(_stored_rollup(view, dollar), dollar)


def range_figures(rollup: DataFrame, start_day: str, end_day: str, dollar: str = settings.DOLLAR_CODE) -> DataFrame:
    """One row of mart figures for a date range from a stored receiver rollup."""
    in_range = rollup.where(F.col(DAY).between(F.lit(start_day).cast("date"), F.lit(end_day).cast("date")))
    figures = group_figures(_per_receiver(_kept_rollup(in_range), []), [])
    return figures.select(
        F.lit(start_day).cast("date").alias("start_day"),
        F.lit(end_day).cast("date").alias("end_day"),
        F.lit(dollar).alias("currency_from"),
        round_money(F.col("amount_sum")).alias("amount_total"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("cnt_transactions"),
        ratio_half_up("receiver_rows", "receivers").alias("avg_transactions_per_account"),
        F.col("receivers").cast("bigint").alias("cnt_accounts_make_transactions"),
    )


def range_global_metrics(
    view: DataFrame, start_day: str, end_day: str, dollar: str = settings.DOLLAR_CODE
) -> DataFrame:
    """One row of mart figures for a whole date range, receivers distinct over it.

    ``view`` should already be restricted to the range (see
    ``conversion.restrict_days``) so the scans are pruned; days outside it
    are dropped here in any case.
    """
    in_range = view.where(
        calendar_day("date_update").between(F.lit(start_day).cast("date"), F.lit(end_day).cast("date"))
    )
    return range_figures(_stored_rollup(in_range, dollar), start_day, end_day, dollar)


def daily_global_metrics_approx(
    view: DataFrame, dollar: str = settings.DOLLAR_CODE, relative_sd: float = 0.01
) -> DataFrame:
    """Daily figures with HyperLogLog estimates of distinct receivers.

    One shuffle of per-task sketches per day instead of the per-receiver
    rollup; totals and counts stay exact.  ``relative_sd`` 0.01 keeps the
    estimate far inside a 5% error band.
    """
    figures = (
        view.select(
            calendar_day("date_update").alias(DAY),
            RECEIVER,
            "amount_dollars",
            zero_rate_division(dollar).alias("_zero"),
        )
        .groupBy(DAY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("amount_dollars").alias("amount_sum"),
            F.count(RECEIVER).alias("receiver_rows"),
            F.approx_count_distinct(RECEIVER, relative_sd).alias("estimate"),
            F.max("_zero").alias("zero_rate"),
        )
    )
    return figures.where(~is_withheld()).select(
        DAY,
        F.lit(dollar).alias("currency_from"),
        round_money(F.col("amount_sum")).alias("amount_total"),
        F.col("rows").cast("bigint").alias("cnt_transactions"),
        (F.col("receiver_rows") / F.col("estimate")).cast("double").alias("avg_estimate"),
        F.col("estimate").cast("double").alias("cnt_accounts_estimate"),
    )


def daily_distinct_accounts_approx(view: DataFrame, dollar: str = settings.DOLLAR_CODE) -> DataFrame:
    return daily_global_metrics_approx(view, dollar).select(DAY, "cnt_accounts_estimate")
