"""Backfill calendars and the days the mart still lacks.

Calendars are tiny generated tables (one row per day of a range); staged
days are found with a pruned scan and a map-side-combined distinct, so the
fact table never reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import calendar_day, day_text
from ledgerlake.operators.conversion import restrict_days
from ledgerlake.operators.sizing import bounded_broadcast


def resolve_range(start: str, end: str | None) -> tuple[str, str]:
    """An empty end means the start day alone."""
    return start, (end if end else start)


def date_range(spark: SparkSession, start: str, end: str | None) -> DataFrame:
    """Inclusive list of days from start to end; an end before the start gives none."""
    start, end = resolve_range(start, end)
    bounds = spark.range(1).select(F.lit(start).cast("date").alias("s"), F.lit(end).cast("date").alias("e"))
    days = bounds.select(
        F.explode(F.when(F.col("e") >= F.col("s"), F.sequence("s", "e")).otherwise(F.array().cast("array<date>"))).alias(
            "day"
        )
    )
    return days


def staged_days(transactions: DataFrame) -> DataFrame:
    """Distinct calendar days of staged transactions, whatever their status.

    On a day-partitioned staging table the partition column answers this
    without reading any data column.
    """
    day = F.col("day") if "day" in transactions.columns else calendar_day("transaction_dt")
    return transactions.select(day.alias("day")).distinct()


def distinct_transaction_dates(transactions: DataFrame) -> DataFrame:
    """Every staged day with its text and its position (1 = earliest).

    The numbering window runs over the distinct days only, a set bounded by
    the calendar, never over transaction rows.
    """
    days = staged_days(transactions)
    return days.select(
        "day",
        day_text("day").alias("day_text"),
        F.row_number().over(Window.orderBy("day")).cast("int").alias("position"),
    )


def backfill_calendar(spark: SparkSession, transactions: DataFrame, start: str, end: str | None) -> DataFrame:
    """Every day of the range, flagged by whether any transaction is staged that day."""
    start, end = resolve_range(start, end)
    calendar = date_range(spark, start, end)
    # One row per staged day: adaptive execution broadcasts it once measured.
    staged = staged_days(restrict_days(transactions, start, end)).withColumn("_staged", F.lit(True))
    return calendar.join(staged, "day", "left").select(
        "day", day_text("day").alias("day_text"), F.coalesce(F.col("_staged"), F.lit(False)).alias("staged")
    )


def active_dates_in_range(spark: SparkSession, transactions: DataFrame, start: str, end: str | None) -> DataFrame:
    """Days of the range on which at least one transaction is staged."""
    return backfill_calendar(spark, transactions, start, end).where("staged").select("day", "day_text")


def missing_mart_days(computed: DataFrame, mart: DataFrame) -> DataFrame:
    """Computed mart rows whose day is not in the mart yet."""
    present = bounded_broadcast(mart.select("date_update").distinct())
    return computed.join(present, "date_update", "left_anti")
