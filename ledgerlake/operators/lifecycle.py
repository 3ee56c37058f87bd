"""What becomes of an operation after it is first staged.

One operation has a row per state.  These reports follow it over its rows:
how long it took to settle, whether it was charged back after the mart counted
it, and which rows came in after their day was published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions.dates import calendar_day, micros_since_epoch
from ledgerlake.operators import files, messages
from ledgerlake.operators.conversion import transactions_dollars_view
from ledgerlake.operators.sizing import bounded_broadcast
from ledgerlake.schemas import TRANSACTION_COLUMNS
from ledgerlake.session import shared_folder


def _total(amount: Column) -> Column:
    """A sum rounded half-up to cents; 0 when there is nothing to sum."""
    return F.coalesce(F.round(F.sum(amount), 2), F.lit(0)).cast("decimal(28,2)")


def _last_statuses() -> list[Column]:
    """Aggregates for the smallest and the greatest status at a group's last time, as extremes of (time, status)."""
    micros = micros_since_epoch("transaction_dt")
    return [
        F.min(F.struct((-micros).alias("at"), "status"))["status"].alias("_least"),
        F.max(F.struct(micros.alias("at"), "status"))["status"].alias("_greatest"),
    ]


def _agreed_status() -> Column:
    """The status at the last time; null when rows disagree or have none."""
    return F.when(F.col("_least") == F.col("_greatest"), F.col("_least"))


def operation_lifecycles(transactions: DataFrame, settled_status: str = settings.SETTLED_STATUS) -> DataFrame:
    """Per operation: first and last time, final status and time to settle.

    The final status is null when the rows at the last time disagree.  All of
    it comes from one aggregate.
    """
    per_operation = transactions.groupBy("operation_id").agg(
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
        *_last_statuses(),
        F.min(F.when(F.col("status") == settled_status, F.col("transaction_dt"))).alias("settled_dt"),
    )
    return per_operation.select(
        "operation_id",
        "first_dt",
        "last_dt",
        _agreed_status().alias("final_status"),
        "settled_dt",
        F.timestamp_diff("MILLISECOND", F.col("first_dt"), F.col("settled_dt")).alias("ms_to_settle"),
    )


def daily_operation_backlog(transactions: DataFrame) -> DataFrame:
    """Per day with staged rows and status: operations that stand in it at the day's close, and since when.

    An operation holds a status from the day of its last row until the day of
    its next one.  Such stays are first counted by status, first and last day,
    which leaves a number of rows that depends on the calendar alone; only
    those are spread over the days that they cover.
    """
    closes = (
        transactions.groupBy("operation_id", calendar_day("transaction_dt").alias("day"))
        .agg(F.max("transaction_dt").alias("since"), *_last_statuses())
        .withColumn("until", F.lead("day").over(Window.partitionBy("operation_id").orderBy("day")))
    )
    stays = closes.groupBy(_agreed_status().alias("status"), "day", "until").agg(
        F.count(F.lit(1)).alias("operations"), F.min("since").alias("since")
    )
    # Kept once: the calendar and the counts both come from the stays.
    shared_folder(transactions.sparkSession)
    stays = stays.checkpoint(eager=True)
    # Every first day and every day of a next row has staged rows; one row per calendar day is numbered here.
    in_order = Window.orderBy("day")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = stays.select("day").distinct().select(
        "day", F.row_number().over(in_order).alias("at"), (F.count("day").over(whole) + 1).cast("int").alias("after")
    )
    placed = (
        stays.join(days, "day")
        .join(days.select(F.col("day").alias("until"), F.col("at").alias("end")), "until", "left")
        .select("status", "at", F.coalesce("end", "after").alias("end"), "operations", "since")
    )
    # Of the stays that begin on one day, those that last longest cover the most days: going from the
    # longest to the shortest, each end stands for all stays that reach it.
    longest = Window.partitionBy("status", "at").orderBy(F.desc("end"))
    reach = longest.rowsBetween(Window.unboundedPreceding, 0)
    spans = placed.select(
        "status",
        F.sum("operations").over(reach).alias("operations"),
        F.min("since").over(reach).alias("since"),
        F.sequence(F.coalesce(F.lead("end").over(longest), F.col("at")), F.col("end") - 1).alias("covered"),
    )
    return (
        spans.select("status", "operations", "since", F.explode("covered").alias("at"))
        .groupBy("at", "status")
        .agg(F.sum("operations").alias("operations"), F.min("since").alias("oldest_dt"))
        .join(days.select("at", "day"), "at")
        .select("day", "status", "operations", "oldest_dt")
    )


def daily_volume_net_of_chargebacks(
    transactions: DataFrame, rates: DataFrame, reversed_status: str = settings.REVERSED_STATUS
) -> DataFrame:
    """Daily dollar volume with and without rows whose operation was charged back later.

    Only an operation's last chargeback matters, so the view meets one row per
    reversed operation and never multiplies.
    """
    last = (
        transactions.where(F.col("status") == reversed_status)
        .groupBy("operation_id")
        .agg(F.max("transaction_dt").alias("_reversed_at"))
    )
    view = transactions_dollars_view(transactions, rates).select(
        "operation_id", "transaction_dt", "amount_dollars", calendar_day("date_update").alias("day")
    )
    is_reversed = F.coalesce(F.col("_reversed_at") >= F.col("transaction_dt"), F.lit(False))
    marked = view.join(bounded_broadcast(last), "operation_id", "left").withColumn("_reversed", is_reversed)
    return marked.groupBy("day").agg(
        F.count(F.lit(1)).alias("view_rows"),
        F.count_if("_reversed").alias("reversed_rows"),
        _total(F.col("amount_dollars")).alias("gross_amount"),
        _total(F.when(F.col("_reversed"), F.col("amount_dollars"))).alias("reversed_amount"),
        _total(F.when(~F.col("_reversed"), F.col("amount_dollars"))).alias("net_amount"),
    )


def late_rows_after_publication(
    lines: DataFrame, ledger: DataFrame, records: DataFrame, rates: DataFrame, publications: DataFrame
) -> DataFrame:
    """Per published day, the rows staged after its publication and what they would add.

    File rows are staged when their file was fetched (files that the ledger
    lacks: now, after every publication), topic rows at their record's time.
    """
    fetched = bounded_broadcast(ledger.select("file_name", micros_since_epoch("fetched_at").alias("_staged_at")))
    from_files = files.load_transactions_csv(lines).join(fetched, "file_name", "left")
    staged = messages.staged_records(records)
    from_topic = staged.where(F.col("disposition") == settings.ROUTE_TRANSACTIONS).withColumn(
        "_staged_at", F.unix_micros("timestamp")
    )
    columns = [*TRANSACTION_COLUMNS, "_staged_at"]
    rows = from_files.select(*columns).unionByName(from_topic.select(*columns))
    published = bounded_broadcast(
        publications.select(F.col("date_update").alias("day"), micros_since_epoch("published_at").alias("_published_at"))
    )
    late = (
        rows.withColumn("day", calendar_day("transaction_dt"))
        .join(published, "day")
        .where(F.col("_staged_at").isNull() | (F.col("_staged_at") > F.col("_published_at")))
        .select("day", *TRANSACTION_COLUMNS)
    )
    # Kept once: the counts and the dollar view both read the late rows.
    shared_folder(lines.sparkSession)
    late = late.checkpoint(eager=True)
    in_view = (
        transactions_dollars_view(late, rates)
        .groupBy(calendar_day("date_update").alias("day"))
        .agg(F.count(F.lit(1)).alias("_view_rows"), _total(F.col("amount_dollars")).alias("_amount"))
    )
    return (
        late.groupBy("day")
        .agg(F.count(F.lit(1)).alias("late_rows"))
        .join(in_view, "day", "left")
        .select(
            "day",
            "late_rows",
            F.coalesce("_view_rows", F.lit(0)).cast("bigint").alias("late_view_rows"),
            F.coalesce("_amount", F.lit(0)).cast("decimal(28,2)").alias("late_amount"),
        )
    )
