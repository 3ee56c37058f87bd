"""Statements per account over the dollar view.

Every row of the view moves its dollars from the sending to the receiving
account.  Both sides are added up per account and day before the running
balance, so a settlement account with most of the traffic takes part in it
with one row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import calendar_day


def _cents(total: Column) -> Column:
    return F.round(total, 2).cast("decimal(28,2)")


def account_statements(view: DataFrame) -> DataFrame:
    """Per account and day with traffic: dollars received, sent and the balance at its close.

    Null accounts are left out and null amounts count as 0.  The balance starts
    from 0 and adds up exact amounts; each figure is rounded half-up once.
    """
    dollars = F.coalesce("amount_dollars", F.lit(0)).cast("decimal(26,8)")
    nothing = F.lit(0).cast("decimal(26,8)")
    sides = F.array(
        F.struct(F.col("account_number_to").alias("account_number"), dollars.alias("received"), nothing.alias("sent")),
        F.struct(F.col("account_number_from").alias("account_number"), nothing.alias("received"), dollars.alias("sent")),
    )
    daily = (
        view.select(calendar_day("date_update").alias("day"), F.inline(sides))
        .where(F.col("account_number").isNotNull())
        .groupBy("account_number", "day")
        .agg(F.sum("received").alias("received"), F.sum("sent").alias("sent"))
    )
    so_far = Window.partitionBy("account_number").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "account_number",
        "day",
        _cents(F.col("received")).alias("received"),
        _cents(F.col("sent")).alias("sent"),
        _cents(F.sum(F.col("received") - F.col("sent")).over(so_far)).alias("balance"),
    )
