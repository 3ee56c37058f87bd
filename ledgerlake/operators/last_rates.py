"""Dollar volume with the last known rate where a day has none.

The dollar view loses a settled transaction whose currency has no quote on its
day.  Here each currency and day with traffic gets a price list first: the
quotes of the day or, without any, the last earlier one.  It has a row per
currency, day and quote, so the transactions meet it in one broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions.dates import calendar_day
from ledgerlake.operators.conversion import amount_in_dollars, filter_settled_transactions, is_dollar_rate
from ledgerlake.operators.sizing import bounded_broadcast


def _total(amount: Column) -> Column:
    """A sum rounded half-up to cents; 0 when there is nothing to sum."""
    return F.coalesce(F.round(F.sum(amount), 2), F.lit(0)).cast("decimal(28,2)")


def price_list(traffic: DataFrame, rates: DataFrame, dollar: str, anchor: str) -> DataFrame:
    """Rows (code, day, rate, quoted) for the pairs (code, day) of ``traffic``.

    Pairs with quotes of their day have one row for each; other pairs have the
    latest quote against the dollar of an earlier day, or no row.
    """
    quotes = rates.where(is_dollar_rate(dollar, anchor)).select(
        F.col("currency_code").alias("code"),
        calendar_day("date_update").alias("day"),
        "date_update",
        "currency_code_with",
        F.col("currency_code_div").alias("rate"),
    )
    latest = (
        quotes.where((F.col("currency_code_with") == dollar) & (F.col("code") != dollar))
        .groupBy("code", "day")
        .agg(F.max_by("rate", "date_update").alias("rate"))
    )
    # A day's own quote sorts into the same row as its traffic, so "earlier" leaves it out.
    days = traffic.withColumn("asked", F.lit(True)).join(latest, ["code", "day"], "full")
    earlier = Window.partitionBy("code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        days.withColumn("rate", F.last("rate", ignorenulls=True).over(earlier))
        .where(F.col("asked") & F.col("rate").isNotNull())
        .join(quotes.select("code", "day").distinct(), ["code", "day"], "left_anti")
    )
    return quotes.select("code", "day", "rate", F.lit(True).alias("quoted")).union(
        carried.select("code", "day", "rate", F.lit(False))
    )


def daily_volume_with_last_known_rates(
    transactions: DataFrame,
    rates: DataFrame,
    dollar: str = settings.DOLLAR_CODE,
    anchor: str = settings.ANCHOR_CODE,
) -> DataFrame:
    """Per day with settled transactions: quoted volume, and what rows without a quote add.

    ``carried_rows`` are priced at the last earlier rate, dollar rows at their
    own amount; ``unpriced_rows`` have no earlier rate either.  Null and zero
    rates don't count as quotes.
    """
    settled = filter_settled_transactions(transactions).select(
        F.col("currency_code").alias("code"), calendar_day("transaction_dt").alias("day"), "amount"
    )
    traffic = settled.where(F.col("code").isNotNull()).select("code", "day").distinct()
    prices = bounded_broadcast(price_list(traffic, rates.where(F.col("currency_code_div") != 0), dollar, anchor))
    priced = settled.join(prices, ["code", "day"], "left")
    quoted = F.coalesce("quoted", F.lit(False))
    known = F.coalesce(F.col("quoted").isNotNull() | (F.col("code") == dollar), F.lit(False))
    dollars = amount_in_dollars(F.col("amount"), F.col("code"), F.col("rate"), dollar)
    return priced.groupBy("day").agg(
        _total(F.when(quoted, dollars)).alias("quoted_amount"),
        F.count_if(known & ~quoted).alias("carried_rows"),
        _total(F.when(known & ~quoted, dollars)).alias("carried_amount"),
        F.count_if(~known).alias("unpriced_rows"),
    )
