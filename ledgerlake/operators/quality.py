"""Data-quality reports on staging: rows the mart silently drops or repeats.

These make the dollar view's surprising rules visible: transactions that
vanish for lack of a same-day rate, days where several rates qualify (and
every transaction counts several times), exact repeats and conflicting keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions.dates import calendar_day
from ledgerlake.operators.conversion import filter_settled_transactions, is_dollar_rate
from ledgerlake.operators.sizing import bounded_broadcast
from ledgerlake.schemas import TRANSACTION_COLUMNS


def _qualifying_keys(rates: DataFrame, dollar: str, anchor: str) -> DataFrame:
    """Distinct (currency, day) pairs that have at least one qualifying rate."""
    return (
        rates.where(is_dollar_rate(dollar, anchor))
        .select(F.col("currency_code").alias("_code"), calendar_day("date_update").alias("_day"))
        .distinct()
    )


def unconverted_settled_transactions(
    transactions: DataFrame,
    rates: DataFrame,
    dollar: str = settings.DOLLAR_CODE,
    anchor: str = settings.ANCHOR_CODE,
) -> DataFrame:
    """Settled rows the dollar view drops because no qualifying same-day rate exists.

    reason is ``no_rates_that_day`` when staging holds no rate at all that
    day, else ``no_quote_for_currency``.  Both lookup sides are distinct
    (currency, day) or day keys, so they are broadcast after a size check.
    """
    settled = filter_settled_transactions(transactions).withColumn("day", calendar_day("transaction_dt"))
    keys = bounded_broadcast(_qualifying_keys(rates, dollar, anchor))
    dropped = settled.join(
        keys, (settled["currency_code"] == keys["_code"]) & (settled["day"] == keys["_day"]), "left_anti"
    )
    rate_days = bounded_broadcast(rates.select(calendar_day("date_update").alias("_rate_day")).distinct())
    labelled = dropped.join(rate_days, dropped["day"] == rate_days["_rate_day"], "left")
    return labelled.select(
        *TRANSACTION_COLUMNS,
        "day",
        F.when(F.col("_rate_day").isNull(), F.lit("no_rates_that_day"))
        .otherwise(F.lit("no_quote_for_currency"))
        .alias("reason"),
    )


def missing_rate_days(
    transactions: DataFrame,
    rates: DataFrame,
    dollar: str = settings.DOLLAR_CODE,
    anchor: str = settings.ANCHOR_CODE,
) -> DataFrame:
    """Days and currencies whose settled rows cannot be converted, with their volume."""
    settled = filter_settled_transactions(transactions).withColumn("day", calendar_day("transaction_dt"))
    keys = bounded_broadcast(_qualifying_keys(rates, dollar, anchor))
    dropped = settled.join(
        keys, (settled["currency_code"] == keys["_code"]) & (settled["day"] == keys["_day"]), "left_anti"
    )
    return dropped.groupBy("day", "currency_code").agg(
        F.count(F.lit(1)).alias("settled_rows"),
        F.sum("amount").cast("decimal(28,2)").alias("settled_amount"),
    )


def rate_gaps(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Days and currencies with settled rows but no quote that names the currency on either side.

    Settled rows are summed per day and currency before the lookup, so only
    totals meet the quoted codes.  Rows without a currency are left out.
    """
    settled = filter_settled_transactions(transactions).where(F.col("currency_code").isNotNull())
    totals = settled.groupBy(calendar_day("transaction_dt").alias("day"), "currency_code").agg(
        F.count(F.lit(1)).alias("settled_rows"),
        F.sum("amount").cast("decimal(28,2)").alias("settled_amount"),
    )
    quoted = rates.select(
        calendar_day("date_update").alias("day"),
        F.explode(F.array("currency_code", "currency_code_with")).alias("currency_code"),
    ).distinct()
    return totals.join(quoted, ["day", "currency_code"], "left_anti")


def rate_fanout_days(
    rates: DataFrame, dollar: str = settings.DOLLAR_CODE, anchor: str = settings.ANCHOR_CODE
) -> DataFrame:
    """Days and currencies with two or more qualifying rate rows."""
    return (
        rates.where(is_dollar_rate(dollar, anchor))
        .groupBy(calendar_day("date_update").alias("day"), "currency_code")
        .agg(F.count(F.lit(1)).alias("qualifying_rates"))
        .where(F.col("qualifying_rates") >= 2)
    )


def repeated_transaction_rows(transactions: DataFrame) -> DataFrame:
    """Distinct row contents staged more than once, with their number of copies.

    Grouping treats nulls as equal, so rows that differ only in being null
    in the same columns are copies.
    """
    return (
        transactions.groupBy(*TRANSACTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def conflicting_transaction_keys(transactions: DataFrame) -> DataFrame:
    """(operation, time) keys carrying two or more different row contents.

    Contents are grouped first (collapsing exact repeats map-side), then per
    key; no pairs of rows are ever formed.
    """
    contents = transactions.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        contents.groupBy("operation_id", "transaction_dt")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_copies").alias("rows"))
        .where(F.col("variants") >= 2)
        .select("operation_id", "transaction_dt", F.col("variants").cast("bigint"), F.col("rows").cast("bigint"))
    )


def mart_drift(published: DataFrame, computed: DataFrame) -> DataFrame:
    """Published mart days beside the figures current staging gives for them."""
    p = published.select(
        "date_update",
        F.col("amount_total").alias("published_amount_total"),
        F.col("cnt_transactions").alias("published_cnt_transactions"),
        F.col("cnt_accounts_make_transactions").alias("published_cnt_accounts"),
        F.col("avg_transactions_per_account").alias("_published_avg"),
    )
    c = (
        computed.select(
            "date_update",
            F.col("amount_total").alias("computed_amount_total"),
            F.col("cnt_transactions").alias("computed_cnt_transactions"),
            F.col("cnt_accounts_make_transactions").alias("computed_cnt_accounts"),
            F.col("avg_transactions_per_account").alias("_computed_avg"),
            F.lit(True).alias("_present"),
        )
    )
    joined = p.join(c, "date_update", "left")
    differs = (
        F.col("_present").isNull()
        | ~F.col("published_amount_total").eqNullSafe(F.col("computed_amount_total"))
        | ~F.col("published_cnt_transactions").eqNullSafe(F.col("computed_cnt_transactions"))
        | ~F.col("published_cnt_accounts").eqNullSafe(F.col("computed_cnt_accounts"))
        | ~F.col("_published_avg").eqNullSafe(F.col("_computed_avg"))
    )
    return joined.select(
        "date_update",
        "published_amount_total",
        "computed_amount_total",
        "published_cnt_transactions",
        "computed_cnt_transactions",
        "published_cnt_accounts",
        "computed_cnt_accounts",
        differs.alias("differs"),
    )
