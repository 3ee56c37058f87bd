"""A hand-worked case for the dollar view and the daily mart, plus one edge case per rule."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake import schemas
from ledgerlake.operators import conversion, metrics, quality

D = Decimal


def ts(text):
    return dt.datetime.fromisoformat(text)


def op(n):
    return f"00000000-0000-0000-0000-{n:012d}"


# (n, time, sender, receiver, code, status, amount)
BASE_TRANSACTIONS = [
    (1, "2022-10-01 08:00:00", 1, 11, "420", "done", D("100.00")),
    (2, "2022-10-01 09:00:00", 2, 11, "410", "done", D("50.00")),
    (3, "2022-10-01 10:00:00", 3, 12, "430", "done", D("10.00")),
    (4, "2022-10-01 11:00:00", 1, 12, "420", "done", D("-20.00")),
    (5, "2022-10-01 23:59:59.999", 4, None, "420", "done", D("5.00")),
    (6, "2022-10-01 12:00:00", 5, 11, "420", "done", None),
    (7, "2022-10-01 13:00:00", -1, 11, "420", "done", D("999.00")),
    (8, "2022-10-01 14:00:00", None, 11, "420", "done", D("999.00")),
    (9, "2022-10-01 15:00:00", 1, 11, "420", "queued", D("999.00")),
    (10, "2022-10-01 16:00:00", 1, 11, "470", "done", D("999.00")),
    (11, "2022-10-02 00:00:00", 2, 13, "410", "done", D("30.00")),
    (12, "2022-10-02 09:00:00", 1, 13, "420", "done", D("999.00")),
    (13, "2022-10-03 09:00:00", 2, 13, "410", "done", D("999.00")),
]

BASE_RATES = [
    ("2022-10-01 00:00:00", "420", "410", D("1.10")),
    ("2022-10-01 00:00:00", "420", "430", D("1.25")),
    ("2022-10-01 00:00:00", "410", "420", D("0.80")),
    ("2022-10-01 00:00:00", "430", "420", D("0.90")),
    ("2022-10-01 00:00:00", "410", "430", D("1.05")),
    ("2022-10-02 00:00:00", "410", "420", D("1.20")),
]


def tx_frame(spark, rows):
    data = [
        (op(n), sender, receiver, code, "NATION_1", status, "purchase", amount, ts(t))
        for n, t, sender, receiver, code, status, amount in rows
    ]
    return spark.createDataFrame(data, schemas.TRANSACTIONS)


def rate_frame(spark, rows):
    return spark.createDataFrame([(ts(t), a, b, r) for t, a, b, r in rows], schemas.RATES)


def mart(spark, tx_rows, rate_rows):
    view = conversion.transactions_dollars_view(tx_frame(spark, tx_rows), rate_frame(spark, rate_rows))
    out = metrics.daily_global_metrics(view).collect()
    return {r["date_update"].isoformat(): tuple(r)[1:] for r in out}


def test_dollar_amounts(spark):
    view = conversion.transactions_dollars_view(tx_frame(spark, BASE_TRANSACTIONS), rate_frame(spark, BASE_RATES))
    got = {int(r["operation_id"][-12:]): r["amount_dollars"] for r in view.collect()}
    assert got == {
        1: D("100.00000000"),
        2: D("62.50000000"),
        3: D("11.11111111"),
        4: D("-20.00000000"),
        5: D("5.00000000"),
        6: None,
        11: D("25.00000000"),
    }
    assert view.schema["amount_dollars"].dataType == schemas.DOLLAR_TYPE


def test_expected_mart(spark):
    assert mart(spark, BASE_TRANSACTIONS, BASE_RATES) == {
        "2022-10-01": ("420", D("158.61"), 6, D("2.50"), 2),
        "2022-10-02": ("420", D("25.00"), 1, D("1.00"), 1),
    }


def test_dollar_self_quote_counts_twice(spark):
    rates = BASE_RATES + [("2022-10-01 00:00:00", "420", "420", D("1.00"))]
    got = mart(spark, BASE_TRANSACTIONS, rates)["2022-10-01"]
    assert got[1:4] == (D("243.61"), 10, D("4.00"))


def test_second_timestamp_joins_the_same_day(spark):
    rates = BASE_RATES + [("2022-10-02 12:00:00", "410", "420", D("1.00"))]
    got = mart(spark, BASE_TRANSACTIONS, rates)
    assert got["2022-10-02"][1:3] == (D("55.00"), 2)


def test_repeated_row_counts_each_time(spark):
    rows = BASE_TRANSACTIONS + [BASE_TRANSACTIONS[10]]
    got = mart(spark, rows, BASE_RATES)
    assert got["2022-10-02"][1:4] == (D("50.00"), 2, D("2.00"))


def test_zero_rate_withholds_only_that_day(spark):
    rates = BASE_RATES[:-1] + [("2022-10-02 00:00:00", "410", "420", D("0.00"))]
    got = mart(spark, BASE_TRANSACTIONS, rates)
    assert set(got) == {"2022-10-01"}
    view = conversion.transactions_dollars_view(tx_frame(spark, BASE_TRANSACTIONS), rate_frame(spark, rates))
    withheld = [tuple(r) for r in metrics.withheld_mart_days(view).collect()]
    assert withheld == [(dt.date(2022, 10, 2), "zero_rate", 1)]


def test_day_without_receivers_is_withheld(spark):
    rows = [r if r[0] != 11 else (11, r[1], r[2], None, r[4], r[5], r[6]) for r in BASE_TRANSACTIONS]
    got = mart(spark, rows, BASE_RATES)
    assert set(got) == {"2022-10-01"}


def test_unconverted_reasons(spark):
    tx, rates = tx_frame(spark, BASE_TRANSACTIONS), rate_frame(spark, BASE_RATES)
    got = {
        int(r["operation_id"][-12:]): r["reason"]
        for r in quality.unconverted_settled_transactions(tx, rates).collect()
    }
    assert got == {10: "no_quote_for_currency", 12: "no_quote_for_currency", 13: "no_rates_that_day"}


def test_join_keeps_unmatched_transactions(spark):
    joined = conversion.join_daily_rates(tx_frame(spark, BASE_TRANSACTIONS), rate_frame(spark, BASE_RATES))
    per_op = {}
    for r in joined.collect():
        per_op.setdefault(int(r["operation_id"][-12:]), []).append(r["rate_code"])
    assert per_op[13] == [None]
    assert sorted(per_op[2]) == ["410", "410"]
    assert joined.count() == 21


@pytest.mark.parametrize("start,end,expected", [("2022-10-01", "", 1), ("2022-10-02", "2022-10-01", 0), ("2022-10-01", "2022-10-03", 3)])
def test_range_bounds(spark, start, end, expected):
    from ledgerlake.operators.calendar import date_range

    assert date_range(spark, start, end).count() == expected
