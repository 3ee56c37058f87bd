"""Statements, backlog and last known rates on small made-up payments."""

from datetime import date
from decimal import Decimal

from ledgerlake.operators.accounts import account_statements
from ledgerlake.operators.conversion import transactions_dollars_view
from ledgerlake.operators.last_rates import daily_volume_with_last_known_rates
from ledgerlake.operators.lifecycle import daily_operation_backlog
from tests.test_golden import rate_frame, tx_frame

ANCHOR = ("2022-10-01 00:00:00", "420", "410", Decimal("1.00"))


def test_balance_runs_over_days_and_one_account_on_both_sides_counts_twice(spark):
    transactions = tx_frame(spark, [
        (1, "2022-10-01 10:00:00", 1, 2, "420", "done", Decimal("5.00")),
        (2, "2022-10-01 11:00:00", 2, 2, "420", "done", Decimal("1.00")),
        (3, "2022-10-03 10:00:00", 2, 1, "420", "done", Decimal("-2.00")),
        (4, "2022-10-03 12:00:00", 3, None, "420", "done", None),
    ])
    rates = rate_frame(spark, [ANCHOR, ("2022-10-03 00:00:00", *ANCHOR[1:])])
    found = account_statements(transactions_dollars_view(transactions, rates))
    assert sorted((r[0], r[1].day, *map(int, r[2:])) for r in found.collect()) == [
        (1, 1, 0, 5, -5), (1, 3, -2, 0, -7), (2, 1, 6, 1, 5), (2, 3, 0, -2, 7), (3, 3, 0, 0, 0),
    ]


def test_operations_keep_their_status_until_a_newer_row(spark):
    transactions = tx_frame(spark, [
        (1, "2022-10-01 10:00:00", 1, 2, "420", "queued", Decimal("1.00")),
        (1, "2022-10-05 10:00:00", 1, 2, "420", "done", Decimal("1.00")),
        (2, "2022-10-02 10:00:00", 1, 2, "420", "queued", Decimal("1.00")),
        (3, "2022-10-02 11:00:00", 1, 2, "420", "queued", Decimal("1.00")),
        (3, "2022-10-02 11:00:00", 1, 2, "420", "blocked", Decimal("1.00")),
    ])
    found = {(r["day"].day, r["status"]): (r["operations"], r["oldest_dt"].day) for r in daily_operation_backlog(transactions).collect()}
    assert found == {
        (1, "queued"): (1, 1), (2, "queued"): (2, 1), (2, None): (1, 2), (5, "queued"): (1, 2), (5, None): (1, 2), (5, "done"): (1, 5),
    }
    assert daily_operation_backlog(transactions.limit(0)).count() == 0


def test_rows_without_a_quote_take_the_last_earlier_one(spark):
    rates = rate_frame(spark, [
        ("2022-10-01 00:00:00", "430", "420", Decimal("2.00")),
        ("2022-10-02 00:00:00", "430", "420", Decimal("0.00")),
        ("2022-10-04 00:00:00", "430", "420", Decimal("4.00")),
        ("2022-10-05 00:00:00", "440", "420", Decimal("4.00")),
    ])
    transactions = tx_frame(spark, [
        (n, f"2022-10-{day:02} 10:00:00", 1, 2, code, "done", Decimal("8.00"))
        for n, (day, code) in enumerate([(1, "430"), (3, "430"), (3, "420"), (3, "440"), (3, None), (4, "430"), (9, "430"), (2, "430")])
    ])
    found = {r[0]: tuple(map(int, r[1:])) for r in daily_volume_with_last_known_rates(transactions, rates).collect()}
    assert found == {
        date(2022, 10, 1): (4, 0, 0, 0), date(2022, 10, 2): (0, 1, 4, 0), date(2022, 10, 3): (0, 2, 12, 2),
        date(2022, 10, 4): (2, 0, 0, 0), date(2022, 10, 9): (0, 1, 2, 0),
    }
