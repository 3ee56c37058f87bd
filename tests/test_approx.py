"""Estimated distinct receivers stay within 5% of the exact counts on every day."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerlake.plans import metrics
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", [s for s in ("sf0.01", "sf0.1", "odd") if os.path.isdir(data_dir(s))])
def test_estimates_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = {r["date_update"]: r for r in metrics.daily_global_metrics(spark, folder).collect()}
    approx = {r["date_update"]: r for r in metrics.daily_global_metrics_approx(spark, folder).collect()}
    assert set(exact) == set(approx)
    for day, row in exact.items():
        est = approx[day]
        accounts = row["cnt_accounts_make_transactions"]
        assert abs(est["cnt_accounts_estimate"] - accounts) <= 0.05 * accounts
        assert est["amount_total"] == row["amount_total"] and est["cnt_transactions"] == row["cnt_transactions"]
        receiver_rows = round(est["avg_estimate"] * est["cnt_accounts_estimate"])
        exact_avg = receiver_rows / accounts
        assert abs(est["avg_estimate"] - exact_avg) <= 0.05 * exact_avg
        half_up = (Decimal(receiver_rows) / Decimal(accounts)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert half_up == row["avg_transactions_per_account"]
