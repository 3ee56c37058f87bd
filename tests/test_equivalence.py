"""Streams equal their batch forms; reconcile and resend detection equal brute force."""

import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerlake.operators import files
from tests.conftest import data_dir

FOLDER_SCALE = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return data_dir(FOLDER_SCALE)


def test_top_receiver_share_equals_brute_force(spark, folder):
    from ledgerlake.plans import conversion, metrics

    view = conversion.transactions_dollars_view(spark, folder).collect()
    per_day = defaultdict(lambda: defaultdict(lambda: [0, None]))
    for r in view:
        if r["account_number_to"] is None:
            continue
        cell = per_day[r["date_update"].date()][r["account_number_to"]]
        cell[0] += 1
        if r["amount_dollars"] is not None:
            cell[1] = r["amount_dollars"] if cell[1] is None else cell[1] + r["amount_dollars"]
    got = {r["date_update"]: r for r in metrics.daily_top_receiver_share(spark, folder).collect()}
    assert set(got) == set(per_day)
    for day, accounts in per_day.items():
        top = min(accounts, key=lambda a: (-accounts[a][0], a))
        rows = sum(v[0] for v in accounts.values())
        row = got[day]
        assert (row["account_number_to"], row["transactions"], row["day_transactions"]) == (top, accounts[top][0], rows)
        assert abs(row["share_of_transactions"] - accounts[top][0] / rows) < 1e-6


def test_file_and_message_paths_stage_the_same_row(spark):
    import datetime as dt
    import json

    from ledgerlake import schemas
    from ledgerlake.operators import messages as message_ops

    # A made-up transaction, delivered once as a landing-file line and once as a topic record.
    line = "8e3bda45-b77e-46bf-82ed-1080a270dcc9,10000885,10000059,410,brazil,done,purchase,2.11,2022-10-07 16:16:50.123"
    payload = {
        "operation_id": "8e3bda45-b77e-46bf-82ed-1080a270dcc9",
        "account_number_from": 10000885,
        "account_number_to": 10000059,
        "currency_code": "410",
        "country": "brazil",
        "status": "done",
        "transaction_type": "purchase",
        "amount": 2.11,
        "transaction_dt": "2022-10-07T16:16:50.123",
    }
    value = json.dumps({"object_id": "x", "object_type": "TRANSACTION", "sent_dttm": "2022-10-07T16:16:51.000", "payload": payload})
    lines = spark.createDataFrame([("transactions_batch_1.csv", 1, line)], schemas.LINES)
    records = spark.createDataFrame(
        [(None, value.encode(), "t", 0, 0, dt.datetime(2022, 10, 7, tzinfo=dt.timezone.utc), 0)], schemas.TOPIC
    )
    cols = schemas.TRANSACTION_COLUMNS
    from_file = [tuple(r) for r in files.load_transactions_csv(lines).select(*cols).collect()]
    from_topic = [
        tuple(r) for r in message_ops.staged_records(records).where("disposition = 'transactions'").select(*cols).collect()
    ]
    assert from_file == from_topic and len(from_file) == 1


def test_one_day_range_equals_that_day(spark, folder):
    from ledgerlake.plans import metrics

    daily = {r["date_update"]: r for r in metrics.daily_global_metrics(spark, folder).collect()}
    day = sorted(daily)[len(daily) // 2]
    text = day.isoformat()
    one = metrics.range_global_metrics(spark, folder, text, text).collect()[0]
    row = daily[day]
    assert (one["amount_total"], one["cnt_transactions"], one["cnt_accounts_make_transactions"], one["avg_transactions_per_account"]) == (
        row["amount_total"],
        row["cnt_transactions"],
        row["cnt_accounts_make_transactions"],
        row["avg_transactions_per_account"],
    )
