"""Loads that fail midway and are run again, and refreshes of published days; all input is made up."""

from datetime import date
from decimal import Decimal

import pytest
from ledgerlake.operators import messages
from ledgerlake.operators.conversion import restrict_days
from tests.test_files import GOOD_TX

LINES = [
    ("transactions_batch_1.csv", 1, GOOD_TX),
    ("transactions_batch_1.csv", 2, GOOD_TX),
    ("transactions_batch_1.csv", 3, "broken"),
    ("currencies_2.csv", 1, "420,410,2022-10-01 00:00:00,1.10"),
]


def test_amounts_keep_every_digit_and_quarantined_values_stay(spark):
    payload = (
        '{"operation_id": "0f0e0d0c-0b0a-0908-0706-050403020100", "amount": 1234567890123456.78,'
        ' "transaction_dt": "2022-10-01T10:00:00"}'
    )
    as_text = payload.replace('"', '\\"')
    envelope = '{"object_id": "1", "object_type": "TRANSACTION", "sent_dttm": "2022-10-01T10:00:00", "payload": %s}'
    values = [envelope % payload, envelope % f'"{as_text}"', "not a message"]
    rows = [(0, at, bytearray(value.encode())) for at, value in enumerate(values)]
    records = spark.createDataFrame(rows, "partition int, offset long, value binary")
    staged = {r["offset"]: r for r in messages.staged_records(records).collect()}
    assert [staged[at]["amount"] for at in (0, 1)] == [Decimal("1234567890123456.78")] * 2
    assert [staged[at]["value"] for at in range(3)] == [None, None, rows[2][2]]
    parsed = messages.parse_transaction_payload(messages.route_messages(messages.decode_envelope(records)))
    assert {r["amount"] for r in parsed.collect()} == {Decimal("1234567890123456.78")}
