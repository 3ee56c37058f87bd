"""Topic decoding, routing, payload parsing and staging checks on hand-built records.

All records below are made up for these tests.
"""

import datetime as dt
import json
from decimal import Decimal

from ledgerlake import schemas
from ledgerlake.operators import messages

OP = "8e3bda45-b77e-46bf-82ed-1080a270dcc9"


def tx_payload(**over):
    p = {
        "operation_id": OP,
        "account_number_from": 10,
        "account_number_to": 20,
        "currency_code": "410",
        "country": "spain",
        "status": "done",
        "transaction_type": "purchase",
        "amount": 12.345,
        "transaction_dt": "2022-10-01T10:00:00.123456",
    }
    p.update(over)
    return p


def envelope(kind, payload, sent="2022-10-01T10:00:05.000", as_string=False):
    body = {"object_id": "m", "object_type": kind, "sent_dttm": sent, "payload": json.dumps(payload) if as_string else payload}
    return json.dumps(body).encode()


def records(spark, values):
    rows = [
        (None, v, "payments", 0, i, dt.datetime(2022, 10, 1, tzinfo=dt.timezone.utc), 0) for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, schemas.TOPIC)


def by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_decode_route_and_parse(spark):
    values = [
        envelope("TRANSACTION", tx_payload()),
        envelope("TRANSACTION", tx_payload(), as_string=True),
        envelope("transaction", tx_payload()),
        envelope("Transaction ", tx_payload()),
        envelope("HEARTBEAT", {}),
        None,
        b"\x00\x01not json",
        envelope("CURRENCY", {"date_update": "2022-10-01T00:00:00.000", "currency_code": 410, "currency_code_with": "420", "currency_with_div": 1.005}),
        b'{"object_id": "x", "object_type": "TRANSACTION", "sent_dttm": "2022-10-01T10:00:00", "payload": "{\\"operation_id\\": \\"abc'  + b'"}',
    ]
    recs = records(spark, values)
    decoded = by_offset(messages.decode_envelope(recs))
    assert decoded[5]["object_type"] is None and decoded[6]["payload"] is None
    assert decoded[3]["object_type"] == "Transaction "
    routed = by_offset(messages.route_messages(messages.decode_envelope(recs)))
    assert sorted(routed) == [0, 1, 7, 8]
    parsed = by_offset(messages.parse_transaction_payload(messages.route_messages(messages.decode_envelope(recs))))
    assert parsed[0]["amount"] == Decimal("12.35")
    assert parsed[0]["transaction_dt"] == dt.datetime(2022, 10, 1, 10, 0, 0, 123456)
    assert tuple(parsed[0])[2:] == tuple(parsed[1])[2:]
    assert all(parsed[8][c] is None for c in schemas.TRANSACTION_COLUMNS)
    rates = by_offset(messages.parse_currency_payload(messages.route_messages(messages.decode_envelope(recs))))
    assert rates[7]["currency_code"] == "410" and rates[7]["currency_code_div"] == Decimal("1.01")

    unroutable = {r["offset"]: (r["object_type"], r["reason"]) for r in messages.unroutable_messages(recs).collect()}
    assert unroutable == {
        2: ("transaction", "unknown_type"),
        3: ("Transaction ", "unknown_type"),
        4: ("HEARTBEAT", "unknown_type"),
        5: (None, "null_value"),
        6: (None, "not_json"),
    }
    broken = [r["offset"] for r in messages.broken_payloads(messages.route_messages(messages.decode_envelope(recs))).collect()]
    assert broken == [8]


def test_offsets_quoted_accounts_and_rejects(spark):
    values = [
        envelope("TRANSACTION", tx_payload(transaction_dt="2022-10-01T02:30:00.000+03:00")),
        envelope("TRANSACTION", tx_payload(account_number_to="20", currency_code=420)),
        envelope("TRANSACTION", tx_payload(operation_id="not-a-uuid")),
        envelope("TRANSACTION", tx_payload(currency_code="4200")),
        envelope("TRANSACTION", tx_payload(amount=1e30)),
        envelope("TRANSACTION", tx_payload(), sent="2022-10-01T13:00:00.000+03:00"),
    ]
    recs = records(spark, values)
    parsed = by_offset(messages.parse_transaction_payload(messages.route_messages(messages.decode_envelope(recs))))
    assert parsed[0]["transaction_dt"] == dt.datetime(2022, 9, 30, 23, 30)
    assert parsed[1]["account_number_to"] is None and parsed[1]["currency_code"] == "420"
    assert parsed[1]["account_number_from"] == 10
    assert parsed[4]["amount"] is None and parsed[4]["status"] == "done"
    conformed = by_offset(messages.conform_staging_types(messages.parse_transaction_payload(messages.route_messages(messages.decode_envelope(recs)))))
    assert [o for o, r in sorted(conformed.items()) if r["rejected"]] == [2, 3]
    assert conformed[0]["transaction_dt"] == dt.datetime(2022, 9, 30, 23, 30)
    assert conformed[5]["transaction_dt"] == dt.datetime(2022, 10, 1, 10, 0, 0, 123000)
    decoded = by_offset(messages.decode_envelope(recs))
    assert decoded[5]["sent_dttm"] == dt.datetime(2022, 10, 1, 10, 0)


def test_staged_records_split_once(spark):
    values = [
        envelope("TRANSACTION", tx_payload()),
        envelope("CURRENCY", {"date_update": "2022-10-01T00:00:00.000", "currency_code": "410", "currency_code_with": "420", "currency_with_div": 0.8}),
        envelope("CURRENCY", {"date_update": "2022-10-01T00:00:00.000", "currency_code": "410"}),
        envelope("HEARTBEAT", {}),
        envelope("TRANSACTION", tx_payload(operation_id=None)),
    ]
    staged = by_offset(messages.staged_records(records(spark, values)))
    assert [staged[i]["disposition"] for i in range(5)] == [
        "transactions",
        "currencies",
        "quarantine",
        "quarantine",
        "quarantine",
    ]
    assert staged[0]["transaction_dt"] == dt.datetime(2022, 10, 1, 10, 0, 0, 123000)
    assert staged[1]["currency_code_div"] == Decimal("0.80") and staged[1]["operation_id"] is None


def test_type_counts_and_delay(spark):
    values = [
        envelope("TRANSACTION", tx_payload(), sent="2022-10-01T12:00:00.500"),
        envelope("TRANSACTION", tx_payload(), sent="2022-10-01T10:00:01.123"),
        envelope("HEARTBEAT", {}),
        b"junk",
    ]
    recs = records(spark, values)
    counts = {r["object_type"]: (r["records"], r["distinct_object_ids"]) for r in messages.message_type_counts(messages.decode_envelope(recs)).collect()}
    assert counts == {"TRANSACTION": (2, 1), "HEARTBEAT": (1, 1), None: (1, 0)}
    delay = messages.message_delay_by_day(recs).collect()
    assert len(delay) == 1
    row = delay[0]
    assert row["records"] == 2 and row["late_records"] == 1
    assert abs(row["max_delay_seconds"] - 7200.377) < 1e-9
