"""Declared schemas of every table the engine reads or writes.

Schemas are fixed: sources bind JSON by field name and CSV by position, and
nothing is inferred.
"""

from pyspark.sql import types as T

TRANSACTION_COLUMNS = [
    "operation_id",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "transaction_dt",
]

RATE_COLUMNS = ["date_update", "currency_code", "currency_code_with", "currency_code_div"]

MART_COLUMNS = [
    "date_update",
    "currency_from",
    "amount_total",
    "cnt_transactions",
    "avg_transactions_per_account",
    "cnt_accounts_make_transactions",
]

TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

AMOUNT_TYPE = T.DecimalType(18, 2)
RATE_TYPE = T.DecimalType(5, 2)
DOLLAR_TYPE = T.DecimalType(26, 8)

TRANSACTIONS = T.StructType(
    [
        T.StructField("operation_id", T.StringType()),
        T.StructField("account_number_from", T.LongType()),
        T.StructField("account_number_to", T.LongType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("transaction_dt", T.TimestampNTZType()),
    ]
)

RATES = T.StructType(
    [
        T.StructField("date_update", T.TimestampNTZType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("currency_code_with", T.StringType()),
        T.StructField("currency_code_div", RATE_TYPE),
    ]
)

MART = T.StructType(
    [
        T.StructField("date_update", T.DateType()),
        T.StructField("currency_from", T.StringType()),
        T.StructField("amount_total", AMOUNT_TYPE),
        T.StructField("cnt_transactions", T.LongType()),
        T.StructField("avg_transactions_per_account", AMOUNT_TYPE),
        T.StructField("cnt_accounts_make_transactions", T.LongType()),
    ]
)

TOPIC = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# When each mart day was published (UTC).
PUBLICATIONS = T.StructType(
    [
        T.StructField("date_update", T.DateType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

# Envelope of a topic record.  Times and the payload are read as text and
# converted by the engine so that offsets and both payload forms are handled
# the same way everywhere.
ENVELOPE = T.StructType(
    [
        T.StructField("object_id", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("sent_dttm", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Transaction payload: accounts bind as JSON integers (anything else is
# null), text fields keep numbers as their digits and the amount is read as
# an exact decimal rounded half-up to two places.
TRANSACTION_PAYLOAD = T.StructType(
    [
        T.StructField("operation_id", T.StringType()),
        T.StructField("account_number_from", T.LongType()),
        T.StructField("account_number_to", T.LongType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("transaction_dt", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)

# Rate payload; the quote travels as ``currency_with_div``.
CURRENCY_PAYLOAD = T.StructType(
    [
        T.StructField("date_update", T.StringType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("currency_code_with", T.StringType()),
        T.StructField("currency_with_div", RATE_TYPE),
        T.StructField("_corrupt", T.StringType()),
    ]
)

# Payload parsing keeps the fields that bind when another field has the wrong
# type (that field alone becomes null); the raw text of such a payload lands
# in ``_corrupt``.
PAYLOAD_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}

# Columns of a combined staging row as the ingest jobs emit it: the route,
# then every transaction column, then the rate-only columns.
STAGED_COLUMNS = TRANSACTION_COLUMNS + ["date_update", "currency_code_with", "currency_code_div"]
