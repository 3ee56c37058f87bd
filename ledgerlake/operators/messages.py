"""Message-topic records to typed staging rows.

A record's value is UTF-8 JSON: an envelope ``{object_id, object_type,
sent_dttm, payload}`` whose payload is a JSON object or a JSON string holding
one.  Records are decoded once, routed by their exact type tag, and only then
is the payload parsed, so each record's payload is parsed by one schema.
Everything is built-in JSON functions: no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import schemas, settings
from ledgerlake.functions.dates import calendar_day, iso_text_to_utc, seconds_between, truncate_to_millis
from ledgerlake.functions.names import is_uuid_text, longer_than
from ledgerlake.operators.settle import settle_columns
from ledgerlake.schemas import STAGED_COLUMNS, TRANSACTION_COLUMNS

_ID = ["partition", "offset"]


def value_text(value: Column | None = None) -> Column:
    """Record bytes as UTF-8 text."""
    return (F.col("value") if value is None else value).cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text is one valid JSON object and nothing else (null-safe).

    The parser stops after the first value; as the only element of an array,
    the text may not go on after it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.json_object_keys(text).isNotNull() & F.coalesce(alone, F.lit(False))


def _envelope(text: Column) -> Column:
    """The envelope struct of a value that is a JSON object, else null.

    An object payload is turned into text by way of doubles, which hold 15
    digits.  Where a value has a longer number, its payload text is taken from
    a parse that keeps decimals.
    """
    env = F.from_json(text, schemas.ENVELOPE)
    exact = F.try_variant_get(F.try_parse_json(text), "$.payload", "string")
    payload = F.when(text.rlike("[0-9.]{16,}"), exact)
    return F.when(is_json_object(text), env.withField("payload", F.coalesce(payload, env.getField("payload"))))


def decode_envelope(records: DataFrame) -> DataFrame:
    """The four envelope fields of every record (all null when undecodable).

    sent_dttm is read as a UTC wall-clock time (offsets converted, microseconds
    kept); payload is the payload's JSON text.
    """
    text = value_text()
    # Fields count only when the whole value is a JSON object: the parser's
    # partial results for a broken value can otherwise depend on which fields
    # a query happens to read.
    return records.select(*_ID, _envelope(text).alias("_e")).select(
        *_ID,
        F.col("_e.object_id").alias("object_id"),
        F.col("_e.object_type").alias("object_type"),
        iso_text_to_utc(F.col("_e.sent_dttm")).alias("sent_dttm"),
        F.col("_e.payload").alias("payload"),
    )


def route_column(
    object_type: Column,
    currency_tag: str = settings.CURRENCY_TAG,
    transaction_tag: str = settings.TRANSACTION_TAG,
) -> Column:
    """``currencies`` / ``transactions`` for the exact tags, else null."""
    return F.when(object_type == F.lit(currency_tag), F.lit(settings.ROUTE_CURRENCIES)).when(
        object_type == F.lit(transaction_tag), F.lit(settings.ROUTE_TRANSACTIONS)
    )


def route_messages(decoded: DataFrame) -> DataFrame:
    """Decoded records with an exact CURRENCY or TRANSACTION tag and their payload."""
    routes = settle_columns(decoded.select(*_ID, route_column(F.col("object_type")).alias("route"), "payload"))
    return routes.where(F.col("route").isNotNull())


def parse_currency_struct(payload: Column) -> Column:
    """The rate payload as a struct (fields bind by name; unknown ones are ignored).

    Null unless the payload is a whole JSON object, so a truncated payload
    never yields partial fields, whichever fields a query reads.
    """
    return F.when(is_json_object(payload), F.from_json(payload, schemas.CURRENCY_PAYLOAD, schemas.PAYLOAD_OPTIONS))


def parse_transaction_struct(payload: Column) -> Column:
    """The transaction payload as a struct (fields bind by name; unknown ones are ignored).

    Null unless the payload is a whole JSON object (see parse_currency_struct).
    """
    return F.when(is_json_object(payload), F.from_json(payload, schemas.TRANSACTION_PAYLOAD, schemas.PAYLOAD_OPTIONS))


def _currency_json(payload: Column) -> Column:
    return F.from_json(payload, schemas.CURRENCY_PAYLOAD, schemas.PAYLOAD_OPTIONS)


def _transaction_json(payload: Column) -> Column:
    return F.from_json(payload, schemas.TRANSACTION_PAYLOAD, schemas.PAYLOAD_OPTIONS)


def _currency_fields(p: str) -> dict[str, Column]:
    """Rate columns (table names and types) read from a parsed payload struct ``p``."""
    return {
        "date_update": iso_text_to_utc(F.col(f"{p}.date_update")).alias("date_update"),
        "currency_code": F.col(f"{p}.currency_code").alias("currency_code"),
        "currency_code_with": F.col(f"{p}.currency_code_with").alias("currency_code_with"),
        "currency_code_div": F.col(f"{p}.currency_with_div").alias("currency_code_div"),
    }


def _transaction_fields(p: str) -> dict[str, Column]:
    """Transaction columns read from a parsed payload struct ``p``."""
    return {
        c: (iso_text_to_utc(F.col(f"{p}.{c}")) if c == "transaction_dt" else F.col(f"{p}.{c}")).alias(c)
        for c in TRANSACTION_COLUMNS
    }


def parse_currency_payload(routed: DataFrame) -> DataFrame:
    """Rate rows from ``currencies`` records; the quote field becomes currency_code_div."""
    rows = routed.where(F.col("route") == settings.ROUTE_CURRENCIES)
    parsed = rows.select(*_ID, parse_currency_struct(F.col("payload")).alias("_p"))
    return parsed.select(*_ID, *_currency_fields("_p").values())


def parse_transaction_payload(routed: DataFrame) -> DataFrame:
    """The nine typed transaction columns of ``transactions`` records."""
    rows = routed.where(F.col("route") == settings.ROUTE_TRANSACTIONS)
    parsed = rows.select(*_ID, parse_transaction_struct(F.col("payload")).alias("_p"))
    return parsed.select(*_ID, *_transaction_fields("_p").values())


def transaction_reject_reason() -> Column:
    """First staging rule a parsed transaction breaks, or null."""
    return (
        F.when(F.col("operation_id").isNull(), F.lit("operation_id is null"))
        .when(~is_uuid_text(F.col("operation_id")), F.lit("operation_id is not a UUID"))
        .when(F.col("transaction_dt").isNull(), F.lit("transaction_dt is null"))
        .when(longer_than(F.col("currency_code"), settings.MAX_CODE_LEN), F.lit("currency_code too long"))
        .when(longer_than(F.col("country"), settings.MAX_COUNTRY_LEN), F.lit("country too long"))
        .when(longer_than(F.col("status"), settings.MAX_LABEL_LEN), F.lit("status too long"))
        .when(longer_than(F.col("transaction_type"), settings.MAX_LABEL_LEN), F.lit("transaction_type too long"))
    )


def rate_reject_reason() -> Column:
    """First staging rule a parsed rate breaks, or null."""
    return (
        F.when(F.col("date_update").isNull(), F.lit("date_update is null"))
        .when(F.col("currency_code").isNull(), F.lit("currency_code is null"))
        .when(F.col("currency_code_with").isNull(), F.lit("currency_code_with is null"))
        .when(longer_than(F.col("currency_code"), settings.MAX_CODE_LEN), F.lit("currency_code too long"))
        .when(longer_than(F.col("currency_code_with"), settings.MAX_CODE_LEN), F.lit("currency_code_with too long"))
    )


def conform_staging_types(parsed: DataFrame) -> DataFrame:
    """Parsed transactions narrowed to staging types and flagged when staging cannot hold them."""
    reason = transaction_reject_reason()
    return parsed.select(
        *_ID,
        *[c for c in TRANSACTION_COLUMNS if c != "transaction_dt"],
        truncate_to_millis("transaction_dt").alias("transaction_dt"),
        reason.isNotNull().alias("rejected"),
        reason.alias("reason"),
    )


def staged_records(records: DataFrame) -> DataFrame:
    """Every record with its disposition and, when accepted, its staging columns.

    disposition is the staging table (``currencies``/``transactions``) for an
    accepted record and ``quarantine`` otherwise, with a reason and the value as
    sent, so that it can be repaired when the topic no longer has it.  One pass over
    the records feeds both staging tables and the quarantine.  Each value is
    parsed once as an envelope and its payload once, with the schema of its
    route only; validity checks re-parse only unrouted or corrupt records.
    Topic and delivery time are passed on where the records have them.
    """
    delivery = [*_ID, *[name for name in ("topic", "timestamp") if name in records.columns]]
    text = value_text()
    envelopes = records.select(
        *delivery,
        "value",
        _envelope(text).alias("_e"),
    )
    routed = envelopes.select(
        *delivery,
        "value",
        F.col("_e").isNull().alias("_e_missing"),
        F.col("_e.payload").alias("payload"),
        route_column(F.col("_e.object_type")).alias("route"),
    )
    is_tx = F.col("route") == settings.ROUTE_TRANSACTIONS
    is_rate = F.col("route") == settings.ROUTE_CURRENCIES
    checked = routed.withColumn("_payload_ok", F.when(F.col("route").isNotNull(), is_json_object(F.col("payload"))))
    parsed = checked.select(
        *delivery,
        "value",
        "_e_missing",
        "route",
        "payload",
        "_payload_ok",
        F.when(is_tx & F.col("_payload_ok"), _transaction_json(F.col("payload"))).alias("_t"),
        F.when(is_rate & F.col("_payload_ok"), _currency_json(F.col("payload"))).alias("_r"),
    )
    fields = {**_transaction_fields("_t"), **_currency_fields("_r")}
    fields["currency_code"] = F.coalesce(F.col("_t.currency_code"), F.col("_r.currency_code")).alias("currency_code")
    columns = [fields[name] for name in STAGED_COLUMNS]
    flat = parsed.select(*delivery, "value", "_e_missing", "route", "payload", "_payload_ok", *columns)
    flat = flat.withColumn("transaction_dt", truncate_to_millis("transaction_dt")).withColumn(
        "date_update", truncate_to_millis("date_update")
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_e_missing"), F.lit("not_json"))
        .when(F.col("route").isNull(), F.lit("unknown_type"))
        .when(~F.col("_payload_ok"), F.lit("broken_payload"))
        .when(is_tx, transaction_reject_reason())
        .when(is_rate, rate_reject_reason())
    )
    return settle_columns(
        flat.select(
            F.when(reason.isNull(), F.col("route")).otherwise(F.lit("quarantine")).alias("disposition"),
            reason.alias("reason"),
            F.col("route").alias("target"),
            *delivery,
            *STAGED_COLUMNS,
            F.when(reason.isNotNull(), F.col("value")).alias("value"),
        )
    )


def unroutable_messages(records: DataFrame) -> DataFrame:
    """Records no staging table receives, with the reason."""
    text = value_text()
    env = F.from_json(text, schemas.ENVELOPE)
    base = settle_columns(
        records.select(
            *_ID,
            F.col("value").isNull().alias("_null"),
            is_json_object(text).alias("_obj"),
            F.when(is_json_object(text), env.getField("object_type")).alias("_type"),
        )
    )
    reason = (
        F.when(F.col("_null"), F.lit("null_value"))
        .when(~F.col("_obj"), F.lit("not_json"))
        .otherwise(F.lit("unknown_type"))
    )
    return base.where(F.col("_null") | ~F.col("_obj") | route_column(F.col("_type")).isNull()).select(
        *_ID,
        F.when(reason == "unknown_type", F.col("_type")).alias("object_type"),
        reason.alias("reason"),
    )


def broken_payloads(routed: DataFrame) -> DataFrame:
    """Routed records whose payload is null or not a JSON object."""
    return routed.where(F.col("payload").isNull() | ~is_json_object(F.col("payload"))).select(*_ID, "route")


def message_type_counts(decoded: DataFrame) -> DataFrame:
    """Records and distinct object ids per envelope type tag exactly as sent."""
    return decoded.groupBy("object_type").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("object_id").alias("distinct_object_ids")
    )


def message_delay_by_day(records: DataFrame, late_after_seconds: int = settings.LATE_AFTER_SECONDS) -> DataFrame:
    """Send delay per event day computed in one pass over the records (no self-join)."""
    decoded = settle_columns(decode_envelope(records).select(*_ID, "object_type", "sent_dttm", "payload"))
    routed = decoded.where(route_column(F.col("object_type")) == settings.ROUTE_TRANSACTIONS)
    parsed = routed.select(*_ID, "sent_dttm", parse_transaction_struct(F.col("payload")).alias("_p")).select(
        *_ID, "sent_dttm", *_transaction_fields("_p").values()
    )
    reason = transaction_reject_reason()
    kept = settle_columns(parsed.withColumn("_reason", reason)).where(F.col("_reason").isNull()).select(
        truncate_to_millis("transaction_dt").alias("transaction_dt"), "sent_dttm"
    )
    delay = seconds_between(F.col("transaction_dt"), F.col("sent_dttm"))
    return (
        kept.select(calendar_day("transaction_dt").alias("day"), delay.alias("_delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("_delay") > late_after_seconds, True)).alias("late_records"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )


def topic_redeliveries(records: DataFrame) -> DataFrame:
    """Records whose value repeats the value of an earlier record exactly.

    Values are grouped (map-side combined) to find each value's first
    (partition, offset); every other record with that value is a redelivery.
    The join back is on the value: a value sent very often is one row on the
    group side, and adaptive skew handling splits its many records.
    """
    firsts = (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.min(F.struct("partition", "offset")).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    joined = records.select("partition", "offset", "value").join(firsts, "value", "inner")
    return joined.where(
        (F.col("partition") != F.col("_first.partition")) | (F.col("offset") != F.col("_first.offset"))
    ).select(
        "partition",
        "offset",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        F.col("copies").cast("bigint").alias("copies"),
    )
