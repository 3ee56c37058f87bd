"""Match operations delivered on the topic against those delivered in files.

Both paths feed one staging model.  Per operation id and side the rows are
counted and the latest state is summarised; the two summaries are joined by
operation id (a shuffle on the id, which spreads evenly).  The latest state
agrees when the statuses at each side's greatest transaction time form one
single value across both sides (null counts as a value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions.dates import truncate_to_millis
from ledgerlake.operators import files, messages
from ledgerlake.operators.sizing import bounded_broadcast
from ledgerlake.schemas import TRANSACTION_COLUMNS
from ledgerlake.session import shared_folder


def _side_summary(rows: DataFrame, prefix: str) -> DataFrame:
    """Per operation: row count and the distinct statuses at its latest time."""
    per_time = rows.groupBy("operation_id", "transaction_dt").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("status").alias("smin"),
        F.max("status").alias("smax"),
        F.max(F.col("status").isNull()).alias("snull"),
    )
    latest = per_time.groupBy("operation_id").agg(
        F.sum("n").alias(f"{prefix}_rows"),
        F.max(F.struct("transaction_dt", "smin", "smax", "snull")).alias(f"{prefix}_latest"),
    )
    return latest


def reconcile(topic_rows: DataFrame, file_rows: DataFrame) -> DataFrame:
    """One row per operation id on either side with counts and latest-status agreement."""
    t = _side_summary(topic_rows, "topic")
    f = _side_summary(file_rows, "file")
    joined = t.join(f, "operation_id", "full_outer")
    tl, fl = F.col("topic_latest"), F.col("file_latest")
    both = F.col("topic_rows").isNotNull() & F.col("file_rows").isNotNull()
    all_null = tl["smin"].isNull() & fl["smin"].isNull() & tl["snull"] & fl["snull"]
    one_value = (
        ~tl["snull"]
        & ~fl["snull"]
        & (tl["smin"] == tl["smax"])
        & (fl["smin"] == fl["smax"])
        & (tl["smin"] == fl["smin"])
    )
    return joined.select(
        "operation_id",
        F.coalesce("topic_rows", F.lit(0)).cast("bigint").alias("topic_rows"),
        F.coalesce("file_rows", F.lit(0)).cast("bigint").alias("file_rows"),
        F.when(both, all_null | one_value).alias("latest_status_agrees"),
    )


def reconcile_topic_and_files(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted topic transactions against accepted transaction-file lines (ledger ignored)."""
    staged = messages.staged_records(records)
    topic_rows = staged.where(F.col("disposition") == settings.ROUTE_TRANSACTIONS).select(
        "operation_id", "transaction_dt", "status"
    )
    file_rows = files.load_transactions_csv(lines).select("operation_id", "transaction_dt", "status")
    return reconcile(topic_rows, file_rows)


def merge_transaction_sources(staged: DataFrame, file_rows: DataFrame, topic_rows: DataFrame) -> DataFrame:
    """Each delivered transaction row once, with the sources that hold it.

    Files cannot carry empty text and topic times stop at milliseconds, so
    empty text becomes null and times are truncated before rows are compared;
    nulls are equal.  ``key_conflict`` marks rows that share operation and time
    with a different row; all of them are kept.
    """
    texts = ("currency_code", "country", "status", "transaction_type")
    flags = ["from_staging", "from_files", "from_topic"]
    parts = []
    for flag, rows in zip(flags, (staged, file_rows, topic_rows)):
        plain = rows.select(
            *[
                F.nullif(F.col(c), F.lit("")).alias(c)
                if c in texts
                else (truncate_to_millis(c).alias(c) if c == "transaction_dt" else F.col(c))
                for c in TRANSACTION_COLUMNS
            ],
            *[F.lit(f == flag).alias(f) for f in flags],
        )
        parts.append(plain)
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    shared_folder(staged.sparkSession)
    merged = union.groupBy(*TRANSACTION_COLUMNS).agg(*[F.bool_or(f).alias(f) for f in flags]).checkpoint(eager=True)
    key = ["operation_id", "transaction_dt"]
    conflicts = merged.groupBy(*key).count().where("count > 1").select(*key, F.lit(True).alias("_conflict"))
    return merged.join(bounded_broadcast(conflicts), key, "left").select(
        *TRANSACTION_COLUMNS, *flags, F.coalesce("_conflict", F.lit(False)).alias("key_conflict")
    )
