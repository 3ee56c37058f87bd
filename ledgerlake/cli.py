"""Command-line jobs, for ``spark-submit`` or ``python -m ledgerlake``.

    ingest-files   landing folder -> staging tables, with a fetch ledger
    ingest-topic   new records of the message topic (Kafka or recorded) -> staging
    refresh-mart   staging -> daily mart over a date range, insert-only
    restate-mart   staging -> days of the mart that are published already
    files-to-mart  ingest-files, then refresh-mart over the enlarged staging

Every job prints a small per-file or per-day status table when it is done.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schemas, settings
from ledgerlake.plans.ingest import load_new_files, read_ledger
from ledgerlake.plans.mart import refresh_mart_days, restate_mart_days
from ledgerlake.plans.new_messages import kafka_start, load_new_messages, stored_offsets
from ledgerlake.session import apply_recommended_conf
from ledgerlake.sinks.mart import table_exists
from ledgerlake.sinks.staging import read_staging_currencies, read_staging_transactions
from ledgerlake.sources import landing, topic


def _options(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"expected key=value, got {pair!r}")
        out[key] = value
    return out


def _staged(spark: SparkSession, path: str, reader, schema) -> DataFrame:
    if table_exists(spark, path):
        return reader(spark, path)
    return spark.createDataFrame([], schema)


def ingest_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    ledger = read_ledger(spark, args.ledger)
    lines = landing.read_new_landing_files(spark, args.landing, ledger)
    result = load_new_files(
        spark,
        lines,
        ledger,
        spark.createDataFrame([], schemas.RATES),
        f"{args.staging}/transactions",
        f"{args.staging}/currencies",
        f"{args.staging}/rejects",
        args.ledger,
    )
    return result.report


def ingest_topic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    offsets = f"{args.staging}/offsets"
    if args.recorded:
        records = topic.read_recorded_topic(spark, args.recorded)
    else:
        options = _options(args.kafka_option)
        if args.partitions:
            counts = {name: int(count) for name, count in _options(args.partitions).items()}
            options["startingOffsets"] = kafka_start(stored_offsets(spark, offsets), counts)
        records = topic.read_kafka(spark, options)
    return load_new_messages(spark, records, offsets, args.staging).groupBy("target").count()


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    transactions = _staged(spark, f"{args.staging}/transactions", read_staging_transactions, schemas.TRANSACTIONS)
    rates = _staged(spark, f"{args.staging}/currencies", read_staging_currencies, schemas.RATES)
    return refresh_mart_days(spark, transactions, rates, args.mart, args.start, args.end).days


def restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    transactions = _staged(spark, f"{args.staging}/transactions", read_staging_transactions, schemas.TRANSACTIONS)
    rates = _staged(spark, f"{args.staging}/currencies", read_staging_currencies, schemas.RATES)
    return restate_mart_days(spark, transactions, rates, args.mart, args.start, args.end).days


def files_to_mart(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    ingest_files(spark, args).show(truncate=False)
    return refresh(spark, args)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ledgerlake")
    p.add_argument("--ui", action="store_true", help="keep Spark's web UI on (off by default)")
    sub = p.add_subparsers(dest="job", required=True)

    def staging(sp):
        sp.add_argument("--staging", required=True, help="root folder of the staging tables")

    def mart(sp):
        sp.add_argument("--mart", required=True, help="mart table folder")
        sp.add_argument("--start", default=settings.DEFAULT_START)
        sp.add_argument("--end", default=settings.DEFAULT_END, help="empty means the start day alone")

    def files(sp):
        sp.add_argument("--landing", required=True, help="landing folder of delimited files")
        sp.add_argument("--ledger", required=True, help="fetch ledger table folder")

    f = sub.add_parser("ingest-files")
    staging(f)
    files(f)
    t = sub.add_parser("ingest-topic")
    staging(t)
    t.add_argument("--kafka-option", action="append", default=[], help="reader option key=value (repeatable)")
    t.add_argument(
        "--partitions", action="append", default=[],
        help="topic=number of its partitions (repeatable): start the Kafka read at the stored offsets",
    )
    t.add_argument("--recorded", help="read a recorded topic (Parquet) instead of Kafka")
    r = sub.add_parser("refresh-mart")
    staging(r)
    mart(r)
    n = sub.add_parser("restate-mart")
    staging(n)
    n.add_argument("--mart", required=True, help="mart table folder")
    n.add_argument("--start", required=True, help="first day to restate")
    n.add_argument("--end", default="", help="last day to restate; empty means the start day alone")
    m = sub.add_parser("files-to-mart")
    staging(m)
    files(m)
    mart(m)
    return p


JOBS = {"ingest-files": ingest_files, "ingest-topic": ingest_topic, "refresh-mart": refresh, "restate-mart": restate, "files-to-mart": files_to_mart}


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"ledgerlake {args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    JOBS[args.job](spark, args).show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
