"""The command-line jobs end to end on small made-up landing files and a recorded topic."""

import os

import pyarrow.parquet as pq

from ledgerlake import cli
from ledgerlake.operators.conversion import restrict_days
from tests.conftest import data_dir
from tests.test_files import GOOD_TX


def run(spark, argv):
    args = cli.parser().parse_args(argv)
    return cli.JOBS[args.job](spark, args)


def test_files_to_mart_twice(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    with open(f"{landing}/transactions_batch_1.csv", "w") as fh:
        fh.write(GOOD_TX.replace(",410,", ",420,") + "\n")
    with open(f"{landing}/currencies_1.csv", "w") as fh:
        fh.write("420,410,2022-10-01 00:00:00,1.10\n")
    argv = ["files-to-mart", "--staging", f"{scratch}/staging", "--landing", landing, "--ledger", f"{scratch}/ledger", "--mart", f"{scratch}/mart", "--start", "2022-10-01", "--end", "2022-10-02"]
    days = {r["day"].isoformat(): r["status"] for r in run(spark, argv).collect()}
    assert days == {"2022-10-01": "inserted"}
    days = {r["day"].isoformat(): r["status"] for r in run(spark, argv).collect()}
    assert days == {"2022-10-01": "present"}
    assert spark.read.parquet(f"{scratch}/mart").count() == 1


def test_ingest_recorded_topic(spark, scratch):
    source = os.path.join(data_dir("sf0.001"), "topic_messages.parquet")
    counts = {r["target"]: r["count"] for r in run(spark, ["ingest-topic", "--staging", f"{scratch}/topic", "--recorded", source]).collect()}
    assert sum(counts.values()) <= pq.read_metadata(source).num_rows
    assert set(counts) == {"transactions", "currencies"}
    # The records are read now; refused ones are kept with their value.
    assert run(spark, ["ingest-topic", "--staging", f"{scratch}/topic", "--recorded", source]).collect() == []
    kept = spark.read.parquet(f"{scratch}/topic/messages/*")
    assert kept.count() == pq.read_metadata(source).num_rows and kept.where("disposition = 'quarantine'").count() > 0
