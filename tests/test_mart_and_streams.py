"""Mart merges, stream restarts, JDBC round trips and physical-plan checks."""

import datetime as dt
from decimal import Decimal
import os
import shutil

import pyarrow.parquet as pq

from ledgerlake import schemas
from ledgerlake.operators import conversion, metrics
from ledgerlake.plans.mart import refresh_mart_days
from ledgerlake.sinks import mart
from ledgerlake.sources import tables, topic
from tests.conftest import data_dir
from tests.test_golden import BASE_RATES, BASE_TRANSACTIONS, rate_frame, tx_frame


def test_refresh_twice_inserts_nothing(spark, scratch):
    tx, rates = tx_frame(spark, BASE_TRANSACTIONS), rate_frame(spark, BASE_RATES)
    path = f"{scratch}/mart"
    first = refresh_mart_days(spark, tx, rates, path, "2022-10-01", "2022-10-04")
    days = {r["day"].isoformat(): r["status"] for r in first.days.collect()}
    assert days == {"2022-10-01": "inserted", "2022-10-02": "inserted", "2022-10-03": "empty"}
    assert first.mart.count() == 2
    late = tx_frame(spark, BASE_TRANSACTIONS + [(99, "2022-10-01 20:00:00", 1, 11, "420", "done", Decimal("1.00"))])
    second = refresh_mart_days(spark, late, rates, path, "2022-10-01", "2022-10-04")
    assert {r["status"] for r in second.days.collect()} == {"present", "empty"}
    assert sorted(map(tuple, second.mart.collect())) == sorted(map(tuple, first.mart.collect()))


def test_merge_creates_missing_target(spark, scratch):
    view = conversion.transactions_dollars_view(tx_frame(spark, BASE_TRANSACTIONS), rate_frame(spark, BASE_RATES))
    path = f"{scratch}/new_mart"
    inserted = mart.merge_insert_only(spark, metrics.daily_global_metrics(view), path)
    assert inserted.count() == 2
    assert mart.merge_insert_only(spark, metrics.daily_global_metrics(view), path).count() == 0
    assert sorted(os.listdir(path))[0].startswith("_") or "date_update=2022-10-01" in os.listdir(path)
    assert mart.read_mart(spark, path).schema == schemas.MART


def split_topic(folder, out, parts):
    table = pq.read_table(tables.table_path(folder, "topic_messages"))
    size = (table.num_rows + parts - 1) // parts
    os.makedirs(out, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(out, f"part-{i}.parquet"))
    return table.num_rows


def test_flagship_plan_is_broadcast_and_pushed_down(spark):
    folder = data_dir("sf0.001")
    view = conversion.transactions_dollars_view(tables.transactions(spark, folder), tables.currencies(spark, folder))
    plan = metrics.daily_global_metrics(view)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "EqualTo(status,done)" in plan


def test_second_writer_is_refused(spark, scratch):
    path = f"{scratch}/locked_mart"
    with mart.single_writer(spark, path):
        try:
            with mart.single_writer(spark, path):
                raise AssertionError("a second writer must not get the lock")
        except mart.MartLocked:
            pass
    with mart.single_writer(spark, path):
        pass


def test_landing_stream_reads_each_file_once(spark, scratch):
    from ledgerlake.streaming.files import read_landing_ingest, start_landing_ingest
    from tests.test_files import GOOD_TX

    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    os.makedirs(landing)
    stored = spark.createDataFrame([], schemas.RATES)

    def run():
        start_landing_ingest(spark, landing, stored, out, checkpoint).awaitTermination()
        return sorted((r["file_name"], r["line_no"]) for r in read_landing_ingest(spark, out).collect())

    with open(f"{landing}/transactions_batch_1.csv", "w") as fh:
        fh.write(GOOD_TX + "\n")
    assert run() == [("transactions_batch_1.csv", 1)]
    with open(f"{landing}/transactions_batch_1.csv", "w") as fh:
        fh.write(GOOD_TX + "\n" + GOOD_TX + "\n")
    with open(f"{landing}/currencies_2.csv", "w") as fh:
        fh.write("410,420,2022-10-01 00:00:00,0.80\n")
    assert run() == [("currencies_2.csv", 1), ("transactions_batch_1.csv", 1)]


def test_kafka_readers_require_caller_settings(spark):
    for reader in (topic.read_kafka, topic.read_kafka_stream):
        for options in ({}, {"kafka.bootstrap.servers": "broker:9092"}):
            try:
                reader(spark, options)
            except ValueError:
                continue
            raise AssertionError("missing connection settings must be refused")
