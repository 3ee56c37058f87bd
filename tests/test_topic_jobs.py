"""Topic rows in the mart, in relational tables and in the merged staging table, against SQL over the parsed rows."""

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import files, messages
from ledgerlake.plans import mart, metrics, new_messages, quality
from ledgerlake.schemas import RATES, TOPIC_COLUMNS, TRANSACTION_COLUMNS
from ledgerlake.sources import tables
from tests.conftest import data_dir
from tests.oracle import TABLES, as_multiset, compare

SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(data_dir(s))]
NINE = ", ".join(TRANSACTION_COLUMNS)


@pytest.fixture(scope="module", params=SCALES)
def parsed(request, spark, tmp_path_factory):
    """A folder of tables and a DuckDB connection that also has the parsed topic and file rows."""
    folder, out = data_dir(request.param), str(tmp_path_factory.mktemp("parsed"))
    staged = messages.staged_records(tables.topic_records(spark, folder))
    staged.where("disposition <> 'quarantine'").drop("value").write.parquet(f"{out}/topic_rows")
    files.load_transactions_csv(tables.landing_lines(spark, folder)).write.parquet(f"{out}/file_rows")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*TABLES, "mart_publications"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for name in ("topic_rows", "file_rows"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{out}/{name}/*.parquet')")
    return folder, con


def two_topics(spark):
    """The recorded topic, and the same records again as another topic."""
    records = tables.topic_records(spark, data_dir("sf0.001"))
    return records.unionByName(records.withColumn("topic", F.lit("other"))).select(*TOPIC_COLUMNS)


def test_kafka_reader_goes_on_after_stored_offsets(spark):
    offsets = spark.createDataFrame([("pay", 0, 41), ("gone", 0, 7)], new_messages.OFFSETS)
    assert json.loads(new_messages.kafka_start(offsets, {"pay": 2})) == {"pay": {"0": 42, "1": -2}}


def test_late_rows_are_counted_on_their_published_day(spark, parsed):
    folder, con = parsed
    expected = con.execute("""
        WITH rows AS (
          SELECT transaction_dt, l.fetched_at AS staged_at FROM file_rows LEFT JOIN fetched_files l USING (file_name)
          UNION ALL SELECT transaction_dt, "timestamp" AT TIME ZONE 'UTC' FROM topic_rows WHERE target = 'transactions')
        SELECT p.date_update, count(*) FROM rows JOIN mart_publications p
          ON CAST(transaction_dt AS DATE) = p.date_update
        WHERE staged_at IS NULL OR staged_at > p.published_at GROUP BY 1""").fetchall()
    result = quality.late_rows_after_publication(spark, folder).collect()
    assert as_multiset((r["day"], r["late_rows"]) for r in result) == as_multiset(expected)
    assert all(r["late_view_rows"] >= 0 and r["late_amount"] is not None for r in result)


def test_topic_run_inserts_the_days_of_the_enlarged_staging(spark, parsed):
    folder, con = parsed
    rates = con.execute("""
        SELECT date_update, currency_code, currency_code_with, currency_code_div FROM topic_rows r
        WHERE target = 'currencies' AND NOT EXISTS (SELECT 1 FROM staging_currencies c
          WHERE (c.date_update, c.currency_code, c.currency_code_with) = (r.date_update, r.currency_code, r.currency_code_with))
        QUALIFY row_number() OVER (PARTITION BY date_update, currency_code, currency_code_with
                                   ORDER BY "timestamp", "partition", "offset") = 1""").fetchall()
    new = spark.createDataFrame(rates, "date_update timestamp_ntz, currency_code string, currency_code_with string, currency_code_div decimal(5,2)")
    staged = messages.staged_records(tables.topic_records(spark, folder)).where("disposition = 'transactions'")
    view = metrics.conversion.transactions_dollars_view(
        tables.transactions(spark, folder).unionByName(staged.select(*TRANSACTION_COLUMNS)),
        tables.currencies(spark, folder).unionByName(new),
    )
    published = tables.published_mart(spark, folder).collect()
    held = {r["date_update"] for r in published}
    october = metrics.metrics.daily_global_metrics(view).where("date_update BETWEEN '2022-10-01' AND '2022-10-31'")
    expected = [*published, *[r for r in october.collect() if r["date_update"] not in held]]
    extra, missing = compare(mart.messages_to_mart(spark, folder).collect(), expected)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
