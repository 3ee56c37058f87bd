"""Batch runs over a topic that read only what no earlier run has read.

The last offset read from each partition is stored after the rows are staged.
A run that fails before that reads the same records again, and the staging
tables leave out those that it had stored.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.plans.ingest import accepted_topic_rows, read_topic_load, stage_topic_rows, write_topic_load
from ledgerlake.sinks.mart import table_exists
from ledgerlake.sinks.staging import read_staging_currencies

OFFSETS = "topic string, partition int, offset bigint"


def stored_offsets(spark: SparkSession, path: str) -> DataFrame:
    """The last offset read from each topic and partition; no rows before the first run."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], OFFSETS)
    return spark.read.schema(OFFSETS).parquet(path).groupBy("topic", "partition").agg(F.max("offset").alias("offset"))


def store_offsets(read: DataFrame, path: str) -> None:
    """Add the last offset of each topic and partition of ``read`` to the stored ones, in one file."""
    last = read.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
    last.coalesce(1).write.mode("append").parquet(path)


def kafka_start(offsets: DataFrame, partitions: dict[str, int]) -> str:
    """Where a Kafka batch reader goes on, as its ``startingOffsets``.

    ``partitions`` gives the number of partitions of each topic, since the
    reader wants all of them named; those without a stored offset start at the
    earliest record.
    """
    start = {topic: {str(part): -2 for part in range(count)} for topic, count in partitions.items()}
    # One row per partition of the topics.
    for row in offsets.collect():
        if str(row["partition"]) in start.get(row["topic"], {}):
            start[row["topic"]][str(row["partition"])] = row["offset"] + 1
    return json.dumps(start)


def unread_records(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records above the stored offset of their topic and partition."""
    last = F.broadcast(offsets.select("topic", "partition", F.col("offset").alias("last")))
    joined = records.join(last, ["topic", "partition"], "left")
    return joined.where(F.col("last").isNull() | (F.col("offset") > F.col("last"))).select(*records.columns)


def load_new_messages(
    spark: SparkSession, records: DataFrame, offsets_path: str, staging_root: str, unique_rates: bool = True
) -> DataFrame:
    """Stage the records that no earlier run has read; returns the accepted rows with their topic.

    All records of the run, refused ones with their reason and value, are kept
    in a folder of ``<staging_root>/messages``; accepted ones are appended to
    the tables ``transactions`` and ``currencies``.  With ``unique_rates``, a
    rate is left out when staging has one of the same time and currencies.
    """
    known = stored_offsets(spark, offsets_path).orderBy("topic", "partition").collect()
    offsets = spark.createDataFrame(known, OFFSETS)
    # A retry starts from the same offsets, so it overwrites what the failed run left.
    start = hashlib.sha256(repr([tuple(row) for row in known]).encode()).hexdigest()[:16]
    load = f"{staging_root}/messages/after-{start}"
    write_topic_load(unread_records(records, offsets), load, mode="overwrite")

    rates = f"{staging_root}/currencies"
    stored = None
    if unique_rates:
        stored = read_staging_currencies(spark, rates) if table_exists(spark, rates) else spark.createDataFrame([], schemas.RATES)
    stage_topic_rows(accepted_topic_rows(spark, load, "topic", "timestamp"), f"{staging_root}/transactions", rates, stored)
    store_offsets(read_topic_load(spark, load), offsets_path)
    accepted = accepted_topic_rows(spark, load, "topic")
    return accepted.select("topic", *[name for name in accepted.columns if name != "topic"])
