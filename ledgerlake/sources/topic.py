"""The message topic, read whole (batch) or as an unbounded stream.

Two interchangeable sources produce the same seven columns (key, value,
topic, partition, offset, timestamp, timestampType):

* a Kafka topic, with broker address, security settings and credentials
  supplied by the caller as reader options (``kafka.bootstrap.servers``,
  ``subscribe``, ``kafka.security.protocol``, ``kafka.sasl.*``, ...);
* a recorded topic: Parquet files of records in that shape (a topic dump),
  read as a table or as a file stream.

Both batch readers start at the earliest offset and read to the latest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import TOPIC, TOPIC_COLUMNS


def _check_kafka_options(options: dict[str, str]) -> None:
    if "kafka.bootstrap.servers" not in options:
        raise ValueError("kafka.bootstrap.servers must be supplied by the caller")
    if not any(k in options for k in ("subscribe", "subscribePattern", "assign")):
        raise ValueError("one of subscribe, subscribePattern or assign must be supplied")


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The whole topic from the earliest to the latest offset of every partition."""
    _check_kafka_options(options)
    reader = spark.read.format("kafka").option("startingOffsets", "earliest").option("endingOffsets", "latest")
    return reader.options(**options).load().select(*TOPIC_COLUMNS)


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The topic as an unbounded stream starting at the earliest offset."""
    _check_kafka_options(options)
    reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
    return reader.options(**options).load().select(*TOPIC_COLUMNS)


def _stream_path(path: str) -> str:
    """A file stream needs a directory or a glob; a single file becomes a one-file glob."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_recorded_topic(spark: SparkSession, path: str) -> DataFrame:
    """A recorded topic (Parquet records in the topic reader's shape)."""
    return spark.read.schema(TOPIC).parquet(path).select(*TOPIC_COLUMNS)


def read_recorded_topic_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A recorded topic as a file stream; each file is read once across restarts."""
    reader = spark.readStream.schema(TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(path)).select(*TOPIC_COLUMNS)
