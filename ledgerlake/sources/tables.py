"""Readers for the staged tables kept as Parquet.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``, a file
or a directory).  Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "staging_transactions": schemas.TRANSACTIONS,
    "staging_currencies": schemas.RATES,
    "published_metrics": schemas.MART,
    "topic_messages": schemas.TOPIC,
    "drop_lines": schemas.LINES,
    "fetched_files": schemas.LEDGER,
    "mart_publications": schemas.PUBLICATIONS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One named table of a folder, with its declared schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staging_transactions")


def currencies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staging_currencies")


def published_mart(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "published_metrics")


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drop_lines")


def fetch_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetched_files")


def publications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mart_publications")
