"""The stored receiver rollup: dollar-view figures per day and receiver.

Each update writes whole days, as partitions of a folder of its own, and then
a version file that names the folder holding each day.  The latest version
file is the table: readers open the partitions that it names and no others,
and an update that was killed before its version file changed nothing.  A
version has one entry per calendar day.  Folders of replaced days stay; once
no reader uses an older version, they may be removed.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sinks.storage import Storage

SCHEMA = (
    "account_number_to bigint, transactions bigint, amount_dollars decimal(36,8), zero_rate_rows bigint, date_update date"
)
COLUMNS = ["date_update", "account_number_to", "transactions", "amount_dollars", "zero_rate_rows"]
VERSIONS = "_versions"


def stored_days(spark: SparkSession, path: str) -> dict[str, str] | None:
    """The update that holds each stored day; None if there is no rollup yet."""
    files = Storage(spark, path)
    versions = files.names(f"{path}/{VERSIONS}")
    return json.loads(files.read_marker(f"{path}/{VERSIONS}/{versions[-1]}")) if versions else None


def read_days(spark: SparkSession, path: str, days: dict[str, str]) -> DataFrame:
    """Rollup rows of the given days, each from its update."""
    if not days:
        return spark.createDataFrame([], SCHEMA).select(*COLUMNS)
    folders = [f"{path}/update={update}/date_update={day}" for day, update in sorted(days.items())]
    return spark.read.schema(SCHEMA).option("basePath", path).parquet(*folders).select(*COLUMNS)


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The whole rollup as last stored."""
    return read_days(spark, path, stored_days(spark, path) or {})


def counted_files(spark: SparkSession, path: str) -> DataFrame:
    """Names of the landing files whose rows the stored rollup covers."""
    files = Storage(spark, path)
    done = set(files.names(f"{path}/{VERSIONS}"))
    if not done:
        return spark.createDataFrame([], "file_name string")
    killed = [name for name in files.names(f"{path}/_files") if name.removeprefix("update=") not in done]
    rows = spark.read.schema("file_name string, update string").parquet(f"{path}/_files")
    return rows.where(~F.col("update").isin([name.removeprefix("update=") for name in killed])).select("file_name")


def replace_rollup_days(spark: SparkSession, rows: DataFrame, covered: DataFrame, path: str) -> None:
    """Store ``rows`` as the figures of their days, and ``covered`` as further files that the rollup covers.

    One writer at a time, see ``sinks.mart.single_writer``.
    """
    files = Storage(spark, path)
    update = f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    folder = f"{path}/update={update}"
    rows.select(*COLUMNS).hint("rebalance", "date_update").write.partitionBy("date_update").parquet(folder)
    covered.select("file_name").write.parquet(f"{path}/_files/update={update}")
    written = [name.removeprefix("date_update=") for name in files.names(folder) if name.startswith("date_update=")]
    days = {**(stored_days(spark, path) or {}), **{day: update for day in written}}
    files.publish_marker(f"{folder}/_version", f"{path}/{VERSIONS}/{update}", json.dumps(days, sort_keys=True))

