"""The daily mart table: typed rows partitioned by day, merged insert-only.

The mart is a Parquet table partitioned by ``date_update``.  A merge inserts
days the table lacks and never rewrites a present day: new days are appended
as new partitions, so published figures stay frozen until someone restates
them.  A restatement replaces chosen days through a journal, which also keeps
the rows it replaced.  Parquet has no transactions, so one writer at a time
must own a mart path, and readers go through ``read_mart``.
"""

from __future__ import annotations

import socket
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.calendar import missing_mart_days
from ledgerlake.schemas import MART, MART_COLUMNS
from ledgerlake.session import shared_folder
from ledgerlake.sinks.storage import Storage

# A writer's lock file counts for this long; no write of a mart takes hours.
DEAD_AFTER_SECONDS = 6 * 3600.0

JOURNAL, COMMITTED, APPLIED = "_replacements", "_COMMITTED", "_APPLIED"


def conform_mart(rows: DataFrame) -> DataFrame:
    """Mart rows cast to the mart's declared types and column order."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MART.fields])


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")):
        return True
    if not fs.exists(hadoop_path):
        return False
    return any(not status.getPath().getName().startswith("_") for status in fs.listStatus(hadoop_path))


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The mart table with its declared schema and column order."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], MART)
    rows = spark.read.schema(MART).parquet(path).select(*MART_COLUMNS)
    for folder in _unapplied(spark, path):
        replaced = spark.read.schema(MART).parquet(f"{folder}/new").select(*MART_COLUMNS)
        rows = rows.join(replaced, "date_update", "left_anti").select(*MART_COLUMNS).unionByName(replaced)
    return rows


def write_mart_table(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write mart rows partitioned by day (one small file per day)."""
    typed = conform_mart(rows)
    typed.hint("rebalance", "date_update").write.mode(mode).partitionBy("date_update").parquet(path)


class MartLocked(RuntimeError):
    """Another writer holds the mart."""


@contextmanager
def single_writer(spark: SparkSession, path: str, dead_after: float = DEAD_AFTER_SECONDS):
    """Hold the mart for the duration of a write; a second writer is refused.

    Every writer leaves a lock file of its own, which says who it is and since
    when, and then looks for others.  Of two that start at once at most one
    goes on.  A run that was killed leaves its file behind: it stops counting
    ``dead_after`` seconds later, so the next run takes the mart over.  Choose
    a time that no write exceeds.
    """
    files = Storage(spark, path)
    own = f"_writer-{uuid.uuid4().hex}.lock"
    owner = f"{spark.sparkContext.applicationId} on {socket.gethostname()}"
    files.write_marker(f"{path}/{own}", f"{owner}, since {datetime.now(timezone.utc).isoformat(timespec='seconds')}")
    try:
        now = files.modified(f"{path}/{own}")
        for other in files.names(path):
            if other.startswith("_writer") and other.endswith(".lock") and other != own:
                try:
                    live = now - files.modified(f"{path}/{other}") < dead_after
                    holder = files.read_marker(f"{path}/{other}") if live else ""
                except Py4JJavaError:
                    if files.exists(f"{path}/{other}"):
                        raise
                    continue  # Its writer has just finished.
                if live:
                    raise MartLocked(f"mart at {path} is being written by {holder or 'another run'}")
        yield
    finally:
        files.delete_own(f"{path}/{own}")


def merge_insert_only(
    spark: SparkSession, offered: DataFrame, path: str, dead_after: float = DEAD_AFTER_SECONDS
) -> DataFrame:
    """Insert offered days the mart lacks; a present day is never updated.

    Returns the inserted rows as written.  The target may not exist yet.
    One writer at a time: a second concurrent merge fails with MartLocked.
    """
    with single_writer(spark, path, dead_after):
        finish_replacements(spark, path)
        present = read_mart(spark, path)
        inserted = conform_mart(missing_mart_days(offered, present))
        # Materialise the rows before appending: the anti-join reads the
        # target, which the append is about to change.
        shared_folder(spark)
        staged = inserted.checkpoint(eager=True)
        write_mart_table(staged, path)
    return staged


# Replacing published days ---------------------------------------------------
#
# A replacement is a folder of the journal ``<mart>/_replacements`` with the
# rows before (``old``) and after (``new``).  It takes effect when its file
# ``_COMMITTED`` appears: readers then take the new rows from the journal.
# Afterwards the mart's own partitions are rewritten and ``_APPLIED`` is added.
# A run killed before the commit leaves the old mart, one killed later the new
# one, and the next writer finishes what is committed.


def _replacements(spark: SparkSession, path: str, marker: str) -> list[str]:
    """Folders of replacements that have ``marker``, the earliest first."""
    files, journal = Storage(spark, path), f"{path}/{JOURNAL}"
    return [f"{journal}/{name}" for name in files.names(journal) if files.exists(f"{journal}/{name}/{marker}")]


def _unapplied(spark: SparkSession, path: str) -> list[str]:
    applied = set(_replacements(spark, path, APPLIED))
    return [folder for folder in _replacements(spark, path, COMMITTED) if folder not in applied]


def finish_replacements(spark: SparkSession, path: str) -> None:
    """Rewrite the partitions of committed replacements that a killed run did not finish."""
    for folder in _unapplied(spark, path):
        rows = spark.read.schema(MART).parquet(f"{folder}/new")
        rows.hint("rebalance", "date_update").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("date_update").parquet(path)
        Storage(spark, path).write_marker(f"{folder}/{APPLIED}")


def differs(columns: list[str], one: str, other: str) -> Column:
    """Whether two rows, named by their aliases, differ in any of ``columns``; two nulls are equal."""
    return reduce(Column.__or__, [~F.col(f"{one}.{c}").eqNullSafe(F.col(f"{other}.{c}")) for c in columns])


def replace_days(
    spark: SparkSession, rows: DataFrame, path: str, dead_after: float = DEAD_AFTER_SECONDS
) -> DataFrame:
    """Replace published days by ``rows``; returns the rows that changed, as they are now.

    Days that the mart lacks are not inserted, and rows equal to the published
    ones change nothing.  The replaced rows stay on record, see
    ``replaced_rows``.
    """
    shared_folder(spark)
    rows = conform_mart(rows).checkpoint(eager=True)
    with single_writer(spark, path, dead_after):
        finish_replacements(spark, path)
        pairs = read_mart(spark, path).alias("old").join(rows.alias("new"), "date_update")
        pairs = pairs.where(differs([c for c in MART_COLUMNS if c != "date_update"], "old", "new"))
        side = lambda name: pairs.select("date_update", *[F.col(f"{name}.{c}") for c in MART_COLUMNS if c != "date_update"])
        changed = conform_mart(side("new")).checkpoint(eager=True)
        if not changed.isEmpty():
            name = f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
            folder = f"{path}/{JOURNAL}/{name}"
            conform_mart(side("old")).coalesce(1).write.parquet(f"{folder}/old")
            changed.coalesce(1).write.parquet(f"{folder}/new")
            Storage(spark, path).write_marker(f"{folder}/{COMMITTED}")
            finish_replacements(spark, path)
    return changed


def replaced_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every published row that was replaced later, with the name of the replacement, which begins with its time."""
    empty = spark.createDataFrame([], MART).withColumn("replacement", F.lit(""))
    parts = [
        spark.read.schema(MART).parquet(f"{folder}/old").withColumn("replacement", F.lit(folder.rsplit("/", 1)[1]))
        for folder in _replacements(spark, path, COMMITTED)
    ]
    return reduce(DataFrame.unionByName, parts, empty)
