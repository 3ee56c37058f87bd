"""The landing folder of delimited files, seen as lines.

Loaders work on a table of lines ``(file_name, line_no, line)``.  This module
turns real files into that table with a splittable read, so a file of any
size is read by many tasks:

* lines are split on ``\n`` only, so a trailing carriage return stays part of
  the line (the loaders remove it);
* a file may also land in parts, as a folder of text files that Spark wrote;
* within each file split, rows get consecutive ids in read order; a small
  table of (file, split start, first id, line count) - one row per split -
  gives each split the number of lines before it in its file, and
  ``line_no = lines before the split + position in the split + 1``.

It also lists the folder (names only, never contents) for the fetch ledger,
and offers the incremental file stream: Spark's file source checkpoint
records which file names were seen, so each file is read once across runs and
restarts, and a file rewritten after being read is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.sizing import bounded_broadcast
from ledgerlake.schemas import LINES


def _raw_lines(df: DataFrame) -> DataFrame:
    """Lines with their file, and with the part and position they were read from.

    A file that was landed in parts is a folder ``file_name=<name>``; its parts
    follow each other in order of their names.
    """
    name, part = F.col("_metadata.file_name"), F.lit("")
    if "file_name" in df.columns:
        name, part = F.col("file_name"), name
    return df.select(
        name.alias("file_name"), part.alias("part"), F.col("_metadata.file_block_start").alias("block_start"), F.col("value").alias("line")
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Raw rows ``(file_name, part, block_start, line)`` in read order -> numbered lines.

    ``raw`` must come straight from a file scan: ids from
    ``monotonically_increasing_id`` are consecutive within one split and the
    same each time the scan runs.
    """
    with_id = raw.withColumn("_id", F.monotonically_increasing_id())
    place = ["file_name", "part", "block_start"]
    splits = with_id.groupBy(*place).agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("file_name").orderBy("part", "block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = with_id.join(bounded_broadcast(splits), place)
    return numbered.select(
        "file_name",
        (F.col("_base") + F.col("_id") - F.col("_first_id") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_landing_folder(spark: SparkSession, folder: str, name_glob: str | None = None) -> DataFrame:
    """Every file of the folder as numbered lines."""
    reader = spark.read
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    raw = _raw_lines(reader.text(folder, lineSep="\n"))
    return number_lines(raw).select(*[f.name for f in LINES.fields])


def read_new_landing_files(spark: SparkSession, folder: str, ledger: DataFrame) -> DataFrame:
    """Numbered lines of the files in ``folder`` that the fetch ledger does not hold.

    Names are listed without reading contents and anti-joined with the
    ledger; only the new files are then read.  The list of new paths (one
    name per file, like Spark's own file listing) is the only thing that
    reaches the driver.
    """
    listing = list_landing_folder(spark, folder).select("file_name", "path")
    fresh = listing.join(ledger.select("file_name").distinct(), "file_name", "left_anti")
    paths = sorted(row["path"] for row in fresh.select("path").toLocalIterator())
    if not paths:
        return spark.createDataFrame([], LINES)
    raw = _raw_lines(spark.read.text(paths, lineSep="\n"))
    return number_lines(raw).select(*[f.name for f in LINES.fields])


def list_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the files in the folder (contents are not read)."""
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("path"))
    )


def stream_landing_folder(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, in_parts: bool = False
) -> DataFrame:
    """New files of the folder as a stream of raw lines (each file once).

    Rows are ``(file_name, part, block_start, line)``; number them per
    micro-batch with ``number_lines``, which needs whole files.  With
    ``in_parts``, each file is a folder ``file_name=<name>`` of text files, as
    Spark writes them; it must be complete when it lands, and the number of
    files per trigger can't be limited.
    """
    if in_parts and max_files_per_trigger:
        raise ValueError("files that land in parts can't be divided over triggers")
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if in_parts:
        reader = reader.schema("value string, file_name string")
    return _raw_lines(reader.text(folder, lineSep="\n"))
