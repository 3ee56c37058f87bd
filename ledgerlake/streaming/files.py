"""Landing files picked up as they land, each exactly once across runs.

The file source's checkpoint - not the fetch ledger - records which files
were seen, so a restarted job does not reread them and a file rewritten
after being read is not read again.  Each micro-batch parses its files,
judges its rate files against the stored rates plus the rates accepted by
earlier micro-batches, and writes accepted rows and rejected lines under
``batch_id=<id>`` partitions, so a replayed micro-batch replaces its own
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake import schemas, settings
from ledgerlake.operators import files
from ledgerlake.plans.ingest import lines_not_held
from ledgerlake.schemas import RATE_COLUMNS, STAGED_COLUMNS, TRANSACTION_COLUMNS
from ledgerlake.session import shared_folder
from ledgerlake.sinks.staging import write_staging_currencies, write_staging_transactions
from ledgerlake.sources.landing import number_lines, stream_landing_folder


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """Accepted rows of earlier micro-batches; the folder may hold no file yet."""
    columns = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    for name in STAGED_COLUMNS:
        columns.append((schemas.TRANSACTIONS if name in TRANSACTION_COLUMNS else schemas.RATES)[name])
    partitions = [T.StructField("batch_id", T.LongType()), T.StructField("target", T.StringType())]
    return spark.read.schema(T.StructType(columns + partitions)).parquet(path)


def _staged_shape(df: DataFrame, target: str) -> DataFrame:
    cols = []
    for name in STAGED_COLUMNS:
        if name in df.columns:
            cols.append(F.col(name))
        else:
            field = (schemas.TRANSACTIONS if name in TRANSACTION_COLUMNS else schemas.RATES)[name]
            cols.append(F.lit(None).cast(field.dataType).alias(name))
    return df.select(F.lit(target).alias("target"), "file_name", "line_no", *cols)


def stage_landing_batch(
    spark: SparkSession,
    lines: DataFrame,
    stored_rates: DataFrame,
    output: str,
    batch_id: int,
    tables_root: str | None = None,
) -> None:
    """Parse, judge and write one micro-batch of landing lines.

    With ``tables_root``, accepted rows are also appended to the tables
    ``transactions`` and ``currencies`` there, which the mart refresh reads.
    """
    shared_folder(spark)
    lines = number_lines(lines).checkpoint(eager=True)
    tx = files.parse_transaction_lines(files.lines_of(lines, settings.ROUTE_TRANSACTIONS))
    rates = files.parse_rate_lines(files.lines_of(lines, settings.ROUTE_CURRENCIES))
    rate_rows = rates.where(F.col("reason").isNull())
    rate_files = files.with_sequence(files.lines_of(lines, settings.ROUTE_CURRENCIES).select("file_name").distinct())

    earlier = f"{output}/accepted"
    known = stored_rates.select(*RATE_COLUMNS)
    if _exists(spark, earlier):
        previous = (
            _read_accepted(spark, earlier)
            .where((F.col("target") == settings.ROUTE_CURRENCIES) & (F.col("batch_id") < batch_id))
            .select(*RATE_COLUMNS)
        )
        known = known.unionByName(previous)
    decisions = files.enforce_rate_key(rate_rows, rate_files, known)
    accepted_files = decisions.where("accepted").select("file_name")
    refused_files = decisions.where(~F.col("accepted")).select("file_name")

    accepted = _staged_shape(tx.where(F.col("reason").isNull()), settings.ROUTE_TRANSACTIONS).unionByName(
        _staged_shape(rate_rows.join(accepted_files, "file_name", "left_semi"), settings.ROUTE_CURRENCIES)
    )
    accepted.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id", "target").parquet(earlier)

    if tables_root:
        written = _read_accepted(spark, earlier).where(F.col("batch_id") == batch_id)
        names = written.select("file_name").distinct()
        for target, columns, write in (
            (settings.ROUTE_TRANSACTIONS, TRANSACTION_COLUMNS, write_staging_transactions),
            (settings.ROUTE_CURRENCIES, RATE_COLUMNS, write_staging_currencies),
        ):
            rows = written.where(F.col("target") == target).select("file_name", "line_no", *columns)
            write(lines_not_held(rows, f"{tables_root}/{target}", names), f"{tables_root}/{target}")

    bad = F.col("reason").isNotNull() & ~F.col("blank")
    rejects = (
        tx.where(bad)
        .select("file_name", "line_no", "line", "reason")
        .unionByName(rates.where(bad).select("file_name", "line_no", "line", "reason"))
        .unionByName(
            rates.join(refused_files, "file_name", "left_semi")
            .where(~F.col("blank") & F.col("reason").isNull())
            .select("file_name", "line_no", "line", F.lit(files.REFUSED).alias("reason"))
        )
    )
    rejects.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(f"{output}/rejects")


def start_landing_ingest(
    spark: SparkSession,
    landing_folder: str,
    stored_rates: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    tables_root: str | None = None,
    in_parts: bool = False,
) -> StreamingQuery:
    """Stream new landing files into staging; each file once across restarts.

    With ``in_parts``, every file is a folder of text files, see ``stream_landing_folder``.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required for a streaming job")
    lines = stream_landing_folder(spark, landing_folder, max_files_per_trigger, in_parts)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stage_landing_batch(spark, batch, stored_rates, output, batch_id, tables_root)

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_landing_ingest(spark: SparkSession, output: str) -> DataFrame:
    """Accepted rows of every micro-batch in the staging output shape."""
    path = f"{output}/accepted"
    if not _exists(spark, path):
        empty = spark.createDataFrame([], "target string, file_name string, line_no bigint")
        for name in STAGED_COLUMNS:
            field = (schemas.TRANSACTIONS if name in TRANSACTION_COLUMNS else schemas.RATES)[name]
            empty = empty.withColumn(name, F.lit(None).cast(field.dataType))
        return empty
    return _read_accepted(spark, path).select("target", "file_name", "line_no", *STAGED_COLUMNS)
