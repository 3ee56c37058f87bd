"""Helpers shared by the corpus operators: stored intermediate tables and connected components."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerlake.operators.sizing import bounded_broadcast
from ledgerlake.session import new_run_folder
from ledgerlake.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps restart from the stored table instead of recomputing it, also
    after the loss of executors.
    """
    path = f"{new_run_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """Key of a document row; rows equal in ``doc_id`` and ``text`` share it."""
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("doc_id", "text").alias("hash"))


def with_columns(df: DataFrame, packed: str, added: dict[str, Column]) -> DataFrame:
    """The fields of the struct ``packed`` plus ``added``, which replace fields of the same name."""
    taken = {name.lower() for name in added}
    fields = [f.name for f in df.schema[packed].dataType.fields if f.name.lower() not in taken]
    return df.select(
        *[F.col(packed).getField(name).alias(name) for name in fields],
        *[value.alias(name) for name, value in added.items()],
    )


def packed_rows(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that they clash with no working column."""
    return F.struct(*[df[f"`{name}`"].alias(name) for name in df.columns])


def measured_rows(df: DataFrame, measure: Callable[[pa.StructArray], list[pa.Array]], added: StructType) -> DataFrame:
    """``df`` with the columns ``added`` that ``measure`` computes from batches of its rows.

    No row moves: every partition is read, measured and passed on.  Columns of
    ``df`` that are named like an added one are replaced.
    """

    def run(batches):
        for batch in batches:
            rows = batch.column(0)
            yield pa.RecordBatch.from_arrays([rows, *measure(rows)], names=["row", *added.names])

    packed = df.select(packed_rows(df).alias("row"))
    schema = StructType([StructField("row", packed.schema["row"].dataType), *added.fields])
    return with_columns(packed.mapInArrow(run, schema), "row", {name: F.col(name) for name in added.names})


def numbered(rows: DataFrame, group: str, order: list[str], job: str) -> DataFrame:
    """``rows`` with ``place``, their position from 0 in their group by ``order`` (nulls first), and the group's ``size``.

    Rows are sorted over all tasks, so a group of any size is numbered by many
    of them.  ``group`` and ``order`` name columns; ``group`` holds no nulls.
    """
    keys = [F.col(name).asc_nulls_first() for name in (group, *order)]
    spread = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    spread = spread.withColumns({"part": F.spark_partition_id(), "row_id": F.monotonically_increasing_id()})
    spread = stored(spread, job)
    # One row per task and group that it holds.
    runs = spread.groupBy(group, "part").agg(F.min("row_id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        group,
        "part",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy(group)).alias("size"),
    )
    placed = spread.join(bounded_broadcast(runs), [group, "part"])
    return placed.select(*rows.columns, (F.col("row_id") + F.col("shift")).alias("place"), "size")


def components(links: DataFrame, job: str) -> DataFrame:
    """Connected components of the links (a, b): one row (node, component) per linked node.

    ``component`` is the smallest node id reachable.  Alternates two star
    steps, each an aggregate and a join: every node hands its larger, then its
    smaller neighbours to the smallest one.  Links shrink to stars in a
    logarithmic number of steps, and no neighbourhood is ever collected.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), job
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = stored(
            small.select("u", F.col("m").alias("v"))
            .union(small.where("v <> m").select("v", "m"))
            .distinct(),
            job,
        )
