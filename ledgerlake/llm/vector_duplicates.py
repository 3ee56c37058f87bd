"""Near-duplicate vectors by an epsilon grid order join.

Vectors of unit length within a distance epsilon have a cosine above the
threshold.  They are sorted by the cells of a grid of width epsilon on the
leading principal dimensions and cut into blocks.  Each block is joined with
the blocks after it, interval by interval: an interval whose bounding box is
farther than epsilon is skipped as a whole, any other is halved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import components, read, stored
from ledgerlake.operators.sizing import bounded_broadcast

MIN_COSINE = 0.95
GRID_DIMENSIONS = 8
BLOCK = 4000
# Single precision finds candidates; cosines this close to the threshold are computed again in double.
SLACK = 1e-5


def unit(values: np.ndarray, length: int) -> np.ndarray:
    """Vectors of one length, scaled to unit length in double precision."""
    wide = values.astype("float64").reshape(-1, length)
    wide = wide / np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def has_direction(embedding: Column) -> Column:
    """Whether a vector can be compared: neither null nor zero, all components finite."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(embedding, lambda x: x != 0), F.lit(False))


def by_length(batch: pa.RecordBatch):
    """(length, rows, flat values) for each vector length in a batch."""
    lengths = np.asarray(batch.column("length"))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield int(length), at, batch.column("embedding").take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)


def principal_dimensions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The leading principal dimensions of the vectors of every length, from their second moments."""

    def moments(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, values in by_length(batch):
                part = unit(values, length)
                sums[length] = sums.get(length, 0) + part.T @ part
        for length, total in sums.items():
            columns = [np.full(total.size, length, "int32"), np.arange(total.size, dtype="int32"), total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["length", "at", "value"])

    found = vectors.select("length", "embedding").mapInArrow(moments, "length int, at int, value double")
    found = found.groupBy("length", "at").agg(F.sum("value").alias("value")).toPandas()
    axes = {}
    for length, rows in found.groupby("length"):
        table = rows.sort_values("at")["value"].to_numpy().reshape(length, length)
        axes[int(length)] = np.linalg.eigh(table)[1][:, ::-1][:, :GRID_DIMENSIONS]
    return axes


def blocks_in_grid_order(vectors: DataFrame, epsilon: float) -> DataFrame:
    """Blocks of vectors of one length, numbered in grid order, with their bounds on the grid's axes."""
    axes = principal_dimensions(vectors)

    def locate(batches):
        for batch in batches:
            cells = [b""] * batch.num_rows
            for length, at, values in by_length(batch):
                grid = np.floor((unit(values, length) @ axes[length] + 1) / epsilon).astype("uint8")
                for k, row in zip(at, grid):
                    cells[k] = length.to_bytes(4, "big") + row.tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.binary())], names=[*batch.schema.names, "cell"])

    def cut(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for length, at, values in by_length(batch):
                ids, copies = (np.asarray(batch.column(name))[at] for name in ("id", "copies"))
                for start in range(0, len(at), BLOCK):
                    part = slice(start, start + BLOCK)
                    raw = values.reshape(-1, length)[part]
                    place = unit(raw, length) @ axes[length]
                    packed = [ids[part], copies[part], raw, place.min(0), place.max(0)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), pa.array([length], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in packed]],
                        names=["block", "length", "ids", "copies", "data", "low", "high"],
                    )
                    number += 1

    located = stored(vectors.mapInArrow(locate, vectors.withColumn("cell", F.lit(b"")).schema), "grid-cells")
    ordered = located.orderBy("cell", "id").coalesce(max(1, located.count() // BLOCK))
    fields = "block long, length int, ids binary, copies binary, data binary, low binary, high binary"
    return stored(ordered.drop("cell").mapInArrow(cut, fields), "vector-blocks")


def reachable(low: np.ndarray, high: np.ndarray, at: int, epsilon: float) -> list[int]:
    """Blocks from ``at`` on that may hold vectors within ``epsilon`` of block ``at``."""
    found, intervals = [], [(at, len(low))]
    while intervals:
        start, end = intervals.pop()
        gap = np.maximum(0, np.maximum(low[start:end].min(0) - high[at], low[at] - high[start:end].max(0)))
        if np.square(gap).sum() <= epsilon**2:
            if end - start == 1:
                found.append(start)
            else:
                middle = (start + end) // 2
                intervals += [(start, middle), (middle, end)]
    return found


def linked(a: np.ndarray, b: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which vectors of ``a`` and ``b`` have a cosine of at least ``min_cosine``."""
    rough = a.astype("float32") @ b.astype("float32").T
    links = rough >= min_cosine
    for i, j in zip(*np.nonzero(np.abs(rough - min_cosine) <= SLACK)):
        links[i, j] = a[i] @ b[j] >= min_cosine
    return links


def local_links(links: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that every row and column reaches through ``links``."""
    none = np.iinfo("int64").max
    root_a, root_b = ids_a.copy(), ids_b.copy()
    while True:
        new_b = np.minimum(root_b, np.where(links, root_a[:, None], none).min(0, initial=none))
        new_a = np.minimum(root_a, np.where(links, new_b[None, :], none).min(1, initial=none))
        if (new_a == root_a).all() and (new_b == root_b).all():
            return root_a, root_b
        root_a, root_b = new_a, new_b


def block_links(blocks: DataFrame, dtype: str, min_cosine: float, epsilon: float) -> DataFrame:
    """(id, links, root): per vector and pair of blocks, its number of links and the smallest id they lead to."""
    # One short row of bounds for thousands of vectors.
    bounds = blocks.select("block", "length", "low", "high").orderBy("length", "block").toPandas()
    pairs = []
    for _, own in bounds.groupby("length"):
        low, high = (np.array([np.frombuffer(x, "float64") for x in own[name]]) for name in ("low", "high"))
        numbers = own["block"].tolist()
        pairs += [(numbers[at], numbers[other]) for at in range(len(own)) for other in reachable(low, high, at, epsilon)]

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                a, b = row["a"], row["b"]
                one = a["block"] == b["block"]
                ids_a, ids_b, copies_a, copies_b = (np.frombuffer(x, "int64") for x in (a["ids"], b["ids"], a["copies"], b["copies"]))
                data_a, data_b = (unit(np.frombuffer(x["data"], dtype), x["length"]) for x in (a, b))
                for start in range(0, len(ids_a), 1000):
                    part = slice(start, start + 1000)
                    links = linked(data_a[part], data_b, min_cosine)
                    if one:
                        links[np.arange(len(links)), np.arange(start, start + len(links))] = False
                    at, to = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
                    links = links[np.ix_(at, to)]
                    root_a, root_b = local_links(links, ids_a[part][at], ids_b[to])
                    sides = [(ids_a[part][at], links @ copies_b[to], root_a)]
                    # Within one block every link is met from both of its ends.
                    sides.append((ids_b[to], np.zeros(len(to), "int64") if one else copies_a[part][at] @ links, root_b))
                    columns = [np.concatenate(x).astype("int64") for x in zip(*sides)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["id", "links", "root"])

    spark = blocks.sparkSession
    whole = F.struct("block", "length", "ids", "copies", "data")
    wanted = spark.createDataFrame(pairs, "block_a long, block_b long")
    joined = (
        wanted.join(blocks.select(F.col("block").alias("block_a"), whole.alias("a")), "block_a")
        .join(blocks.select(F.col("block").alias("block_b"), whole.alias("b")), "block_b")
        .select("a", "b")
    )
    return stored(joined.mapInArrow(compare, "id long, links long, root long"), "vector-links")


def duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors with a cosine of at least
    ``min_cosine``; ``component_id`` is the smallest id reachable by links and
    that vector is kept.  Vectors that are null, zero or not finite, and
    vectors of different lengths, are not linked.
    """
    epsilon = float(np.sqrt(2 - 2 * min_cosine)) + 1e-9
    dtype = "float32" if dict(vectors.dtypes)["embedding"] == "array<float>" else "float64"
    values = F.col("embedding").cast("array<float>" if dtype == "float32" else "array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding"))
    keyed = rows.where(has_direction(F.col("embedding"))).withColumn(
        "key", F.struct(F.xxhash64("embedding").alias("a"), F.hash("embedding").alias("b"))
    )
    # Equal vectors take part once, with their number.
    distinct = keyed.where("vec_id is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")
    )
    distinct = stored(distinct.withColumn("length", F.size("embedding")), "distinct-vectors")
    found = block_links(blocks_in_grid_order(distinct.drop("key"), epsilon), dtype, min_cosine, epsilon)
    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), "vector-components")
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (
        distinct.select("key", "id", "copies")
        .join(counted, "id", "left")
        .join(reached.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    members = keyed.select("vec_id", "key").join(bounded_broadcast(groups), "key").drop("key").distinct()
    every = rows.select("vec_id").join(members, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return every.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return duplicate_vectors(read(spark, folder, "embeddings"))
