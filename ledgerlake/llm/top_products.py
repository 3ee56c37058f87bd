"""Exact top-k search by inner product.

Candidates are kept in blocks by descending length.  Each group of queries
first meets the longest candidates, which gives every query a score to beat.
It then meets the other blocks, unless even their longest vector is too short
for any of the queries.  Within a block, vectors are rotated to their principal
axes, so that a few leading coordinates give most of a product; by the
Cauchy-Schwarz inequality, the rest adds at most the product of the remaining
lengths.  Only pairs that may still beat the score are computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import read, stored
from ledgerlake.operators.sizing import bounded_broadcast

K = 20
SCALE = 64
BLOCK = 4096
QUERIES = 4096
# Candidates that are compared before the scores to beat are raised.
STEP = 1024
# Shares of the coordinates after which pairs are dropped.
CUTS = (0.125, 0.375)
# Longer vectors could give products that do not fit a long.
MAX_LENGTH = 2.0**31
LOWEST = np.iinfo("int64").min


def whole_numbers(embedding: Column, scale: int = SCALE) -> Column:
    """A vector scaled and rounded down; null for vectors that are null or hold null, infinite or too large components."""
    values = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < MAX_LENGTH)
    length = F.aggregate(values, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.when(F.forall(embedding, finite) & (length < MAX_LENGTH**2), F.transform(values, lambda x: x.try_cast("int")))


def axes_by_length(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The principal axes of the vectors of each dimension, from their second moments."""

    def moments(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, _, values in by_width(batch):
                part = values.astype("float64")
                sums[width] = sums.get(width, 0) + part.T @ part
        for width, total in sums.items():
            columns = [np.full(total.size, width, "int32"), np.arange(total.size, dtype="int32"), total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["width", "at", "value"])

    found = vectors.select("width", "vector").mapInArrow(moments, "width int, at int, value double")
    found = found.groupBy("width", "at").agg(F.sum("value").alias("value")).toPandas()
    squares = {int(width): rows.sort_values("at")["value"].to_numpy() for width, rows in found.groupby("width")}
    return {width: np.linalg.eigh(values.reshape(width, width))[1][:, ::-1] for width, values in squares.items()}


def by_width(batch: pa.RecordBatch):
    """(dimensions, rows, vectors) for each number of dimensions in a batch."""
    widths = np.asarray(batch.column("width"))
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        values = batch.column("vector").take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
        yield int(width), at, values.reshape(len(at), int(width))


def in_blocks(vectors: DataFrame, size: int, job: str) -> DataFrame:
    """Blocks of vectors of one dimension (block, width, ids, data, longest), by descending length."""

    def cut(batches):
        number, held = TaskContext.get().partitionId() << 32, {}
        for batch in batches:
            for width, at, values in by_width(batch):
                ids, rows = held.pop(width, (np.zeros(0, "int64"), np.zeros((0, width), "int32")))
                ids, rows = np.append(ids, np.asarray(batch.column("id"))[at]), np.concatenate([rows, values])
                while len(ids) >= size:
                    yield packed(number, ids[:size], rows[:size])
                    ids, rows, number = ids[size:], rows[size:], number + 1
                held[width] = ids, rows
        for ids, rows in held.values():
            if len(ids):
                yield packed(number, ids, rows)
                number += 1

    def packed(number, ids, rows):
        longest = float(np.linalg.norm(rows.astype("float64"), axis=1).max())
        values = [[number], [rows.shape[1]], [ids.tobytes()], [rows.astype("int32").tobytes()], [longest]]
        types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.float64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(values, types)], names=["block", "width", "ids", "data", "longest"]
        )

    ordered = vectors.orderBy(F.desc("length"), "id").select("id", "width", "vector")
    return stored(ordered.mapInArrow(cut, "block long, width int, ids binary, data binary, longest double"), job)


class Best:
    """The highest scores of some queries so far; of equal ones, those of smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k, self.to_beat = k, np.full(queries, LOWEST)
        self.query, self.id, self.score = (np.zeros(0, "int64") for _ in range(3))

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.append(old, new) for old, new in zip((self.query, self.id, self.score), (query, ids, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.to_beat[query[last]] = np.maximum(self.to_beat[query[last]], score[last])
        kept = rank < self.k
        self.query, self.id, self.score = query[kept], ids[kept], score[kept]


def search_block(best: Best, queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, axes: np.ndarray) -> None:
    """Add the candidates of ``block``, sorted by descending length, that beat the scores so far."""
    width = queries.shape[1]
    turned_q, turned_c = queries @ axes, block @ axes
    length_q, length_c = np.linalg.norm(queries, axis=1), np.linalg.norm(block, axis=1)
    cuts = [0, *[max(1, round(width * share)) for share in CUTS]]
    for start in range(0, len(ids), STEP):
        # Rounding errors are far below one part in a billion of the lengths.
        least = best.to_beat - 1e-9 * length_q * length_c[start] - 0.5
        rows, columns = np.flatnonzero(length_q * length_c[start] >= least), np.arange(start, min(start + STEP, len(ids)))
        sums = np.zeros((len(rows), len(columns)))
        for a, b in zip(cuts, cuts[1:]):
            sums += turned_q[rows, a:b] @ turned_c[columns, a:b].T
            rest_q, rest_c = np.linalg.norm(turned_q[rows, b:], axis=1), np.linalg.norm(turned_c[columns, b:], axis=1)
            alive = sums + rest_q[:, None] * rest_c >= least[rows, None]
            at, to = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
            rows, columns, sums = rows[at], columns[to], sums[np.ix_(at, to)]
        scores = products(queries[rows], block[columns])
        scores[query_ids[rows, None] == ids[columns]] = LOWEST
        if len(columns) >= best.k:
            best.to_beat[rows] = np.maximum(best.to_beat[rows], np.partition(scores, -best.k, axis=1)[:, -best.k])
        at, to = np.nonzero((scores >= best.to_beat[rows, None]) & (scores > LOWEST))
        best.add(rows[at], ids[columns[to]], scores[at, to])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), "int64")
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < 2**52 and a.shape[1] * np.abs(a).max() * np.abs(b).max() < 2**53:
        return (a @ b.T).astype("int64")
    return a.astype("int64") @ b.astype("int64").T


def search_pairs(pairs: DataFrame, axes: dict[int, np.ndarray], k: int, answer, schema: str) -> DataFrame:
    """``answer`` (row, query ids, lengths, best) for every pair of a group of queries and a block of candidates."""

    def search(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                queries, block = (np.frombuffer(row[x], "int32").reshape(-1, row["width"]).astype("float64") for x in ("queries", "data"))
                query_ids, ids = (np.frombuffer(row[x], "int64") for x in ("query_ids", "ids"))
                best = Best(len(query_ids), k)
                if "to_beat" in row:
                    best.to_beat = np.frombuffer(row["to_beat"], "int64").copy()
                search_block(best, queries, query_ids, block, ids, axes[row["width"]])
                yield pa.RecordBatch.from_pydict(answer(row, query_ids, np.linalg.norm(queries, axis=1), best))

    return pairs.mapInArrow(search, schema)


def scores_to_beat(row: dict, query_ids: np.ndarray, lengths: np.ndarray, best: Best) -> dict:
    """What later candidates must score for each query, and the length that one needs to do so for any."""
    needed = np.where(best.to_beat > 0, best.to_beat / np.maximum(lengths, 1e-9), 0.0)
    return {
        "query_block": pa.array([row["query_block"]], pa.int64()),
        "to_beat": pa.array([best.to_beat.tobytes()], pa.binary()),
        "reach": pa.array([float(needed.min()) * (1 - 1e-9)], pa.float64()),
    }


def best_found(row: dict, query_ids: np.ndarray, lengths: np.ndarray, best: Best) -> dict:
    return {"query_id": pa.array(query_ids[best.query]), "vec_id": pa.array(best.id), "score": pa.array(best.score)}


def top_products(vectors: DataFrame, queries: Column, k: int = K, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query with the other vectors.

    ``vectors`` has vec_id and embedding; ``queries`` is a condition on
    vec_id.  Components are multiplied by ``scale`` and rounded down, so scores
    are exact.  Equal scores rank by vec_id; queries with fewer other vectors
    return all of them.  Rows without an id take no part, nor do vectors that
    are null or empty, hold null or non-finite components, or are too long for
    their products to fit a long.  Vectors of different dimensions aren't compared.
    Of rows that share an id, the one with the least vector counts.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), queries.alias("asks"), whole_numbers(F.col("embedding"), scale).alias("vector"))
    rows = rows.where("id is not null and size(vector) > 0").groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = stored(rows.withColumns({"width": F.size("vector"), "length": F.sqrt(squares)}), "whole-vectors")
    axes = axes_by_length(rows)
    blocks = in_blocks(rows, BLOCK, "candidate-blocks")
    asked = in_blocks(rows.where("asks"), QUERIES, "query-blocks").select(
        F.col("block").alias("query_block"), "width", F.col("ids").alias("query_ids"), F.col("data").alias("queries")
    )
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # The longest candidates of each dimension: one block of at most BLOCK vectors.
    first = blocks.groupBy("width").agg(F.min("block").alias("block"))
    first = blocks.join(F.broadcast(first), ["width", "block"], "left_semi").select("width", "ids", "data")
    begun = search_pairs(asked.join(F.broadcast(first), "width"), axes, k, scores_to_beat, "query_block long, to_beat binary, reach double")
    begun = stored(asked.join(begun, "query_block"), "scores-to-beat")

    near = bounded_broadcast(begun.select("width", "query_block", "reach"))
    pairs = blocks.select("width", "block", "longest").join(near, "width").where("longest >= reach").select("block", "query_block")
    whole = pairs.join(blocks.select("block", "ids", "data"), "block").join(begun, "query_block")
    # The work is in the comparison, not in the size of the pairs.
    whole = whole.repartition(tasks, "block", "query_block")
    found = stored(search_pairs(whole, axes, k, best_found, "query_id long, vec_id long, score long"), "products-found")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest products of every twentieth embedding with all other ones."""
    return top_products(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
