"""Exact top-k search against all products."""

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import top_products as module
from ledgerlake.llm.top_products import top_products

SCHEMA = "vec_id long, embedding array<float>"


def expected(rows, every, k):
    whole = {}
    for vec_id, values in rows:
        if vec_id is not None and values and all(x is not None and math.isfinite(x) for x in values):
            vector = [math.floor(64 * float(np.float32(x))) for x in values]
            whole[vec_id] = min(vector, whole.get(vec_id, vector))
    found = set()
    for query, vector in whole.items():
        if query % every == 0:
            scores = [(-sum(a * b for a, b in zip(vector, v)), i) for i, v in whole.items() if i != query and len(v) == len(vector)]
            found |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_matches_all_products(spark, monkeypatch):
    # Small blocks, so that there are several of each kind.
    for name, value in {"BLOCK": 100, "QUERIES": 30, "STEP": 40}.items():
        monkeypatch.setattr(module, name, value)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 12))
    vectors = centres[draw.integers(0, 6, 700)] * draw.lognormal(0, 0.7, (700, 1)) + draw.normal(scale=0.2, size=(700, 12))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    # Repeated vectors tie; the rest is odd.
    rows += [(1000 + i, rows[i % 5][1]) for i in range(60)]
    rows += [(2000, None), (2010, []), (2020, [None, 1.0]), (2030, [math.inf] * 12), (2040, [math.nan] * 12), (None, [1.0] * 12)]
    rows += [(2050, [0.0] * 12), (2060, [1.0, 2.0]), (2061, [3.0, 4.0]), (2070, [1.0]), (5, rows[9][1]), rows[10], (2080, [3e4] * 12)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumn("score", F.lit("x")).withColumn("block", F.lit(1))
    found = top_products(table, F.col("vec_id") % 10 == 0, k=7).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == expected(rows, 10, 7)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert top_products(empty, F.lit(True)).collect() == []
    assert top_products(spark.createDataFrame([(1, [1.0])], SCHEMA), F.lit(True)).collect() == []


def test_block_is_searched_in_steps(monkeypatch):
    monkeypatch.setattr(module, "STEP", 16)
    draw = np.random.default_rng(4)
    queries, block = (draw.integers(-40, 40, (n, 8)) * draw.integers(1, 5, (n, 1)) for n in (9, 100))
    block = block[np.argsort(-np.linalg.norm(block, axis=1))].astype("float64")
    ids, axes = draw.permutation(100), np.linalg.eigh(block.T @ block)[1][:, ::-1]
    best = module.Best(9, 5)
    module.search_block(best, queries.astype("float64"), np.arange(9), block, ids, axes)
    for query in range(9):
        scores = sorted((-int(queries[query] @ v), i) for i, v in zip(ids, block.astype("int64")) if i != query)[:5]
        mine = best.query == query
        assert list(zip(-best.score[mine], best.id[mine])) == scores
