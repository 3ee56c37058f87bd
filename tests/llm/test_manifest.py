"""The dataset manifest against a plain recursive computation."""

import hashlib

from pyspark.sql import functions as F

from ledgerlake.llm.manifest import dataset_manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = [None if x is None else str(x) for x in row]
    return sha(*["-" if x is None else f"{len(x.encode())}:{x}" for x in values])


def fold_tree(nodes: list[str], arity: int) -> tuple[str, list[str]]:
    """Root, and for every node the siblings on its way up."""
    paths, at, level = [""] * len(nodes), list(range(len(nodes))), nodes
    while len(level) > 1:
        for k, place in enumerate(at):
            start = place - place % arity
            paths[k] += "".join(level[start:place] + level[place + 1 : start + arity])
            at[k] = place // arity
        level = [sha(*level[i : i + arity]) for i in range(0, len(level), arity)]
    return level[0], paths


def expected(rows, arity):
    """(leaf, subroot, root, proof) by id."""
    by_lang = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))):
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [fold_tree([leaf(row) for row in by_lang[lang]], arity) for lang in langs]
    root, tops = fold_tree([subroot for subroot, _ in trees], arity)
    return sorted(
        (leaf(row), subroot, root, path + top)
        for lang, (subroot, paths), top in zip(langs, trees, tops)
        for row, path in zip(by_lang[lang], paths)
    )


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def corpus():
    rows = [(i, f"s{i % 3}", "en", i * 7, f"Text {i} ü") for i in range(75)]
    rows += [(100 + i, None, None, None, None if i % 2 else "") for i in range(9)]
    rows += [(200, "s", "zz", 1, "Only one"), (201, "s", "", 1, "A" * 100_000), (202, "s", "Én", 1, "x")]
    # A repeated row, and rows that share an id.
    return rows + [(7, "s1", "en", 49, "Text 7 ü"), (7, "s1", "en", 49, "Another"), (None, "s1", "en", 0, "no id")]


def test_proofs_match_plain_computation(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("place", F.lit(1)).withColumn("tree", F.lit("x"))
    for arity in (2, 8):
        found = dataset_manifest(docs, arity=arity).proofs().collect()
        assert sorted(tuple(row)[1:] for row in found) == expected(rows, arity)


def test_altered_and_missing_rows_are_not_verified(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    manifest = dataset_manifest(docs)
    checked = manifest.verify(docs).collect()
    assert len(checked) == docs.count() and all(row["verified"] and row["folded_root"] == row["root"] for row in checked)

    text = F.when(F.col("doc_id") == 3, F.lit("text 3 ü")).when(F.col("doc_id") == 101, F.lit("")).otherwise(F.col("text"))
    copy = docs.where("doc_id is null or doc_id <> 5").withColumn("text", text)
    checked = {row["doc_id"]: row for row in manifest.verify(copy).collect()}
    assert sorted(doc_id for doc_id, row in checked.items() if not row["verified"]) == [3, 5, 101]
    assert checked[5]["folded_root"] is None and checked[3]["folded_root"] is not None


def test_empty_and_single_row_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert dataset_manifest(empty).verify(empty).collect() == []
    row = (1, "s", "en", 2, "ab")
    one = spark.createDataFrame([row], SCHEMA)
    found = dataset_manifest(one).verify(one).first()
    assert found["leaf"] == found["subroot"] == found["root"] == leaf(row) and found["proof"] == "" and found["verified"]
