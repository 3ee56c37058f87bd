"""A Merkle manifest of a dataset: one digest per document, per tree and for the whole.

Each language has a tree of its own over its documents in order of id, and the
roots of these trees are the leaves of the tree above them.  On every level a
node finds its siblings by an equijoin on their computed positions; the first
node of each run then emits the parent.  A copy of the documents is verified
by folding its digests up to the root with the siblings on record.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import numbered, stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 8


def digest(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of the parts written one after another."""
    return F.sha2(F.concat(*[part.cast("binary") for part in parts]), 256)


def row_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """Digest of a row's values, each preceded by its length in bytes; a null is a dash."""
    written = [F.col(name).cast("string") for name in columns]
    marked = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in written]
    return digest(*marked)


def tree_name(group: Column) -> Column:
    """A group's tree; never null, and in the order of groups with null first."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("-"))


def sibling_places(place: Column, arity: int) -> Column:
    """Positions of the other nodes in a node's run."""
    if arity == 2:
        return F.array(place.bitwiseXOR(F.lit(1).cast("long")))
    slot = F.pmod(place, F.lit(arity))
    return F.array(*[place - slot + F.pmod(slot + step, F.lit(arity)) for step in range(1, arity)])


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` (tree, place, size, digest) with the digests ``before`` and ``after`` each in its run, in order."""
    asked = nodes.select("tree", "place", F.explode(sibling_places(F.col("place"), arity)).alias("sibling"))
    others = nodes.select("tree", F.col("place").alias("sibling"), F.col("digest").alias("other"))
    found = asked.join(others, ["tree", "sibling"]).groupBy("tree", "place").agg(
        F.array_sort(F.collect_list(F.struct("sibling", "other"))).alias("run")
    )
    joined = nodes.join(found, ["tree", "place"], "left")
    side = lambda chosen: F.coalesce(F.array_join(F.transform(F.filter("run", chosen), lambda x: x["other"]), ""), F.lit(""))
    return joined.select(
        *nodes.columns,
        side(lambda x: x["sibling"] < F.col("place")).alias("before"),
        side(lambda x: x["sibling"] > F.col("place")).alias("after"),
    )


def tree_levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of the trees over ``leaves`` (tree, place, size, digest), with siblings, leaves first."""
    levels, nodes = [], leaves
    while True:
        levels.append(stored(with_siblings(nodes, arity), "manifest-level"))
        level = levels[-1].where("size > 1")
        if level.isEmpty():
            return levels
        nodes = level.where(F.col("place") % arity == 0).select(
            "tree",
            F.floor(F.col("place") / arity).alias("place"),
            F.ceil(F.col("size") / arity).alias("size"),
            digest(F.col("before"), F.col("digest"), F.col("after")).alias("digest"),
        )
        nodes = stored(nodes, "manifest-parents")


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """(tree, digest): the root of every tree, which is the only node of its level."""
    found = [level.where("size = 1").select("tree", "digest") for level in levels]
    return reduce(DataFrame.union, found)


def with_steps(level: DataFrame, above: DataFrame, arity: int) -> DataFrame:
    """The nodes of a level with subroot, root and ``steps``: their siblings on each level up to the root.

    ``above`` holds the same for the next level, and at place -1 for the root of each tree.
    """
    parent = F.when(F.col("size") > 1, F.floor(F.col("place") / arity)).otherwise(-1)
    joined = level.withColumn("parent", parent).join(above.withColumnRenamed("place", "parent"), ["tree", "parent"])
    own = F.concat(F.array(F.struct("before", "after")), "steps")
    return joined.withColumn("steps", F.when(F.col("size") > 1, own).otherwise(F.col("steps"))).drop("parent", "size", "before", "after")


def steps_above(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """What the leaves need as ``above``; ``tops`` has subroot, root and further steps of every tree."""
    tops = tops.select("tree", F.lit(-1).cast("long").alias("place"), "subroot", "root", "steps")
    above = tops
    for level in levels[:0:-1]:
        above = stored(with_steps(level.drop("digest"), above, arity).select(*tops.columns), "manifest-paths").union(tops)
    return above


@dataclass
class Manifest:
    """The leaves of a dataset (doc_id, digest and place in its tree) and the steps from their parents to the root."""

    leaves: DataFrame
    above: DataFrame
    columns: tuple[str, ...]
    arity: int

    def proofs(self) -> DataFrame:
        """(doc_id, leaf, subroot, root, proof): the siblings that lead from each document to the root, in order."""
        known = with_steps(self.leaves, self.above, self.arity)
        return known.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", siblings(F.col("steps")).alias("proof"))

    def verify(self, copy: DataFrame) -> DataFrame:
        """The proofs, with the root that each document's row in ``copy`` leads to (folded_root), and verified.

        Documents that the copy lacks have no folded root and are not
        verified.  Where rows of the copy share an id, a document is verified
        if one of them is the row on record.
        """
        seen = stored(copy.select("doc_id", row_digest(self.columns).alias("seen")), "manifest-copy")
        by_id = seen.groupBy("doc_id").agg(F.min("seen").alias("seen"), F.count("*").alias("rows")).alias("c")
        joined = self.leaves.alias("k").join(by_id, F.col("k.doc_id").eqNullSafe(F.col("c.doc_id")), "left")
        joined = joined.select("k.*", "seen", "rows")
        if not joined.where("rows > 1").isEmpty():
            same = seen.distinct().select(F.col("doc_id").alias("same_id"), F.col("seen").alias("same"))
            joined = joined.join(same, F.col("doc_id").eqNullSafe(F.col("same_id")) & (F.col("digest") == F.col("same")), "left")
            joined = joined.withColumn("seen", F.coalesce("same", "seen")).drop("same_id", "same")
        known = with_steps(joined, self.above, self.arity)
        folded = F.aggregate("steps", F.col("seen"), lambda node, step: digest(step["before"], node, step["after"]))
        return known.select(
            "doc_id",
            F.col("digest").alias("leaf"),
            "subroot",
            "root",
            siblings(F.col("steps")).alias("proof"),
            folded.alias("folded_root"),
            F.coalesce(folded == F.col("root"), F.lit(False)).alias("verified"),
        )


def siblings(steps: Column) -> Column:
    """The digests of all steps, one after another."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")


def dataset_manifest(docs: DataFrame, group: str = "lang", columns: tuple[str, ...] = COLUMNS, arity: int = ARITY) -> Manifest:
    """The manifest of ``docs``: a tree for every value of ``group`` and one over their roots.

    Leaves are in order of doc_id, nulls first; rows that share an id are
    ordered by their digest.  Rows are digested whole, texts of any length
    included, and null is different from empty.  Null is a group of its own.
    Columns other than ``columns`` play no part.  An empty table has no leaves.
    """
    leaves = docs.select("doc_id", tree_name(F.col(group)).alias("tree"), row_digest(columns).alias("digest"))
    leaves = numbered(stored(leaves, "manifest-rows"), "tree", ["doc_id", "digest"], "manifest-order")
    levels = tree_levels(leaves, arity)
    subroots = tree_roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    subroots = numbered(stored(subroots, "manifest-subroots"), "tree", ["of"], "manifest-groups")
    upper = tree_levels(subroots, arity)
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    root = tree_roots(upper).select("tree", F.lit("").alias("subroot"), F.col("digest").alias("root"), no_steps.alias("steps"))
    tops = with_steps(upper[0], steps_above(upper, root, arity), arity)
    tops = stored(tops.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "steps"), "manifest-tops")
    return Manifest(levels[0], steps_above(levels, tops, arity), columns, arity)
