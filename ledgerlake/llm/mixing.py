"""Mix the sources of a corpus to target weights by Pareto order sampling.

Every source gets a target number of words.  A source whose target exceeds
its size first repeats all its documents a whole number of times; the rest of
the target is filled by a sample of fixed size.  Longer documents, which hold
more context, are sampled more often; those that are certain to be taken are
allocated first.  The sample ranks documents by their random odds divided by
their inclusion odds and takes them in that order until the words are reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import packed_rows, read, stored, with_columns
from ledgerlake.operators.sizing import bounded_broadcast

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
SLICES = 2048


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(seed: int) -> Column:
    """A number in (0, 1) fixed by the document and the seed."""
    return (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**52)) + 0.5) / float(2**52)


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_COPIES) -> DataFrame:
    """Target words of every source (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn.  They
    share ``share`` times all words by weight; a source stops at ``most``
    times its size, and what it leaves is shared again by weight.  The level
    at which sources stop is found from running sums over one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    weighed = weighed.withColumn("stop", F.col("source_size") * float(most))
    by_fill = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    running = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(whole) * share - F.coalesce(F.sum("stop").over(running), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(running), F.lit(0.0))
    )
    levels = weighed.withColumn("level", level).withColumn("place", F.row_number().over(by_fill))
    # The first source that does not stop at its limit sets the level for all that follow it.
    open_level = F.min(F.when(F.col("level") <= F.col("stop") / F.col("weight"), F.struct("place", "level"))).over(whole)
    open_level = open_level["level"]
    return levels.select(
        "source",
        "source_size",
        F.least("stop", F.coalesce(open_level * F.col("weight"), F.col("stop"))).alias("target"),
    )


def inclusion_odds(classes: DataFrame) -> DataFrame:
    """``classes`` (source, weight, words, rest) with ``inclusion``, the probability that a document is sampled.

    It grows in proportion to the weight, so that the sample's expected words
    are ``rest``.  Classes for which it would pass 1 are certain and leave
    less for the others.  Running sums over the few classes of a source, the
    heaviest first, find how many are certain.
    """
    heavier = Window.partitionBy("source").orderBy(F.desc("weight")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("source")
    weighed = F.col("weight") * F.col("words")
    left = F.sum(weighed).over(whole) - F.coalesce(F.sum(weighed).over(heavier), F.lit(0.0))
    each = (F.col("rest") - F.coalesce(F.sum("words").over(heavier), F.lit(0))) / F.when(left > 0, left)
    tried = classes.withColumn("each", F.coalesce(each, F.lit(0.0)))
    fits = F.when(F.col("each") * F.col("weight") <= 1, F.col("weight"))
    found = tried.withColumn("each", F.max_by("each", fits).over(whole))
    return found.withColumn("inclusion", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(F.col("each") * F.col("weight"), F.lit(1.0))))).drop("each")


def sampling_plan(docs: DataFrame, **targets) -> DataFrame:
    """Per source and weight: size and target of the source, whole copies, inclusion and the last rank that is taken.

    ``docs`` has source, size, weight and draw.  Words are first summed over
    slices of the rank, so only the slice in which the sample ends is ever put
    in order.
    """
    classes = stored(docs.groupBy("source", "weight").agg(F.sum("size").alias("words")), "mixing-classes")
    plan = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("copies", F.floor(ratio))
    plan = plan.withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    plan = classes.alias("c").join(plan.alias("p"), same("c", "p")).select("c.*", "source_size", "target", "copies", "rest")
    plan = stored(inclusion_odds(plan), "mixing-plan")

    odds = bounded_broadcast(plan.select("source", "weight", "inclusion", "rest")).alias("p")
    ranked = docs.alias("d").join(odds, same("d", "p") & (F.col("d.weight") == F.col("p.weight"))).select(
        "d.source", "size", "rest", rank(F.col("draw"), F.col("inclusion")).alias("rank")
    )
    ranked = ranked.where("rank is not null").withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * SLICES))
    slices = stored(ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.max("rest").alias("rest")), "mixing-slices")
    up_to = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.withColumn("before", F.coalesce(F.sum("words").over(up_to), F.lit(0)))
    last = before.where("before < rest and before + words >= rest").select("source", "slice", "before")
    inside = ranked.alias("d").join(
        bounded_broadcast(last).alias("l"), same("d", "l") & (F.col("d.slice") == F.col("l.slice"))
    ).select("d.source", "size", "rest", "rank", "before")
    in_order = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    taken = inside.withColumn("through", F.col("before") + F.sum("size").over(in_order))
    # The document that crosses the target is taken if that ends nearer to it.
    ends = taken.groupBy("source").agg(
        F.max(F.when(F.col("through") - F.col("size") / 2 <= F.col("rest"), F.col("rank"))).alias("in_slice"),
        F.min("rank").alias("first"),
    )
    return plan.alias("p").join(ends.alias("e"), same("p", "e"), "left").select(
        "p.source", "weight", "source_size", "target", "copies", "inclusion",
        # Without a document of the slice, the sample ends just before its first.
        F.coalesce("in_slice", F.col("first") * (1 - 1e-15), F.lit(0.0)).alias("last_rank"),
    )


def rank(draws: Column, inclusion: Column) -> Column:
    """Random odds divided by inclusion odds; null where nothing is sampled."""
    return F.when(inclusion > 0, draws / (1 - draws) * (1 - inclusion) / inclusion)


def size_weight(size: Column) -> Column:
    """How likely a document is sampled: the square root of its size, in steps of a power of two."""
    return F.pow(F.lit(2.0), F.floor(F.log2(size + 1.0)) / 2)


def mix_sources(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """``docs`` with size, source_size, target and copies (how often the mix takes the row).

    Reads doc_id, text and source.  Null texts have size 0; null is a source
    of its own.  Equal rows share their draw and are taken together.  Other
    columns pass through; those named like a result are replaced.  An empty
    table gives an empty table.
    """
    sized = docs.select(
        packed_rows(docs).alias("row"),
        F.col("source").alias("source"),
        word_count(F.col("text")).alias("size"),
        draw(seed).alias("draw"),
    )
    sized = sized.withColumn("weight", size_weight(F.col("size")))
    plan = sampling_plan(stored(sized.select("source", "size", "weight", "draw"), "mixing-sizes"), **targets)
    plan = bounded_broadcast(plan.withColumnsRenamed({"source": "of_source", "weight": "of_weight"}))
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("weight") == F.col("of_weight")))
    sampled = F.coalesce(rank(F.col("draw"), F.col("inclusion")) <= F.col("last_rank"), F.lit(False))
    return with_columns(
        joined,
        "row",
        {
            "size": F.col("size"),
            "source_size": F.col("source_size"),
            "target": F.col("target"),
            "copies": (F.col("copies") + sampled.cast("int")).cast("int"),
        },
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, with its own columns only."""
    mixed = mix_sources(docs.select(packed_rows(docs).alias("row"), "doc_id", "text", "source"), **options)
    repeated = mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return repeated.select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    mixed = mix_sources(read(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies"
    )
