"""Drop lines that recur across documents, by a fixed-depth tree of log templates.

The tree routes a line by its number of tokens and its leading tokens to a
leaf.  Within a leaf, a token that is common at its position is part of a
template and any other token is a variable field, so that lines that differ
only in names, times or counts share a template.  In a large leaf names are
common too; a second, wider template keeps only the tokens that are about as
common as the line's other ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import packed_rows, read, row_key, stored, with_columns
from ledgerlake.operators.settle import settle_columns
from ledgerlake.operators.sizing import bounded_broadcast

LEADING = 3
MIN_TOKENS = 5
MIN_DOCS = 3
# Exactly repeated lines of more tokens than this recur from two documents on.
LONG = 50
CONSTANT_SHARE = 0.6
# Share of the usual count of a line's tokens that a token of its wider template has, and
# share of its rarest token's lines that such a template covers; common words that meet by chance cover less.
WIDE_SHARE = 0.5
FIELD = "<*>"


def masked(line: Column) -> Column:
    """A line in lower case, with tokens that hold digits replaced by a field."""
    plain = F.lower(F.trim(line))
    return F.when(plain.rlike("[0-9]"), F.regexp_replace(plain, r"(?<!\S)[^\s0-9]*+[0-9]\S*", FIELD)).otherwise(plain)


def recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """Rows (row, dropped): the positions of lines whose template recurs, per document row.

    The first document that holds a template (smallest doc_id) keeps it, so
    no content is lost from the corpus as a whole.
    """
    lines = docs.select(row_key().alias("row"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = settle_columns(lines.select("row", "line_no", F.xxhash64(F.trim("line")).alias("exact"), masked(F.col("line")).alias("line")))
    lines = settle_columns(lines.withColumn("tokens", F.size(F.split("line", " "))))
    routed = lines.where(F.col("tokens") >= min_tokens).select(
        "row", "line_no", "line", "tokens", "exact", F.xxhash64("tokens", F.substring_index("line", " ", LEADING)).alias("leaf")
    )

    enough = lambda docs: docs >= F.when(F.col("tokens") > LONG, min(min_docs, 2)).otherwise(min_docs)
    # Only leaves with enough lines can hold a recurring template.
    leaves = stored(routed.groupBy("leaf", "tokens").count().where(enough(F.col("count"))).select("leaf"), "line-leaves")
    found = stored(
        routed.join(bounded_broadcast(leaves), "leaf").withColumn("key", F.xxhash64("line")), "lines"
    )

    # Equal lines count once from here on, weighed by their number.
    distinct = found.groupBy("leaf", "key").agg(F.any_value("line").alias("line"), F.count("*").alias("lines"))
    words = stored(
        distinct.select("leaf", "key", "lines", F.posexplode(F.split("line", " ")).alias("place", "word")), "line-words"
    )
    constants = (
        words.groupBy("leaf", "place", "word").agg(F.sum("lines").alias("held")).where(F.col("held") >= min_docs)
    )
    marked = words.join(constants, ["leaf", "place", "word"], "left").withColumn(
        "constant", F.col("held").isNotNull() & (F.col("word") != FIELD)
    )
    shapes = marked.groupBy("leaf", "key").agg(
        F.count("*").alias("n"),
        F.sum(((F.col("word") != FIELD) & (F.col("place") >= LEADING)).cast("int")).alias("words_after"),
        F.collect_list(
            F.when(F.col("constant"), F.struct("held", "place", (F.xxhash64("place", "word") % (2**40)).alias("hash")))
        ).alias("narrow"),
    )
    # The usual count is taken from the narrow template alone, so lines that share it share the wide one.
    after = lambda tokens: F.filter(tokens, lambda token: token["place"] >= LEADING)
    counts = F.array_sort(F.transform(after(F.col("narrow")), lambda token: token["held"]))
    shapes = settle_columns(shapes.withColumn("usual", F.get(counts, F.floor(F.size(counts) / 2).cast("int"))))
    wide = F.filter("narrow", lambda token: (token["place"] < LEADING) | (token["held"] >= WIDE_SHARE * F.col("usual")))
    shapes = settle_columns(shapes.withColumn("wide", wide))

    def template(tokens: str, lines: Column) -> Column:
        fits = (F.size(tokens) >= F.col("n") / 2) & (F.size(after(F.col(tokens))) >= CONSTANT_SHARE * F.col("words_after"))
        # The order of rows in a group is not fixed; a sum of hashes does not need it.
        total = F.aggregate(tokens, F.lit(0).cast("long"), lambda sum_, token: sum_ + token["hash"])
        return F.when(fits, F.struct(total.alias("template"), lines.cast("double").alias("least_lines")))

    rarest = F.array_min(F.transform(after(F.col("wide")), lambda token: token["held"]))
    wider = F.when(F.size("wide") < F.size("narrow"), template("wide", WIDE_SHARE * rarest))
    shapes = shapes.select("leaf", "key", F.inline(F.array_compact(F.array(template("narrow", F.lit(0)), wider))))

    held = found.select("row", "line_no", "leaf", "key").join(shapes, ["leaf", "key"]).drop("key")
    repeated = found.where(F.col("tokens") > LONG).select("row", "line_no", "leaf", F.col("exact").alias("template"))
    held = held.withColumn("least_docs", F.lit(min_docs)).unionByName(
        repeated.withColumns({"least_lines": F.lit(0.0), "least_docs": F.lit(min(min_docs, 2))})
    )
    held = stored(held, "line-templates")
    by_doc = held.groupBy("leaf", "template", "row").agg(F.count("*").alias("lines"), F.max("least_lines").alias("least_lines"), F.max("least_docs").alias("least_docs"))
    recurring = by_doc.groupBy("leaf", "template").agg(
        F.count("*").alias("docs"), F.min("row").alias("first"), F.sum("lines").alias("lines"), F.max("least_lines").alias("least_lines"),
        F.max("least_docs").alias("least_docs"),
    )
    recurring = recurring.where((F.col("docs") >= F.col("least_docs")) & (F.col("lines") >= F.col("least_lines")))
    dropped = held.join(recurring.select("leaf", "template", "first"), ["leaf", "template"]).where("row <> first")
    return dropped.groupBy("row").agg(F.collect_set("line_no").alias("dropped"))


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """``docs`` without lines whose template recurs in ``min_docs`` documents, plus ``lines_dropped``.

    Lines of more than ``LONG`` tokens also go when two documents hold them exactly.

    All rows stay; a document of which every line is dropped has an empty
    text, and a null text stays null.  Lines of fewer than ``min_tokens``
    tokens, empty ones included, are never dropped.  Rows equal in doc_id and
    text count as one document.  Other columns pass through.
    """
    drops = recurring_lines(docs.select("doc_id", "text"), min_docs, min_tokens)
    drops = drops.select(F.col("row.hash").alias("hash"), F.col("row.doc_id").alias("dropped_id"), "dropped")
    rows = docs.select(
        packed_rows(docs).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("doc_id", "text").alias("hash")
    )
    joined = rows.join(
        drops.withColumnRenamed("hash", "dropped_hash"),
        (F.col("hash") == F.col("dropped_hash")) & F.col("id").eqNullSafe(F.col("dropped_id")),
        "left",
    )
    text = F.col("row.text")
    kept = F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("dropped", at))
    cleaned = F.when(F.col("dropped").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return with_columns(
        joined, "row", {"text": cleaned, "lines_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped"))}
    )


def without_recurring_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without recurring lines and without the documents that this leaves blank; columns stay as they are.

    Documents that were blank before stay.
    """
    packed = docs.select(packed_rows(docs).alias("row"), "doc_id", "text")
    cleaned = drop_recurring_lines(packed, **options)
    emptied = (F.col("lines_dropped") > 0) & ~F.col("text").rlike(r"\S")
    kept = cleaned.where(~F.coalesce(emptied, F.lit(False))).select("row", "text")
    return with_columns(kept, "row", {"text": F.col("text")}).select(*[F.col(f"`{name}`") for name in docs.columns])


def lines_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return drop_recurring_lines(read(spark, folder, "documents"))
