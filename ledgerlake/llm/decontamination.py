"""Find documents that hold benchmark passages, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become typed
placeholders.  Windows of template tokens are joined by hash.  A passage
counts when enough of its windows are found in one place and its slots are
filled consistently there, one value of the benchmark standing for one value in
the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import packed_rows, read, row_key, stored
from ledgerlake.operators.settle import settle_columns
from ledgerlake.operators.sizing import bounded_broadcast

WINDOW = 8
STRIDE = 4
MIN_COVERAGE = 0.5
MIN_CONSISTENT = 0.8
# Plain words that an item shorter than a window needs to be known with other values.
MIN_WORDS = 3

# Units of measure that may change with a re-parameterised number.
UNITS = "mm|cm|m|km|mg|g|kg|ml|l|s|ms|min|h|inch|inches|feet|miles|pounds|dollars|euros|percent|hours|minutes|seconds|days|weeks|years|meters|metres|kilometers|grams|kilograms|liters|litres"

# Words that begin sentences without being names.
OPENERS = (
    "The|This|That|These|Those|There|Here|He|She|It|They|We|You|His|Her|Its|Their|Our|My|Your|An|In|On|At|By|For|From|To|Of|"
    "With|Without|If|When|While|After|Before|Since|As|Because|Although|Though|Then|Once|During|Between|Among|How|What|Which|"
    "Who|Whose|Where|Why|Is|Are|Was|Were|Do|Does|Did|Has|Have|Had|Can|Could|Will|Would|Should|May|And|Or|But|So|Not|No|All|Some|"
    "Any|Each|Every|Both|Either|One|Two|Three|Another|Other|Most|Many|More|Only|Now|Also|However|Find|Calculate|Compute|Give|"
    "Given|Let|Suppose|Assume|Consider|Write|Solve|Determine|Show|Prove|Explain|Choose|Select"
)

# Marks that stand for a number, a name or a unit.
NUMBER, NAME, UNIT = "#", "@", "~"
MARKS = f"[{NUMBER}{NAME}{UNIT}]"


def template_tokens(text: Column, values: bool = False) -> Column:
    """Lower-case words of a text, numbers, names and units replaced by the mark of their type.

    A number is one placeholder with its separators, as in 1,200 or 12.5.  A
    name is a capitalised word, but for common words that begin a sentence or
    line; a unit follows a number.  With ``values``, the value follows the mark.
    """
    group = (lambda n: f"${n}") if values else (lambda n: "")
    plain = F.regexp_replace(F.regexp_replace(text, f"{MARKS}+", " "), "(?<=[0-9])[.,](?=[0-9])", "")
    inside, opening = "(?<=[a-zß-ÿ],? )", rf"(?<!\p{{L}})(?!(?:{OPENERS})(?!\p{{L}}))"
    named = F.regexp_replace(plain, f"(?=[A-ZÀ-Þ])(?:{inside}|{opening})([A-ZÀ-Þ][a-zß-ÿ]+)", f"{NAME}{group(1)}")
    numbered = F.regexp_replace(F.lower(named), "([0-9]+)", f" {NUMBER}{group(1)} ")
    measured = F.regexp_replace(
        numbered, rf"({NUMBER}[0-9]* +)({UNITS})(?!\p{{L}})", f"$1{UNIT}{group(2)}"
    )
    return F.array_remove(F.split(measured, rf"[^\p{{L}}0-9{NUMBER}{NAME}{UNIT}]+"), "")


def window_starts(tokens: Column, stride: int, width: int | Column = WINDOW) -> Column:
    """First positions of the windows of ``width`` tokens, ``stride`` apart."""
    width = width if isinstance(width, Column) else F.lit(width)
    return F.when(
        (F.size(tokens) > 0) & (F.size(tokens) >= width), F.sequence(F.lit(1), F.size(tokens) - width + 1, F.lit(stride))
    ).otherwise(F.array().cast("array<int>"))


def all_windows(texts: DataFrame, *keys: str, widths: list[int] | None = None) -> DataFrame:
    """Every window of ``text`` as (place, hash of its template, its tokens with slot values).

    Without ``widths``, a text shorter than ``WINDOW`` tokens is one window.
    """
    tokens = texts.select(
        *keys, template_tokens(F.col("text")).alias("plain"), template_tokens(F.col("text"), True).alias("valued")
    )

    def windows(width: int | Column) -> Column:
        return F.transform(
            window_starts(F.col("plain"), 1, width),
            lambda at: F.struct(
                at.alias("place"),
                F.xxhash64(F.slice("plain", at, width)).alias("hash"),
                F.slice("valued", at, width).alias("tokens"),
            ),
        )

    widths = widths or [F.least(F.size("plain"), F.lit(WINDOW))]
    return settle_columns(tokens).select(*keys, F.inline(F.concat(*[windows(width) for width in widths])))


def passages(hits: DataFrame) -> DataFrame:
    """The matching windows by the place where the item occurs: one per item window and ``passage``.

    Windows of one occurrence are shifted alike against the item, but for words
    put in or left out.  Shifts are cut into parts as long as the item, twice
    and half a part apart, so that some part holds all windows of an occurrence
    whose shifts differ by less than half the item, and none holds two copies.
    Where an item window is found more than once in a part, the shift that most
    windows share counts.
    """
    hits = hits.withColumn("shift", F.col("place") - F.col("item_place"))
    hits = hits.withColumn("alike", F.count("*").over(Window.partitionBy("row", "item_id", "shift")))
    part = lambda half: F.struct(F.lit(half).alias("half"), F.floor(F.col("shift") / F.col("length") + half / 2).alias("part"))
    return (
        hits.withColumn("passage", F.explode(F.array(part(0), part(1))))
        .groupBy("row", "item_id", "n", "passage", "item_place")
        .agg(F.max_by(F.struct("item_tokens", "tokens"), F.struct("alike", "shift")).alias("hit"))
        .select("row", "item_id", "n", "passage", "hit.*")
    )


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Passages found: (row, item_id, coverage, slots, consistent) per document row and benchmark item.

    ``coverage`` is the share of the item's windows found in one place of the
    document, ``slots`` the number of its slot values met there and
    ``consistent`` the share of them that always stand for the same value.  Of
    several places, the one with the most consistent slots is given.
    """
    items = all_windows(benchmark.select("item_id", "text"), "item_id")
    items = stored(items.toDF("item_id", "item_place", "hash", "item_tokens"), "benchmark-windows")
    hashes = items.select("hash").distinct()

    # Windows at every fourth token find each shared run of eleven tokens; only
    # documents with such a window are then read at every token.  Shorter items
    # are looked up at every token from the start.
    lengths = items.groupBy("item_id").agg(
        F.count_distinct("item_place").alias("n"), F.max(F.col("item_place") + F.size("item_tokens") - 1).alias("length")
    )
    short = lengths.where(F.col("length") < WINDOW + STRIDE - 1).select("length").distinct().collect()
    strides = {WINDOW: STRIDE} | {min(row["length"], WINDOW): 1 for row in short}
    tokens = settle_columns(docs.select(row_key().alias("row"), template_tokens(F.col("text")).alias("tokens")))

    def hashes_of(width: int) -> Column:
        starts = window_starts(F.col("tokens"), strides[width], width)
        return F.transform(starts, lambda at: F.xxhash64(F.slice("tokens", at, width)))

    sparse = tokens.select("row", F.explode(F.concat(*map(hashes_of, strides))).alias("hash"))
    near = stored(
        sparse.join(bounded_broadcast(hashes), "hash", "left_semi").select("row").distinct(), "benchmark-candidates"
    )
    candidates = docs.select("doc_id", "text", row_key().alias("row")).join(bounded_broadcast(near), "row", "left_semi")
    words = F.size(F.filter("item_tokens", lambda token: ~token.rlike(f"^{MARKS}")))
    found = (
        all_windows(candidates.select("row", "text"), "row", widths=list(strides))
        .join(bounded_broadcast(items), "hash")
        .where((F.size("tokens") >= WINDOW) | (words >= MIN_WORDS) | (F.col("tokens") == F.col("item_tokens")))
        .select("row", "item_id", "item_place", "item_tokens", "place", "tokens")
    )
    found = stored(passages(found.join(bounded_broadcast(lengths), "item_id")), "benchmark-passages")

    at = ["row", "item_id", "passage"]
    pairs = F.filter(F.arrays_zip("item_tokens", "tokens"), lambda pair: pair["tokens"].rlike(f"^{MARKS}"))
    slots = found.select(*at, F.inline(pairs)).distinct().groupBy(*at, "item_tokens").count()
    slots = slots.groupBy(*at).agg(
        F.count("*").alias("slots"), F.avg((F.col("count") == 1).cast("int")).alias("consistent")
    )
    covered = found.groupBy(*at).agg((F.count("*") / F.max("n")).alias("coverage"))
    measures = F.struct("coverage", F.coalesce("slots", F.lit(0)).alias("slots"), "consistent")
    return (
        covered.where(F.col("coverage") >= min_coverage)
        .join(slots, at, "left")
        .groupBy("row", "item_id")
        .agg(F.max_by(measures, F.struct(F.coalesce("consistent", F.lit(1.0)), "coverage", "slots")).alias("best"))
        .select("row", "item_id", "best.*")
    )


def contaminated(matches: DataFrame, min_consistent: float = MIN_CONSISTENT) -> DataFrame:
    """The matches whose slots are filled consistently, or that have none."""
    return matches.where(F.coalesce("consistent", F.lit(1.0)) >= min_consistent)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage.

    Null and empty texts stay.  Benchmark items with fewer than ``WINDOW``
    tokens count where they are found whole, and with their own values if they
    have fewer than ``MIN_WORDS`` plain words.  An empty benchmark removes
    nothing.  All columns pass through.
    """
    found = stored(contaminated(benchmark_matches(docs, benchmark)).select("row").distinct(), "contaminated")
    rows = docs.select(packed_rows(docs).alias("kept"), row_key().alias("row"))
    return rows.join(bounded_broadcast(found), "row", "left_anti").select("kept.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and how much of it was found."""
    matches = benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return contaminated(matches).select(
        F.col("row.doc_id").alias("doc_id"), "item_id", "coverage", "slots", "consistent"
    )
