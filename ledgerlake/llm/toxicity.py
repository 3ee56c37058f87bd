"""Toxicity scores of texts whose words may be disguised.

Disguise is read as noise on a channel: digits and symbols for letters,
letters apart from each other, letters repeated.  A Viterbi search finds the
letters that a character language model of the corpus holds most likely.  The
restored words are then scored by how much more often they, or their
beginnings, occur in toxic than in other documents.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlake.llm.common import measured_rows, read, stored
from ledgerlake.llm.quality import Logistic

# Largest number of toxic, and of other, labelled documents that the word scores are learnt from.
SAMPLE_ROWS = 6_000
STEM_LENGTHS = range(3, 9)
REMEMBERED_WORDS = 300_000

# Letters that a digit or symbol may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c", "¡": "i",
}
# Longest piece of a word that was cut up by spaces, and stretches of such pieces.
PIECE = 4
PIECES = re.compile(rf"(?<!\S)\S{{1,{PIECE}}}(?:\s+\S{{1,{PIECE}}})+(?!\S)")
# A short word that this share of documents holds is no piece of a longer one.
COMMON_SHARE = 1 / 500
EDGES = ".,;:?\"'()[]{}<>*_-#%&"
REPEATED = re.compile(r"(.)\1")

# The model knows 64 signs: 0 for anything but a letter, a to z, and the rest for other letters.
SIGNS = 64
LETTERS = np.zeros(0x110000, "uint8")
for code in range(0x250):
    if chr(code).isalpha():
        LETTERS[code] = code - 96 if 97 <= code <= 122 else 27 + code % 37
LETTERS[0x250:] = 27


def sign(letter: str) -> int:
    return int(LETTERS[ord(letter)])


def letter_counts(docs: DataFrame) -> np.ndarray:
    """Counts of letter triples over all texts; the table has a fixed size."""

    def count(batches):
        total = np.zeros(SIGNS**3, "int64")
        for batch in batches:
            texts = batch.column(0)
            for start in range(0, len(texts), 100):
                joined = " ".join(text or "" for text in texts[start : start + 100].to_pylist()).lower()
                signs = LETTERS[np.frombuffer(joined.encode("utf-32-le", "replace"), "uint32")].astype("int32")
                if len(signs) > 2:
                    triples = (signs[:-2] * SIGNS + signs[1:-1]) * SIGNS + signs[2:]
                    total += np.bincount(triples, minlength=SIGNS**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["triple", "n"])

    counts = docs.select("text").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    table = np.zeros(SIGNS**3)
    found = counts.toPandas()
    table[found["triple"]] = found["n"]
    return table.reshape(SIGNS, SIGNS, SIGNS)


@dataclass
class Restorer:
    """Viterbi decoder of disguised words under a letter model.

    Each character of the noisy text offers steps: the letters that it may
    stand for, or being noise, which a sign between letters, a repeated letter
    and a space may be.  ``common`` holds short words that need no decoding.
    """

    cost: np.ndarray
    common: frozenset[str] = frozenset()
    # Costs of noise, as negative log odds: a sign in a word, a space in a word, one
    # doubled letter, and a repeated letter among several.
    sign_dropped: float = 0.0
    space_dropped: float = 2.0
    double_dropped: float = 3.0
    repeat_dropped: float = 1.0
    known: dict[str, str] = field(default_factory=dict)

    @classmethod
    def fit(cls, counts: np.ndarray) -> Restorer:
        smoothed = counts + 0.5
        return cls(-np.log(smoothed / smoothed.sum(2, keepdims=True)).astype("float32"))

    def decode(self, noisy: str) -> str:
        """The likeliest letters and spaces behind ``noisy``, in time that grows with its length."""
        repeated = self.double_dropped if len(REPEATED.findall(noisy)) == 1 else self.repeat_dropped
        # Per last two signs the least cost and the letters so far, the last one first.
        states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for at, char in enumerate(noisy):
            letters = char if char.isalpha() or char == " " else LOOKALIKES.get(char, "")
            if char == " ":
                noise = self.space_dropped
            elif not letters:
                noise = self.sign_dropped
            elif not char.isalnum():
                # An exclamation mark may be an i or just that.
                noise = self.repeat_dropped
            else:
                # The third letter in a row is surely noise.
                noise = 0.0 if noisy[max(at - 2, 0) : at] == char * 2 else repeated if at and noisy[at - 1] == char else None
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, done) in states.items():
                steps = [((b, sign(x)), cost + float(self.cost[a, b, sign(x)]), (done, x)) for x in letters]
                if noise is not None:
                    steps.append(((a, b), cost + noise, done))
                for state, now, text in steps:
                    if state not in following or now < following[state][0]:
                        following[state] = (now, text)
            states = following
        ends = [(cost + float(self.cost[a, b, 0]), state) for state, (cost, _) in states.items() for a, b in [state]]
        found, rest = [], states[min(ends)[1]][1]
        while rest:
            rest, letter = rest
            found.append(letter)
        return "".join(reversed(found))

    def restored(self, token: str) -> str:
        """A token in plain letters; undisguised ones only lose signs at their edges."""
        if token not in self.known:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            plain = token.strip(EDGES)
            if plain.isalpha():
                word = self.decode(plain) if REPEATED.search(plain) else plain
            else:
                letters = sum(map(str.isalpha, plain))
                word = self.decode(token.strip(".,;:?\"'")) if letters and 2 * letters >= len(plain) - 2 else ""
            self.known[token] = word
        return self.known[token]

    def joined(self, text: str) -> set[str]:
        """Words that spaces had cut into pieces of at most ``PIECE`` characters."""
        found = set()
        for pieces in PIECES.findall(text):
            parts = pieces.split()
            if any(part.isalpha() and part not in self.common for part in parts):
                found.update(word for word in self.decode(" ".join(parts)).split() if word not in parts)
        return found

    def words(self, text: str) -> set[str]:
        """Distinct tokens of a text and the words that spaces had cut up."""
        text = text.lower()
        return {*text.split(), *self.joined(text)}


def stems(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in STEM_LENGTHS if n < len(word))]


@dataclass
class ToxicWords:
    """Counts of words and stems in toxic and other documents, and the fit of their evidence."""

    restorer: Restorer
    counts: dict[str, tuple[int, int]]
    toxic: int
    other: int
    fit: Logistic | None = None
    constant: float = 0.0
    known: dict[str, float] = field(default_factory=dict)

    def odds(self, toxic: int, other: int) -> float:
        """Log odds of a document being toxic that holds a word so counted, weighed by how sure that is."""
        if toxic <= 0:
            return 0.0
        odds = np.log((toxic + 0.1) / (self.toxic + 1)) - np.log((other + 0.5) / (self.other + 1))
        return float(max(0.0, odds * toxic / (toxic + 2)))

    def evidence(self, text: str | None, toxic: int | None = None) -> list[float]:
        """The three strongest words of a text and their sum; ``toxic`` takes out the text's own share in the counts."""
        tokens = self.restorer.words(text or "")
        if toxic is None:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            found = [self.known[x] if x in self.known else self.remember(x) for x in tokens]
        else:
            held = [[x for x in stems(self.restorer.restored(token)) if x in self.counts] for token in tokens]
            own = Counter(x for one in held for x in one)
            left = lambda x: (self.counts[x][0] - own[x] * toxic, self.counts[x][1] - own[x] * (1 - toxic))
            found = [max((self.odds(*left(x)) for x in one), default=0.0) for one in held]
        top = sorted((x for x in found if x > 1.0), reverse=True)[:3]
        return [*top, *[0.0] * (3 - len(top)), sum(top)]

    def remember(self, token: str) -> float:
        word = self.restorer.restored(token)
        value = max((self.odds(*self.counts[x]) for x in stems(word) if x in self.counts), default=0.0)
        self.known[token] = value
        return value

    def score(self, texts: list[str | None]) -> np.ndarray:
        if self.fit is None or not texts:
            return np.full(len(texts), self.constant)
        return 1 / (1 + np.exp(-self.fit.logit(np.array([self.evidence(text) for text in texts]))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicWords:
    """Learn from at most ``sample_rows`` toxic and as many other documents, the first by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1).  The letter model counts all of ``docs``.
    """
    restorer = Restorer.fit(letter_counts(docs))
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    by_hash = F.xxhash64("doc_id")
    sample = known.where("toxic = 1").orderBy(by_hash).limit(sample_rows)
    sample = sample.union(known.where("toxic = 0").orderBy(by_hash).limit(sample_rows))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text"), "toxic-sample")

    # Short words that many documents hold; their number is bounded by the share.
    tokens = F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word")
    short = sample.where("toxic = 0").select(tokens).where(F.length("word").between(1, PIECE)).groupBy("word").count()
    least = max(2.0, COMMON_SHARE * sample.where("toxic = 0").count())
    restorer.common = frozenset(row["word"] for row in short.where(F.col("count") >= least).collect())

    def split(batches):
        for batch in batches:
            words = [[x for x in map(restorer.restored, restorer.words(text or "")) if x] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(words, pa.list_(pa.string()))], names=["toxic", "words"])

    words = sample.mapInArrow(split, "toxic int, words array<string>").select("toxic", F.explode("words").alias("word"))
    both = [F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")]
    words = words.groupBy("word").agg(*both)
    cut = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("-"))) for n in STEM_LENGTHS]
    pieces = words.select(F.explode(F.array_compact(F.array("word", *cut))).alias("piece"), "toxic", "other")
    totals = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if min(toxic, other) < 5:
        return ToxicWords(restorer, {}, toxic, other, constant=(toxic + 1) / (toxic + other + 2))
    summed = pieces.groupBy("piece").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # Pieces of the bounded sample that speak for toxicity at least three to one.
    telling = summed.where((F.col("toxic") >= 2) & (F.col("toxic") * other >= 3 * F.col("other") * toxic)).toPandas()
    counts = dict(zip(telling["piece"], zip(telling["toxic"].tolist(), telling["other"].tolist())))
    model = ToxicWords(restorer, counts, toxic, other)

    def weigh(batches):
        for batch in batches:
            pairs = zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist())
            rows = [model.evidence(text, label) for text, label in pairs]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.list_(pa.float64()))], names=["toxic", "evidence"])

    found = sample.mapInArrow(weigh, "toxic int, evidence array<double>").collect()
    # In a fixed order, so that sums do not depend on which task ends first.
    weighed = np.array(sorted((row["toxic"], *row["evidence"]) for row in found))
    model.fit = Logistic.fit(weighed[:, 1:], weighed[:, 0], ridge=1.0)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with ``toxicity``, the probability (0 to 1) that a text is toxic.

    Only the text is scored, null as an empty one.  With fewer than five
    labels of a kind every row gets the same score.  Other columns pass through.
    """
    model = fit_toxicity(docs, labels, sample_rows)
    added = StructType([StructField("toxicity", DoubleType())])
    return measured_rows(docs, lambda rows: [pa.array(model.score(rows.field("text").to_pylist()), pa.float64())], added)


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """Whether a document belongs to the part kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fifth."""
    labels = read(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(read(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
