"""Quality classifier by co-training a content view and a metadata view.

One classifier sees only the text (character sequences, layout, compressed
size), the other only the record around it (source, language, stated length).  Each round, both label the unlabelled documents they are surest of,
and these labels train the other one.  The two are then calibrated together
on labelled rows that neither was trained on.
"""

from __future__ import annotations

import pickle
import zlib
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlake.llm.common import measured_rows, read

# Largest number of labelled rows, and of unlabelled ones, that the classifiers are fitted on.
SAMPLE_ROWS = 12_000
ROUNDS = 4
SURE = 0.97
BINS = 256
# Numbers in the two views.
CONTENT, METADATA = BINS + 11, 42
# Rows that are weighed at once while fitting.
CHUNK = 2000


def content_view(data: np.ndarray, stored: int) -> np.ndarray:
    """How a text is written: frequencies of hashed three-byte sequences, kinds of characters, lines, compressed size."""
    view = np.zeros(CONTENT, "float32")
    n, counts = max(1, len(data)), np.bincount(data, minlength=256)
    view[BINS + 2 :] = [
        np.log1p(counts[10]),
        np.log1p(n / (counts[10] + 1)),
        counts[32] / n,
        counts[48:58].sum() / n,
        counts[65:91].sum() / n,
        (counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()) / n,
        stored / n,
        min(1.0, stored / n) ** 2,
        np.log1p(stored),
    ]
    if len(data) >= 3:
        wide = data.astype("uint16")
        hashed = (wide[:-2] * 961 + wide[1:-1] * 31 + wide[2:]) & (BINS - 1)
        share = np.bincount(hashed, minlength=BINS) / len(hashed)
        view[: BINS + 2] = [*np.sqrt(share), np.square(share).sum(), share.max()]
    return view


def metadata_view(lang: str | None, source: str | None, n_chars: int | None) -> np.ndarray:
    """What the record says without its text: hashed language and source, and the length it states."""
    view = np.zeros(METADATA, "float32")
    view[zlib.crc32(str(lang).encode()) % 8] = 1
    view[8 + zlib.crc32(str(source).encode()) % 16] = 1
    view[24] = n_chars is None
    size = np.log2(1 + max(0, n_chars or 0))
    view[25] = size
    # Lengths in steps of a power of two, so that short and long records may both stand out.
    view[26 + min(15, int(size))] = 1
    return view


def views(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    names = {field.name for field in rows.type}
    column = lambda name: rows.field(name).to_pylist() if name in names else [None] * len(rows)
    packer = zstandard.ZstdCompressor(level=1)
    content, metadata = [], []
    for text, lang, source, n_chars in zip(column("text"), column("lang"), column("source"), column("n_chars")):
        raw = (text or "").encode("utf-8", "replace")
        data = np.frombuffer(raw, "uint8")
        content.append(content_view(data, len(packer.compress(raw))))
        metadata.append(metadata_view(lang, source, n_chars))
    return np.array(content).reshape(len(rows), -1), np.array(metadata).reshape(len(rows), -1)


@dataclass
class Logistic:
    """Ridge logistic regression on standardised columns, fitted by Newton steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 3.0, steps: int = 8) -> Logistic:
        mean, scale = x.mean(0, dtype="float64"), x.std(0, dtype="float64") + 1e-6
        penalty = np.full(x.shape[1] + 1, ridge)
        penalty[-1] = 1e-3
        weights = np.zeros(len(penalty))
        for _ in range(steps):
            slope, curve = penalty * weights, np.diag(penalty)
            for start in range(0, len(x), CHUNK):
                part = slice(start, start + CHUNK)
                z = np.column_stack([(x[part] - mean) / scale, np.ones(len(x[part]))])
                p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
                slope += z.T @ (p - y[part])
                curve += (z * (p * (1 - p) + 1e-6)[:, None]).T @ z
            weights -= np.linalg.solve(curve, slope)
        return cls(mean, scale, weights)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(((x - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1], -30, 30)


@dataclass
class CoTrained:
    """The two view classifiers and the calibration of their sum; without views, a constant."""

    views: tuple[Logistic, Logistic] | None
    combined: Logistic | None
    constant: float = 0.5

    @classmethod
    def of(cls, views, combined, constant: float) -> CoTrained:
        """The model whose numbers are given."""
        return cls(views and tuple(Logistic(*one) for one in views), combined and Logistic(*combined), constant)

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        if self.views is None:
            return np.full(len(content), self.constant)
        logits = np.column_stack([self.views[0].logit(content), self.views[1].logit(metadata)])
        return 1 / (1 + np.exp(-self.combined.logit(logits)))


def co_train(content: np.ndarray, metadata: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS) -> CoTrained:
    """Fit both views; ``labels`` are 0 or 1, and -1 for unlabelled rows."""
    known = np.flatnonzero(labels >= 0)
    counts = np.bincount(labels[known], minlength=2)
    if counts.min() < 5:
        return CoTrained(None, None, float((counts[1] + 1) / (counts.sum() + 2)))
    held_out = known[::5]
    pool = np.flatnonzero(labels < 0)
    both = (content, metadata)
    # What each view is trained on: -1 for rows it has no label for.
    seen = [labels.copy(), labels.copy()]
    for one in seen:
        one[held_out] = -1
    fitted = [Logistic.fit(x[y >= 0], y[y >= 0]) for x, y in zip(both, seen)]
    for turn in range(1, rounds):
        for view in (0, 1):
            p = 1 / (1 + np.exp(-fitted[view].logit(both[view][pool])))
            for label, sure in ((1, p), (0, 1 - p)):
                share = counts[label] / counts.sum()
                most = int(len(pool) * share * turn / rounds)
                best = np.argsort(-sure, kind="stable")[:most]
                seen[1 - view][pool[best[sure[best] >= SURE]]] = label
        fitted = [Logistic.fit(x[y >= 0], y[y >= 0]) for x, y in zip(both, seen)]
    logits = np.column_stack([model.logit(x[held_out]) for model, x in zip(fitted, both)])
    return CoTrained((fitted[0], fitted[1]), Logistic.fit(logits, labels[held_out], ridge=1.0))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> CoTrained:
    """Co-train on at most ``sample_rows`` labelled and as many unlabelled documents.

    Both samples are the rows that come first by a hash of their id.
    """
    by_hash = F.xxhash64("doc_id")
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    unknown = docs.select("doc_id").join(known, "doc_id", "left_anti").select("doc_id", F.lit(-1).alias("label"))
    sample = known.orderBy(by_hash, "label").limit(sample_rows).union(unknown.orderBy(by_hash).limit(sample_rows))
    columns = [name for name in ("text", "lang", "source", "n_chars") if name in docs.columns]

    def measure(batches):
        for batch in batches:
            content, metadata = views(pa.StructArray.from_arrays(batch.columns, names=batch.schema.names))
            packed = [pa.array([row.tobytes() for row in view], pa.binary()) for view in (content, metadata)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *packed], names=["label", "content", "metadata"])

    def fit(batches):
        tables = [pa.Table.from_batches([batch]) for batch in batches]
        if not tables:
            return
        found = pa.concat_tables(tables)
        content, metadata = (
            np.frombuffer(b"".join(found[name].to_pylist()), "float32").reshape(-1, width)
            for name, width in (("content", CONTENT), ("metadata", METADATA))
        )
        # In a fixed order, so that the fit does not depend on which task ends first.
        order = np.lexsort((np.asarray(found["label"]), [zlib.crc32(row.tobytes()) for row in content]))
        model = co_train(content[order], metadata[order], np.asarray(found["label"], "int64")[order])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(astuple(model))], pa.binary())], names=["model"])

    joined = docs.select("doc_id", *columns).join(F.broadcast(sample), "doc_id").select("label", *columns)
    measured = joined.mapInArrow(measure, "label int, content binary, metadata binary")
    # One task fits the bounded sample; only the model comes back.
    fitted = measured.repartition(1).mapInArrow(fit, "model binary").first()
    return CoTrained.of(*pickle.loads(fitted["model"])) if fitted else CoTrained(None, None)


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with ``quality_score``, the probability (0 to 1) that a document is of good quality.

    Reads doc_id and text, and lang, source and n_chars where present; any of
    them may be null.  Null texts count as empty.  With fewer than five labels
    of a kind, every document gets the share of good labels as its score.
    """
    model = fit_quality(docs, labels, sample_rows)
    added = StructType([StructField("quality_score", DoubleType())])
    return measured_rows(docs, lambda rows: [pa.array(model.score(*views(rows)), pa.float64())], added)


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a quality score of at least ``threshold``, with their own columns."""
    packed = docs.select(F.struct("*").alias("row"), *[c for c in ("doc_id", "text", "lang", "source", "n_chars") if c in docs.columns])
    return score_quality(packed, labels).where(F.col("quality_score") >= threshold).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    scored = score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("good"))
