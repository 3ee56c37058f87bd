"""Near-duplicate documents by BagMinHash over bags of word sequences.

A text is the bag of its five-word sequences, each weighed by how often it
occurs.  Every sequence owns a random process over the weight axis; the
signature keeps the earliest point per component below the weights.  Two
signatures agree in a component with a probability equal to the weighted
Jaccard similarity of the bags.  Documents that agree in a whole band of
components are compared word by word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import components, packed_rows, read, stored
from ledgerlake.operators.sizing import bounded_broadcast

WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 26
ROWS = 7
COMPONENTS = BANDS * ROWS
# Members of one band bucket that are compared by signature in one task.
BLOCK = 1000
# Pairs of two groups whose texts are compared before the rest of their pairs.
FIRST = 3


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words begin."""
    lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    words = lists.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(word) if word else 0 for word in words.dictionary.to_pylist()], "uint64")
    codes = hashes[words.indices.to_numpy()] if len(words) else np.zeros(0, "uint64")
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), counts)[codes != 0]
    return codes[codes != 0], np.searchsorted(owner, np.arange(len(texts) + 1))


def word_sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, sequence, times) of every distinct word sequence; shorter texts are one sequence."""
    words, begins = word_hashes(texts)
    lengths = np.diff(begins)
    counts = np.where(lengths > 0, np.maximum(lengths - WORDS + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    first = begins[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    padded = np.concatenate([words, np.zeros(WORDS, "uint64")])
    hashed = np.zeros(len(owner), "uint64")
    for k in range(WORDS):
        inside = first + k < begins[owner + 1]
        hashed = mix(hashed * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, padded[first + k], np.uint64(k + 1)))
    order = np.lexsort((hashed, owner))
    owner, hashed = owner[order], hashed[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashed[1:] != hashed[:-1])
    at = np.flatnonzero(new)
    return owner[at], hashed[at], np.diff(np.append(at, len(owner)))


def signatures(texts: pa.Array) -> np.ndarray:
    """One BagMinHash signature per text (zeros for texts without words).

    The weight axis is cut at the powers of two, each part with a random
    process of its own whose rate is the length of the part.  A point counts
    for a sequence when it lies below the sequence's weight.  Points come in
    order of time, so a process ends once it is later than all components.
    """
    owner, sequence, times = word_sequences(texts)
    earliest = np.full((len(texts), COMPONENTS), np.inf)
    marks = np.zeros((len(texts), COMPONENTS), "uint32")
    flat_time, flat_mark = earliest.reshape(-1), marks.reshape(-1)
    low, high = 0, 1
    while (times > low).any():
        # The part [low, high) of the axis, for sequences that reach into it.
        live = np.flatnonzero(times > low)
        text, weight = owner[live], times[live]
        seed = mix(sequence[live] + np.uint64(high * 0xD1342543DE82EF95 % 2**64))
        now, drawn = np.zeros(len(live)), 0
        while len(text):
            burst = int(min(64, max(1, 20_000 // len(text))))
            turns = np.arange(drawn, drawn + burst, dtype="uint64") * np.uint64(0x9E3779B97F4A7C15)
            state = mix(seed[:, None] + turns)
            gaps = -np.log(((state >> np.uint64(12)).astype("float64") + 0.5) / 2.0**52) / (high - low)
            when = now[:, None] + np.cumsum(gaps, axis=1)
            detail = mix(state)
            level = low + ((detail >> np.uint64(40)) % np.uint64(high - low)).astype("int64")
            place = text[:, None] * COMPONENTS + ((detail & np.uint64(0xFFFFFF)) % np.uint64(COMPONENTS)).astype("int64")
            better = np.nonzero((level < weight[:, None]) & (when < flat_time[place]))
            order = np.argsort(-when[better], kind="stable")
            # Later assignments win, and the earliest points come last.
            at = place[better][order]
            flat_time[at] = when[better][order]
            flat_mark[at] = (detail[better][order] >> np.uint64(24)).astype("uint32")
            now, drawn = when[:, -1], drawn + burst
            go_on = now < earliest.max(axis=1)[text]
            text, weight, seed, now = text[go_on], weight[go_on], seed[go_on], now[go_on]
        low, high = high, 2 * high
    return marks


class Bags:
    """The bags of word sequences of some texts."""

    def __init__(self, texts: pa.Array):
        owner, self.sequence, self.times = word_sequences(texts)
        self.begins = np.searchsorted(owner, np.arange(len(texts) + 1))

    def similarity(self, a: int, b: int) -> float:
        """Weighted Jaccard similarity of the bags of two texts."""
        a, b = (slice(self.begins[k], self.begins[k + 1]) for k in (a, b))
        _, in_a, in_b = np.intersect1d(self.sequence[a], self.sequence[b], assume_unique=True, return_indices=True)
        shared = np.minimum(self.times[a][in_a], self.times[b][in_b]).sum()
        return shared / max(1, self.times[a].sum() + self.times[b].sum() - shared)


def similarities(texts_a: pa.Array, texts_b: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the bags of word sequences of paired texts."""
    texts = pa.concat_arrays([texts_a, texts_b]).dictionary_encode()
    bags = Bags(texts.dictionary)
    return np.array([bags.similarity(a, b) for a, b in texts.indices.to_numpy().reshape(2, -1).T], "float64")


def signed(docs: DataFrame) -> DataFrame:
    """(id, digest, signature, bands) of every document that has words."""

    def sign(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column("text").cast(pa.string())
                marks = signatures(texts)
                bands = mix(marks.reshape(-1, BANDS, ROWS).astype("uint64") + np.arange(1, ROWS + 1, dtype="uint64") * np.uint64(2**32))
                keys = mix(bands.sum(axis=2, dtype="uint64") + np.arange(BANDS, dtype="uint64")).view("int64")
                short = (marks & 0xFF).astype("uint8")
                found = np.flatnonzero(marks.any(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id").take(pa.array(found)),
                        part.column("digest").take(pa.array(found)),
                        pa.array([short[k].tobytes() for k in found], pa.binary()),
                        pa.array(list(keys[found]), pa.list_(pa.int64())),
                    ],
                    names=["id", "digest", "signature", "bands"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.md5("text").alias("digest"), "text")
    return texts.where("id is not null").mapInArrow(sign, "id long, digest string, signature binary, bands array<long>")


def verified(pairs: DataFrame, texts: DataFrame, job: str) -> DataFrame:
    """The pairs (a, b) with their similarity, compared by their whole texts."""

    def compare(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = similarities(*(part.column(name).cast(pa.string()) for name in ("text_a", "text_b")))
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(found)], names=["a", "b", "similarity"])

    pairs = stored(pairs, job)
    ids = stored(pairs.select("a").union(pairs.select("b")).distinct().toDF("id"), f"{job}-ids")
    needed = texts.join(bounded_broadcast(ids), "id", "left_semi")
    needed = stored(needed.groupBy("id").agg(F.min("text").alias("text")), f"{job}-texts")
    named = lambda side: needed.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}"))
    joined = pairs.join(named("b"), "b").join(named("a"), "a").select("a", "b", "text_a", "text_b")
    # The work is in the comparison, not in the size of the pairs.
    joined = joined.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return joined.mapInArrow(compare, "a long, b long, similarity double")


def close_pairs(rows: pd.DataFrame, min_agreement: float) -> pd.DataFrame:
    """Pairs (a, b) of rows of different groups in one block whose signatures agree enough, best first.

    Documents that share several buckets are paired in the bucket of their first common band only.
    """
    marks = np.frombuffer(b"".join(rows["signature"]), "uint8").reshape(len(rows), COMPONENTS)
    bands, bucket = np.stack(rows["bands"].to_numpy()), rows["bucket"].iloc[0]
    groups, blocks = rows["group"].to_numpy(), rows["block"].to_numpy()
    one_block = rows["i"].iloc[0] == rows["j"].iloc[0]
    found = [np.zeros((3, 0))]
    for at in range(len(rows) - 1):
        agreement = (marks[at + 1 :] == marks[at]).mean(axis=1)
        near = (agreement >= min_agreement) & (groups[at + 1 :] != groups[at])
        near = np.flatnonzero(near & (one_block | (blocks[at + 1 :] != blocks[at])))
        first = (bands[near + at + 1] == bands[at]).argmax(axis=1)
        near = near[bands[at][first] == bucket]
        found.append(np.stack([np.full(len(near), at), near + at + 1, agreement[near]]))
    a, b, agreement = np.concatenate(found, axis=1)
    order = np.lexsort((b, a, -agreement))
    return pd.DataFrame({"a": a[order].astype("int64"), "b": b[order].astype("int64")})


def close_in_block(rows: pd.DataFrame, min_agreement: float) -> pd.DataFrame:
    """The best close pairs (a, b) of every two groups in one block, and a row without b per member of the others."""
    rows = rows.sort_values("id", ignore_index=True)
    pairs, groups, ids = close_pairs(rows, min_agreement), rows["group"].to_numpy(), rows["id"].to_numpy()
    sides = np.sort(np.stack([groups[pairs["a"]], groups[pairs["b"]]]), axis=0)
    best = (pairs.groupby([sides[0], sides[1]]).cumcount() < FIRST).to_numpy()
    waiting = np.unique(pairs[~best].to_numpy())
    found = pd.DataFrame({"a": ids[pairs["a"][best]], "b": ids[pairs["b"][best]]}, dtype="Int64")
    found = pd.concat([found, pd.DataFrame({"a": ids[waiting], "b": pd.NA}, dtype="Int64")], ignore_index=True)
    found["block"] = np.append(np.zeros(best.sum(), "int32"), rows["block"].to_numpy()[waiting])
    return found.assign(**{name: rows[name].iloc[0] for name in ("bucket", "i", "j")})


def links_in_block(rows: pd.DataFrame, min_agreement: float, min_similarity: float) -> pd.DataFrame:
    """Links (a, b) that tie the groups of one block together, found by comparing texts.

    Every close pair is compared unless its groups are tied by then.
    """
    rows = rows.sort_values("id", ignore_index=True)
    ids, (groups, names) = rows["id"].to_numpy(), pd.factorize(rows["group"])
    bags, root, links = Bags(pa.array(rows["text"], pa.string())), list(range(len(names))), []

    def top(group: int) -> int:
        while root[group] != group:
            root[group] = group = root[root[group]]
        return group

    for a, b in close_pairs(rows, min_agreement).itertuples(index=False):
        one, other = top(groups[a]), top(groups[b])
        if one != other and bags.similarity(a, b) >= min_similarity:
            root[one] = other
            links.append((ids[a], ids[b]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicate_links(signatures: DataFrame, texts: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Links (a, b) between different texts that tie together all pairs found similar.

    Every bucket of a band is first compared with its leader, the member with
    the smallest id, so a group of any size costs one comparison a member.
    Distance is a metric: what lies too far from the leader cannot be linked
    to what lies near it.  Only members of different groups that this leaves
    open are compared with each other, by signature and in blocks of bounded size, before their
    texts are.  The best pairs of two groups come first; the others are
    compared only where these leave the groups apart.
    """
    entries = signatures.select("id", F.explode("bands").alias("bucket"))
    leaders = entries.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("members"))
    leaders = stored(leaders.where("members > 1"), "band-leaders")
    tied = stored(entries.join(bounded_broadcast(leaders), "bucket").where("id <> leader"), "band-members")
    pairs = tied.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    compared = stored(verified(pairs, texts, "leader-pairs"), "leader-similarities")

    links = compared.where(F.col("similarity") >= min_similarity).select("a", "b")
    groups = components(links, "leader-groups")
    held = tied.join(compared.withColumnsRenamed({"a": "leader", "b": "id"}), ["leader", "id"])
    for member in ("leader", "id"):
        group = groups.select(F.col("node").alias(member), F.col("component").alias(f"{member}_group"))
        held = held.join(group, member, "left").withColumn(f"{member}_group", F.coalesce(f"{member}_group", member))
    held = stored(held, "band-groups")
    far = F.col("id_group") != F.col("leader_group")
    left = held.groupBy("bucket").agg(F.max(F.when(far, F.col("similarity"))).alias("nearest")).where("nearest is not null")
    reach = F.col("similarity") <= F.col("nearest") + (1 - min_similarity)
    open_members = stored(
        held.join(bounded_broadcast(left), "bucket")
        .where(far | reach)
        .select("bucket", "id", F.col("id_group").alias("group"), F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")),
        "open-members",
    )
    mixed = open_members.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most"))
    open_members = (
        open_members.join(bounded_broadcast(mixed.where("least < most").select("bucket")), "bucket")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", "id", "group", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .join(signatures.select("id", "signature", "bands"), "id")
    )
    # The share of equal components scatters around the similarity; 2.5 deviations below it still count.
    min_agreement = min_similarity - 2.5 * (min_similarity * (1 - min_similarity) / COMPONENTS) ** 0.5
    tasks = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    close = open_members.repartition(tasks, "bucket", "i", "j").groupBy("bucket", "i", "j").applyInPandas(
        lambda rows: close_in_block(rows, min_agreement), "a long, b long, block int, bucket long, i int, j int"
    )
    close = stored(close, "close-members")
    best = close.where("b is not null").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    further = verified(best, texts, "open-pairs")
    links = stored(links.union(further.where(F.col("similarity") >= min_similarity).select("a", "b")), "first-links")

    waiting = close.where("b is null").select(F.col("a").alias("id"), "bucket", "block", "i", "j")
    if waiting.isEmpty():
        return links
    groups = components(links, "first-groups").toDF("id", "group")
    waiting = stored(waiting.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id")), "waiting-members")
    mixed = waiting.groupBy("bucket", "i", "j").agg(F.min("group").alias("least"), F.max("group").alias("most"))
    mixed = mixed.where("least < most").select("bucket", "i", "j")
    waiting = stored(waiting.join(bounded_broadcast(mixed), ["bucket", "i", "j"]), "apart-members")
    needed = texts.join(bounded_broadcast(waiting.select("id").distinct()), "id", "left_semi")
    needed = needed.groupBy("id").agg(F.min("text").alias("text"))
    waiting = waiting.join(signatures.select("id", "signature", "bands"), "id").join(needed, "id")
    rest = waiting.repartition(tasks, "bucket", "i", "j").groupBy("bucket", "i", "j").applyInPandas(
        lambda rows: links_in_block(rows, min_agreement, min_similarity), "a long, b long"
    )
    return links.union(rest)


def near_duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, class_id, kept): the class of every document, named by its smallest id, which is kept.

    Documents are in one class when links of similar texts connect them.  Null
    and empty texts, and rows without an id, are in a class of their own.
    Ids are whole numbers; rows that share one are one document.
    """
    found = stored(signed(docs.select("doc_id", "text")), "signatures")
    # Equal texts take part once.
    distinct = found.groupBy("digest").agg(
        F.min("id").alias("id"), F.any_value("signature").alias("signature"), F.any_value("bands").alias("bands")
    )
    distinct = stored(distinct, "distinct-texts")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    classes = components(near_duplicate_links(distinct, texts, min_similarity), "near-duplicates")
    firsts = distinct.select("digest", F.col("id").alias("node")).join(classes, "node", "left")
    members = found.select("id", "digest").join(
        firsts.select("digest", F.coalesce("component", "node").alias("class_id")), "digest"
    )
    members = members.groupBy("id").agg(F.min("class_id").alias("class_id"))
    every = docs.select("doc_id", F.col("doc_id").cast("long").alias("id")).join(members, "id", "left")
    every = every.select("doc_id", F.coalesce("class_id", "id").alias("class_id"))
    return every.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with one document left of each class; all columns pass through."""
    dropped = near_duplicate_classes(docs, min_similarity).where("not kept").select(F.col("doc_id").alias("id"))
    dropped = stored(dropped.distinct(), "dropped-duplicates")
    rows = docs.select(packed_rows(docs).alias("row"), F.col("doc_id").alias("id"))
    return rows.join(bounded_broadcast(dropped), "id", "left_anti").select("row.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, folder, "documents"))
