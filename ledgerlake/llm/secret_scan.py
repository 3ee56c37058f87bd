"""Find secrets in texts: known forms by pattern, others by how badly they compress.

A string near a word like "key" or "auth" is measured by the bytes it adds to
the compressed text around it, with a dictionary of common identifiers at
hand.  Words, names and paths add little; random strings add nearly all of
their length, and those are reported.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerlake.llm.common import measured_rows, read

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "novel")

# Strings that may be secrets of unknown form, and words that make one likely near them.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(r"auth|bearer|credential|private|access|secret|token|pass|pwd|key|signature|session", re.IGNORECASE)
# What lies between two lines of one key, also in quotes or with escaped line ends.
NEXT_LINE = re.compile(r"""["'+,\x20\t]*(?:\\n)?["'+,\x20\t]*\r?\n["'>#*\x20\t]*""")
# Characters before and after a string that are searched for such a word, and that the string is measured against.
CONTEXT = 200
# Longest gap between two lines of one key.
GAP = 64
MIN_NOVELTY = 0.7
# Strings without digits are mostly names made up of words, which add less than random letters.
MIN_NOVELTY_OF_LETTERS = 0.85

LEVEL = 9
# Length from which the compressor also writes single characters in fewer bits.
PACKED = 64

# Identifiers that code and settings are full of; the compressor starts out knowing them.
IDENTIFIERS = """
access_token refresh_token client_id client_secret api_key public_key private_key secret_key session_id user_id
username password authorization bearer credentials signature certificate configuration application environment
connection database_url endpoint_url redirect_uri content_type application/json multipart/form-data charset=utf-8
function return import export default const class public static void string integer boolean undefined null true
self request response headers timeout retries version description example placeholder changeme your_key_here
abstract default factory manager service provider controller repository framework security settings register
account customer message notification preference transaction registration validation internal international
http https www example.com localhost 127.0.0.1 /usr/local/bin /etc/ssl/certs /var/log abcdefghijklmnopqrstuvwxyz
ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000 11111111 xxxxxxxxxxxxxxxx ----------------
"""


class Novelty:
    """How much of a string is new to a compressor that knows common identifiers and the text around it."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        self.identifiers = identifiers

    def __call__(self, around: str, string: str) -> float:
        """The bytes that the string adds when compressed, as a share of what a random one would add."""
        # A secret that is repeated nearby is no less of one.
        around = around.replace(string, "")
        if not any(char.isdigit() for char in string):
            # Names differ from the words they are made of in letter case.
            around, string = around.lower(), string.lower()
        known = zstandard.ZstdCompressionDict(
            (self.identifiers + around).encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)
        # A known beginning makes sure that small gains are written out and not given up for plain text.
        start = self.identifiers[:PACKED].encode()
        added = len(packer.compress(start + string.encode())) - len(packer.compress(start))
        # Longer strings are also packed by the number of different characters in them.
        share = 1.0 if len(string) < PACKED else max(0.5, math.log2(len(set(string))) / 8)
        return added / (share * len(string))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of secrets of known form, by start and then kind."""
    lower = text.lower()
    spans = []
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def novel_spans(text: str, taken: list[tuple[int, int, int]], novelty: Novelty) -> list[tuple[int, int, int]]:
    """Strings near a sensitive word that hardly compress and overlap none of ``taken``, which is sorted.

    A line that follows a secret directly, as in a key of several lines, is
    near the same word, whatever found the line before it.
    """
    strings = [match.span() for match in CANDIDATE.finditer(text)]
    words = [match.span() for match in SENSITIVE.finditer(text)] if strings else []
    if not words and not taken:
        return []
    word_starts, taken_starts = [start for start, _ in words], [start for start, _, _ in taken]
    taken_ends = list(accumulate((end for _, _, end in taken), max))
    found = []
    for start, end in strings:
        earlier = bisect_left(taken_starts, end)
        last = taken_ends[earlier - 1] if earlier else -1
        if last > start:
            continue
        last = max(last, found[-1][2] if found else -1)
        goes_on = last >= 0 and start - last <= GAP and NEXT_LINE.fullmatch(text, last, start)
        if not goes_on:
            after = bisect_left(word_starts, end)
            near = after < len(words) and word_starts[after] <= end + CONTEXT
            # Words inside the string itself are no context.
            before = bisect_left(word_starts, start)
            near = near or (before > 0 and words[before - 1][1] > start - CONTEXT)
            if not near:
                continue
        string = text[start:end]
        least = MIN_NOVELTY if any(char.isdigit() for char in string) else MIN_NOVELTY_OF_LETTERS
        if novelty(text[max(0, start - CONTEXT) : start] + "\n" + text[end : end + CONTEXT], string) >= least:
            found.append((start, 3, end))
    return found


SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])


def find_secrets(docs: DataFrame, identifiers: str = IDENTIFIERS) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end of every secret, in order of start.

    Kinds are assign (a value set to a name like password), access (access key
    ids), hex (long hexadecimal strings) and novel (other strings that hardly
    compress).  Positions count code points, the end is exclusive.  Null and
    empty texts have none.  Other columns pass through.
    """
    novelty = Novelty(identifiers)

    def measure(rows: pa.StructArray) -> list[pa.Array]:
        found = []
        for text in rows.field("text").to_pylist():
            spans = pattern_spans(text or "")
            spans = sorted(spans + novel_spans(text or "", spans, novelty))
            found.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return [pa.array(found, pa.list_(kind))]

    return measured_rows(docs, measure, StructType([StructField("secrets", ArrayType(SPAN))]))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets by kind, a digest of those of known form, and all spans."""
    scanned = find_secrets(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    return scanned.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(joined(F.filter("secrets", lambda x: x["kind"] != "novel")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
        of_kind("novel").alias("n_novel"),
    )
