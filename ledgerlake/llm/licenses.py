"""Find license notices in texts by patience alignment with known notices.

Around every word that is characteristic of a notice, the text is aligned
with it: words that occur once on both sides are anchors, the longest chain of
anchors in the same order is kept, and the gaps between them are aligned in
the same way.  The share of the notice that is aligned is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from ledgerlake.llm.common import measured_rows, read

MIN_COVERAGE = 0.8

# Notices by SPDX identifier; "(named)" marks short mentions, and a plain name is used where there is no identifier.
# Words in braces tell a notice apart: the text must hold them, one after another.
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {{{name}}} as "
    "published by the Free Software Foundation, either {{version {version}}} of the License, or (at your option) "
    "{{any later version}}."
)
GNU_LICENSES = {
    ("GPL", "2.0", "2"): "GNU General Public License",
    ("GPL", "3.0", "3"): "GNU General Public License",
    ("LGPL", "2.1", "2.1"): "GNU Lesser General Public License",
    ("LGPL", "3.0", "3"): "GNU Lesser General Public License",
    ("AGPL", "3.0", "3"): "GNU Affero General Public License",
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
BSD_START = (
    "{Redistribution and use in source and binary forms}, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
NOTICES = {
    "MIT": (
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "MIT (named)": "Released under the {MIT License}.",
    "ISC": (
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "ISC (named)": "Released under the {ISC License}.",
    "Apache-2.0": (
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "Apache-2.0 (named)": "Licensed under the {Apache License, Version 2.0}.",
    "BSD-2-Clause": BSD_START,
    "BSD-3-Clause": (
        BSD_START + " 3. {Neither the name of} the copyright holder nor the names of its contributors may be used to "
        "{endorse or promote products} derived from this software without specific prior written permission."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
    "All rights reserved": "All {rights reserved}.",
    **{
        f"{short}-{spdx}-or-later": GNU_NOTICE.format(name=name, version=version)
        for (short, spdx, version), name in GNU_LICENSES.items()
    },
    **{
        f"{short}-{spdx} (named)": f"This work is licensed under the {{{name}, version {version}}}."
        for (short, spdx, version), name in GNU_LICENSES.items()
    },
    **{
        f"CC-{short}-{version} (named)": f"Licensed under {{CC {short} {version}}}."
        for short in CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    },
    **{
        f"CC-{short}-{version}": (
            f"This work is licensed under a {{Creative Commons {name} {version}}} "
            f"{'International' if version == '4.0' else 'Unported'} License."
        )
        for short, name in CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    },
}

WORD = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")


def longest_chain(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, sorted by the first number, whose second numbers rise."""
    tops: list[int] = []
    piles: list[int] = []
    back: list[int | None] = []
    for at, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        back.append(piles[pile - 1] if pile else None)
        tops[pile : pile + 1] = [b]
        piles[pile : pile + 1] = [at]
    chain, at = [], piles[-1] if piles else None
    while at is not None:
        chain.append(pairs[at])
        at = back[at]
    return chain[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Positions of aligned words of ``a`` and ``b``, by patience alignment."""
    aligned, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            aligned.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            aligned.append((i_end, j_end))
        once = [Counter(a[i:i_end]), Counter(b[j:j_end])]
        place = {word: at for at, word in enumerate(b[j:j_end], j) if once[1][word] == 1}
        anchors = longest_chain([(at, place[w]) for at, w in enumerate(a[i:i_end], i) if w in place and once[0][w] == 1])
        if anchors:
            aligned += anchors
            edges = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]) if r > p + 1 and s > q + 1]
    return sorted(aligned)


class Notices:
    """Known notices, found through the word that begins what tells each apart.

    Of notices without such words, two rare ones serve instead, so that one
    altered word does not hide them.
    """

    def __init__(self, notices: dict[str, str]):
        self.words = {name: WORD.findall(text.lower()) for name, text in notices.items()}
        self.required = {name: [WORD.findall(x) for x in re.findall(r"\{(.*?)\}", text.lower())] for name, text in notices.items()}
        usual = Counter(word for words in self.words.values() for word in set(words))
        self.by_seed: dict[str, list[tuple[str, int]]] = defaultdict(list)
        for name, words in self.words.items():
            rare = sorted(dict.fromkeys(words), key=lambda word: (len(word) < 5, usual[word], -len(word)))[:2]
            for seed in [self.required[name][0][0]] if self.required[name] else rare:
                self.by_seed[seed].append((name, words.index(seed)))
        self.gate = re.compile("|".join(sorted(map(re.escape, self.by_seed), key=len, reverse=True)))

    def find(self, text: str, min_coverage: float) -> list[dict]:
        """Notices in a text; of overlapping ones, the one with most aligned words."""
        lower = text.lower() if len(text.lower()) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)
        if not self.gate.search(lower):
            return []
        found = list(WORD.finditer(lower))
        words = [match[0] for match in found]
        hits = []
        for at, word in enumerate(words):
            for name, offset in self.by_seed.get(word, ()):
                notice, first = self.words[name], self.required[name][:1]
                if first and words[at : at + len(first[0])] != first[0]:
                    continue
                slack = max(1, len(notice) // 5)
                start = max(0, at - offset - slack)
                aligned = align(words[start : at - offset + len(notice) + slack], notice)
                if len(aligned) >= min_coverage * len(notice):
                    a, b = start + aligned[0][0], start + aligned[-1][0]
                    if all(holds(words[a : b + 1], phrase) for phrase in self.required[name][1:]):
                        hits.append((len(aligned), len(aligned) / len(notice), a, b, name))
        # Kept notices don't overlap, so a new one can only meet its neighbours.
        starts: list[int] = []
        kept: list[dict] = []
        for _, coverage, a, b, name in sorted(hits, key=lambda x: (-x[0], -x[1], x[2:])):
            span = {"license": name, "coverage": coverage, "start": found[a].start(), "end": found[b].end()}
            place = bisect_left(starts, span["start"])
            if (place == 0 or kept[place - 1]["end"] <= span["start"]) and (place == len(kept) or span["end"] <= starts[place]):
                starts.insert(place, span["start"])
                kept.insert(place, span)
        return kept


def holds(words: list[str], phrase: list[str]) -> bool:
    """Whether ``phrase`` occurs in ``words`` without a gap."""
    return any(words[at : at + len(phrase)] == phrase for at, word in enumerate(words) if word == phrase[0])


FOUND = StructType(
    [
        StructField("license", StringType()),
        StructField("coverage", DoubleType()),
        StructField("start", LongType()),
        StructField("end", LongType()),
    ]
)


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` with ``licenses``: license, coverage, start and end of each notice found.

    Positions count code points, the end is exclusive.  Null and empty texts
    have none.  Other columns pass through.
    """
    known = Notices(notices or NOTICES)
    kind = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])

    def measure(rows: pa.StructArray) -> list[pa.Array]:
        return [pa.array([known.find(text or "", min_coverage) for text in rows.field("text").to_pylist()], pa.list_(kind))]

    return measured_rows(docs, measure, StructType([StructField("licenses", ArrayType(FOUND))]))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with its place."""
    scanned = find_licenses(read(spark, folder, "documents").select("doc_id", "text"))
    return scanned.select("doc_id", F.inline("licenses"))
