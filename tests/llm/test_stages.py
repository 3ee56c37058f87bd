"""Operators as stages: which documents they keep, and that their columns stay.  All texts are made up."""

from collections import defaultdict

import pytest

from ledgerlake.llm import mixing, quality


def test_documents_are_sampled_as_often_as_intended(spark):
    sizes = [1, 3, 20, 90, 400]
    rows = [(f"s{source}", k * 5 + at, size) for source in range(60) for k in range(12) for at, size in enumerate(sizes)]
    texts = {size: " ".join(["word"] * size) for size in sizes}
    docs = spark.createDataFrame([(int(s[1:]) * 1000 + k, texts[n], s) for s, k, n in rows], "doc_id long, text string, source string")
    for share in (0.4, 1.9):
        mixed = mixing.mix_sources(docs, weights=(1,), share=share).select("size", "copies", "target", "source", "source_size").collect()
        rest = share % 1 * 12 * sum(sizes)
        weight = {size: (2.0 ** (int.bit_length(size + 1) - 1)) ** 0.5 for size in sizes}
        low, high = 0.0, 10.0
        for _ in range(60):
            each = (low + high) / 2
            words = sum(12 * size * min(1, each * weight[size]) for size in sizes)
            low, high = (each, high) if words < rest else (low, each)
        drawn, taken = defaultdict(list), defaultdict(int)
        for row in mixed:
            drawn[row["size"]].append(row.copies - int(share))
            taken[row.source] += row["size"] * row.copies
        for size in sizes:
            assert sum(drawn[size]) / len(drawn[size]) == pytest.approx(min(1, each * weight[size]), abs=0.07), (share, size)
        assert all(abs(taken[row.source] - row.target) <= 200 for row in mixed)


def test_views_of_quality_share_no_input():
    data = [quality.np.frombuffer(text.encode(), "uint8") for text in ("one text", "ANOTHER, 7 lines\n\n")]
    assert (quality.content_view(data[0], 9) != quality.content_view(data[1], 9)).any()
    assert quality.content_view(data[0], 9).shape == (quality.CONTENT,)
    assert quality.metadata_view("en", None, None).shape == (quality.METADATA,)
    assert (quality.metadata_view("en", "a", 5) != quality.metadata_view("en", "a", 5000)).any()
