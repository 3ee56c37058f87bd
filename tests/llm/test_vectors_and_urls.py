"""Vector duplicates and dated URL lists, on small made-up rows that include odd ones."""

import datetime as dt

import numpy as np

from ledgerlake.llm.url_lists import judge_captures
from ledgerlake.llm.vector_duplicates import duplicate_vectors


def test_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    vectors = [(centres[k % 12] + draw.normal(size=16) * 0.11 * (k % 4)).tolist() for k in range(150)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, vectors[0], [2 * x for x in vectors[0]], [1.0, 2.0]]
    rows = list(enumerate([*vectors, *odd]))
    found = duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v in rows if k < 150 or k in (156, 157)}
    links = {k: {j for j in unit if j != k and unit[k] @ unit[j] >= 0.95} if k in unit else set() for k, _ in rows}
    assert [row.n_links for row in found] == [len(links[k]) for k, _ in rows]
    for row in found:
        seen, todo = {row.vec_id}, [row.vec_id]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        assert row.component_id == min(seen)
        assert row.kept == (row.vec_id == min(seen))


def test_captures_are_judged_by_the_list_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [
        ("bad.example", "spam", day(5), True),
        ("bad.example", "spam", day(10), False),
        ("ok.example/ads", "ads", day(1), True),
        ("OK.example/Shop//Sale/", "sale", day(1), True),
        (None, "spam", day(1), True),
        ("bad.example", "late", None, True),
    ]
    captures = [
        ("http://www.bad.example/x", day(4), []),
        ("http://WWW.Bad.example:80/x", day(5), ["spam"]),
        ("http://www.bad.example/x", day(9), ["spam"]),
        ("http://www.bad.example/x", day(10), []),
        ("https://ok.example/ads/1?q", day(9), ["ads"]),
        ("https://ok.example/adserver", day(9), []),
        ("https://ok.example/Shop/Sale/7", day(9), ["sale"]),
        ("https://ok.example/shop/sale/7", day(9), []),
        ("no url", day(9), []),
        (None, day(9), []),
        ("http://www.bad.example/x", None, []),
    ]
    frame = spark.createDataFrame(captures, "url string, fetched_at timestamp, target array<string>")
    listed = spark.createDataFrame(entries, "target string, category string, since timestamp, listed boolean")
    judged = judge_captures(frame, listed).collect()
    assert len(judged) == len(captures)
    assert all(row.categories == row.target for row in judged)


def test_empty_url_tables(spark):
    captures = spark.createDataFrame([("http://a.example/", dt.datetime(2024, 1, 1))], "url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "target string, category string, since timestamp, listed boolean")
    assert [row.categories for row in judge_captures(captures, entries).collect()] == [[]]
    assert judge_captures(captures.limit(0), entries).collect() == []
