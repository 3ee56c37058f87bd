"""Licenses are told apart by their whole notices, and unknown ones get no known name."""

import time

import pytest

from ledgerlake.llm.licenses import MIN_COVERAGE, NOTICES, Notices

KNOWN = Notices(NOTICES)


def names(text):
    return [found["license"] for found in KNOWN.find(text, MIN_COVERAGE)]


@pytest.mark.parametrize("name", NOTICES)
def test_every_notice_is_found_by_its_own_name(name):
    notice = NOTICES[name].replace("{", "").replace("}", "")
    found = names(f"# some words before it\n# {notice}\nand others after it")
    assert found == [name]


@pytest.mark.parametrize(
    "text",
    [
        "Released under the BSD License.",
        "Released under the Example License.",
        "Licensed under CC BY-XX 4.0.",
        "Licensed under CC BY 1.0.",
        "This work is licensed under the GNU Free Documentation License, version 3.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.",
        "Licensed under the Apache License, Version 1.1.",
    ],
)
def test_unknown_licenses_are_not_named(text):
    assert names(text) == []


def test_notices_that_overlap_and_long_texts():
    mit = NOTICES["MIT (named)"].replace("{", "").replace("}", "")
    assert names(f"{mit} {mit} All rights reserved.") == ["MIT (named)"] * 2 + ["All rights reserved"]
    took = []
    for n in (2_000, 8_000):
        start = time.process_time()
        assert len(names(f"{mit}\n" * n)) == n
        took.append(time.process_time() - start)
    # Four times the text takes about four times as long, not sixteen.
    assert took[1] < 9 * took[0] + 0.1
