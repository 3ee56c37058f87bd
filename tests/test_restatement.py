"""Restating published days: figures, status, and runs that are killed on the way."""

import os
from datetime import date
from decimal import Decimal

import pytest

from ledgerlake.plans.mart import refresh_mart_days, restate_mart_days
from ledgerlake.sinks import mart
from tests.test_golden import BASE_RATES, BASE_TRANSACTIONS, rate_frame, tx_frame

LATE = [(99, "2022-10-01 20:00:00", 1, 11, "420", "done", Decimal("1.00"))]


@pytest.fixture()
def published(spark, scratch):
    """A mart whose first day misses a late row, and what staging holds now."""
    rates, path = rate_frame(spark, BASE_RATES), f"{scratch}/mart"
    refresh_mart_days(spark, tx_frame(spark, BASE_TRANSACTIONS), rates, path, "2022-10-01", "2022-10-04")
    return path, tx_frame(spark, BASE_TRANSACTIONS + LATE), rates


def content(rows):
    return sorted(map(tuple, rows.collect()))


def test_changed_days_are_restated_once(spark, published):
    path, transactions, rates = published
    before = content(mart.read_mart(spark, path))
    first = restate_mart_days(spark, transactions, rates, path, "2022-10-01", "2022-10-04")
    days = {row["day"].day: row["status"] for row in first.days.collect()}
    assert days == {1: "restated", 2: "unchanged", 3: "absent", 4: "absent"}
    after = {row["date_update"].day: row for row in first.mart.collect()}
    assert after[1]["restated"] and not after[2]["restated"]
    assert after[1]["amount_total"] == before[0][2] + 1 and tuple(after[2])[:-1] == before[1]
    assert [tuple(row)[:-1] for row in mart.replaced_rows(spark, path).collect()] == [before[0]]

    second = restate_mart_days(spark, transactions, rates, path, "2022-10-01", "2022-10-04")
    assert not second.mart.where("restated").count() and mart.replaced_rows(spark, path).count() == 1
    # The table itself holds the new figures too, in one row a day.
    assert content(spark.read.parquet(path).select(*mart.MART_COLUMNS)) == content(mart.read_mart(spark, path))


def test_days_without_figures_keep_theirs(spark, published):
    path, _, rates = published
    before = content(mart.read_mart(spark, path))
    result = restate_mart_days(spark, tx_frame(spark, BASE_TRANSACTIONS).limit(0), rates, path, "2022-10-01", None)
    assert [row["status"] for row in result.days.collect()] == ["not computable"]
    assert content(mart.read_mart(spark, path)) == before


class Killed(Exception):
    pass


@pytest.mark.parametrize("marker, takes_effect", [(mart.COMMITTED, False), (mart.APPLIED, True)])
def test_killed_run_leaves_the_old_or_the_new_mart(spark, published, monkeypatch, marker, takes_effect):
    path, transactions, rates = published
    before = content(mart.read_mart(spark, path))
    write = mart.Storage.write_marker

    def killed(self, target, text=""):
        if target.endswith(marker):
            raise Killed
        write(self, target, text)

    monkeypatch.setattr(mart.Storage, "write_marker", killed)
    with pytest.raises(Killed):
        restate_mart_days(spark, transactions, rates, path, "2022-10-01", "2022-10-04")
    monkeypatch.undo()
    left = content(mart.read_mart(spark, path))
    assert (left != before) == takes_effect and left[1:] == before[1:]
    restate_mart_days(spark, transactions, rates, path, "2022-10-01", "2022-10-04")
    done = content(mart.read_mart(spark, path))
    assert done[0][2] == before[0][2] + 1 and content(spark.read.parquet(path).select(*mart.MART_COLUMNS)) == done
    assert mart.replaced_rows(spark, path).count() == 1


def test_committed_days_are_read_before_their_partitions_are_rewritten(spark, published, monkeypatch):
    path, transactions, rates = published
    before = content(mart.read_mart(spark, path))
    finish = mart.finish_replacements

    def killed(session, target):
        if mart._unapplied(session, target):
            raise Killed
        finish(session, target)

    monkeypatch.setattr(mart, "finish_replacements", killed)
    with pytest.raises(Killed):
        restate_mart_days(spark, transactions, rates, path, "2022-10-01", "2022-10-04")
    monkeypatch.undo()
    assert content(spark.read.parquet(path).select(*mart.MART_COLUMNS)) == before
    assert content(mart.read_mart(spark, path))[0][2] == before[0][2] + 1
    # Any next writer finishes the replacement first.
    mart.merge_insert_only(spark, mart.read_mart(spark, path).limit(0), path)
    assert content(spark.read.parquet(path).select(*mart.MART_COLUMNS)) == content(mart.read_mart(spark, path)) != before


def test_mart_of_a_killed_writer_is_taken_over(spark, published):
    path, _, _ = published
    lock = f"{path}/_writer-gone.lock"
    with open(lock, "w") as file:
        file.write("job 7 on host a")
    with pytest.raises(mart.MartLocked, match="job 7 on host a"):
        mart.merge_insert_only(spark, mart.read_mart(spark, path), path)
    os.utime(lock, (0, 0))
    assert mart.merge_insert_only(spark, mart.read_mart(spark, path), path).count() == 0
    assert [name for name in os.listdir(path) if name.endswith(".lock")] == ["_writer-gone.lock"]
    assert date(2022, 10, 1) in {row[0] for row in mart.read_mart(spark, path).collect()}
