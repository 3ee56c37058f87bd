"""Landing files: routing, ordering, positional parsing, rate-file refusal and resends.

File names and lines are made up for these tests.
"""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from ledgerlake import schemas
from ledgerlake.operators import files
from ledgerlake.sources.landing import read_landing_folder

GOOD_TX = "00000000-0000-0000-0000-000000000002,2,11,410,NATION_2,done,purchase,50.00,2022-10-01 09:00:00"


def lines_frame(spark, files_and_lines):
    rows = [(name, i + 1, line) for name, lines in files_and_lines.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.LINES)


def test_route_and_order(spark):
    lines = lines_frame(
        spark,
        {"batch_10.csv": ["x"], "batch_2.csv": ["x"], "currencies.csv": ["x"], "currencies_batch_1.csv": ["x"], "notes.txt": ["x"], "a007b3.csv": ["x"]},
    )
    routes = {r["file_name"]: r["target"] for r in files.route_files_by_name(lines).collect()}
    assert routes["currencies_batch_1.csv"] == "currencies"
    assert routes["batch_2.csv"] == "transactions" and routes["notes.txt"] is None
    order = sorted((r["load_rank"], r["file_name"], r["sequence"]) for r in files.order_files_by_sequence(lines).collect())
    assert [name for _, name, _ in order] == [
        "currencies.csv",
        "notes.txt",
        "currencies_batch_1.csv",
        "batch_2.csv",
        "a007b3.csv",
        "batch_10.csv",
    ]
    seq = {name: s for _, name, s in order}
    assert seq["a007b3.csv"] == 7 and seq["currencies.csv"] == -1 and seq["batch_10.csv"] == 10


def test_transaction_line_rules(spark):
    bad_lines = [
        "operation_id,account_number_from,account_number_to,currency_code,country,status,transaction_type,amount,transaction_dt",
        "00000000-0000-0000-0000-000000000002,2,11,410,NATION_2",
        GOOD_TX + ",EXTRA",
        GOOD_TX.replace("NATION_2", '"Korea, Republic of"'),
        GOOD_TX.replace(",2,11,", ",12a4,11,"),
        GOOD_TX.replace(",2,11,", ", 2,11,"),
        GOOD_TX.replace("50.00", "5e3"),
        GOOD_TX.replace("50.00", "99999999999999999.00"),
        GOOD_TX.replace("2022-10-01 09:00:00", "2022-13-45 25:61:00"),
        GOOD_TX.replace("2022-10-01 09:00:00", "2022-10-01T09:00:00"),
        GOOD_TX.replace(",410,", ",4100,"),
        GOOD_TX.replace("NATION_2", "x" * 129),
        GOOD_TX.replace("00000000-0000-0000-0000-000000000002", ""),
    ]
    good_lines = [
        GOOD_TX,
        GOOD_TX + "\r",
        GOOD_TX.replace(",2,11,", ",,,").replace("NATION_2", ""),
        GOOD_TX.replace("50.00", "-0.005").replace("09:00:00", "09:00:00.123999"),
        GOOD_TX.replace("NATION_2", "Türkiye ").replace("0000-000000000002", "0000-00000000000A"),
    ]
    lines = lines_frame(spark, {"transactions_batch_1.csv": bad_lines + good_lines + ["", "   "]})
    loaded = {r["line_no"]: r for r in files.load_transactions_csv(lines).collect()}
    first_good = len(bad_lines) + 1
    assert sorted(loaded) == list(range(first_good, first_good + len(good_lines)))
    assert loaded[first_good + 1]["transaction_dt"] == dt.datetime(2022, 10, 1, 9, 0)
    nulls = loaded[first_good + 2]
    assert nulls["account_number_from"] is None and nulls["country"] is None
    rounded = loaded[first_good + 3]
    assert rounded["amount"] == Decimal("-0.01")
    assert rounded["transaction_dt"] == dt.datetime(2022, 10, 1, 9, 0, 0, 123000)
    assert loaded[first_good + 4]["country"] == "Türkiye "
    rejects = sorted(r["line_no"] for r in files.csv_reject_report(lines).collect())
    assert rejects == list(range(1, len(bad_lines) + 1))


def test_rate_line_rules(spark):
    lines = lines_frame(
        spark,
        {
            "currencies_7.csv": [
                "currency_code,currency_code_with,date_update,currency_code_div",
                "410,420,2022-10-01 00:00:00,0.80",
                "410,420,2022-10-02 00:00:00,1000.00",
                "4100,420,2022-10-03 00:00:00,0.80",
                ",420,,",
                "410,420,2022-10-04 00:00:00.000,1.005\r",
            ]
        },
    )
    loaded = {r["line_no"]: r for r in files.load_currencies_csv(lines).collect()}
    assert sorted(loaded) == [2, 5, 6]
    assert loaded[6]["currency_code_div"] == Decimal("1.01")
    assert loaded[5]["currency_code"] is None and loaded[5]["date_update"] is None


def sequential_rate_decisions(files_in_order, stored):
    """Brute force: judge rate files one by one in load order."""
    seen = set(stored)
    out = {}
    for name, keys in files_in_order:
        ok = all(None not in k for k in keys) and len(set(keys)) == len(keys) and not (set(keys) & seen)
        out[name] = ok
        if ok:
            seen |= set(keys)
    return out


def rate_rows_frame(spark, files_in_order):
    rows = []
    for name, keys in files_in_order:
        for day, a, b in keys:
            when = None if day is None else dt.datetime(2022, 10, day)
            rows.append((name, when, a, b, Decimal("1.00")))
    return spark.createDataFrame(
        rows, "file_name string, date_update timestamp_ntz, currency_code string, currency_code_with string, currency_code_div decimal(5,2)"
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_enforce_rate_key_matches_sequential_judging(spark, seed):
    rnd = random.Random(seed)
    pool = [(d, "410", w) for d in (1, 2, 3) for w in ("420", "430")]
    files_in_order = []
    for i in range(8):
        keys = rnd.sample(pool, rnd.randint(0, 3))
        if rnd.random() < 0.1:
            keys = keys + keys[:1]
        if rnd.random() < 0.1:
            keys = keys + [(None, "410", "420")]
        files_in_order.append((f"currencies_{i + 1}.csv", keys))
    stored = [(3, "410", "430")]
    expected = sequential_rate_decisions(files_in_order, stored)
    rows = rate_rows_frame(spark, files_in_order)
    rate_files = spark.createDataFrame([(n, i + 1) for i, (n, _) in enumerate(files_in_order)], "file_name string, sequence bigint")
    stored_df = spark.createDataFrame(
        [(dt.datetime(2022, 10, d), a, b, Decimal("1.00")) for d, a, b in stored], schemas.RATES
    )
    got = {r["file_name"]: r["accepted"] for r in files.enforce_rate_key(rows, rate_files, stored_df).collect()}
    assert got == expected


def test_chain_of_conflicts(spark):
    # file 2 conflicts with 1 (refused), so 3 (conflicting only with 2) is accepted
    chain = [
        ("currencies_1.csv", [(1, "410", "420")]),
        ("currencies_2.csv", [(1, "410", "420"), (2, "410", "420")]),
        ("currencies_3.csv", [(2, "410", "420")]),
    ]
    rows = rate_rows_frame(spark, chain)
    rate_files = spark.createDataFrame([(n, i + 1) for i, (n, _) in enumerate(chain)], "file_name string, sequence bigint")
    stored = spark.createDataFrame([], schemas.RATES)
    got = {r["file_name"]: r["accepted"] for r in files.enforce_rate_key(rows, rate_files, stored).collect()}
    assert got == {"currencies_1.csv": True, "currencies_2.csv": False, "currencies_3.csv": True}


def test_resent_files(spark):
    body = [GOOD_TX, GOOD_TX.replace("50.00", "51.00")]
    lines = lines_frame(
        spark,
        {
            "transactions_batch_1.csv": body,
            "transactions_batch_1_resend.csv": body,
            "transactions_batch_3.csv": list(reversed(body)),
            "transactions_batch_0.csv": body,
        },
    )
    order = files.with_sequence(lines.select("file_name").distinct())
    got = {r["file_name"]: r["same_as"] for r in files.resent_file_pairs(lines, order).collect()}
    assert got == {"transactions_batch_1.csv": "transactions_batch_0.csv", "transactions_batch_1_resend.csv": "transactions_batch_0.csv"}


def test_landing_folder_lines(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "transactions_batch_1.csv"), "w", newline="") as fh:
        fh.write(GOOD_TX + "\r\n" + "\n" + GOOD_TX + "\n")
    got = sorted((r["line_no"], r["line"]) for r in read_landing_folder(spark, folder).collect())
    assert got == [(1, GOOD_TX + "\r"), (2, ""), (3, GOOD_TX)]


def test_landing_lines_numbered_across_splits(spark, scratch):
    folder = os.path.join(scratch, "split_landing")
    os.makedirs(folder)
    big = [f"{i},line number {i}" + ("\r" if i % 7 == 0 else "") for i in range(1, 3001)]
    with open(os.path.join(folder, "transactions_batch_9.csv"), "w", newline="") as fh:
        fh.write("\n".join(big) + "\n")
    for k in range(3):
        with open(os.path.join(folder, f"currencies_{k}.csv"), "w", newline="") as fh:
            fh.write(f"small {k}\n\nend {k}\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = read_landing_folder(spark, folder)
        assert lines.rdd.getNumPartitions() > 3
        got = sorted((r["file_name"], r["line_no"], r["line"]) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = sorted(
        [("transactions_batch_9.csv", i + 1, line) for i, line in enumerate(big)]
        + [(f"currencies_{k}.csv", n + 1, text) for k in range(3) for n, text in enumerate([f"small {k}", "", f"end {k}"])]
    )
    assert got == expected


def test_only_new_landing_files_are_read(spark, scratch):
    from ledgerlake.sources.landing import read_new_landing_files

    folder = os.path.join(scratch, "incremental")
    os.makedirs(folder)
    for name in ("transactions_batch_1.csv", "transactions_batch_2.csv"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(GOOD_TX + "\n")
    ledger = spark.createDataFrame([("transactions_batch_1.csv", dt.datetime(2022, 10, 2))], schemas.LEDGER)
    got = [(r["file_name"], r["line_no"]) for r in read_new_landing_files(spark, folder, ledger).collect()]
    assert got == [("transactions_batch_2.csv", 1)]
    everything = spark.createDataFrame(
        [(n, dt.datetime(2022, 10, 2)) for n in ("transactions_batch_1.csv", "transactions_batch_2.csv")], schemas.LEDGER
    )
    assert read_new_landing_files(spark, folder, everything).count() == 0


def test_files_that_land_in_parts(spark, scratch):
    from ledgerlake.sources.landing import number_lines, stream_landing_folder

    names = ["batch 7%a=b.csv", "007", "_hidden.csv"]
    rows = [(name, at, f"{name} line {at}" if at % 5 else "") for name in names for at in range(1, 201)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, value string").selectExpr(
        "coalesce(file_name, '') file_name", "line_no", "value"
    )
    ordered = lines.repartitionByRange(7, "file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    ordered.select("value", "file_name").write.partitionBy("file_name").text(f"{scratch}/landing")
    found = []
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        raw = stream_landing_folder(spark, f"{scratch}/landing", in_parts=True)
        query = raw.writeStream.foreachBatch(lambda batch, _: found.extend(map(tuple, number_lines(batch).collect())))
        query.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(found) == sorted(rows)


def test_refused_files_return_their_lines(spark):
    from ledgerlake.operators import files

    rows = [("currencies_1.csv", 1, "420,410,2022-10-01 00:00:00,1.10"), ("currencies_2.csv", 1, "420,410,2022-10-01 00:00:00,1.20"),
            ("currencies_2.csv", 2, " "), ("currencies_2.csv", 3, "broken")]
    parsed = files.parse_rate_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    order = files.with_sequence(parsed.select("file_name").distinct())
    stored = parsed.limit(0).select("date_update", "currency_code", "currency_code_with", "currency_code_div")
    decided = files.enforce_rate_key(parsed.where("reason is null"), order, stored)
    found = files.refused_lines(parsed, decided).collect()
    assert sorted(tuple(row)[:3] for row in found) == [rows[1], rows[3]] and {row["reason"] for row in found} == {files.REFUSED}


def test_long_file_numbers_are_ordered_by_value(spark):
    from ledgerlake.operators import files

    names = ["a.csv", "b0.csv", "c007.csv", "d10.csv", f"z{10**25}.csv", f"y{10**25 + 1}.csv", f"x{10**26}.csv"]
    found = files.order_files_by_sequence(spark.createDataFrame([(name,) for name in names], "file_name string"))
    assert [row["file_name"] for row in found.orderBy("load_rank").collect()] == names
