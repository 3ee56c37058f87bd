"""Landing-folder files to typed staging rows.

The landing folder is seen as a table of lines ``(file_name, line_no, line)``
(see ``sources.landing``).  Files are routed by name, ordered by the first
number in the name, parsed positionally without a header, and rate files are
accepted or refused as a whole so the rate key stays unique in staging.
Parsing is pure column expressions; per-file decisions aggregate per file and
never pair up lines or files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions.dates import file_time_to_ntz, truncate_to_millis
from ledgerlake.functions.names import (
    empty_to_null,
    first_number_in_name,
    is_uuid_text,
    load_order,
    longer_than,
    route_by_name,
    strip_carriage_return,
)
from ledgerlake.functions.numbers import text_to_amount, text_to_long, text_to_rate
from ledgerlake.operators.settle import settle_columns
from ledgerlake.operators.sizing import bounded_broadcast
from ledgerlake.schemas import RATE_COLUMNS, TRANSACTION_COLUMNS
from ledgerlake.session import shared_folder

RATE_KEY = ["date_update", "currency_code", "currency_code_with"]
# Field order of a rate file (differs from the table order).
RATE_FILE_FIELDS = ["currency_code", "currency_code_with", "date_update", "currency_code_div"]
# Reject reason of every line in a refused rate file.
REFUSED = "file refused: rate key conflict"


def file_names(lines: DataFrame) -> DataFrame:
    return lines.select("file_name").distinct()


def route_files_by_name(lines: DataFrame) -> DataFrame:
    """Target staging table of every file (null: not a data file)."""
    return file_names(lines).select("file_name", route_by_name(F.col("file_name")).alias("target"))


def with_sequence(files: DataFrame) -> DataFrame:
    return files.withColumn("sequence", first_number_in_name(F.col("file_name")))


def order_files_by_sequence(files: DataFrame) -> DataFrame:
    """Files numbered 1, 2, ... by the first number in the name, then by name.

    The numbering window spans one row per file, never lines.
    """
    seq = with_sequence(files.select("file_name").distinct())
    return seq.select(
        "file_name",
        "sequence",
        F.row_number().over(Window.orderBy(load_order(F.col("file_name")))).cast("int").alias("load_rank"),
    )


def unseen_files(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files of the landing folder not yet in the fetch ledger, with their line count."""
    seen = bounded_broadcast(ledger.select("file_name").distinct())
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    return counts.join(seen, "file_name", "left_anti")


def _split(lines: DataFrame) -> DataFrame:
    clean = strip_carriage_return(F.col("line"))
    return lines.select(
        "file_name",
        "line_no",
        "line",
        clean.rlike(r"^\s*$").alias("blank"),
        F.split(clean, ",", -1).alias("_f"),
    )


def _field(i: int) -> Column:
    return empty_to_null(F.get(F.col("_f"), i))


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Every line of transaction files with its parsed columns and reject reason.

    Nine comma-separated fields, no quoting; empty fields are null and
    nothing is trimmed.  Times are truncated to milliseconds.
    """
    split = _split(lines)
    raw = {c: _field(i) for i, c in enumerate(TRANSACTION_COLUMNS)}
    typed = split.select(
        "file_name",
        "line_no",
        "line",
        "blank",
        (F.size("_f") == len(TRANSACTION_COLUMNS)).alias("_width_ok"),
        *[raw[c].alias(f"_raw_{c}") for c in TRANSACTION_COLUMNS],
    )
    r = {c: F.col(f"_raw_{c}") for c in TRANSACTION_COLUMNS}
    values = {
        "operation_id": r["operation_id"],
        "account_number_from": text_to_long(r["account_number_from"]),
        "account_number_to": text_to_long(r["account_number_to"]),
        "currency_code": r["currency_code"],
        "country": r["country"],
        "status": r["status"],
        "transaction_type": r["transaction_type"],
        "amount": text_to_amount(r["amount"]),
        "transaction_dt": truncate_to_millis(file_time_to_ntz(r["transaction_dt"])),
    }
    reason = (
        F.when(F.col("blank"), F.lit("blank"))
        .when(~F.col("_width_ok"), F.lit("field count"))
        .when(~is_uuid_text(r["operation_id"]), F.lit("operation_id"))
        .when(r["account_number_from"].isNotNull() & values["account_number_from"].isNull(), F.lit("account_number_from"))
        .when(r["account_number_to"].isNotNull() & values["account_number_to"].isNull(), F.lit("account_number_to"))
        .when(longer_than(r["currency_code"], settings.MAX_CODE_LEN), F.lit("currency_code"))
        .when(longer_than(r["country"], settings.MAX_COUNTRY_LEN), F.lit("country"))
        .when(longer_than(r["status"], settings.MAX_LABEL_LEN), F.lit("status"))
        .when(longer_than(r["transaction_type"], settings.MAX_LABEL_LEN), F.lit("transaction_type"))
        .when(r["amount"].isNotNull() & values["amount"].isNull(), F.lit("amount"))
        .when(values["transaction_dt"].isNull(), F.lit("transaction_dt"))
    )
    return settle_columns(
        typed.select(
            "file_name", "line_no", "line", "blank", reason.alias("reason"), *[values[c].alias(c) for c in TRANSACTION_COLUMNS]
        )
    )


def parse_rate_lines(lines: DataFrame) -> DataFrame:
    """Every line of rate files with its parsed columns (table order) and reject reason.

    Four fields in file order code, other code, date, rate.  A null key field
    does not reject a line.
    """
    split = _split(lines)
    raw = {c: _field(i) for i, c in enumerate(RATE_FILE_FIELDS)}
    typed = split.select(
        "file_name",
        "line_no",
        "line",
        "blank",
        (F.size("_f") == len(RATE_FILE_FIELDS)).alias("_width_ok"),
        *[raw[c].alias(f"_raw_{c}") for c in RATE_FILE_FIELDS],
    )
    r = {c: F.col(f"_raw_{c}") for c in RATE_FILE_FIELDS}
    values = {
        "date_update": truncate_to_millis(file_time_to_ntz(r["date_update"])),
        "currency_code": r["currency_code"],
        "currency_code_with": r["currency_code_with"],
        "currency_code_div": text_to_rate(r["currency_code_div"]),
    }
    reason = (
        F.when(F.col("blank"), F.lit("blank"))
        .when(~F.col("_width_ok"), F.lit("field count"))
        .when(longer_than(r["currency_code"], settings.MAX_CODE_LEN), F.lit("currency_code"))
        .when(longer_than(r["currency_code_with"], settings.MAX_CODE_LEN), F.lit("currency_code_with"))
        .when(r["date_update"].isNotNull() & values["date_update"].isNull(), F.lit("date_update"))
        .when(r["currency_code_div"].isNotNull() & values["currency_code_div"].isNull(), F.lit("currency_code_div"))
    )
    return settle_columns(
        typed.select(
            "file_name", "line_no", "line", "blank", reason.alias("reason"), *[values[c].alias(c) for c in RATE_COLUMNS]
        )
    )


def lines_of(lines: DataFrame, target: str) -> DataFrame:
    """Lines of the files routed to ``target``."""
    return lines.where(route_by_name(F.col("file_name")) == F.lit(target))


def load_transactions_csv(lines: DataFrame) -> DataFrame:
    """Accepted lines of transaction files as typed staging rows."""
    parsed = parse_transaction_lines(lines_of(lines, settings.ROUTE_TRANSACTIONS))
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *TRANSACTION_COLUMNS)


def load_currencies_csv(lines: DataFrame) -> DataFrame:
    """Accepted lines of rate files as typed rate rows in table order."""
    parsed = parse_rate_lines(lines_of(lines, settings.ROUTE_CURRENCIES))
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *RATE_COLUMNS)


def csv_reject_report(lines: DataFrame) -> DataFrame:
    """Lines of data files the loaders reject (blank lines and other files excluded)."""
    tx = parse_transaction_lines(lines_of(lines, settings.ROUTE_TRANSACTIONS))
    rates = parse_rate_lines(lines_of(lines, settings.ROUTE_CURRENCIES))
    pick = ["file_name", "line_no", "line"]
    bad = F.col("reason").isNotNull() & ~F.col("blank")
    return tx.where(bad).select(*pick).unionByName(rates.where(bad).select(*pick))


def rejected_lines_by_reason(lines: DataFrame) -> DataFrame:
    """Rejected data-file lines counted per file and first failed rule."""
    tx = parse_transaction_lines(lines_of(lines, settings.ROUTE_TRANSACTIONS))
    rates = parse_rate_lines(lines_of(lines, settings.ROUTE_CURRENCIES))
    bad = F.col("reason").isNotNull() & ~F.col("blank")
    rejected = tx.where(bad).select("file_name", "reason").unionByName(rates.where(bad).select("file_name", "reason"))
    return rejected.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("rejected_lines"))


def enforce_rate_key(rate_rows: DataFrame, rate_files: DataFrame, stored_rates: DataFrame) -> DataFrame:
    """Accept or refuse each rate file as a whole so the rate key stays unique.

    ``rate_rows``: accepted parsed lines (file_name + table columns);
    ``rate_files``: every rate file judged, with its ``sequence``;
    ``stored_rates``: rates already in staging.

    A file is refused when an accepted line has a null key field, when two of
    its lines share a key, when a key is already stored, or when a key occurs
    in an earlier (by sequence, then name) file that was accepted.  The last
    rule is resolved in rounds: in each round every undecided file that is the
    earliest undecided holder of all its keys is accepted, and files sharing
    a key with an accepted file are refused.  Only files holding a key that
    another candidate also holds take part in the rounds; each round settles
    at least the earliest undecided file, and without shared keys there are
    no rounds at all.  Work per round is proportional to the distinct
    (file, key) pairs of those files; no file pairs are formed.

    Returns file_name, sequence, valid_lines, accepted.
    """
    key_null = F.col("date_update").isNull() | F.col("currency_code").isNull() | F.col("currency_code_with").isNull()
    per_file = rate_rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.max(key_null).alias("_null_key"),
    )
    keyed = rate_rows.where(~key_null).select("file_name", *RATE_KEY)
    repeated = keyed.groupBy("file_name", *RATE_KEY).count().where(F.col("count") > 1).select("file_name").distinct()
    stored_keys = stored_rates.select(*RATE_KEY).distinct()
    clashing = keyed.join(stored_keys, RATE_KEY, "left_semi").select("file_name").distinct()

    files = (
        rate_files.select("file_name", "sequence")
        .join(per_file, "file_name", "left")
        .join(repeated.withColumn("_repeated", F.lit(True)), "file_name", "left")
        .join(clashing.withColumn("_clash", F.lit(True)), "file_name", "left")
        .select(
            "file_name",
            "sequence",
            F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
            (
                F.coalesce("_null_key", F.lit(False))
                | F.coalesce("_repeated", F.lit(False))
                | F.coalesce("_clash", F.lit(False))
            ).alias("_refused_alone"),
        )
    )
    spark = rate_rows.sparkSession
    shared_folder(spark)
    files = files.checkpoint(eager=True)

    candidates = files.where(~F.col("_refused_alone")).select("file_name", "sequence")
    cand_keys = keyed.join(candidates, "file_name", "inner").select(
        "file_name", load_order(F.col("file_name")).alias("_order"), *RATE_KEY
    ).distinct().checkpoint(eager=True)

    # Only files holding a key that another candidate also holds need the
    # rounds; every other candidate is accepted outright.
    shared_keys = cand_keys.groupBy(*RATE_KEY).agg(F.count(F.lit(1)).alias("_holders")).where(F.col("_holders") > 1)
    contested = cand_keys.join(shared_keys, RATE_KEY, "left_semi").select("file_name").distinct().checkpoint(eager=True)
    decided = candidates.join(contested, "file_name", "left_anti").select("file_name", F.lit(True).alias("accepted"))
    undecided = candidates.join(contested, "file_name", "left_semi").select(
        "file_name", load_order(F.col("file_name")).alias("_order")
    )
    cand_keys = cand_keys.join(contested, "file_name", "left_semi")
    remaining = contested.count()
    while remaining > 0:
        accepted_keys = (
            cand_keys.join(decided.where("accepted").select("file_name"), "file_name", "left_semi").select(*RATE_KEY).distinct()
        )
        live_keys = cand_keys.join(undecided.select("file_name"), "file_name", "left_semi")
        blocked = live_keys.join(accepted_keys, RATE_KEY, "left_semi").select("file_name").distinct()
        open_keys = live_keys.join(blocked, "file_name", "left_anti")
        earliest = open_keys.groupBy(*RATE_KEY).agg(F.min("_order").alias("_first"))
        not_first = (
            open_keys.join(earliest, RATE_KEY)
            .where(F.col("_order") != F.col("_first"))
            .select("file_name")
            .distinct()
        )
        newly_accepted = (
            undecided.join(blocked, "file_name", "left_anti").join(not_first, "file_name", "left_anti").select("file_name")
        )
        decided = (
            decided.unionByName(newly_accepted.withColumn("accepted", F.lit(True)))
            .unionByName(blocked.withColumn("accepted", F.lit(False)))
            .checkpoint(eager=True)
        )
        undecided = undecided.join(decided.select("file_name"), "file_name", "left_anti").checkpoint(eager=True)
        remaining = undecided.count()

    return files.join(decided, "file_name", "left").select(
        "file_name",
        "sequence",
        "valid_lines",
        (~F.col("_refused_alone") & F.coalesce(F.col("accepted"), F.lit(False))).alias("accepted"),
    )


def refused_lines(rate_lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Lines of refused rate files as rejects, blank ones left out (``rate_lines`` as parsed)."""
    refused = decisions.where(~F.col("accepted")).select("file_name")
    kept = rate_lines.where(~F.col("blank")).join(bounded_broadcast(refused), "file_name", "left_semi")
    return kept.select("file_name", "line_no", "line", F.lit(REFUSED).alias("reason"))


def resent_file_pairs(lines: DataFrame, order: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier file exactly, with the earliest such file.

    Each file gets a 128-bit order-sensitive fingerprint (XOR of two 64-bit
    hashes of (line_no, line)) plus its line count; files with equal
    fingerprints are compared line by line against the group's earliest file
    only, so no pairs within a group are formed.
    """
    fp = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), "line", "line_no")).alias("_h2"),
    )
    ranked = fp.join(order.select("file_name", "sequence"), "file_name")
    group = ["_n", "_h1", "_h2"]
    first = ranked.groupBy(*group).agg(F.min(load_order(F.col("file_name"))).alias("_first"))
    candidates = (
        ranked.join(first, group)
        .where(F.col("file_name") != F.col("_first.file_name"))
        .select("file_name", F.col("_first.file_name").alias("same_as"), "_n")
    )
    mine = lines.select(F.col("file_name"), "line_no", F.col("line").alias("_mine"))
    theirs = lines.select(F.col("file_name").alias("same_as"), "line_no", F.col("line").alias("_theirs"))
    verified = (
        candidates.join(mine, "file_name")
        .join(theirs, ["same_as", "line_no"], "left")
        .groupBy("file_name", "same_as", "_n")
        .agg(F.sum(F.when(F.col("_mine") == F.col("_theirs"), 1).otherwise(0)).alias("_equal"))
        .where(F.col("_equal") == F.col("_n"))
    )
    return verified.select("file_name", "same_as")
