"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each query is self-contained over the tables registered as views under their
names (``staging_transactions``, ``staging_currencies``, ``published_metrics``,
``drop_lines``, ``fetched_files``).  Tests run them in DuckDB and compare with
the Spark queries row for row.

DuckDB divides decimals as doubles, so conversions are written in integer
arithmetic that reproduces Spark's exact half-up rounding: with the amount
``x`` and rate ``y`` in hundredths, the dollar amount in units of 1e-8 is
``sign(x) * sign(y) * ((2 * |x| * 10^8 + |y|) div (2 * |y|))``.
"""

from __future__ import annotations

# Settled transactions, qualifying rates and the dollar view with the exact
# dollar amount in units of 1e-8 (q8).
DOLLAR_VIEW_CTES = r"""
settled AS (
  SELECT * FROM staging_transactions
  WHERE status = 'done' AND account_number_from IS NOT NULL AND account_number_from <> -1
),
qualifying AS (
  SELECT * FROM staging_currencies
  WHERE currency_code_with = '420' OR (currency_code = '420' AND currency_code_with = '410')
),
pairs AS (
  SELECT s.operation_id, s.account_number_from, s.account_number_to, s.currency_code, s.country,
         s.status, s.transaction_type, s.amount, s.transaction_dt,
         q.date_update, q.currency_code_with, q.currency_code_div, q.currency_code AS rate_code,
         CAST(s.amount * 100 AS HUGEINT) AS x, CAST(q.currency_code_div * 100 AS HUGEINT) AS y
  FROM settled s JOIN qualifying q
    ON s.currency_code = q.currency_code AND CAST(s.transaction_dt AS DATE) = CAST(q.date_update AS DATE)
),
view AS (
  SELECT *,
    CASE WHEN rate_code = '420' THEN x * 1000000
         WHEN y = 0 THEN NULL
         ELSE sign(x) * sign(y) * ((2 * abs(x) * 100000000 + abs(y)) // (2 * abs(y)))
    END AS q8,
    COALESCE(rate_code <> '420' AND amount IS NOT NULL AND currency_code_div = 0, false) AS zero_rate
  FROM pairs
)
"""

_VIEW_COLUMNS = """operation_id, account_number_from, account_number_to, currency_code, country, status,
  transaction_type, amount, transaction_dt, date_update, currency_code_with, currency_code_div,
  CAST(CAST(q8 AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(26,8)) AS amount_dollars"""


def _cents(total_q8: str) -> str:
    """A sum in 1e-8 units rounded half-up to cents, as DECIMAL(18,2)."""
    return (
        f"CAST(CAST(sign({total_q8}) * ((abs({total_q8}) + 500000) // 1000000) AS DECIMAL(38,0))"
        f" * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))"
    )


def _ratio(n: str, d: str) -> str:
    """n / d rounded half-up to 2 places (null when d is 0)."""
    return (
        f"CASE WHEN {d} > 0 THEN CAST(CAST((200 * CAST({n} AS HUGEINT) + {d}) // (2 * {d}) AS DECIMAL(38,0))"
        f" * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END"
    )


# Per-day raw figures of the view with the withholding flags.
DAILY_MART_CTES = (
    DOLLAR_VIEW_CTES
    + """,
daily AS (
  SELECT CAST(date_update AS DATE) AS date_update,
         sum(q8) AS total_q8,
         count(*) AS n_rows,
         count(account_number_to) AS receiver_rows,
         count(DISTINCT account_number_to) AS receivers,
         bool_or(zero_rate) AS zero_rate
  FROM view GROUP BY 1
),
mart_rows AS (
  SELECT date_update, '420' AS currency_from, """
    + _cents("total_q8")
    + """ AS amount_total,
         CAST(n_rows AS BIGINT) AS cnt_transactions, """
    + _ratio("receiver_rows", "receivers")
    + """ AS avg_transactions_per_account,
         CAST(receivers AS BIGINT) AS cnt_accounts_make_transactions
  FROM daily WHERE NOT zero_rate AND receiver_rows > 0
)
"""
)

FILTER_SETTLED_TRANSACTIONS_SQL = """
SELECT * FROM staging_transactions
WHERE status = 'done' AND account_number_from IS NOT NULL AND account_number_from <> -1
"""

SELECT_DOLLAR_RATES_SQL = """
SELECT *, CAST(date_update AS DATE) AS day FROM staging_currencies
WHERE currency_code_with = '420' OR (currency_code = '420' AND currency_code_with = '410')
"""

JOIN_DAILY_RATES_SQL = """
SELECT t.*, c.currency_code AS rate_code, c.date_update, c.currency_code_with, c.currency_code_div
FROM staging_transactions t LEFT JOIN staging_currencies c
  ON t.currency_code = c.currency_code AND CAST(t.transaction_dt AS DATE) = CAST(c.date_update AS DATE)
"""

CONVERT_TO_DOLLARS_SQL = r"""
WITH pairs AS (
  SELECT t.operation_id, t.transaction_dt, t.currency_code, c.currency_code_with, c.date_update, t.amount,
         c.currency_code_div, c.currency_code AS rate_code,
         CAST(t.amount * 100 AS HUGEINT) AS x, CAST(c.currency_code_div * 100 AS HUGEINT) AS y
  FROM staging_transactions t JOIN staging_currencies c
    ON t.currency_code = c.currency_code AND CAST(t.transaction_dt AS DATE) = CAST(c.date_update AS DATE)
)
SELECT operation_id, transaction_dt, currency_code, currency_code_with, date_update, amount, currency_code_div,
  CAST(CAST(CASE WHEN rate_code = '420' THEN x * 1000000
                 WHEN y = 0 THEN NULL
                 ELSE sign(x) * sign(y) * ((2 * abs(x) * 100000000 + abs(y)) // (2 * abs(y))) END
       AS DECIMAL(38,0)) * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(26,8)) AS amount_dollars
FROM pairs
"""

TRANSACTIONS_DOLLARS_VIEW_SQL = f"WITH {DOLLAR_VIEW_CTES} SELECT {_VIEW_COLUMNS} FROM view"

FILTER_MART_DAY_SQL = (
    f"WITH {DOLLAR_VIEW_CTES} SELECT {_VIEW_COLUMNS} FROM view WHERE CAST(date_update AS DATE) = DATE '2022-10-01'"
)

DAILY_GLOBAL_METRICS_SQL = f"WITH {DAILY_MART_CTES} SELECT * FROM mart_rows"
DAILY_AMOUNT_TOTAL_SQL = f"WITH {DAILY_MART_CTES} SELECT date_update, amount_total FROM mart_rows"
DAILY_TRANSACTION_COUNT_SQL = f"WITH {DAILY_MART_CTES} SELECT date_update, cnt_transactions FROM mart_rows"
DAILY_DISTINCT_ACCOUNTS_SQL = f"WITH {DAILY_MART_CTES} SELECT date_update, cnt_accounts_make_transactions FROM mart_rows"
DAILY_TRANSACTIONS_PER_ACCOUNT_SQL = (
    f"WITH {DAILY_MART_CTES} SELECT date_update, avg_transactions_per_account FROM mart_rows"
)

WITHHELD_MART_DAYS_SQL = f"""WITH {DAILY_MART_CTES}
SELECT date_update AS day, CASE WHEN zero_rate THEN 'zero_rate' ELSE 'no_receivers' END AS reason,
       CAST(n_rows AS BIGINT) AS rows
FROM daily WHERE zero_rate OR receiver_rows = 0
"""


def _breakdown_sql(dim: str) -> str:
    return f"""WITH {DOLLAR_VIEW_CTES}
SELECT CAST(date_update AS DATE) AS date_update, {dim},
       {_cents("sum(q8)")} AS amount_total,
       CAST(count(*) AS BIGINT) AS cnt_transactions,
       {_ratio("count(account_number_to)", "count(DISTINCT account_number_to)")} AS avg_transactions_per_account,
       CAST(count(DISTINCT account_number_to) AS BIGINT) AS cnt_accounts_make_transactions
FROM view GROUP BY 1, 2
"""


DAILY_METRICS_BY_CURRENCY_SQL = _breakdown_sql("currency_code")
DAILY_METRICS_BY_COUNTRY_SQL = _breakdown_sql("country")
DAILY_METRICS_BY_TRANSACTION_TYPE_SQL = _breakdown_sql("transaction_type")

DAILY_RECEIVER_COUNTS_SQL = f"""WITH {DOLLAR_VIEW_CTES}
SELECT CAST(date_update AS DATE) AS date_update, account_number_to,
       CAST(count(*) AS BIGINT) AS transactions, {_cents("sum(q8)")} AS amount_total
FROM view WHERE account_number_to IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_GLOBAL_METRICS_SQL = f"""WITH {DAILY_MART_CTES},
kept AS (
  SELECT v.* FROM view v JOIN daily d ON CAST(v.date_update AS DATE) = d.date_update
  WHERE NOT d.zero_rate AND d.receiver_rows > 0
)
SELECT CAST(date_trunc('month', CAST(date_update AS DATE)) AS DATE) AS month, '420' AS currency_from,
       {_cents("sum(q8)")} AS amount_total,
       CAST(count(*) AS BIGINT) AS cnt_transactions,
       {_ratio("count(account_number_to)", "count(DISTINCT account_number_to)")} AS avg_transactions_per_account,
       CAST(count(DISTINCT account_number_to) AS BIGINT) AS cnt_accounts_make_transactions
FROM kept GROUP BY 1
"""

RANGE_GLOBAL_METRICS_SQL = f"""WITH {DAILY_MART_CTES},
kept AS (
  SELECT v.* FROM view v JOIN daily d ON CAST(v.date_update AS DATE) = d.date_update
  WHERE NOT d.zero_rate AND d.receiver_rows > 0
    AND d.date_update BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'
)
SELECT DATE '2022-10-01' AS start_day, DATE '2022-10-31' AS end_day, '420' AS currency_from,
       {_cents("sum(q8)")} AS amount_total,
       CAST(count(*) AS BIGINT) AS cnt_transactions,
       {_ratio("count(account_number_to)", "count(DISTINCT account_number_to)")} AS avg_transactions_per_account,
       CAST(count(DISTINCT account_number_to) AS BIGINT) AS cnt_accounts_make_transactions
FROM kept
"""

_UNCONVERTED_CTES = r"""
settled AS (
  SELECT *, CAST(transaction_dt AS DATE) AS day FROM staging_transactions
  WHERE status = 'done' AND account_number_from IS NOT NULL AND account_number_from <> -1
),
keys AS (
  SELECT DISTINCT currency_code, CAST(date_update AS DATE) AS day FROM staging_currencies
  WHERE currency_code_with = '420' OR (currency_code = '420' AND currency_code_with = '410')
),
dropped AS (
  SELECT s.* FROM settled s
  WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.currency_code = s.currency_code AND k.day = s.day)
)
"""

UNCONVERTED_SETTLED_TRANSACTIONS_SQL = f"""WITH {_UNCONVERTED_CTES}
SELECT d.operation_id, d.account_number_from, d.account_number_to, d.currency_code, d.country, d.status,
       d.transaction_type, d.amount, d.transaction_dt, d.day,
       CASE WHEN EXISTS (SELECT 1 FROM staging_currencies c WHERE CAST(c.date_update AS DATE) = d.day)
            THEN 'no_quote_for_currency' ELSE 'no_rates_that_day' END AS reason
FROM dropped d
"""

MISSING_RATE_DAYS_SQL = f"""WITH {_UNCONVERTED_CTES}
SELECT day, currency_code, CAST(count(*) AS BIGINT) AS settled_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS settled_amount
FROM dropped GROUP BY 1, 2
"""

RATE_FANOUT_DAYS_SQL = """
SELECT CAST(date_update AS DATE) AS day, currency_code, CAST(count(*) AS BIGINT) AS qualifying_rates
FROM staging_currencies
WHERE currency_code_with = '420' OR (currency_code = '420' AND currency_code_with = '410')
GROUP BY 1, 2 HAVING count(*) >= 2
"""

REPEATED_TRANSACTION_ROWS_SQL = """
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
       transaction_type, amount, transaction_dt, CAST(count(*) AS BIGINT) AS copies
FROM staging_transactions
GROUP BY ALL HAVING count(*) > 1
"""

CONFLICTING_TRANSACTION_KEYS_SQL = """
WITH contents AS (
  SELECT operation_id, transaction_dt, count(*) AS n FROM staging_transactions
  GROUP BY operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, transaction_dt
)
SELECT operation_id, transaction_dt, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM contents GROUP BY 1, 2 HAVING count(*) >= 2
"""

MISSING_MART_DAYS_SQL = f"""WITH {DAILY_MART_CTES}
SELECT * FROM mart_rows WHERE date_update NOT IN (SELECT date_update FROM published_metrics)
"""

MERGE_INSERT_ONLY_SQL = f"""WITH {DAILY_MART_CTES}
SELECT * FROM published_metrics
UNION ALL
SELECT * FROM mart_rows WHERE date_update NOT IN (SELECT date_update FROM published_metrics)
"""

REFRESH_MART_SQL = f"""WITH {DAILY_MART_CTES}
SELECT * FROM published_metrics
UNION ALL
SELECT * FROM mart_rows
WHERE date_update NOT IN (SELECT date_update FROM published_metrics)
  AND date_update BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'
"""

_FIGURES = ("currency_from", "amount_total", "cnt_transactions", "avg_transactions_per_account", "cnt_accounts_make_transactions")
RESTATE_MART_DAYS_SQL = f"""WITH {DAILY_MART_CTES}
SELECT p.date_update,
       {", ".join(f"CASE WHEN m.date_update IS NULL THEN p.{c} ELSE m.{c} END AS {c}" for c in _FIGURES)},
       m.date_update IS NOT NULL AND ({" OR ".join(f"p.{c} IS DISTINCT FROM m.{c}" for c in _FIGURES)}) AS restated
FROM published_metrics p
LEFT JOIN mart_rows m ON m.date_update = p.date_update AND m.date_update BETWEEN '2022-10-01' AND '2022-10-05'
"""

WRITE_MART_TABLE_SQL = DAILY_GLOBAL_METRICS_SQL

MART_DRIFT_SQL = f"""WITH {DAILY_MART_CTES}
SELECT p.date_update,
       p.amount_total AS published_amount_total, m.amount_total AS computed_amount_total,
       p.cnt_transactions AS published_cnt_transactions, m.cnt_transactions AS computed_cnt_transactions,
       p.cnt_accounts_make_transactions AS published_cnt_accounts,
       m.cnt_accounts_make_transactions AS computed_cnt_accounts,
       (m.date_update IS NULL
        OR p.amount_total IS DISTINCT FROM m.amount_total
        OR p.cnt_transactions IS DISTINCT FROM m.cnt_transactions
        OR p.cnt_accounts_make_transactions IS DISTINCT FROM m.cnt_accounts_make_transactions
        OR p.avg_transactions_per_account IS DISTINCT FROM m.avg_transactions_per_account) AS differs
FROM published_metrics p LEFT JOIN mart_rows m ON p.date_update = m.date_update
"""

DISTINCT_TRANSACTION_DATES_SQL = """
SELECT day, strftime(day, '%Y-%m-%d') AS day_text, CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS position
FROM (SELECT DISTINCT CAST(transaction_dt AS DATE) AS day FROM staging_transactions)
"""

_CALENDAR = """
calendar AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2022-10-01', DATE '2022-10-31', INTERVAL 1 DAY) t(d)
),
staged AS (SELECT DISTINCT CAST(transaction_dt AS DATE) AS day FROM staging_transactions)
"""

BACKFILL_CALENDAR_SQL = f"""WITH {_CALENDAR}
SELECT c.day, strftime(c.day, '%Y-%m-%d') AS day_text, s.day IS NOT NULL AS staged
FROM calendar c LEFT JOIN staged s ON c.day = s.day
"""

ACTIVE_DATES_IN_RANGE_SQL = f"""WITH {_CALENDAR}
SELECT c.day, strftime(c.day, '%Y-%m-%d') AS day_text FROM calendar c JOIN staged s ON c.day = s.day
"""

ROUTE_FILES_BY_NAME_SQL = """
SELECT file_name,
       CASE WHEN contains(file_name, 'currencies') THEN 'currencies'
            WHEN contains(file_name, 'batch') THEN 'transactions' END AS target
FROM (SELECT DISTINCT file_name FROM drop_lines)
"""

ORDER_FILES_BY_SEQUENCE_SQL = """
WITH f AS (
  SELECT file_name,
         CASE WHEN regexp_extract(file_name, '([0-9]+)', 1) = '' THEN -1
              ELSE CAST(regexp_extract(file_name, '([0-9]+)', 1) AS BIGINT) END AS sequence
  FROM (SELECT DISTINCT file_name FROM drop_lines)
)
SELECT file_name, sequence, CAST(row_number() OVER (ORDER BY sequence, file_name) AS INTEGER) AS load_rank FROM f
"""

UNSEEN_FILES_SQL = """
SELECT file_name, CAST(count(*) AS BIGINT) AS lines FROM drop_lines
WHERE file_name NOT IN (SELECT file_name FROM fetched_files)
GROUP BY 1
"""

# Landing-line parsing: fields split at every comma after removing one
# trailing carriage return; empty fields are null.
_TX_LINES = r"""
tx_lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS clean
  FROM drop_lines
  WHERE NOT contains(file_name, 'currencies') AND contains(file_name, 'batch')
),
tx_split AS (
  SELECT file_name, line_no, line, regexp_full_match(clean, '\s*') AS blank, string_split(clean, ',') AS f
  FROM tx_lines
),
tx_raw AS (
  SELECT file_name, line_no, line, blank, len(f) = 9 AS width_ok,
         nullif(f[1], '') AS r_op, nullif(f[2], '') AS r_from, nullif(f[3], '') AS r_to, nullif(f[4], '') AS r_code,
         nullif(f[5], '') AS r_country, nullif(f[6], '') AS r_status, nullif(f[7], '') AS r_type,
         nullif(f[8], '') AS r_amount, nullif(f[9], '') AS r_dt
  FROM tx_split
),
tx_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(r_from, '[+-]?[0-9]+') THEN TRY_CAST(r_from AS BIGINT) END AS v_from,
    CASE WHEN regexp_full_match(r_to, '[+-]?[0-9]+') THEN TRY_CAST(r_to AS BIGINT) END AS v_to,
    CASE WHEN regexp_full_match(r_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN round(TRY_CAST(r_amount AS DECIMAL(38,18)), 2) END AS v_amount_exact,
    CASE WHEN regexp_full_match(r_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
         THEN date_trunc('millisecond', TRY_CAST(r_dt AS TIMESTAMP)) END AS v_dt
  FROM tx_raw
),
tx_checked AS (
  SELECT *,
    CASE WHEN v_amount_exact IS NOT NULL AND abs(v_amount_exact) <= 9999999999999999.99
         THEN CAST(v_amount_exact AS DECIMAL(18,2)) END AS v_amount,
    (NOT blank AND (
       NOT width_ok
       OR r_op IS NULL OR NOT regexp_full_match(r_op, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
       OR (r_from IS NOT NULL AND v_from IS NULL) OR (r_to IS NOT NULL AND v_to IS NULL)
       OR coalesce(length(r_code) > 3, false) OR coalesce(length(r_country) > 128, false)
       OR coalesce(length(r_status) > 32, false) OR coalesce(length(r_type) > 32, false)
       OR (r_amount IS NOT NULL AND (v_amount_exact IS NULL OR abs(v_amount_exact) > 9999999999999999.99))
       OR v_dt IS NULL)) AS rejected
  FROM tx_typed
)
"""

_RATE_LINES = r"""
rate_lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS clean
  FROM drop_lines WHERE contains(file_name, 'currencies')
),
rate_split AS (
  SELECT file_name, line_no, line, regexp_full_match(clean, '\s*') AS blank, string_split(clean, ',') AS f
  FROM rate_lines
),
rate_raw AS (
  SELECT file_name, line_no, line, blank, len(f) = 4 AS width_ok,
         nullif(f[1], '') AS r_code, nullif(f[2], '') AS r_with, nullif(f[3], '') AS r_date, nullif(f[4], '') AS r_div
  FROM rate_split
),
rate_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(r_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
         THEN date_trunc('millisecond', TRY_CAST(r_date AS TIMESTAMP)) END AS v_date,
    CASE WHEN regexp_full_match(r_div, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN round(TRY_CAST(r_div AS DECIMAL(38,18)), 2) END AS v_div_exact
  FROM rate_raw
),
rate_checked AS (
  SELECT *,
    CASE WHEN abs(v_div_exact) <= 999.99 THEN CAST(v_div_exact AS DECIMAL(5,2)) END AS v_div,
    (NOT blank AND (
       NOT width_ok
       OR coalesce(length(r_code) > 3, false) OR coalesce(length(r_with) > 3, false)
       OR (r_date IS NOT NULL AND v_date IS NULL)
       OR (r_div IS NOT NULL AND (v_div_exact IS NULL OR abs(v_div_exact) > 999.99)))) AS rejected
  FROM rate_typed
)
"""

LOAD_TRANSACTIONS_CSV_SQL = f"""WITH {_TX_LINES}
SELECT file_name, line_no, r_op AS operation_id, v_from AS account_number_from, v_to AS account_number_to,
       r_code AS currency_code, r_country AS country, r_status AS status, r_type AS transaction_type,
       v_amount AS amount, v_dt AS transaction_dt
FROM tx_checked WHERE NOT blank AND NOT rejected
"""

LOAD_CURRENCIES_CSV_SQL = f"""WITH {_RATE_LINES}
SELECT file_name, line_no, v_date AS date_update, r_code AS currency_code, r_with AS currency_code_with,
       v_div AS currency_code_div
FROM rate_checked WHERE NOT blank AND NOT rejected
"""

CSV_REJECT_REPORT_SQL = f"""WITH {_TX_LINES}, {_RATE_LINES}
SELECT file_name, line_no, line FROM tx_checked WHERE rejected
UNION ALL
SELECT file_name, line_no, line FROM rate_checked WHERE rejected
"""


RATE_GAPS_SQL = """
SELECT CAST(t.transaction_dt AS DATE) AS day, t.currency_code, count(*) AS settled_rows,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS settled_amount
FROM staging_transactions t
WHERE t.status = 'done' AND t.account_number_from IS NOT NULL AND t.account_number_from <> -1
  AND t.currency_code IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM staging_currencies c
    WHERE CAST(c.date_update AS DATE) = CAST(t.transaction_dt AS DATE)
      AND (c.currency_code = t.currency_code OR c.currency_code_with = t.currency_code))
GROUP BY 1, 2
"""

OPERATION_LIFECYCLES_SQL = """
WITH spans AS (
  SELECT operation_id, min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
         min(transaction_dt) FILTER (WHERE status = 'done') AS settled_dt
  FROM staging_transactions GROUP BY 1
),
finals AS (
  SELECT s.operation_id,
         CASE WHEN count(*) = count(t.status) AND count(DISTINCT t.status) = 1 THEN min(t.status) END AS final_status
  FROM spans s JOIN staging_transactions t ON t.operation_id = s.operation_id AND t.transaction_dt = s.last_dt
  GROUP BY 1
)
SELECT operation_id, first_dt, last_dt, final_status, settled_dt,
       (epoch_us(settled_dt) - epoch_us(first_dt)) // 1000 AS ms_to_settle
FROM spans JOIN finals USING (operation_id)
"""

DAILY_VOLUME_NET_OF_CHARGEBACKS_SQL = f"""WITH {DOLLAR_VIEW_CTES},
marked AS (
  SELECT CAST(v.date_update AS DATE) AS day, q8, EXISTS (
    SELECT 1 FROM staging_transactions c
    WHERE c.operation_id = v.operation_id AND c.status = 'chargeback' AND c.transaction_dt >= v.transaction_dt
  ) AS reversed
  FROM view v
),
sums AS (
  SELECT day, count(*) AS view_rows, count(*) FILTER (WHERE reversed) AS reversed_rows,
         COALESCE(sum(q8), 0) AS gross, COALESCE(sum(q8) FILTER (WHERE reversed), 0) AS taken_back,
         COALESCE(sum(q8) FILTER (WHERE NOT reversed), 0) AS net
  FROM marked GROUP BY 1
)
SELECT day, view_rows, reversed_rows, {_cents("gross")} AS gross_amount,
       {_cents("taken_back")} AS reversed_amount, {_cents("net")} AS net_amount
FROM sums
"""


ACCOUNT_STATEMENTS_SQL = f"""WITH {DOLLAR_VIEW_CTES},
moves AS (
  SELECT account_number_to AS account_number, CAST(date_update AS DATE) AS day, q8 AS received, 0 AS sent FROM view
  UNION ALL
  SELECT account_number_from, CAST(date_update AS DATE), 0, q8 FROM view
),
daily AS (
  SELECT account_number, day, COALESCE(sum(received), 0) AS received, COALESCE(sum(sent), 0) AS sent
  FROM moves WHERE account_number IS NOT NULL GROUP BY 1, 2
),
running AS (
  SELECT *, (SELECT sum(e.received - e.sent) FROM daily e WHERE e.account_number = d.account_number AND e.day <= d.day)
    AS balance
  FROM daily d
)
SELECT account_number, day, {_cents("received")} AS received, {_cents("sent")} AS sent, {_cents("balance")} AS balance
FROM running
"""

# The latest quote is looked up for each transaction by itself.
DAILY_VOLUME_WITH_LAST_KNOWN_RATES_SQL = f"""WITH {DOLLAR_VIEW_CTES.replace(
    "SELECT * FROM staging_currencies\n  WHERE currency_code_with",
    "SELECT * FROM staging_currencies\n  WHERE currency_code_div <> 0 AND (currency_code_with",
).replace("currency_code_with = '410')\n)", "currency_code_with = '410'))\n)")},
quoted AS (SELECT CAST(date_update AS DATE) AS day, sum(q8) AS q8 FROM view GROUP BY 1),
unquoted AS (
  SELECT CAST(transaction_dt AS DATE) AS day, currency_code, CAST(amount * 100 AS HUGEINT) AS x, (
    SELECT CAST(max_by(q.currency_code_div, q.date_update) * 100 AS HUGEINT) FROM qualifying q
    WHERE q.currency_code = s.currency_code AND q.currency_code_with = '420'
      AND CAST(q.date_update AS DATE) < CAST(s.transaction_dt AS DATE)
  ) AS y
  FROM settled s
  WHERE NOT EXISTS (
    SELECT 1 FROM qualifying q
    WHERE q.currency_code = s.currency_code AND CAST(q.date_update AS DATE) = CAST(s.transaction_dt AS DATE)
  )
),
priced AS (
  SELECT day, COALESCE(currency_code = '420' OR y IS NOT NULL, false) AS known,
         CASE WHEN currency_code = '420' THEN x * 1000000
              ELSE sign(x) * sign(y) * ((2 * abs(x) * 100000000 + abs(y)) // (2 * abs(y))) END AS q8
  FROM unquoted
),
carried AS (
  SELECT day, count(*) FILTER (WHERE known) AS carried_rows, sum(q8) FILTER (WHERE known) AS q8,
         count(*) FILTER (WHERE NOT known) AS unpriced_rows
  FROM priced GROUP BY 1
),
days AS (SELECT DISTINCT CAST(transaction_dt AS DATE) AS day FROM settled),
sums AS (
  SELECT day, COALESCE(q.q8, 0) AS quoted, COALESCE(carried_rows, 0) AS carried_rows, COALESCE(c.q8, 0) AS carried,
         COALESCE(unpriced_rows, 0) AS unpriced_rows
  FROM days LEFT JOIN quoted q USING (day) LEFT JOIN carried c USING (day)
)
SELECT day, {_cents("quoted")} AS quoted_amount, carried_rows, {_cents("carried")} AS carried_amount, unpriced_rows
FROM sums
"""

DAILY_OPERATION_BACKLOG_SQL = """
WITH days AS (SELECT DISTINCT CAST(transaction_dt AS DATE) AS day FROM staging_transactions),
seen AS (
  SELECT day, operation_id, status, transaction_dt,
         max(transaction_dt) OVER (PARTITION BY day, operation_id) AS last_dt
  FROM days JOIN staging_transactions ON CAST(transaction_dt AS DATE) <= day
),
standing AS (
  SELECT day, operation_id, last_dt,
         CASE WHEN count(*) = count(status) AND min(status) = max(status) THEN min(status) END AS status
  FROM seen WHERE transaction_dt = last_dt GROUP BY 1, 2, 3
)
SELECT day, status, count(*) AS operations, min(last_dt) AS oldest_dt FROM standing GROUP BY 1, 2
"""


TOPIC_REDELIVERIES_SQL = """
WITH ranked AS (
  SELECT "partition", "offset", value,
         row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") AS rk,
         count(*) OVER (PARTITION BY value) AS copies
  FROM topic_messages WHERE value IS NOT NULL
),
firsts AS (SELECT value, "partition" AS first_partition, "offset" AS first_offset FROM ranked WHERE rk = 1)
SELECT r."partition", r."offset", f.first_partition, f.first_offset, CAST(r.copies AS BIGINT) AS copies
FROM ranked r JOIN firsts f ON r.value = f.value
WHERE r.rk > 1
"""


# Topic records as JSON envelopes: a value that is not UTF-8 text holding a
# JSON object has no envelope.
_ENVELOPE_CTES = """
raw AS (SELECT "partition", "offset", value, try(decode(value)) AS txt FROM topic_messages),
env AS (
  SELECT "partition", "offset", value,
         CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
  FROM raw
),
typed AS (SELECT *, json_extract_string(obj, '$.object_type') AS object_type FROM env)
"""

MESSAGE_TYPE_COUNTS_SQL = f"""WITH {_ENVELOPE_CTES}
SELECT object_type, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT json_extract_string(obj, '$.object_id')) AS BIGINT) AS distinct_object_ids
FROM typed GROUP BY 1
"""

UNROUTABLE_MESSAGES_SQL = f"""WITH {_ENVELOPE_CTES}
SELECT "partition", "offset",
       CASE WHEN obj IS NOT NULL THEN object_type END AS object_type,
       CASE WHEN value IS NULL THEN 'null_value' WHEN obj IS NULL THEN 'not_json' ELSE 'unknown_type' END AS reason
FROM typed
WHERE obj IS NULL OR object_type IS NULL OR object_type NOT IN ('CURRENCY', 'TRANSACTION')
"""

BROKEN_PAYLOADS_SQL = f"""WITH {_ENVELOPE_CTES},
routed AS (
  SELECT "partition", "offset",
         CASE object_type WHEN 'CURRENCY' THEN 'currencies' WHEN 'TRANSACTION' THEN 'transactions' END AS route,
         json_extract(obj, '$.payload') AS p
  FROM typed WHERE obj IS NOT NULL
),
inner_text AS (
  SELECT *, CASE WHEN json_type(p) = 'VARCHAR' THEN json_extract_string(p, '$') END AS s FROM routed
)
SELECT "partition", "offset", route FROM inner_text
WHERE route IS NOT NULL AND NOT (
  coalesce(json_type(p) = 'OBJECT', false)
  OR CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END
)
"""


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    return {
        "filter_settled_transactions": FILTER_SETTLED_TRANSACTIONS_SQL,
        "select_dollar_rates": SELECT_DOLLAR_RATES_SQL,
        "join_daily_rates": JOIN_DAILY_RATES_SQL,
        "convert_to_dollars": CONVERT_TO_DOLLARS_SQL,
        "transactions_dollars_view": TRANSACTIONS_DOLLARS_VIEW_SQL,
        "filter_mart_day": FILTER_MART_DAY_SQL,
        "daily_global_metrics": DAILY_GLOBAL_METRICS_SQL,
        "daily_amount_total": DAILY_AMOUNT_TOTAL_SQL,
        "daily_transaction_count": DAILY_TRANSACTION_COUNT_SQL,
        "daily_distinct_accounts": DAILY_DISTINCT_ACCOUNTS_SQL,
        "daily_transactions_per_account": DAILY_TRANSACTIONS_PER_ACCOUNT_SQL,
        "withheld_mart_days": WITHHELD_MART_DAYS_SQL,
        "daily_metrics_by_currency": DAILY_METRICS_BY_CURRENCY_SQL,
        "daily_metrics_by_country": DAILY_METRICS_BY_COUNTRY_SQL,
        "daily_metrics_by_transaction_type": DAILY_METRICS_BY_TRANSACTION_TYPE_SQL,
        "daily_receiver_counts": DAILY_RECEIVER_COUNTS_SQL,
        "monthly_global_metrics": MONTHLY_GLOBAL_METRICS_SQL,
        "range_global_metrics": RANGE_GLOBAL_METRICS_SQL,
        "unconverted_settled_transactions": UNCONVERTED_SETTLED_TRANSACTIONS_SQL,
        "missing_rate_days": MISSING_RATE_DAYS_SQL,
        "rate_fanout_days": RATE_FANOUT_DAYS_SQL,
        "repeated_transaction_rows": REPEATED_TRANSACTION_ROWS_SQL,
        "conflicting_transaction_keys": CONFLICTING_TRANSACTION_KEYS_SQL,
        "missing_mart_days": MISSING_MART_DAYS_SQL,
        "merge_insert_only": MERGE_INSERT_ONLY_SQL,
        "refresh_mart": REFRESH_MART_SQL,
        "restate_mart_days": RESTATE_MART_DAYS_SQL,
        "write_mart_table": WRITE_MART_TABLE_SQL,
        "mart_drift": MART_DRIFT_SQL,
        "distinct_transaction_dates": DISTINCT_TRANSACTION_DATES_SQL,
        "backfill_calendar": BACKFILL_CALENDAR_SQL,
        "active_dates_in_range": ACTIVE_DATES_IN_RANGE_SQL,
        "rate_gaps": RATE_GAPS_SQL,
        "operation_lifecycles": OPERATION_LIFECYCLES_SQL,
        "daily_volume_net_of_chargebacks": DAILY_VOLUME_NET_OF_CHARGEBACKS_SQL,
        "account_statements": ACCOUNT_STATEMENTS_SQL,
        "daily_volume_with_last_known_rates": DAILY_VOLUME_WITH_LAST_KNOWN_RATES_SQL,
        "daily_operation_backlog": DAILY_OPERATION_BACKLOG_SQL,
    }
