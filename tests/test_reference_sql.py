"""Every batch query with reference SQL returns exactly the SQL's rows (as multisets)."""

import os

import pytest

from ledgerlake.plans import conversion, mart, metrics, quality
from ledgerlake.plans.reference_sql import reference_queries
from tests.conftest import data_dir
from tests.oracle import compare, duckdb_rows

QUERIES = {
    "filter_settled_transactions": conversion.filter_settled_transactions,
    "select_dollar_rates": conversion.select_dollar_rates,
    "join_daily_rates": conversion.join_daily_rates,
    "convert_to_dollars": conversion.convert_to_dollars,
    "transactions_dollars_view": conversion.transactions_dollars_view,
    "filter_mart_day": conversion.filter_mart_day,
    "daily_global_metrics": metrics.daily_global_metrics,
    "daily_amount_total": metrics.daily_amount_total,
    "daily_transaction_count": metrics.daily_transaction_count,
    "daily_distinct_accounts": metrics.daily_distinct_accounts,
    "daily_transactions_per_account": metrics.daily_transactions_per_account,
    "withheld_mart_days": metrics.withheld_mart_days,
    "daily_metrics_by_currency": metrics.daily_metrics_by_currency,
    "daily_metrics_by_country": metrics.daily_metrics_by_country,
    "daily_metrics_by_transaction_type": metrics.daily_metrics_by_transaction_type,
    "daily_receiver_counts": metrics.daily_receiver_counts,
    "monthly_global_metrics": metrics.monthly_global_metrics,
    "range_global_metrics": metrics.range_global_metrics,
    "unconverted_settled_transactions": quality.unconverted_settled_transactions,
    "missing_rate_days": quality.missing_rate_days,
    "rate_fanout_days": quality.rate_fanout_days,
    "repeated_transaction_rows": quality.repeated_transaction_rows,
    "conflicting_transaction_keys": quality.conflicting_transaction_keys,
    "missing_mart_days": quality.missing_mart_days,
    "merge_insert_only": mart.merge_insert_only,
    "refresh_mart": mart.refresh_mart,
    "restate_mart_days": mart.restated_mart,
    "write_mart_table": mart.write_mart_table,
    "mart_drift": quality.mart_drift,
    "distinct_transaction_dates": quality.distinct_transaction_dates,
    "backfill_calendar": quality.backfill_calendar,
    "active_dates_in_range": quality.active_dates_in_range,
    "rate_gaps": quality.rate_gaps,
    "operation_lifecycles": quality.operation_lifecycles,
    "daily_volume_net_of_chargebacks": quality.daily_volume_net_of_chargebacks,
    "account_statements": quality.account_statements,
    "daily_volume_with_last_known_rates": quality.daily_volume_with_last_known_rates,
    "daily_operation_backlog": quality.daily_operation_backlog,
}

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))]


def test_every_reference_query_is_checked():
    assert set(reference_queries()) == set(QUERIES)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    spark_rows = [tuple(r) for r in QUERIES[name](spark, folder).collect()]
    sql_rows = duckdb_rows(folder, reference_queries()[name])
    extra, missing = compare(spark_rows, sql_rows)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
