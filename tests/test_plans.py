"""Physical plans: no Cartesian products, no row-at-a-time Python, filters and pruning at the scan."""

import re

import pytest

from ledgerlake.plans import analytics, integrity, reports
from ledgerlake.sources.tables import Tables

JOBS = [
    reports.blocked_accounts_by_client, reports.client_operation_totals, reports.most_active_client,
    reports.clients_with_most_operations, reports.turnover_by_currency, reports.small_operations_on_day,
    reports.client_wealth, reports.average_by_city, reports.daily_average, reports.depositor_spending,
    integrity.primary_key_violations, integrity.foreign_key_violations, integrity.schema_conformance,
    integrity.card_account_mismatch, integrity.card_currency_mismatch, integrity.blocked_account_operations,
    analytics.currency_turnover_by_day, analytics.client_monthly_spending, analytics.client_rolling_spending,
    analytics.client_portfolio, analytics.spending_by_age_band, analytics.dormant_accounts,
    analytics.account_daily_net_flow, analytics.operation_amount_zscore, analytics.top_places,
    analytics.blocked_share_by_city, analytics.city_turnover, analytics.approx_daily_accounts,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_product_or_row_udf(spark, sf0001, job):
    plan = _plan(job(Tables(spark, sf0001)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(reports.small_operations_on_day(Tables(spark, sf0001)))
    assert "PushedFilters: [IsNotNull(date), EqualTo(date,2023-05-16)" in plan
    assert "ReadSchema: struct<amount:int,date:date,id_currency:bigint>" in plan


def test_single_partition_work_is_bounded(spark, sf0001):
    """In the credit ranking, one task only ever sees the table of bucket totals (an aggregate by bucket)."""
    df = reports.credit_ranking(Tables(spark, sf0001))
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        below = next(line for line in lines[i + 1:] if line.strip())
        assert "HashAggregate" in below and "_rank_bucket" in below


def test_foreign_keys_read_each_table_twice(spark, sf0001):
    """Once for its keys and once for the rows that hold a missing one, whatever the number of keys."""
    plan = _plan(integrity.foreign_key_violations(Tables(spark, sf0001)))
    scans = re.findall(r"FileScan parquet .*?/(\w+)\.parquet", plan)
    assert len(set(scans)) == 10 and max(map(scans.count, set(scans))) <= 2
