"""Hand-derived answers of the reports on a small bank built in the test, order included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import reports as r
from ledgerlake.schema import TABLE_DDL

D = dt.date


def _table(spark, name, columns, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} {dict(x.split() for x in TABLE_DDL[name].split(', '))[c]}"
                                                for c in columns))
    full = [F.col(c) if c in columns else F.lit(None).cast(t).alias(c)
            for c, t in (x.split() for x in TABLE_DDL[name].split(", "))]
    return df.select(*full)


@pytest.fixture(scope="module")
def bank(spark):
    # made-up rows for the test
    return {
        "currency": _table(spark, "currency", ["id", "name", "exchange2_rub"],
                           [(1, "RUB", 1.0), (2, "USD", 2.5), (3, "DZD", 0.5), (4, "DZD", 0.25), (5, "IDR", 10.0)]),
        "client": _table(spark, "client", ["id", "name"], [(1, "Ann"), (2, "Bo"), (3, "Ann"), (4, "Cy"), (5, "Di")]),
        "account": _table(spark, "account", ["id", "balance", "blocked", "id_currency"],
                          [(1, 100, False, 1), (2, 5, True, 2), (3, 7, True, 3), (4, None, False, 1), (5, 40, False, 1)]),
        "accountclient": _table(spark, "accountclient", ["id", "id_account", "id_client"],
                                [(1, 1, 1), (2, 2, 1), (3, 2, 2), (4, 3, 2), (5, 4, 3), (6, 5, 4)]),
        "credit": _table(spark, "credit", ["id", "sum", "id_account"], [(1, 500, 2), (2, None, 4), (3, 100, 5)]),
        "deposit": _table(spark, "deposit", ["id", "id_account"], [(1, 1), (2, 1), (3, 2)]),
        "operation": _table(spark, "operation", ["id", "amount", "place", "date", "blocked", "id_currency", "id_account"], [
            (1, -10, "Omsk, A 1", D(2023, 5, 16), False, 1, 1),
            (2, -15, "Omsk, B 2", D(2023, 4, 2), True, 1, 1),
            (3, -101, "Tver, C, 3", D(2023, 5, 16), False, 2, 2),
            (4, 1999, "MUMBAI", D(2023, 5, 16), False, 3, 3),
            (5, 4000, None, D(2023, 5, 16), False, 4, 4),
            (6, -7, "DELHI", D(2023, 4, 1), False, 1, 1)]),
    }


def rows(df):
    return [tuple(x) for x in df.collect()]


def test_blocked_accounts_by_client(bank):
    assert rows(r.blocked_accounts_by_client(bank)) == [(2, "Bo", 2), (1, "Ann", 1)]


def test_most_active_client_rounds_half_to_even(bank):
    assert rows(r.most_active_client(bank)) == [(1, "Ann", 4, -284.0)]


def test_turnover_by_currency_keeps_both_dzd(bank):
    assert rows(r.turnover_by_currency(bank)) == [(2, "USD", -252.0), (1, "RUB", -32.0), (3, "DZD", 1000.0),
                                                  (4, "DZD", 1000.0)]


def test_small_operations_on_day(bank):
    assert sorted(rows(r.small_operations_on_day(bank))) == sorted([("RUB", -10.0), ("USD", -252.0),
                                                                    ("DZD", 1000.0)])


def test_client_wealth_null_first(bank):
    assert rows(r.client_wealth(bank)) == [(3, "Ann", None), (1, "Ann", 112.0), (4, "Cy", 40.0), (2, "Bo", 16.0)]


def test_average_by_city(bank):
    assert rows(r.average_by_city(bank)) == [(None, 4000), ("", 996), ("Omsk", -13), ("Tver", -101)]


def test_daily_average(bank):
    assert rows(r.daily_average(bank)) == [(D(2023, 5, 16), 434.0), (D(2023, 4, 1), -7.0), (D(2023, 4, 2), -15.0)]


def test_depositor_spending_counts_pairs(bank):
    assert rows(r.depositor_spending(bank)) == [(1, "Ann", -30)]


def test_credit_ranking_null_total_first(bank):
    assert sorted(rows(r.credit_ranking(bank))) == [(1, "Ann", 2), (2, "Bo", 2), (3, "Ann", 1), (4, "Cy", 4)]


def test_clients_with_most_operations(bank):
    assert rows(r.clients_with_most_operations(bank)) == [(1, "Ann", 4, -284.0)]
