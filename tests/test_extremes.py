"""Values at the edges, all made up for the tests: rates, dates, amounts, contacts and feeds without a good line."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import columns as c
from ledgerlake.operators.joins import operation_totals_by_account
from ledgerlake.plans.analytics import approx_distinct_by


def test_very_small_and_large_rates(spark):
    operation = spark.createDataFrame([(1, 1, 2_000_000_000)] * 5 + [(2, 2, 1)], "id_account long, id_currency long, amount int")
    currency = spark.createDataFrame([(1, 4e-9), (2, 2e10)], "id long, exchange2_rub double")
    got = {r.id_account: r.rub for r in operation_totals_by_account(operation, currency).collect()}
    assert got == pytest.approx({1: 40.0, 2: 2e10})


def values(spark, column, texts):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    return [r[0] for r in frame.orderBy("i").select(column("s")).collect()]


def test_dates_and_amounts_never_stop_a_load(spark):
    assert values(spark, c.feed_date, ["1/1/2147483647", "1/1/99999999999", "2/8/23", "31/2/23", "1/1/7999"]) == [None, None, dt.date(2023, 8, 2), None, dt.date(9999, 1, 1)]
    amounts = ["9" * 39, "9" * 38 + ".9", "2147483647.4", "2147483647.5", "-2.5", "2.4999999"]
    assert values(spark, lambda s: c.fits_int(c.feed_amount_rounded(s)), amounts) == [False, False, True, False, True, True]
    assert [int(v) for v in values(spark, c.feed_amount_rounded, amounts)[4:]] == [-3, 2]


def test_contacts_and_blanks(spark):
    assert values(spark, c.phone_ok, ["79991234567", "79991234567\n", "7999 123-45-67"]) == [True, False, True]
    assert values(spark, c.email_ok, ["a@b.c", "a b@b.c", " a@b.c "]) == [True, False, True]
    assert values(spark, c.is_blank, [" ", " x", None]) == [True, False, True]


def test_day_without_known_accounts_counts_zero(spark):
    rows = spark.createDataFrame([("a", None), ("b", 1), ("b", 1), ("b", 2)], "day string, account long")
    assert {tuple(r) for r in approx_distinct_by(rows, "day", "account", "n").collect()} == {("a", 0), ("b", 2)}
