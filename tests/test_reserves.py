"""The reserve forecast against the same rules applied credit by credit."""

import datetime as dt
from collections import defaultdict

import duckdb
import pytest
from helpers import assert_same_rows, rows_of_spark

from ledgerlake.plans.reserves import reserve_forecast
from ledgerlake.sources.tables import Tables


def following(month):
    return (month + dt.timedelta(days=31)).replace(day=1)


def credit_by_credit(base):
    read = lambda sql: duckdb.sql(sql.replace("[", f"'{base}/").replace("]", ".parquet'")).fetchall()
    rows = defaultdict(lambda: [0.0, 0])
    for currency, start, end, left, rate, payment in read(
            "SELECT a.id_currency, date_start, date_end, sum, interest_rate, payment_month FROM [credit] k "
            "JOIN [account] a ON a.id = k.id_account JOIN [currency] c ON c.id = a.id_currency"):
        if start is None or end is None:
            continue
        month = following(start.replace(day=1))
        while month <= end:
            paid = 0.0
            if None not in (left, rate, payment):
                left *= 1 + rate / 12
                paid = min(payment, left)
                left -= paid
            if month > dt.date(2023, 5, 1):
                rows[currency, month][0] += paid
            month = following(month)
    for currency, end, due in read("SELECT a.id_currency, date_end, sum FROM [deposit] d JOIN [account] a ON a.id = d.id_account "
                                   "JOIN [currency] c ON c.id = a.id_currency WHERE date_end >= DATE '2023-06-01'"):
        rows[currency, end.replace(day=1)][1] += due or 0
    reserve, out = dict(read("SELECT id, available FROM [currency]")), []
    for (currency, month), (paid, due) in sorted(rows.items()):
        if reserve[currency] is not None:
            reserve[currency] += paid - due
        out.append((currency, month, paid, due, reserve[currency]))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reserve_forecast(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(rows_of_spark(reserve_forecast(Tables(spark, base))), credit_by_credit(base), tol=1e-7)
