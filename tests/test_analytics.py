"""Analytic views against SQL statements or plain-Python versions of their rules."""

import datetime as dt
import math
import unicodedata
from collections import defaultdict

import pandas as pd
import pytest

from helpers import assert_rows_match_either, assert_same_rows, duck, exact_rates, rows_of_pandas, rows_of_spark
from ledgerlake.plans import analytics as a
from ledgerlake.sources.tables import Tables

SQL_CASES = [
    ("currency_turnover_by_day", a.currency_turnover_by_day, a.CURRENCY_TURNOVER_BY_DAY_SQL),
    ("currency_exposure", a.currency_exposure, a.CURRENCY_EXPOSURE_SQL),
    ("credit_exposure_by_currency", a.credit_exposure_by_currency, a.CREDIT_EXPOSURE_BY_CURRENCY_SQL),
    ("deposit_maturity_schedule", a.deposit_maturity_schedule, a.DEPOSIT_MATURITY_SCHEDULE_SQL),
    ("card_type_activity", a.card_type_activity, a.CARD_TYPE_ACTIVITY_SQL),
    ("client_monthly_spending", a.client_monthly_spending, a.CLIENT_MONTHLY_SPENDING_SQL),
    ("client_rolling_spending", a.client_rolling_spending, a.CLIENT_ROLLING_SPENDING_SQL),
    ("client_portfolio", a.client_portfolio, a.CLIENT_PORTFOLIO_SQL),
    ("active_credit_payments", a.active_credit_payments, a.ACTIVE_CREDIT_PAYMENTS_SQL),
    ("spending_by_age_band", a.spending_by_age_band, a.SPENDING_BY_AGE_BAND_SQL),
    ("dormant_accounts", a.dormant_accounts, a.DORMANT_ACCOUNTS_SQL),
    ("account_daily_net_flow", a.account_daily_net_flow, a.ACCOUNT_DAILY_NET_FLOW_SQL),
    ("operation_amount_zscore", a.operation_amount_zscore, a.OPERATION_AMOUNT_ZSCORE_SQL),
    ("top_places", a.top_places, a.TOP_PLACES_SQL),
]


@pytest.mark.parametrize("name,view,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_view_matches_sql(spark, data_root, name, view, sql, scale):
    base = f"{data_root}/{scale}"
    actual = rows_of_spark(view(Tables(spark, base)))
    expected = rows_of_pandas(duck(sql, base))
    # rounded rouble sums on an exact tie are decided by the exact-decimal statement
    assert_rows_match_either(actual, expected, rows_of_pandas(duck(exact_rates(sql), base)), tol=1e-8)


def _ops(base):
    pdf = duck("SELECT * FROM operation", base)
    return [{k: (None if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v) else v)
             for k, v in r.items()} for r in pdf.to_dict("records")]


def _city(place):
    if place is None:
        return None
    i = place.find(",")
    return "" if i < 0 else place[:i]


def _key(city):
    return None if city is None else unicodedata.normalize("NFKC", city).lower().strip()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_blocked_share_by_city(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    n, b = defaultdict(int), defaultdict(int)
    for r in _ops(base):
        k = _key(_city(r["place"]))
        if k:
            n[k] += 1
            b[k] += 1 if r["blocked"] is True else 0
    expected = [(k, n[k], b[k], b[k] / n[k]) for k in n]
    assert_same_rows(rows_of_spark(a.blocked_share_by_city(Tables(spark, base))), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_city_turnover(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    rate = {int(r.id): (None if r.exchange2_rub != r.exchange2_rub else r.exchange2_rub)
            for r in duck("SELECT * FROM currency", base).itertuples()}
    n, acc, rub, seen = defaultdict(int), defaultdict(set), {}, set()
    for r in _ops(base):
        k = _key(_city(r["place"]))
        if not k or r["id_currency"] not in rate:
            continue
        n[k] += 1
        if r["id_account"] is not None:
            acc[k].add(r["id_account"])
        v = None if r["amount"] is None or rate[r["id_currency"]] is None else r["amount"] * rate[r["id_currency"]]
        if v is not None:
            rub[k] = rub.get(k, 0.0) + v
        seen.add(k)
    expected = [(k, n[k], len(acc[k]), rub.get(k)) for k in seen]
    assert_same_rows(rows_of_spark(a.city_turnover(Tables(spark, base))), expected, tol=1e-9)


def _payoff(total, rate, pay):
    if total is None or rate is None or pay is None:
        return None, None
    balance, months, paid = float(total), 0, 0.0
    factor = 1.0 + rate / 12
    while balance > 0 and months < 1200:
        grown = balance * factor
        p = min(float(pay), grown)
        balance, months, paid = grown - p, months + 1, paid + p
    return (months, paid) if balance <= 0 else (None, None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_credit_payoff_months(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    expected = []
    for r in duck("SELECT * FROM credit", base).to_dict("records"):
        clean = {k: (None if v is None or v is pd.NA or (isinstance(v, float) and v != v) else v) for k, v in r.items()}
        m, p = _payoff(clean["sum"], clean["interest_rate"], clean["payment_month"])
        expected.append((int(clean["id"]), m, p))
    assert_same_rows(rows_of_spark(a.credit_payoff_months(Tables(spark, base))), expected, tol=1e-9)


def _months(s, e):
    if s is None or e is None:
        return None
    if e <= s:
        return 0
    return (e.year - s.year) * 12 + e.month - s.month - (1 if e.day < s.day else 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_deposit_value_at_end(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    expected = []
    for r in duck("SELECT * FROM deposit", base).to_dict("records"):
        c = {k: (None if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v) else v)
             for k, v in r.items()}
        s = c["date_start"].date() if c["date_start"] is not None else None
        e = c["date_end"].date() if c["date_end"] is not None else None
        m = _months(s, e)
        v = None if None in (m, c["sum"], c["interest_rate"]) else c["sum"] * (1 + c["interest_rate"] / 12) ** m
        expected.append((int(c["id"]), m, v))
    assert_same_rows(rows_of_spark(a.deposit_value_at_end(Tables(spark, base))), expected, tol=1e-9)


def test_months_edge_cases(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 31), dt.date(2023, 2, 28)), (dt.date(2023, 1, 15), dt.date(2023, 3, 15)),
                                (dt.date(2023, 5, 1), dt.date(2023, 4, 1)), (None, dt.date(2023, 1, 1))], "s date, e date")
    from ledgerlake.functions.columns import whole_months
    assert [r[0] for r in df.select(whole_months("s", "e")).collect()] == [0, 2, 0, None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_daily_accounts_within_bounds(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    exact = duck("SELECT date, count(DISTINCT id_account) AS n FROM operation WHERE date IS NOT NULL GROUP BY date", base)
    truth = {r.date.date(): r.n for r in exact.itertuples()}
    got = {r.date: r.accounts for r in a.approx_daily_accounts(Tables(spark, base)).collect()}
    assert set(got) == set(truth)
    for d, n in truth.items():
        assert got[d] == n if n < 100 else abs(got[d] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_city_clients_within_bounds(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    owners = defaultdict(set)
    for r in duck("SELECT id_account, id_client FROM accountclient WHERE id_account IS NOT NULL "
                  "AND id_client IS NOT NULL", base).itertuples():
        owners[r.id_account].add(r.id_client)
    truth = defaultdict(set)
    for r in _ops(base):
        k = _key(_city(r["place"]))
        if k and r["id_account"] in owners:
            truth[k] |= owners[r["id_account"]]
    got = {r.city: r.clients for r in a.approx_city_clients(Tables(spark, base)).collect()}
    assert set(got) == set(truth)
    for k, s in truth.items():
        n = len(s)
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_amount_quantiles_rank_error(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    vals = duck("SELECT o.id_currency AS c, o.amount * x.exchange2_rub AS v FROM operation o "
                "JOIN currency x ON o.id_currency = x.id WHERE o.amount * x.exchange2_rub IS NOT NULL", base)
    groups = {c: sorted(g["v"].tolist()) for c, g in vals.groupby("c")}
    got = {r.id: (r.p50, r.p90, r.p99) for r in a.approx_amount_quantiles(Tables(spark, base)).collect()}
    assert set(got) == set(groups)
    for c, values in groups.items():
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[c]):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_frequent_places(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    counts = duck("SELECT place, count(*) AS c FROM operation WHERE place IS NOT NULL GROUP BY place", base)
    n = int(counts["c"].sum())
    truth = dict(zip(counts["place"], counts["c"]))
    got = {r.place: r.operations for r in a.approx_frequent_places(Tables(spark, base)).collect()}
    for p, c in truth.items():
        if c >= 0.001 * n:
            assert p in got
        if c < 0.0005 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - truth[p]) <= 0.0005 * n
    assert not math.isnan(n)


def test_city_keys_fold_case_spacing_and_composition(spark):
    from pyspark.sql import functions as F
    from ledgerlake.schema import TABLE_DDL
    decomposed = unicodedata.normalize("NFD", "Йошкар-Ола")
    assert decomposed != "Йошкар-Ола"
    # made-up operations for the test
    rows = [(1, 10, "Омск, ул. А 1", True), (2, 20, " ОМСК , пр. Б 2", False), (3, 30, "омск,x", None),
            (4, 40, decomposed + ", ул. В", True), (5, 50, "Йошкар-Ола, ш. Г", False), (6, 60, "БЕЗ ЗАПЯТОЙ", True),
            (7, 70, None, True), (8, 80, "  , пустой город", True)]
    given = spark.createDataFrame(rows, "id long, amount int, place string, blocked boolean")
    ops = given.select(*[F.col(c) if c in given.columns else F.lit(None).cast(t).alias(c)
                         for c, t in (x.split() for x in TABLE_DDL["operation"].split(", "))])
    got = {r.city: (r.operations, r.blocked) for r in a.blocked_share_by_city({"operation": ops}).collect()}
    assert got == {"омск": (3, 1), "йошкар-ола": (2, 1)}
