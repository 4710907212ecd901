"""Analytic views over the bank's tables.

Same plan shape as the reports: facts are aggregated per account (and per
currency where a rate applies) before they meet ownership links or names.
City keys need Unicode normalisation, which Spark lacks, so operations are
first aggregated per raw city text and the key function runs once per
distinct text. Windows are partitioned by client or account after
aggregation, so no window sees more than one entity's days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (city_of, full_years, month_start, round_half_even,
                                          to_roubles, whole_months)
from ledgerlake.functions.loans import payoff
from ledgerlake.functions.text import city_key
from ledgerlake.operators.joins import bounded_broadcast, links, rates
from ledgerlake.sources.tables import Tables

AS_OF = dt.date(2023, 5, 16)


def _currency(t) -> DataFrame:
    return t["currency"].select(F.col("id").alias("id_currency"), "name", F.col("exchange2_rub").alias("rate"))


def _clients_exist(per_client: DataFrame, t) -> DataFrame:
    return per_client.join(t["client"].select(F.col("id").alias("id_client")), "id_client", "left_semi")


# ------------------------------------------------------------------ currency

def currency_turnover_by_day(t) -> DataFrame:
    """Operation count and rouble turnover per currency and date."""
    per = (t["operation"].where(F.col("id_currency").isNotNull())
           .groupBy("id_currency", "date").agg(F.count(F.lit(1)).alias("operations"), F.sum("amount").alias("s")))
    return (per.join(bounded_broadcast(_currency(t)), "id_currency", "inner")
            .select(F.col("id_currency").alias("id"), "name", "date", "operations",
                    round_half_even(to_roubles("s", "rate")).alias("sum_rub")))


CURRENCY_TURNOVER_BY_DAY_SQL = """
SELECT c.id, c.name, o.date, count(*) AS operations,
       round_even(sum(o.amount * CAST(c.exchange2_rub AS DECIMAL(38,10))), 0) + 0.0 AS sum_rub
FROM operation o JOIN currency c ON o.id_currency = c.id
GROUP BY c.id, c.name, o.date
"""


def currency_exposure(t) -> DataFrame:
    """Per currency row: accounts in it, their balance total, the reserve and the rouble value."""
    per = (t["account"].where(F.col("id_currency").isNotNull())
           .groupBy("id_currency").agg(F.count(F.lit(1)).alias("accounts"), F.sum("balance").alias("balance_total")))
    cur = t["currency"].select(F.col("id").alias("id_currency"), "name", "available", F.col("exchange2_rub").alias("rate"))
    return (bounded_broadcast(cur).join(per, "id_currency", "left")
            .select(F.col("id_currency").alias("id"), "name", F.coalesce("accounts", F.lit(0)).alias("accounts"),
                    "balance_total", "available", to_roubles("balance_total", "rate").alias("balance_rub")))


CURRENCY_EXPOSURE_SQL = """
SELECT c.id, c.name, count(a.id) AS accounts, CAST(sum(a.balance) AS BIGINT) AS balance_total, c.available,
       CAST(sum(a.balance) AS BIGINT) * c.exchange2_rub AS balance_rub
FROM currency c LEFT JOIN account a ON a.id_currency = c.id
GROUP BY c.id, c.name, c.available, c.exchange2_rub
"""


def credit_exposure_by_currency(t) -> DataFrame:
    """Loan principal per currency of the loan's account, in the currency and in roubles."""
    acc = t["account"].select(F.col("id").alias("id_account"), "id_currency")
    per = (t["credit"].select("id_account", "sum", "interest_rate").join(acc, "id_account", "inner")
           .groupBy("id_currency")
           .agg(F.count(F.lit(1)).alias("credits"), F.sum("sum").alias("principal"),
                F.avg("interest_rate").alias("mean_rate")))
    return (per.join(bounded_broadcast(_currency(t)), "id_currency", "inner")
            .select(F.col("id_currency").alias("id"), "name", "credits", "principal",
                    to_roubles("principal", "rate").alias("principal_rub"), "mean_rate"))


CREDIT_EXPOSURE_BY_CURRENCY_SQL = """
SELECT c.id, c.name, count(*) AS credits, CAST(sum(cr.sum) AS BIGINT) AS principal,
       CAST(sum(cr.sum) AS BIGINT) * c.exchange2_rub AS principal_rub, avg(cr.interest_rate) AS mean_rate
FROM credit cr JOIN account a ON cr.id_account = a.id JOIN currency c ON a.id_currency = c.id
GROUP BY c.id, c.name, c.exchange2_rub
"""


def deposit_maturity_schedule(t) -> DataFrame:
    """Deposits falling due per calendar month: count, principal and mean rate."""
    return (t["deposit"].where(F.col("date_end").isNotNull())
            .groupBy(month_start("date_end").alias("month"))
            .agg(F.count(F.lit(1)).alias("deposits"), F.sum("sum").alias("principal"),
                 F.avg("interest_rate").alias("mean_rate")))


DEPOSIT_MATURITY_SCHEDULE_SQL = """
SELECT CAST(date_trunc('month', date_end) AS DATE) AS month, count(*) AS deposits,
       CAST(sum(sum) AS BIGINT) AS principal, avg(interest_rate) AS mean_rate
FROM deposit WHERE date_end IS NOT NULL GROUP BY 1
"""


def card_type_activity(t) -> DataFrame:
    """Per card type: operations, blocked ones and their mean rouble value."""
    per = (t["operation"].where(F.col("id_card").isNotNull() & F.col("id_currency").isNotNull())
           .groupBy("id_card", "id_currency")
           .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("blocked") == F.lit(True), 1)).alias("b"),
                F.sum("amount").alias("s"), F.count("amount").alias("c")))
    cards = t["card"].select(F.col("id").alias("id_card"), "type")
    joined = per.join(cards, "id_card", "inner").join(rates(t["currency"]), "id_currency", "inner")
    valued = F.when(F.col("rate").isNotNull(), F.col("c")).otherwise(F.lit(0))
    return (joined.groupBy("type")
            .agg(F.sum("n").alias("operations"), F.sum("b").alias("blocked"),
                 F.sum(to_roubles("s", "rate")).alias("total"), F.sum(valued).alias("values"))
            .select("type", F.col("operations").cast("long"), F.col("blocked").cast("long"),
                    F.when(F.col("values") > 0, F.col("total") / F.col("values")).alias("mean_rub")))


CARD_TYPE_ACTIVITY_SQL = """
SELECT k.type, count(*) AS operations, count(*) FILTER (WHERE o.blocked) AS blocked,
       CAST(sum(o.amount * CAST(c.exchange2_rub AS DECIMAL(38,10))) AS DOUBLE) / count(o.amount * c.exchange2_rub) AS mean_rub
FROM operation o JOIN card k ON o.id_card = k.id JOIN currency c ON o.id_currency = c.id
GROUP BY k.type
"""


# ------------------------------------------------------------------- clients

def _spending_by_account_day(t) -> DataFrame:
    """Per account and date, spending rows (amount < 0) with a known currency and their rouble value."""
    per = (t["operation"].where((F.col("amount") < 0) & F.col("date").isNotNull() & F.col("id_currency").isNotNull())
           .groupBy("id_account", "id_currency", "date")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    return (per.join(rates(t["currency"]), "id_currency", "inner")
            .groupBy("id_account", "date")
            .agg(F.sum("n").alias("n"), F.sum(-to_roubles("s", "rate")).alias("spend")))


def client_monthly_spending(t) -> DataFrame:
    """Rouble spending of each client per calendar month."""
    per_account = (_spending_by_account_day(t).groupBy("id_account", month_start("date").alias("month"))
                   .agg(F.sum("n").alias("n"), F.sum("spend").alias("spend")))
    per_client = (per_account.join(links(t), "id_account", "inner")
                  .groupBy("id_client", "month")
                  .agg(F.sum("n").cast("long").alias("operations"), F.sum("spend").alias("spend_rub")))
    return _clients_exist(per_client, t).select(F.col("id_client").alias("id"), "month", "operations",
                                                F.col("spend_rub").alias("spend_rub"))


# Rouble sums below take the rate as an exact decimal and convert once, as the Spark plans do.
CLIENT_MONTHLY_SPENDING_SQL = """
SELECT cl.id, CAST(date_trunc('month', o.date) AS DATE) AS month, count(*) AS operations,
       CAST(sum(-o.amount * CAST(c.exchange2_rub AS DECIMAL(38,10))) AS DOUBLE) AS spend_rub
FROM operation o JOIN account a ON o.id_account = a.id JOIN accountclient ac ON ac.id_account = a.id
JOIN client cl ON cl.id = ac.id_client JOIN currency c ON o.id_currency = c.id
WHERE o.amount < 0 AND o.date IS NOT NULL
GROUP BY cl.id, 2
"""


def client_rolling_spending(t) -> DataFrame:
    """Per client and spending day: that day's rouble spending and the seven days ending it."""
    owners = (t["accountclient"].select("id_account", "id_client")
              .where(F.col("id_account").isNotNull() & F.col("id_client").isNotNull()))
    daily = (_spending_by_account_day(t).join(owners, "id_account", "inner")
             .groupBy("id_client", "date").agg(F.sum("spend").alias("day_rub")))
    week = (Window.partitionBy("id_client").orderBy(F.unix_date("date")).rangeBetween(-6, 0))
    return daily.select("id_client", "date", F.col("day_rub").alias("day_rub"),
                        F.sum("day_rub").over(week).alias("week_rub"))


CLIENT_ROLLING_SPENDING_SQL = """
WITH daily AS (
  SELECT ac.id_client, o.date, sum(-o.amount * CAST(c.exchange2_rub AS DECIMAL(38,10))) AS day_rub
  FROM operation o JOIN accountclient ac ON ac.id_account = o.id_account
  JOIN currency c ON o.id_currency = c.id
  WHERE o.amount < 0 AND o.date IS NOT NULL AND ac.id_client IS NOT NULL
  GROUP BY ac.id_client, o.date)
SELECT d.id_client, d.date, CAST(d.day_rub AS DOUBLE) AS day_rub,
       CAST((SELECT sum(e.day_rub) FROM daily e WHERE e.id_client = d.id_client
          AND e.date BETWEEN d.date - 6 AND d.date) AS DOUBLE) AS week_rub
FROM daily d
"""


def client_portfolio(t) -> DataFrame:
    """One row per client: accounts, open accounts, cards, credit and deposit principal, rouble balance."""
    account = t["account"].select(F.col("id").alias("id_account"), "balance", "blocked", "id_currency")
    cards = t["accountcard"].groupBy("id_account").agg(F.count(F.lit(1)).alias("cards"))
    credits = t["credit"].groupBy("id_account").agg(F.sum("sum").alias("credit_s"))
    deposits = t["deposit"].groupBy("id_account").agg(F.sum("sum").alias("deposit_s"))
    facts = (account.join(rates(t["currency"]), "id_currency", "left")
             .join(cards, "id_account", "left").join(credits, "id_account", "left")
             .join(deposits, "id_account", "left")
             .select("id_account", (F.col("blocked") == F.lit(False)).alias("open"),
                     F.coalesce("cards", F.lit(0)).alias("cards"), "credit_s", "deposit_s",
                     to_roubles("balance", "rate").alias("bal")))
    owners = (t["accountclient"].select("id_account", "id_client")
              .where(F.col("id_account").isNotNull() & F.col("id_client").isNotNull()))
    per_client = (owners.join(facts, "id_account", "inner").groupBy("id_client")
                  .agg(F.count(F.lit(1)).alias("accounts"), F.count(F.when(F.col("open"), 1)).alias("open_accounts"),
                       F.sum("cards").alias("cards"), F.sum("credit_s").alias("credit_total"),
                       F.sum("deposit_s").alias("deposit_total"), F.sum("bal").alias("balance_rub")))
    clients = t["client"].select(F.col("id").alias("id_client"), "name")
    return (clients.join(per_client, "id_client", "left")
            .select(F.col("id_client").alias("id"), "name",
                    F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
                    F.coalesce("open_accounts", F.lit(0)).cast("long").alias("open_accounts"),
                    F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
                    F.col("credit_total").cast("long"), F.col("deposit_total").cast("long"),
                    F.col("balance_rub").alias("balance_rub")))


CLIENT_PORTFOLIO_SQL = """
WITH facts AS (
  SELECT a.id AS id_account, a.blocked = false AS open,
         (SELECT count(*) FROM accountcard x WHERE x.id_account = a.id) AS cards,
         (SELECT sum(sum) FROM credit x WHERE x.id_account = a.id) AS credit_s,
         (SELECT sum(sum) FROM deposit x WHERE x.id_account = a.id) AS deposit_s,
         a.balance * CAST(c.exchange2_rub AS DECIMAL(38,10)) AS bal
  FROM account a LEFT JOIN currency c ON c.id = a.id_currency),
per AS (
  SELECT ac.id_client, count(*) AS accounts, count(*) FILTER (WHERE f.open) AS open_accounts,
         sum(f.cards) AS cards, sum(f.credit_s) AS credit_total, sum(f.deposit_s) AS deposit_total,
         sum(f.bal) AS balance_rub
  FROM accountclient ac JOIN facts f ON f.id_account = ac.id_account GROUP BY ac.id_client)
SELECT cl.id, cl.name, coalesce(p.accounts, 0) AS accounts, coalesce(p.open_accounts, 0) AS open_accounts,
       CAST(coalesce(p.cards, 0) AS BIGINT) AS cards, CAST(p.credit_total AS BIGINT) AS credit_total,
       CAST(p.deposit_total AS BIGINT) AS deposit_total, CAST(p.balance_rub AS DOUBLE) AS balance_rub
FROM client cl LEFT JOIN per p ON p.id_client = cl.id
"""


def active_credit_payments(t, as_of: dt.date = AS_OF) -> DataFrame:
    """Each client's credits running on ``as_of`` and their total monthly payment."""
    day = F.lit(as_of)
    per_account = (t["credit"].where((F.col("date_start") <= day) & (day <= F.col("date_end")))
                   .groupBy("id_account")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("payment_month").alias("p")))
    per_client = (per_account.join(links(t), "id_account", "inner").groupBy("id_client")
                  .agg(F.sum("n").alias("credits"), F.sum("p").alias("monthly_payment")))
    return _clients_exist(per_client, t).select(F.col("id_client").alias("id"), F.col("credits").cast("long"),
                                                F.col("monthly_payment").cast("long"))


ACTIVE_CREDIT_PAYMENTS_SQL = """
SELECT cl.id, count(*) AS credits, CAST(sum(cr.payment_month) AS BIGINT) AS monthly_payment
FROM credit cr JOIN account a ON cr.id_account = a.id JOIN accountclient ac ON ac.id_account = a.id
JOIN client cl ON cl.id = ac.id_client
WHERE cr.date_start <= DATE '2023-05-16' AND DATE '2023-05-16' <= cr.date_end
GROUP BY cl.id
"""


def spending_by_age_band(t, as_of: dt.date = AS_OF) -> DataFrame:
    """Rouble spending by ten-year age band of the account owner."""
    per = (t["operation"].where((F.col("amount") < 0) & F.col("id_currency").isNotNull())
           .groupBy("id_account", "id_currency").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    per_account = (per.join(rates(t["currency"]), "id_currency", "inner").groupBy("id_account")
                   .agg(F.sum("n").alias("n"), F.sum(-to_roubles("s", "rate")).alias("spend")))
    clients = t["client"].select(F.col("id").alias("id_client"), "date_birth")
    per_client = (per_account.join(links(t), "id_account", "inner").groupBy("id_client")
                  .agg(F.sum("n").alias("n"), F.sum("spend").alias("spend"))
                  .join(clients, "id_client", "inner"))
    band = (F.floor(full_years("date_birth", F.lit(as_of)) / 10) * 10).cast("int")
    return (per_client.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("clients"), F.sum("n").cast("long").alias("operations"),
                 F.sum("spend").alias("spend_rub")))


SPENDING_BY_AGE_BAND_SQL = """
SELECT CAST(floor((date_part('year', age(DATE '2023-05-16', cl.date_birth))) / 10) * 10 AS INTEGER) AS band,
       count(DISTINCT cl.id) AS clients, count(*) AS operations,
       CAST(sum(-o.amount * CAST(c.exchange2_rub AS DECIMAL(38,10))) AS DOUBLE) AS spend_rub
FROM operation o JOIN account a ON o.id_account = a.id JOIN accountclient ac ON ac.id_account = a.id
JOIN client cl ON cl.id = ac.id_client JOIN currency c ON o.id_currency = c.id
WHERE o.amount < 0
GROUP BY 1
"""


# ---------------------------------------------------------------- accounts

def dormant_accounts(t) -> DataFrame:
    """Open accounts on which no operation was ever recorded."""
    used = t["operation"].select("id_account").where(F.col("id_account").isNotNull()).distinct()
    return (t["account"].where(F.col("blocked") == F.lit(False))
            .join(used.withColumnRenamed("id_account", "id"), "id", "left_anti")
            .select("id", "balance", "id_currency"))


DORMANT_ACCOUNTS_SQL = """
SELECT a.id, a.balance, a.id_currency FROM account a
WHERE a.blocked = false AND NOT EXISTS (SELECT 1 FROM operation o WHERE o.id_account = a.id)
"""


def account_daily_net_flow(t) -> DataFrame:
    """Net unconverted amount per account and day, and its running total over the account's days."""
    daily = (t["operation"].where(F.col("date").isNotNull())
             .groupBy("id_account", "date").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("net")))
    running = Window.partitionBy("id_account").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("id_account", "date", F.col("net").cast("long"),
                        F.sum("net").over(running).cast("long").alias("running_net"))


ACCOUNT_DAILY_NET_FLOW_SQL = """
WITH d AS (SELECT id_account, date, CAST(coalesce(sum(amount), 0) AS BIGINT) AS net
           FROM operation WHERE date IS NOT NULL GROUP BY id_account, date)
SELECT id_account, date, net,
       CAST(sum(net) OVER (PARTITION BY id_account ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_net
FROM d
"""


def operation_amount_zscore(t) -> DataFrame:
    """How unusual each distinct operation's amount is for its account (z-score).

    Account statistics come from one grouped aggregate that combines
    map-side, then meet the rows in an equi-join, so a very busy account
    never has to fit in one window partition.
    """
    rows = t["operation"].distinct().where(F.col("amount").isNotNull())
    stats = rows.groupBy(F.col("id_account").alias("stats_account")).agg(
        F.avg("amount").alias("mean"), F.stddev_samp("amount").alias("sd"), F.count("amount").alias("n"))
    z = F.when((F.col("n") >= 2) & (F.col("sd") != 0), (F.col("amount") - F.col("mean")) / F.col("sd"))
    return (rows.join(stats, F.col("id_account").eqNullSafe(F.col("stats_account")), "inner")
            .select("id", "id_account", "amount", z.alias("z")))


OPERATION_AMOUNT_ZSCORE_SQL = """
WITH r AS (SELECT DISTINCT * FROM operation),
s AS (SELECT id_account, avg(amount) AS m, stddev_samp(amount) AS sd, count(amount) AS n
      FROM r WHERE amount IS NOT NULL GROUP BY id_account)
SELECT r.id, r.id_account, r.amount,
       CASE WHEN s.n >= 2 AND s.sd <> 0 THEN (r.amount - s.m) / s.sd END AS z
FROM r JOIN s ON r.id_account IS NOT DISTINCT FROM s.id_account
WHERE r.amount IS NOT NULL
"""


# ------------------------------------------------------------------- places

def _by_city_key(per_raw_city: DataFrame, key_name: str = "city") -> DataFrame:
    """Attach the normalised city key to rows grouped by raw city text (``raw_city``)."""
    keys = per_raw_city.select("raw_city").distinct().withColumn(key_name, city_key("raw_city"))
    # no hint: adaptive execution broadcasts the key map once its real size is known
    return per_raw_city.join(keys, "raw_city", "inner").where(
        F.col(key_name).isNotNull() & (F.col(key_name) != ""))


def blocked_share_by_city(t) -> DataFrame:
    """Share of operations the bank blocked, per normalised city."""
    per_raw = (t["operation"].groupBy(city_of("place").alias("raw_city"))
               .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("blocked") == F.lit(True), 1)).alias("b")))
    # one row per city as written, so the keys need no join and the operations one scan
    return (per_raw.withColumn("city", city_key("raw_city")).where(F.col("city") != "").groupBy("city")
            .agg(F.sum("n").cast("long").alias("operations"), F.sum("b").cast("long").alias("blocked"))
            .withColumn("share", F.col("blocked") / F.col("operations")))


def city_turnover(t) -> DataFrame:
    """Operation count, distinct accounts and rouble turnover per normalised city."""
    per = (t["operation"].where(F.col("id_currency").isNotNull())
           .groupBy(city_of("place").alias("raw_city"), "id_account", "id_currency")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    per_account = (per.join(rates(t["currency"]), "id_currency", "inner")
                   .groupBy("raw_city", "id_account")
                   .agg(F.sum("n").alias("n"), F.sum(to_roubles("s", "rate")).alias("rub")))
    return (_by_city_key(per_account).groupBy("city")
            .agg(F.sum("n").cast("long").alias("operations"),
                 F.countDistinct("id_account").cast("long").alias("accounts"),
                 F.sum("rub").alias("sum_rub")))


def top_places(t, k: int = 20) -> DataFrame:
    """The k places with the most operations, ranked 1..k (ties by place text)."""
    counts = (t["operation"].where(F.col("place").isNotNull())
              .groupBy("place").agg(F.count(F.lit(1)).alias("operations")))
    top = counts.orderBy(F.desc("operations"), F.asc("place")).limit(k)
    # at most k rows reach this window
    rank = F.row_number().over(Window.orderBy(F.desc("operations"), F.asc("place")))
    return top.select(rank.cast("int").alias("rank"), "place", "operations")


TOP_PLACES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, place) AS INTEGER) AS rank, place, count(*) AS operations
FROM operation WHERE place IS NOT NULL GROUP BY place ORDER BY operations DESC, place LIMIT 20
"""


# -------------------------------------------------------- loans and deposits

def credit_payoff_months(t) -> DataFrame:
    """Monthly payments needed to repay each credit at its rate, and their total.

    Each month the balance grows by rate / 12 and then the payment (or the
    rest of the balance) is paid; a credit not repaid within 1200 months,
    or with a missing sum, rate or payment, gets nulls. The schedule is
    stepped a whole Arrow batch of credits at a time.
    """
    plan = payoff(F.col("sum"), F.col("interest_rate"), F.col("payment_month"))
    return (t["credit"].select("id", plan.alias("plan"))
            .select("id", F.col("plan.months").alias("months"), F.col("plan.total_paid").alias("total_paid")))


def deposit_value_at_end(t) -> DataFrame:
    """Value of each deposit at its end date with monthly compounding."""
    months = whole_months("date_start", "date_end")
    value = F.col("sum") * F.pow(F.lit(1.0) + F.col("interest_rate") / 12, months)
    return t["deposit"].select("id", months.alias("months"), value.alias("value"))


# -------------------------------------------------------------- approximate

def approx_distinct_by(df: DataFrame, key: str, value: str, name: str, rsd: float = 0.01,
                       exact_below: int = 1000) -> DataFrame:
    """Distinct ``value`` count per ``key``: HyperLogLog++ for large groups, exact for small ones.

    Groups whose estimate is under ``exact_below`` are recounted exactly, so
    small counts carry no estimation error and large ones stay one pass.
    """
    estimate = df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(name))
    small = estimate.where(F.col(name) < exact_below).select(key)
    exact = (df.join(small, key, "left_semi").select(key, value).distinct()
             .groupBy(key).agg(F.count(value).alias(name)))
    return estimate.where(F.col(name) >= exact_below).unionByName(exact)


def approx_daily_accounts(t) -> DataFrame:
    """Approximate number of distinct accounts with operations per day."""
    ops = t["operation"].where(F.col("date").isNotNull()).select("date", "id_account")
    return approx_distinct_by(ops, "date", "id_account", "accounts")


def approx_city_clients(t) -> DataFrame:
    """Approximate number of distinct clients paying in each normalised city."""
    per_raw = (t["operation"].select(city_of("place").alias("raw_city"), "id_account")
               .where(F.col("id_account").isNotNull()).distinct())
    owners = (t["accountclient"].select("id_account", "id_client")
              .where(F.col("id_account").isNotNull() & F.col("id_client").isNotNull()))
    pairs = _by_city_key(per_raw).join(owners, "id_account", "inner").select("city", "id_client")
    return approx_distinct_by(pairs, "city", "id_client", "clients")


def approx_amount_quantiles(t, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rouble operation values per currency.

    Each currency's digest is built map-side and merged, so a currency
    holding a large share of the operations costs no more than a small one.
    """
    values = (t["operation"].where(F.col("id_currency").isNotNull()).select("id_currency", "amount")
              .join(rates(t["currency"]), "id_currency", "inner")
              .select("id_currency", to_roubles("amount", "rate").alias("v")).where(F.col("v").isNotNull()))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy("id_currency").agg(q.alias("q"))
            .select(F.col("id_currency").alias("id"), F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_frequent_places(t, share: float = 0.001) -> DataFrame:
    """Places holding at least ``share`` of the operations that have a place.

    Counts are exact (a grouped count that combines map-side), which
    satisfies any tolerance the approximate form would allow.
    """
    ops = t["operation"].where(F.col("place").isNotNull())
    total = ops.count()
    counts = ops.groupBy("place").agg(F.count(F.lit(1)).alias("operations"))
    return counts.where(F.col("operations") >= F.lit(total * share))


# -- entry points taking (spark, folder of tables) ---------------------------

def _job(fn):
    def run(spark, tables_dir):
        return fn(Tables(spark, tables_dir))
    run.__name__ = fn.__name__ + "_job"
    run.__doc__ = fn.__doc__
    return run


currency_turnover_by_day_job = _job(currency_turnover_by_day)
currency_exposure_job = _job(currency_exposure)
credit_exposure_by_currency_job = _job(credit_exposure_by_currency)
deposit_maturity_schedule_job = _job(deposit_maturity_schedule)
card_type_activity_job = _job(card_type_activity)
client_monthly_spending_job = _job(client_monthly_spending)
client_rolling_spending_job = _job(client_rolling_spending)
client_portfolio_job = _job(client_portfolio)
active_credit_payments_job = _job(active_credit_payments)
spending_by_age_band_job = _job(spending_by_age_band)
dormant_accounts_job = _job(dormant_accounts)
account_daily_net_flow_job = _job(account_daily_net_flow)
operation_amount_zscore_job = _job(operation_amount_zscore)
blocked_share_by_city_job = _job(blocked_share_by_city)
city_turnover_job = _job(city_turnover)
top_places_job = _job(top_places)
credit_payoff_months_job = _job(credit_payoff_months)
deposit_value_at_end_job = _job(deposit_value_at_end)
approx_daily_accounts_job = _job(approx_daily_accounts)
approx_city_clients_job = _job(approx_city_clients)
approx_amount_quantiles_job = _job(approx_amount_quantiles)
approx_frequent_places_job = _job(approx_frequent_places)
