"""The bank's standing reports.

Each report takes a mapping of table name to DataFrame (``Tables`` reads
them lazily from a folder) and returns a DataFrame. Ownership is the inner
join client -> accountclient -> account in which every link row counts, so
a joint account counts in full for each owner and a repeated link twice.

Plans reduce each fact table to one row per account (or per account and
currency) before joining the ownership links, then attach client names
after the per-client aggregation. Rouble values are amount × rate as a double.
Whole amounts are summed per currency first (exact, combined map-side) and
converted once per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (city_of, mean_half_away, round_half_even, to_roubles)
from ledgerlake.operators.joins import links, operation_totals_by_account, rates, with_names
from ledgerlake.operators.ranking import global_rank
from ledgerlake.sources.tables import Tables

REPORT_DAY = dt.date(2023, 5, 16)
SPENDING_AFTER = dt.date(2023, 4, 1)


def _owner_links(t) -> DataFrame:
    return (t["accountclient"].select("id_account", "id_client")
            .where(F.col("id_account").isNotNull() & F.col("id_client").isNotNull()))


def blocked_accounts_by_client(t) -> DataFrame:
    """Clients owning at least one blocked account and how many link rows lead to one, most first."""
    blocked = t["account"].where(F.col("blocked") == F.lit(True)).select(F.col("id").alias("id_account"))
    per_client = (_owner_links(t).join(blocked, "id_account", "inner")
                  .groupBy("id_client").agg(F.count(F.lit(1)).alias("blocked_accounts")))
    return (with_names(per_client, t["client"])
            .select("id", "name", "blocked_accounts")
            .orderBy(F.desc("blocked_accounts"), F.asc("id")))


def client_operation_totals(t) -> DataFrame:
    """Per client with operations: joined operation rows and their signed rouble total."""
    per_account = operation_totals_by_account(t["operation"], t["currency"])
    per_client = (per_account.join(links(t), "id_account", "inner")
                  .groupBy("id_client")
                  .agg(F.sum("n").alias("count_operation"), F.sum("rub").alias("rub")))
    return (with_names(per_client, t["client"])
            .select("id", "name", F.col("count_operation").cast("long"),
                    round_half_even(F.col("rub")).alias("sum_operation")))


def most_active_client(t, k: int = 1) -> DataFrame:
    """The k clients with the most operations; ties go to the smaller client id."""
    return (client_operation_totals(t)
            .orderBy(F.desc("count_operation"), F.asc("id"))
            .limit(k))


def clients_with_most_operations(t) -> DataFrame:
    """Every client tied for the largest operation count, with their rouble total."""
    totals = client_operation_totals(t)
    top = totals.agg(F.max("count_operation").alias("count_operation"))
    # a global aggregate has exactly one row, so broadcasting it is safe
    return (totals.join(F.broadcast(top), "count_operation", "inner")
            .select("id", "name", "count_operation", "sum_operation"))


def turnover_by_currency(t) -> DataFrame:
    """Signed rouble turnover per used currency over all dates, smallest first."""
    per_currency = (t["operation"].where(F.col("id_currency").isNotNull())
                    .groupBy("id_currency").agg(F.sum("amount").alias("s")))
    currency = t["currency"].select(F.col("id").alias("id_currency"), "name")
    return (per_currency.join(rates(t["currency"]), "id_currency", "inner")
            .join(F.broadcast(currency), "id_currency", "inner")
            .select(F.col("id_currency").alias("id"), "name",
                    round_half_even(to_roubles("s", "rate")).alias("sum_operations"))
            .orderBy(F.asc_nulls_last("sum_operations"), F.asc("id")))


def small_operations_on_day(t, day: dt.date = REPORT_DAY, threshold: float = 1000) -> DataFrame:
    """Each operation on ``day`` worth less than ``threshold`` roubles, with its currency name."""
    currency = t["currency"].select(F.col("id").alias("id_currency"), "name", F.col("exchange2_rub").alias("rate"))
    value = to_roubles("amount", "rate")
    return (t["operation"].where(F.col("date") == F.lit(day)).select("amount", "id_currency")
            .join(F.broadcast(currency), "id_currency", "inner")
            .where(value < F.lit(threshold))
            .select("name", round_half_even(value).alias("sum")))


def client_wealth(t) -> DataFrame:
    """Rouble total of each client's account balances, largest first (nulls first)."""
    accounts = (t["account"].select(F.col("id").alias("id_account"), "balance", "id_currency")
                .join(rates(t["currency"]), "id_currency", "inner")
                .select("id_account", to_roubles("balance", "rate").alias("value")))
    per_client = (_owner_links(t).join(accounts, "id_account", "inner")
                  .groupBy("id_client").agg(F.sum("value").alias("value")))
    return (with_names(per_client, t["client"])
            .select("id", "name", round_half_even(F.col("value")).alias("balance_in_rub"))
            .orderBy(F.desc_nulls_first("balance_in_rub"), F.asc("id")))


def average_by_city(t) -> DataFrame:
    """Exact mean unconverted amount per city (text before the first comma), largest first."""
    return (t["operation"].select(city_of("place").alias("substr"), "amount")
            .groupBy("substr")
            .agg(F.sum("amount").alias("s"), F.count("amount").alias("c"))
            .select("substr", mean_half_away("s", "c").alias("avg_operations"))
            .orderBy(F.desc_nulls_first("avg_operations"), F.asc_nulls_first("substr")))


def daily_average(t) -> DataFrame:
    """Mean rouble value of the operations of each date, largest mean first."""
    per_pair = (t["operation"].where(F.col("id_currency").isNotNull())
                .groupBy("date", "id_currency")
                .agg(F.sum("amount").alias("s"), F.count("amount").alias("c")))
    joined = per_pair.join(rates(t["currency"]), "id_currency", "inner")
    counted = F.when(F.col("rate").isNotNull(), F.col("c")).otherwise(F.lit(0))
    return (joined.groupBy("date")
            .agg(F.sum(to_roubles("s", "rate")).alias("total"), F.sum(counted).alias("values"))
            .select("date", round_half_even(F.when(F.col("values") > 0, F.col("total") / F.col("values")))
                    .alias("sum"))
            .orderBy(F.desc_nulls_first("sum"), F.asc_nulls_first("date")))


def depositor_spending(t, after: dt.date = SPENDING_AFTER, more_than: int = 3) -> DataFrame:
    """Mean spending after ``after`` of clients with more than ``more_than`` operation-deposit pairs.

    An account with n qualifying operations totalling s and d deposits adds
    n·d pairs and s·d to the total; the pairs themselves are never built.
    """
    ops = (t["operation"].where((F.col("amount") < 0) & (F.col("date") > F.lit(after)))
           .groupBy("id_account").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    deps = (t["deposit"].where(F.col("id_account").isNotNull())
            .groupBy("id_account").agg(F.count(F.lit(1)).alias("d")))
    per_account = ops.join(deps, "id_account", "inner").select(
        "id_account", (F.col("n") * F.col("d")).alias("pairs"), (F.col("s") * F.col("d")).alias("total"))
    per_client = (per_account.join(links(t), "id_account", "inner")
                  .groupBy("id_client").agg(F.sum("pairs").alias("pairs"), F.sum("total").alias("total"))
                  .where(F.col("pairs") > more_than))
    return (with_names(per_client, t["client"])
            .select("id", "name", mean_half_away("total", "pairs").alias("mean_spending"))
            .orderBy(F.asc("mean_spending"), F.asc("id")))


def credit_ranking(t) -> DataFrame:
    """Rank of each client holding credits by total principal, largest first, a null total first."""
    per_account = (t["credit"].where(F.col("id_account").isNotNull())
                   .groupBy("id_account").agg(F.sum("sum").alias("s")))
    per_client = (per_account.join(links(t), "id_account", "inner")
                  .groupBy("id_client").agg(F.sum("s").alias("total")))
    named = with_names(per_client, t["client"])
    return (global_rank(named, "total", ascending=False, nulls_first=True, name="credit_rank")
            .select("id", "name", "credit_rank"))

# The nine standing reports, refreshed together.
STANDING_REPORTS = {
    "blocked_accounts_by_client": blocked_accounts_by_client,
    "most_active_client": most_active_client,
    "turnover_by_currency": turnover_by_currency,
    "small_operations_on_day": small_operations_on_day,
    "client_wealth": client_wealth,
    "average_by_city": average_by_city,
    "daily_average": daily_average,
    "depositor_spending": depositor_spending,
    "credit_ranking": credit_ranking,
}


# -- entry points taking (spark, folder of tables) ---------------------------

def blocked_accounts_by_client_job(spark, tables_dir):
    return blocked_accounts_by_client(Tables(spark, tables_dir))


def most_active_client_job(spark, tables_dir):
    return most_active_client(Tables(spark, tables_dir))


def clients_with_most_operations_job(spark, tables_dir):
    return clients_with_most_operations(Tables(spark, tables_dir))


def client_operation_totals_job(spark, tables_dir):
    return client_operation_totals(Tables(spark, tables_dir))


def turnover_by_currency_job(spark, tables_dir):
    return turnover_by_currency(Tables(spark, tables_dir))


def small_operations_on_day_job(spark, tables_dir):
    return small_operations_on_day(Tables(spark, tables_dir))


def client_wealth_job(spark, tables_dir):
    return client_wealth(Tables(spark, tables_dir))


def average_by_city_job(spark, tables_dir):
    return average_by_city(Tables(spark, tables_dir))


def daily_average_job(spark, tables_dir):
    return daily_average(Tables(spark, tables_dir))


def depositor_spending_job(spark, tables_dir):
    return depositor_spending(Tables(spark, tables_dir))


def credit_ranking_job(spark, tables_dir):
    return credit_ranking(Tables(spark, tables_dir))
