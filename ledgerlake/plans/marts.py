"""Tables for analysts: the wide operation table, and the mix of currencies by city."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import city_of, to_roubles
from ledgerlake.functions.text import city_key
from ledgerlake.operators.joins import bounded_broadcast
from ledgerlake.session import scratch_path
from ledgerlake.sources.catalog import create_database
from ledgerlake.sources.tables import Tables


def _currencies(t) -> DataFrame:
    return bounded_broadcast(t["currency"].select(F.col("id").alias("id_currency"), "name", F.col("exchange2_rub").alias("rate")))


def currency_mix_by_city(t) -> DataFrame:
    """Each currency's share of a city's operations and of its rouble turnover."""
    raw = (t["operation"].where(F.col("id_currency").isNotNull()).groupBy(city_of("place").alias("raw_city"), "id_currency")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("net"), F.sum(F.abs(F.col("amount").cast("long"))).alias("moved")))
    keyed = (raw.join(_currencies(t), "id_currency").withColumn("city", city_key("raw_city")).where(F.col("city") != "")
             .groupBy("city", "id_currency", "name")
             .agg(F.sum("n").alias("operations"), F.sum(to_roubles("net", "rate")).alias("sum_rub"),
                  F.sum(to_roubles("moved", F.abs("rate"))).alias("moved")))
    city = Window.partitionBy("city")  # one row per currency
    all_moved = F.sum("moved").over(city)
    return keyed.select("city", "id_currency", "name", "operations",
                        (F.col("operations") / F.sum("operations").over(city)).alias("operation_share"), "sum_rub",
                        F.when(all_moved != 0, F.col("moved") / all_moved).alias("turnover_share"))


def operation_mart(t) -> DataFrame:
    """Every operation once, with its city, rouble value, card type, card check and account owners.

    No operation drops out. What is unknown is null; an account without known
    owners has an empty list.
    """
    ops = t["operation"].dropDuplicates(["id"]).withColumn("raw_city", city_of("place"))
    cities = t["operation"].select(city_of("place").alias("raw_city")).distinct().where(F.col("raw_city") != "").select(
        "raw_city", city_key("raw_city").alias("city")).where(F.col("city") != "")
    # type and accounts of a card come from one join; a card lies on few accounts
    on = t["accountcard"].where(F.col("id_card").isNotNull()).groupBy("id_card").agg(F.collect_set("id_account").alias("accounts"))
    cards = t["card"].select(F.col("id").alias("id_card"), F.col("type").alias("card_type")).join(on, "id_card", "full")
    owners = (t["accountclient"].where(F.col("id_account").isNotNull()).groupBy("id_account")
              .agg(F.sort_array(F.collect_set("id_client")).alias("owners")))
    own = F.coalesce(F.array_contains("accounts", F.col("id_account")), F.lit(False))
    return (ops.join(_currencies(t), "id_currency", "left").join(cities, "raw_city", "left")
            .join(cards, "id_card", "left").join(owners, "id_account", "left")
            .select("id", "date", "amount", "blocked", "city", F.col("name").alias("currency"), to_roubles("amount", "rate").alias("amount_rub"),
                    "card_type", F.when(F.col("id_account").isNotNull() & F.col("id_card").isNotNull(), own).alias("own_card"),
                    F.coalesce("owners", F.array().cast("array<bigint>")).alias("owners")))


def write_operation_mart(spark: SparkSession, t, database: str) -> DataFrame:
    """Store the wide table by date and show it as the view ``operation_mart``.

    Every run writes a table of its own and then switches the view, so readers
    see the old result or the new one.
    """
    rows, target = operation_mart(t), f"`{database}`.`operation_mart__run_{uuid.uuid4().hex[:12]}`"
    # rebalancing keeps a day's rows in few files and still splits a busy day
    rows.hint("rebalance", "date").write.partitionBy("date").format("parquet").saveAsTable(target)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`operation_mart` AS SELECT {', '.join(rows.columns)} FROM {target}")
    return spark.table(f"`{database}`.`operation_mart`")


CURRENCY_COUNTS_BY_PLACE_SQL = """
SELECT o.place, o.id_currency, c.name, count(*) AS operations, sum(o.amount * c.exchange2_rub) AS sum_rub,
       sum(abs(o.amount * c.exchange2_rub)) AS moved
FROM operation o JOIN currency c ON c.id = o.id_currency WHERE o.place LIKE '%,%' GROUP BY ALL
"""

OPERATION_MART_SQL = """
SELECT o.id, o.date, o.amount, o.blocked, o.place, c.name AS currency, o.amount * c.exchange2_rub AS amount_rub, k.type AS card_type,
       CASE WHEN o.id_account IS NOT NULL AND o.id_card IS NOT NULL
            THEN EXISTS (SELECT 1 FROM accountcard x WHERE x.id_account = o.id_account AND x.id_card = o.id_card) END AS own_card,
       coalesce(w.owners, []) AS owners
FROM (SELECT DISTINCT * FROM operation) o LEFT JOIN currency c ON c.id = o.id_currency LEFT JOIN card k ON k.id = o.id_card
LEFT JOIN (SELECT id_account, list_sort(list(DISTINCT id_client) FILTER (id_client IS NOT NULL)) AS owners
           FROM accountclient GROUP BY id_account) w ON w.id_account = o.id_account
"""


def currency_mix_by_city_job(spark, tables_dir):
    return currency_mix_by_city(Tables(spark, tables_dir))


def operation_mart_job(spark, tables_dir):
    database = f"ledgerlake_mart_{uuid.uuid4().hex[:8]}"
    create_database(spark, database, scratch_path(spark, database))
    return write_operation_mart(spark, Tables(spark, tables_dir), database)
