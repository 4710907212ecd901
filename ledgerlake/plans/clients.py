"""Jobs about the bank's clients as persons: merged records, and how heavy their loans are."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import to_roubles
from ledgerlake.functions.text import name_key
from ledgerlake.operators.components import bipartite_components
from ledgerlake.operators.joins import links, rates
from ledgerlake.session import scratch_path, stored
from ledgerlake.sources.tables import Tables

AS_OF = dt.date(2023, 5, 16)


def client_persons(client: DataFrame) -> DataFrame:
    """(id, id_person, records): the smallest client id of the same person, and that person's client rows.

    Records are one person if they share a passport number, or both the name
    (case, spacing and composed letters aside) and the birth date. Matches
    chain. Records are linked through what they share, not in pairs, so a
    value held by many records costs no more than one held by few.
    """
    names = client.select("name").where(F.col("name").isNotNull()).distinct().withColumn("key", name_key("name")).where(F.col("key") != "")
    by_name = (client.where(F.col("date_birth").isNotNull()).join(names, "name")
               .select("id", F.concat_ws(" ", F.lit("born"), "date_birth", "key").alias("shared")))
    passport = F.trim(F.col("passport_num"))
    by_passport = client.where(passport.rlike(r"\S")).select("id", F.concat_ws(" ", F.lit("passport"), passport).alias("shared"))
    same = bipartite_components(stored(by_name.unionByName(by_passport), "shared"), "id", "shared", label="id_person")
    rows = client.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).join(same, "id", "left").select(
        "id", F.coalesce("id_person", "id").alias("id_person"), "rows")
    persons = rows.groupBy("id_person").agg(F.sum("rows").alias("records"))
    return rows.join(persons, "id_person").select("id", "id_person", "records")


def merge_clients(t, client_path: str, ownership_path: str) -> DataFrame:
    """Write the client table with one record per person, and the accounts with their owners as persons.

    Links to unknown clients keep the client id they name; links without an
    account or client are left out.
    """
    persons = stored(client_persons(t["client"]), "persons")
    kept = persons.where(F.col("id") == F.col("id_person")).select("id")
    t["client"].join(kept, "id", "left_semi").dropDuplicates(["id"]).write.parquet(client_path)
    owned = t["accountclient"].where(F.col("id_account").isNotNull() & F.col("id_client").isNotNull())
    (owned.join(persons.select(F.col("id").alias("id_client"), "id_person"), "id_client", "left")
     .select("id_account", F.coalesce("id_person", "id_client").alias("id_client")).distinct().write.parquet(ownership_path))
    return persons


def client_credit_load(t, as_of: dt.date = AS_OF, share: float = 0.1) -> DataFrame:
    """Monthly payments of each client's running loans against the rouble value of their balances.

    ``flagged`` marks clients whose payments exceed ``share`` of their
    balances. A joint account counts for each of its owners.
    """
    running = (t["credit"].where(F.lit(as_of).between(F.col("date_start"), F.col("date_end"))).groupBy("id_account")
               .agg(F.count(F.lit(1)).alias("credits"), F.sum("payment_month").alias("payment")))
    accounts = (t["account"].select(F.col("id").alias("id_account"), "balance", "id_currency").join(rates(t["currency"]), "id_currency")
                .join(running, "id_account", "left")
                .select("id_account", "credits", to_roubles("payment", "rate").alias("payment"), to_roubles("balance", "rate").alias("balance")))
    owned = links(t).join(t["client"].select(F.col("id").alias("id_client")), "id_client", "left_semi")
    per_client = (owned.join(accounts, "id_account").groupBy(F.col("id_client").alias("id"))
                  .agg(F.sum("credits").alias("credits"), F.sum("payment").alias("payment_rub"), F.sum("balance").alias("balance_rub")))
    return per_client.where(F.col("credits") > 0).select(
        "*", F.when(F.col("balance_rub") != 0, F.col("payment_rub") / F.col("balance_rub")).alias("load"),
        (F.col("payment_rub") > share * F.col("balance_rub")).alias("flagged"))


CLIENT_CREDIT_LOAD_SQL = """
WITH owned AS (
  SELECT cl.id, a.id AS id_account, a.balance * c.exchange2_rub AS balance, c.exchange2_rub AS rate
  FROM client cl JOIN accountclient l ON l.id_client = cl.id JOIN account a ON a.id = l.id_account
  JOIN currency c ON c.id = a.id_currency),
paid AS (
  SELECT o.id, count(*) AS credits, sum(k.payment_month * o.rate) AS payment_rub
  FROM owned o JOIN credit k ON k.id_account = o.id_account
  WHERE DATE '2023-05-16' BETWEEN k.date_start AND k.date_end GROUP BY o.id),
held AS (SELECT id, sum(balance) AS balance_rub FROM owned GROUP BY id)
SELECT p.id, p.credits, p.payment_rub, h.balance_rub, p.payment_rub / nullif(h.balance_rub, 0) AS load,
       p.payment_rub > 0.1 * h.balance_rub AS flagged
FROM paid p JOIN held h ON h.id = p.id
"""


def client_merge_job(spark, tables_dir):
    return merge_clients(Tables(spark, tables_dir), scratch_path(spark, "merged_client"), scratch_path(spark, "merged_accountclient"))


def client_credit_load_job(spark, tables_dir):
    return client_credit_load(Tables(spark, tables_dir))
