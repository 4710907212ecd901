"""Generated tables keep the parent-child rules and pass the integrity checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import generate as g
from ledgerlake.plans import integrity

AS_OF = dt.date(2023, 5, 16)


@pytest.fixture(scope="module")
def dataset(spark):
    tables = g.generate_dataset(spark, clients=1500, days=4, seed=5, as_of=AS_OF)
    return {name: df.cache() for name, df in tables.items()}


def test_no_key_or_reference_faults(dataset):
    assert integrity.primary_key_violations(dataset).count() == 0
    assert integrity.foreign_key_violations(dataset).count() == 0
    assert integrity.account_number_violations(dataset).count() == 0
    assert integrity.schema_conformance(dataset).count() == 0


def test_currencies(dataset):
    rows = {r.id: r for r in dataset["currency"].collect()}
    assert len(rows) == 21 and rows[10].name == "RUB" and rows[10].exchange2_rub == 1.0
    assert len({r.name for r in rows.values()}) == 21 and rows[20].name == "INR"


def test_accounts_belong_to_confirmed_clients(dataset):
    c, ac, a = dataset["client"], dataset["accountclient"], dataset["account"]
    owners = ac.join(c.select(F.col("id").alias("id_client"), "confirmed"), "id_client")
    assert owners.where(~F.col("confirmed")).count() == 0
    per_client = ac.groupBy("id_client").count()
    assert per_client.where("count > 4").count() == 0
    assert ac.groupBy("id_account").count().where("count <> 1").count() == 0
    assert ac.count() == a.count()


def test_open_account_children(dataset):
    a = dataset["account"]
    blocked = a.where("blocked").select(F.col("id").alias("id_account"))
    for name in ("credit", "deposit", "accountcard"):
        assert dataset[name].join(blocked, "id_account", "left_semi").count() == 0
    assert dataset["credit"].groupBy("id_account").count().where("count > 2").count() == 0
    assert dataset["deposit"].groupBy("id_account").count().where("count > 1").count() == 0
    cards = dataset["accountcard"].groupBy("id_account").count()
    open_accounts = a.where("NOT blocked").select(F.col("id").alias("id_account"))
    counts = open_accounts.join(cards, "id_account", "left").fillna(0)
    assert counts.where("count < 1 OR count > 4").count() == 0
    per_client = (counts.join(dataset["accountclient"], "id_account").groupBy("id_client")
                  .agg(F.countDistinct("count").alias("k")))
    assert per_client.where("k > 1").count() == 0
    assert dataset["credit"].where("interest_rate > 0.1").count() == 0
    assert dataset["deposit"].where("interest_rate < 0.2").count() == 0


def test_card_currencies(dataset):
    cc = dataset["currencycard"]
    per = cc.groupBy("id_card").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("id_currency").alias("d"))
    assert per.where("n <> d OR n < 1 OR n > 4").count() == 0
    assert per.count() == dataset["card"].count()
    assert cc.where("id_currency < 1 OR id_currency > 20").count() == 0


def test_operations_per_day(dataset):
    confirmed = dataset["client"].where("confirmed").count()
    per_day = [r["count"] for r in dataset["operation"].groupBy("date").count().collect()]
    assert len(per_day) == 4 and len(set(per_day)) == 1
    assert per_day[0] % confirmed == 0 and 1 <= per_day[0] // confirmed <= 9
    ops = dataset["operation"]
    open_ids = dataset["account"].where("NOT blocked").select(F.col("id").alias("id_account"))
    assert ops.join(open_ids, "id_account", "left_anti").count() == 0


def test_same_tables_whatever_the_partitioning(spark):
    first = g.generate_clients(spark, 300, seed=9, as_of=AS_OF)["currencycard"].collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = g.generate_clients(spark, 300, seed=9, as_of=AS_OF)["currencycard"].collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(first) == sorted(second)
