"""Loads that enforce keys, references and widths, against the same rules applied row by row in Python."""

import uuid
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import checked_load
from ledgerlake.schema import BANK_TABLES, FOREIGN_KEYS, WIDTHS, columns_of
from ledgerlake.sources import catalog
from ledgerlake.sources.tables import Tables


@pytest.fixture()
def database(spark, tmp_path):
    name = f"checked_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, name, str(tmp_path / name))
    return name


def refused_one_by_one(base):
    stored, refused = {}, Counter()
    for table in BANK_TABLES:
        columns = columns_of(table)
        rows = [dict(zip(columns, r)) for r in duckdb.sql(f"SELECT {', '.join(columns)} FROM '{base}/{table}.parquet' ORDER BY id").fetchall()]
        ids, numbers = set(), {}
        for row in rows:
            number = (row.get("number") or "").rstrip(" ") if row.get("number") is not None else None
            if any(len((row[c] or "").rstrip(" ")) > w for (t, c), w in WIDTHS.items() if t == table):
                rule = "length"
            elif any(row[c] is not None and row[c] not in stored[p] for t, c, p in FOREIGN_KEYS if t == table):
                rule = "foreign_key"
            elif number is not None and numbers.setdefault(number, row["id"]) < row["id"]:
                rule = "unique_number"
            elif row["id"] in ids:
                rule = "primary_key"
            else:
                ids.add(row["id"])
                continue
            refused[table, row["id"], rule] += 1
        stored[table] = ids
    return {(*key, n) for key, n in refused.items()}, stored


def test_load_refuses_the_same_rows(spark, data_root, database):
    base = f"{data_root}/sf0.001"
    expected, stored = refused_one_by_one(base)
    got = checked_load.load_checked(spark, Tables(spark, base), database)
    assert {tuple(r) for r in got.collect()} == expected
    for name in BANK_TABLES:
        assert {r.id for r in spark.table(f"{database}.{name}").collect()} == stored[name]
    refused = sum(spark.table(f"{database}.{name}_refused").count() for name in BANK_TABLES)
    assert refused == sum(r[3] for r in expected)


def test_append_takes_all_rows_or_none(spark, database):
    catalog.create_tables(spark, database)
    # made-up rows
    currency = spark.createDataFrame([(1, "RUB", 1.0, 27.5)], "id long, name string, exchange2_rub double, available double")
    checked_load.append_checked(currency, database, "currency")
    assert [r.available for r in spark.table(f"{database}.currency").collect()] == [28]
    account = spark.createDataFrame([(1, "1", "2.49999999999", False, None, None, 1)],
                                    "id long, number string, balance string, blocked boolean, inn string, bik string, id_currency long")
    checked_load.append_checked(account, database, "account")
    assert [r.balance for r in spark.table(f"{database}.account").collect()] == [2]
    for wrong, rule in [(account, "unique_number"), (account.withColumn("number", F.lit("2")), "primary_key"),
                        (account.withColumns({"id": F.lit(2), "number": F.lit("2"), "id_currency": F.lit(9)}), "foreign_key"),
                        (account.withColumns({"id": F.lit(2), "number": F.lit("9" * 23)}), "number: longer")]:
        good = account.withColumns({"id": F.lit(3), "number": F.lit("3")})
        with pytest.raises(checked_load.RefusedRows, match=rule):
            checked_load.append_checked(good.unionByName(wrong), database, "account")
    assert spark.table(f"{database}.account").count() == 1
