"""Merged client records and loan loads."""

import datetime as dt

import pytest
from helpers import assert_same_rows, duck, rows_of_pandas, rows_of_spark

from ledgerlake.plans import clients
from ledgerlake.sources.tables import Tables


def test_records_of_one_person_chain(spark, tmp_path):
    born = dt.date(1990, 1, 1)
    # made up for the test: 1-5 are one person through passport, name and passport again; blanks link nobody
    client = spark.createDataFrame([
        (5, "Ann  Lee", born, "A1"), (3, "ANN lee ", born, "B2"), (1, "Bo Ray", None, " B2 "), (7, "Ann Lee", dt.date(1991, 1, 1), " "),
        (8, None, born, " "), (9, None, born, None)], "id long, name string, date_birth date, passport_num string")
    links = spark.createDataFrame([(10, 5), (10, 1), (11, 7), (11, None), (12, 99)], "id_account long, id_client long")
    got = clients.merge_clients({"client": client, "accountclient": links}, str(tmp_path / "c"), str(tmp_path / "o"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 3), (3, 1, 3), (5, 1, 3), (7, 7, 1), (8, 8, 1), (9, 9, 1)]
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "o")).collect())) == [(10, 1), (11, 7), (12, 99)]
    merged = spark.read.parquet(str(tmp_path / "c"))
    assert merged.columns == client.columns and sorted(r.id for r in merged.collect()) == [1, 7, 8, 9]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_client_credit_load(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = clients.client_credit_load(Tables(spark, base))
    assert_same_rows(rows_of_spark(got), rows_of_pandas(duck(clients.CLIENT_CREDIT_LOAD_SQL, base)))
