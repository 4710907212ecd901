"""Table lifecycle in a catalog database, and the report refresh."""

import uuid

import pytest

from ledgerlake.plans import reports
from ledgerlake.plans.refresh import refresh_reports
from ledgerlake.schema import BANK_TABLES, table_schema
from ledgerlake.sources import catalog
from ledgerlake.sources.tables import Tables


@pytest.fixture()
def bank_db(spark, data_root, tmp_path):
    database = f"bank_{uuid.uuid4().hex[:8]}"
    catalog.create_database(spark, database, str(tmp_path / database))
    catalog.create_tables(spark, database)
    catalog.load_tables(spark, database, Tables(spark, f"{data_root}/sf0.001"))
    return database


def test_create_fails_when_table_exists(spark, bank_db):
    with pytest.raises(Exception):
        catalog.create_tables(spark, bank_db, ["client"])


def test_loaded_tables_keep_rows_and_schema(spark, bank_db, data_root):
    source = Tables(spark, f"{data_root}/sf0.001")
    for name in BANK_TABLES:
        stored = spark.table(f"{bank_db}.{name}")
        assert stored.schema.simpleString() == table_schema(name).simpleString()
        assert stored.exceptAll(source[name]).count() == 0
        assert source[name].exceptAll(stored).count() == 0


def test_truncate_cascades_to_referring_tables(spark, bank_db):
    before = {n: spark.table(f"{bank_db}.{n}").count() for n in BANK_TABLES}
    out = {r.table_name: r.rows_removed for r in catalog.truncate_tables(spark, bank_db, ["client"]).collect()}
    assert out == {"client": before["client"], "accountclient": before["accountclient"]}
    for n in BANK_TABLES:
        rows = spark.table(f"{bank_db}.{n}").count()
        assert rows == (0 if n in out else before[n])
        assert spark.table(f"{bank_db}.{n}").schema.simpleString() == table_schema(n).simpleString()


def test_truncate_currency_empties_its_whole_closure(spark, bank_db):
    out = {r.table_name for r in catalog.truncate_tables(spark, bank_db, ["currency"]).collect()}
    assert out == {"currency", "account", "currencycard", "operation", "credit", "deposit", "accountclient",
                   "accountcard"}


def test_drop_reports_what_existed(spark, bank_db):
    catalog.drop_tables(spark, bank_db, ["card"])
    out = {r.table_name: r.existed for r in catalog.drop_tables(spark, bank_db).collect()}
    assert out["card"] is False and out["client"] is True and len(out) == 10
    assert not any(spark.catalog.tableExists(n, bank_db) for n in BANK_TABLES)


def test_refresh_reports_replaces_views(spark, bank_db, data_root):
    t = catalog.catalog_tables(spark, bank_db)
    first = {r.report: r.rows for r in refresh_reports(spark, t, bank_db, run_id="a").collect()}
    assert set(first) == set(reports.STANDING_REPORTS)
    expected = reports.client_wealth(Tables(spark, f"{data_root}/sf0.001")).count()
    assert first["client_wealth"] == expected == spark.table(f"{bank_db}.client_wealth").count()
    catalog.truncate_tables(spark, bank_db, ["operation"])
    second = {r.report: r.rows for r in refresh_reports(spark, t, bank_db, run_id="b").collect()}
    assert second["daily_average"] == 0 == spark.table(f"{bank_db}.daily_average").count()
    assert second["client_wealth"] == expected
