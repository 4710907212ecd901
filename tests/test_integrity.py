"""Integrity checks against SQL statements and brute-force Python versions."""

import re
import unicodedata

import pytest

from helpers import assert_same_rows, duck, rows_of_pandas, rows_of_spark
from ledgerlake.plans import integrity as g
from ledgerlake.sources.tables import Tables

SQL_CASES = [
    ("primary_key_violations", g.primary_key_violations, g.PRIMARY_KEY_VIOLATIONS_SQL),
    ("account_number_violations", g.account_number_violations, g.ACCOUNT_NUMBER_VIOLATIONS_SQL),
    ("foreign_key_violations", g.foreign_key_violations, g.FOREIGN_KEY_VIOLATIONS_SQL),
    ("schema_conformance", g.schema_conformance, g.SCHEMA_CONFORMANCE_SQL),
    ("card_account_mismatch", g.card_account_mismatch, g.CARD_ACCOUNT_MISMATCH_SQL),
    ("card_currency_mismatch", g.card_currency_mismatch, g.CARD_CURRENCY_MISMATCH_SQL),
    ("blocked_account_operations", g.blocked_account_operations, g.BLOCKED_ACCOUNT_OPERATIONS_SQL),
    ("duplicate_passports", g.duplicate_passports, g.DUPLICATE_PASSPORTS_SQL),
    ("operation_dedup", g.deduplicated_operations, g.OPERATION_DEDUP_SQL),
    ("account_currency_mismatch", g.account_currency_mismatch, g.ACCOUNT_CURRENCY_MISMATCH_SQL),
    ("client_contact_validation", g.client_contact_validation, g.CLIENT_CONTACT_VALIDATION_SQL),
]


@pytest.mark.parametrize("name,check,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_matches_sql(spark, data_root, name, check, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same_rows(rows_of_spark(check(Tables(spark, base))), rows_of_pandas(duck(sql, base)))


def test_checks_find_faults_in_dirty_tables(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    assert g.foreign_key_violations(t).count() > 0
    assert g.schema_conformance(t).count() > 0
    assert g.account_number_violations(t).count() > 0


def test_integrity_summary_counts_every_rule(spark, data_root):
    base = f"{data_root}/odd"
    t = Tables(spark, base)
    summary = {(r.table_name, r.rule): r.violations for r in g.integrity_summary(t).collect()}
    assert len(summary) == len(g.SUMMARY_RULES)
    pk = duck(g.PRIMARY_KEY_VIOLATIONS_SQL, base).groupby("table_name").size().to_dict()
    fk = duck(g.FOREIGN_KEY_VIOLATIONS_SQL, base).groupby("table_name").size().to_dict()
    ln = duck(g.SCHEMA_CONFORMANCE_SQL, base).groupby("table_name").size().to_dict()
    un = len(duck(g.ACCOUNT_NUMBER_VIOLATIONS_SQL, base))
    for (table, rule), n in summary.items():
        expected = {"primary_key": pk, "foreign_key": fk, "length": ln}.get(rule, {"account": un}).get(table, 0)
        assert n == expected, (table, rule)


def test_injected_faults(spark):
    from pyspark.sql import functions as F
    from ledgerlake.schema import TABLE_DDL
    # made-up rows for the test
    client = spark.createDataFrame(
        [(1, "A" * 31, "1234567890"), (1, "Б" * 30, None), (None, "x", None), (2, "x", " 1234567890 ")],
        "id bigint, name string, passport_num string")
    account = spark.createDataFrame(
        [(1, "1" * 22, 1), (2, "1" * 22 + "  ", 1), (3, None, 1), (4, None, 2), (5, "2" * 22, 9)],
        "id bigint, number string, id_currency bigint")
    t = {name: spark.createDataFrame([], TABLE_DDL[name]) for name in TABLE_DDL}
    t["currency"] = spark.createDataFrame([(1, "RUB", 1.0, 1)], TABLE_DDL["currency"])
    t["client"] = client.select(
        "id", "name", *[F.lit(None).cast("string").alias(c) for c in ("email", "phone_number")],
        "passport_num", *[F.lit(None).cast("string").alias(c) for c in ("password_hash", "secret_q_hash")])
    t["account"] = account.select("id", "number", F.lit(0).cast("bigint").alias("balance"),
                                  F.lit(False).alias("blocked"), F.lit(None).cast("string").alias("inn"),
                                  F.lit(None).cast("string").alias("bik"), "id_currency")
    pk = sorted(((r.table_name, r.id, r.occurrences) for r in g.primary_key_violations(t).collect()),
                key=lambda x: (x[1] is not None, x[1] or 0))
    assert pk == [("client", None, 1), ("client", 1, 2)]
    un = [(r.number, r.accounts, list(r.ids)) for r in g.account_number_violations(t).collect()]
    assert un == [("1" * 22, 2, [1, 2])]
    fk = sorted((r.table_name, r.column_name, r.id, r.value) for r in g.foreign_key_violations(t).collect())
    assert fk == [("account", "id_currency", 4, 2), ("account", "id_currency", 5, 9)]
    ln = [(r.table_name, r.id, r.column_name, r.length) for r in g.schema_conformance(t).collect()]
    assert ln == [("client", 1, "name", 31)]
    dp = [(r.passport_num, r.clients, list(r.client_ids)) for r in g.duplicate_passports(t).collect()]
    assert dp == [("1234567890", 2, [1, 2])]


def _name_key(s):
    return " ".join(unicodedata.normalize("NFKC", s).lower().split())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_possible_duplicate_clients_brute_force(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    rows = duck("SELECT id, name, date_birth FROM client", base).itertuples(index=False)
    people = [(r.id, _name_key(r.name), r.date_birth.date() if hasattr(r.date_birth, "date") else r.date_birth)
              for r in rows if isinstance(r.name, str) and r.date_birth is not None
              and str(r.date_birth) != "NaT" and _name_key(r.name) != ""]
    expected = sorted((a[0], b[0], a[1], a[2]) for a in people for b in people
                      if a[0] < b[0] and a[1] == b[1] and a[2] == b[2])
    actual = sorted(rows_of_spark(g.possible_duplicate_clients(Tables(spark, base))))
    assert actual == expected


def _email_ok(e):
    if e is None:
        return False
    e = e.strip()
    if re.search(r"\s", e) or e.count("@") != 1:
        return False
    before, after = e.split("@")
    return len(before) > 0 and "." in after


def _phone(p):
    return None if p is None else re.sub(r"[-() ]", "", p)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_client_contact_validation_brute_force(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    pdf = duck("SELECT id, email, phone_number FROM client", base)
    expected = []
    for r in pdf.itertuples(index=False):
        email = r.email if isinstance(r.email, str) else None
        phone = _phone(r.phone_number if isinstance(r.phone_number, str) else None)
        ok_e = _email_ok(email)
        ok_p = phone is not None and re.fullmatch(r"[0-9]{11}", phone) is not None
        if not (ok_e and ok_p):
            expected.append((int(r.id), ok_e, ok_p, phone))
    actual = rows_of_spark(g.client_contact_validation(Tables(spark, base)))
    assert sorted(actual, key=lambda x: x[0]) == sorted(expected, key=lambda x: x[0])


def test_operation_dedup_writes_table(spark, data_root, tmp_path):
    t = Tables(spark, f"{data_root}/odd")
    out = g.write_operation_dedup(t, str(tmp_path / "clean"))
    assert out.count() == t["operation"].select("id").distinct().count()
    assert out.columns == t["operation"].columns


def test_conform_to_schema_casts_pads_and_rejects(spark):
    # made-up rows for the test
    df = spark.createDataFrame([(1, 27.5, "Omsk, A", "2023-05-16", "true", 20, 7, 1),
                                (2, 2147483648.0, "x", "2023-05-16", "false", 20, 7, 1),
                                (3, -0.5, "y" * 101, "2023-05-16", None, 20, 7, 1),
                                (4, 1.0, "z", "not a date", None, 20, 7, 1)],
                               "id long, amount double, place string, date string, blocked string, "
                               "id_currency long, id_account long, id_card long")
    accepted, rejected = g.conform_to_schema(df, "operation")
    assert [(r.id, r.amount) for r in accepted.orderBy("id").collect()] == [(1, 28)]
    reasons = {r.id: r.reason for r in rejected.collect()}
    assert reasons[2].startswith("amount") and reasons[3].startswith("place") and reasons[4].startswith("date")
    acc = spark.createDataFrame([(1, "123", 5)], "id long, number string, balance long")
    acc = acc.selectExpr("id", "number", "balance", "null as blocked", "'1' as inn", "'2' as bik", "1 as id_currency")
    ok, _ = g.conform_to_schema(acc, "account")
    row = ok.first()
    assert row.number == "123" + " " * 19 and row.inn == "1" + " " * 9


def test_possible_duplicate_clients_on_made_up_rows(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from ledgerlake.schema import TABLE_DDL
    born = dt.date(1990, 1, 2)
    # made-up clients for the test: look-alike names in different case, spacing and composition
    rows = [(1, "Анна  Иванова", born), (2, " анна иванова", born), (3, unicodedata.normalize("NFD", "Йосиф Ли"), born),
            (4, "йосиф ли", born), (5, "Анна Иванова", dt.date(1990, 1, 3)), (6, "Ёлка Ли", born),
            (7, "Елка Ли", born), (8, "   ", born), (9, "", born), (10, None, born), (11, "анна иванова", None)]
    given = spark.createDataFrame(rows, "id long, name string, date_birth date")
    clients = given.select(*[F.col(c) if c in given.columns else F.lit(None).cast(t).alias(c)
                             for c, t in (x.split() for x in TABLE_DDL["client"].split(", "))])
    got = sorted(rows_of_spark(g.possible_duplicate_clients({"client": clients})))
    assert got == [(1, 2, "анна иванова", born), (3, 4, "йосиф ли", born)]
