"""Whole-table integrity checks.

The stored tables carry no enforced constraints, so keys, references and
declared widths are checked as set-based jobs over every row. Orphan and
mismatch checks first reduce the child table to its distinct key values
(map-side, so a very busy account costs nothing extra), find the values with
no parent, and only then go back to the child rows that carry them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import email_ok, feed_amount_rounded, normalized_phone, phone_ok
from ledgerlake.functions.text import name_key
from ledgerlake.operators.joins import rates
from ledgerlake.schema import BANK_TABLES, FOREIGN_KEYS, WIDTHS
from ledgerlake.sources.tables import Tables


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


# Blank-padded fixed-width text columns: (table, column) -> width.
FIXED_WIDTHS = {("client", "phone_number"): 11, ("account", "number"): 22, ("account", "inn"): 10,
                ("account", "bik"): 9}


def conform_to_schema(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Cast rows to a table's declared types; return (accepted rows, rejected rows with a reason).

    Fractions going into whole-number columns are rounded half away from
    zero; numbers going into text are written as text; fixed-width text is
    blank-padded. A value that does not convert, is out of range for its
    type, or is longer than its declared width rejects the row, with the
    first failing column named in ``reason``.
    """
    from ledgerlake.schema import table_schema
    from pyspark.sql.types import IntegralType, StringType
    fields = table_schema(table).fields
    converted, problems = [], []
    for f in fields:
        source = F.col(f.name)
        if isinstance(f.dataType, IntegralType):
            text = isinstance(df.schema[f.name].dataType, StringType)
            value = (feed_amount_rounded(source) if text else F.round(source)).try_cast(f.dataType)
        else:
            value = source.try_cast(f.dataType)
        width = WIDTHS.get((table, f.name))
        if width is not None:
            too_long = F.length(F.rtrim(value)) > width
            if (table, f.name) in FIXED_WIDTHS:
                value = F.when(~too_long, F.rpad(value, width, " ")).otherwise(value)
            problems.append(F.when(too_long, F.lit(f"{f.name}: longer than {width}")))
        problems.append(F.when(source.isNotNull() & value.isNull(), F.lit(f"{f.name}: not a {f.dataType.simpleString()}")))
        converted.append(value.alias(f.name))
    checked = df.select(*converted, F.coalesce(*problems).alias("reason"))
    return (checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull()))


def primary_key_violations(t) -> DataFrame:
    """Null or repeated ids in each of the ten tables, with their number of rows."""
    frames = []
    for name in BANK_TABLES:
        frames.append(t[name].groupBy("id").agg(F.count(F.lit(1)).alias("occurrences"))
                      .where(F.col("id").isNull() | (F.col("occurrences") > 1))
                      .select(F.lit(name).alias("table_name"), "id", "occurrences"))
    return _union(frames)


def _holders(rows: DataFrame, value: str, count: str, ids: str) -> DataFrame:
    """(value, count, ids) for values held by several rows (with id and the value).

    Values are counted first, so ids are gathered only for the few that repeat.
    """
    repeated = rows.groupBy(value).agg(F.count(F.lit(1)).alias(count)).where(F.col(count) > 1).select(value)
    return (rows.join(repeated, value, "left_semi").groupBy(value)
            .agg(F.count(F.lit(1)).alias(count), F.sort_array(F.collect_list("id")).alias(ids)))


def account_number_violations(t) -> DataFrame:
    """Account numbers (trailing blanks ignored) held by more than one account row."""
    numbers = t["account"].where(F.col("number").isNotNull()).select("id", F.rtrim("number").alias("number"))
    return _holders(numbers, "number", "accounts", "ids")


def _keys_and_references(t) -> DataFrame:
    """(parent, value, table_name, column_name, id) of every non-null reference, and of every parent's id with no table_name."""
    frames, parents = [], {parent for _, _, parent in FOREIGN_KEYS}
    for name in BANK_TABLES:
        held = [(parent, F.col(column), name, column) for child, column, parent in FOREIGN_KEYS if child == name]
        held += [(name, F.col("id"), None, None)] if name in parents else []
        entries = F.array(*(F.struct(F.lit(parent).alias("parent"), value.alias("value"), F.lit(table).cast("string").alias("table_name"),
                                     F.lit(column).cast("string").alias("column_name")) for parent, value, table, column in held))
        if held:
            frames.append(t[name].select("id", F.explode(entries).alias("x")).select("x.*", "id").where("value is not null"))
    return _union(frames)


def foreign_key_violations(t) -> DataFrame:
    """Child rows whose non-null foreign key names no parent id, over the twelve keys.

    All keys are checked in one grouping, so every table is read twice: once
    for its keys and once for the rows that hold a missing one.
    """
    held = _keys_and_references(t)
    missing = held.groupBy("parent", "value").agg(F.max(F.col("table_name").isNull()).alias("exists")).where(~F.col("exists"))
    # an inner join, since Spark moves a semi join below the union and then repeats the grouping for each table
    return (held.where("table_name is not null").join(missing, ["parent", "value"])
            .select("table_name", "column_name", "id", "value").distinct())


def schema_conformance(t) -> DataFrame:
    """Text values longer than their declared width, trailing blanks beyond it allowed."""
    frames = []
    for (table, column), width in WIDTHS.items():
        value = F.col(column)
        frames.append(t[table].where(F.length(F.rtrim(value)) > width)
                      .select(F.lit(table).alias("table_name"), "id", F.lit(column).alias("column_name"),
                              F.length(value).cast("int").alias("length")))
    return _union(frames).distinct()


# (table, rule) pairs that the summary always reports, zero counts included.
SUMMARY_RULES = (
    [(name, "primary_key") for name in BANK_TABLES]
    + [("account", "unique_number")]
    + [(name, "foreign_key") for name in
       ("account", "credit", "deposit", "accountclient", "accountcard", "currencycard", "operation")]
    + [(name, "length") for name in ("client", "currency", "account", "card", "operation")]
)


def integrity_summary(t) -> DataFrame:
    """Number of reported violations per table and rule, including zeros."""
    spark = t["currency"].sparkSession
    counts = _union([
        primary_key_violations(t).groupBy("table_name").count().withColumn("rule", F.lit("primary_key")),
        t["account"].where(F.col("number").isNotNull()).groupBy(F.rtrim("number").alias("number")).count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("table_name", F.lit("account")).withColumn("rule", F.lit("unique_number")),
        foreign_key_violations(t).groupBy("table_name").count().withColumn("rule", F.lit("foreign_key")),
        schema_conformance(t).groupBy("table_name").count().withColumn("rule", F.lit("length")),
    ])
    rules = spark.createDataFrame(SUMMARY_RULES, "table_name string, rule string")
    # the rule list is a fixed set of 23 rows
    return (F.broadcast(rules).join(counts, ["table_name", "rule"], "left")
            .select("table_name", "rule", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("violations")))


def deduplicated_operations(t) -> DataFrame:
    """Each distinct operation row once; rows agreeing in every column (nulls equal) are one."""
    return t["operation"].distinct()


def write_operation_dedup(t, path: str) -> DataFrame:
    """Write the deduplicated operation table to ``path`` and return it as stored."""
    spark = t["operation"].sparkSession
    deduplicated_operations(t).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def card_account_mismatch(t) -> DataFrame:
    """Operations paid with a card that is not linked to the operation's account."""
    ops = t["operation"].select("id", "id_account", "id_card").where(
        F.col("id_account").isNotNull() & F.col("id_card").isNotNull())
    pairs = ops.select("id_account", "id_card").distinct()
    unlinked = pairs.join(t["accountcard"].select("id_account", "id_card"), ["id_account", "id_card"], "left_anti")
    return ops.join(unlinked, ["id_account", "id_card"], "left_semi").select("id", "id_account", "id_card").distinct()


def card_currency_mismatch(t) -> DataFrame:
    """Operations in a currency that their card does not hold."""
    ops = t["operation"].select("id", "id_card", "id_currency").where(
        F.col("id_card").isNotNull() & F.col("id_currency").isNotNull())
    pairs = ops.select("id_card", "id_currency").distinct()
    unheld = pairs.join(t["currencycard"].select("id_card", "id_currency"), ["id_card", "id_currency"], "left_anti")
    return ops.join(unheld, ["id_card", "id_currency"], "left_semi").select("id", "id_card", "id_currency").distinct()


def blocked_account_operations(t) -> DataFrame:
    """Operations recorded on blocked accounts."""
    blocked = t["account"].where(F.col("blocked") == F.lit(True)).select(F.col("id").alias("id_account"))
    return (t["operation"].select("id", "id_account", "amount", "date")
            .join(blocked, "id_account", "left_semi").select("id", "id_account", "amount", "date").distinct())


def account_currency_mismatch(t) -> DataFrame:
    """Operations booked in a currency other than their account's, with their rouble value.

    One row per distinct operation id whose account exists and has a
    currency different from the operation's (both non-null). ``rub`` is
    amount × the operation currency's rate (null if that currency or rate
    is unknown).
    """
    accounts = t["account"].select(F.col("id").alias("id_account"), F.col("id_currency").alias("account_currency"))
    ops = (t["operation"].select("id", "id_account", "id_currency", "amount").distinct()
           .where(F.col("id_account").isNotNull() & F.col("id_currency").isNotNull()))
    return (ops.join(accounts, "id_account", "inner")
            .where(F.col("account_currency").isNotNull() & (F.col("account_currency") != F.col("id_currency")))
            .join(rates(t["currency"]), "id_currency", "left")
            .select("id", "id_account", "account_currency", F.col("id_currency").alias("operation_currency"),
                    "amount", (F.col("amount").cast("double") * F.col("rate")).alias("rub")))


ACCOUNT_CURRENCY_MISMATCH_SQL = """
SELECT o.id, o.id_account, a.id_currency AS account_currency, o.id_currency AS operation_currency, o.amount,
       o.amount * c.exchange2_rub AS rub
FROM (SELECT DISTINCT id, id_account, id_currency, amount FROM operation) o
JOIN account a ON o.id_account = a.id
LEFT JOIN currency c ON c.id = o.id_currency
WHERE a.id_currency IS NOT NULL AND o.id_currency IS NOT NULL AND a.id_currency <> o.id_currency
"""


def duplicate_passports(t) -> DataFrame:
    """Passport numbers (trimmed) held by two or more client rows, with the client ids."""
    numbers = t["client"].select("id", F.trim("passport_num").alias("passport_num")).where(F.col("passport_num") != "")
    return _holders(numbers, "passport_num", "clients", "client_ids")


def possible_duplicate_clients(t) -> DataFrame:
    """Pairs of clients with the same normalised name and the same birth date.

    The Unicode key is computed once per distinct name, not per client row.
    The pairs are an equi-join on (name key, birth date); the output itself
    grows with the square of a group, so it suits data where look-alike
    groups stay small.
    """
    clients = t["client"].select("id", "name", "date_birth").where(
        F.col("name").isNotNull() & F.col("date_birth").isNotNull())
    keys = clients.select("name").distinct().withColumn("name_key", name_key("name")).where(F.col("name_key") != "")
    keyed = clients.join(keys, "name", "inner").select("id", "name_key", "date_birth")
    a = keyed.select(F.col("id").alias("id_a"), "name_key", "date_birth")
    b = keyed.select(F.col("id").alias("id_b"), "name_key", "date_birth")
    return (a.join(b, ["name_key", "date_birth"], "inner").where(F.col("id_a") < F.col("id_b"))
            .select("id_a", "id_b", "name_key", "date_birth").distinct())


def client_contact_validation(t) -> DataFrame:
    """Clients whose e-mail or phone cannot be used, with the normalised phone."""
    c = t["client"]
    return (c.select("id", email_ok("email").alias("email_ok"), phone_ok("phone_number").alias("phone_ok"),
                     normalized_phone("phone_number").alias("phone"))
            .where(~(F.col("email_ok") & F.col("phone_ok"))))


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, id, count(*) AS occurrences FROM {n} GROUP BY id "
    f"HAVING id IS NULL OR count(*) > 1" for n in BANK_TABLES)

ACCOUNT_NUMBER_VIOLATIONS_SQL = """
SELECT rtrim(number) AS number, count(*) AS accounts, list_sort(list(id)) AS ids
FROM account WHERE number IS NOT NULL GROUP BY rtrim(number) HAVING count(*) > 1
"""

FOREIGN_KEY_VIOLATIONS_SQL = " UNION ".join(
    f"SELECT '{c}' AS table_name, '{k}' AS column_name, id, {k} AS value FROM {c} "
    f"WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"
    for c, k, p in FOREIGN_KEYS)

SCHEMA_CONFORMANCE_SQL = " UNION ".join(
    f"SELECT '{tb}' AS table_name, id, '{cl}' AS column_name, CAST(length({cl}) AS INTEGER) AS length "
    f"FROM {tb} WHERE length(rtrim({cl})) > {w}" for (tb, cl), w in WIDTHS.items())

INTEGRITY_SUMMARY_SQL = (
    "WITH rules(table_name, rule) AS (VALUES "
    + ", ".join(f"('{t}', '{r}')" for t, r in SUMMARY_RULES) + "), counts AS ("
    + f"SELECT table_name, 'primary_key' AS rule, count(*) AS n FROM ({PRIMARY_KEY_VIOLATIONS_SQL}) GROUP BY 1 "
    + f"UNION ALL SELECT 'account', 'unique_number', count(*) FROM ({ACCOUNT_NUMBER_VIOLATIONS_SQL}) "
    + f"UNION ALL SELECT table_name, 'foreign_key', count(*) FROM ({FOREIGN_KEY_VIOLATIONS_SQL}) GROUP BY 1 "
    + f"UNION ALL SELECT table_name, 'length', count(*) FROM ({SCHEMA_CONFORMANCE_SQL}) GROUP BY 1) "
    + "SELECT r.table_name, r.rule, CAST(coalesce(c.n, 0) AS BIGINT) AS violations "
    + "FROM rules r LEFT JOIN counts c ON r.table_name = c.table_name AND r.rule = c.rule"
)

CARD_ACCOUNT_MISMATCH_SQL = """
SELECT DISTINCT o.id, o.id_account, o.id_card FROM operation o
WHERE o.id_account IS NOT NULL AND o.id_card IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accountcard ac WHERE ac.id_account = o.id_account AND ac.id_card = o.id_card)
"""

CARD_CURRENCY_MISMATCH_SQL = """
SELECT DISTINCT o.id, o.id_card, o.id_currency FROM operation o
WHERE o.id_card IS NOT NULL AND o.id_currency IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM currencycard cc WHERE cc.id_card = o.id_card AND cc.id_currency = o.id_currency)
"""

BLOCKED_ACCOUNT_OPERATIONS_SQL = """
SELECT DISTINCT o.id, o.id_account, o.amount, o.date FROM operation o
WHERE o.id_account IN (SELECT id FROM account WHERE blocked = true)
"""

DUPLICATE_PASSPORTS_SQL = """
SELECT trim(passport_num) AS passport_num, count(*) AS clients, list_sort(list(id)) AS client_ids
FROM client WHERE passport_num IS NOT NULL AND trim(passport_num) <> ''
GROUP BY trim(passport_num) HAVING count(*) > 1
"""

OPERATION_DEDUP_SQL = "SELECT DISTINCT * FROM operation"

CLIENT_CONTACT_VALIDATION_SQL = r"""
SELECT id, email_ok, phone_ok, phone FROM (
  SELECT id,
         coalesce(regexp_full_match(regexp_replace(email, '^\s+|\s+$', '', 'g'), '[^@\s]+@[^@\s]*\.[^@\s]*'),
                  false) AS email_ok,
         coalesce(regexp_full_match(regexp_replace(phone_number, '[-() ]', '', 'g'), '[0-9]{11}'), false) AS phone_ok,
         regexp_replace(phone_number, '[-() ]', '', 'g') AS phone
  FROM client)
WHERE NOT (email_ok AND phone_ok)
"""


def primary_key_violations_job(spark, tables_dir):
    return primary_key_violations(Tables(spark, tables_dir))


def account_number_violations_job(spark, tables_dir):
    return account_number_violations(Tables(spark, tables_dir))


def foreign_key_violations_job(spark, tables_dir):
    return foreign_key_violations(Tables(spark, tables_dir))


def schema_conformance_job(spark, tables_dir):
    return schema_conformance(Tables(spark, tables_dir))


def integrity_summary_job(spark, tables_dir):
    return integrity_summary(Tables(spark, tables_dir))


def card_account_mismatch_job(spark, tables_dir):
    return card_account_mismatch(Tables(spark, tables_dir))


def card_currency_mismatch_job(spark, tables_dir):
    return card_currency_mismatch(Tables(spark, tables_dir))


def blocked_account_operations_job(spark, tables_dir):
    return blocked_account_operations(Tables(spark, tables_dir))


def account_currency_mismatch_job(spark, tables_dir):
    return account_currency_mismatch(Tables(spark, tables_dir))


def duplicate_passports_job(spark, tables_dir):
    return duplicate_passports(Tables(spark, tables_dir))


def possible_duplicate_clients_job(spark, tables_dir):
    return possible_duplicate_clients(Tables(spark, tables_dir))


def client_contact_validation_job(spark, tables_dir):
    return client_contact_validation(Tables(spark, tables_dir))


def operation_dedup_job(spark, tables_dir):
    """Write the clean operation table into the session's shared folder and return it."""
    from ledgerlake.session import scratch_path
    return write_operation_dedup(Tables(spark, tables_dir), scratch_path(spark, "operation_dedup"))
