"""Random but consistent banking tables, generated as Spark jobs of any size.

Every random value is a hash of (seed, column name, row key), so a table is
the same however Spark partitions the work, and a rerun with the same seed
reproduces it. Children are exploded from their parents (accounts from
confirmed clients, credits, deposits and cards from open accounts, card
currencies from cards), and new ids continue after the existing ones in
key order. Operations pick an open account and a card uniformly by joining
on a hashed position among the numbered parents; no id list reaches the
driver.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import number_by
from ledgerlake.schema import BANK_TABLES, TABLE_DDL, columns_of
from ledgerlake.session import stored

# Currencies of the generated bank, ids 1..21; the feed's currency is number 20.
CURRENCY_CODES = ["KGS", "USD", "EUR", "CNY", "BYN", "KZT", "AMD", "GEL", "AZN", "RUB", "TJS", "UZS", "TRY", "AED",
                  "GBP", "CHF", "JPY", "KRW", "THB", "INR", "VND"]

GIVEN_NAMES = ["Анна", "Мария", "Елена", "Ольга", "Наталья", "Ирина", "Светлана", "Татьяна", "Алексей",
               "Дмитрий", "Сергей", "Андрей", "Михаил", "Иван", "Николай", "Павел", "Владимир", "Артём",
               "Егор", "Кирилл"]
FAMILY_NAMES = ["Бондаренко", "Шевченко", "Лысенко", "Мельник", "Ткаченко", "Гончар", "Романенко", "Савченко",
                "Коваль", "Кравец", "Марченко", "Руденко", "Олейник", "Зинченко", "Левченко", "Кузьмич"]
CITIES = ["Москва", "Казань", "Омск", "Тверь", "Самара", "Пермь", "Уфа", "Тула", "Сочи", "Курск", "Псков",
          "Томск"]
STREETS = ["Лесная", "Садовая", "Школьная", "Новая", "Полевая", "Речная", "Зелёная", "Мира", "Строителей"]
STREET_KINDS = ["ул.", "пер.", "пр.", "наб.", "ш."]
MAIL_DOMAINS = ["example.com", "example.org", "example.net"]
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXY"  # hash tokens use A..Y
DIGITS_25 = "0123456789ABCDEFGHIJKLMNO"  # base-25 digits as written by conv

FIRST_DAY = dt.date(1930, 1, 1)
LOAN_START = dt.date(1991, 12, 1)
HORIZON_END = dt.date(2070, 12, 1)


# ----------------------------------------------------------- random columns

def _hash(seed: int, name: str, *keys) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(name), *keys)


def rand_int(seed: int, name: str, lo, hi, *keys) -> Column:
    """Uniform integer in [lo, hi] (both may be columns)."""
    lo_c, hi_c = F.lit(lo) if not isinstance(lo, Column) else lo, F.lit(hi) if not isinstance(hi, Column) else hi
    return (lo_c + F.pmod(_hash(seed, name, *keys), hi_c - lo_c + 1)).cast("long")


def rand_unit(seed: int, name: str, *keys) -> Column:
    """Uniform double in [0, 1)."""
    return F.pmod(_hash(seed, name, *keys), F.lit(1 << 53)).cast("double") / float(1 << 53)


def rand_date(seed: int, name: str, start: dt.date, end: dt.date, *keys) -> Column:
    span = (end - start).days
    return F.date_add(F.lit(start), rand_int(seed, name, 0, span, *keys).cast("int"))


def rand_choice(seed: int, name: str, values, *keys, skew: bool = False) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    if skew:
        u = rand_unit(seed, name, *keys)
        index = (F.floor(u * u * len(values)) + 1).cast("int")
    else:
        index = rand_int(seed, name, 1, len(values), *keys).cast("int")
    return F.element_at(arr, index)


def rand_token(seed: int, name: str, length: int, *keys) -> Column:
    """``length`` capital letters A..Y.

    Each hash gives up to 13 letters as its base-25 digits (``conv``), and
    ``translate`` maps the digits 0-9, A-O onto the letters A-Y.
    """
    pieces, part = [], 0
    while length > 0:
        width = min(13, length)
        value = F.pmod(_hash(seed, name, *keys, F.lit(part)), F.lit(25 ** width))
        pieces.append(F.lpad(F.conv(value.cast("string"), 10, 25), width, "0"))
        length -= width
        part += 1
    return F.translate(F.concat(*pieces), DIGITS_25, LETTERS)


def rand_digits(seed: int, name: str, length: int, *keys) -> Column:
    """``length`` decimal digits, the first one non-zero (length up to 18)."""
    lo = 10 ** (length - 1)
    return rand_int(seed, name, lo, 10 ** length - 1, *keys).cast("string")


def _explode_count(df: DataFrame, count: Column, pos: str) -> DataFrame:
    """One row per 0 <= pos < count; a zero count gives no rows."""
    return df.select("*", F.posexplode(F.array_repeat(F.lit(0), count.cast("int"))).alias(pos, "_unit")).drop("_unit")


# ------------------------------------------------------------------- tables

def generate_currencies(spark: SparkSession, seed: int) -> DataFrame:
    """The 21 currencies: RUB at rate 1 with a large reserve, others at 0.001..200 (two places)."""
    codes = F.array(*[F.lit(c) for c in CURRENCY_CODES])
    idx = F.col("id")
    name = F.element_at(codes, idx.cast("int"))
    rate = F.round(F.lit(0.001) + rand_unit(seed, "rate", idx) * (200 - 0.001), 2)
    return (spark.range(1, len(CURRENCY_CODES) + 1)
            .select("id", name.alias("name"),
                    F.when(name == "RUB", F.lit(1.0)).otherwise(rate).alias("exchange2_rub"),
                    F.when(name == "RUB", rand_int(seed, "available", 2 ** 26 + 1, 2 ** 31 - 1, idx))
                    .otherwise(rand_int(seed, "available", 0, 2 ** 27, idx)).alias("available")))


def generate_clients(spark: SparkSession, n: int, seed: int, as_of: dt.date, base_ids: dict | None = None) -> dict:
    """New clients with their accounts, ownership links, credits, deposits, cards and card currencies.

    Confirmed clients (9 in 11) own 0-4 accounts; 2 in 21 accounts are
    blocked. Each open account gets 0-2 credits, 0-1 deposits and the
    client's card count (1-4, drawn once per client); each card holds 1-4
    distinct currencies among ids 1..20. ``base_ids`` gives the largest
    existing id of each table; new ids follow it.
    """
    base = {name: 0 for name in BANK_TABLES}
    base.update(base_ids or {})
    cid = F.col("id")
    first_name = rand_choice(seed, "given", GIVEN_NAMES, cid)
    family = rand_choice(seed, "family", FAMILY_NAMES, cid)
    raw_phone = F.concat(F.lit("+7-(9"), rand_digits(seed, "p1", 2, cid), F.lit(")-"), rand_digits(seed, "p2", 3, cid),
                         F.lit("-"), rand_digits(seed, "p3", 2, cid), F.lit("-"), rand_digits(seed, "p4", 2, cid))
    clients = (spark.range(base["client"] + 1, base["client"] + n + 1)
               .select(cid,
                       F.concat(first_name, F.lit(" "), family).alias("name"),
                       F.concat(F.lower(rand_token(seed, "mail", 8, cid)), F.lit("@"),
                                rand_choice(seed, "domain", MAIL_DOMAINS, cid)).alias("email"),
                       (rand_int(seed, "confirmed", 0, 10, cid) <= 8).alias("confirmed"),
                       F.translate(F.substring(F.regexp_replace(raw_phone, "-", ""), 2, 100), "()", "")
                       .alias("phone_number"),
                       rand_date(seed, "birth", FIRST_DAY, as_of, cid).alias("date_birth"),
                       rand_digits(seed, "passport", 10, cid).alias("passport_num"),
                       rand_token(seed, "password", 25, cid).alias("password_hash"),
                       rand_token(seed, "secret", 25, cid).alias("secret_q_hash")))
    clients = stored(clients)  # parent of every other table: materialise once

    owners = clients.where("confirmed").select(F.col("id").alias("id_client"))
    accounts = _explode_count(owners, rand_int(seed, "accounts", 0, 4, F.col("id_client")), "k")
    client_keys = (base["client"] * 4 + 4, (base["client"] + n) * 4 + 3)
    accounts = number_by(accounts.withColumn("key", F.col("id_client") * 4 + F.col("k")), "key", "n",
                         start=base["account"], key_range=client_keys)
    last_account = base["account"] + 4 * n
    aid = F.col("n")
    accounts = accounts.select(
        aid.alias("id"), "id_client",
        F.concat(rand_digits(seed, "number", 10, aid), F.lpad(aid.cast("string"), 12, "0")).alias("number"),
        rand_int(seed, "balance", 0, 4 * 10 ** 6 + 1, aid).alias("balance"),
        (rand_int(seed, "blocked", 0, 20, aid) > 18).alias("blocked"),
        rand_digits(seed, "inn", 10, aid).alias("inn"),
        rand_digits(seed, "bik", 9, aid).alias("bik"),
        rand_int(seed, "currency", 1, len(CURRENCY_CODES) - 1, aid).alias("id_currency"))
    accounts = stored(accounts)
    accountclient = accounts.select((F.col("id") - base["account"] + base["accountclient"]).alias("id"),
                                    F.col("id").alias("id_account"), "id_client")
    open_accounts = accounts.where(~F.col("blocked")).select(F.col("id").alias("id_account"), "id_client")

    oid = F.col("id_account")
    credits = _explode_count(open_accounts, rand_int(seed, "credits", 0, 2, oid), "k")
    credits = number_by(credits.withColumn("key", oid * 2 + F.col("k")), "key", "id", start=base["credit"],
                        key_range=((base["account"] + 1) * 2, last_account * 2 + 1))
    ck = F.col("key")
    credits = credits.select(
        "id", rand_int(seed, "credit_sum", 10 ** 3, 10 ** 6, ck).cast("int").alias("sum"),
        F.least(F.lit(0.1), rand_unit(seed, "credit_rate", ck)).alias("interest_rate"),
        rand_int(seed, "payment", 10 ** 2, 10 ** 4, ck).cast("int").alias("payment_month"),
        rand_date(seed, "credit_start", LOAN_START, as_of, ck).alias("date_start"),
        rand_date(seed, "credit_end", as_of, HORIZON_END, ck).alias("date_end"), "id_account")

    deposits = open_accounts.where(rand_int(seed, "deposits", 0, 1, oid) == 1)
    deposits = number_by(deposits, "id_account", "id", start=base["deposit"],
                         key_range=(base["account"] + 1, last_account))
    deposits = deposits.select(
        "id", rand_int(seed, "deposit_sum", 10 ** 3, 10 ** 6, oid).cast("int").alias("sum"),
        F.greatest(F.lit(0.2), rand_unit(seed, "deposit_rate", oid)).alias("interest_rate"),
        rand_date(seed, "deposit_start", LOAN_START, HORIZON_END, oid).alias("date_start"),
        rand_date(seed, "deposit_end", as_of, HORIZON_END, oid).alias("date_end"), "id_account")

    cards = _explode_count(open_accounts, rand_int(seed, "cards", 1, 4, F.col("id_client")), "k")
    cards = number_by(cards.withColumn("key", oid * 4 + F.col("k")), "key", "n", start=base["card"],
                      key_range=((base["account"] + 1) * 4, last_account * 4 + 3))
    last_card = base["card"] + 4 * (last_account - base["account"])
    cards = stored(cards)
    kid = F.col("n")
    card = cards.select(kid.alias("id"), rand_int(seed, "type", 0, 2, kid).cast("smallint").alias("type"),
                        rand_token(seed, "number", 25, kid).alias("number_hash"),
                        rand_token(seed, "pin", 25, kid).alias("pin_hash"),
                        rand_token(seed, "code", 25, kid).alias("code_hash"),
                        rand_token(seed, "date", 25, kid).alias("date_hash"))
    accountcard = cards.select((kid - base["card"] + base["accountcard"]).alias("id"), "id_account",
                               kid.alias("id_card"))

    ranked = F.array_sort(F.array(*[F.struct(_hash(seed, "card_currency", F.col("id"), F.lit(i)).alias("h"),
                                             F.lit(i).cast("long").alias("c")) for i in range(1, 21)]))
    picks = card.select(F.col("id").alias("id_card"),
                        F.slice(ranked, 1, rand_int(seed, "card_currencies", 1, 4, F.col("id")).cast("int"))
                        .alias("picked"))
    currencycard = picks.select("id_card", F.posexplode("picked").alias("pos", "pick"))
    currencycard = number_by(currencycard.withColumn("key", F.col("id_card") * 4 + F.col("pos")), "key", "id",
                             start=base["currencycard"], key_range=((base["card"] + 1) * 4, last_card * 4 + 3))
    currencycard = currencycard.select("id", F.col("pick.c").alias("id_currency"), "id_card")

    return {
        "client": clients,
        "account": accounts.select(*columns_of("account")),
        "accountclient": accountclient,
        "credit": credits,
        "deposit": deposits,
        "card": card,
        "accountcard": accountcard,
        "currencycard": currencycard,
    }


def generate_operations(t, start: dt.date, end: dt.date, seed: int) -> DataFrame:
    """Operations for every day from ``start`` to ``end``: confirmed clients × ω per day.

    ω (1..9) is drawn once per call from the seed. Amounts are -10^4..10^4
    with probability 8/11, else -10^4..10^6; 1 in 11 is blocked; the
    currency is 1..20; account and card are uniform over open accounts and
    over all cards. Ids follow the largest existing operation id.
    """
    omega = random.Random(seed).randint(1, 9)
    confirmed = t["client"].where(F.col("confirmed") == F.lit(True)).count()
    per_day = confirmed * omega
    days = (end - start).days + 1
    if per_day == 0 or days <= 0:
        return t["operation"].limit(0)
    base_id = t["operation"].agg(F.max("id")).first()[0] or 0
    open_accounts = number_by(t["account"].where(F.col("blocked") == F.lit(False)).select("id"), "id", "pos")
    cards = number_by(t["card"].select("id"), "id", "pos")
    n_open, n_cards = open_accounts.count(), cards.count()
    spark = t["client"].sparkSession
    idx = F.col("idx")
    ops = spark.range(days * per_day).withColumnRenamed("id", "idx")
    small = rand_int(seed, "amount_kind", 0, 10, idx) < 8
    amount = F.when(small, rand_int(seed, "amount_small", -10 ** 4, 10 ** 4, idx)).otherwise(
        rand_int(seed, "amount_large", -10 ** 4, 10 ** 6, idx))
    place = F.concat(rand_choice(seed, "city", CITIES, idx, skew=True), F.lit(", "),
                     rand_choice(seed, "street_kind", STREET_KINDS, idx), F.lit(" "),
                     rand_choice(seed, "street", STREETS, idx), F.lit(" "),
                     rand_int(seed, "house", 1, 200, idx).cast("string"))
    ops = ops.select(
        (F.lit(base_id) + idx + 1).alias("id"), amount.cast("int").alias("amount"), place.alias("place"),
        F.date_add(F.lit(start), (idx / per_day).cast("int")).alias("date"),
        (rand_int(seed, "op_blocked", 0, 10, idx) == 10).alias("blocked"),
        rand_int(seed, "op_currency", 1, len(CURRENCY_CODES) - 1, idx).alias("id_currency"),
        rand_int(seed, "op_account", 1, max(n_open, 1), idx).alias("account_pos"),
        rand_int(seed, "op_card", 1, max(n_cards, 1), idx).alias("card_pos"))
    return (ops.join(open_accounts.select(F.col("pos").alias("account_pos"), F.col("id").alias("id_account")),
                     "account_pos", "inner")
            .join(cards.select(F.col("pos").alias("card_pos"), F.col("id").alias("id_card")), "card_pos", "inner")
            .select(*columns_of("operation")))


def generate_dataset(spark: SparkSession, clients: int = 1000, days: int = 4, seed: int = 1,
                     as_of: dt.date = dt.date(2023, 5, 16)) -> dict:
    """All ten tables: currencies, clients and holdings, then operations for the last ``days`` days."""
    tables = {"currency": generate_currencies(spark, seed)}
    tables.update(generate_clients(spark, clients, seed, as_of))
    holdings = dict(tables, operation=spark.createDataFrame([], TABLE_DDL["operation"]))
    tables["operation"] = generate_operations(holdings, as_of - dt.timedelta(days=days - 1), as_of, seed)
    return tables


def write_tables(tables: dict, target_dir: str) -> DataFrame:
    """Write each table to ``<target_dir>/<name>`` (parents first) and return row counts as stored."""
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name in BANK_TABLES:
        if name not in tables:
            continue
        path = f"{target_dir.rstrip('/')}/{name}"
        tables[name].select(*columns_of(name)).write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# -- entry points taking (spark, folder of tables) ---------------------------

def _max_ids(t) -> dict:
    return {name: (t[name].agg(F.max("id")).first()[0] or 0) for name in BANK_TABLES}


def generate_dataset_job(spark, tables_dir):
    """A fresh data set with as many clients as the given client table, written to the shared folder."""
    from ledgerlake.session import scratch_path
    from ledgerlake.sources.tables import Tables
    n = Tables(spark, tables_dir)["client"].count()
    return write_tables(generate_dataset(spark, clients=n), scratch_path(spark, "generated"))


def generate_clients_job(spark, tables_dir):
    """As many new clients (with holdings) as exist, ids after the existing ones, written to the shared folder."""
    from ledgerlake.session import scratch_path
    from ledgerlake.sources.tables import Tables
    t = Tables(spark, tables_dir)
    new = generate_clients(spark, t["client"].count(), seed=2, as_of=dt.date(2023, 5, 16), base_ids=_max_ids(t))
    return write_tables(new, scratch_path(spark, "generated_clients"))


def generate_operations_job(spark, tables_dir):
    """Operations for the four days after the last stored operation, written to the shared folder."""
    from ledgerlake.session import scratch_path
    from ledgerlake.sources.tables import Tables
    t = Tables(spark, tables_dir)
    last = t["operation"].agg(F.max("date")).first()[0] or dt.date(2023, 5, 16)
    ops = generate_operations(t, last + dt.timedelta(days=1), last + dt.timedelta(days=4), seed=3)
    return write_tables({"operation": ops}, scratch_path(spark, "generated_operations"))
