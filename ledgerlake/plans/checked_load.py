"""Loading the bank's tables with keys, references and text widths enforced.

Spark's tables don't enforce such rules, so a load judges every row before it
is stored. Rows that break a rule are kept apart in full, with the rule.
References are checked against the parent rows that were stored, so a refused
account also refuses its operations.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import bounded_broadcast
from ledgerlake.plans.integrity import conform_to_schema
from ledgerlake.schema import BANK_TABLES, FOREIGN_KEYS, WIDTHS, columns_of
from ledgerlake.session import scratch_path, stored
from ledgerlake.sources.catalog import create_database
from ledgerlake.sources.tables import Tables

RULES = ("length", "foreign_key", "unique_number", "primary_key")  # a row is refused for the first one it breaks


class RefusedRows(ValueError):
    """A batch holds rows that the table can't take; nothing of it was stored."""


def refuse(rows: DataFrame, value: Column, keys: DataFrame, rule: str) -> DataFrame:
    """Give ``rule`` to the rows without one whose value is in ``keys`` (one column, ``key``, without repeats).

    Keys that break a rule are mostly few, so a key that most rows share costs nothing extra.
    """
    marked = rows.join(keys.select("key", F.lit(True).alias("hit")), value == F.col("key"), "left")
    return marked.withColumn("rule", F.coalesce("rule", F.when(F.col("hit"), F.lit(rule)))).drop("key", "hit")


def orphans(rows: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """The values of ``column`` that are no id in ``parent``, for ``refuse``.

    They are stored and counted first. Where they are few, as usual, joining them doesn't move the rows.
    """
    named = rows.select(F.col(column).alias("key")).where(F.col("key").isNotNull()).distinct()
    return bounded_broadcast(stored(named.join(parent.select(F.col("id").alias("key")), "key", "left_anti"), "orphans"))


def judged(rows: DataFrame, name: str, parents, existing: DataFrame | None = None) -> DataFrame:
    """``rows`` of a table with ``rule``, the first rule that each breaks, null for rows to store.

    ``parents`` maps table names to their stored rows; ``existing`` are the
    table's own rows so far. Of rows with the same id, the first by all
    columns is stored; a row without an id never is.
    """
    too_long = reduce(or_, (F.length(F.rtrim(F.col(c))) > width for (table, c), width in WIDTHS.items() if table == name), F.lit(False))
    found = rows.withColumn("rule", F.when(too_long, F.lit("length")))
    for child, column, parent in FOREIGN_KEYS:
        if child == name:
            found = refuse(found, F.col(column), orphans(rows, column, parents[parent]), "foreign_key")
    if name == "account":
        number = F.rtrim(F.col("number"))
        if existing is not None:
            found = refuse(found, number, existing.select(number.alias("key")).distinct(), "unique_number")
        held = (found.where(F.col("rule").isNull() & F.col("number").isNotNull()).groupBy(number.alias("key"))
                .agg(F.min("id").alias("first"), F.max("id").alias("last")).where(F.col("first") < F.col("last")).drop("last"))
        found = found.join(held, number == F.col("key"), "left").withColumn(
            "rule", F.coalesce("rule", F.when(F.col("id") > F.col("first"), F.lit("unique_number")))).drop("key", "first")
    if existing is not None:
        found = refuse(found, F.col("id"), existing.select(F.col("id").alias("key")).distinct(), "primary_key")
    copy = F.row_number().over(Window.partitionBy("id", "rule").orderBy(*columns_of(name)))
    return found.withColumn("rule", F.coalesce("rule", F.when(F.col("id").isNull() | (copy > 1), F.lit("primary_key"))))


def load_checked(spark: SparkSession, tables, database: str) -> DataFrame:
    """Load all ten tables into ``database``; returns (table_name, id, rule, refused) for ids with refused rows.

    Readers use two views per table: ``<table>`` with the stored rows, and
    ``<table>_refused`` with the others and their ``rule``. Both show one
    written table, and are switched to it only after all ten are complete, so
    a run that stops leaves every table as it was.
    """
    run, accepted, refused = uuid.uuid4().hex[:12], {}, []
    for name in BANK_TABLES:
        target = f"`{database}`.`{name}__load_{run}`"
        judged(tables[name], name, accepted).write.partitionBy("rule").format("parquet").saveAsTable(target)
        written = spark.table(target)
        accepted[name] = written.where(F.col("rule").isNull()).drop("rule")
        rank = F.array_position(F.array(*map(F.lit, RULES)), F.col("rule"))
        refused.append(written.where(F.col("rule").isNotNull()).groupBy("id")
                       .agg(F.min_by("rule", rank).alias("rule"), F.count(F.lit(1)).alias("refused"))
                       .select(F.lit(name).alias("table_name"), "id", "rule", "refused"))
    for name in BANK_TABLES:
        columns, target = ", ".join(f"`{c}`" for c in columns_of(name)), f"`{database}`.`{name}__load_{run}`"
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}_refused` AS SELECT {columns}, rule FROM {target} WHERE rule IS NOT NULL")
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM {target} WHERE rule IS NULL")
    return reduce(DataFrame.unionByName, refused)


def append_checked(df: DataFrame, database: str, name: str) -> None:
    """Append rows to a catalog table, or raise ``RefusedRows`` and append none if any breaks a rule.

    Values are first converted to the declared types; fractions going into
    whole numbers are rounded half away from zero.
    """
    spark = df.sparkSession
    good, bad = conform_to_schema(df, name)
    reasons = [f"{r.reason} ({r['count']} rows)" for r in bad.groupBy("reason").count().orderBy("reason").collect()]
    if not reasons:
        parents = {parent: spark.table(f"`{database}`.`{parent}`") for child, _, parent in FOREIGN_KEYS if child == name}
        good = stored(judged(good, name, parents, spark.table(f"`{database}`.`{name}`")), f"append-{name}")
        reasons = [f"{r.rule} ({r['count']} rows)" for r in good.where(F.col("rule").isNotNull()).groupBy("rule").count().orderBy("rule").collect()]
    if reasons:
        raise RefusedRows(f"{name}: " + ", ".join(reasons))
    good.select(*columns_of(name)).write.insertInto(f"`{database}`.`{name}`")


def checked_load_job(spark, tables_dir):
    """Load a folder of tables into a new database in the shared folder, and report what was refused."""
    database = f"ledgerlake_checked_{uuid.uuid4().hex[:8]}"
    create_database(spark, database, scratch_path(spark, database))
    return load_checked(spark, Tables(spark, tables_dir), database)
