"""The ten banking tables as managed tables of a Spark catalog database.

Creating, appending, dropping and emptying tables are catalog statements
(``CREATE TABLE``, ``INSERT INTO``, ``DROP TABLE``, ``TRUNCATE TABLE``), so
Spark manages the files. A database can be placed in a shared folder with
``location``; its managed tables then live there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schema import BANK_TABLES, TABLE_DDL, columns_of, fk_closure, table_schema


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_tables(spark: SparkSession, database: str, names=BANK_TABLES) -> None:
    """Create empty typed tables; an existing table is an error."""
    for name in names:
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({TABLE_DDL[name]}) USING parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    schema = table_schema(name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_table(df: DataFrame, database: str, name: str) -> None:
    """Append rows by column name to one of the tables."""
    conform(df, name).write.insertInto(f"`{database}`.`{name}`")


def load_tables(spark: SparkSession, database: str, tables, names=BANK_TABLES) -> None:
    """Append every named table from a mapping of DataFrames, parents before children."""
    for name in names:
        append_table(tables[name], database, name)


def catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    return {name: spark.table(f"`{database}`.`{name}`") for name in BANK_TABLES
            if spark.catalog.tableExists(name, database)}


def drop_tables(spark: SparkSession, database: str, names=BANK_TABLES) -> DataFrame:
    """Drop the named tables with their data; missing ones are skipped, referring tables kept."""
    existed = []
    for name in names:
        there = spark.catalog.tableExists(name, database)
        if there:
            spark.sql(f"DROP TABLE `{database}`.`{name}`")
        existed.append((name, there))
    return spark.createDataFrame(existed, "table_name string, existed boolean")


def truncate_tables(spark: SparkSession, database: str, names=BANK_TABLES) -> DataFrame:
    """Empty the named tables and every table whose foreign keys lead into them; schemas stay."""
    removed = []
    for name in fk_closure(names):
        if not spark.catalog.tableExists(name, database):
            continue
        rows = spark.table(f"`{database}`.`{name}`").count()
        spark.sql(f"TRUNCATE TABLE `{database}`.`{name}`")
        removed.append((name, rows))
    return spark.createDataFrame(removed, "table_name string, rows_removed bigint")


def table_columns(spark: SparkSession, database: str, name: str) -> list[str]:
    return [c for c in spark.table(f"`{database}`.`{name}`").columns if c in columns_of(name)]
