"""Copying the banking tables between an external relational database and the lake.

Reads split each table into parallel ranges of ``id``; writes go in
batches. A JDBC append commits per partition, so ``export_table`` first
writes the whole table to a staging table in the target database and then
moves it over in one ``INSERT ... SELECT`` statement, which the database
runs as a single transaction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schema import BANK_TABLES, table_schema


@dataclass(frozen=True)
class Connection:
    """Where the external database is: name, user, password, host and port."""
    dbname: str
    user: str
    password: str
    host: str
    port: int
    driver: str = "org.postgresql.Driver"
    scheme: str = "postgresql"

    @property
    def url(self) -> str:
        return f"jdbc:{self.scheme}://{self.host}:{self.port}/{self.dbname}"

    def properties(self) -> dict:
        return {"user": self.user, "password": self.password, "driver": self.driver}


def read_jdbc(spark: SparkSession, conn: Connection, table: str, partitions: int = 64,
              url: str | None = None) -> DataFrame:
    """Read one table in ``partitions`` parallel ranges of its id, with the declared types."""
    url = url or conn.url
    props = conn.properties()
    bounds = (spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {table}) b", properties=props)
              .first())
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=max(1, partitions), properties=props)
    schema = table_schema(table)
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])


def import_tables(spark: SparkSession, conn: Connection, target_dir: str, names=BANK_TABLES,
                  url: str | None = None) -> DataFrame:
    """Copy every named table into Parquet folders under ``target_dir``; returns rows per table."""
    counts = []
    for name in names:
        df = read_jdbc(spark, conn, name, url=url)
        path = f"{target_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def export_table(df: DataFrame, conn: Connection, table: str, batch_size: int = 10_000,
                 url: str | None = None) -> int:
    """Append a DataFrame to a database table, all rows or none; returns the rows written."""
    url = url or conn.url
    staging = f"{table}_staging"
    (df.write.mode("overwrite").option("batchsize", batch_size)
     .jdbc(url, staging, properties=conn.properties()))
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in conn.properties().items():
        if key != "driver":
            props.setProperty(key, value)
    jvm.java.lang.Class.forName(conn.driver)
    db = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        db.setAutoCommit(False)
        statement = db.createStatement()
        cols = ", ".join(df.columns)
        written = statement.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        statement.executeUpdate(f"DROP TABLE {staging}")
        db.commit()
    except Exception:
        db.rollback()
        raise
    finally:
        db.close()
    return written


def export_tables(spark: SparkSession, tables, conn: Connection, names=BANK_TABLES,
                  url: str | None = None) -> DataFrame:
    """Append the named tables, parents before children; returns rows written per table."""
    written = [(name, export_table(tables[name], conn, name, url=url)) for name in names]
    return spark.createDataFrame(written, "table_name string, rows_written bigint")
