"""Lazy access to the banking tables stored under one folder.

A table named ``t`` is either the Parquet file ``<base>/t.parquet`` or the
folder ``<base>/t`` (a lake table written by this package, possibly in
several appended batches, of which only complete ones are read). Tables are read with their declared schema, so
Spark skips footer inference, prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schema import FEED_DDL, TABLE_DDL
from ledgerlake.sources.batches import MARKERS, fs_and_path, read_batches


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def resolve_table_path(spark: SparkSession, base: str, name: str) -> str:
    base = base.rstrip("/")
    file_path = f"{base}/{name}.parquet"
    if path_exists(spark, file_path):
        return file_path
    return f"{base}/{name}"


def read_table(spark: SparkSession, base: str, name: str, columns=None) -> DataFrame:
    """Scan one stored table with its declared schema, optionally only some columns."""
    ddl = TABLE_DDL.get(name) or (FEED_DDL if name == "txn_feed" else None)
    path = resolve_table_path(spark, base, name)
    reader = spark.read
    if ddl is not None:
        reader = reader.schema(ddl)
    if path_exists(spark, f"{path}/{MARKERS}"):
        df = read_batches(spark, path, ddl)
    else:
        df = reader.parquet(path)
    if ddl is not None:
        declared = [f.split()[0] for f in ddl.split(", ")]
        df = df.select(*declared)
    if columns is not None:
        df = df.select(*columns)
    return df


class Tables(Mapping):
    """Mapping from table name to DataFrame, read on first use."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def __iter__(self) -> Iterator[str]:
        return iter(list(TABLE_DDL) + ["txn_feed"])

    def __len__(self) -> int:
        return len(TABLE_DDL) + 1
