"""Tables that grow by batches, each of which readers see whole or not at all.

A batch is written to a folder of its own attempt. An empty marker file, made
last, names the batch and the attempt that counts; making one file is atomic on
file systems and object stores alike. What a stopped run left has no marker and
is never read. If two runs of one batch both finish, one attempt counts for all
readers. Loads and streams can append to the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_complete_batches"


def fs_and_path(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path for it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def append_batch(df: DataFrame, table_path: str, batch_id: str) -> None:
    """Store ``df`` as a batch, unless the table has that batch already."""
    spark, root = df.sparkSession, table_path.rstrip("/")
    if batch_id in stored_batches(spark, root):
        return
    batch, attempt = quote(batch_id, safe=""), uuid.uuid4().hex
    df.write.parquet(f"{root}/batch={batch}/attempt={attempt}")
    fs, marker = fs_and_path(spark, f"{root}/{MARKERS}/{batch}={attempt}")
    fs.create(marker, False).close()


def stored_batches(spark: SparkSession, table_path: str) -> dict[str, str]:
    """The folder of every complete batch."""
    fs, markers = fs_and_path(spark, f"{table_path.rstrip('/')}/{MARKERS}")
    names = sorted(s.getPath().getName() for s in fs.listStatus(markers)) if fs.exists(markers) else []
    found = [n.split("=") for n in reversed(names)]  # the first attempt by name wins
    return {unquote(batch): f"{table_path.rstrip('/')}/batch={batch}/attempt={attempt}" for batch, attempt in found}


def read_batches(spark: SparkSession, table_path: str, schema: str, batch_ids: Iterable[str] | None = None) -> DataFrame:
    """The rows of all complete batches, or of the given ones."""
    folders = stored_batches(spark, table_path)
    chosen = [folders[b] for b in (folders if batch_ids is None else batch_ids)]
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)
