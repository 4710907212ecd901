"""Reading the text tables, and keys for their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def filled(text: Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(text, F.lit(""))


def row_key(doc_id: str, text: str) -> Column:
    """A key of a row's id and text that is never null, for rows whose ids are null or repeat."""
    return F.xxhash64(F.col(doc_id), F.col(text), F.col(text).isNull())
