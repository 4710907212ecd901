"""From raw documents to training shards.

Five stages, each on all documents that the one before it kept: drop low
quality, keep one of each group of near-duplicates, drop documents that hold
benchmark items, mix the sources to their target weights, and put the result
into shards of equal size. Every stage is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.decontamination import without_leaks
from ledgerlake.llm.mixing import mixed
from ledgerlake.llm.near_duplicates import one_of_each
from ledgerlake.llm.quality import good_documents
from ledgerlake.llm.sharding import sharded
from ledgerlake.llm.tables import table
from ledgerlake.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return good_documents(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_leaks(docs, table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixed(docs)


def put_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return sharded(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", put_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
