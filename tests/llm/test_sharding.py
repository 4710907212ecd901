"""Shards: near-equal bytes, every row once, slots without gaps."""

from collections import defaultdict

from ledgerlake.llm.sharding import sharded, sharding_job


def check(rows, sizes, shards):
    slots, weight = defaultdict(list), defaultdict(int)
    for r, size in zip(rows, sizes):
        slots[r.shard].append(r.slot)
        weight[r.shard] += size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    ideal = sum(sizes) / shards
    assert all(abs(weight[i] - ideal) <= 0.002 * ideal + max(sizes) for i in range(shards))


def test_all_documents(spark, sf001):
    rows = sharding_job(spark, sf001).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    check(rows, [r.size for r in rows], 16)


def test_one_text_in_most_rows(spark):
    docs = spark.createDataFrame([(i, "same" if i % 3 else f"text {i}", i) for i in range(6000)], "doc_id long, text string, slot long")
    rows = sharded(docs, 8).collect()
    assert len({r.doc_id for r in rows}) == len(rows) == 6000
    check(rows, [len(r.text) + 1 for r in rows], 8)


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (None, ""), (2, "x" * 100000), (3, "y")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, major int")
    got = sharded(docs, 3).collect()
    assert sorted((r.doc_id or 0, len(r.text or ""), r.major) for r in got) == sorted((i or 0, len(t or ""), 1) for i, t in rows)
    assert sharded(docs.where("false"), 3).count() == 0
