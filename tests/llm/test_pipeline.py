"""The stages one after the other: what each keeps, and what it hands on."""

import corpus_pipeline


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    known, seen = {r.doc_id: r for r in docs.collect()}, [docs]
    for _, stage in corpus_pipeline.STAGES:
        seen.append(corpus_pipeline.stored(stage(spark, seen[-1], sf001), "stage"))
        assert seen[-1].columns[:len(docs.columns)] == docs.columns
        assert all(known[r.doc_id].text == r.text for r in seen[-1].collect())
    good, single, clean, mix, shards = (s.count() for s in seen[1:])
    assert len(known) > good > single > clean > 0.5 * len(known)
    assert shards == mix and {r.shard for r in seen[-1].collect()} == set(range(16))
