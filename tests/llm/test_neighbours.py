"""Neighbours along curves against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.neighbours import hilbert, nearest, neighbours_job


def test_hilbert_steps_to_the_next_cell():
    for bits, dims in ((3, 2), (2, 3), (2, 4)):
        cells = np.stack(np.meshgrid(*[range(1 << bits)] * dims), -1).reshape(-1, dims)
        place = hilbert(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall(spark, data_root, size):
    rows = spark.read.parquet(f"{data_root}/{size}/embeddings.parquet").where("embedding is not null").toPandas()
    ids, x = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    got = neighbours_job(spark, f"{data_root}/{size}").toPandas()
    hits = total = 0
    for query, found in got.groupby("query_id"):
        score = x @ x[ids == query][0]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:20]
        found = found.sort_values("rank")
        assert list(found["rank"]) == list(range(1, 21)) and found.score.is_monotonic_decreasing
        assert np.allclose(found.score, [score[ids == v][0] for v in found.vec_id], atol=1e-12)
        hits, total = hits + len(set(found.vec_id) & set(ids[order])), total + 20
    assert got.query_id.nunique() == (ids % 20 == 0).sum() and hits / total >= 0.9


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 9.0]), (2, [0.5, 9.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (20, [-1.0, 0.0])] + [(i, [0.1, 0.1]) for i in range(100, 140)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    got = [(r.query_id, r.vec_id) for r in nearest(frame, F.col("vec_id") % 20 == 0, 4).orderBy("query_id", "rank").collect()]
    assert got[:8] == [(0, 1), (0, 2), (0, 100), (0, 101), (20, 100), (20, 101), (20, 102), (20, 103)]
    assert nearest(frame.where("false"), F.lit(True)).count() == 0
    assert nearest(frame.where("vec_id = 1"), F.lit(True)).count() == 0
