"""Nearest neighbours by inner product, along several space-filling curves.

Vectors are projected to a few coordinates, and a Hilbert curve through them
puts near vectors at near places. One curve separates some neighbours, so
several are used, each through other coordinates and with another shift. Along
each curve the rows are cut into ranges; a query is compared with all rows of
the ranges around its own place, and the results of all curves are merged.

How far around a query to look depends on the data: clustered vectors need
little, unstructured ones nearly everything. The width is therefore chosen on
a bounded sample, as the smallest that finds enough of the true neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import table

NEIGHBOURS = 20
CURVES = 4
COORDINATES = 4
BITS = 8
SAMPLE_ROWS = 10_000
SAMPLE_QUERIES = 400
RANGE_ROWS = 8192
WIDTHS = (0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 1.0)
FOUND = "query_id long, vec_id long, score double"


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points given as rows of unsigned grid coordinates.

    From the finest to the coarsest the cells are turned as the curve turns,
    then Gray-decoded; the coordinates' bits, interleaved, are the place.
    """
    x = cells.T.astype(np.uint64).copy()
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        bit, below = one << np.uint64(level), (one << np.uint64(level)) - one
        for i in range(len(x)):
            high = (x[i] & bit) > 0
            swap = np.where(high, np.uint64(0), (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] & (one << np.uint64(level))) > 0, (one << np.uint64(level)) - one, np.uint64(0))
    x ^= turned
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            place = place << one | (row >> np.uint64(level) & one)
    return place


@dataclass(frozen=True)
class Curves:
    """Everything that gives a vector its place on each curve, a number from 0 to 1 in step with its rank."""

    longest: float
    centre: np.ndarray
    axes: np.ndarray  # curve, dimension, coordinate
    low: np.ndarray
    high: np.ndarray
    shift: np.ndarray
    known: list[np.ndarray]  # the sample's places on each curve, sorted
    width: float = 1.0

    def places(self, vectors: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """(curve, row). Equal places share a stretch of ranks; ``spread``, from 0 to 1, says where in it a row goes."""
        lifted = self.lifted(vectors)
        out = np.empty((len(self.axes), len(vectors)))
        for c in range(len(self.axes)):
            place = self.raw(lifted, c)
            first, last = (np.searchsorted(self.known[c], place, side) for side in ("left", "right"))
            out[c] = (first + spread * (last - first)) / max(1, len(self.known[c]))
        return np.clip(out, 0, 1 - 1e-9)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """One more coordinate makes all vectors equally long, so the largest inner product is the smallest angle."""
        rest = self.longest ** 2 - (vectors ** 2).sum(1)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))]) - self.centre

    def raw(self, lifted: np.ndarray, c: int) -> np.ndarray:
        part = (lifted @ self.axes[c] - self.low[c]) / (self.high[c] - self.low[c])
        cells = np.clip((np.clip(part, 0, 1) + self.shift[c]) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
        return hilbert(cells.astype(np.uint64), BITS)


def fit_curves(sample: np.ndarray, total: int, k: int, recall: float, seed: int = 3) -> Curves:
    """Curves through the sample's main directions, and the width that finds ``recall`` of its true neighbours.

    In a sample, true neighbours are further away than among all rows, so the
    recall over all rows is rather higher.
    """
    rng, longest = np.random.default_rng(seed), float(np.sqrt((sample ** 2).sum(1).max()))
    plain = Curves(longest, np.zeros(sample.shape[1] + 1), *[np.empty(0)] * 4, [])
    lifted = plain.lifted(sample)
    centre = lifted.mean(0)
    values, vectors = np.linalg.eigh(np.cov((lifted - centre).T) if len(sample) > 1 else np.eye(len(centre)))
    order = np.argsort(-values)
    count = min(COORDINATES, len(centre))
    axes = np.stack([vectors[:, np.take(order, range(c * count, (c + 1) * count), mode="wrap")] for c in range(CURVES)])
    spots = np.einsum("nd,cdk->cnk", lifted - centre, axes)
    low, high = np.quantile(spots, 0.001, axis=1), np.quantile(spots, 0.999, axis=1) + 1e-9
    curves = Curves(longest, centre, axes, low, high, rng.random((CURVES, count)), [])
    curves = Curves(longest, centre, axes, low, high, curves.shift, [np.sort(curves.raw(lifted - centre, c)) for c in range(CURVES)])

    asked = np.arange(min(SAMPLE_QUERIES, len(sample)))
    near = sample[asked] @ sample.T
    near[asked, asked] = -np.inf
    wanted = max(1, min(len(sample) - 1, round(k * len(sample) / max(total, 1))))
    true = np.argsort(-near, axis=1)[:, :wanted]
    at = curves.places(sample, rng.random(len(sample)))
    for width in WIDTHS:
        first = window_start(at[:, asked], width)[:, :, None]
        inside = (at[:, true] >= first) & (at[:, true] <= first + width)
        if inside.any(0).mean() >= recall or width == WIDTHS[-1]:
            return Curves(longest, centre, axes, low, high, curves.shift, curves.known, width)
    raise AssertionError("the last width covers everything")


def window_start(at: np.ndarray, width: float) -> np.ndarray:
    """The window has the query in its middle, except near the curve's ends."""
    return np.clip(at - width / 2, 0, 1 - width)


def top(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k rows with the largest inner products for each query, ties to the smaller id."""
    if not len(queries) or not len(rows):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    ids, x, asked = rows.vec_id.to_numpy(), np.stack(rows.vector), np.stack(queries.vector)
    out = []
    for start in range(0, len(asked), 512):
        part = asked[start:start + 512]
        near = part @ x.T
        least = np.partition(near, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))]  # one more: the query itself
        for i, query in enumerate(queries.query_id.iloc[start:start + 512]):
            good = np.flatnonzero(near[i] >= least[i] - 1e-9 * (1 + abs(least[i])))
            good = good[ids[good] != query]
            score = (x[good] * part[i]).sum(1)  # the same digits wherever a pair is compared
            best = np.lexsort((ids[good], -score))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[good][best], "score": score[best]}))
    return pd.concat(out)


def nearest(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, recall: float = 0.97, vec_id: str = "vec_id",
            embedding: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``k`` nearest rows for every row that ``queries`` selects.

    Rows without an id, and vectors that are null, zero, of another length than
    most, or hold null or non-finite parts take no part. A row is no neighbour
    of rows with its own id; repeated neighbours count once. Other columns are
    ignored. Each result is exact for the rows compared.
    """
    vector = F.col(embedding).cast("array<double>")
    finite = ~F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists(vector, lambda v: v != 0)
    rows = vectors.where(F.col(vec_id).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(vec_id).cast("long").alias("vec_id"), vector.alias("vector"), queries.alias("asked")).dropDuplicates()
    sizes = {r.size: r["count"] for r in rows.groupBy(F.size("vector").alias("size")).count().collect()}
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = max(sizes, key=lambda s: (sizes[s], s))
    rows, total = rows.where(F.size("vector") == length), sizes[length]
    part = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1, SAMPLE_ROWS / total)) + 1
    sample = rows.where(part).limit(2 * SAMPLE_ROWS).toPandas() if total > 1 else rows.toPandas()
    if not len(sample):
        sample = rows.limit(SAMPLE_ROWS).toPandas()
    fitted = fit_curves(np.stack(sample.sort_values("vec_id").vector), total, k, recall)
    curves = vectors.sparkSession.sparkContext.broadcast(fitted)
    ranges = -(-total // RANGE_ROWS)
    asked = rows.where("asked")
    in_range = asked.count() * min(1, fitted.width + 1 / ranges)  # queries whose windows touch a range, on average
    parts = max(1, math.ceil(in_range / RANGE_ROWS))  # those of a range are compared in so many groups

    def spread(ids: pd.Series) -> np.ndarray:
        return (ids.to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)) / 2.0 ** 53

    def place_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            at = (curves.value.places(np.stack(b.vector), spread(b.vec_id)) * ranges).astype("int32") if len(b) else []
            for c, own in enumerate(at):
                for p in range(parts):
                    yield pd.DataFrame({"curve": c, "range": own, "part": p, "vec_id": b.vec_id, "vector": b.vector})

    def place_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            at = curves.value.places(np.stack(b.vector), spread(b.vec_id)) if len(b) else []
            for c, own in enumerate(at):
                first = window_start(own, curves.value.width)
                low, high = (first * ranges).astype("int32"), np.minimum(((first + curves.value.width) * ranges).astype("int32"), ranges - 1)
                for r in range(ranges):
                    here = (low <= r) & (r <= high)
                    if here.any():
                        yield pd.DataFrame({"curve": c, "range": r, "part": (spread(b.vec_id[here]) * parts).astype("int32"),
                                            "query_id": b.vec_id[here], "vector": b.vector[here]})

    keys = ["curve", "range", "part"]
    placed = rows.select("vec_id", "vector").mapInPandas(place_rows, "curve int, range int, part int, vec_id long, vector array<double>")
    looking = asked.select("vec_id", "vector").mapInPandas(place_queries, "curve int, range int, part int, query_id long, vector array<double>")
    found = looking.groupBy(keys).cogroup(placed.groupBy(keys)).applyInPandas(lambda q, r: top(q, r, k), FOUND)
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "b")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "b.vec_id", (-F.col("b.less")).alias("score"))


def neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all others."""
    return nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
