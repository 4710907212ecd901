"""A quality score of texts from a regularised quadratic discriminant.

Each class of labelled documents is a normal distribution over transformed
text statistics. Its covariance is shrunk towards the classes' common
diagonal, so few or similar documents can't make it singular. A score
compares the two log densities. The inverse Cholesky factors are computed
once and enter the plan as numbers, so scoring is plain column arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import WORD_PATTERN, filled, table
from ledgerlake.operators.joins import bounded_broadcast
from ledgerlake.session import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÄÇÈÉÊËÍÎÑÓÔÖÚÛÜ"
SYMBOLS = "*#%$&|!~^=_<>{}[]\\/@+"


def statistics(text: Column) -> dict[str, Column]:
    """What is measured of a text. Shares are on a log scale, with a floor that keeps zero finite."""
    size = F.length(text)
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    count = lambda letters: size - F.length(F.translate(text, letters, ""))
    share = lambda part, whole: F.log((part + 0.5) / (whole + 50))
    return {
        "length": F.log1p(F.size(words)),
        "word_length": F.log((size + 5) / (F.size(words) + 1)),
        "distinct": F.log((F.size(F.array_distinct(words)) + 1) / (F.size(words) + 1)),
        "symbols": share(count(SYMBOLS), size),
        "capitals": share(count(CAPITALS), size),
        "digits": share(count("0123456789"), size),
        "stops": share(count(".,;:?"), size),
        "lines": share(count("\n"), size),
    }


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the statistics of each text in one column, ``statistics``; null counts as empty."""
    return docs.withColumn("statistics", F.struct(*(c.cast("double").alias(n) for n, c in statistics(filled(F.col(text))).items())))


@dataclass(frozen=True)
class Discriminant:
    """Means and inverse Cholesky factors of the two classes, and the log odds where nothing else is known."""

    names: list[str]
    means: np.ndarray
    factors: np.ndarray
    offset: float

    def score(self, values: str = "statistics") -> Column:
        """The probability of class 1."""
        def distance(k: int) -> Column:
            away = [F.col(f"{values}.{n}") - float(m) for n, m in zip(self.names, self.means[k])]
            rows = (sum((away[j] * float(f) for j, f in enumerate(row[:i + 1])), F.lit(0.0)) for i, row in enumerate(self.factors[k]))
            return sum((r * r for r in rows), F.lit(0.0))
        odds = (distance(0) - distance(1)) / 2 + float(self.offset) if len(self.names) else F.lit(float(self.offset))
        return 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), odds))))


def fit(labelled: DataFrame, label: str = "label", values: str = "statistics", shrinkage: float = 0.05) -> Discriminant:
    """Learn from all rows with a label 0 or 1. Spark sums up moments; only those reach the driver.

    With rows of one class only, every score is close to that class; with none it is 0.5.
    """
    names = labelled.schema[values].dataType.names
    x = [F.col(f"{values}.{n}") for n in names]
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    rows = {r[0]: r[1:] for r in labelled.where(F.col(label).isin(0, 1)).groupBy(label).agg(
        F.count(F.lit(1)), *(F.sum(c) for c in x), *(F.sum(x[i] * x[j]) for i, j in pairs)).collect()}
    sizes = np.array([rows[k][0] if k in rows else 0 for k in (0, 1)], float)
    offset = float(np.log((sizes[1] + 1) / (sizes[0] + 1)))
    if min(sizes) < 2:
        return Discriminant([], np.empty(0), np.empty(0), offset)
    means = np.array([np.array(rows[k][1:len(x) + 1]) / sizes[k] for k in (0, 1)])
    spread = np.empty((2, len(x), len(x)))
    for k in (0, 1):
        for (i, j), total in zip(pairs, rows[k][len(x) + 1:]):
            spread[k, i, j] = spread[k, j, i] = total / sizes[k] - means[k, i] * means[k, j]
    common = np.diag(np.einsum("k,kii->i", sizes / sizes.sum(), spread) + 1e-6)
    lower = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * common)
    logs = np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1)
    return Discriminant(names, means, np.linalg.inv(lower), offset + float(logs[0] - logs[1]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def learned(known: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on the measured documents that have a quality label and aren't held out."""
    marks = labels.select("doc_id", F.col("quality").alias("label")).where(~held_out())
    return fit(known.where(~held_out()).select("doc_id", "statistics").join(marks, "doc_id"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with their columns as they are."""
    marked = bounded_broadcast(labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id").distinct())
    model = learned(measured(docs.select("doc_id", "text").join(marked, "doc_id", "left_semi")), labels)
    whole = measured(docs.select(F.struct("*").alias("row"), F.col("text")))
    return whole.where(model.score() >= least).select("row.*")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    known = stored(measured(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text"), "statistics")
    model = learned(known, table(spark, tables_dir, "labels"))
    return known.select("doc_id", held_out().alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
