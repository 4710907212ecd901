"""Held-out accuracy of the quality score, and odd rows."""

import numpy as np

from ledgerlake.llm.quality import fit, good_documents, quality_job


def test_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = [r for r in quality_job(spark, tables).collect()]
    assert len(rows) == spark.read.parquet(f"{tables}/documents.parquet").count()
    tested = [(r.score, quality[r.doc_id], r.predicted) for r in rows if r.held_out and quality.get(r.doc_id) is not None]
    good, bad = [s for s, q, _ in tested if q == 1], [s for s, q, _ in tested if q == 0]
    auc = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    print(auc, sum(p == q for _, q, p in tested) / len(tested), sum(s < 0.5 for s in good) / len(good))
    assert auc > 0.97 and sum(p == q for _, q, p in tested) / len(tested) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 2), (None, "", 2), (2, "a b. " * 40000, 2), (2, "a", 2)], "doc_id long, text string, statistics int")
    for marks in ([], [(1, 1)], [(1, 1), (2, 0), (3, None), (None, 1)]):
        labels = spark.createDataFrame(marks, "doc_id long, quality int")
        assert good_documents(docs, labels).columns == docs.columns
        assert good_documents(docs, labels, 0.0).count() == 4
    assert good_documents(docs.where("false"), labels).count() == 0


def test_scores_against_plain_numpy(spark):
    rng, shrinkage = np.random.default_rng(5), 0.1
    label = rng.integers(0, 2, 300)
    x = rng.normal(size=(300, 3)) @ np.array([[1, .5, 0], [0, 1, .3], [0, 0, 2]]) * (1 + label[:, None]) + label[:, None]
    rows = [(int(k), tuple(map(float, v))) for k, v in zip(label, x)]
    df = spark.createDataFrame(rows, "label int, statistics struct<a:double,b:double,c:double>")
    got = np.array([r.score for r in df.select(fit(df, shrinkage=shrinkage).score().alias("score")).collect()])

    parts = [x[label == k] for k in (0, 1)]
    covariances = [np.cov(p.T, bias=True) for p in parts]
    common = np.diag(sum(len(p) / len(x) * np.diag(c) for p, c in zip(parts, covariances)))
    log_density = []
    for p, c in zip(parts, covariances):
        c, away = (1 - shrinkage) * c + shrinkage * common, x - p.mean(0)
        log_density.append(-(np.linalg.slogdet(c)[1] + np.einsum("ni,ij,nj->n", away, np.linalg.inv(c), away)) / 2)
    odds = np.log((len(parts[1]) + 1) / (len(parts[0]) + 1)) + log_density[1] - log_density[0]
    assert np.allclose(got, 1 / (1 + np.exp(-odds)), atol=1e-4)
