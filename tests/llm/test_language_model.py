"""The language model against plain arithmetic, and on texts it hasn't learned from."""

from __future__ import annotations

import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import language_model, recurrent
from ledgerlake.llm.language_model import language_model_job, scored
from ledgerlake.llm.recurrent import STATE, Network


def words_of(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0d]+", lower) + [""]


def plain_chance(net, text, start):
    """One word after the other, with the formulas written out."""
    w, h, total, before = {k: v.astype(float) for k, v in net.weights.items()}, np.zeros(STATE), 0.0, start
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    frequent = w["word"].shape[0] * recurrent.WORDS
    for word in text:
        a, b = np.split(w["input"][before], 3), np.split(h @ w["state"], 3)
        r, z = sigmoid(a[0] + b[0]), sigmoid(a[1] + b[1])
        h = z * h + (1 - z) * np.tanh(a[2] + r * b[2])
        k = word // recurrent.WORDS if word < frequent else word - frequent + frequent // recurrent.WORDS
        scores = h @ w["class"] + w["class_bias"]
        total += scores[k] - np.log(np.exp(scores).sum())
        if word < frequent:
            scores = h @ w["word"][k] + w["word_bias"][k]
            total += scores[word % recurrent.WORDS] - np.log(np.exp(scores).sum())
        before = word
    return total


@pytest.fixture(scope="module")
def network():
    return Network.fresh(np.array([50, 40, 30, 20] * 10), np.array([30.0, 10.0]))


def test_chances_of_whole_texts(network):
    draw = np.random.default_rng(3)
    numbers = np.r_[0:40, 64:66]
    texts = [draw.choice(numbers, n) for n in (1, 5, 16, 17, 200, 33, 1)]
    assert network.log_chances(texts, 0) == pytest.approx([plain_chance(network, t, 0) for t in texts], rel=1e-4)
    every = network.log_chances([np.array([5, n]) for n in numbers], 0) - network.log_chances([np.array([5])], 0)
    assert np.exp(every).sum() == pytest.approx(1, abs=1e-5)


def test_gradients(network):
    draw = np.random.default_rng(4)
    text = draw.integers(0, 40, 9)
    before = {k: v.copy() for k, v in network.weights.items()}
    seen = {k: np.full_like(v, 1e12) for k, v in before.items()}  # so large that a step follows the gradient
    stepped = Network({k: v.copy().astype(np.float64) for k, v in before.items()})
    stepped.learn(np.concatenate([[0], text])[None], {k: v.astype(np.float64) for k, v in seen.items()})
    for name, at in (("input", (text[0], 3)), ("input", (text[0], 2 * STATE)), ("state", (2, 40)), ("state", (5, 60)), ("class", (1, 0)), ("word", (text[3] // 32, 2, text[3] % 32))):
        slope = (before[name][at] - stepped.weights[name][at]) * 1e6 / recurrent.RATE
        chance = []
        for change in (1e-4, -1e-4):
            moved = Network({k: v.astype(np.float64) for k, v in before.items()})
            moved.weights[name][at] += change
            chance.append(plain_chance(moved, text, 0))
        assert slope == pytest.approx((chance[1] - chance[0]) / 2e-4, rel=0.05, abs=2e-3), name


def test_many_texts_are_scored_as_if_alone(network):
    draw = np.random.default_rng(5)
    texts = [draw.integers(0, 40, n) for n in [*draw.integers(1, 40, recurrent.SIDE_BY_SIDE + 50), 900]]
    assert network.log_chances(texts, 0) == pytest.approx([network.log_chances([t], 0)[0] for t in texts], rel=1e-5)


def test_nothing_is_learned_behind_the_end_of_a_stream(network):
    text, learned = np.random.default_rng(6).integers(0, 40, 10), []
    for stream in (text, np.concatenate([text, np.full(6, -1)])):
        own = Network({k: v.copy() for k, v in network.weights.items()})
        own.learn(stream[None], {k: np.zeros_like(v) for k, v in own.weights.items()})
        learned.append(own.weights)
    unread = np.setdiff1d(np.arange(len(learned[1]["input"])), text[:-1])
    assert (learned[1]["input"][unread] == network.weights["input"][unread]).all()
    for name, weights in learned[0].items():
        assert learned[1][name] == pytest.approx(weights, abs=1e-5), name


def test_sums_by_code():
    codes, rows = np.array([3, -1, 3, 0, -1, 3]), np.arange(24, dtype=np.float32).reshape(6, 4)
    used, sums = recurrent.sums_by(codes, rows)
    assert used.tolist() == [-1, 0, 3] and sums.tolist() == [rows[codes == c].sum(0).tolist() for c in used]


@pytest.mark.parametrize("length", [1, 63, 64, 65, 2000])
def test_every_word_is_learned_once(length):
    text = np.arange(length) + 5
    parts = language_model.stretches(text, 3)
    assert [w for part in parts for w in part[1:] if w >= 0] == text.tolist()
    assert [part[0] for part in parts] == [3, *text[language_model.STRETCH - 1:-1:language_model.STRETCH]]


def test_counts_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 4)  # most counts are joined
    texts = ["The cat sat", "the CAT", None, "", " \n", "unseen Éa", "the cat sat", "dog " * 700, "the cat\x1csat"]
    rows = [(i, t, i not in (5, 7), "x") for i, t in enumerate(texts)] + [(None, "the", True, "x"), (3, "", True, "x"), (None, "the", None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean, score string").repartition(3)
    counts = Counter(w for _, t, known, _ in rows if known for w in words_of(t))
    total = sum(counts.values())
    expected = sorted((str(i), len(ws), sum(w in counts for w in ws), total, round(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), 6))
                      for i, t, _, _ in rows for ws in [words_of(t)])
    found = scored(docs, F.col("known")).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)
    assert [r.score for r in scored(docs, F.lit(False)).collect()] == [0.0] * len(rows)
    assert scored(docs.limit(0), F.lit(True)).collect() == []


def test_better_than_counts_on_new_texts(spark, sf001):
    new = language_model_job(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.avg((F.col("score") > F.col("base_score")).cast("int"))).first()
    assert new[0] > 0.96 * new[1] and new[2] > 0.9
