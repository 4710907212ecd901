"""How likely texts are to a language model learned from the corpus.

The recurrent network knows the frequent words. All others belong to classes
by their last two bytes; the network predicts the class, and the corpus counts
tell how likely a word is within it. One more word per class stands for those
never counted, so every text has a chance and all chances add up to one.

Every task improves its own copy of the network on every word of its texts.
The copies, which began alike, are then averaged.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.recurrent import WORDS, Network
from ledgerlake.llm.tables import WORD_PATTERN, filled, table
from ledgerlake.session import stored

END = b""  # stands behind every text
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
FREQUENT = 1024  # words that the network tells apart
ENDINGS = 32  # classes of other words
COMMON = 300_000  # words whose counts are sent to all tasks; counts of others are joined
STRETCH = 64  # words of a text that are read in a row while learning
ROUNDS = 1  # over all words
STREAMS = 128  # read side by side while learning
WORDS_AT_ONCE = 1_000_000
TEXTS_AT_ONCE = 10_000
AVERAGED = 64


def tokens(text: pa.StringScalar) -> list[bytes]:
    return [*text.as_py().encode().translate(LOWER).split(), END]


def token_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, the end of a text included; ``texts`` has (text)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            for text in batch.column("text"):
                held += tokens(text)
                if len(held) >= WORDS_AT_ONCE:
                    yield counts_of(held)
                    held = []
        if held:
            yield counts_of(held)

    def counts_of(words: list[bytes]) -> pa.RecordBatch:
        counts = pa.array(words, pa.binary()).value_counts()
        return pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"])

    return texts.select("text").mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The common words by falling count, and the numbers under which the network knows words."""

    places: dict[bytes, int]
    counts: np.ndarray
    endings: dict[bytes, int]
    ending_sizes: np.ndarray  # counted tokens, different words and one more for each class
    total: int
    distinct: int

    def __post_init__(self) -> None:
        self.frequent = min(FREQUENT, len(self.places))
        self.first_class = -(-self.frequent // WORDS) * WORDS
        others = (self.class_of(w) for w in list(self.places)[self.frequent:])
        self.numbers = np.concatenate([np.arange(self.frequent), np.fromiter(others, np.int64)]).astype(np.int32)

    def class_of(self, word: bytes) -> int:
        return self.first_class + self.endings.get(word[-2:], 0)

    def read(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """(numbers for the network, places among the common words or -1, the words that aren't common)."""
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int32, len(words))
        rare = np.flatnonzero(places < 0)
        numbers = self.numbers[places] if len(self.numbers) else np.zeros(len(words), np.int32)
        others = [words[i] for i in rare.tolist()]
        numbers[rare] = [self.class_of(w) for w in others]
        return numbers, places, others


def vocabulary(counts: DataFrame) -> Vocabulary:
    """From the corpus counts. The common words, at most ``COMMON``, and sums by ending reach the driver."""
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    words, n = common["word"].to_pylist(), common["n"].to_numpy()
    sums = {bytes(r.ending): [r.n, r.words] for r in counts.groupBy(F.substring("word", -2, 2).alias("ending")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()}
    total, distinct = (sum(s[i] for s in sums.values()) for i in (0, 1))
    for word, times in zip(words[:FREQUENT], n.tolist()):
        sums[word[-2:]] = [sums[word[-2:]][0] - times, sums[word[-2:]][1] - 1]
    ranked = sorted(sums, key=lambda e: (-sums[e][0], e))
    endings = {e: i for i, e in enumerate(ranked[:ENDINGS - 1], 1)}
    sizes = np.ones(ENDINGS)
    for ending, (times, different) in sums.items():
        sizes[endings.get(ending, 0)] += times + different
    return Vocabulary(dict(zip(words, range(len(words)))), n, endings, sizes, total, distinct)


def stretches(numbers: np.ndarray, end: int) -> list[np.ndarray]:
    """A whole text in parts, each behind the word before it. Behind the end of the text they are filled with -1."""
    read = np.full(-(-len(numbers) // STRETCH) * STRETCH + 1, -1, np.int32)
    read[0], read[1:len(numbers) + 1] = end, numbers
    return [read[at:at + STRETCH + 1] for at in range(0, len(numbers), STRETCH)]


def trained(texts: DataFrame, known: Vocabulary) -> Network:
    """The network after all rounds over all ``texts``."""
    context = texts.sparkSession.sparkContext
    network = Network.fresh(known.counts[:known.frequent], known.ending_sizes)
    sent_words = context.broadcast(known)
    for _ in range(ROUNDS):
        sent = context.broadcast(network)

        def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, words = pickle.loads(pickle.dumps(sent.value)), sent_words.value
            end, held, n = words.places[END], [], 0
            seen = {name: np.zeros_like(w) for name, w in own.weights.items()}
            for batch in batches:
                for text in batch.column("text"):
                    held += stretches(words.read(tokens(text))[0], end)
                    while len(held) >= STREAMS:
                        own.learn(np.stack(held[:STREAMS]), seen)
                        held, n = held[STREAMS:], n + STREAMS
            if held:
                own.learn(np.stack(held), seen)
            if n + len(held):
                yield packed(own, n + len(held))

        copies = stored(texts.select("text").mapInArrow(learned, "network binary, n bigint"), "networks")
        network = averaged(copies) or network
    return network


def packed(network: Network, n: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(network)], pa.binary()), pa.array([n], pa.int64())], ["network", "n"])


def averaged(copies: DataFrame) -> Network | None:
    """The mean of all copies by what they have read, taken in groups of a bounded number; None without copies."""
    def mean(group: pa.Table) -> pa.Table:
        n = group["n"].to_numpy()
        networks = [pickle.loads(x) for x in group["network"].to_pylist()]
        weights = {name: sum(x.weights[name] * np.float32(k / n.sum()) for x, k in zip(networks, n)) for name in networks[0].weights}
        return pa.Table.from_batches([packed(Network(weights), int(n.sum()))])

    left = copies.count()
    while left > 1:
        groups = -(-left // AVERAGED)
        numbered = copies.select("*", (F.monotonically_increasing_id() % groups if groups > 1 else F.lit(0)).alias("part"))
        copies = stored(numbered.groupBy("part").applyInArrow(lambda group: mean(group), "network binary, n bigint"), "networks")
        left = copies.count()
    last = copies.first()
    return pickle.loads(last.network) if last else None


def scored(docs: DataFrame, learn_from: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's text with its chance, learned from the rows where ``learn_from`` is true.

    Returns (doc_id, learned, n_tokens, n_known, train_tokens, base_score,
    score). Tokens are the words and one end. ``score`` is the log10 of the
    model's chance for the whole text, ``base_score`` the one by word counts
    alone, and ``n_known`` the number of tokens that were counted. A null text
    is empty; repeated rows are scored each, and other columns are ignored.
    Without any row to learn from all scores are 0.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(learn_from, F.lit(False)).alias("learned"), filled(F.col(text)).alias("text"))
    counts = stored(token_counts(rows.where("learned")), "words")
    known = vocabulary(counts)
    if not known.total:
        nothing = [F.lit(0).cast(kind).alias(name) for name, kind in
                   (("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double"))]
        return rows.select("doc_id", "learned", (F.regexp_count("text", F.lit(WORD_PATTERN)) + 1).cast("long").alias("n_tokens"), *nothing)
    sent = rows.sparkSession.sparkContext.broadcast((known, trained(rows.where("learned"), known)))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, network = sent.value
        times = np.log10(words.counts + 1.0)
        share = np.concatenate([np.zeros(words.first_class), np.log10(words.ending_sizes)])  # what a class divides by
        by_count = np.concatenate([np.where(np.arange(len(times)) < words.frequent, 0, times), [0]])
        times = np.append(times, 0)
        for batch in batches:
            texts, out = [], []
            for text in batch.column("text"):
                numbers, places, rare = words.read(tokens(text))
                texts.append(numbers)
                out.append((len(numbers), len(numbers) - len(rare), times[places].sum(), (by_count[places] - share[numbers]).sum(), rare))
            chances = network.log_chances(texts, words.places[END]) / np.log(10)
            n, common, base, inside, rare = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("learned"), pa.array(n, pa.int64()), pa.array(common, pa.int64()), pa.array(base, pa.float64()),
                 pa.array(np.array(inside) + chances, pa.float64()), pa.array(rare, pa.list_(pa.binary()))],
                ["doc_id", "learned", "n_tokens", "common", "base", "inside", "rare"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = stored(rows.mapInArrow(scores, f"doc_id {kind}, learned boolean, n_tokens bigint, common bigint, base double, inside double, rare array<binary>")
                   .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = found.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count(F.lit(1)).alias("counted"), F.sum(F.log10(F.col("n") + 1)).alias("times"))
    more, total = F.coalesce("times", F.lit(0.0)), float(np.log10(known.total + known.distinct + 1.0))
    return found.drop("rare").join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens", (F.col("common") + F.coalesce("counted", F.lit(0))).alias("n_known"), F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * total).alias("base_score"), (F.col("inside") + more).alias("score"))


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of every document. A seventh of them, by their ids, is kept out of learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = scored(table(spark, tables_dir, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
