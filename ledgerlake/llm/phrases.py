"""Phrases whose words stand together more often than apart.

Every task sorts the word sequences of its texts and builds a count transducer
from them: an acyclic automaton whose arcs read words, and in which the count
on an arc tells how often the words from the start to there occur. Sequences
are sorted, so each one only adds the arcs in which it differs from the one
before. All transducers are cut at the same sequences, and the pieces of one
range of prefixes are united by adding up their counts.

A phrase's path then passes the counts of all its first parts. Transducers of
the reversed phrases, built the same way, give the counts of its last parts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import filled, table
from ledgerlake.session import stored

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
COVERED = (4, 5)  # a phrase goes if a longer one has at least four fifths of its count
WORDS_AT_ONCE = 500_000
WORDS_PER_RANGE = 1_000_000
MOST_KNOWN_WORDS = 1_000_000
BREAK = b"."
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 9)
PIECE_TYPE = "lang string, range int, words binary, depth binary, label binary, count binary"  # all but the first two compressed
PHRASE_TYPE = "lang string, phrase string, size int, n bigint, parts array<bigint>"


def word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """(lang, words) of the texts, many texts at a time, with a ``BREAK`` after every piece."""
    held: dict[str, list[bytes]] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            words = held.setdefault(lang, [])
            words += text.as_py().encode().translate(PLAIN).replace(BREAK, b" . ").split()
            words.append(BREAK)
            if len(words) >= WORDS_AT_ONCE:
                yield lang, held.pop(lang)
    yield from held.items()


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, n) over all texts; ``texts`` has (lang, text)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in word_lists(batches):
            counts = pa.array(words, pa.binary()).value_counts()
            kept = counts.filter(pc.not_equal(counts.field("values"), BREAK))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(kept), pa.string()), kept.field("values"), kept.field("counts")], ["lang", "word", "n"])
    return texts.mapInArrow(counted, "lang string, word binary, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def in_order(paths: np.ndarray, n_words: int) -> np.ndarray:
    """The order of the rows of ``paths``, word numbers from 0 with -1 behind the last."""
    bits = (n_words + 1).bit_length()
    if bits * LONGEST >= 64:
        return np.lexsort(paths.T[::-1])
    key = np.zeros(len(paths), np.int64)
    for column in paths.T:
        key <<= bits
        key += column + 1
    return np.argsort(key)


def first_of_each(paths: np.ndarray) -> np.ndarray:
    """For sorted ``paths``: whether a row's first words, up to each column, differ from those of the row before."""
    new = np.ones(paths.shape, bool)
    np.logical_or.accumulate(paths[1:] != paths[:-1], axis=1, out=new[1:])
    return new


def transducer(paths: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, counts): all distinct beginnings of the paths, in order, and how many paths begin so."""
    paths = paths[in_order(paths, n_words)]
    new = first_of_each(paths)
    counts = np.zeros(paths.shape, np.int32)
    for level in range(LONGEST):
        starts = np.flatnonzero(new[:, level])
        counts[starts, level] = np.diff(starts, append=len(paths))
    row, level = np.nonzero(new & (paths >= 0))
    return np.where(np.arange(LONGEST) <= level[:, None], paths[row], np.int32(-1)), counts[row, level]


def found_at(nodes: np.ndarray, vocabulary: list[bytes], bound: tuple[bytes, ...]) -> tuple[int, list[int]]:
    """Where the nodes from ``bound`` on begin, and the earlier nodes that ``bound`` begins with."""
    low, high, above = 0, len(nodes), []
    for level, word in enumerate(bound):
        number = bisect_left(vocabulary, word)
        column = nodes[low:high, level]
        start, end = low + np.searchsorted(column, number), low + np.searchsorted(column, number, "right")
        if start == end or vocabulary[number] != word:
            return int(start), above
        low, high = int(start), int(end)
        above.append(low)
    return low, above[:-1]


def unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [np.frombuffer(unpack(x.as_buffer()), kind) for x in column]


def pieces(lang: str, vocabulary: list[bytes], nodes: np.ndarray, counts: np.ndarray, bounds: list[tuple[bytes, ...]]) -> pa.RecordBatch:
    """The transducer cut at ``bounds``. Each piece begins with the nodes that its bound begins with, so no path is broken."""
    cuts = [(0, []), *(found_at(nodes, vocabulary, b) for b in bounds)]
    ends = [start for start, _ in cuts[1:]] + [len(nodes)]
    depth = (nodes >= 0).sum(1)
    label = nodes[np.arange(len(nodes)), depth - 1]
    names, rows, pack = np.array(vocabulary, object), [], zstandard.ZstdCompressor().compress
    for number, ((start, above), end) in enumerate(zip(cuts, ends)):
        if above or end > start:
            at = np.r_[np.array(above, int), start:end]
            used, labels = np.unique(label[at], return_inverse=True)
            parts = b" ".join(names[used]), depth[at].astype(np.int8), labels.astype(np.int32), counts[at].astype(np.int64)
            rows.append((lang, number, *map(pack, parts)))
    kinds = [pa.string(), pa.int32(), *[pa.binary()] * 4]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "range", "words", "depth", "label", "count"])


def united(group: pa.Table, bounds: dict[str, list[tuple[bytes, ...]]], least: int, backwards: bool) -> pa.Table:
    """The phrases of one range of prefixes that occur often enough, with the counts of the parts that they begin with."""
    lang, number = group["lang"][0].as_py(), group["range"][0].as_py()
    words = pa.chunked_array([pa.array(w.tobytes().split(b" "), pa.binary()) for w in unpacked(group["words"], np.uint8)])
    sizes = [len(w) for w in words.chunks]
    words = words.combine_chunks().dictionary_encode()
    found = words.dictionary.to_pylist()
    names = sorted(found)
    rank = {w: i for i, w in enumerate(names)}
    numbers = np.array([rank[w] for w in found], np.int32)[words.indices.to_numpy()]
    labels = unpacked(group["label"], np.int32)
    label = np.concatenate([own[x] for own, x in zip(np.split(numbers, np.cumsum(sizes)[:-1]), labels)])
    depth, counts = np.concatenate(unpacked(group["depth"], np.int8)), np.concatenate(unpacked(group["count"], np.int64))

    def above(depth: np.ndarray) -> Iterator[np.ndarray]:
        """For each level, the last node there: the one that a deeper node's path passes."""
        return (np.maximum.accumulate(np.where(depth == level, np.arange(len(depth), dtype=np.int32), 0)) for level in range(1, LONGEST + 1))

    nodes = np.stack([np.where(depth >= level, label[at], np.int32(-1)) for level, at in enumerate(above(depth), 1)], axis=1)
    order = in_order(nodes, len(names))
    nodes, counts = nodes[order], counts[order]
    starts = np.flatnonzero(first_of_each(nodes)[:, -1])
    nodes, counts = nodes[starts], np.add.reduceat(counts, starts)
    depth = (nodes >= 0).sum(1)

    own = found_at(nodes, names, bounds[lang][number - 1])[0] if number else 0  # nodes before it belong to earlier ranges
    kept = own + np.flatnonzero(counts[own:] >= least)
    step = -1 if backwards else 1
    phrases = [b" ".join([names[i] for i in path[:size]][::step]).decode() for path, size in zip(nodes[kept].tolist(), depth[kept])]
    passed = np.stack([counts[at[kept]] for at in above(depth)], axis=1)
    parts = [p[:size - 1] for p, size in zip(passed.tolist(), depth[kept])]
    return pa.table([pa.array([lang] * len(kept), pa.string()), pa.array(phrases, pa.string()), pa.array(depth[kept], pa.int32()),
                     pa.array(counts[kept], pa.int64()), pa.array(parts, pa.list_(pa.int64()))], ["lang", "phrase", "size", "n", "parts"])


def range_bounds(words: list[tuple[bytes, int]], ranges: int) -> list[tuple[bytes, ...]]:
    """Word sequences that cut all sequences into ranges of about equal counts, as if words followed each other by chance."""
    words = sorted(words)
    reached = list(accumulate(n for _, n in words))
    bounds = set()
    for i in range(1, ranges):
        share, bound = i / ranges, []
        for _ in range(LONGEST - 1):
            at = min(bisect_left(reached, share * reached[-1]), len(words) - 1)
            word, n = words[at]
            bound.append(word)
            share = min(max((share * reached[-1] - reached[at] + n) / n, 0.0), 1.0)
        bounds.add(tuple(bound))
    return sorted(bounds)


def frequent_phrases(texts: DataFrame, words: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, n, parts) of all phrases with at least ``least`` occurrences, twice.

    ``parts`` holds the counts of the phrase's first 1, 2, ... words in the
    first result, and of its last ones in the second. Rarer words are in no
    such phrase and end a piece. The list of the others is sent to the tasks
    if it is short enough; without it the tasks count rarer phrases, too.
    """
    common = words.where(F.col("n") >= least).orderBy(F.desc("n"), "lang", "word").limit(MOST_KNOWN_WORDS + 1).collect()
    by_lang: dict[str, list[tuple[bytes, int]]] = {}
    for lang, word, n in common:
        by_lang.setdefault(lang, []).append((bytes(word), n))
    bounds = {lang: range_bounds(known, 1 + sum(n for _, n in known) // WORDS_PER_RANGE) for lang, known in by_lang.items()}
    complete = len(common) <= MOST_KNOWN_WORDS
    sent = texts.sparkSession.sparkContext.broadcast({lang: {w for w, _ in known} for lang, known in by_lang.items()} if complete else None)

    def forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in word_lists(batches):
            known = set(found) - {BREAK} if sent.value is None else sent.value.get(lang, set()).intersection(found)
            vocabulary = sorted(known)
            numbers = dict(zip(vocabulary, range(len(vocabulary))))
            codes = np.fromiter((numbers.get(w, -1) for w in found + [BREAK] * (LONGEST - 1)), np.int32)
            paths = np.lib.stride_tricks.sliding_window_view(codes, LONGEST).copy()
            paths[np.logical_or.accumulate(paths < 0, axis=1)] = -1
            yield pieces(lang, vocabulary, *transducer(paths[paths[:, 0] >= 0], len(vocabulary)), bounds.get(lang, []))

    def backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            phrases = np.array([p.encode().split(b" ")[::-1] for p in batch.column("phrase").to_pylist()] + [None], object)[:-1]
            for lang in set(langs):
                here = langs == lang
                vocabulary = sorted({w for p in phrases[here] for w in p})
                numbers = dict(zip(vocabulary, range(len(vocabulary))))
                paths = np.array([[numbers[w] for w in p] + [-1] * (LONGEST - len(p)) for p in phrases[here]], np.int32)
                nodes, _ = transducer(paths, len(vocabulary))
                given = dict(zip(map(tuple, paths.tolist()), batch.column("n").to_numpy()[here].tolist()))
                yield pieces(lang, vocabulary, nodes, np.array([given.get(tuple(p), 0) for p in nodes.tolist()], np.int64), bounds.get(lang, []))

    def counted(rows: DataFrame, build: Callable, reverse: bool) -> DataFrame:
        parts = rows.mapInArrow(build, PIECE_TYPE).groupBy("lang", "range")
        return stored(parts.applyInArrow(lambda group: united(group, bounds, least, reverse), PHRASE_TYPE), "phrases")

    first = counted(texts, forwards, False)
    return first, counted(first.select("lang", "phrase", "n"), backwards, True)


# Of all cuts of a phrase in two, the one with the lowest score. The product can pass 64 bits.
WEAKEST_CUT = """array_min(transform(sequence(1, size - 1), k -> named_struct(
  'score', 2000000BD * cast(a AS decimal(20,0)) div (cast(element_at(firsts, k) AS decimal(20,0)) + element_at(lasts, size - k)),
  'k', k, 'l', element_at(firsts, k), 'r', element_at(lasts, size - k))))"""


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases of two to four words that hold together best.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut,
    ``n`` all words of the language. A phrase that mostly occurs inside one
    longer phrase is left out. Phrases don't cross ``.,;:!?`` or line breaks.
    Null texts are empty, a null language is ``und``, repeated rows count as
    often as they occur, and other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), filled(F.col(text)).alias("text"))
    words = stored(word_counts(texts), "words")
    first, last = frequent_phrases(texts, words, least)
    both = first.withColumnsRenamed({"n": "a", "parts": "firsts"}).where("size > 1").join(
        last.select("lang", "phrase", F.col("parts").alias("lasts")), ["lang", "phrase"])
    scored = both.select("lang", "phrase", "size", "a", F.expr(WEAKEST_CUT).alias("cut"))

    # of the longer phrases around a phrase, those with one word more occur most often
    each, inner = F.split("phrase", " "), F.col("size") - 1
    inside = scored.where("size > 2").select("lang", "a", F.explode(F.array(
        F.array_join(F.slice(each, F.lit(1), inner), " "), F.array_join(F.slice(each, F.lit(2), inner), " "))).alias("phrase"))
    around = inside.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    share, whole = COVERED[0], COVERED[1]
    alone = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around").cast("decimal(20,0)") * whole < F.col("a").cast("decimal(20,0)") * share))

    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    some = F.pmod(F.xxhash64("phrase"), F.lit(64))  # no task ranks a whole language but for the best of its parts
    parts = alone.withColumn("place", F.row_number().over(Window.partitionBy("lang", some).orderBy(*best))).where(F.col("place") <= top)
    ranked = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language in ``documents`` whose words hold together best."""
    return collocations(table(spark, tables_dir, "documents"))
