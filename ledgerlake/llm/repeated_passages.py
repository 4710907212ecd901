"""Passages that occur in more than one place.

Texts are cut into sentences. A long one, such as a line without sentence
marks, is cut further between words, at places that depend on the words around
them alone, so a passage gives the same pieces wherever it is pasted. Pieces are
normalised and hashed, and all hashes are grouped at once. The earliest place
keeps its piece. Later ones lose it where enough repeated text follows without
a gap: a short sentence that occurs twice by chance stays. What was removed
stays on record by its offsets in the original text.

Pieces don't overlap, and the earliest copy of a repeated sentence keeps all of
its pieces, so every sentence that is removed still stands whole somewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgerlake.llm.tables import filled, row_key, table
from ledgerlake.session import stored

LEAST_WORDS = 15  # of repeated text without a gap
LONG_SENTENCE = 24  # words
REACH = 3  # words on each side that decide whether a long sentence may be cut
PART = 1  # hash seed for parts of a sentence: they don't stand for a whole one of the same words
UNITS_AT_ONCE = 50_000
SENTENCE = re.compile(r"[^\s.!?。！？][^.!?。！？\n]*[.!?。！？]*")
# Chinese, Japanese and Korean are written without spaces: two signs count as a word.
WORD = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]{1,2}|(?:(?![\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af])[^\W_])+")


def cuts(words: list[str]) -> list[int]:
    """The words before which a long sentence is cut: those whose hash, joint with that of the word before, is the smallest within reach.

    Of equal hashes the first counts, so a few words said over and over stay together. No cut is within reach of an edge.
    """
    hashes = [xxh3_64_intdigest(w) for w in words]
    pairs = [(3 * a + b) % 2 ** 64 for a, b in zip(hashes, hashes[1:])]
    return [i + 1 for i in range(REACH, len(pairs) - REACH)
            if pairs[i] < min(pairs[i - REACH:i]) and pairs[i] == min(pairs[i:i + REACH + 1])]


def digest_of(words: list[str], seed: int = 0) -> bytes:
    """96 bits: among 10**13 pieces, two different ones with the same digest have a chance of under 1 in 1000."""
    return xxh3_128_digest(" ".join(words), seed)[:12]


def pieces(text: str) -> Iterator[tuple[int, int, int, bytes, int, bytes | None]]:
    """(start, end, words, digest, sentence's start, long sentence's digest), offsets in code points. Digests are of the words alone, in lower case."""
    for sentence in SENTENCE.finditer(text):
        at, found = sentence.start(), list(WORD.finditer(sentence[0]))
        words = [w[0].lower() for w in found]
        if not words:
            continue
        digest = digest_of(words)
        if len(words) <= LONG_SENTENCE:
            yield at, sentence.end(), len(words), digest, at, None
            continue
        bounds = [0, *cuts(words), len(words)]
        for a, b in zip(bounds, bounds[1:]):
            start, end = at + found[a].start() if a else at, at + found[b - 1].end() if b < len(words) else sentence.end()
            yield start, end, b - a, digest_of(words[a:b], PART), at, digest


def located_pieces(rows: DataFrame) -> DataFrame:
    """What ``pieces`` finds in (doc_id, row_key, text), a bounded number at a time, with ``at``, the piece's number in its text."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for i, text in enumerate(batch.column("text")):
                found += ((i, at, *piece) for at, piece in enumerate(pieces(text.as_py())))
                if len(found) >= UNITS_AT_ONCE or (found and i == batch.num_rows - 1):
                    row, *columns = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).take(pa.array(row)) for c in ("doc_id", "row_key")),
                         *(pa.array(c, pa.binary() if name in ("digest", "whole") else pa.int32()) for c, name in zip(columns, names))],
                        ["doc_id", "row_key", *names])
                    found = []

    names = ["at", "start", "end", "words", "digest", "sentence", "whole"]
    schema = StructType([rows.schema["doc_id"], rows.schema["row_key"]])
    for name in names:
        schema = schema.add(name, BinaryType() if name in ("digest", "whole") else IntegerType())
    return rows.select("doc_id", "row_key", "text").mapInArrow(split, schema)


def repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """(row_key, doc_id, start, end, first_doc_id, first_start): every passage whose pieces also stand in earlier places.

    Places rank by doc_id, nulls last, then by a hash of the text, then by
    offset. A passage is a run of repeated pieces with ``least_words`` in all;
    the place of its first piece is given. Null and empty texts have no
    sentences; of rows equal in id and text one counts; other columns are
    ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row_key"), filled(F.col(text)).alias("text"))
    found = stored(located_pieces(rows), "pieces")
    place = lambda start: F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", F.col(start).alias("start"))
    long = found.where("whole is not null")
    places = found.select("digest", place("start").alias("place")).unionByName(long.where("start = sentence").select(F.col("whole").alias("digest"), place("sentence").alias("place")))
    first = places.groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    first = stored(first, "first")  # read back, the join's two sides are plain tables, and Spark can split a very common sentence

    again = found.where("whole is null").join(first, "digest").where(place("start") != F.col("first"))
    # a long sentence that repeats as a whole is kept or removed as a whole
    of_whole = first.select(F.col("digest").alias("whole"), F.col("first").alias("first_whole"))
    parts = long.join(first, "digest").join(of_whole, "whole", "left").where(
        F.coalesce(F.col("first_whole") != place("sentence"), F.col("first") != place("start")))
    columns = ["row_key", "doc_id", "at", "start", "end", "words", "first"]
    in_text = Window.partitionBy("row_key", "doc_id").orderBy("at")
    again = again.select(columns).unionByName(parts.select(columns)).withColumn("before", F.lag("at").over(in_text))
    again = again.where(~F.col("at").eqNullSafe(F.col("before")))  # rows equal in id and text have the same places
    run = F.col("at") - F.row_number().over(in_text)
    passages = again.withColumn("run", run).groupBy("row_key", "doc_id", "run").agg(
        F.min(F.struct("start", "first")).alias("head"), F.max("end").alias("end"), F.sum("words").alias("words")).where(F.col("words") >= least_words)
    return passages.select("row_key", "doc_id", "head.start", "end", F.col("head.first.doc_id").alias("first_doc_id"), F.col("head.first.start").alias("first_start"))


@F.pandas_udf(StringType())
def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """The texts without their spans, each of which takes one white space behind it along."""
    def rest(text: str | None, start: list[int] | None, end: list[int] | None) -> str | None:
        if start is None:
            return text
        kept, at = [], 0
        for a, b in zip(start, end):
            kept.append(text[at:a])
            at = b + text[b:b + 1].isspace()
        return "".join(kept) + text[at:]
    return pd.Series([rest(*row) for row in zip(texts, starts, ends)], dtype=object)


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from the texts, and the cut spans in ``removed``.

    A line break goes with the line before it. Texts without repeats, null
    ones included, stay as they are. A column named ``removed`` is replaced.
    """
    gone = repeats(docs, least_words=least_words).groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in ("removed", "text"))).alias("row"), "text", row_key("doc_id", "text").alias("row_key"))
    return (rows.join(gone, "row_key", "left").withColumn("text", cut("text", "removed.start", "removed.end"))
            .select("row.*", "text", "removed").select(*(c for c in docs.columns if c != "removed"), "removed"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that loses passages: their offsets, and the documents that keep them."""
    found = repeats(table(spark, tables_dir, "documents"))
    return found.groupBy("row_key", "doc_id").agg(
        F.count(F.lit(1)).alias("n_removed"), F.sum(F.col("end") - F.col("start")).alias("chars_removed"),
        F.sort_array(F.collect_list(F.struct("start", "end", "first_doc_id", "first_start"))).alias("removed")).drop("row_key")
