"""Benchmark items inside documents.

An item that was copied into a document, perhaps with a few changes, fills a
window of about its own length. Windows are compared by SimHash: fingerprints
are cut into blocks so short that any two within the search radius agree, but
for one bit at most, in one of them. An equality join on blocks thus finds
every fingerprint within the radius, and the shingles themselves decide.

A window that is similar enough shares a run of shingles with its item. So
windows are laid only where every fifth shingle of a document, or more where
items are short, is one of the benchmark's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import filled, row_key, table
from ledgerlake.operators.joins import bounded_broadcast
from ledgerlake.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 19  # of 64 bits; shingle sets of similarity 0.8 are about 10 bits apart
BLOCKS = RADIUS // 2 + 1  # one of them differs in one bit or none


def plain_words(text: Column) -> Column:
    """Letters and digits only, in lower case, so punctuation and line breaks make no difference."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++"), F.lit(0))


def shingle(words: Column, at: Column, width: Column) -> Column:
    return F.xxhash64(F.array_join(F.slice(words, at + 1, width), " "))


def shingles(words: Column, width: Column) -> Column:
    """Hashes of all runs of ``width`` words; there are at least that many."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda i: shingle(words, i, width))


def probed(words: Column, width: int, step: int) -> Column:
    """(width, at, hash) of the shingles at every ``step``-th word."""
    each = F.transform(F.sequence(F.lit(0), F.size(words) - width, F.lit(step)),
                       lambda i: F.struct(F.lit(width).alias("width"), i.alias("at"), shingle(words, i, F.lit(width)).alias("hash")))
    return F.when(F.size(words) >= width, each).otherwise(F.array())


def simhash(hashes: Column) -> Column:
    """64 bits, each set if it is in over half of the hashes."""
    def bit(i: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, i))
        return F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda total, i: total.bitwiseOR(bit(i)))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity in which a shingle weighs as much as it occurs often."""
    def numbered(hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(hashes, 1, i), lambda x: x == h))))
    return F.size(F.array_intersect(numbered(a), numbered(b))) / F.size(F.array_union(numbered(a), numbered(b)))


def block_masks() -> list[int]:
    bounds = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    masks = [((1 << end) - 1) & ~((1 << start) - 1) for start, end in zip(bounds, bounds[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def blocks(fingerprint: Column, flipped: bool) -> Column:
    """(block, value) of each block, and if asked for with each of its bits flipped."""
    keys = []
    for i, mask in enumerate(block_masks()):
        flips = [b - (1 << 64) if b >> 63 else b for b in (1 << n for n in range(64)) if b & mask] if flipped else []
        keys += [F.struct(F.lit(i).alias("block"), fingerprint.bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(flip).cast("long")).alias("value"))
                 for flip in (0, *flips)]
    return F.array(*keys)


def benchmark_items(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item_id, length, width, hashes, fingerprint) of all items with words; equal items are one row each."""
    items = benchmark.select(F.col(item_id).alias("item_id"), plain_words(filled(F.col(text))).alias("words")).where(F.size("words") > 0)
    items = items.withColumns({"length": F.size("words"), "width": F.least(F.lit(SHINGLE_WORDS), F.size("words"))})
    items = items.withColumn("hashes", shingles(F.col("words"), F.col("width"))).drop("words")
    return stored(items.withColumn("fingerprint", simhash(F.col("hashes"))), "items")


def leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(row_key, doc_id, item_id, similarity, first_word, words): the best window for every item found in a document.

    Null and empty texts have no leaks and are no items. Repeated rows give one
    result; other columns are ignored. ``first_word`` counts from 0.
    """
    items = benchmark_items(benchmark)
    widths = [(r.width, min(r.fewest, SHINGLE_WORDS)) for r in items.groupBy("width").agg(F.min(F.size("hashes")).alias("fewest")).collect()]
    rows = docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row_key"), plain_words(filled(F.col(text))).alias("words"))
    if not widths:
        widths = [(SHINGLE_WORDS, SHINGLE_WORDS)]
    probes = F.concat(*(probed(F.col("words"), width, step) for width, step in widths))
    known = items.select("width", "length", F.posexplode("hashes").alias("offset", "hash")).distinct()
    hits = (rows.select("row_key", F.size("words").alias("size"), F.explode(probes).alias("probe"))
            .select("row_key", "size", "probe.*").join(bounded_broadcast(known), ["width", "hash"]))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.col("size") - F.col("length")))
    laid = stored(hits.select("row_key", "width", "length", start.alias("first_word")).distinct()
                  .groupBy("row_key").agg(F.collect_list(F.struct("width", "length", "first_word")).alias("laid")), "windows")

    windows = (rows.join(bounded_broadcast(laid), "row_key").dropDuplicates(["row_key"])
               .select("row_key", "doc_id", "words", F.explode("laid").alias("w")).select("row_key", "doc_id", "words", "w.*")
               .select("row_key", "doc_id", "first_word", "length", F.slice("words", F.col("first_word") + 1, F.col("length")).alias("words"), "width")
               .withColumn("hashes", F.when(F.size("words") >= F.col("width"), shingles(F.col("words"), F.col("width"))).otherwise(F.array())))
    windows = stored(windows.withColumns({"fingerprint": simhash(F.col("hashes")), "words": F.size("words")}), "fingerprints")

    index = items.select("item_id", "length", F.col("fingerprint").alias("item_print"), F.col("hashes").alias("item_hashes"),
                         F.explode(blocks(F.col("fingerprint"), True)).alias("b")).select("*", "b.block", "b.value").drop("b")
    looked_up = windows.withColumn("b", F.explode(blocks(F.col("fingerprint"), False))).select("*", "b.block", "b.value").drop("b")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS
    found = looked_up.join(bounded_broadcast(index), ["length", "block", "value"]).where(near)
    found = found.withColumn("similarity", weighted_similarity(F.col("hashes"), F.col("item_hashes"))).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", -F.col("first_word"), "words")).alias("best")
    return found.groupBy("row_key", "doc_id", "item_id").agg(best).select(
        "row_key", "doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word"), "best.words")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns as they are."""
    found = stored(leaks(docs, benchmark).select("row_key").distinct(), "leaks")
    whole = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("row_key"))
    return whole.join(bounded_broadcast(found), "row_key", "left_anti").select("row.*")


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    return leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop("row_key")
