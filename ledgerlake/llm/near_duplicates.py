"""Near-duplicate documents by SimHash, found through signatures with one bit left out.

Fingerprints at most ``max_bits`` apart are cut into so few segments that at
least one segment differs in one bit or none. Every fingerprint is indexed
under its segments as they are, and looked up under each segment as it is and
with each single bit flipped. An equality join on (segment, value) therefore
meets every pair, and the true distance then decides. Equal fingerprints are
one entry, so exact copies make no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.fingerprints import fingerprint_of
from ledgerlake.llm.tables import row_key, table
from ledgerlake.operators.components import connected_components
from ledgerlake.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 3


def segment_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks of segments of which one differs in at most one bit within the distance."""
    count = max_bits // 2 + 1
    bounds = [64 * i // count for i in range(count + 1)]
    masks = [((1 << end) - 1) & ~((1 << start) - 1) for start, end in zip(bounds, bounds[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of different fingerprints, a below b, that differ in at most ``max_bits`` bits.

    ``fingerprints`` has one column, ``fingerprint``, without repeats. A pair
    can occur once per segment.
    """
    masks = list(enumerate(segment_masks(max_bits)))
    segment = lambda i, value: F.struct(F.lit(i).alias("segment"), value.alias("value"))
    index = fingerprints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*(
        segment(i, F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in masks))).alias("s")).select("a", "s.*")
    bits = [1 << b for b in range(63)] + [-(1 << 63)]
    flips = F.array(*(F.struct(F.lit(i).alias("segment"), F.lit(mask).cast("long").alias("mask"), F.lit(flip).cast("long").alias("flip"))
                      for i, mask in masks for flip in (0, *(b for b in bits if b & mask))))
    lookup = fingerprints.select(F.col("fingerprint").alias("b"), F.explode(flips).alias("f")).select(
        "b", "f.segment", F.col("b").bitwiseAND(F.col("f.mask")).bitwiseXOR(F.col("f.flip")).alias("value"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # Spark takes an exploded table for as small as its source and would broadcast it
    return index.hint("merge").join(lookup, ["segment", "value"]).where(near).select("a", "b")


def fingerprint_groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component) for all fingerprints in ``rows``; linked ones share the component."""
    known = stored(rows.select("fingerprint").distinct(), "fingerprints")
    linked = connected_components(close_pairs(known, max_bits), "a", "b", "fingerprint")
    return known.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row; the component is its smallest doc_id.

    Null and empty texts have fingerprint zero and are linked like any other.
    Rows without an id keep a null id and take part; a component of only such
    rows has a null component_id. Other columns are ignored.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint_of(F.col(text), width).alias("fingerprint")), "rows")
    groups = fingerprint_groups(rows, max_bits)
    least = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(groups, "fingerprint")
    named = least.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = least.join(named, "component").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of every group of near-duplicates, the one with the smallest doc_id.

    Rows without an id come last; of rows with equal ids the text's hash
    decides, and of equal rows one stays. All columns are kept as they are.
    """
    keys = stored(docs.select(F.col(doc_id).alias("id"), row_key(doc_id, text).alias("key"),
                              fingerprint_of(F.col(text), width).alias("fingerprint")), "rows")
    groups = fingerprint_groups(keys, max_bits)
    order = F.struct(F.col("id").isNull(), "id", "key")
    first = keys.groupBy("fingerprint").agg(F.min(order).alias("first")).join(groups, "fingerprint")
    kept = first.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.key").alias("kept_key"))
    whole = docs.select(F.struct("*").alias("row"), row_key(doc_id, text).alias("kept_key"))
    return (whole.join(kept.distinct(), "kept_key").groupBy("kept_key").agg(F.first("row").alias("row")).select("row.*"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
