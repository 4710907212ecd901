"""Shards of equal bytes by histogram sort.

Rows are ordered by a hash of their text and then of their id, so equal texts
lie side by side and may still be split. The order's boundaries between
shards are found by counting: a histogram gives the exact bytes below each of
4096 candidate boundaries, and the bin that holds a shard's ideal boundary is
divided again until a candidate is close enough. Only then do rows move, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import filled, table
from ledgerlake.session import stored

SHARDS = 16
DIGIT = 12  # bits that a histogram resolves
KEY_BITS = 60  # of each of the two hashes


def order_keys(doc_id: str, text: str) -> tuple[Column, Column]:
    """The sort order as two numbers of 60 bits: equal texts share the first."""
    return (F.shiftrightunsigned(F.xxhash64(F.col(text), F.col(text).isNull()), 64 - KEY_BITS),
            F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.col(text)), 64 - KEY_BITS))


def splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The first key of every shard but the first, for ``keys`` with (major, minor, size).

    A shard's end is off by at most ``tolerance`` of a shard, or else by part of one row.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    ideal = {i: total * i / shards for i in range(1, shards)}
    found, open_bins = {}, {(): (0, list(ideal))}  # digits so far -> bytes below the bin, shards whose ends lie in it
    steps = KEY_BITS // DIGIT
    while open_bins:
        depth = len(next(iter(open_bins)))
        column, at = ("major", depth) if depth < steps else ("minor", depth - steps)
        within = F.lit(True)
        digits = [F.shiftright(F.col("major" if d < steps else "minor"), KEY_BITS - DIGIT * (d % steps + 1)).bitwiseAND((1 << DIGIT) - 1) for d in range(depth + 1)]
        if depth:
            number = lambda prefix, half: sum(d << DIGIT * i for i, d in enumerate(reversed(prefix[half * steps:(half + 1) * steps])))
            shift = lambda half: KEY_BITS - DIGIT * max(0, min(steps, depth - half * steps))
            within = F.struct(F.shiftright("major", shift(0)), F.shiftright("minor", shift(1))).isin(
                [F.struct(F.lit(number(p, 0)).cast("long"), F.lit(number(p, 1)).cast("long")) for p in open_bins])
        counts: dict[tuple, dict[int, int]] = {}
        for *prefix, digit, size in keys.where(within).groupBy(*(d.alias(f"d{i}") for i, d in enumerate(digits))).agg(F.sum("size")).collect():
            counts.setdefault(tuple(prefix), {})[digit] = size
        deeper: dict[tuple, tuple[int, list[int]]] = {}
        for prefix, (below, ends) in open_bins.items():
            for digit, size in sorted(counts.get(prefix, {}).items()):
                for end in [e for e in ends if below <= ideal[e] < below + size]:
                    near, bound = min((ideal[end] - below, digit), (below + size - ideal[end], digit + 1))
                    if near <= tolerance * total / shards or depth == 2 * steps - 1:
                        found[end] = (*prefix, bound)
                    else:
                        deeper.setdefault((*prefix, digit), (below, []))[1].append(end)
                below += size
        open_bins = deeper
    return [_first_key(found[i], steps) for i in sorted(found)]


def _first_key(digits: tuple[int, ...], steps: int) -> tuple[int, int]:
    """The smallest (major, minor) that starts with these digits; the last digit may be one too high and carry."""
    number = 0
    for digit in (*digits, *[0] * (2 * steps - len(digits))):
        number = (number << DIGIT) + digit
    return divmod(number, 1 << KEY_BITS)


def sharded(docs: DataFrame, shards: int = SHARDS, tolerance: float = 0.001, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    A row weighs its text's UTF-8 bytes plus one, a null text one. Rows that
    are equal in id and text stay together. Columns named ``shard`` or ``slot``
    are replaced; all others are kept.
    """
    major, minor = order_keys(doc_id, text)
    keys = stored(docs.select(major.alias("major"), minor.alias("minor"), row_size(F.col(text)).alias("size")), "keys")
    starts = splitters(keys, shards, tolerance)

    def placed(rows: DataFrame) -> DataFrame:
        past = lambda a, b: (F.col("major") > a) | ((F.col("major") == a) & (F.col("minor") >= b))
        shard = sum((past(a, b).cast("int") for a, b in starts), F.lit(0))
        # cells keep any one text, however often it occurs, from being numbered in one task
        return rows.withColumns({"shard": shard, "cell": F.shiftright("major", KEY_BITS - 12) * 64 + F.shiftright("minor", KEY_BITS - 6)})

    cells = placed(keys).groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("cell")) - F.col("rows")
    offsets = cells.select("shard", "cell", before.alias("before"))
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = placed(docs.select(F.struct(*kept).alias("row"), major.alias("major"), minor.alias("minor")))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("major", "minor"))
    return (rows.withColumn("within", within).join(offsets, ["shard", "cell"])
            .select("row.*", "shard", (F.col("before") + F.col("within") - 1).alias("slot")))


def row_size(text: Column) -> Column:
    return (F.octet_length(filled(text)) + 1).cast("long")


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, in shards of near-equal bytes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text").withColumns({
        "size": row_size(F.col("text")), "text_crc32": F.crc32(filled(F.col("text")))})
    return sharded(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                F.lit(None).cast("int").alias("grown_shard"))
