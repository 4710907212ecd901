"""Mixing sources to target weights.

First the plan: how many words each source should give, and which of its
documents are taken how often. Documents stand in a fixed random order within
their source. A source gives whole passes over its documents, and then those
from the start of the order that fit into what its target still needs.

Then the order of the output. The documents of a pass form blocks, and a tree
of splits deals the blocks to output shards: each split halves a node's blocks
at random, without replacement, so the number of blocks that each source has
in a half follows the multivariate hypergeometric distribution and all blocks
are used exactly once. Within its shard, every document gets a random place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import WORD_PATTERN, filled, table
from ledgerlake.operators.joins import bounded_broadcast
from ledgerlake.session import stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
LEVELS = 4  # splits from the root to an output shard: 16 shards
BLOCK_BITS = 6  # 64 blocks in a pass over a source
CELL_BITS = 12
END = (1 << 62)  # above every place and size
PARTS_TYPE = "array<struct<after:bigint,upto:bigint,most:bigint>>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources in order of code points, null last, have the weights in turn.
    Targets are in proportion to them and add up to ``share`` of all sizes,
    but none exceeds ``most`` times its source. The rate per weight at which
    the rest is shared is the largest that any source sees when those with the
    least room per weight are filled up first.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))
    weighted = weighted.withColumn("room", F.col("source_size") * float(most))
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - (F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("room"))
    rate = left / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (weighted.withColumn("rate", rate).withColumn("rate", F.max("rate").over(everything))
            .select("source", "source_size", F.least("room", F.col("weight") * F.col("rate")).alias("target")))


def taken_once_more(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, source_size, target, passes, parts): documents in one of the parts are taken once more.

    ``rows`` has (source, place, size). Documents are taken in their order
    until one is larger than what is missing. That one is set aside, with all
    later ones of more than the missing size, and the rest go on in the next
    part, until nothing is missing or no document fits. A part holds the
    documents between two places, both left out, up to a size.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("passes", passes).withColumns({
        "gap": F.col("target") - F.col("passes") * F.col("source_size"), "after": F.lit(-1).cast("long"), "most": F.lit(END),
        "open": F.lit(True), "parts": F.array().cast(PARTS_TYPE)})
    state = stored(state, "mix")
    while not state.where("open").isEmpty():
        state = stored(next_part(rows, state), "mix")

    # the smallest document left out may overshoot by less than is missing without it
    missing = F.broadcast(state.where("gap > 0").select(F.col("source").alias("s"), "gap", "parts"))
    spare = (rows.join(missing, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")))
             .where(~in_parts()).groupBy("s", "place", "gap").agg(F.sum("size").alias("size")).where(F.col("size") < 2 * F.col("gap"))
             .groupBy("s").agg(F.min(F.struct("size", "place")).alias("spare")))
    added = F.array(F.struct((F.col("spare.place") - 1).alias("after"), (F.col("spare.place") + 1).alias("upto"), F.col("spare.size").alias("most")))
    return state.join(spare, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "passes", F.when(F.col("spare").isNull(), F.col("parts")).otherwise(F.concat("parts", added)).alias("parts"))


def next_part(rows: DataFrame, state: DataFrame) -> DataFrame:
    """``state`` with one more part for every open source.

    Sizes are first summed in cells of the order, so only the cell in which
    the part ends is looked at row by row.
    """
    cell = F.shiftright("place", 60 - CELL_BITS)
    wanted = F.broadcast(state.where("open").select(F.col("source").alias("s"), "gap", "after", "most"))
    left = rows.join(wanted, F.col("source").eqNullSafe(F.col("s")) & (F.col("place") > F.col("after")) & (F.col("size") <= F.col("most")))
    running = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    cells = left.groupBy("source", "gap", cell.alias("cell")).agg(F.sum("size").alias("size"))
    cells = cells.withColumn("before", F.sum("size").over(running) - F.col("size"))
    ends = stored(cells.groupBy(F.col("source").alias("e")).agg(
        F.sum("size").alias("total"),
        F.min(F.when(F.col("before") + F.col("size") > F.col("gap"), F.struct("cell", "before"))).alias("end")), "ends")

    near = left.join(F.broadcast(ends.where("end is not null")), F.col("source").eqNullSafe(F.col("e")) & (cell == F.col("end.cell")))
    reached = F.col("end.before") + F.sum("size").over(Window.partitionBy("source").orderBy("place"))  # equal places count together
    near = near.withColumn("reached", reached)
    within = F.col("reached") <= F.col("gap")
    cuts = near.groupBy(F.col("source").alias("c")).agg(
        F.min(F.when(~within, F.col("place"))).alias("cut"),
        F.coalesce(F.max(F.when(within, F.col("reached"))), F.first("end.before")).alias("reached"))

    upto = F.coalesce("cut", F.lit(END))
    gap = F.col("gap") - F.coalesce("reached", "total", F.lit(0))
    part = F.array(F.struct("after", upto.alias("upto"), "most"))
    done = state.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("e")) & F.col("open"), "left")
    done = done.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("c")) & F.col("open"), "left")
    return done.select(
        "source", "source_size", "target", "passes", F.when(F.col("open"), gap).otherwise(F.col("gap")).alias("gap"), upto.alias("after"),
        F.floor(gap).cast("long").alias("most"), (F.col("open") & F.col("cut").isNotNull() & (gap >= 1)).alias("open"),
        F.when(F.col("open"), F.concat("parts", part)).otherwise(F.col("parts")).alias("parts"))


def in_parts() -> Column:
    """Whether a row (with place and size) lies in one of its source's parts."""
    return F.exists("parts", lambda p: (F.col("place") > p["after"]) & (F.col("place") < p["upto"]) & (F.col("size") <= p["most"]))


def dealt_blocks(plan: DataFrame, levels: int, seed: int) -> DataFrame:
    """(source, turn, block, shard) for every block of every pass, dealt by a tree of random halvings."""
    turns = F.sequence(F.lit(0), F.col("passes").cast("int"))
    blocks = (plan.select("source", F.explode(turns).alias("turn"))
              .select("source", "turn", F.explode(F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1))).alias("block"))
              .withColumn("shard", F.lit(0)))
    for level in range(levels):
        draw = F.row_number().over(Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "turn", "block"), "source", "turn", "block"))
        half = F.count(F.lit(1)).over(Window.partitionBy("shard")) / 2
        blocks = (blocks.withColumns({"draw": draw, "half": half})
                  .withColumn("shard", F.col("shard") * 2 + (F.col("draw") > F.col("half")).cast("int")).drop("draw", "half"))
    return blocks


def planned(docs: DataFrame, levels: int = LEVELS, seed: int = 7, doc_id: str = "doc_id", text: str = "text",
            source: str = "source") -> tuple[DataFrame, DataFrame]:
    """The plan per source (``taken_once_more``) and the blocks' shards, for ``docs``."""
    rows = stored(docs.select(F.col(source).alias("source"), place_of(doc_id, text, seed).alias("place"), word_count(F.col(text)).alias("size")), "sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    plan = stored(taken_once_more(rows, stored(targets, "targets")), "plan")
    return plan, stored(dealt_blocks(plan, levels, seed), "blocks")


def place_of(doc_id: str, text: str, seed: int) -> Column:
    """A row's place in the random order of its source, a number of 60 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 4)


def word_count(text: Column) -> Column:
    return F.regexp_count(filled(text), F.lit(WORD_PATTERN)).cast("long")


def with_turns(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with source, place and size) with their source's plan and ``copies``, how often the mix takes them."""
    return (rows.join(bounded_broadcast(plan.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")))
            .withColumn("copies", (F.col("passes") + in_parts().cast("int")).cast("int")))


def mixed(docs: DataFrame, levels: int = LEVELS, seed: int = 7) -> DataFrame:
    """The mix: every document as often as it is taken, ordered by output shard and a random place in it.

    Columns stay as they are. Documents of a null source are a source of their
    own; texts without words weigh nothing and follow their source's passes.
    The same rows give the same mix.
    """
    plan, blocks = planned(docs, levels, seed)
    rows = docs.select(F.struct("*").alias("row"), "source", place_of("doc_id", "text", seed).alias("place"), word_count(F.col("text")).alias("size"))
    turns = with_turns(rows, plan).where("copies > 0").select(
        "row", "source", "place", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("turn"))
    blocks = bounded_broadcast(blocks.select(F.col("source").alias("s"), F.col("turn").alias("t"), "block", "shard"))
    dealt = turns.join(blocks, F.col("source").eqNullSafe(F.col("s")) & (F.col("turn") == F.col("t"))
                       & (F.shiftright("place", 60 - BLOCK_BITS) == F.col("block")))
    shuffled = dealt.select("row", "shard", F.xxhash64(F.lit(seed), "turn", "place").alias("at"))
    return shuffled.repartitionByRange("shard", "at").sortWithinPartitions("shard", "at").select("row.*")


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and the output shards that its copies go to."""
    docs, seed = table(spark, tables_dir, "documents").select("doc_id", "text", "source"), 7
    plan, blocks = planned(docs, seed=seed)
    shards = blocks.groupBy(F.col("source").alias("b"), "block").agg(F.transform(F.sort_array(F.collect_list(F.struct("turn", "shard"))), lambda x: x["shard"]).alias("shards"))
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place_of("doc_id", "text", seed).alias("place"))
    return (with_turns(rows, plan).join(bounded_broadcast(shards), F.col("source").eqNullSafe(F.col("b")) & (F.shiftright("place", 60 - BLOCK_BITS) == F.col("block")))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    F.slice("shards", F.lit(1), F.col("copies")).alias("shards")))
