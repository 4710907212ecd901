"""The tree of shared beginnings of conversations.

A node stands for one sequence of first turns. Conversations are sorted by
their turns, so those that share most stand side by side. In a run of sorted
conversations, neighbours are joined by union-find, those with the longest
common beginning first: each union makes the node where two groups branch.
Nodes between two branchings have the same conversations and follow at once.

Runs are worked on apart. What the first or last conversation of a run may
share with the run before or after isn't finished there. Each run is therefore
contracted to these two conversations, with the sums of the nodes on their way
to the root, and contracted runs are joined in the same way until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import filled
from ledgerlake.operators.joins import bounded_broadcast
from ledgerlake.session import stored

RUN = 5000  # conversations in a run
ID_BITS = 8  # ids are written out for 256 numbers at a time
NO_ENDS = hashlib.sha256().hexdigest()
SUMS = "depth:int,n:bigint,least:bigint,children:bigint,leaves:bigint,saved:bigint,ends:string,key:binary"
RUN_TYPE = f"struct<path:array<binary>,sizes:array<bigint>,sums:array<struct<{SUMS}>>>"
NODE_TYPE = ("struct<conv_id:bigint,depth:bigint,n_convs:bigint,n_children:bigint,n_leaves:bigint,saved_tokens:bigint,ends_sha256:string,"
             "key:binary,parent_conv_id:bigint,parent_key:binary>")


def conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from (conv_id, turn, role, text): each conversation's turns in order, as digest and bytes of the text.

    A null turn comes first, equal ones in the order of their digests. Null
    roles and texts are empty. Rows without a conv_id belong to no conversation.
    """
    role, text = filled(F.col("role")), filled(F.col("text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col("turn").isNotNull().alias("placed"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    return (turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns")))


def distinct_conversations(found: DataFrame) -> DataFrame:
    """(path, sizes, sums) of all different sequences of turns, with the number, smallest and digest of their conv_ids."""
    path, sizes = F.col("turns.digest"), F.col("turns.size")
    chunks = found.select("conv_id", path.alias("path"), sizes.alias("sizes"), F.unhex(F.md5(F.array_join(F.transform(path, F.hex), ""))).alias("key"),
                          F.shiftright("conv_id", ID_BITS).alias("chunk"))
    chunks = chunks.groupBy("key", "chunk").agg(F.any_value("path").alias("path"), F.any_value("sizes").alias("sizes"),
                                                F.sort_array(F.collect_list("conv_id")).alias("ids"))
    chunks = chunks.select("key", "chunk", "path", "sizes", F.size("ids").alias("n"), F.element_at("ids", 1).alias("least"), F.array_join("ids", ",").alias("ids"))

    def closed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per key; its chunks follow each other, and only a running digest of them is kept."""
        held = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if held and held["key"] == row["key"]:
                    held["n"] += row["n"]
                    held["digest"].update(b"," + row["ids"].encode())
                    continue
                done += [held] if held else []
                held = row | {"digest": hashlib.sha256(row["ids"].encode())}
            yield rows(done)
        yield rows([held] if held else [])

    def rows(done: list[dict]) -> pa.RecordBatch:
        return as_batch([{"run": {"path": r["path"], "sizes": r["sizes"], "sums": [
            {"depth": len(r["path"]), "n": r["n"], "least": r["least"], "children": 0, "leaves": 0, "saved": 0, "ends": r["digest"].hexdigest()}]}} for r in done])

    return chunks.repartition("key").sortWithinPartitions("key", "chunk").mapInArrow(closed, f"node {NODE_TYPE}, run {RUN_TYPE}").select("run.*")


def as_batch(rows: list[dict]) -> pa.RecordBatch:
    """Rows with ``node`` or ``run`` as Arrow data."""
    whole, text, key = pa.int64(), pa.string(), pa.binary()
    node = pa.struct([("conv_id", whole), ("depth", whole), ("n_convs", whole), ("n_children", whole), ("n_leaves", whole), ("saved_tokens", whole),
                      ("ends_sha256", text), ("key", key), ("parent_conv_id", whole), ("parent_key", key)])
    sums = pa.struct([("depth", pa.int32()), ("n", whole), ("least", whole), ("children", whole), ("leaves", whole), ("saved", whole), ("ends", text), ("key", key)])
    run = pa.struct([("path", pa.list_(key)), ("sizes", pa.list_(whole)), ("sums", pa.list_(sums))])
    return pa.RecordBatch.from_arrays([pa.array([r.get("node") for r in rows], node), pa.array([r.get("run") for r in rows], run)], ["node", "run"])


@dataclass
class Sums:
    """What is known of a node: its conversations, and what its finished children add up to."""

    n: int = 0
    least: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str = NO_ENDS
    key: bytes | None = None  # of nodes that were left open in an earlier run
    rows: list[dict] = field(default_factory=list)  # finished children, which still lack this node's id

    def add(self, other: Sums) -> None:
        self.n += other.n
        self.least = min((x for x in (self.least, other.least) if x is not None), default=None)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = other.ends if self.ends == NO_ENDS else self.ends
        self.key = self.key or other.key
        self.rows += other.rows


@dataclass
class Group:
    """Neighbouring conversations, the deepest node that they share, and what is known of the nodes above it."""

    first: int
    last: int
    depth: int
    node: Sums
    above: dict[int, Sums]


def common(a: list[bytes], b: list[bytes]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def keys(path: list[bytes]) -> list[bytes]:
    """A key for every beginning of a path, the empty one included."""
    found = [hashlib.md5().digest()]
    for turn in path:
        found.append(hashlib.md5(found[-1] + turn).digest())
    return found


def joined(run: list[dict], whole: bool) -> Iterator[dict]:
    """Finished nodes and the contracted run, from sorted conversations with path, sizes and sums. ``whole``: there is no other run."""
    paths, end = [r["path"] for r in run], len(run) - 1
    opened: dict[int, dict[int, Sums]] = {} if whole else {0: {}, end: {}}
    groups = []
    for i, row in enumerate(run):
        above = {s.pop("depth"): Sums(**s) for s in row["sums"]}
        groups.append(Group(i, i, len(paths[i]), above.pop(len(paths[i]), Sums()), above))
    parent = list(range(len(run)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def finished(node: Sums, depth: int, size: int) -> tuple[Sums, list[dict]]:
        """What a finished node adds to the one above it, and its children's rows."""
        children = [{"node": r | {"parent_conv_id": node.least}} for r in node.rows]
        leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * size
        row = {"conv_id": node.least, "depth": depth, "n_convs": node.n, "n_children": node.children, "n_leaves": leaves,
               "saved_tokens": saved, "ends_sha256": node.ends, "key": node.key}
        return Sums(node.n, node.least, 1, leaves, saved, rows=[row]), children

    def rise(group: Group, depth: int) -> Iterator[dict]:
        """Move a group up to a depth. Nodes on the way are finished, or left open if another run may share them."""
        while group.depth > depth:
            above = group.above.pop(group.depth - 1, None) or Sums()
            side = 0 if group.first == 0 else group.last
            if side in opened:
                opened[side][group.depth] = group.node
            else:
                added, children = finished(group.node, group.depth, run[group.first]["sizes"][group.depth - 1])
                yield from children
                above.add(added)
            group.node, group.depth = above, group.depth - 1

    shared = [common(a, b) for a, b in zip(paths, paths[1:])]
    for i in sorted(range(end), key=shared.__getitem__, reverse=True):
        a, b = groups[find(i)], groups[find(i + 1)]
        yield from rise(a, shared[i])
        yield from rise(b, shared[i])
        a.node.add(b.node)
        few, many = sorted((a.above, b.above), key=len)
        for depth, sums in few.items():
            many.setdefault(depth, Sums()).add(sums)
        a.above, a.last = many, b.last
        parent[find(i + 1)] = find(i)

    top = groups[find(0)]
    yield from rise(top, 0)
    if whole:
        added, children = finished(top.node, 0, 0)
        yield from children
        yield {"node": added.rows[0]}
        return
    opened[0][0] = top.node
    for side, nodes in opened.items():
        known = keys(paths[side])
        yield from ({"node": r | {"parent_key": known[depth]}} for depth, node in nodes.items() for r in node.rows)
        yield {"run": {"path": paths[side], "sizes": run[side]["sizes"], "sums": [
            {"depth": depth, "n": s.n, "least": s.least, "children": s.children, "leaves": s.leaves, "saved": s.saved, "ends": s.ends, "key": known[depth]}
            for depth, s in nodes.items()]}}


def join_runs(rows: DataFrame, whole: bool) -> DataFrame:
    """Nodes and contracted runs of sorted conversations; ``whole`` if all rows are one run."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                run.append(row)
                if len(run) == RUN and not whole:
                    yield as_batch(list(joined(run, whole)))
                    run = []
        if run:
            yield as_batch(list(joined(run, whole)))
    return stored(rows.mapInArrow(work, f"node {NODE_TYPE}, run {RUN_TYPE}"), "tree")


def prefix_tree(found: DataFrame) -> DataFrame:
    """One row per node of the tree of shared beginnings of ``found``, which has (conv_id, turns) as ``conversations`` gives them.

    A node is named by its smallest conv_id and its depth, the number of turns;
    the root has depth 0 and no parent. ``n_convs`` counts conversations that
    begin so, ``ends_sha256`` is the digest of the comma-joined conv_ids of
    those that end there. ``n_leaves`` and ``saved_tokens`` (bytes of text
    that needn't be read again for further conversations) cover all nodes
    below, the node included. Conversations without turns end at the root;
    without any conversation there are no nodes. A conversation is held as a
    whole by one task, by the digests of its turns.
    """
    runs = stored(distinct_conversations(found), "conversations")
    parts, whole = [], False
    while not whole:
        done = join_runs(runs.repartitionByRange("path").sortWithinPartitions("path"), False)
        parts.append(done.where("node is not null").select("node.*"))
        runs = done.where("run is not null").select("run.*")
        whole = runs.limit(RUN + 1).count() <= RUN
    parts.append(join_runs(runs.repartition(1).sortWithinPartitions("path"), True).where("node is not null").select("node.*"))
    nodes = parts[0]
    for part in parts[1:]:
        nodes = nodes.unionByName(part)
    named = bounded_broadcast(nodes.where("key is not null").select(F.col("key").alias("named"), F.col("conv_id").alias("named_id")))
    return nodes.join(named, F.col("parent_key") == F.col("named"), "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "named_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
