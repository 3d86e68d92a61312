"""The trie of conversations: which beginnings they share, and how many tokens sharing saves.

Conversations are sorted by their turns and cut into shards.  A shard holds a bitset of
conversations for every (position, turn).  Starting from all conversations, the bitset of a
beginning is intersected with those of the turns at the next position, which gives the longer
beginnings, how many conversations have them, and which end there.

Because of the order, only the beginnings of a shard's first and last conversation can go on in
other shards.  Their figures are added up afterwards; everything else is final within its shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.operators.groups import join_groups
from weft.sources.writers import save

TURN = 20  # bytes that stand for a turn: a digest and the length of its text
SHARD = 4096  # conversations whose bitsets are held at once
SHARD_TURNS = 50_000
BLOCK_BYTES = 16_000_000  # of turns that one task works on

NODES = ("node string, parent string, depth long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_bytes long, ends array<long>")


def _turn_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path``: the turns of each conversation in order, ``TURN`` bytes each."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    code = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)),
                    F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", "role", code.alias("code")).alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None)))
    codes = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["code"])
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.unhex(F.array_join(codes, "")).alias("path"))


class _Node:
    """A beginning of conversations: the bitset of its ``members`` in a shard, and its figures.

    ``first`` and ``last`` tell whether the conversations before and after the shard have it too.
    """

    def __init__(self, parent: _Node | None, turn: bytes, members: int, first: bool, last: bool):
        self.parent, self.members, self.first, self.last = parent, members, first, last
        self.depth = parent.depth + 1 if parent else 0
        self.name = None
        if first or last:
            self.name = blake2b((parent.name if parent else "").encode() + turn, digest_size=16).hexdigest()
        # What belongs to another shard isn't counted: a node is the first one's, a leaf the last one's.
        self.saved = int.from_bytes(turn[16:], "big") * (members.bit_count() - (not first))
        self.smallest, self.ends, self.children, self.leaves = None, [], 0, 0

    def close(self, children: int) -> None:
        """Settle a node in whose shard all longer beginnings are settled, and tell its parent."""
        self.leaves += not children and not self.last
        self.smallest = min([*self.ends, *([] if self.smallest is None else [self.smallest])])
        if up := self.parent:
            up.children += not self.first
            up.leaves += self.leaves
            up.saved += self.saved
            up.smallest = self.smallest if up.smallest is None else min(up.smallest, self.smallest)


def shard_nodes(paths: list[bytes], ids: list[int], before: bytes | None = None,
                after: bytes | None = None) -> list[_Node]:
    """The nodes of one shard of conversations, sorted by path, with the paths next to it."""
    postings: list[dict[bytes, int]] = []
    for i, path in enumerate(paths):
        for place, at in enumerate(range(0, len(path), TURN)):
            if place == len(postings):
                postings.append({})
            turn = path[at:at + TURN]
            postings[place][turn] = postings[place].get(turn, 0) | 1 << i

    found, todo = [], [_Node(None, b"", (1 << len(paths)) - 1, before is not None, after is not None)]
    while todo:
        node = todo.pop()
        found.append(node)
        rest, at = node.members, node.depth * TURN
        while rest:
            i = (rest & -rest).bit_length() - 1
            turn = paths[i][at:at + TURN]
            if not turn:
                node.ends.append(ids[i])
                rest ^= 1 << i
                continue
            members = rest & postings[node.depth][turn]
            rest ^= members
            todo.append(_Node(node, turn, members, node.first and before[at:at + TURN] == turn,
                              node.last and after[at:at + TURN] == turn))
    for node in reversed(found):
        node.close(node.members.bit_count() - len(node.ends))
    return found


def _shards(paths: list[bytes]) -> Iterator[tuple[int, int]]:
    """(start, end) of the shards of a block of paths."""
    start = turns = 0
    for i, path in enumerate(paths):
        turns += len(path) // TURN
        if i - start == SHARD or (turns > SHARD_TURNS and i > start):
            yield start, i
            start, turns = i, len(path) // TURN
    if paths:
        yield start, len(paths)


def _block_nodes(block: pa.Table, edges: pa.Table) -> pa.Table:
    """``NODES`` of a block, shard by shard; ``edges`` holds the paths next to the block."""
    block = block.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    paths, ids = block.column("path").to_pylist(), block.column("conv_id").to_pylist()
    before, after = edges.column("before")[0].as_py(), edges.column("after")[0].as_py()
    rows = []
    for start, end in _shards(paths):
        rows += [(x.name, x.parent and x.parent.name, x.depth, x.smallest, x.parent and x.parent.smallest,
                  x.members.bit_count(), x.children, x.leaves, x.saved, x.ends)
                 for x in shard_nodes(paths[start:end], ids[start:end], paths[start - 1] if start else before,
                                      paths[end] if end < len(paths) else after)]
    kinds = {"string": pa.string(), "long": pa.int64(), "array<long>": pa.list_(pa.int64())}
    fields = [field.split() for field in NODES.split(", ")]
    return pa.table([pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*rows), fields)],
                    [name for name, _ in fields])


@dataclass
class ConversationTrie:
    """``nodes``: one row per beginning, named by its smallest conversation ``conv_id`` and its
    ``depth`` in turns.  ``ends``: for every conversation ``ending_id``, the node (``conv_id,
    depth``) that is all of it."""

    nodes: DataFrame
    ends: DataFrame


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> ConversationTrie:
    """The trie of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns count in the order of ``turn``, null first, and of equal ones by role, then by a digest.
    Null roles and texts are empty.  ``conversations`` may list further ``conv_id`` without any turn.
    Rows without a ``conv_id`` are left out; without conversations there are no nodes.

    The nodes have ``conv_id, depth, parent_conv_id`` (null for the root), ``n_convs`` that start
    with it, ``n_children``, ``n_leaves`` (nodes without children in its subtree) and ``saved_bytes``:
    for each node of the subtree, the bytes of its last text times the conversations but one.
    The digests of one conversation's turns are held in memory as a whole.
    """
    paths = save(_turn_paths(turns, conversations), "conversation-paths")
    size = paths.agg(F.sum(F.octet_length("path") + 50)).first()[0] or 0
    blocks = save(paths.repartitionByRange(-(-size // BLOCK_BYTES) or 1, "path", "conv_id").withColumn(
        "block", F.spark_partition_id()), "conversation-blocks")
    in_order = Window.orderBy("block")  # one row per block
    edges = blocks.groupBy("block").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "block", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    parts = save(blocks.groupBy("block").cogroup(edges.groupBy("block")).applyInArrow(
        _block_nodes, NODES), "trie-parts")

    open_ = parts.where("node IS NOT NULL")
    merged = save(open_.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]), "trie-open")
    figures = ["depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    inner = parts.where("node IS NULL")
    below = inner.where("parent IS NOT NULL").select("parent", *figures).union(merged.select("parent", *figures))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                            F.col("n_children").alias("rows"))
    nodes = inner.where("parent IS NULL").select(*figures, "parent_conv_id").union(
        join_groups(below, parents, "parent", "rows", below.count()).select(*figures, "parent_conv_id"))

    ended = inner.select("conv_id", "depth", F.explode("ends").alias("ending_id")).union(
        open_.where(F.size("ends") > 0).select("node", "ends").join(merged, "node").select(
            "conv_id", "depth", F.explode("ends").alias("ending_id")))
    return ConversationTrie(nodes, ended)


def end_digests(trie: ConversationTrie) -> DataFrame:
    """``trie.nodes`` with ``ends_sha256``, the SHA-256 of the comma-joined ids that end at a node.

    The ids are hashed one after the other in ascending order, so a node's list is never in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None

        def rows(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"end_conv_id": conv, "end_depth": depth, "ends_sha256": text} for (conv, depth), text in done],
                pa.schema([("end_conv_id", pa.int64()), ("end_depth", pa.int64()), ("ends_sha256", pa.string())]))

        for batch in batches:
            done = []
            for *key, id_ in zip(*(column.to_pylist() for column in batch.columns)):
                if key == node:
                    digest.update(b",%d" % id_)
                else:
                    if node:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, sha256(b"%d" % id_)
            yield rows(done)
        if node:
            yield rows([(node, digest.hexdigest())])

    hashed = trie.ends.repartition("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth", "ending_id").mapInArrow(run, "end_conv_id long, end_depth long, ends_sha256 string")
    return trie.nodes.join(hashed, (F.col("conv_id") == F.col("end_conv_id")) & (
        F.col("depth") == F.col("end_depth")), "left").drop("end_conv_id", "end_depth").fillna(
        {"ends_sha256": sha256().hexdigest()})
