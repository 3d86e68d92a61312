"""Exact deduplication: equal texts meet in compressed radix (Patricia) tries.

Texts are dealt by length and content hash, so equal ones reach the same trie.
A trie compares whole byte strings, and the node where a text ends stores the id
of the document that owns it.  Each input partition first builds tries of its own,
so a text with very many copies travels once per partition.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators.groups import join_groups
from weft.sources.writers import save


class Node:
    """One edge of the trie: its ``label``, and what hangs below it."""

    __slots__ = ("label", "below", "owner", "copies", "file")

    def __init__(self, label: bytes, owner: int | None = None, copies: int = 0):
        self.label, self.owner, self.copies = label, owner, copies
        self.below: dict[int, Node] = {}
        self.file = None  # where further texts below this node go, once it is spilled


class PatriciaTrie:
    """Maps byte strings to (owner id, number of copies) within ``max_bytes`` of labels.

    When the labels outgrow ``max_bytes``, the largest subtree moves to a temporary
    file, which later texts of that subtree join.  ``items`` builds each such subtree
    again on its own.
    """

    def __init__(self, max_bytes: int, largest: bool):
        self.root, self.max_bytes, self.held = Node(b""), max_bytes, 0
        self.pick = max if largest else min

    def insert(self, text: bytes, owner: int | None, copies: int) -> None:
        node, at = self.root, 0
        while True:
            if node.file is not None:
                pickle.dump((text[at:], owner, copies), node.file)
                return
            if at == len(text):
                ids = [x for x in (node.owner, owner) if x is not None]
                node.owner = self.pick(ids) if ids else None
                node.copies += copies
                return
            child = node.below.get(text[at])
            if child is None:
                node.below[text[at]] = Node(text[at:], owner, copies)
                self.held += len(text) - at
                if self.held > self.max_bytes:
                    self._spill()
                return
            if not text.startswith(child.label, at):
                child = self._split(node, child, _common(child.label, text, at))
            node, at = child, at + len(child.label)

    def _split(self, parent: Node, child: Node, size: int) -> Node:
        upper = Node(child.label[:size])
        child.label = child.label[size:]
        upper.below[child.label[0]] = child
        parent.below[upper.label[0]] = upper
        return upper

    def _spill(self) -> None:
        """Move the largest subtree below the first branching to a file."""
        node = self.root
        while len(node.below) == 1 and not node.copies:
            only = next(iter(node.below.values()))
            if only.file is not None or not only.below:
                return  # a single text: it has to fit
            node = only
        sizes = {key: sum(len(n.label) for n, _ in _walk(child))
                 for key, child in node.below.items() if child.file is None}
        if not sizes:
            return
        child = node.below[max(sizes, key=sizes.get)]
        file = tempfile.TemporaryFile()
        for found, path in _walk(child):
            if found.copies:
                pickle.dump((path, found.owner, found.copies), file)
            elif found.file is not None:
                for text, owner, copies in _read(found.file):
                    pickle.dump((path + text, owner, copies), file)
        self.held -= max(sizes.values())
        child.below, child.copies, child.owner, child.file = {}, 0, None, file

    def items(self) -> Iterator[tuple[bytes, int | None, int]]:
        for node, path in _walk(self.root):
            if node.copies:
                yield path, node.owner, node.copies
            if node.file is not None:
                inner = PatriciaTrie(self.max_bytes, self.pick is max)
                for text, owner, copies in _read(node.file):
                    inner.insert(text, owner, copies)
                for text, owner, copies in inner.items():
                    yield path + text, owner, copies


def _common(label: bytes, text: bytes, at: int) -> int:
    """How many first bytes ``label`` shares with ``text`` from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _walk(top: Node) -> Iterator[tuple[Node, bytes]]:
    """Every node below and including ``top``, with the path from below ``top``'s own label."""
    stack = [(top, b"")]
    while stack:
        node, path = stack.pop()
        yield node, path
        stack += [(child, path + child.label) for child in node.below.values()]


def _read(file) -> Iterator[tuple[bytes, int | None, int]]:
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _batches(items: Iterator[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
    """Trie items as Arrow batches of some megabytes."""
    rows, size = [], 0
    for item in items:
        rows.append(item)
        size += len(item[0])
        if size > 8_000_000 or len(rows) == 10_000:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    text, owner, copies = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(text, pa.binary()), pa.array(owner, pa.int64()), pa.array(copies, pa.int64())],
        ["text", "keep_id", "group_size"])


def merge_owners(texts: DataFrame, largest: bool, max_trie_bytes: int) -> DataFrame:
    """One row per distinct text within each partition of ``texts``.

    Columns, here and in the result: ``text binary, keep_id long, group_size long``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(max_trie_bytes, largest)
        for batch in batches:
            for text, owner, copies in zip(batch.column(0), batch.column(1).to_pylist(),
                                           batch.column(2).to_pylist()):
                trie.insert(text.as_py(), owner, copies)
        yield from _batches(trie.items())

    return texts.mapInArrow(run, "text binary, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest", max_trie_bytes: int = 64_000_000) -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal when identical byte for byte; a null text counts as empty.
    ``keep`` names the id that stays: ``largest`` or ``smallest``.  Returns one row per
    input row: ``doc_id, text_sha256, keep_id, group_size, kept``.  A row without an id
    stays only if no equal text has one; rows that repeat an id share its fate.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(text.cast("binary").alias("text"),
                        F.col(id_col).cast("long").alias("keep_id"),
                        F.lit(1).cast("long").alias("group_size"))
    local = merge_owners(texts, keep == "largest", max_trie_bytes)
    dealt = local.repartition(F.octet_length("text"), F.xxhash64("text"))
    owners = save(merge_owners(dealt, keep == "largest", max_trie_bytes).select(
        F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "text-owners")
    total = owners.agg(F.sum("group_size")).first()[0] or 0
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    found = join_groups(rows, owners.where("group_size > 1"), "text_sha256", "group_size", total)
    return found.select(
        "doc_id", "text_sha256",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
