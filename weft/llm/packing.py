"""Packing tokenised documents into training sequences of a fixed length.

Pieces are packed by best-fit decreasing within partitions.  Lower bounds from
dual feasible functions tell how many sequences a partition needs at least.  A
partition that meets its bound keeps its sequences; from one with a gap, all but
the full sequences are opened again, and their pieces move on to be mixed with
those of other such partitions and packed once more.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.byte_bpe import WORDS, ByteBpe, PhraseCache, byte_letters, ship_file
from weft.sources.writers import save

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long, settled boolean"

MOST_BLANKS = 100_000
LONG_BLANKS = re.compile(rf"\s{{{MOST_BLANKS}}}")

_loaded: dict[str, PhraseCache] = {}


def _tokenizer(name: str) -> PhraseCache:
    """This Python worker's tokenizer, kept for its later tasks."""
    if name not in _loaded:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        encoding = tiktoken.Encoding(
            name, pat_str=WORDS.pattern, special_tokens=special,
            mergeable_ranks={bytes(letters[c] for c in token): number
                             for token, number in spec["model"]["vocab"].items()
                             if token not in special})
        own = functools.cache(lambda: ByteBpe(json.dumps(spec)))

        def encode(text: str) -> list[int]:
            return own().encode(text) if _long_blanks(text) else encoding.encode(text, allowed_special="all")

        def encode_ordinary(text: str) -> list[int]:
            return own().encode_ordinary(text) if _long_blanks(text) else encoding.encode_ordinary(text)

        _loaded[name] = PhraseCache(encode, encode_ordinary, special)
    return _loaded[name]


def _long_blanks(text: str) -> bool:
    """Whether ``text`` holds more white space in a row than tiktoken's pattern matcher can take."""
    return len(text) > MOST_BLANKS and LONG_BLANKS.search(text) is not None


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces: the first takes what full pieces leave over."""
    start, size = 0, length % capacity or min(length, capacity)
    while start < length:
        yield start, size
        start, size = start + size, capacity


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces of at most ``capacity`` tokens, ``end_id`` closing the document.

    Returns ``doc_id, piece, start, length, ids_crc32``.  A null text counts as empty.
    """
    name = ship_file(docs, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(name), array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.packed(text.as_py()) + end
                rows += [(doc, i, start, size, zlib.crc32(ids[4 * start:4 * (start + size)]))
                         for i, (start, size) in enumerate(cut(len(ids) // 4, capacity))]
            yield _batch(zip(*rows), PIECES)

    texts = docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")))
    return texts.mapInArrow(run, PIECES)


def _batch(columns, schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds[kind]) for column, (_, kind) in
         zip(list(columns) or [[]] * len(fields), fields)], [field for field, _ in fields])


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """Lower bound on the sequences for ``counts[size]`` pieces of each size.

    The largest total over two families of dual feasible functions: one rounds
    sizes above ``capacity - e`` up to a whole sequence and those below ``e`` down to
    nothing, the other rounds each size down to a multiple of ``1/k`` of a sequence
    unless it is a multiple of ``1/(k+1)``.
    """
    sizes = np.arange(capacity + 1)
    best = 0
    for e in range(capacity // 2 + 1):
        worth = np.where(sizes > capacity - e, capacity, np.where(sizes < e, 0, sizes))
        best = max(best, -(-int(counts @ worth) // capacity))
    for k in range(1, 101):
        parts = (k + 1) * sizes
        worth = np.where(parts % capacity == 0, sizes * k, parts // capacity * capacity)
        best = max(best, -(-int(counts @ worth) // (k * capacity)))
    return best


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, and each sequence's load."""
    order = np.argsort(-sizes, kind="stable")
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by free tokens
    rooms = 0  # bit r is set if a sequence with r free tokens is open
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    load: list[int] = []
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            s = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            s, room = len(load), capacity
            load.append(0)
        sequence[i], offset[i] = s, load[s]
        load[s] += size
        if room > size:
            with_room[room - size].append(s)
            rooms |= 1 << (room - size)
    return sequence, offset, np.array(load, np.int64)


def _packer(turn: int, last: bool, capacity: int) -> Callable[[pa.Table], pa.Table]:
    """The function that packs one partition and says which sequences it keeps."""

    def run(table: pa.Table) -> pa.Table:
        part, sizes = table.column("part")[0].as_py(), table.column("length").to_numpy()
        sequence, offset, load = best_fit(sizes, capacity)
        bound = least_sequences(np.bincount(sizes, minlength=capacity + 1), capacity)
        if last:
            keep = np.ones(len(load), bool)
        elif len(load) > bound:
            keep = load == capacity
        else:
            keep = np.arange(len(load)) != load.argmin()
        return (table.drop_columns("part")
                .append_column("sequence_id", pa.array((turn << 56) + (part << 28) + sequence))
                .append_column("offset", pa.array(offset))
                .append_column("settled", pa.array(keep[sequence])))

    return run


def pack_pieces(pieces: DataFrame, capacity: int, per_partition: int = 200_000,
                rounds: int = 4) -> DataFrame:
    """Pieces with the ``sequence_id`` each goes to and its ``offset`` there.

    Each round deals the open pieces over partitions of about ``per_partition``; the
    last round keeps every sequence it makes.  The least-filled sequence of each
    partition is opened again too, so that partitions don't each leave a stub.
    """
    settled, left = [], pieces
    for turn in range(rounds):
        count = left.count()
        parts = max(1, -(-count // per_partition))
        last = turn == rounds - 1 or parts == 1

        dealt = left.withColumn("part", F.pmod(F.xxhash64(*left.columns, F.lit(turn)),
                                               F.lit(parts)))
        packed = save(dealt.groupBy("part").applyInArrow(_packer(turn, last, capacity), PACKED), "packing")
        settled.append(packed.where("settled").drop("settled"))
        if last:
            break
        left = packed.where("NOT settled").select(pieces.columns)
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into as few sequences of ``capacity`` tokens as possible.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32`` (of the ids
    as unsigned 32-bit numbers), ``sequence_id`` and the piece's ``offset`` in it.  An
    empty or null text is a piece of one token, ``end_id``.  Rows that repeat an id, or have
    none, are documents of their own.  Other columns are left out.
    """
    pieces = save(tokenized_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col),
                  "pieces")
    return pack_pieces(pieces, capacity)
