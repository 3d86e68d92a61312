"""Byte-level BPE: encoding with a priority queue of merges, and decoding.

A text is cut into words by the usual byte-level pattern.  Within a word, the
symbols form a doubly linked list and every adjacent pair that may merge waits
in a queue, lowest merge rank first.  A merge relinks the list and queues the
two new pairs; queue entries whose symbols have changed since are skipped.
Decoding joins the vocabulary's byte strings.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in order,
    for the code points from 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1),
             *range(ord("®"), ord("ÿ") + 1)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteBpe:
    """Encoder and decoder of one byte-level BPE vocabulary (a tokenizer JSON text)."""

    def __init__(self, definition: str, limit: int = 700_000):
        """``limit``: how many words to remember before that memory starts anew."""
        spec = json.loads(definition)
        self._words, self._limit = {}, limit
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.strings = [b""] * size
        for token, number in vocab.items():
            if token not in self.special:
                self.strings[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            self.strings[number] = token.encode()
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self._special_pattern = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") \
            if self.special else None

    def merge(self, word: str) -> list[int]:
        """The token ids of one word."""
        ids = [self.byte_ids[b] for b in word.encode()]
        size, merges = len(ids), self.merges
        # An entry is rank * size + position: lowest rank first, then leftmost.
        queue = [found[0] * size + i for i, pair in enumerate(zip(ids, ids[1:]))
                 if (found := merges.get(pair))]
        if not queue:
            return ids
        heapq.heapify(queue)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        while queue:
            rank, i = divmod(heapq.heappop(queue), size)
            j = after[i]
            if j >= size or (found := merges.get((ids[i], ids[j]))) is None or found[0] != rank:
                continue  # stale: one of the two symbols has merged with another neighbour
            merged = ids[i] = found[1]
            ids[j] = -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if found := merges.get((merged, ids[k])):
                    heapq.heappush(queue, found[0] * size + i)
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], merged))):
                heapq.heappush(queue, found[0] * size + h)
        return [x for x in ids if x >= 0]

    def encode_ordinary(self, text: str) -> list[int]:
        """The token ids of ``text``, special tokens in it read as ordinary text."""
        words, out = self._words, []
        for word in WORDS.findall(text):
            ids = words.get(word)
            if ids is None:
                if len(words) >= self._limit:
                    words.clear()
                ids = words[word] = self.merge(word)
            out += ids
        return out

    def encode(self, text: str) -> list[int]:
        """The token ids of ``text``; special tokens written out in it keep their own id."""
        out: list[int] = []
        for part in self._special_pattern.split(text) if self._special_pattern else [text]:
            out += [self.special[part]] if part in self.special else self.encode_ordinary(part)
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


class PhraseCache:
    """Encodes texts phrase by phrase and remembers the phrases.

    Byte-level BPE always starts a word at a single space between two visible
    characters, so the stretches between such spaces can be encoded on their own.
    Texts with other white space next to a space, and texts that hold a special
    token, are encoded whole.  Ids come packed as 4-byte numbers.  Once ``limit``
    phrases are remembered, that memory starts anew.

    ``encode`` reads special tokens, ``encode_ordinary`` takes them as text.
    """

    def __init__(self, encode: Callable[[str], list[int]],
                 encode_ordinary: Callable[[str], list[int]], special: Iterable[str],
                 limit: int = 700_000):
        self._encode, self._ordinary = encode, encode_ordinary
        self._special, self._limit = list(special), limit
        self._known: dict[str, bytes] = {}

    def packed(self, text: str) -> bytes:
        if any(token in text for token in self._special):
            return _pack(self._encode(text))
        first, *phrases = text.split(" ")
        if not _visible_ends(first):
            return _pack(self._ordinary(text))
        known, out = self._known, [_pack(self._ordinary(first))]
        for phrase in phrases:
            ids = known.get(phrase)
            if ids is None:
                if not _visible_ends(phrase):
                    return _pack(self._ordinary(text))
                if len(known) >= self._limit:
                    known.clear()
                ids = known[phrase] = _pack(self._ordinary(" " + phrase))
            out.append(ids)
        return b"".join(out)


def _pack(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _visible_ends(phrase: str) -> bool:
    return bool(phrase) and not phrase[0].isspace() and not phrase[-1].isspace()


def ship_file(df: DataFrame, path: str) -> str:
    """Send the driver's file at ``path`` to every executor; returns the name to open it by."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


_loaded: dict[str, tuple[ByteBpe, PhraseCache]] = {}


def _bpe(name: str) -> tuple[ByteBpe, PhraseCache]:
    """This Python worker's encoder, kept for its later tasks."""
    if name not in _loaded:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            bpe = ByteBpe(file.read())
        _loaded[name] = bpe, PhraseCache(bpe.encode, bpe.encode_ordinary, bpe.special)
    return _loaded[name]


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of every text, and the text that decoding them gives.

    Returns ``doc_id, ids array<int>, decoded string``, one row per input row.  A
    null text counts as empty and gives no ids; other columns are left out.
    """
    name = ship_file(docs, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, phrases = _bpe(name)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [array("I", phrases.packed(text)) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([bpe.decode(x) for x in ids], pa.string())],
                    ["doc_id", "ids", "decoded"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def with_digests(encoded: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of encoded documents."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
