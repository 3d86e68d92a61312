"""Joining documents whose word n-grams overlap, by vertical partitioning.

The set of all n-grams is cut into fragments by hash.  Each fragment counts, on its own,
how many documents hold each of its n-grams.  With these counts, every document ranks its
n-grams from rare to common.  Two sets of high Jaccard similarity share one of their
first (rarest) n-grams, so documents that share none of those can't link; most documents
drop out here.  The others are first compared with the smallest document that holds the same
rare n-gram, which connects most near copies.  Then only the n-grams that still stand in
unconnected documents are left, and all their documents are compared.  Overlaps are counted
fragment by fragment and summed per pair.  More than ``SLICE`` documents with one n-gram are
dealt to many tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators.groups import components, join_groups
from weft.sources.writers import save

BLOCK_BYTES = 2_000_000  # of text per block: bounds what a Python task holds at once
SLICE = 512
FRAGMENT_COLUMNS = 8192

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def ngram_hashes(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, and each text's number of them.

    Words are what blanks and the control characters 9 to 13 part, with A-Z lower-cased.
    A text of fewer than ``n`` words has one n-gram, all of its words; one without words
    has none.  The hashes come text by text, ascending within a text.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends_of_text = np.cumsum([len(t) + 1 for t in texts])
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(blank.view(np.int8), prepend=1))
    starts, ends = edge[::2], edge[1::2]
    letters = data.astype(np.uint64) + np.uint64(1)
    letters[(data >= 65) & (data <= 90)] += np.uint64(32)
    # Sum of letter * odd^place over a word, shifted back to place 0.
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum(letters * _powers(_ODD, len(data)), dtype=np.uint64)])
    words = _mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]
                 + (ends - starts).astype(np.uint64))
    counts = np.diff(np.searchsorted(starts, ends_of_text), prepend=0)
    first = np.cumsum(counts) - counts
    grams = np.zeros(len(words), np.uint64)
    for i in range(min(n, len(words))):
        grams[:len(words) - i] = _mix(grams[:len(words) - i] * _ODD + words[i:] + np.uint64(1))
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(words)) - first[owner]
    whole = place + n <= counts[owner]
    for text in np.flatnonzero((counts > 0) & (counts < n)):
        value = np.zeros(1, np.uint64)
        for word in words[first[text]:first[text] + counts[text]]:
            value = _mix(value * _ODD + word + np.uint64(1))
        grams[first[text]], whole[first[text]] = value[0], True
    grams, owner = grams[whole], owner[whole]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.bincount(owner[new], minlength=len(texts))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Some megabytes of documents as one row: ids, where texts end, compressed texts."""
    ids, texts, size = [], [], 0

    def block() -> pa.RecordBatch:
        joined = b"".join(texts)
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        number = uuid.uuid4().int >> 65
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
             pa.array([ends.tobytes()], pa.binary()), pa.array([len(joined)]),
             pa.array([pa.compress(joined, "zstd", asbytes=True)], pa.binary())],
            ["block", "ids", "ends", "size", "texts"])

    for batch in batches:
        for number, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(number)
            texts.append(text.as_py())
            size += len(texts[-1]) + 100
            if size > BLOCK_BYTES:
                yield block()
                ids, texts, size = [], [], 0
    if ids:
        yield block()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of Arrow batches one at a time, as each may take megabytes."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _open(row: dict) -> tuple[np.ndarray, list[bytes]]:
    joined = pa.decompress(row["texts"], row["size"], "zstd", asbytes=True) if row["size"] else b""
    ends = np.frombuffer(row["ends"], np.int64).tolist()
    return (np.frombuffer(row["ids"], np.int64),
            [joined[a:b] for a, b in zip([0, *ends], ends)])


def _cut(grams: np.ndarray, fragments: int) -> np.ndarray:
    """Where each fragment's range starts in ascending ``grams``, and their number."""
    bounds = np.array([(i << 64) // fragments for i in range(fragments)], np.uint64)
    return np.append(np.searchsorted(grams, bounds), len(grams))


def _fragment_writer(n: int, fragments: int) -> Callable:
    """For each block and fragment: the block's distinct n-grams and how many texts hold each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            grams, counts = np.unique(ngram_hashes(_open(row)[1], n)[0], return_counts=True)
            cuts = _cut(grams, fragments).tolist()
            low, counts = grams.astype(np.uint32), counts.astype(np.uint16)
            parts = [i for i in range(fragments) if cuts[i] < cuts[i + 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32()), pa.array([row["block"]] * len(parts), pa.int64()),
                 pa.array([low[cuts[i]:cuts[i + 1]].tobytes() for i in parts], pa.binary()),
                 pa.array([counts[cuts[i]:cuts[i + 1]].tobytes() for i in parts], pa.binary())],
                ["fragment", "block", "grams", "counts"])

    return run


def _count_fragment(table: pa.Table) -> pa.Table:
    """How common each n-gram of a fragment is, told to every block that holds it.

    The rank is the number of texts, from 16 on in steps of a quarter power of two.  Two
    n-grams that agree in their lower 32 bits share a rank, which only makes them look
    more common.
    """
    blocks = [np.frombuffer(x, np.uint32) for x in table.column("grams").to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.uint16) for x in table.column("counts").to_pylist()])
    _, at = np.unique(np.concatenate(blocks), return_inverse=True)
    texts = np.bincount(at, weights=counts)
    ranks = np.where(texts < 16, texts, 4 * np.log2(texts)).astype(np.uint8)[at]
    ends = np.cumsum([len(x) for x in blocks]).tolist()
    return pa.table({
        "block": table.column("block"), "fragment": table.column("fragment"),
        "ranks": pa.array([ranks[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary())})


def _set_writer(n: int, percent: int) -> Callable:
    """For each text: its set size and, if it may link, its set and the shared rare n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, texts = _open(row)
            grams, sizes = ngram_hashes(texts, n)
            distinct, at = np.unique(grams, return_inverse=True)
            ranks = np.frombuffer(b"".join(
                x["ranks"] for x in sorted(row["found"] or [], key=lambda x: x["fragment"])),
                np.uint8)[at]
            owner = np.repeat(np.arange(len(ids)), sizes)
            order = np.lexsort((grams, ranks, owner))
            place = np.arange(len(grams)) - (np.cumsum(sizes) - sizes)[owner]
            # Linked sets share at least this many n-grams, so one of the first ones too.
            rare = place < (sizes - -(-percent * sizes // 100) + 1)[owner]
            chosen = order[rare & (ranks[order] > 1)]
            keys = np.split(grams[chosen].view(np.int64),
                            np.searchsorted(owner[chosen], np.arange(1, len(ids))))
            sets = np.split(grams, np.cumsum(sizes)[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(sizes, pa.int64()),
                 pa.array([s.tobytes() if len(k) else None for s, k in zip(sets, keys)],
                          pa.binary()),
                 pa.array([k if len(k) else None for k in keys], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "grams", "keys"])

    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each left with each right set.

    The n-gram order is cut into fragments of ``FRAGMENT_COLUMNS``; each fragment's partial
    overlaps are counted on their own and summed per pair.
    """
    both = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    _, gram, texts = np.unique(both, return_inverse=True, return_counts=True)
    shared = texts[gram] > 1
    gram, owner = np.unique(gram[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], owner[order]
    total = np.zeros((len(left), len(right)), np.float64)
    for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, FRAGMENT_COLUMNS):
        a, b = np.searchsorted(gram, [low, low + FRAGMENT_COLUMNS])
        holds = np.zeros((len(left) + len(right), FRAGMENT_COLUMNS), np.float32)
        holds[owner[a:b], gram[a:b] - low] = 1
        total += holds[:len(left)] @ holds[len(left):].T
    return total


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row it is connected with."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, label, len(label)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _alike(shared: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of the sizes ``one`` and ``other`` with ``shared`` n-grams link."""
    return 100 * shared >= percent * (one + other - shared)


def _linker(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links within one pair of slices, as few as connect the same documents."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        label = spanning_links(_alike(overlaps(sets, sets), sizes[:, None], sizes[None, :], percent))
        return pa.table({"a": ids, "b": ids[label]})

    return run


def _star_linker(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between one document, ``low``, and the others of a slice."""

    def run(table: pa.Table) -> pa.Table:
        low, ids = table.column("low")[0].as_py(), table.column("doc_id").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        middle = sets[int(np.flatnonzero(ids == low)[0])]
        shared = np.array([np.count_nonzero(middle[np.minimum(np.searchsorted(middle, s), len(middle) - 1)] == s)
                           for s in sets])
        found = ids[_alike(shared, np.array([len(s) for s in sets]), len(middle), percent)]
        return pa.table({"a": found, "b": np.full(len(found), low)})

    return run


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 75, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``percent`` / 100.

    A document's set holds its distinct word n-grams (see ``ngram_hashes``).  Returns one
    row per document: ``doc_id, n_shingles`` (the size of its set) and ``component_id``, the
    smallest id reachable by links, its own included.  Null and empty texts have no n-grams
    and link with nothing.  Rows that repeat an id are compared one by one; a link of one of
    them is a link of that id.  Rows without an id link with nothing and have no component.
    """
    nameless = docs.where(F.col(id_col).isNull()).select(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    blocks = save(texts.mapInArrow(
        _blocks, "block long, ids binary, ends binary, size long, texts binary"), "blocks")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    fragments = max(4, size // 16_000_000)  # some 2 million n-grams each
    held = blocks.mapInArrow(_fragment_writer(n, fragments),
                             "fragment int, block long, grams binary, counts binary")
    ranks = held.groupBy("fragment").applyInArrow(
        _count_fragment, "block long, fragment int, ranks binary")
    told = ranks.groupBy("block").agg(F.collect_list(F.struct("fragment", "ranks")).alias("found"))
    sets = save(blocks.join(told, "block", "left").mapInArrow(
        _set_writer(n, percent), "doc_id long, n_shingles long, grams binary, keys array<long>"),
        "ngram-sets")

    # Equal sets form classes; one document of each class is compared with others.
    able = sets.where("keys IS NOT NULL").withColumn("digest", F.sha2("grams", 256))
    classes = save(able.groupBy("digest").agg(F.min("doc_id").alias("doc_id"),
                                              F.count("*").alias("copies")), "ngram-classes")
    first = save(able.join(classes, ["digest", "doc_id"]).dropDuplicates(["digest"]).select(
        "doc_id", "grams", "keys"), "ngram-firsts")
    links = components(save(_links(first, percent), "ngram-links"))
    found = classes.join(links, classes["doc_id"] == links["id"], "left").select(
        "digest", "copies", F.coalesce("component_id", "doc_id").alias("component_id"))
    rows = sets.select("doc_id", "n_shingles", F.when(
        F.col("keys").isNotNull(), F.sha2("grams", 256)).alias("digest"))
    return join_groups(rows, found, "digest", "copies", rows.count()).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).union(
        nameless.mapInArrow(_size_writer(n), "doc_id long, n_shingles long, component_id long"))


def _size_writer(n: int) -> Callable:
    """The set size of each text, without an id or component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [int(ngram_hashes([text.as_py()], n)[1][0]) for text in batch.column(0)]
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays([none, pa.array(sizes, pa.int64()), none],
                                             ["doc_id", "n_shingles", "component_id"])

    return run


def _links(first: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the documents of each component."""
    keyed = first.select("doc_id", F.explode("keys").alias("key"))
    lowest = keyed.groupBy("key").agg(F.min("doc_id").alias("low"), F.count("*").alias("members"))
    stars = save(join_groups(keyed, lowest, "key", "members", keyed.count()).where("doc_id <> low").select(
        "low", "doc_id").distinct(), "ngram-stars")
    slices = stars.groupBy("low").agg(F.count("*").alias("members")).withColumn(
        "slices", F.ceil(F.col("members") / SLICE).cast("int"))
    dealt = join_groups(stars, slices, "low", "members", stars.count()).select(
        "low", "doc_id", F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int").alias("slice"))
    dealt = dealt.union(dealt.select("low", F.col("low").alias("doc_id"), "slice").distinct())
    links = save(dealt.join(first.select("doc_id", "grams"), "doc_id").groupBy("low", "slice").applyInArrow(
        _star_linker(percent), "a long, b long"), "star-links")

    linked = components(links, "star-groups").withColumnRenamed("id", "doc_id")
    grouped = keyed.join(linked, "doc_id", "left").withColumn("group", F.coalesce("component_id", "doc_id"))
    open_ = save(grouped.groupBy("key").agg(
        F.min("group").alias("group"), F.max("group").alias("other"), F.min("doc_id").alias("low"),
        F.count("*").alias("members")).where("`group` <> other").select("key", "low", "members"), "open-ngrams")
    if open_.isEmpty():
        return links
    # All documents of the n-grams with the same smallest document are compared at once.
    met = save(join_groups(keyed, open_, "key", "members", keyed.count()).where("low IS NOT NULL").select(
        "low", "doc_id").distinct(), "open-documents")
    sizes = met.groupBy("low").agg(F.count("*").alias("members")).withColumn(
        "slices", F.ceil(F.col("members") / SLICE).cast("int"))
    pairs = join_groups(met, sizes, "low", "members", met.count()).withColumn(
        "own", F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    tasks = pairs.select("low", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "doc_id")
    return links.union(tasks.join(first.select("doc_id", "grams"), "doc_id").groupBy("low", "one", "two").applyInArrow(
        _linker(percent), "a long, b long"))
