"""Encoding, token counts and packing against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from weft.llm.byte_bpe import ByteBpe, PhraseCache, encode_documents
from weft.llm.packing import best_fit, cut, least_sequences, pack_documents, pack_pieces
from weft.llm.token_counts import PieceTrie, count_tokens


def test_byte_bpe_equals_the_library(tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        bpe = ByteBpe(file.read(), limit=50)
    phrases = PhraseCache(bpe.encode, bpe.encode_ordinary, bpe.special, limit=50)
    pick, letters = random.Random(1), "ab1 '\n\té中².<|😀 \x1f"
    texts = ["".join(pick.choice(letters) for _ in range(pick.randint(0, 40))) for _ in range(3000)]
    for text in [*texts, "<|endoftext|> a", "don't we'll", "ab" * 3000]:
        want = library.encode(text, add_special_tokens=False).ids
        assert bpe.encode(text) == want == array("I", phrases.packed(text)).tolist()
        assert bpe.decode(want) == text


def test_encode_documents(documents, no_documents, tokenizer_file):
    rows = encode_documents(documents, tokenizer_file).collect()
    assert len(rows) == documents.count()
    assert {r["doc_id"]: r["decoded"] for r in rows if r["doc_id"] is not None} == \
        {r["doc_id"]: r["text"] or "" for r in documents.where("doc_id IS NOT NULL").collect()}
    assert encode_documents(no_documents, tokenizer_file).count() == 0


def test_piece_trie_equals_the_library():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁a": -2.2, "ba": -3.3, "aba": -4.9, "bb": -3.7}
    unigram = Tokenizer(models.Unigram([("<unk>", -50.0), *scores.items()], 0))
    trie = PieceTrie(scores, byte_score=-60.0, max_nodes=30)
    pick = random.Random(2)
    for _ in range(500):
        word = "▁" + "".join(pick.choice("ab") for _ in range(pick.randint(0, 12)))
        assert trie.count(word) == len(unigram.encode(word).ids)
        assert trie._count_alone(word) == trie.count(word)
    assert trie.count("▁é") == 3  # the mark and two bytes
    trie.count("▁" + "ab" * 500_000)
    assert len(trie.best) < 100


def test_count_tokens(documents, no_documents, tokenizer_file):
    counts = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in count_tokens(documents, tokenizer_file).collect()}
    assert counts[0] == counts[1] == counts[2] == (0, 0)
    assert counts[5][0] == 60 and counts[5] == counts[7] and counts[5][1] >= 60
    assert count_tokens(no_documents, tokenizer_file).count() == 0


def test_best_fit_within_bounds():
    pick = np.random.default_rng(3)
    for high in (20, 60, 100):
        sizes = pick.integers(1, high + 1, 500)
        sequence, offset, load = best_fit(sizes, 100)
        assert (np.bincount(sequence, weights=sizes) == load).all() and load.max() <= 100
        bound = least_sequences(np.bincount(sizes, minlength=101), 100)
        assert -(-sizes.sum() // 100) <= bound <= len(load) <= 1.25 * bound
    assert least_sequences(np.bincount([51] * 7, minlength=101), 100) == 7


def test_pieces_of_a_long_document():
    assert list(cut(2500, 1024)) == [(0, 452), (452, 1024), (1476, 1024)]
    assert list(cut(2048, 1024)) == [(0, 1024), (1024, 1024)] and list(cut(1, 1024)) == [(0, 1)]


def test_pack_documents(documents, no_documents, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    sequences = defaultdict(list)
    for r in pack_documents(documents, tokenizer_file).collect():
        ids = [*library.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 2]
        part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4")
        assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert pack_documents(no_documents, tokenizer_file).count() == 0


def test_packing_takes_very_long_blanks_and_words(spark, tokenizer_file):
    texts = [" " * 1_000_000, "\n" * 1_000_000, "a" + "\t" * 1_000_000 + "<|endoftext|>", "x" * 1_000_000]
    rows = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        bpe = ByteBpe(file.read())
    lengths = {r["doc_id"]: r["n"] for r in rows.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert lengths == {i: len(bpe.encode(text)) + 1 for i, text in enumerate(texts)}


def test_rounds_of_packing_keep_every_piece(spark):
    pieces = spark.range(3000).selectExpr("id AS doc_id", "0 AS piece", "0L AS start",
                                          "1 + id * 7919 % 700 AS length", "id AS ids_crc32")
    rows = pack_pieces(pieces, 1024, per_partition=500).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(3000))
    used = len({r["sequence_id"] for r in rows})
    assert used <= 1.02 * sum(r["length"] for r in rows) / 1024 + 1
