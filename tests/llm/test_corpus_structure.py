"""Conversation tries, whitening and source mixes against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from weft.llm import conversation_trie as tries
from weft.llm.mixing import mix_sources
from weft.llm.whitening import top_components, whiten

FIGURES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]


def _trie_by_hand(conversations: dict[int, list[str]]) -> list[tuple]:
    """The figures of every node, and the digest of the ids that end there."""
    members = defaultdict(list)
    for i, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    out = []
    for node, ids in members.items():
        below = [x for x in members if x[:len(node)] == node]
        ends = [i for i in ids if len(conversations[i]) == len(node)]
        out.append((
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
            sum(len(x) == len(node) + 1 for x in below),
            sum(not any(y[:len(x)] == x and y != x for y in members) for x in below),
            sum((len(members[x]) - 1) * len(x[-1].encode()) for x in below if x),
            sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out)


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[str]]:
    """Made-up chat turns; some conversations are equal, and one has no turns."""
    pick = random.Random(1)
    out = {i: [pick.choice(["hi", "é?", "", "go on"]) for _ in range(pick.randint(1, 5))] for i in range(150)}
    return out | {i: ["hi", "hi", "go on"] for i in range(150, 190)} | {190: []}


@pytest.mark.parametrize("block_bytes", [16_000_000, 700])
def test_conversation_trie(spark, conversations, monkeypatch, block_bytes):
    monkeypatch.setattr(tries, "BLOCK_BYTES", block_bytes)
    turns = [(i, None if place == 0 else place, None if i % 2 else "", text or None, i)
             for i, texts in conversations.items() for place, text in enumerate(texts)]
    table = spark.createDataFrame([*turns, (None, 1, "user", "of no conversation", 0)],
                                  "conv_id long, turn long, role string, text string, depth long")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    trie = tries.end_digests(tries.conversation_trie(table, ids))
    assert sorted(tuple(r[c] for c in [*FIGURES, "ends_sha256"]) for r in trie.collect()) == \
        _trie_by_hand(conversations)
    assert tries.end_digests(tries.conversation_trie(table.where("false"))).count() == 0


def test_shards_of_a_block_add_up(conversations, monkeypatch):
    texts = {text: bytes([i]) * 19 + bytes([len(text.encode())])
             for i, text in enumerate(["hi", "é?", "", "go on"])}
    rows = [(b"".join(texts[t][:16] + bytes(3) + texts[t][19:] for t in turns), i) for i, turns in conversations.items()]
    block = pa.table({"path": [path for path, _ in rows], "conv_id": [i for _, i in rows]})
    edges = pa.table({"before": pa.array([None], pa.binary()), "after": pa.array([None], pa.binary())})
    monkeypatch.setattr(tries, "SHARD", 7)
    total = defaultdict(lambda: [0] * 4)
    for r in tries._block_nodes(block, edges).to_pylist():
        key = r["node"] or (r["conv_id"], r["depth"])
        for i, name in enumerate(["n_convs", "n_children", "n_leaves", "saved_bytes"]):
            total[key][i] += r[name]
    assert sorted(map(tuple, total.values())) == sorted(r[3:7] for r in _trie_by_hand(conversations))


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (9, 9), (40, 40), (12, 3), (6, 0)])
def test_top_components(size, rank):
    rows = np.random.default_rng(size).standard_normal((size, rank)) * 100
    covariance = rows @ rows.T
    values, directions = top_components(covariance, 4)
    most, scale = min(4, size), max(1, np.trace(covariance))
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][:most], atol=1e-12 * scale)
    assert np.allclose(covariance @ directions, directions * values, atol=1e-11 * scale)
    assert np.allclose(directions.T @ directions, np.eye(most), atol=1e-12)


def test_whitening(spark):
    pick = np.random.default_rng(2)
    vectors = (pick.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0]).tolist()
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0]]
    table = spark.createDataFrame([(i, v, i) for i, v in enumerate([*vectors, vectors[0], *odd])],
                                  "vec_id long, embedding array<double>, n long")
    rows = {r["vec_id"]: r for r in whiten(table, most=6).collect()}
    assert sorted(rows) == list(range(301)) and rows[0]["n"] == 300
    assert rows[300]["whitened"] == rows[0]["whitened"]
    white = np.array([rows[i]["whitened"] for i in range(300)])
    assert np.allclose(white.mean(axis=0), 0, atol=1e-12)
    assert np.allclose(white.T @ white / 300, np.diag([1, 1, 1, 1, 1, 0]), atol=1e-9)
    assert rows[0]["identity_error"] < 1e-9 and abs(sum(rows[0]["explained"]) - 1) < 1e-12
    assert rows[0]["x"] == [int(np.floor(256 * c)) for c in vectors[0]]
    assert whiten(table.where("false")).count() == 0
    alone = whiten(table.where("vec_id = 0")).first()
    assert alone["whitened"] == [0.0] * 4 and alone["identity_error"] == 0


def test_source_mix(spark, documents, no_documents):
    pick = random.Random(3)
    sizes = {"a": 400, "b": 40, "c": 9, "é": 200, None: 100}
    docs = [(i, " \t".join(["wörd"] * pick.randint(0, 30)), source, i)
            for i, source in enumerate(s for s, count in sizes.items() for _ in range(count))]
    table = spark.createDataFrame([*docs, (None, None, "a", 0), (5000, None, "zero", 0)],
                                  "doc_id long, text string, source string, target long")
    rows = mix_sources(table, (1, 2, 3)).collect()
    source = {i: s for i, _, s, _ in docs} | {None: "a", 5000: "zero"}
    texts = {i: text for i, text, _, _ in docs}
    own, weights = defaultdict(int), dict(zip(["a", "b", "c", "zero", "é", None], [1, 2, 3, 1, 2, 3]))
    taken = defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"\S+", texts.get(r["doc_id"]) or "")) and 0 <= r["taken"] <= 3 * r["size"]
        own[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    # By hand: raise the share of a unit of weight until all words are given out.
    low, high = 0.0, float(sum(own.values()))
    for _ in range(200):
        share = (low + high) / 2
        if sum(min(3 * own[s], weights[s] * share) for s in own) < sum(own.values()):
            low = share
        else:
            high = share
    for r in rows:
        name = source[r["doc_id"]]
        assert r["source_size"] == own[name] and abs(r["target"] - min(3 * own[name], weights[name] * low)) < 1e-6
        assert abs(taken[name] - r["target"]) <= 1
    key = ["doc_id", "taken"]
    again = mix_sources(table.repartition(5), (1, 2, 3)).select(key)
    assert sorted(map(str, again.collect())) == sorted(str(r) for r in mix_sources(table, (1, 2, 3)).select(key).collect())
    assert mix_sources(documents.withColumn("source", documents["digest"])).count() == documents.count()
    assert mix_sources(no_documents.withColumn("source", documents["digest"])).count() == 0
