"""Deduplication and similarity joins against brute force on small rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from weft.llm.exact_dedup import PatriciaTrie, exact_duplicates
from weft.llm.line_dedup import dedup_lines
from weft.llm.ngram_join import similar_documents
from weft.llm.vector_dedup import DIRECTIONS, _directions, close_pairs, near_vectors
from weft.operators.groups import components


def _reach(ids, links):
    """Smallest id reachable from each id."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_components(spark):
    pick = random.Random(4)
    links = [(pick.randrange(200), pick.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 340)]
    edges = spark.createDataFrame(links, "a long, b long")
    got = {r["id"]: r["component_id"] for r in components(edges).collect()}
    low = _reach({x for link in links for x in link}, links)
    assert got == {i: r for i, r in low.items() if i != r}
    assert components(edges.where("false")).count() == 0


def test_trie_spills_and_keeps_every_text():
    pick, want = random.Random(5), defaultdict(list)
    trie = PatriciaTrie(max_bytes=300, largest=True)
    for i in range(3000):
        text = bytes(pick.choice(b"ab") for _ in range(pick.randint(0, 9))) * pick.randint(1, 3)
        want[text].append(i)
        trie.insert(text, i, 1)
    got = {text: (owner, copies) for text, owner, copies in trie.items()}
    assert got == {text: (max(ids), len(ids)) for text, ids in want.items()}


def test_exact_duplicates(documents, no_documents):
    rows = exact_duplicates(documents).collect()
    assert len(rows) == documents.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[0]["keep_id"] == 1 and by_id[0]["group_size"] == 2 and not by_id[0]["kept"]
    assert by_id[5]["keep_id"] == 7 and by_id[7]["kept"]
    assert by_id[3]["kept"] and by_id[3]["group_size"] == 3 and not by_id[None]["kept"]
    smallest = {r["doc_id"]: r["keep_id"] for r in exact_duplicates(documents, keep="smallest").collect()}
    assert smallest[7] == 5
    assert exact_duplicates(no_documents).count() == 0


def test_dedup_lines(spark, documents, no_documents):
    base = "a line that is long enough to count"
    texts = ["head\n" + base, "head\n" + base + "\nown words of the second text", base + "!\nhead",
             base[:9] + base[10:] + "\nthe end of the fourth text", base.upper(), base + "\n" + base, None, ""]
    rows = [(i, i, text) for i, text in enumerate(texts)]
    got = {r["doc_id"]: r["text"] for r in dedup_lines(
        spark.createDataFrame(rows, "place long, doc_id long, text string")).collect()}
    assert got == {0: texts[0], 1: "head\nown words of the second text", 2: "head",
                   3: "the end of the fourth text", 4: base.upper(), 5: "", 6: None, 7: ""}
    out = dedup_lines(documents)
    assert out.columns == documents.columns and out.count() == documents.count()
    assert dedup_lines(no_documents).count() == 0


def _within_one_word(a: list[str], b: list[str]) -> bool:
    """Whether replacing, adding or leaving out one word makes the two equal."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1:
        return False
    return any(short[:i] + short[i + len(short) + 1 - len(long):] == long[:i] + long[i + 1:] for i in range(len(long)))


def test_near_lines_against_every_pair(spark):
    # Made-up log lines: templates with changing dates and counts, words added, lost and moved.
    pick, lines = random.Random(9), []
    for i in range(900):
        words = [*"report of the night shift for hall".split(), str(i % 3), f"on 2024-05-{pick.randint(1, 28):02}",
                 *("all machines ran without a stop".split() if i % 4 else ["idle"])]
        words = " ".join(words).split(" ")
        for _ in range(pick.choice([0, 0, 1, 2])):
            at = pick.randrange(len(words))
            words[at:at + pick.randint(0, 1)] = pick.choice([[], ["maybe"], ["very", "loud"], [""]])
        lines.append(" ".join(words))
    docs = [(i, "\n".join(lines[3 * i:3 * i + 3])) for i in range(300)]
    want, seen = {}, []
    for i, text in docs:
        kept = []
        for line in text.split("\n"):
            words = line.split(" ")
            same = any(line == other for other in seen)
            near = any(len(words) >= 8 <= len(o.split(" ")) and _within_one_word(words, o.split(" ")) for o in seen)
            if len(line) < 20 or not (same or near):
                kept.append(line)
            seen.append(line)
        want[i] = "\n".join(kept)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in dedup_lines(table).collect()} == want
    assert sum(map(bool, want.values())) > 20


def test_similar_documents(spark, documents, no_documents):
    pick = random.Random(6)
    base = [[f"v{pick.randrange(500)}" for _ in range(80)] for _ in range(6)]
    texts = []
    for i in range(90):
        words = list(base[i % 6])
        for _ in range(i % 4):
            words[pick.randrange(80)] = f"n{i}"
        texts.append(" ".join(words))
    texts += ["Only four words here", "only  FOUR\nwords here", "four", "", None]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        grams = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
        sets.append(grams or ({tuple(words)} if words else set()))
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low = _reach(range(len(texts)), links)
    rows = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == \
        {i: (len(sets[i]), low[i]) for i in low}
    odd = {r["doc_id"]: r["component_id"] for r in similar_documents(documents).collect()}
    assert odd[6] == odd[7] == 5 and odd[0] == 0 and odd[8] == 8 and odd[None] is None
    assert similar_documents(documents).count() == documents.count()
    assert similar_documents(no_documents).count() == 0


def test_documents_that_share_passages_in_a_chain(spark):
    # Made-up: each text is two of three passages of the next; then some near copies of text 50.
    pick = random.Random(10)
    passages = [" ".join(f"p{pick.randrange(9000)}" for _ in range(40)) for _ in range(303)]
    texts = [" ".join(passages[i:i + 3]) for i in range(300)]
    texts += [texts[50].replace("p", "q", i % 4) + " end" * i for i in range(1, 9)]
    rows = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i if i < 300 else 50 for i in range(308)}


def test_near_vectors(spark):
    pick = np.random.default_rng(7)
    base = pick.standard_normal((8, 16))
    vectors = [(base[i % 8] + pick.standard_normal(16) * 0.06 * (i % 3)).tolist() for i in range(160)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [None] + [1.0] * 15, 1), (203, vectors[0], None),
             (204, [float("nan")] * 16, 0), (205, [1.0], 0), (206, [], 0)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.98
    links = [(a, b) for a in range(160) for b in range(a) if close[a, b] and a % 2 == b % 2]
    low, count = _reach(range(160), links), defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in near_vectors(table).collect()}
    assert len(got) == len(rows)
    for i in got:
        want = (count[i], low.get(i, i), low.get(i, i) == i)
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == want
    assert near_vectors(table.where("false")).count() == 0


def test_close_pairs_of_many_groups_at_once():
    pick = np.random.default_rng(3)
    vectors = pick.standard_normal((300, 16))
    vectors[::3] = vectors[1::3] + pick.standard_normal((100, 16)) * 0.2
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    groups = np.sort(np.append(np.arange(20), pick.integers(0, 20, 280)))
    places = vectors @ _directions(16, DIRECTIONS, 3)
    want = {(a, b) for b in range(300) for a in range(b) if groups[a] == groups[b]
            and (abs(places[a] - places[b]) <= 0.5).sum() >= 20}
    assert want and set(zip(*(side.tolist() for side in close_pairs(vectors, groups, 0.5, 20)))) == want
