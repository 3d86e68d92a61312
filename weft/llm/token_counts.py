"""Counting the tokens of texts under a unigram vocabulary.

A unigram tokenizer cuts a word into the pieces whose scores add up to the most.
Distinct words go into a trie.  A trie node holds the best score, and the number of
pieces, of the prefix that leads to it, so a prefix that many words share is worked out
once; the node where a word ends gives that word's count.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.byte_bpe import byte_letters, ship_file

WORD_START = "▁"
LONG_WORD = 1000


class PieceTrie:
    """Best-path token counts of words, shared by prefix.

    ``scores`` maps pieces to log-probabilities.  A character that no piece covers is one
    token per UTF-8 byte, at ``byte_score`` each.  Equal totals go to the cut whose last
    piece is longer.  When the trie passes ``max_nodes``, it starts anew.  Words of more than
    ``LONG_WORD`` characters are worked out on their own and leave no nodes.
    """

    def __init__(self, scores: dict[str, float], byte_score: float, max_nodes: int = 800_000):
        self.byte_score, self.max_nodes = byte_score, max_nodes
        self.longest = max(map(len, scores), default=0)
        # Beginnings of pieces have an entry too, without a score.
        self.scores = dict.fromkeys((piece[:end] for piece in scores for end in range(1, len(piece))), -math.inf)
        self.scores.update(scores)
        self._start()

    def _start(self) -> None:
        self.next: dict[tuple[int, str], int] = {}  # (node, character) -> node
        self.best, self.pieces = [0.0], [0]
        self.open: list[tuple[int, ...]] = [()]  # how far back pieces start that may go on here
        self.counts: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Number of tokens of ``word``."""
        known = self.counts.get(word)
        if known is None:
            if len(word) > LONG_WORD:
                return self._count_alone(word)
            if len(self.best) > self.max_nodes:
                self._start()
            known = self.counts[word] = self._insert(word)
        return known

    def _insert(self, word: str) -> int:
        path, step, scores, best = [0], self.next, self.scores, self.best
        for end, char in enumerate(word, 1):
            node = step.get((path[-1], char))
            if node is None:
                size = 1 if char < "\x80" else len(char.encode("utf-8", "replace"))
                top = best[path[-1]] + size * self.byte_score
                pieces = self.pieces[path[-1]] + size
                going_on = []
                for start in (end - 1, *self.open[path[-1]]):  # shorter pieces first
                    score = scores.get(word[start:end])
                    if score is not None:
                        going_on.append(start)
                        if best[path[start]] + score >= top and score > -math.inf:
                            top = best[path[start]] + score
                            pieces = self.pieces[path[start]] + 1
                node = step[path[-1], char] = len(best)
                best.append(top)
                self.pieces.append(pieces)
                self.open.append(tuple(going_on))
            path.append(node)
        return self.pieces[path[-1]]

    def _count_alone(self, word: str) -> int:
        """The same for one word, keeping only the places where a piece starts that may go on."""
        here, going_on = (0.0, 0), []
        for end, char in enumerate(word, 1):
            size = len(char.encode("utf-8", "replace"))
            top, pieces, still = here[0] + size * self.byte_score, here[1] + size, []
            for start, before, tokens in [(end - 1, *here), *going_on]:
                score = self.scores.get(word[start:end])
                if score is not None:
                    still.append((start, before, tokens))
                    if before + score >= top and score > -math.inf:
                        top, pieces = before + score, tokens + 1
            here, going_on = (top, pieces), still
        return here[1]


def piece_scores(definition: str) -> dict[str, float]:
    """Unigram scores for the pieces of a byte-level vocabulary (a tokenizer JSON text).

    Vocabularies list frequent pieces first, so a piece's probability is taken to fall
    with its place (Zipf's law).  Pieces that aren't whole characters are left out.
    """
    vocab, letters = json.loads(definition)["model"]["vocab"], byte_letters()
    total = math.log(sum(1 / (place + 1) for place in range(len(vocab))))
    scores: dict[str, float] = {}
    for place, token in enumerate(sorted(vocab, key=vocab.get)):
        if not all(c in letters for c in token):
            continue
        try:
            piece = bytes(letters[c] for c in token).decode()
        except UnicodeDecodeError:
            continue
        scores.setdefault(piece.replace(" ", WORD_START), -math.log(place + 1) - total)
    return scores


_loaded: dict[str, PieceTrie] = {}


def _trie(name: str) -> PieceTrie:
    """This Python worker's trie, kept for its later tasks."""
    if name not in _loaded:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            scores = piece_scores(file.read())
        _loaded[name] = PieceTrie(scores, byte_score=min(scores.values()) - 1)
    return _loaded[name]


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every text, one row per input row.

    Words are what white space parts; each is cut with the mark of a word's start before
    it.  Null and empty texts have no words and no tokens.
    """
    name = ship_file(docs, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(name)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                found = text.as_py().split()
                words.append(len(found))
                tokens.append(sum(trie.count(WORD_START + word) for word in found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    texts = docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit("")))
    return texts.mapInArrow(run, "doc_id long, n_words long, n_tokens long")
