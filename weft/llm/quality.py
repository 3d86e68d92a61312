"""Text quality scores learnt from trusted good documents and unlabelled web text.

Only good documents are trusted as examples; everything else is a mix of good and bad.
With an estimate of the share of good documents (the class prior), the risk of a classifier
on bad documents follows from the other two, and is kept from falling below zero, which is
where a classifier starts to fit noise (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIRS = 256  # buckets for pairs of neighbouring bytes
STATISTICS = 10
FEATURES = 256 + PAIRS + STATISTICS


def features(text: bytes) -> np.ndarray:
    """What a text looks like as a whole: frequencies of bytes and byte pairs (square roots, so
    that rare ones count), its length, word lengths, and how much of it repeats."""
    out = np.zeros(FEATURES, np.float32)
    if not text:
        return out
    data = np.frombuffer(text, np.uint8)
    out[:256] = np.sqrt(np.bincount(data, minlength=256) / len(data))
    pairs = (data[:-1].astype(np.uint32) * 40503 + data[1:] * np.uint32(9973)) >> 3 & (PAIRS - 1)
    out[256:-STATISTICS] = np.sqrt(np.bincount(pairs, minlength=PAIRS) / len(data))
    words, lines = text.split(), text.split(b"\n")
    count = len(words) + 1
    upper = np.count_nonzero((data >= 65) & (data <= 90))
    marks = np.count_nonzero((data >= 33) & (data <= 64) | (data >= 91) & (data <= 96)
                             | (data >= 123) & (data <= 126))
    out[-STATISTICS:] = (
        np.log(len(data)) / 10, 1 / count, min(len(data) / count, 100) / 20,
        len(set(words)) / count, len(set(lines)) / len(lines),
        sum(map(bytes.__eq__, words, words[1:])) / count, np.sqrt(upper / len(data)),
        np.sqrt(marks / len(data)), min(marks / count, 3), min(upper / count, 3))
    return out


@dataclass
class QualityModel:
    """A logistic model of ``features``; ``prior`` is the share of good documents it assumes."""

    weights: np.ndarray
    bias: float
    center: np.ndarray
    scale: np.ndarray
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each row of features is of a good document."""
        return _sigmoid((rows - self.center) / self.scale @ self.weights + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000,
        rate: float = 0.02, decay: float = 1e-4, batch: int = 1024, seed: int = 7) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss by Adam.

    ``good`` and ``unlabelled`` are rows of features.  When a batch's estimated risk on bad
    documents is negative, the step goes the other way for that part.
    """
    center, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    good, unlabelled = (good - center) / scale, (unlabelled - center) / scale
    pick = np.random.default_rng(seed)
    weights = np.zeros(good.shape[1] + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p = good[pick.integers(len(good), size=batch)]
        u = unlabelled[pick.integers(len(unlabelled), size=batch)]
        at_p, at_u = p @ weights[:-1] + weights[-1], u @ weights[:-1] + weights[-1]
        # Mean slope and value of the losses log(1 + e^-x) for good and log(1 + e^x) for bad.
        bad_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        up, down = _sigmoid(at_u) / batch, prior * _sigmoid(at_p) / batch
        if bad_risk >= 0:
            slope_u, slope_p = up, -prior * _sigmoid(-at_p) / batch - down
        else:
            slope_u, slope_p = -up, down
        slope = np.append(u.T @ slope_u + p.T @ slope_p, slope_u.sum() + slope_p.sum())
        slope[:-1] += decay * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= rate * (1 - step / (steps + 1)) * (first / (1 - 0.9**step)) / (
            np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(weights[:-1], weights[-1], center, scale, prior)


def is_held_out(id_: Column) -> Column:
    """A third of all ids, whose labels are never learnt from."""
    return F.coalesce(F.crc32(id_.cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most_good: int = 8_000, most_unlabelled: int = 12_000
          ) -> QualityModel | None:
    """Fit a model on a bounded sample of ``docs`` that aren't held out.

    The examples are up to ``most_good`` documents labelled 1 and up to ``most_unlabelled`` of
    all documents, both chosen by a hash of the id.  The class prior is the share of 1 among
    all labels that aren't held out.  Without a document of either kind there is no model.
    """
    known = labels.where(F.col(label_col).isNotNull() & ~is_held_out(F.col(id_col)))
    prior = known.agg(F.avg(F.col(label_col).cast("double"))).first()[0]

    def some(ids: DataFrame, most: int, good: bool) -> DataFrame:
        ids = ids.select(F.col(id_col).alias("_id")).where("_id IS NOT NULL")
        return ids.orderBy(F.xxhash64("_id"), "_id").limit(most).distinct().withColumn("good", F.lit(good))

    chosen = some(known.where(F.col(label_col) == 1), most_good, True).union(
        some(docs.where(~is_held_out(F.col(id_col))), most_unlabelled, False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py().encode()).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())],
                                             ["good", "row"])

    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "_id").select("good", "text").mapInArrow(run, "good boolean, row binary")
    examples: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for row in rows.toLocalIterator():
        examples[row["good"]].append(np.frombuffer(row["row"], np.float32))
    if not examples[True] or not examples[False]:
        return None
    return fit(np.stack(examples[True]), np.stack(examples[False]), prior)


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Score from 0 to 1 of each whole text, higher for better; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.score(np.stack([features(t.encode()) for t in texts.iloc[i:i + 1000]]))
                 for i in range(0, len(texts), 1000)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` (1 from a score of 0.5), one row per document.

    Null texts count as empty; a document without an id isn't held out.
    """
    return docs.select(F.col(id_col).alias("doc_id"), is_held_out(F.col(id_col)).alias("held_out"),
                       quality_score(F.col(text_col), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
