"""The pipeline from raw documents to training sequences, end to end on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def _prose(pick: random.Random, count: int) -> str:
    return " ".join("".join(pick.choice("abdeilnorst") for _ in range(pick.randint(2, 9))) for _ in range(count))


def test_near_copies_and_repeated_rows(spark):
    pick = random.Random(11)
    one, two, three = (_prose(pick, 90) for _ in range(3))
    rows = [(4, one, "x"), (2, one + " end", "x"), (9, two, "x"), (9, two, "x"), (9, three, "x"),
            (None, one + " more", "x"), (None, "alone", "x"), (None, "alone", "x"), (12, None, "x"), (13, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, spark.createDataFrame(
        [rows[1], rows[2], rows[4], rows[6], rows[8], rows[9]], docs.schema).collect()))


def test_whole_pipeline(spark, tmp_path, tokenizer_file):
    pick = random.Random(12)
    good = [_prose(pick, 120) for _ in range(300)]
    poor = [" ".join(["$$$ buy", str(i)] * 60) for i in range(100)]
    texts = [*good, *poor, good[0], good[1] + " end"]
    docs = [(i, text, "en", "s", len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 300), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed <= set(range(300)) and len(packed) >= 290
