"""From raw documents to training sequences: drop poor documents, then repeated lines, then
near copies, and pack what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.line_dedup import dedup_lines
from weft.llm.ngram_join import similar_documents
from weft.llm.packing import pack_documents
from weft.llm.quality import quality_score, train
from weft.llm.queries import byte_level_tokenizer
from weft.sources.tables import read_table
from weft.sources.writers import save


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least 0.5."""
    model = train(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those left without any text go."""
    emptied = (F.col("n_chars") > 0) & (F.col("text") == "")
    return dedup_lines(docs).where(~F.coalesce(emptied, F.lit(False))).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of documents with similar word 5-grams, the one with the smallest id.

    Documents without an id count as later than all others.  Of rows equal in id and text, one stays.
    """
    late = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 61))
    numbered = docs.withColumn("_number", F.coalesce("doc_id", late))
    found = save(similar_documents(numbered, id_col="_number").withColumnRenamed("doc_id", "_number"), "near-copies")
    copies = found.where("_number <> component_id").select("_number").distinct()
    kept = numbered.join(copies, "_number", "left_anti")
    repeated = found.groupBy("_number").count().where("count > 1").select("_number")
    if not repeated.isEmpty():
        once = kept.join(repeated, "_number", "left_semi").dropDuplicates(["_number", "text"])
        kept = kept.join(repeated, "_number", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 1024 tokens."""
    return pack_documents(docs, byte_level_tokenizer())


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``, each to what the one before kept."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
