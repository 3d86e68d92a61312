"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.byte_bpe import encode_documents, with_digests
from weft.llm.exact_dedup import exact_duplicates
from weft.llm.licences import KNOWN_LICENCES, known_digests, scan_licences
from weft.llm.line_dedup import dedup_lines
from weft.llm.mixing import mix_sources
from weft.llm.ngram_join import similar_documents
from weft.llm.packing import pack_documents
from weft.llm.quality import score_documents, train
from weft.llm.token_counts import count_tokens
from weft.llm.url_filter import judge_urls
from weft.llm.vector_dedup import near_vectors
from weft.llm.whitening import whiten
from weft.sources.tables import read_table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def byte_level_tokenizer() -> str:
    """The byte-level BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), byte_level_tokenizer())


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"), byte_level_tokenizer())


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays: the one with the largest id."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """For every page, whether the URL rules allow it and which rule decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)


def run_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return with_digests(encode_documents(read_table(spark, folder, "documents"),
                                         byte_level_tokenizer()))


def run_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in every document."""
    return scan_licences(read_table(spark, folder, "documents"),
                         F.broadcast(known_digests(spark, KNOWN_LICENCES)))


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 5-word shingles are at least 75% alike."""
    return similar_documents(read_table(spark, folder, "documents"))


def run_vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of the same label whose cosine is at least 0.98, with their groups."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one, exactly or nearly."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, train(docs, read_table(spark, folder, "labels")))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document in a mix in which the sources weigh 1, 2, 3 by turns."""
    return mix_sources(read_table(spark, folder, "documents"), (1, 2, 3))


def run_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four main components, one row per component, with its squared
    distance from the mean (times the number of vectors; null where it exceeds a long)."""
    white = whiten(read_table(spark, folder, "embeddings"))
    return white.select("vec_id", "x", "sums", "n", "explained", "identity_error", F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n",
        F.expr("""aggregate(zip_with(x, sums, (c, s) -> try_subtract(try_multiply(n, c), s)), 0L,
                  (total, d) -> try_add(total, try_multiply(d, d)))""").alias("deviation"),
        F.col("col").alias("whitened"), F.get("explained", F.col("pos")).alias("explained"), "identity_error")
