"""Judging page URLs by a list of host and path rules.

Every listed entry sets bits in one block of a blocked Bloom filter.  A URL asks
for each entry that could cover it; the filter stops nearly all of these questions,
and an exact join with the list removes the false positives among the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.shared import bloom_blocks, maybe_listed
from weft.operators.groups import join_groups
from weft.sources.writers import save

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    part = "(?s)^.*?://([^/?#]*)([^?#]*)"
    return (F.translate(F.coalesce(F.regexp_extract(url, part, 1), F.lit("")), UPPER, LOWER),
            F.coalesce(F.regexp_extract(url, part, 2), F.lit("")))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The rule that decides each page and its verdict.

    ``rules`` has ``host, path, verdict``.  A rule covers its host and all subdomains
    if the URL's path starts with the rule's; of several, the longest one (host and path
    together, then the longer host) decides.  Returns one row per page: ``page_id, host,
    path, rule`` (host and path joined, null if none covers the page) and ``verdict``
    (``otherwise`` without a rule).  Null URLs and those without ``://`` have an empty
    host, which no rule covers.  Rules with a null or an empty host cover nothing.
    """
    listed = rules.where("host <> ''").select(
        F.translate("host", UPPER, LOWER).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"), "verdict").dropDuplicates(
            ["rule_host", "rule_path"])
    # Distinct path lengths: few, as no URL is longer than some thousand characters.
    entries = listed.select(F.length("rule_path").alias("n")).groupBy("n").count().collect()
    count = sum(row["count"] for row in entries)
    bloom = bloom_blocks(listed, ["rule_host", "rule_path"], count)

    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    places = rows.groupBy("host", "path").agg(F.count("*").alias("pages"))
    labels = F.split("host", r"\.")
    asked = places.where("host <> ''").select(
        "host", "path", "pages",
        F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
            F.slice(labels, i, F.size(labels)), "."))).alias("rule_host")
    ).withColumn("n", F.explode(F.array(*[F.lit(row["n"]) for row in entries]).cast("array<int>"))
                 ).where(F.length("path") >= F.col("n")).select(
        "host", "path", "pages", "rule_host",
        F.expr("substring(path, 1, n)").alias("rule_path"))
    possible = maybe_listed(asked, ["rule_host", "rule_path"], bloom, count)
    length = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    decided = save(
        possible.join(listed, ["rule_host", "rule_path"]).groupBy("host", "path").agg(
            F.first("pages").alias("pages"),
            F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"),
                     length).alias("found"))
        .select(F.to_json(F.struct("host", "path")).alias("place"), "pages", "found.rule",
                "found.verdict"), "judged-urls")
    total = decided.agg(F.sum("pages")).first()[0] or 0
    judged = join_groups(rows.withColumn("place", F.to_json(F.struct("host", "path"))),
                         decided, "place", "pages", total)
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
