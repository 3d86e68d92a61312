"""Work on groups of very uneven size: joins, connected components, and orders cut into
even ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.sources.writers import save

# A group with more than 1/HOT_PARTS of all rows is joined by broadcast.  Group
# sizes add up to the number of rows, so there are fewer than HOT_PARTS of them.
HOT_PARTS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` left-joined with ``groups`` on ``key``, however uneven the groups.

    ``groups`` has one row per key, with the number of ``rows`` that carry it in
    ``size``; ``total`` is the number of rows.  Groups above ``total / HOT_PARTS``
    rows are broadcast (fewer than ``HOT_PARTS`` exist); their rows then get a
    join key of their own, so the shuffle of the others is even.
    """
    values = [c for c in groups.columns if c != key]
    hot = F.col(size) * HOT_PARTS > total
    large = groups.where(hot).select(F.col(key).alias("_hot_key"),
                                     F.struct(*values).alias("_hot"))
    rest = groups.where(~hot).select(F.col(key).cast("string").alias("_key"),
                                     F.struct(*values).alias("_group"))
    spread = F.concat(F.lit("spread "), F.xxhash64(*rows.columns).cast("string"))
    joined = (rows.join(F.broadcast(large), rows[key] == large["_hot_key"], "left")
              .withColumn("_key", F.when(F.col("_hot_key").isNull() & F.col(key).isNotNull(),
                                         F.col(key).cast("string")).otherwise(spread))
              .join(rest, "_key", "left"))
    return joined.select(*[F.col(c) for c in rows.columns],
                         *[F.coalesce(F.col("_hot")[c], F.col("_group")[c]).alias(c)
                           for c in values])


def ordered_blocks(df: DataFrame, *order: str | Column, job: str = "ordered") -> DataFrame:
    """``df``, saved, with its place in the given order cut into ranges of about equal size.

    The new column ``block`` numbers the ranges upwards.  Rows equal in ``order`` share one.
    Ordered work can then run on each block, with one summary row per block to link them.
    """
    return save(df.repartitionByRange(*order).withColumn("block", F.spark_partition_id()), job)


def components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Connected components of the graph with ``edges`` (a long, b long).

    Returns ``id, component_id`` for every vertex that is not the smallest of its
    component; ``component_id`` is that smallest vertex.  Each round hangs every
    vertex's larger neighbours, then its smaller ones, on the smallest neighbour
    (star contraction), which needs a number of rounds logarithmic in the number
    of vertices and never adds edges.  Empty input gives an empty result.
    """
    stars = save(_downward(edges), job)
    state = _fingerprint(stars)
    while state[0]:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = save(_downward(_hang(both, F.col("b") > F.col("a"))), job)
        lowest = stars.groupBy("a").agg(F.min("b").alias("b"))
        stars = save(_downward(lowest.union(_hang(stars, F.col("b") > F.col("low")))), job)
        previous, state = state, _fingerprint(stars)
        if state == previous:
            break
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id"))


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller end, loops left out."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _hang(both: DataFrame, which: Column) -> DataFrame:
    """Join the neighbours chosen by ``which`` to the smallest of {vertex, its neighbours}.

    A vertex with many neighbours is spread over all tasks.
    """
    lowest = both.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("neighbours")).select(
        "a", F.least("a", "low").alias("low"), "neighbours")
    return join_groups(both, lowest, "a", "neighbours", both.count()).where(which).select(
        F.col("b").alias("a"), F.col("low").alias("b"))


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]
