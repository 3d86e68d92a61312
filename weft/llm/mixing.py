"""Mixing the sources of a corpus to target weights.

Every source gets a target number of words.  Its documents are put in a random order that is
the same on every run, their sizes are summed up along that order, and the source is cut where
the sum meets the target.  A source whose target is larger than itself is repeated as a whole
before it is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.operators.groups import ordered_blocks
from weft.sources.writers import save

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of ``text``, parted by blanks and the control characters 9 to 13."""
    marks = F.regexp_replace(text, WORD, "x")
    return F.coalesce(F.char_length(F.translate(marks, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """``sources`` (``source, source_size``) with the ``target`` of each.

    In code point order, null last, the sources weigh ``weights``, over and over.  They share
    the total size by weight, but none gets more than ``most_repeats`` times its own size; what
    it can't take goes to the others by weight.

    In order of size over weight, the sources at their limit come first.  So the share of a
    unit of weight is what all sources before leave over, divided by the weight from here on.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * most_repeats
    weighed = sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    every, from_here = Window.partitionBy(), Window.orderBy(
        cap / F.col("weight"), F.col("source").asc_nulls_first()).rowsBetween(0, Window.unboundedFollowing)
    shares = weighed.select("source", "source_size", "weight", (
        (F.sum("source_size").over(every) - F.sum(cap).over(every) + F.sum(cap).over(from_here))
        / F.sum("weight").over(from_here)).alias("share"))
    return shares.select("source", "source_size", F.least(
        cap.cast("double"), F.col("weight") * F.max("share").over(every)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1,), most_repeats: int = 3, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document go into a mix as large as all ``docs`` together.

    The targets follow from ``weights`` and ``most_repeats`` (see ``source_targets``).  Returns
    one row per input row: ``doc_id, size`` (its words), ``source_size, target`` (of its source)
    and ``taken``, the words taken from it, repeats counted.  The words taken from a source add
    up to its target, rounded down; the document at the cut is taken in part.  Null and empty texts
    have no words; rows without a source form one.  Rows that repeat an id are documents of their
    own, and ``seed`` changes the order in which documents are chosen.
    """
    sized = save(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                             word_count(F.col(text_col)).alias("size")), "document-sizes")
    key = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "size")
    placed = ordered_blocks(sized.withColumn("key", key), "source", "key", "doc_id", job="mixing-order")
    parts = save(placed.groupBy("source", "block").agg(F.sum("size").alias("part")), "mixing-parts")
    targets = source_targets(parts.groupBy("source").agg(F.sum("part").alias("source_size")),
                             weights, most_repeats)
    before = parts.withColumn("before", F.sum("part").over(
        Window.partitionBy("source").orderBy("block")) - F.col("part"))
    s, t = before.alias("s"), targets.alias("t")
    starts = s.join(t, F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "block", "before", "source_size", "target")

    along = Window.partitionBy("block", "source").orderBy("key", "doc_id").rowsBetween(
        Window.unboundedPreceding, 0)
    p, s = placed.withColumn("upto", F.sum("size").over(along)).alias("p"), starts.alias("s")
    rows = p.join(s, (F.col("p.block") == F.col("s.block")) & F.col("p.source").eqNullSafe(F.col("s.source")))
    budget = F.floor("target")
    epochs = F.coalesce(F.call_function("div", budget, F.nullif("source_size", F.lit(0))), F.lit(0))
    last = budget - epochs * F.col("source_size") - (F.col("before") + F.col("upto") - F.col("size"))
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(last, F.col("size")))
    return rows.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
