"""Visit sessions: a visitor's visits split wherever the pause exceeds ``gap``.

The split is done in two reductions that keep every step distributed:

1. Visits are folded into *cells* ``[c, c + gap)`` of access time per
   visitor (``visit_cells``).  Two visits in one cell are less than ``gap``
   apart, so a cell never straddles a session boundary; the fold is a plain
   aggregation (min, max, count) that map-side partial aggregation shrinks
   even for a visitor holding a large share of the log.
2. Cells are chained into sessions (``sessions_from_cells``).  A cell starts a
   session when the previous occupied cell of the same visitor ended more
   than ``gap`` earlier.  "Previous cell" is found inside *blocks* of
   ``block`` cells with a window per ``(visitor, block)``, and across blocks
   with a window over one summary row per block, so no task ever orders more
   than ``block`` cells or one visitor's block summaries, however many
   visits that visitor has.  Session numbers are a running count of starts,
   again within blocks plus a per-block prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.sources.writers import save

BLOCK_CELLS = 4096


def floor_to(value: Column, width: int) -> Column:
    """``floor(value / width) * width`` in exact integer arithmetic (any sign)."""
    w = F.lit(int(width)).cast("bigint")
    return (value - F.pmod(value, w)).cast("bigint")


def visit_cells(visits: DataFrame, gap: int, user: str = "by_who",
                time: str = "access_time") -> DataFrame:
    """``user, cell, lo, hi, n``: visits per ``gap``-wide time cell of each user."""
    return (visits.groupBy(F.col(user).alias("by_who"),
                           floor_to(F.col(time), gap).alias("cell"))
            .agg(F.min(time).alias("lo"), F.max(time).alias("hi"),
                 F.count(F.lit(1)).alias("n")))


def sessions_from_cells(cells: DataFrame, gap: int, block: int = BLOCK_CELLS) -> DataFrame:
    """``by_who, session_start, session_end, n_visits`` from one row per occupied cell."""
    c = cells.withColumn("blk", floor_to(F.col("cell"), gap * block))
    in_block = Window.partitionBy("by_who", "blk").orderBy("lo")
    blocks_w = Window.partitionBy("by_who").orderBy("blk")

    c = c.withColumn("prev_in", F.lag("hi").over(in_block))
    blocks = (c.groupBy("by_who", "blk").agg(F.max("hi").alias("blk_hi"))
              .withColumn("prev_blk_hi", F.lag("blk_hi").over(blocks_w))
              .select("by_who", "blk", "prev_blk_hi"))
    prev = F.coalesce(F.col("prev_in"), F.col("prev_blk_hi"))
    c = (c.join(blocks, ["by_who", "blk"])
         .withColumn("is_start", (prev.isNull() | (F.col("lo") - prev > F.lit(gap))).cast("int")))

    starts = (c.groupBy("by_who", "blk").agg(F.sum("is_start").alias("blk_starts"))
              .withColumn("before", F.coalesce(
                  F.sum("blk_starts").over(blocks_w.rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)))
              .select("by_who", "blk", "before"))
    numbered = (c.join(starts, ["by_who", "blk"])
                .withColumn("session_no", F.col("before") + F.sum("is_start").over(
                    in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy("by_who", "session_no")
            .agg(F.min("lo").alias("session_start"), F.max("hi").alias("session_end"),
                 F.sum("n").cast("bigint").alias("n_visits"))
            .select("by_who", "session_start", "session_end", "n_visits"))


def user_sessions(visits: DataFrame, gap: int = 1000) -> DataFrame:
    """Sessions of every visitor over a table of unique visits."""
    return sessions_from_cells(visit_cells(visits, gap), gap)


def visitor_retention(log: DataFrame, length: int) -> DataFrame:
    """``cohort, period, n_visitors, n_active, retention``: who comes back in later periods.

    Time is cut into periods of ``length``.  The visitors whose first visit falls in a period are
    its cohort.  Each cohort has a row for every period from its own to the last one of the log.
    """
    period = F.floor(F.col("access_time") / length)
    seen = log.select("by_who", period.alias("period")).dropna().groupBy("by_who").agg(
        F.min("period").alias("cohort"), F.collect_set("period").alias("periods"))
    active = save(seen.select("cohort", F.explode("periods").alias("period")).groupBy("cohort", "period").agg(
        F.count(F.lit(1)).alias("n_active")), "active-visitors")
    sizes = active.where("cohort = period").select("cohort", F.col("n_active").alias("n_visitors"))
    every = F.sequence("cohort", active.agg(F.max("period")).scalar())
    return sizes.withColumn("period", F.explode(every)).join(active, ["cohort", "period"], "left").fillna(
        0, ["n_active"]).select("cohort", "period", "n_visitors", "n_active",
                                (F.col("n_active") / F.col("n_visitors")).alias("retention"))
