"""Global row numbering without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Number the rows of ``df`` from 1 in ``order`` (which must be a total order).

    An unpartitioned ``row_number`` window would move every row into one
    task.  Instead the rows are range-partitioned by the sort, each sorted
    partition numbers its own rows, and a per-partition offset (one count per
    partition, a tiny table) is added.  The sorted data is checkpointed so
    both passes see the same partitions.
    """
    from weft.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    sorted_df = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())).checkpoint(eager=True)
    local = sorted_df.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("int"))
            .drop("_pid", "_rn", "_off"))
