"""Customer segments: k-means over age, salary and buying."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators.transactions import SUM_MONEY
from weft.sources.writers import save

PART_ROWS = 100_000


def customer_measures(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """``id, age, salary, n_transactions, sum_total, measures`` of every customer.

    ``measures`` are the age (unknown ones count as the mean), the salary and the logarithms of the
    number and sum of purchases, each with mean 0 and standard deviation 1 (or 0 if all are equal).
    """
    bought = tx.groupBy(F.col("cust_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").cast(SUM_MONEY).alias("total"))
    rows = save(customers.select("id", "age", "salary").join(bought, "id", "left").select(
        "id", "age", "salary", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_transactions"),
        F.coalesce("total", F.lit(0)).cast(SUM_MONEY).alias("sum_total")), "customer-purchases")
    values = [F.col("age").cast("double"), F.col("salary").cast("double"), F.log1p("n_transactions"),
              F.log1p(F.col("sum_total").cast("double"))]
    means = rows.agg(*map(F.avg, values)).first()
    filled = [F.coalesce(value, F.lit(mean), F.lit(0.0)) for value, mean in zip(values, means)]
    spreads = rows.agg(*map(F.stddev_pop, filled)).first()
    scaled = [(value - mean) / spread if spread else F.lit(0.0)
              for value, mean, spread in zip(filled, means, spreads)]
    return rows.withColumn("measures", F.array(*scaled))


def customer_segments(customers: DataFrame, tx: DataFrame, k: int = 5, tries: int = 4) -> DataFrame:
    """``customer_measures`` with the ``segment`` (1 to ``k``) of each customer.

    The best of ``tries`` runs of k-means counts.  Customers are dealt and sorted by id first, so the same
    tables give the same segments however their rows are stored.
    """
    rows = customer_measures(customers, tx)
    parts = -(-rows.count() // PART_ROWS) or 1
    rows = save(rows.repartition(parts, "id").sortWithinPartitions("id").withColumn(
        "features", array_to_vector("measures")), "customer-measures")
    if rows.isEmpty():
        return rows.drop("features").withColumn("segment", F.lit(1))
    runs = [KMeans(k=k, seed=seed, maxIter=50).fit(rows) for seed in range(1, tries + 1)]
    best = min(runs, key=lambda run: (-len(run.clusterCenters()), run.summary.trainingCost))
    return best.transform(rows).withColumn("segment", F.col("prediction") + 1).drop("features", "prediction")


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Number of customers and mean age, salary and purchases of every segment."""
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("n_customers"), *[
        F.avg(c).alias(f"mean_{c}") for c in ("age", "salary", "n_transactions", "sum_total")])
