"""Retail transaction reports: threshold filters, statistics per item count,
per-customer counts, low-value customers and spend per country.

Money stays ``decimal(12,2)`` throughout, so sums are exact and independent
of row order; thresholds are compared as decimals (199.99 < 200.00).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.operators.groups import join_groups, ordered_blocks
from weft.sources.writers import save

MONEY = "decimal(12,2)"
SUM_MONEY = "decimal(22,2)"


def money(value) -> F.Column:
    """A decimal(12,2) literal from a number or text."""
    return F.lit(Decimal(str(value))).cast(MONEY)


def transactions_at_least(tx: DataFrame, minimum="200.00") -> DataFrame:
    """Rows with ``total >= minimum``; a filter the Parquet scan can push down."""
    return tx.where(F.col("total") >= money(minimum))


def totals_by_item_count(tx: DataFrame, minimum="200.00") -> DataFrame:
    """Sum, mean, min and max of totals per ``num_items`` over rows >= minimum.

    The mean is the exact decimal sum divided by the row count, in double.
    """
    kept = transactions_at_least(tx, minimum)
    stats = kept.groupBy("num_items").agg(
        F.sum("total").cast(SUM_MONEY).alias("sum_total"),
        F.count(F.lit(1)).alias("_n"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"))
    return stats.select("num_items", "sum_total",
                        (F.col("sum_total").cast("double") / F.col("_n")).alias("avg_total"),
                        "min_total", "max_total")


def transactions_per_customer(tx: DataFrame, minimum="200.00") -> DataFrame:
    """Number of rows with ``total >= minimum`` per ``cust_id`` (dangling ids kept)."""
    return (transactions_at_least(tx, minimum).groupBy("cust_id")
            .agg(F.count(F.lit(1)).alias("n")))


def low_value_customers(tx: DataFrame, low="200.00", high="600.00", factor: int = 3) -> DataFrame:
    """Customers with a purchase >= ``high`` whose such purchases times
    ``factor`` are fewer than their purchases >= ``low``.

    Both counts come from one scan and one aggregation keyed on ``cust_id``
    (the inner join of the two per-customer counts becomes ``n_high >= 1``).
    """
    kept = transactions_at_least(tx, low)
    counts = kept.groupBy("cust_id").agg(
        F.count_if(F.col("total") >= money(high)).alias("n_high"),
        F.count(F.lit(1)).alias("n_low"))
    return (counts.where((F.col("n_high") >= 1) & (F.col("n_high") * factor < F.col("n_low")))
            .select("cust_id", "n_high", "n_low"))


def spend_by_country(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions, exact spend and distinct buyers per customer country code.

    Transactions are first reduced to one row per customer, so the join with
    customers is one-to-one and a very active buyer never skews it.
    """
    per_customer = tx.groupBy(F.col("cust_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("s"))
    joined = per_customer.join(customers.select("id", "country_code"), "id", "inner")
    return joined.groupBy("country_code").agg(
        F.sum("n").alias("n_transactions"),
        F.sum("s").cast(SUM_MONEY).alias("sum_total"),
        F.count(F.lit(1)).alias("n_customers"))


def customer_spend_ranking(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer's spend, its rank within the country and its share of the country's spend.

    Equal sums share a rank; customers without purchases have spent 0.00.  Ranks are found for
    the distinct sums of a country, cut into blocks, so no task orders a whole country.
    """
    per_customer = tx.groupBy(F.col("cust_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").cast(SUM_MONEY).alias("s"))
    spend = save(customers.select("id", "name", "country_code").join(per_customer, "id", "left").select(
        "id", "name", "country_code", F.coalesce("n", F.lit(0).cast("bigint")).alias("n_transactions"),
        F.coalesce("s", F.lit(0).cast(SUM_MONEY)).alias("sum_total")).withColumn(
        "place", F.concat_ws(" ", "sum_total", "country_code")), "customer-spend")

    sums = ordered_blocks(spend.groupBy("place", "country_code", "sum_total").agg(
        F.count(F.lit(1)).alias("customers")), "country_code", F.desc("sum_total"), job="country-sums")
    earlier = Window.partitionBy("country_code").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = sums.groupBy("country_code", "block").agg(
        F.sum("customers").alias("n"),
        F.sum(F.col("sum_total") * F.col("customers")).alias("spent")).select(
        F.col("country_code").alias("country"), F.col("block").alias("own"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("above"),
        F.sum("spent").over(Window.partitionBy("country_code")).alias("country_total"))
    higher = Window.partitionBy("country_code", "block").orderBy(F.desc("sum_total")).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = sums.withColumn("higher", F.coalesce(F.sum("customers").over(higher), F.lit(0))).join(
        blocks, F.col("country_code").eqNullSafe(F.col("country")) & (F.col("block") == F.col("own"))
    ).select("place", "customers", (F.col("above") + F.col("higher") + 1).alias("country_rank"),
             "country_total")
    return join_groups(spend, ranks, "place", "customers", spend.count()).select(
        "id", "name", "country_code", "n_transactions", "sum_total", "country_rank",
        F.when(F.col("country_total") != 0, F.col("sum_total").cast("double")
               / F.col("country_total").cast("double")).alias("country_share"))
