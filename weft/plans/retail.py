"""Retail jobs over transactions and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.operators import transactions as tx_ops
from weft.operators.segments import customer_segments, segment_profiles
from weft.plans.common import RunFolder, load
from weft.sources.writers import write_delimited, write_table

TRANSACTIONS_AT_LEAST_SQL = """
SELECT * FROM transactions WHERE total >= 200.00
"""


def run_transactions_at_least(spark: SparkSession, folder: str, minimum="200.00") -> DataFrame:
    """Transactions with total at least ``minimum``."""
    (tx,) = load(spark, folder, "transactions")
    return tx_ops.transactions_at_least(tx, minimum)


TOTALS_BY_ITEM_COUNT_SQL = """
SELECT num_items, CAST(sum(total) AS DECIMAL(22,2)) AS sum_total,
       CAST(CAST(sum(total) AS DECIMAL(22,2)) AS DOUBLE) / count(*) AS avg_total,
       min(total) AS min_total, max(total) AS max_total
FROM transactions WHERE total >= 200.00 GROUP BY num_items
"""


def run_totals_by_item_count(spark: SparkSession, folder: str, minimum="200.00") -> DataFrame:
    """Sum, mean, min and max of totals per item count over totals >= 200."""
    (tx,) = load(spark, folder, "transactions")
    return tx_ops.totals_by_item_count(tx, minimum)


TRANSACTIONS_PER_CUSTOMER_SQL = """
SELECT cust_id, count(*) AS n FROM transactions WHERE total >= 200.00 GROUP BY cust_id
"""


def run_transactions_per_customer(spark: SparkSession, folder: str, minimum="200.00") -> DataFrame:
    """Transactions of at least ``minimum`` per customer id."""
    (tx,) = load(spark, folder, "transactions")
    return tx_ops.transactions_per_customer(tx, minimum)


LOW_VALUE_CUSTOMERS_SQL = """
WITH c AS (
  SELECT cust_id, count(*) FILTER (WHERE total >= 600.00) AS n_high, count(*) AS n_low
  FROM transactions WHERE total >= 200.00 GROUP BY cust_id)
SELECT cust_id, n_high, n_low FROM c WHERE n_high >= 1 AND n_high * 3 < n_low
"""


def run_low_value_customers(spark: SparkSession, folder: str, low="200.00", high="600.00",
                            factor: int = 3) -> DataFrame:
    """Customers whose purchases >= 600 are fewer than a third of those >= 200."""
    (tx,) = load(spark, folder, "transactions")
    return tx_ops.low_value_customers(tx, low, high, factor)


SPEND_BY_COUNTRY_SQL = """
SELECT c.country_code, count(*) AS n_transactions,
       CAST(sum(t.total) AS DECIMAL(22,2)) AS sum_total, count(DISTINCT t.cust_id) AS n_customers
FROM transactions t JOIN customers c ON c.id = t.cust_id
GROUP BY c.country_code
"""


def run_spend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, exact spend and buyers per customer country code."""
    tx, customers = load(spark, folder, "transactions", "customers")
    return tx_ops.spend_by_country(tx, customers)


TRANSACTION_WORKFLOW_SQL = LOW_VALUE_CUSTOMERS_SQL


def run_transaction_workflow(spark: SparkSession, folder: str,
                             out: RunFolder | None = None) -> DataFrame:
    """The six-step report, each step written as CSV with a header.

    T1 and T4 filter at 200 and 600, T2 gives statistics by item count over
    T1, T3 and T5 count per customer over T1 and T4, and T6 (returned) keeps
    customers with ``3 * T5 < T3``.  T1 is written once and the later steps
    read it back, so the transactions are scanned once.
    """
    (tx,) = load(spark, folder, "transactions")
    out = out or RunFolder(spark, "transaction_workflow")
    t1 = write_table(tx_ops.transactions_at_least(tx, "200.00"), out.path("t1_table"))
    write_delimited(t1, out.path("t1"), header=True)
    write_delimited(tx_ops.totals_by_item_count(t1, "200.00"), out.path("t2"), header=True)
    write_delimited(tx_ops.transactions_per_customer(t1, "200.00"), out.path("t3"), header=True)
    t4 = tx_ops.transactions_at_least(t1, "600.00")
    write_delimited(t4, out.path("t4"), header=True)
    write_delimited(tx_ops.transactions_per_customer(t4, "600.00"), out.path("t5"), header=True)
    t6 = write_table(tx_ops.low_value_customers(t1, "200.00", "600.00", 3), out.path("t6_table"))
    write_delimited(t6, out.path("t6"), header=True)
    return t6


CUSTOMER_SPEND_RANKING_SQL = """
WITH s AS (
  SELECT c.id, c.name, c.country_code, count(t.trans_id) AS n_transactions,
         CAST(coalesce(sum(t.total), 0) AS DECIMAL(22,2)) AS sum_total
  FROM customers c LEFT JOIN transactions t ON t.cust_id = c.id
  GROUP BY c.id, c.name, c.country_code)
SELECT *, rank() OVER (PARTITION BY country_code ORDER BY sum_total DESC) AS country_rank,
       CAST(sum_total AS DOUBLE)
         / nullif(CAST(sum(sum_total) OVER (PARTITION BY country_code) AS DOUBLE), 0)
         AS country_share
FROM s
"""


def run_customer_spend_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Customers ranked by spend within their country, with their share of its spend."""
    tx, customers = load(spark, folder, "transactions", "customers")
    return tx_ops.customer_spend_ranking(tx, customers)


def run_customer_segments(spark: SparkSession, folder: str, k: int = 5, out: RunFolder | None = None) -> DataFrame:
    """Customers in ``k`` segments by age, salary and buying; writes a profile of each segment."""
    out = out or RunFolder(spark, "customer_segments")
    found = write_table(customer_segments(*load(spark, folder, "customers", "transactions"), k), out.path("customers"))
    write_table(segment_profiles(found), out.path("segments"))
    return found.select("id", "segment", "n_transactions", "sum_total")
