"""Approximate summaries that stay cheap over the whole store.

Sketch aggregates (HyperLogLog++, Greenwald-Khanna quantiles) merge partial
states across tasks, so a hot customer never forces its rows into one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.functions.labels import amount_is_number, is_valid_label
from txlens.functions.times import month_text, valid_time
from txlens.sources.tables import read_transactions

# Relative standard deviation of the distinct-count sketch (1%: far inside a 5% bound).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_customers_per_month(transactions: DataFrame) -> DataFrame:
    """Exact rows and approximate distinct customers (HyperLogLog++) per month."""
    rows = transactions.select(month_text(valid_time("tx_datetime")).alias("tx_month"), "customer_id").where(
        F.col("tx_month").isNotNull() & F.col("customer_id").isNotNull()
    )
    return rows.groupBy("tx_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("n_customers"),
    )


def amount_quantiles_by_label(transactions: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile amounts per valid label."""
    rows = transactions.where(is_valid_label() & amount_is_number())
    q = F.percentile_approx("tx_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rows.groupBy("tx_fraud").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("tx_fraud", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_customers(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all rows with a customer.

    Counts per customer come from a partial aggregate (exact); the total is a
    scalar subquery, so no per-customer row is gathered in one place.
    """
    rows = transactions.where(F.col("customer_id").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_tx"))
    # n_tx / total >= min_share, compared exactly in integers.
    share = Fraction(min_share).limit_denominator(1_000_000)
    return counts.where(F.col("n_tx") * share.denominator >= total * share.numerator).select(
        "customer_id", "n_tx", (F.col("n_tx") / total).alias("share")
    )


def approx_median_amount_per_customer(transactions: DataFrame) -> DataFrame:
    """Exact row count and approximate median amount per customer."""
    rows = transactions.where(F.col("customer_id").isNotNull() & amount_is_number())
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("tx_amount", 0.5, QUANTILE_ACCURACY).alias("median_amount"),
    )


def approx_terminals_per_customer(transactions: DataFrame) -> DataFrame:
    """Distinct terminals per customer.

    Counted exactly through distinct (customer, terminal) pairs: for millions of
    small groups this is cheaper than one HyperLogLog buffer per customer, it is
    split across tasks even for a hot card, and it is exact at any size.
    """
    rows = transactions.where(F.col("customer_id").isNotNull() & F.col("terminal_id").isNotNull())
    pairs = rows.groupBy("customer_id", "terminal_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("n_tx"), F.count(F.lit(1)).alias("n_terminals")
    )


def run_approx_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx_customers_per_month(read_transactions(spark, folder))


def run_amount_quantiles_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return amount_quantiles_by_label(read_transactions(spark, folder))


def run_heavy_hitter_customers(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitter_customers(read_transactions(spark, folder))


def run_approx_median_amount_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return approx_median_amount_per_customer(read_transactions(spark, folder))


def run_approx_terminals_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return approx_terminals_per_customer(read_transactions(spark, folder))


APPROX_TERMINALS_PER_CUSTOMER_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_tx, CAST(count(DISTINCT terminal_id) AS BIGINT) AS n_terminals
FROM card_transactions WHERE customer_id IS NOT NULL AND terminal_id IS NOT NULL GROUP BY customer_id
"""
