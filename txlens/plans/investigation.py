"""Jobs for fraud investigators: where card data was stolen, and which frauds belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.functions.times import valid_time
from txlens.operators.components import components
from txlens.operators.sliding import DAY, trailing_totals
from txlens.plans.quality import distinct_transactions
from txlens.plans.sqlparts import VALID_LOCAL_TIME_SQL
from txlens.session import materialize
from txlens.sources.tables import read_transactions


def common_purchase_points(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Per terminal, its customers and those who suffered fraud elsewhere within ``days`` of a purchase there.

    A purchase is followed by fraud elsewhere if its customer has more frauds ahead than at
    this terminal. Both are totals over a span of time that begins before the fraud, so no
    purchase is paired with frauds. Rows without customer, terminal or valid time don't count.
    """
    rows = transactions.select("customer_id", "terminal_id", "tx_fraud", valid_time().alias("tx_time")).where(
        "customer_id IS NOT NULL AND terminal_id IS NOT NULL AND tx_time IS NOT NULL AND tx_fraud IN (0, 1)"
    )
    ahead = trailing_totals(rows, "customer_id", "tx_time", {"frauds": F.col("tx_fraud")}, {"ahead": (-days * DAY, 0)}, same="terminal_id")
    return (
        ahead.where("tx_fraud = 0").groupBy("terminal_id", "customer_id").agg(F.bool_or(F.col("frauds_ahead") > F.col("frauds_ahead_same")).alias("defrauded"))
        .groupBy("terminal_id").agg(F.count(F.lit(1)).alias("n_customers"), F.count_if("defrauded").alias("n_defrauded"))
        .withColumn("share", F.col("n_defrauded") / F.col("n_customers"))
    )


def with_fraud_case(transactions: DataFrame, hours: int = 24) -> DataFrame:
    """Every different fraud with a valid time and its ``case_id``, the smallest transaction id of its case.

    Frauds of one transaction id belong together, and so do those of one card or terminal
    that are at most ``hours`` apart, through any chain of these. Time is cut into blocks of
    that length: all frauds of a card in one block are linked to its smallest id, and a block
    to the next if the last fraud here and the first one there are near enough.
    """
    length = hours * 3600
    frauds = distinct_transactions(transactions.where("tx_fraud = 1")).drop("n_copies").withColumn("tx_time", valid_time())
    frauds = materialize(frauds.where("tx_time IS NOT NULL"), "frauds")
    second = F.unix_seconds("tx_time")
    shared = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("id")) for c in ("customer_id", "terminal_id")]))
    uses = frauds.select("transaction_id", second.alias("second"), F.floor(second / length).alias("block"), shared.alias("shared"))
    uses = uses.select("transaction_id", "second", "block", "shared.*").where("id IS NOT NULL")
    key = ["kind", "id", "block"]
    blocks = uses.groupBy(*key).agg(F.min("transaction_id").alias("b"), F.min("second").alias("first"), F.max("second").alias("last"))
    within = uses.join(blocks, key).select(F.col("transaction_id").alias("a"), "b")
    following = blocks.select("kind", "id", (F.col("block") - 1).alias("block"), F.col("b").alias("a"), F.col("first").alias("next"))
    across = blocks.join(following, key).where(F.col("next") - F.col("last") <= length).select("a", "b")
    cases = components(within.unionByName(across)).select(F.col("id").alias("transaction_id"), F.col("component").alias("case_id"))
    return frauds.join(cases, "transaction_id", "left").withColumn("case_id", F.coalesce("case_id", "transaction_id"))


def fraud_cases(frauds: DataFrame) -> DataFrame:
    """One row per case of ``with_fraud_case``: its time range, frauds, cards, terminals and total amount."""
    return frauds.groupBy("case_id").agg(
        F.min("tx_time").alias("first_time"),
        F.max("tx_time").alias("last_time"),
        F.count(F.lit(1)).alias("n_frauds"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("terminal_id").alias("n_terminals"),
        F.sum(F.when(~F.isnan("tx_amount"), F.col("tx_amount"))).alias("total_amount"),
    )


def run_common_purchase_points(spark: SparkSession, folder: str) -> DataFrame:
    return common_purchase_points(read_transactions(spark, folder))


def run_fraud_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Cases of all frauds; which fraud belongs to which case is stored beside them."""
    return fraud_cases(materialize(with_fraud_case(read_transactions(spark, folder)), "fraud-cases"))


COMMON_PURCHASE_POINTS_SQL = f"""
WITH t AS (SELECT DISTINCT customer_id, terminal_id, tx_fraud, {VALID_LOCAL_TIME_SQL} AS ts FROM card_transactions),
p AS (SELECT terminal_id, customer_id, EXISTS (
        SELECT 1 FROM t f WHERE f.tx_fraud = 1 AND f.customer_id = t.customer_id AND f.terminal_id <> t.terminal_id
          AND f.ts > t.ts AND f.ts <= t.ts + INTERVAL 30 DAY) AS followed
      FROM t WHERE tx_fraud = 0 AND customer_id IS NOT NULL AND terminal_id IS NOT NULL AND ts IS NOT NULL)
SELECT terminal_id, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT customer_id) FILTER (WHERE followed) AS n_defrauded,
       count(DISTINCT customer_id) FILTER (WHERE followed) / count(DISTINCT customer_id) AS share
FROM p GROUP BY terminal_id
"""
