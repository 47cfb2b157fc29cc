"""Fraud reports over the whole transaction store.

Every report is a hash aggregate with a partial (map-side) phase, so a hot key such
as a scripted test card is collapsed inside each task before the shuffle. Shares
within a group are computed with a window over the already-grouped rows, which
hold one row per group and label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlens.functions.labels import amount_is_number, is_valid_label, label_name
from txlens.functions.times import month_text, valid_time
from txlens.plans.sqlparts import VALID_LOCAL_TIME_SQL
from txlens.sources.tables import read_transactions




def _share(n: str, *group: str) -> F.Column:
    return F.col(n) * 100.0 / F.sum(n).over(Window.partitionBy(*group))


def monthly_label_distribution(transactions: DataFrame) -> DataFrame:
    """Per dataset, month and label: rows and percent of the month's labelled rows."""
    rows = transactions.select(
        "dataset_id", month_text(valid_time("tx_datetime")).alias("tx_month"), "tx_fraud"
    ).where(F.col("tx_month").isNotNull() & F.col("tx_fraud").isNotNull())
    counts = rows.groupBy("dataset_id", "tx_month", "tx_fraud").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("percent", _share("n", "dataset_id", "tx_month"))


def customer_month_summary(transactions: DataFrame) -> DataFrame:
    """Per customer and month: rows, spend over numeric amounts, and frauds."""
    rows = transactions.select(
        "customer_id",
        month_text(valid_time("tx_datetime")).alias("tx_month"),
        "tx_amount",
        "tx_fraud",
    ).where(F.col("customer_id").isNotNull() & F.col("tx_month").isNotNull())
    return rows.groupBy("customer_id", "tx_month").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.sum(F.when(amount_is_number(), F.col("tx_amount"))).alias("total_amount"),
        F.count_if(F.col("tx_fraud") == 1).alias("n_fraud"),
    )


def daily_fraud_series(transactions: DataFrame) -> DataFrame:
    """Per UTC date of the valid time: rows, labelled rows, frauds and fraud rate."""
    rows = transactions.select(valid_time("tx_datetime").cast("date").alias("tx_date"), "tx_fraud").where(
        F.col("tx_date").isNotNull()
    )
    daily = rows.groupBy("tx_date").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count_if(is_valid_label()).alias("n_labelled"),
        F.count_if(F.col("tx_fraud") == 1).alias("n_fraud"),
    )
    return daily.withColumn("fraud_rate", F.try_divide(F.col("n_fraud").cast("double"), F.col("n_labelled")))


def fraud_by_scenario(transactions: DataFrame) -> DataFrame:
    """Fraud scenarios among fraudulent rows, with their share of the dataset's frauds."""
    frauds = transactions.where(F.col("tx_fraud") == 1).select("dataset_id", "tx_fraud_scenario")
    counts = frauds.groupBy("dataset_id", "tx_fraud_scenario").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("percent", _share("n", "dataset_id"))


def distinct_labels(transactions: DataFrame) -> DataFrame:
    """Every non-null label value with its row count, validity (0 or 1) and display name."""
    counts = transactions.where(F.col("tx_fraud").isNotNull()).groupBy("tx_fraud").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("tx_fraud", "n", is_valid_label().alias("is_valid"), label_name().alias("label_name"))


def amount_summary_by_label(transactions: DataFrame) -> DataFrame:
    """Amount count, min, max, mean and sample std per dataset and valid label."""
    rows = transactions.where(is_valid_label() & amount_is_number())
    return rows.groupBy("dataset_id", "tx_fraud").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("tx_amount").alias("min_amount"),
        F.max("tx_amount").alias("max_amount"),
        F.avg("tx_amount").alias("mean_amount"),
        F.stddev_samp("tx_amount").alias("std_amount"),
    )


def fraud_by_hour_weekday(transactions: DataFrame) -> DataFrame:
    """Fraud rate per hour of day and weekday (1 = Sunday) of labelled rows with a valid time."""
    t = valid_time("tx_datetime")
    rows = transactions.select(
        F.hour(t).cast("int").alias("tx_hour"), F.dayofweek(t).cast("int").alias("tx_day_of_week"), "tx_fraud"
    ).where(F.col("tx_hour").isNotNull() & is_valid_label())
    counts = rows.groupBy("tx_hour", "tx_day_of_week").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("tx_fraud") == 1).alias("n_fraud")
    )
    return counts.withColumn("fraud_rate", F.col("n_fraud") / F.col("n"))


def terminal_fraud_rates(transactions: DataFrame) -> DataFrame:
    """Per terminal: rows, labelled rows, frauds, fraud rate and distinct customers.

    The distinct count is planned by Spark as a two-level aggregate on
    (terminal, customer) pairs, so a busy terminal is not gathered in one task.
    """
    rows = transactions.where(F.col("terminal_id").isNotNull())
    out = rows.groupBy("terminal_id").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.count_if(is_valid_label()).alias("n_labelled"),
        F.count_if(F.col("tx_fraud") == 1).alias("n_fraud"),
        F.count_distinct("customer_id").alias("n_customers"),
    )
    return out.select(
        "terminal_id",
        "n_tx",
        "n_labelled",
        "n_fraud",
        F.try_divide(F.col("n_fraud").cast("double"), F.col("n_labelled")).alias("fraud_rate"),
        "n_customers",
    )


def top_fraud_terminals(transactions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terminals with most frauds (then most rows, then lowest id)."""
    per_terminal = (
        transactions.where(F.col("terminal_id").isNotNull())
        .groupBy("terminal_id")
        .agg(F.count_if(F.col("tx_fraud") == 1).alias("n_fraud"), F.count(F.lit(1)).alias("n_tx"))
    )
    order = [F.desc("n_fraud"), F.desc("n_tx"), F.asc("terminal_id")]
    top = per_terminal.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "terminal_id", "n_fraud", "n_tx"
    )


# Amount bands: (name, lower bound included); each band ends where the next begins.
AMOUNT_BANDS = [
    ("0-10", 0.0),
    ("10-50", 10.0),
    ("50-100", 50.0),
    ("100-200", 100.0),
    ("200-500", 200.0),
    ("500-1000", 500.0),
    ("1000+", 1000.0),
]


def amount_band(c: str = "tx_amount") -> F.Column:
    a = F.col(c)
    expr = F.when(a < 0, F.lit("negative"))
    for name, lower in reversed(AMOUNT_BANDS):
        expr = expr.when(a >= lower, F.lit(name))
    return expr


def amount_band_distribution(transactions: DataFrame) -> DataFrame:
    """Rows, frauds and fraud rate per amount band of labelled rows with a numeric amount."""
    rows = transactions.where(is_valid_label() & amount_is_number()).select(
        amount_band().alias("band"), "tx_fraud"
    )
    counts = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("tx_fraud") == 1).alias("n_fraud"))
    return counts.withColumn("fraud_rate", F.col("n_fraud") / F.col("n"))


def run_monthly_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_label_distribution(read_transactions(spark, folder))


def run_customer_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customer_month_summary(read_transactions(spark, folder))


def run_daily_fraud_series(spark: SparkSession, folder: str) -> DataFrame:
    return daily_fraud_series(read_transactions(spark, folder))


def run_fraud_by_scenario(spark: SparkSession, folder: str) -> DataFrame:
    return fraud_by_scenario(read_transactions(spark, folder))


def run_distinct_labels(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_labels(read_transactions(spark, folder))


def run_amount_summary_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return amount_summary_by_label(read_transactions(spark, folder))


def run_fraud_by_hour_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return fraud_by_hour_weekday(read_transactions(spark, folder))


def run_terminal_fraud_rates(spark: SparkSession, folder: str) -> DataFrame:
    return terminal_fraud_rates(read_transactions(spark, folder))


def run_top_fraud_terminals(spark: SparkSession, folder: str) -> DataFrame:
    return top_fraud_terminals(read_transactions(spark, folder))


def run_amount_band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return amount_band_distribution(read_transactions(spark, folder))


# ---- DuckDB statements of the same results -----------------------------------------

_MONTH_SQL = f"strftime({VALID_LOCAL_TIME_SQL}, '%m-%Y')"
_NUMERIC_AMOUNT_SQL = "tx_amount IS NOT NULL AND NOT isnan(tx_amount)"

MONTHLY_LABEL_DISTRIBUTION_SQL = f"""
WITH c AS (
  SELECT dataset_id, {_MONTH_SQL} AS tx_month, tx_fraud, count(*) AS n
  FROM card_transactions WHERE ({VALID_LOCAL_TIME_SQL}) IS NOT NULL AND tx_fraud IS NOT NULL
  GROUP BY ALL
)
SELECT dataset_id, tx_month, tx_fraud, CAST(n AS BIGINT) AS n,
       100.0 * n / sum(n) OVER (PARTITION BY dataset_id, tx_month) AS percent
FROM c
"""

CUSTOMER_MONTH_SUMMARY_SQL = f"""
SELECT customer_id, {_MONTH_SQL} AS tx_month, CAST(count(*) AS BIGINT) AS n_tx,
       sum(tx_amount) FILTER (WHERE {_NUMERIC_AMOUNT_SQL}) AS total_amount,
       CAST(count(*) FILTER (WHERE tx_fraud = 1) AS BIGINT) AS n_fraud
FROM card_transactions
WHERE customer_id IS NOT NULL AND ({VALID_LOCAL_TIME_SQL}) IS NOT NULL
GROUP BY ALL
"""

DAILY_FRAUD_SERIES_SQL = f"""
SELECT CAST({VALID_LOCAL_TIME_SQL} AS DATE) AS tx_date, CAST(count(*) AS BIGINT) AS n_tx,
       CAST(count(*) FILTER (WHERE tx_fraud IN (0, 1)) AS BIGINT) AS n_labelled,
       CAST(count(*) FILTER (WHERE tx_fraud = 1) AS BIGINT) AS n_fraud,
       CAST(count(*) FILTER (WHERE tx_fraud = 1) AS DOUBLE) / nullif(count(*) FILTER (WHERE tx_fraud IN (0, 1)), 0) AS fraud_rate
FROM card_transactions WHERE ({VALID_LOCAL_TIME_SQL}) IS NOT NULL
GROUP BY ALL
"""

FRAUD_BY_SCENARIO_SQL = """
WITH c AS (
  SELECT dataset_id, tx_fraud_scenario, count(*) AS n FROM card_transactions WHERE tx_fraud = 1 GROUP BY ALL
)
SELECT dataset_id, tx_fraud_scenario, CAST(n AS BIGINT) AS n,
       100.0 * n / sum(n) OVER (PARTITION BY dataset_id) AS percent
FROM c
"""

DISTINCT_LABELS_SQL = """
SELECT tx_fraud, CAST(count(*) AS BIGINT) AS n, tx_fraud IN (0, 1) AS is_valid,
       CASE WHEN tx_fraud = 0 THEN 'Not Fraud' WHEN tx_fraud = 1 THEN 'Fraud' ELSE CAST(tx_fraud AS VARCHAR) END AS label_name
FROM card_transactions WHERE tx_fraud IS NOT NULL GROUP BY tx_fraud
"""

AMOUNT_SUMMARY_BY_LABEL_SQL = f"""
SELECT dataset_id, tx_fraud, CAST(count(*) AS BIGINT) AS n, min(tx_amount) AS min_amount,
       max(tx_amount) AS max_amount, avg(tx_amount) AS mean_amount, stddev_samp(tx_amount) AS std_amount
FROM card_transactions WHERE tx_fraud IN (0, 1) AND {_NUMERIC_AMOUNT_SQL}
GROUP BY ALL
"""

FRAUD_BY_HOUR_WEEKDAY_SQL = f"""
SELECT CAST(hour(t) AS INTEGER) AS tx_hour, CAST(dayofweek(t) + 1 AS INTEGER) AS tx_day_of_week,
       CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE tx_fraud = 1) AS BIGINT) AS n_fraud,
       count(*) FILTER (WHERE tx_fraud = 1) / count(*) AS fraud_rate
FROM (SELECT {VALID_LOCAL_TIME_SQL} AS t, tx_fraud FROM card_transactions)
WHERE t IS NOT NULL AND tx_fraud IN (0, 1)
GROUP BY ALL
"""

TERMINAL_FRAUD_RATES_SQL = """
SELECT terminal_id, CAST(count(*) AS BIGINT) AS n_tx,
       CAST(count(*) FILTER (WHERE tx_fraud IN (0, 1)) AS BIGINT) AS n_labelled,
       CAST(count(*) FILTER (WHERE tx_fraud = 1) AS BIGINT) AS n_fraud,
       CAST(count(*) FILTER (WHERE tx_fraud = 1) AS DOUBLE) / nullif(count(*) FILTER (WHERE tx_fraud IN (0, 1)), 0) AS fraud_rate,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers
FROM card_transactions WHERE terminal_id IS NOT NULL GROUP BY terminal_id
"""

TOP_FRAUD_TERMINALS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_fraud DESC, n_tx DESC, terminal_id) AS INTEGER) AS rank,
         terminal_id, n_fraud, n_tx
  FROM (SELECT terminal_id, CAST(count(*) FILTER (WHERE tx_fraud = 1) AS BIGINT) AS n_fraud,
               CAST(count(*) AS BIGINT) AS n_tx
        FROM card_transactions WHERE terminal_id IS NOT NULL GROUP BY terminal_id)
) WHERE rank <= 20
"""

AMOUNT_BAND_DISTRIBUTION_SQL = f"""
SELECT band, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE tx_fraud = 1) AS BIGINT) AS n_fraud,
       count(*) FILTER (WHERE tx_fraud = 1) / count(*) AS fraud_rate
FROM (
  SELECT tx_fraud, CASE WHEN tx_amount < 0 THEN 'negative' WHEN tx_amount < 10 THEN '0-10'
         WHEN tx_amount < 50 THEN '10-50' WHEN tx_amount < 100 THEN '50-100'
         WHEN tx_amount < 200 THEN '100-200' WHEN tx_amount < 500 THEN '200-500'
         WHEN tx_amount < 1000 THEN '500-1000' ELSE '1000+' END AS band
  FROM card_transactions WHERE tx_fraud IN (0, 1) AND {_NUMERIC_AMOUNT_SQL}
) GROUP BY band
"""
