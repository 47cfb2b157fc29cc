"""The dataset analysis page: shape, labels, class balance and missing values.

Each dataset is profiled by one aggregate over one scan; all figures come from the
same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.sources.tables import TRANSACTION_COLUMNS, read_transactions

# Floating-point columns, where NaN counts as missing as well as null.
FLOAT_COLUMNS = {"tx_amount"}


def _missing(c: str) -> F.Column:
    if c in FLOAT_COLUMNS:
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def profile_dataset(transactions: DataFrame, columns: list[str] = TRANSACTION_COLUMNS) -> DataFrame:
    """One row per dataset with its shape, labels, class percentages and null flag."""
    any_missing = F.lit(False)
    for c in columns:
        any_missing = any_missing | _missing(c)
    labelled = F.count("tx_fraud")
    return transactions.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(columns)).alias("n_columns"),
        F.array_sort(F.collect_set("tx_fraud")).alias("labels"),
        F.try_divide(F.count_if(F.col("tx_fraud") == 0) * 100.0, labelled).cast("double").alias("pct_normal"),
        F.try_divide(F.count_if(F.col("tx_fraud") == 1) * 100.0, labelled).cast("double").alias("pct_fraud"),
        F.coalesce(F.bool_or(any_missing), F.lit(False)).alias("has_null"),
        F.count_if(F.col("tx_fraud") == 1).alias("n_fraud"),
        F.count_if(F.col("tx_fraud") == 0).alias("n_normal"),
    )


def column_null_counts(transactions: DataFrame, columns: list[str] = TRANSACTION_COLUMNS) -> DataFrame:
    """One row per dataset and column with its missing count and share.

    All columns are counted in a single aggregate and then unpivoted, so the table
    is scanned once whatever the number of columns.
    """
    wide = transactions.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(_missing(c)).alias(f"__m_{c}") for c in columns]
    )
    per_column = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"__m_{c}").alias("n_missing")) for c in columns]
    )
    long = wide.select("dataset_id", "n_rows", F.inline(per_column))
    return long.select(
        "dataset_id",
        "column_name",
        "n_rows",
        F.col("n_missing").cast("long").alias("n_missing"),
        (F.col("n_missing") * 100.0 / F.col("n_rows")).alias("pct_missing"),
    )


def run_profile_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return profile_dataset(read_transactions(spark, folder))


def run_column_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return column_null_counts(read_transactions(spark, folder))


PROFILE_DATASET_SQL = """
SELECT dataset_id, CAST(count(*) AS BIGINT) AS n_rows, 9 AS n_columns,
       coalesce(list_sort(list(DISTINCT tx_fraud) FILTER (WHERE tx_fraud IS NOT NULL)), []::INTEGER[]) AS labels,
       100.0 * count(*) FILTER (WHERE tx_fraud = 0) / nullif(count(tx_fraud), 0) AS pct_normal,
       100.0 * count(*) FILTER (WHERE tx_fraud = 1) / nullif(count(tx_fraud), 0) AS pct_fraud,
       bool_or(transaction_id IS NULL OR dataset_id IS NULL OR row_index IS NULL OR tx_datetime IS NULL
               OR customer_id IS NULL OR terminal_id IS NULL OR tx_amount IS NULL OR isnan(tx_amount)
               OR tx_fraud IS NULL OR tx_fraud_scenario IS NULL) AS has_null,
       CAST(count(*) FILTER (WHERE tx_fraud = 1) AS BIGINT) AS n_fraud,
       CAST(count(*) FILTER (WHERE tx_fraud = 0) AS BIGINT) AS n_normal
FROM card_transactions GROUP BY dataset_id
"""

COLUMN_NULL_COUNTS_SQL = """
SELECT dataset_id, 'transaction_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS n_missing,
       100.0 * count(*) FILTER (WHERE transaction_id IS NULL) / count(*) AS pct_missing
FROM card_transactions GROUP BY dataset_id
UNION ALL
SELECT dataset_id, 'dataset_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE dataset_id IS NULL) AS BIGINT) AS n_missing,
       100.0 * count(*) FILTER (WHERE dataset_id IS NULL) / count(*) AS pct_missing
FROM card_transactions GROUP BY dataset_id
UNION ALL
SELECT dataset_id, 'row_index' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE row_index IS NULL) AS BIGINT) AS n_missing,
       100.0 * count(*) FILTER (WHERE row_index IS NULL) / count(*) AS pct_missing
FROM card_transactions GROUP BY dataset_id
UNION ALL
SELECT dataset_id, 'tx_datetime' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE tx_datetime IS NULL) AS BIGINT) AS n_missing,
       100.0 * count(*) FILTER (WHERE tx_datetime IS NULL) / count(*) AS pct_missing
FROM card_transactions GROUP BY dataset_id
UNION ALL
SELECT dataset_id, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS n_missing,
       100.0 * count(*) FILTER (WHERE customer_id IS NULL) / count(*) AS pct_missing
FROM card_transactions GROUP BY dataset_id
UNION ALL
SELECT dataset_id, 'terminal_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE terminal_id IS NULL) AS BIGINT) AS n_missing,
       100.0 * count(*) FILTER (WHERE terminal_id IS NULL) / count(*) AS pct_missing
FROM card_transactions GROUP BY dataset_id
UNION ALL
SELECT dataset_id, 'tx_amount' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE tx_amount IS NULL OR isnan(tx_amount)) AS BIGINT) AS n_missing,
       100.0 * count(*) FILTER (WHERE tx_amount IS NULL OR isnan(tx_amount)) / count(*) AS pct_missing
FROM card_transactions GROUP BY dataset_id
UNION ALL
SELECT dataset_id, 'tx_fraud' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE tx_fraud IS NULL) AS BIGINT) AS n_missing,
       100.0 * count(*) FILTER (WHERE tx_fraud IS NULL) / count(*) AS pct_missing
FROM card_transactions GROUP BY dataset_id
UNION ALL
SELECT dataset_id, 'tx_fraud_scenario' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE tx_fraud_scenario IS NULL) AS BIGINT) AS n_missing,
       100.0 * count(*) FILTER (WHERE tx_fraud_scenario IS NULL) / count(*) AS pct_missing
FROM card_transactions GROUP BY dataset_id
"""
