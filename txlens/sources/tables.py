"""Reading the project tables and raw transaction files.

The tables are Parquet, one folder per scale; each table is ``<folder>/<name>.parquet``
(a file or a folder of part files). Column selection and filters applied to the
returned frames reach the Parquet scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of card_transactions, in table order.
TRANSACTION_COLUMNS = [
    "transaction_id",
    "dataset_id",
    "row_index",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_fraud",
    "tx_fraud_scenario",
]

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("tx_datetime", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("terminal_id", T.LongType()),
        T.StructField("tx_amount", T.DoubleType()),
        T.StructField("tx_fraud", T.IntegerType()),
        T.StructField("tx_fraud_scenario", T.IntegerType()),
    ]
)

LIVE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("tx_datetime", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("terminal_id", T.LongType()),
        T.StructField("tx_amount", T.DoubleType()),
        T.StructField("tx_fraud", T.IntegerType()),
    ]
)

UPLOAD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one project table lazily."""
    return spark.read.parquet(table_path(folder, name))


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_transactions")


def read_model_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_terms")


def read_transactions_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read headed transaction CSV files.

    With ``schema`` the files are typed without a pass over the data; without it
    Spark infers types, which costs one extra scan and is meant for exploration.
    A blank first header becomes ``_c0``.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
