"""Row filters of the browse view and column clean-up.

Filters are plain equality / prefix predicates on stored columns so Catalyst pushes
them into the Parquet scan. A null value never matches a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.functions.times import in_month, parse_month_param

# Columns that a scoring pipeline adds and the report views hide.
MODEL_COLUMNS = ["features", "scaled_features", "rawPrediction", "probability", "not_fraud", "fraud"]


def check_customer_param(customer_id) -> None:
    if customer_id is None:
        return
    if isinstance(customer_id, bool) or not isinstance(customer_id, int):
        raise ValueError(f"customer_id must be an integer, got {customer_id!r}")


def filter_dataset(df: DataFrame, dataset_id: int | None) -> DataFrame:
    if dataset_id is None:
        return df
    return df.where(F.col("dataset_id") == F.lit(dataset_id).cast("long"))


def filter_customer(df: DataFrame, customer_id: int | None = None) -> DataFrame:
    """Keep one customer; ``None`` keeps all. Customer 0 is a real customer."""
    check_customer_param(customer_id)
    if customer_id is None:
        return df
    return df.where(F.col("customer_id") == F.lit(customer_id).cast("long"))


def filter_month(df: DataFrame, tx_month: str | None = None, time_col: str = "tx_datetime") -> DataFrame:
    """Keep rows whose valid time falls in ``MM-yyyy``; ``None`` keeps all.

    Of a table stored by month, only that month's files are read.
    """
    if tx_month is None:
        return df
    if "tx_month" in df.columns:
        df = df.where(F.col("tx_month") == tx_month)
    return df.where(in_month(tx_month, time_col))


def browse_filter(
    df: DataFrame,
    dataset_id: int | None,
    customer_id: int | None,
    tx_month: str | None,
) -> DataFrame:
    """The browse view's filters, validated before any work is planned."""
    check_customer_param(customer_id)
    if tx_month is not None:
        parse_month_param(tx_month)
    return filter_month(filter_customer(filter_dataset(df, dataset_id), customer_id), tx_month)


def drop_index_column(df: DataFrame) -> DataFrame:
    """Drop a leftover blank-header index column (``_c0`` / ``row_index``) if present."""
    return df.drop("_c0", "row_index")


def drop_model_columns(df: DataFrame) -> DataFrame:
    return df.drop(*MODEL_COLUMNS)
