"""Browsing one dataset: a page of rows, the record count, the label pie chart,
a full export in page order, a customer's history, and time parsing checks.

All filters are pushed into the scan; only the page (bounded by ``length``) and a
handful of aggregate rows are ever small enough to collect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.functions.labels import label_name, percent_text
from txlens.functions.times import in_month, month_text, parse_month_param, valid_time
from txlens.operators.filters import browse_filter, check_customer_param, filter_customer
from txlens.operators.ordering import number_rows, paginate
from txlens.plans.sqlparts import VALID_LOCAL_TIME_SQL, VALID_TIME_SQL
from txlens.session import scratch_path
from txlens.sources.storage import write_result
from txlens.sources.tables import read_transactions

DEFAULT_DATASET = 101
DEFAULT_CUSTOMER = 9999999
DEFAULT_MONTH = "03-2025"

# Page order: every stored column, ascending, nulls first (NaN sorts after numbers).
PAGE_ORDER_COLUMNS = [
    "transaction_id",
    "row_index",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_fraud",
    "tx_fraud_scenario",
]

PAGE_COLUMNS = [
    "index",
    "transaction_id",
    "dataset_id",
    "tx_date",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_fraud",
    "tx_fraud_scenario",
    "tx_month",
]


# Types of the page / export columns, for reading written results back.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("tx_date", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("terminal_id", T.LongType()),
        T.StructField("tx_amount", T.DoubleType()),
        T.StructField("tx_fraud", T.IntegerType()),
        T.StructField("tx_fraud_scenario", T.IntegerType()),
        T.StructField("tx_month", T.StringType()),
    ]
)


def page_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in PAGE_ORDER_COLUMNS]


def _with_date_and_month(df: DataFrame) -> DataFrame:
    d = valid_time("tx_datetime").cast("date")
    return df.withColumn("tx_date", d).withColumn("tx_month", month_text(d))


def browse_page(
    transactions: DataFrame,
    dataset_id: int | None = DEFAULT_DATASET,
    customer_id: int | None = DEFAULT_CUSTOMER,
    tx_month: str | None = DEFAULT_MONTH,
    start: int = 40,
    length: int = 50,
) -> DataFrame:
    """Positions ``start + 1 .. start + length`` of the filtered rows in page order."""
    rows = browse_filter(transactions, dataset_id, customer_id, tx_month)
    page = paginate(rows, page_order(), start, length)
    return _with_date_and_month(page).select(*PAGE_COLUMNS)


def browse_count(
    transactions: DataFrame,
    dataset_id: int | None = DEFAULT_DATASET,
    customer_id: int | None = DEFAULT_CUSTOMER,
    tx_month: str | None = DEFAULT_MONTH,
) -> DataFrame:
    """One row: ``n`` filtered rows and ``n_total`` rows of the dataset, in one scan."""
    check_customer_param(customer_id)
    if tx_month is not None:
        parse_month_param(tx_month)
    rows = browse_filter(transactions, dataset_id, None, None)
    match = F.lit(True)
    if customer_id is not None:
        match = match & (F.col("customer_id") == F.lit(customer_id).cast("long"))
    if tx_month is not None:
        match = match & in_month(tx_month)
    return rows.agg(
        F.count_if(F.coalesce(match, F.lit(False))).alias("n"),
        F.count(F.lit(1)).alias("n_total"),
    )


def fraud_distribution(rows: DataFrame, n: Column | None = None) -> DataFrame:
    """Rows per non-null label with the percent of all labelled rows, most frequent first.

    ``n`` says how many transactions a row stands for, one by default.
    """
    counts = rows.where(F.col("tx_fraud").isNotNull()).groupBy("tx_fraud").agg(F.sum(F.lit(1) if n is None else n).alias("n"))
    # One row per distinct label: a global window over it stays small.
    whole = Window.partitionBy()
    return (
        counts.withColumn("total", F.sum("n").over(whole))
        .withColumn("percent", F.col("n") * 100.0 / F.col("total"))
        .withColumn("label_name", label_name("tx_fraud"))
        .withColumn("percent_text", percent_text("n", "total"))
        .withColumn(
            "position",
            F.row_number().over(Window.orderBy(F.desc("n"), F.asc("tx_fraud"))).cast("int"),
        )
        .select("position", "tx_fraud", "n", "percent", "label_name", "percent_text")
    )


def browse_distribution(
    transactions: DataFrame,
    dataset_id: int | None = DEFAULT_DATASET,
    customer_id: int | None = DEFAULT_CUSTOMER,
    tx_month: str | None = DEFAULT_MONTH,
) -> DataFrame:
    return fraud_distribution(browse_filter(transactions, dataset_id, customer_id, tx_month))


def export_filtered_rows(
    transactions: DataFrame,
    dataset_id: int | None = DEFAULT_DATASET,
    customer_id: int | None = DEFAULT_CUSTOMER,
    tx_month: str | None = DEFAULT_MONTH,
    path: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Every filtered row numbered in page order; written to ``path`` as ``fmt`` when given.

    Numbering is distributed (range partitioning), so a filter matching a hot card
    does not funnel its rows through one task.
    """
    rows = browse_filter(transactions, dataset_id, customer_id, tx_month)
    numbered = _with_date_and_month(number_rows(rows, page_order())).select(*PAGE_COLUMNS)
    if path is not None:
        write_result(numbered, path, fmt)
    return numbered


HISTORY_COLUMNS = ["seq", "transaction_id", "dataset_id", "tx_time", "terminal_id", "tx_amount", "tx_fraud"]


def customer_history(transactions: DataFrame, customer_id: int = 0) -> DataFrame:
    """All rows of one customer across datasets, numbered in time order."""
    if customer_id is None:
        raise ValueError("customer_id is required")
    rows = filter_customer(transactions, customer_id).withColumn("tx_time", valid_time("tx_datetime"))
    order = [
        F.col("tx_time").asc_nulls_last(),
        F.col("transaction_id").asc_nulls_first(),
        F.col("dataset_id").asc_nulls_first(),
        F.col("row_index").asc_nulls_first(),
        F.col("tx_amount").asc_nulls_first(),
        F.col("tx_fraud").asc_nulls_first(),
        # Beyond the review order: the remaining columns, so numbering is deterministic.
        F.col("terminal_id").asc_nulls_first(),
        F.col("tx_fraud_scenario").asc_nulls_first(),
        F.col("tx_datetime").asc_nulls_first(),
    ]
    return number_rows(rows, order, "seq").select(*HISTORY_COLUMNS)


def tx_dates(transactions: DataFrame) -> DataFrame:
    """Raw time text parsed to time, date and ``MM-yyyy`` month, null when invalid."""
    t = valid_time("tx_datetime")
    return transactions.select(
        "transaction_id",
        "dataset_id",
        "tx_datetime",
        t.alias("tx_time"),
        t.cast("date").alias("tx_date"),
        month_text(t).alias("tx_month"),
    )


def invalid_times(transactions: DataFrame) -> DataFrame:
    """Per dataset: rows, null times, invalid times and the distinct invalid texts.

    One aggregate per dataset: the counts are algebraic and the set gathers only
    invalid texts, whose distinct values are the result itself, so each task
    sends one small partial row per dataset.
    """
    text = F.col("tx_datetime")
    bad = text.isNotNull() & valid_time(text).isNull()
    return transactions.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(text.isNull()).alias("n_null"),
        F.count_if(bad).alias("n_invalid"),
        F.array_sort(F.collect_set(F.when(bad, text))).alias("bad_values"),
    )


# ---- jobs over a table folder ----------------------------------------------------


def run_browse_page(spark: SparkSession, folder: str) -> DataFrame:
    return browse_page(read_transactions(spark, folder))


def run_browse_count(spark: SparkSession, folder: str) -> DataFrame:
    return browse_count(read_transactions(spark, folder))


def run_browse_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return browse_distribution(read_transactions(spark, folder))


def run_export_filtered_rows(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Export with default filters into a fresh folder and read the written rows back."""
    path = scratch_path(spark, "export")
    export_filtered_rows(read_transactions(spark, folder), path=path, fmt=fmt)
    return spark.read.schema(PAGE_SCHEMA).option("header", True).format(fmt).load(path)


def run_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return customer_history(read_transactions(spark, folder))


def run_tx_dates(spark: SparkSession, folder: str) -> DataFrame:
    return tx_dates(read_transactions(spark, folder))


def run_invalid_times(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_times(read_transactions(spark, folder))


# ---- DuckDB statements of the same results -----------------------------------------

_BROWSE_ROWS_SQL = f"""
  SELECT *, CAST({VALID_LOCAL_TIME_SQL} AS DATE) AS tx_date
  FROM card_transactions
  WHERE dataset_id = 101 AND customer_id = 9999999
    AND strftime(CAST({VALID_LOCAL_TIME_SQL} AS DATE), '%m-%Y') = '03-2025'
"""

BROWSE_PAGE_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY transaction_id NULLS FIRST, row_index NULLS FIRST,
           tx_datetime NULLS FIRST, customer_id NULLS FIRST, terminal_id NULLS FIRST,
           tx_amount NULLS FIRST, tx_fraud NULLS FIRST, tx_fraud_scenario NULLS FIRST) AS BIGINT) AS index,
         transaction_id, dataset_id, tx_date, customer_id, terminal_id, tx_amount, tx_fraud,
         tx_fraud_scenario, strftime(tx_date, '%m-%Y') AS tx_month
  FROM ({_BROWSE_ROWS_SQL})
) WHERE index > 40 AND index <= 90
"""

BROWSE_COUNT_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE customer_id = 9999999
         AND strftime(CAST({VALID_LOCAL_TIME_SQL} AS DATE), '%m-%Y') = '03-2025') AS BIGINT) AS n,
       CAST(count(*) AS BIGINT) AS n_total
FROM card_transactions WHERE dataset_id = 101
"""

BROWSE_DISTRIBUTION_SQL = f"""
WITH c AS (
  SELECT tx_fraud, count(*) AS n FROM ({_BROWSE_ROWS_SQL}) WHERE tx_fraud IS NOT NULL GROUP BY tx_fraud
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, tx_fraud) AS INTEGER) AS position,
       tx_fraud, CAST(n AS BIGINT) AS n,
       100.0 * n / sum(n) OVER () AS percent,
       CASE WHEN tx_fraud = 0 THEN 'Not Fraud' WHEN tx_fraud = 1 THEN 'Fraud' ELSE CAST(tx_fraud AS VARCHAR) END AS label_name,
       printf('%d.%02d%%', ((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) // 100,
              ((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) % 100) AS percent_text
FROM c
"""

EXPORT_FILTERED_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY transaction_id NULLS FIRST, row_index NULLS FIRST,
         tx_datetime NULLS FIRST, customer_id NULLS FIRST, terminal_id NULLS FIRST,
         tx_amount NULLS FIRST, tx_fraud NULLS FIRST, tx_fraud_scenario NULLS FIRST) AS BIGINT) AS index,
       transaction_id, dataset_id, tx_date, customer_id, terminal_id, tx_amount, tx_fraud,
       tx_fraud_scenario, strftime(tx_date, '%m-%Y') AS tx_month
FROM ({_BROWSE_ROWS_SQL})
"""

CUSTOMER_HISTORY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY tx_time NULLS LAST, transaction_id NULLS FIRST,
         dataset_id NULLS FIRST, row_index NULLS FIRST, tx_amount NULLS FIRST, tx_fraud NULLS FIRST,
         terminal_id NULLS FIRST, tx_fraud_scenario NULLS FIRST, tx_datetime NULLS FIRST) AS BIGINT) AS seq,
       transaction_id, dataset_id, tx_time, terminal_id, tx_amount, tx_fraud
FROM (SELECT *, {VALID_TIME_SQL} AS tx_time FROM card_transactions WHERE customer_id = 0)
"""

TX_DATES_SQL = f"""
SELECT transaction_id, dataset_id, tx_datetime, {VALID_TIME_SQL} AS tx_time,
       CAST({VALID_LOCAL_TIME_SQL} AS DATE) AS tx_date,
       strftime(CAST({VALID_LOCAL_TIME_SQL} AS DATE), '%m-%Y') AS tx_month
FROM card_transactions
"""

INVALID_TIMES_SQL = f"""
SELECT dataset_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE tx_datetime IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE tx_datetime IS NOT NULL AND ({VALID_LOCAL_TIME_SQL}) IS NULL) AS BIGINT) AS n_invalid,
       coalesce(list_sort(list(DISTINCT tx_datetime) FILTER (WHERE tx_datetime IS NOT NULL
                AND ({VALID_LOCAL_TIME_SQL}) IS NULL)), []::VARCHAR[]) AS bad_values
FROM card_transactions GROUP BY dataset_id
"""
