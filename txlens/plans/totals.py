"""Browse totals that are kept up to date, so that counts and pie charts need no scan.

The totals are a folder of counts per dataset, month, customer and label. Each upload adds the
counts of its own rows, and each deletion takes away what the totals hold of its datasets.
Every such load becomes visible with its last step only. So one that stopped halfway never
counts, and one that is repeated changes nothing. One load may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.functions.times import month_text, parse_month_param, valid_time
from txlens.operators.filters import check_customer_param
from txlens.plans.browse import fraud_distribution
from txlens.plans.catalog import deleted_datasets
from txlens.plans.ingest import finish_load, parse_uploads, stored
from txlens.plans.sqlparts import VALID_LOCAL_TIME_SQL
from txlens.session import scratch_path
from txlens.sources.tables import read_table, read_transactions

KEYS = ["dataset_id", "tx_month", "customer_id", "tx_fraud"]
# Stands for the rows that the totals start with, where loads name their uploads.
FIRST_ROWS = -1


def _counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))


def _add_load(store: str, counts: DataFrame, uploads: DataFrame) -> None:
    spark, load = counts.sparkSession, uuid.uuid4().hex
    for name, rows in (("counts", counts), ("uploads", uploads)):
        rows.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load").parquet(f"{store}/{name}")
    finish_load(spark, store, load)


def start_totals(transactions: DataFrame, store: str) -> None:
    """Count all ``transactions`` once, before any upload; later calls change nothing."""
    spark = transactions.sparkSession
    if stored(spark, store, "uploads").where(F.col("upload_id") == FIRST_ROWS).isEmpty():
        rows = transactions.withColumn("tx_month", month_text(valid_time()))
        _add_load(store, _counts(rows), spark.range(1).select(F.lit(FIRST_ROWS).cast("bigint").alias("upload_id")))


def add_uploads(lines: DataFrame, forms: DataFrame, store: str) -> None:
    """Count the good lines of uploads that the totals don't hold yet, under the dataset of their form.

    Uploads without a form are left for a later call. Of several forms the first sent counts.
    """
    datasets = forms.groupBy("upload_id").agg(F.min_by("dataset_id", F.struct("submitted_at", "dataset_id")).alias("dataset_id"))
    new = datasets.join(stored(lines.sparkSession, store, "uploads"), "upload_id", "left_anti")
    new_lines = lines.join(new, "upload_id", "left_semi")
    rows, _ = parse_uploads(new_lines)
    rows = rows.join(new, "upload_id").withColumn("tx_month", month_text("tx_datetime"))
    _add_load(store, _counts(rows), new_lines.select("upload_id").distinct())


def remove_datasets(datasets: DataFrame, store: str) -> None:
    """Take what the totals hold of ``datasets`` (``dataset_id``) out of them."""
    spark = datasets.sparkSession
    held = browse_totals(spark, store).join(datasets, "dataset_id", "left_semi")
    _add_load(store, held.withColumn("n", -F.col("n")), spark.createDataFrame([], "upload_id bigint"))


def browse_totals(spark: SparkSession, store: str) -> DataFrame:
    """Rows ``n`` per dataset, month, customer and label; null months, customers and labels count apart."""
    return stored(spark, store, "counts").groupBy(*KEYS).agg(F.sum("n").alias("n")).where("n != 0")


def _chosen(customer_id: int | None, tx_month: str | None) -> Column:
    check_customer_param(customer_id)
    chosen = F.lit(True)
    if customer_id is not None:
        chosen = chosen & F.col("customer_id").eqNullSafe(F.lit(customer_id).cast("long"))
    if tx_month is not None:
        parse_month_param(tx_month)
        chosen = chosen & F.col("tx_month").eqNullSafe(F.lit(tx_month))
    return chosen


def count_from_totals(totals: DataFrame, dataset_id: int, customer_id: int | None = None, tx_month: str | None = None) -> DataFrame:
    """The browse view's record counts: ``n`` rows after the filters and ``n_total`` of the dataset."""
    n = F.sum(F.when(_chosen(customer_id, tx_month), F.col("n")))
    return totals.where(F.col("dataset_id") == dataset_id).agg(
        F.coalesce(n, F.lit(0)).alias("n"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_total")
    )


def distribution_from_totals(totals: DataFrame, dataset_id: int, customer_id: int | None = None, tx_month: str | None = None) -> DataFrame:
    """The browse view's pie chart."""
    return fraud_distribution(totals.where(F.col("dataset_id") == dataset_id).where(_chosen(customer_id, tx_month)), F.col("n"))


def run_browse_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of all transactions and uploads, without the datasets that were deleted."""
    store = scratch_path(spark, "browse-totals")
    start_totals(read_transactions(spark, folder), store)
    add_uploads(read_table(spark, folder, "upload_lines"), read_table(spark, folder, "upload_forms"), store)
    remove_datasets(deleted_datasets(read_table(spark, folder, "dataset_log")), store)
    return browse_totals(spark, store)


# The totals of the stored transactions alone.
STORED_TOTALS_SQL = f"""
SELECT dataset_id, strftime({VALID_LOCAL_TIME_SQL}, '%m-%Y') AS tx_month, customer_id, tx_fraud, count(*) AS n
FROM card_transactions GROUP BY ALL
"""
