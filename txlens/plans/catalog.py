"""The registry of named datasets and the month-partitioned transaction store.

The registry is the fold of the action log (upload / edit / delete) in ``log_id``
order. It is kept as a state table holding every dataset ever seen with the last
log id applied to it; merging a batch of actions only applies actions newer than
that id, so replaying a batch changes nothing. Per-dataset folding uses windows
partitioned by ``dataset_id`` over that dataset's actions only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlens.functions.times import month_text, valid_time
from txlens.operators.filters import browse_filter
from txlens.plans.sqlparts import VALID_LOCAL_TIME_SQL, VALID_TIME_SQL
from txlens.session import materialize, scratch_path
from txlens.sources.tables import read_table, read_transactions

STATE_COLUMNS = [
    "dataset_id",
    "file_name",
    "description",
    "file_path",
    "uploaded_at",
    "last_changed_at",
    "is_current",
    "ever_uploaded",
    "last_log_id",
]
CATALOG_COLUMNS = ["dataset_id", "file_name", "description", "file_path", "uploaded_at", "last_changed_at"]


def empty_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "dataset_id bigint, file_name string, description string, file_path string, uploaded_at timestamp, "
        "last_changed_at timestamp, is_current boolean, ever_uploaded boolean, last_log_id bigint",
    )


def merge_actions(state: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply a batch of log actions to the registry state; returns the new state."""
    prior = state.select(
        "dataset_id",
        F.col("last_log_id").alias("log_id"),
        F.lit("state").alias("action"),
        F.col("last_changed_at").alias("at"),
        "file_name",
        "description",
        "file_path",
        "uploaded_at",
        "is_current",
        "ever_uploaded",
    )
    seen = state.select("dataset_id", F.col("last_log_id").alias("__seen"))
    new = (
        actions.join(seen, "dataset_id", "left")
        .where(F.col("__seen").isNull() | (F.col("log_id") > F.col("__seen")))
        .select(
            "dataset_id",
            "log_id",
            "action",
            "at",
            "file_name",
            "description",
            "file_path",
            F.when(F.col("action") == "upload", F.col("at")).alias("uploaded_at"),
            F.lit(None).cast("boolean").alias("is_current"),
            (F.col("action") == "upload").alias("ever_uploaded"),
        )
    )
    events = prior.unionByName(new)
    resets = F.col("action").isin("state", "upload", "delete")
    by_ds = Window.partitionBy("dataset_id")
    # The last action that sets the dataset's existence: a stored state, an upload or a delete.
    base_id = F.max(F.when(resets, F.col("log_id"))).over(by_ds)
    marked = events.withColumn("__base", base_id)
    folded = marked.groupBy("dataset_id").agg(
        F.max_by(
            F.struct("action", "at", "file_name", "description", "file_path", "uploaded_at", "is_current"),
            F.when(F.col("log_id") == F.col("__base"), F.col("log_id")),
        ).alias("b"),
        F.max_by(
            F.struct("at", "file_name", "description"),
            F.when((F.col("action") == "edit") & (F.col("log_id") > F.col("__base")), F.col("log_id")),
        ).alias("e"),
        F.max("log_id").alias("last_log_id"),
        F.coalesce(F.bool_or("ever_uploaded"), F.lit(False)).alias("ever_uploaded"),
    )
    current = (F.col("b.action") == "upload") | ((F.col("b.action") == "state") & F.col("b.is_current"))
    current = F.coalesce(current, F.lit(False))
    edited = F.col("e").isNotNull() & current
    return folded.select(
        "dataset_id",
        F.when(current, F.when(edited, F.col("e.file_name")).otherwise(F.col("b.file_name"))).alias("file_name"),
        F.when(current, F.when(edited, F.col("e.description")).otherwise(F.col("b.description"))).alias("description"),
        F.when(current, F.col("b.file_path")).alias("file_path"),
        F.when(current, F.col("b.uploaded_at")).alias("uploaded_at"),
        F.when(current, F.when(edited, F.col("e.at")).otherwise(F.col("b.at"))).alias("last_changed_at"),
        current.alias("is_current"),
        "ever_uploaded",
        "last_log_id",
    )


def merge_into_catalog(actions: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Merge a batch of log actions into the registry state table ``table``.

    The merged state is written once under the checkpoint folder and then replaces
    the table, so the table is never overwritten while it is being read. Replaying
    a batch leaves the table unchanged. Returns the current datasets.
    """
    spark = actions.sparkSession
    exists = spark.catalog.tableExists(table)
    state = spark.table(table) if exists else empty_state(spark)
    merged = materialize(merge_actions(state, actions).select(*STATE_COLUMNS), "catalog-state")
    location = _table_location(spark, table) if exists else path
    writer = merged.write.mode("overwrite").format("parquet")
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return current_datasets(spark.table(table))


def _table_location(spark: SparkSession, table: str) -> str | None:
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return None if row is None else row["data_type"]


def current_datasets(state: DataFrame) -> DataFrame:
    return state.where(F.col("is_current")).select(*CATALOG_COLUMNS)


def dataset_catalog(dataset_log: DataFrame) -> DataFrame:
    spark = dataset_log.sparkSession
    return current_datasets(merge_actions(empty_state(spark), dataset_log))


def dataset_stats(transactions: DataFrame) -> DataFrame:
    t = valid_time("tx_datetime")
    return transactions.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
        F.count_if(F.col("tx_fraud") == 1).alias("n_fraud"),
    )


def dataset_catalog_stats(dataset_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each current dataset with its size, customers, time range and frauds (zeros when empty)."""
    current = dataset_catalog(dataset_log).select("dataset_id")
    stats = dataset_stats(transactions)
    joined = current.join(stats, "dataset_id", "left")
    return joined.select(
        "dataset_id",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_customers", F.lit(0)).cast("long").alias("n_customers"),
        "first_time",
        "last_time",
        F.coalesce("n_fraud", F.lit(0)).cast("long").alias("n_fraud"),
    )


def deleted_datasets(dataset_log: DataFrame) -> DataFrame:
    state = merge_actions(empty_state(dataset_log.sparkSession), dataset_log)
    return state.where(F.col("ever_uploaded") & ~F.col("is_current")).select("dataset_id")


def purge_deleted_datasets(dataset_log: DataFrame, transactions: DataFrame, store_table: str | None = None) -> DataFrame:
    """Rows per deleted dataset; when ``store_table`` is given, they are removed from it.

    Only partitions that hold such rows are written again. Rows are counted in the store, so
    a rerun reports none.
    """
    deleted = deleted_datasets(dataset_log)
    spark = dataset_log.sparkSession
    stored = transactions if store_table is None else spark.table(store_table)
    counts = stored.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"))
    report = deleted.join(counts, "dataset_id", "left").select(
        "dataset_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_removed")
    )
    if store_table is not None:
        # Counted before the rows go.
        report = materialize(report, "purged")
        _remove_datasets(stored, deleted, store_table)
    return report


def _remove_datasets(stored: DataFrame, deleted: DataFrame, table: str) -> None:
    """Write what stays of each affected partition to new files, then point the partition at them.

    A partition has its old files or its new ones at any time. So a run that stops on its way
    loses nothing, and the next one removes the rest.
    """
    spark, parts = stored.sparkSession, ["tx_month", "load"]
    affected = materialize(stored.join(deleted, "dataset_id", "left_semi").select(parts).distinct(), "purged-months")
    same = (F.col("tx_month").eqNullSafe(F.col("m"))) & (F.col("load") == F.col("l"))
    kept = stored.join(affected.toDF("m", "l"), same, "left_semi").join(deleted, "dataset_id", "left_anti").select(stored.columns)
    folder = f"{_table_location(spark, table)}/rewritten-{uuid.uuid4().hex}"
    kept.hint("rebalance", *parts).write.partitionBy(*parts).parquet(folder)
    left = spark.read.schema(stored.schema).parquet(folder).select(*parts, F.lit(True).alias("left")).distinct()
    partitions = affected.toDF("m", "l").join(left, same, "left").select("m", "l", "left").collect()
    if any(row["left"] is None for row in partitions):
        kept.drop(*parts).limit(0).write.parquet(f"{folder}/nothing")
    for month, load, has_rows in partitions:
        value = "null" if month is None else f"'{month}'"
        place = f"tx_month={month or '__HIVE_DEFAULT_PARTITION__'}/load={load}" if has_rows else "nothing"
        spark.sql(f"ALTER TABLE {table} PARTITION (tx_month = {value}, load = '{load}') SET LOCATION '{folder}/{place}'")
    spark.catalog.refreshTable(table)


def dataset_growth(dataset_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rows and frauds that each dataset's last upload added, with its day.

    Datasets without rows count 0, and rows of a dataset that was never uploaded have no day.
    """
    uploads = dataset_log.where("action = 'upload'").groupBy("dataset_id").agg(F.max_by("at", "log_id").cast("date").alias("upload_day"))
    rows = transactions.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("tx_fraud") == 1).alias("n_fraud"))
    return uploads.join(rows, "dataset_id", "full").select(
        "dataset_id", "upload_day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_fraud")]
    )


def open_dataset(dataset_log: DataFrame, stored: DataFrame, dataset_id: int = 101, tx_month: str | None = None) -> DataFrame:
    """Rows of a current dataset in the store, of one month or all, with its registered name.

    ``stored`` is a table written by ``store_by_month``; a month reads only its own files.
    Raises ``ValueError`` where the registry has no current dataset of that id.
    """
    entry = dataset_catalog(dataset_log).where(F.col("dataset_id") == dataset_id).select("file_name").first()
    if entry is None:
        raise ValueError(f"dataset {dataset_id} is not registered")
    return browse_filter(stored, dataset_id, None, tx_month).select(
        F.lit(entry["file_name"]).cast("string").alias("file_name"), "transaction_id", "tx_time", "customer_id",
        "terminal_id", "tx_amount", "tx_fraud", "tx_fraud_scenario", "tx_month",
    )


def store_by_month(
    transactions: DataFrame,
    table: str,
    path: str | None = None,
    comment: str = "Card transactions partitioned by transaction month (MM-yyyy)",
) -> DataFrame:
    """Store every row with its parsed time in a table partitioned by ``tx_month`` and ``load``.

    ``load`` is ``first`` for these rows; later loads add partitions of their own.

    Rows are clustered by month with a ``rebalance`` hint before writing: adaptive
    execution splits a busy month over as many writer tasks as its size needs and
    merges small ones, so files stay near the advisory size and no task writes
    files for every month. Fails if the table exists. Returns the stored row count
    per month, read back from the table.
    """
    spark = transactions.sparkSession
    if spark.catalog.tableExists(table):
        raise ValueError(f"table {table} already exists")
    t = valid_time("tx_datetime")
    rows = transactions.withColumn("tx_time", t).withColumn("tx_month", month_text(t)).withColumn("load", F.lit("first"))
    writer = rows.hint("rebalance", "tx_month").write.partitionBy("tx_month", "load").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    escaped = comment.replace("'", "\\'")
    spark.sql(f"COMMENT ON TABLE {table} IS '{escaped}'")
    return spark.table(table).groupBy("tx_month").agg(F.count(F.lit(1)).alias("n_rows"))


def run_dataset_catalog(spark: SparkSession, folder: str) -> DataFrame:
    table = run_table_name("dataset_registry")
    return merge_into_catalog(read_table(spark, folder, "dataset_log"), table, scratch_path(spark, table))


def run_dataset_catalog_stats(spark: SparkSession, folder: str) -> DataFrame:
    return dataset_catalog_stats(read_table(spark, folder, "dataset_log"), read_transactions(spark, folder))


def run_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def run_store_by_month(spark: SparkSession, folder: str) -> DataFrame:
    table = run_table_name("transactions_by_month")
    return store_by_month(read_transactions(spark, folder), table, path=scratch_path(spark, table))


def run_dataset_growth(spark: SparkSession, folder: str) -> DataFrame:
    return dataset_growth(read_table(spark, folder, "dataset_log"), read_transactions(spark, folder))


def run_open_dataset(spark: SparkSession, folder: str) -> DataFrame:
    table = run_table_name("transactions_by_month")
    store_by_month(read_transactions(spark, folder), table, path=scratch_path(spark, table))
    return open_dataset(read_table(spark, folder, "dataset_log"), spark.table(table))


def run_purge_deleted_datasets(spark: SparkSession, folder: str) -> DataFrame:
    transactions = read_transactions(spark, folder)
    table = run_table_name("transactions_by_month")
    store_by_month(transactions, table, path=scratch_path(spark, table)).collect()
    report = purge_deleted_datasets(read_table(spark, folder, "dataset_log"), transactions, table)
    return report


# ---- DuckDB statements of the same results -----------------------------------------


_FOLD_SQL = """
  WITH l AS (SELECT *, max(CASE WHEN action IN ('upload', 'delete') THEN log_id END)
                        OVER (PARTITION BY dataset_id) AS base FROM dataset_log),
  b AS (SELECT dataset_id, action AS base_action, "at" AS base_at, file_name, description, file_path
        FROM l WHERE log_id = base),
  e AS (SELECT dataset_id, arg_max(file_name, log_id) AS e_name, arg_max(description, log_id) AS e_desc,
               arg_max("at", log_id) AS e_at, count(*) AS n_edits
        FROM l WHERE action = 'edit' AND log_id > base GROUP BY dataset_id)
  SELECT b.dataset_id,
         CASE WHEN n_edits > 0 THEN e_name ELSE file_name END AS file_name,
         CASE WHEN n_edits > 0 THEN e_desc ELSE description END AS description,
         file_path, base_at AS uploaded_at,
         CASE WHEN n_edits > 0 THEN e_at ELSE base_at END AS last_changed_at
  FROM b LEFT JOIN e USING (dataset_id) WHERE base_action = 'upload'
"""

DATASET_CATALOG_SQL = _FOLD_SQL

DATASET_CATALOG_STATS_SQL = f"""
WITH c AS ({_FOLD_SQL}),
s AS (SELECT dataset_id, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
             min({VALID_TIME_SQL}) AS first_time, max({VALID_TIME_SQL}) AS last_time,
             count(*) FILTER (WHERE tx_fraud = 1) AS n_fraud
      FROM card_transactions GROUP BY dataset_id)
SELECT c.dataset_id, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(n_customers, 0) AS BIGINT) AS n_customers,
       first_time, last_time, CAST(coalesce(n_fraud, 0) AS BIGINT) AS n_fraud
FROM c LEFT JOIN s USING (dataset_id)
"""

PURGE_DELETED_DATASETS_SQL = """
WITH l AS (SELECT *, max(CASE WHEN action IN ('upload', 'delete') THEN log_id END)
                      OVER (PARTITION BY dataset_id) AS base FROM dataset_log),
d AS (SELECT DISTINCT dataset_id FROM l WHERE log_id = base AND action = 'delete'
        AND dataset_id IN (SELECT dataset_id FROM dataset_log WHERE action = 'upload'))
SELECT d.dataset_id, CAST(count(t.dataset_id) AS BIGINT) AS n_removed
FROM d LEFT JOIN card_transactions t USING (dataset_id) GROUP BY d.dataset_id
"""

STORE_BY_MONTH_SQL = f"""
SELECT strftime({VALID_LOCAL_TIME_SQL}, '%m-%Y') AS tx_month, CAST(count(*) AS BIGINT) AS n_rows
FROM card_transactions GROUP BY 1
"""

DATASET_GROWTH_SQL = """
WITH u AS (SELECT dataset_id, CAST(arg_max("at", log_id) AS DATE) AS upload_day FROM dataset_log WHERE action = 'upload' GROUP BY 1),
t AS (SELECT dataset_id, count(*) AS n_rows, count(*) FILTER (WHERE tx_fraud = 1) AS n_fraud FROM card_transactions GROUP BY 1)
SELECT dataset_id, upload_day, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(n_fraud, 0) AS BIGINT) AS n_fraud
FROM u FULL JOIN t USING (dataset_id)
"""

OPEN_DATASET_SQL = f"""
SELECT file_name, transaction_id, {VALID_TIME_SQL} AS tx_time, customer_id, terminal_id, tx_amount, tx_fraud, tx_fraud_scenario,
       strftime({VALID_LOCAL_TIME_SQL}, '%m-%Y') AS tx_month
FROM card_transactions, (SELECT file_name FROM ({_FOLD_SQL}) WHERE dataset_id = 101) WHERE dataset_id = 101
"""
