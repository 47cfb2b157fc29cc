"""Ingesting uploaded transaction files from their raw lines, and publishing them as datasets.

An upload store is a folder with these tables:

- ``rows``: the typed rows of good lines, by month, those of published datasets apart;
- ``rejects``: refused uploads and bad lines with a reason;
- ``actions``: what the dataset registry has to add for the accepted uploads;
- ``uploads``: the uploads that each load took in;
- ``loads``: the loads that came to their end.

A store of browse totals (``txlens.plans.totals``) has ``counts``, ``uploads`` and ``loads``.

Each load writes into partitions of its own and enters itself in ``loads`` last. Readers
see finished loads only, so what a stopped load left behind never counts, and the next
load takes its uploads in again. One load may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.functions.times import TIME_FORMAT, month_text
from txlens.plans.catalog import merge_into_catalog, run_table_name, store_by_month
from txlens.session import scratch_path
from txlens.sources.tables import read_table
from txlens.sources.uploads import DECIMAL_SHAPE, ROW_COLUMNS, good_rows, header_info, parsed_lines, rejected_lines, split_fields


def upload_headers(lines: DataFrame) -> DataFrame:
    headers = header_info(lines)
    shown = F.transform(F.col("names"), lambda n: F.when(n == "", F.lit("_C0")).otherwise(n))
    data_lines = (
        lines.where(F.col("line_no") > 1)
        .where(F.regexp_replace("line", "\r$", "") != "")
        .groupBy("upload_id")
        .agg(F.count(F.lit(1)).alias("n_data_lines"))
    )
    out = headers.select(
        "upload_id",
        shown.alias("columns"),
        F.array_contains(F.col("names"), "").alias("has_index"),
        "missing",
        (F.size("missing") == 0).alias("accepted"),
    )
    return out.join(data_lines, "upload_id", "left").select(
        "upload_id", "columns", "has_index", "missing", "accepted",
        F.coalesce("n_data_lines", F.lit(0)).cast("long").alias("n_data_lines"),
    )


STORE_SCHEMAS = {
    "rows": "upload_id bigint, line_no int, transaction_id bigint, tx_datetime string, customer_id bigint, terminal_id bigint, "
    "tx_amount double, tx_fraud int, tx_time timestamp, dataset_id bigint, load string, published boolean, tx_month string",
    "rejects": "upload_id bigint, line_no int, reason string, line string, load string",
    "actions": "log_id bigint, upload_id bigint, dataset_id bigint, action string, at timestamp, file_name string, "
    "description string, file_path string, load string",
    "uploads": "upload_id bigint, load string",
    "loads": "load string",
    "counts": "dataset_id bigint, tx_month string, customer_id bigint, tx_fraud int, n bigint, load string",
}


def parse_uploads(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejects) of the uploads in ``lines``."""
    headers = header_info(lines)
    parsed = parsed_lines(lines, headers)
    return good_rows(parsed), rejected_lines(lines, parsed, headers)


def _stored_files(spark: SparkSession, store: str, name: str) -> DataFrame:
    try:
        return spark.read.schema(STORE_SCHEMAS[name]).parquet(f"{store}/{name}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORE_SCHEMAS[name])


def stored(spark: SparkSession, store: str, name: str, keep_load: bool = False) -> DataFrame:
    """Table ``name`` of an upload store as its finished loads left it; empty before the first."""
    rows = _stored_files(spark, store, name).join(_stored_files(spark, store, "loads"), "load", "left_semi")
    return rows if keep_load else rows.drop("load")


def ingest_uploads(lines: DataFrame, store: str, forms: DataFrame | None = None, dataset_log: DataFrame | None = None) -> None:
    """Take the uploads in ``lines`` that ``store`` doesn't hold yet into it.

    With ``forms``, each accepted upload that has one becomes a dataset: its rows carry the
    form's ``dataset_id``, and ``actions`` gets its entry. A form whose ``dataset_id``
    occurs in ``dataset_log`` is left out, so registered datasets keep their rows.
    """
    spark, load = lines.sparkSession, uuid.uuid4().hex

    def add(rows: DataFrame, name: str, *parts: str) -> None:
        rows.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load", *parts).parquet(f"{store}/{name}")

    new = lines.join(stored(spark, store, "uploads"), "upload_id", "left_anti")
    rows, rejects = parse_uploads(new)
    # As the transaction store has them: raw text and parsed time.
    rows = rows.withColumns({"tx_month": month_text("tx_datetime"), "tx_time": F.col("tx_datetime"), "tx_datetime": F.date_format("tx_datetime", TIME_FORMAT)})
    if forms is None:
        rows = rows.withColumn("dataset_id", F.lit(None).cast("bigint"))
    else:
        actions = upload_actions(new, forms, stored(spark, store, "actions"), dataset_log)
        add(actions, "actions")
        written = _stored_files(spark, store, "actions").where(F.col("load") == load)
        rows = rows.join(written.select("upload_id", "dataset_id"), "upload_id", "left")
    add(rows.withColumn("published", F.col("dataset_id").isNotNull()).hint("rebalance", "tx_month"), "rows", "published", "tx_month")
    add(rejects, "rejects")
    add(new.select("upload_id").distinct(), "uploads")
    finish_load(spark, store, load)


def finish_load(spark: SparkSession, store: str, load: str) -> None:
    """Make the rows of ``load`` visible to readers of ``store``."""
    # One row in one file: it is there or not.
    spark.range(1).select(F.lit(load).alias("load")).coalesce(1).write.mode("append").parquet(f"{store}/loads")


def upload_actions(lines: DataFrame, forms: DataFrame, known: DataFrame, dataset_log: DataFrame | None = None) -> DataFrame:
    """An 'upload' action for the registry from the form of each accepted upload.

    ``known`` holds the actions of earlier loads. New log ids follow the highest one there
    and in ``dataset_log``, in upload order. Of several forms of an upload the first sent counts.
    """
    from txlens.operators.ordering import number_rows

    logs = [known] if dataset_log is None else [known, dataset_log]
    for log in logs:
        forms = forms.join(log.select("dataset_id"), "dataset_id", "left_anti")
    start = max(log.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0] for log in logs)
    first = forms.groupBy("upload_id").agg(F.min(F.struct("submitted_at", "dataset_id", "file_name", "description", "file_path")).alias("form"))
    accepted = first.join(header_info(lines).where(F.size("missing") == 0), "upload_id", "left_semi").select("upload_id", "form.*")
    return number_rows(accepted, [F.col("upload_id").asc()], "position").select(
        (F.lit(start) + F.col("position")).cast("long").alias("log_id"),
        "upload_id",
        "dataset_id",
        F.lit("upload").alias("action"),
        F.col("submitted_at").alias("at"),
        "file_name",
        "description",
        "file_path",
    )


def publish_rows(spark: SparkSession, store: str, table: str) -> None:
    """Add the rows of all published datasets to the transaction table ``table``.

    ``table`` was made by ``store_by_month``. The files stay where they are: each month of a
    finished load becomes a partition of the table, all in one step. What is a partition
    already isn't added again, so every row is in the table once, however often this runs.
    """
    new = stored(spark, store, "rows", keep_load=True).where("published")
    names = new.select(F.format_string("tx_month=%s/load=%s", "tx_month", "load").alias("partition"), "tx_month", "load").distinct()
    parts = [
        f"PARTITION (tx_month = '{r['tx_month']}', load = '{r['load']}') LOCATION '{store}/rows/load={r['load']}/published=true/tx_month={r['tx_month']}'"
        for r in names.join(spark.sql(f"SHOW PARTITIONS {table}"), "partition", "left_anti").toLocalIterator()
    ]
    if parts:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(parts)}")


def publication_report(transactions: DataFrame, actions: DataFrame, registry: DataFrame, model) -> DataFrame:
    """Size, frauds and mean fraud score (0 to 100) of each dataset published from an upload.

    Taken from the stored ``transactions`` and the current entries of ``registry``;
    ``actions`` are those of the upload store. Shares and scores are null where no row has a
    label or an amount.
    """
    from txlens.functions.model import model_inputs, with_model_inputs

    inputs = model_inputs()
    rows = with_model_inputs(transactions.join(actions.select("dataset_id"), "dataset_id", "left_semi"), "tx_time", parsed=True)
    score = F.when(F.col("tx_amount").isNotNull(), model.probability(inputs))
    figures = rows.select("dataset_id", "tx_fraud", score.alias("p")).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("tx_fraud") == 1).alias("n_fraud"),
        F.count("tx_fraud").alias("n_labels"),
        F.count("p").alias("n_scored"),
        (100 * F.avg("p")).alias("fraud"),
    )
    published = actions.select("upload_id", "dataset_id").join(registry.select("dataset_id", "file_name"), "dataset_id")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    share = F.when(F.col("n_labels") > 0, 100.0 * F.col("n_fraud") / F.col("n_labels"))
    return published.join(figures, "dataset_id", "left").select(
        "upload_id", "dataset_id", "file_name", count("n_rows"), count("n_fraud"), share.alias("pct_fraud"), count("n_scored"), "fraud"
    )


def publish_uploads(lines: DataFrame, forms: DataFrame, store: str, registry: str, table: str, model) -> DataFrame:
    """Turn accepted uploads into datasets that every job takes by id, and report on each.

    Their entries go into the registry table ``registry`` and their rows into the transaction
    table ``table``. Both steps can be repeated after a stop at any point.
    """
    spark = lines.sparkSession
    known = spark.table(registry).select("dataset_id", F.col("last_log_id").alias("log_id"))
    ingest_uploads(lines, store, forms, known)
    actions = stored(spark, store, "actions")
    current = merge_into_catalog(actions, registry)
    publish_rows(spark, store, table)
    return publication_report(spark.table(table), actions, current, model)


def score_uploads(lines: DataFrame, model) -> DataFrame:
    """Score the good lines that carry an amount, without storing or registering them."""
    from txlens.functions.model import model_inputs, with_model_inputs

    rows, _ = parse_uploads(lines)
    rows = with_model_inputs(rows.where(F.col("tx_amount").isNotNull()), parsed=True)
    p = model.probability(model_inputs())
    return rows.select(
        "upload_id",
        "line_no",
        "transaction_id",
        "customer_id",
        p.alias("fraud_probability"),
        (p > 0.5).cast("int").alias("prediction"),
    )


def score_files(files: DataFrame, model) -> DataFrame:
    """Score every line of posted CSV files, keeping its own columns.

    ``files`` has ``file_id`` and the whole text as ``content``; its first line that isn't
    empty is the header. Each further one is a row: ``names`` has the header's names and
    ``values`` the line's fields, null where empty or missing. A line without a valid time
    or a plain decimal amount isn't scored, and harms no other line.
    """
    from txlens.functions.model import INPUT_PREFIX, model_inputs, with_model_inputs
    from txlens.plans.scoring import prediction

    text = F.regexp_replace("content", "^\ufeff", "")
    lines = F.filter(F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(line, r"\r\z", "")), lambda line: line != "")
    headed = files.select("file_id", lines.alias("lines")).where("size(lines) > 1")
    rows = headed.select("file_id", split_fields(F.col("lines")[0]).alias("names"), F.posexplode("lines").alias("row_no", "line")).where("row_no > 0")
    fields = rows.withColumn("fields", split_fields(F.col("line")))
    filled = lambda value: F.when(value != "", value)
    values = F.transform("names", lambda _, i: filled(F.get(F.col("fields"), i)))
    valued = fields.select("file_id", "row_no", "names", values.alias("values"))
    upper = F.transform("names", lambda name: F.upper(F.trim(name)))
    value = lambda name: F.get(F.col("values"), F.array_position(upper, name).cast("int") - 1)
    amount = F.when(value("TX_AMOUNT").rlike(DECIMAL_SHAPE), value("TX_AMOUNT").try_cast("double"))
    typed = with_model_inputs(valued.withColumns({"tx_datetime": value("TX_DATETIME"), "tx_amount": amount}))
    inputs = model_inputs()
    scored = typed.withColumn("fraud_probability", F.when(model.complete(inputs), model.probability(inputs)))
    times = [F.col(f"{INPUT_PREFIX}{t}").alias(t) for t in ("tx_hour", "tx_day_of_week", "tx_day", "tx_month_num")]
    return scored.select("file_id", "row_no", "names", "values", *times, "fraud_probability", prediction().alias("prediction"))


def run_score_files(spark: SparkSession, folder: str) -> DataFrame:
    from txlens.functions.model import load_model
    from txlens.sources.tables import read_model_terms

    return score_files(read_table(spark, folder, "prediction_files"), load_model(read_model_terms(spark, folder), "amount_time_v1"))


def run_score_uploads(spark: SparkSession, folder: str) -> DataFrame:
    from txlens.functions.model import load_model
    from txlens.sources.tables import read_model_terms

    model = load_model(read_model_terms(spark, folder), "amount_time_v1")
    return score_uploads(read_table(spark, folder, "upload_lines"), model)


def run_upload_headers(spark: SparkSession, folder: str) -> DataFrame:
    return upload_headers(read_table(spark, folder, "upload_lines"))


def run_ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    store = scratch_path(spark, "uploads")
    ingest_uploads(read_table(spark, folder, "upload_lines"), store, read_table(spark, folder, "upload_forms"), read_table(spark, folder, "dataset_log"))
    return stored(spark, store, "rows").withColumn("tx_datetime", F.col("tx_time")).select(*ROW_COLUMNS)


def run_upload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    store = scratch_path(spark, "uploads")
    ingest_uploads(read_table(spark, folder, "upload_lines"), store)
    return stored(spark, store, "rejects")


def run_publish_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every accepted upload that has a form into a store of all transactions."""
    from txlens.functions.model import load_model
    from txlens.sources.tables import read_model_terms, read_transactions

    table, registry = run_table_name("transactions_by_month"), run_table_name("dataset_registry")
    store_by_month(read_transactions(spark, folder), table, scratch_path(spark, table))
    merge_into_catalog(read_table(spark, folder, "dataset_log"), registry, scratch_path(spark, registry))
    model = load_model(read_model_terms(spark, folder), "amount_time_v1")
    return publish_uploads(read_table(spark, folder, "upload_lines"), read_table(spark, folder, "upload_forms"), scratch_path(spark, "uploads"), registry, table, model)
