"""Streaming ingestion of upload lines.

Lines of one upload may arrive over several micro-batches, header first or not.
Each micro-batch (``foreachBatch``):

1. stores its raw lines under ``lines/batch_id=<n>``;
2. re-parses every upload it touched from all of that upload's lines seen so far
   (copies of a line count once) with the same parser as batch ingestion;
3. writes those uploads' rows and rejects under ``batch_id=<n>``.

A replayed batch overwrites its own folders, so a restart neither loses nor
repeats lines. Readers take, per upload, the output of the newest batch that
touched it (``current_output``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.plans.ingest import parse_uploads
from txlens.session import scratch_path
from txlens.sources.streams import table_stream
from txlens.sources.tables import UPLOAD_LINES_SCHEMA


def _ingest_batch(base: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{base}/lines/batch_id={batch_id}")
        touched = batch.select("upload_id").distinct()
        seen = spark.read.parquet(f"{base}/lines").where(F.col("batch_id") <= batch_id)
        lines = seen.join(touched, "upload_id", "left_semi").dropDuplicates(["upload_id", "line_no"]).drop("batch_id")
        rows, rejects = parse_uploads(lines)
        rows.write.mode("overwrite").parquet(f"{base}/rows/batch_id={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{base}/rejects/batch_id={batch_id}")

    return write


def ingest_upload_stream(lines: DataFrame, base: str, checkpoint: str) -> None:
    query = (
        lines.writeStream.foreachBatch(_ingest_batch(base))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_output(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Rows (``name='rows'``) or rejects of each upload from its newest parse."""
    touched = spark.read.parquet(f"{base}/lines").groupBy("upload_id").agg(F.max("batch_id").alias("batch_id"))
    out = spark.read.parquet(f"{base}/{name}")
    return out.join(touched, ["upload_id", "batch_id"]).drop("batch_id")


def run_stream_ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "upload-stream")
    ingest_upload_stream(table_stream(spark, folder, "upload_lines", UPLOAD_LINES_SCHEMA), base, f"{base}/ck")
    return current_output(spark, base, "rows").select(
        "upload_id", "line_no", "transaction_id", "tx_datetime", "customer_id", "terminal_id", "tx_amount", "tx_fraud"
    )


def run_stream_upload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine side of streaming ingestion: refused uploads and bad lines with reasons."""
    base = scratch_path(spark, "upload-stream")
    ingest_upload_stream(table_stream(spark, folder, "upload_lines", UPLOAD_LINES_SCHEMA), base, f"{base}/ck")
    return current_output(spark, base, "rejects").select("upload_id", "line_no", "reason", "line")
