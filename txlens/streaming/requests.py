"""Streaming jobs over the scoring-request stream.

Pipeline:

1. ``land_requests`` reads the request stream and keeps, per record
   (request_id, transaction_id), its earliest delivery and its delivery count: a
   streaming aggregation (minimum of a struct led by ``received_at``, ``count``) whose per-record
   state lives in Spark's state store and is checkpointed with the query. The
   aggregation is native and combines re-sends map-side before the shuffle. Each
   micro-batch's changed records are written under ``batch_id=<n>`` (partitioned
   by received date), so a replayed batch overwrites its own output.
2. ``publish_first_deliveries`` reads the landed folder as a stream and passes each
   record key on exactly once, however late it comes, into a Parquet file sink whose commit log makes it exactly-once.
3. Consumers read the first deliveries as a stream and score, alert, quarantine or
   count them under their own checkpoints.

Every ``run_*`` function drains what is available (``availableNow``) and returns
the final table as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.functions.model import LogisticModel, load_model, model_inputs, with_model_inputs
from txlens.functions.times import valid_time
from txlens.plans.sqlparts import VALID_LOCAL_TIME_SQL, VALID_TIME_SQL
from txlens.session import scratch_path
from txlens.sources.streams import table_stream
from txlens.sources.tables import LIVE_REQUESTS_SCHEMA, read_model_terms

RECORD_KEY = ["request_id", "transaction_id"]
LANDED_SCHEMA = T.StructType(
    list(LIVE_REQUESTS_SCHEMA.fields)
    + [
        T.StructField("n_deliveries", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_date", T.DateType()),
    ]
)
# Last delivery of each record, as remembered between micro-batches.
MEMORY_SCHEMA = "request_id bigint, transaction_id bigint, received_at timestamp"
# Partial counts of hours that may still change, as kept between micro-batches.
OPEN_HOURS_SCHEMA = "window_start timestamp, customer_id bigint, n bigint, total_amount double, batch_id bigint, received_until timestamp"

# A record is late when it arrives more than this long after its transaction time.
LATE_AFTER = "2 hours"
LATE_SECONDS = 2 * 3600


def record_versions(requests: DataFrame) -> DataFrame:
    """Streaming frame: per record, its earliest delivery and how many deliveries so far.

    Deliveries at the same instant are ordered by their remaining fields (nulls
    first), so every version of a record carries the same first delivery.
    """
    others = [c for c in requests.columns if c not in RECORD_KEY and c != "received_at"]
    ordered = [c for c in requests.columns if c not in RECORD_KEY]
    return (
        requests.groupBy(*RECORD_KEY)
        .agg(F.min(F.struct("received_at", *others)).alias("__first"), F.count(F.lit(1)).alias("n_deliveries"))
        .select(*RECORD_KEY, *[F.col(f"__first.{c}").alias(c) for c in ordered], "n_deliveries")
    )


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land_requests(requests: DataFrame, store_path: str, checkpoint: str) -> None:
    """Land the request stream (per-record state + per-batch output), draining what is available."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # One writer per received date: a micro-batch is bounded by the trigger size and
        # usually spans one or two dates, so this gives one file per date and batch.
        writers = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        dated = batch.withColumn("received_date", F.to_date("received_at")).repartition(writers, "received_date")
        dated.write.mode("overwrite").partitionBy("received_date").parquet(
            f"{store_path}/batch_id={batch_id}"
        )

    query = (
        record_versions(requests)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)


def publish_first_deliveries(spark: SparkSession, store_path: str, firsts_path: str, checkpoint: str) -> None:
    """Pass each landed record on once (its earliest delivery) into ``firsts_path``."""
    versions = spark.readStream.schema(LANDED_SCHEMA).option("basePath", store_path).parquet(store_path)
    firsts = (
        versions.dropDuplicates(RECORD_KEY)
        .select(*[f.name for f in LIVE_REQUESTS_SCHEMA.fields])
    )
    _append(firsts, firsts_path, checkpoint)


def landed_stream(spark: SparkSession, firsts_path: str) -> DataFrame:
    """First deliveries as a stream: every record exactly once."""
    return spark.readStream.schema(LIVE_REQUESTS_SCHEMA).parquet(firsts_path)


def request_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The landed table: one row per record with its parsed time and total deliveries."""
    latest = latest_versions(store_path, spark, RECORD_KEY)
    return latest.select(
        "request_id",
        "transaction_id",
        "received_at",
        "tx_datetime",
        valid_time("tx_datetime").alias("tx_time"),
        "customer_id",
        "terminal_id",
        "tx_amount",
        "tx_fraud",
        F.col("n_deliveries").cast("long").alias("n_deliveries"),
    )


def _append(frame: DataFrame, path: str, checkpoint: str) -> None:
    query = (
        frame.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)


def scored_stream(records: DataFrame, model: LogisticModel) -> DataFrame:
    inputs = model_inputs()
    p = F.when(model.complete(inputs), model.probability(inputs))
    return with_model_inputs(records).withColumn("fraud_probability", p).withColumn(
        "prediction", F.when(F.col("fraud_probability").isNotNull(), (F.col("fraud_probability") > 0.5).cast("int"))
    )


def score_request_stream(records: DataFrame, model: LogisticModel) -> DataFrame:
    return scored_stream(records, model).select(
        "request_id", "transaction_id", "received_at", "customer_id", "fraud_probability", "prediction"
    )


def fraud_alert_stream(records: DataFrame, model: LogisticModel) -> DataFrame:
    return (
        scored_stream(records, model)
        .where(F.col("fraud_probability") > 0.5)
        .select("request_id", "transaction_id", "received_at", "customer_id", "terminal_id", "tx_amount", "fraud_probability")
    )


def late_record_stream(records: DataFrame) -> DataFrame:
    """Records without a valid time, or arriving more than the lateness limit after it."""
    t = valid_time("tx_datetime")
    lag_us = F.unix_micros(F.col("received_at")) - F.unix_micros(t)
    reason = F.when(t.isNull(), F.lit("no_time")).when(lag_us > LATE_SECONDS * 1_000_000, F.lit("late"))
    return records.select(
        "request_id",
        "transaction_id",
        "received_at",
        "tx_datetime",
        reason.alias("reason"),
        F.floor(lag_us / 1_000_000).cast("long").alias("lag_seconds"),
    ).where(F.col("reason").isNotNull())


def write_partials(records: DataFrame, partials: Callable[[DataFrame], DataFrame], path: str, checkpoint: str) -> None:
    """Write ``partials`` of each micro-batch under ``batch_id=<n>``; a replayed batch overwrites its own.

    Counts, sums and maxima of batches add up to those of the whole stream, so nothing is
    kept in memory between batches, and a record counts however late it comes.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        partials(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    query = (
        records.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)


def latest_versions(path: str, spark: SparkSession, key: list[str]) -> DataFrame:
    """The newest version of each key among upserted micro-batch outputs."""
    rows = spark.read.parquet(path)
    cols = [c for c in rows.columns if c not in key and c != "batch_id"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("v"))
    return latest.select(*key, "v.*")


def customer_risk_partials(records: DataFrame, model: LogisticModel) -> DataFrame:
    inputs = model_inputs()
    rows = with_model_inputs(records.where(F.col("customer_id").isNotNull() & model.has_inputs()))
    scored = rows.select("customer_id", model.probability(inputs).alias("p"))
    return scored.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_scored"), F.sum("p").alias("sum_p"), F.max("p").alias("max_probability")
    )


def customer_risk(partials: DataFrame) -> DataFrame:
    """Mean and largest fraud probability per customer over all micro-batches."""
    return partials.groupBy("customer_id").agg(
        F.sum("n_scored").cast("long").alias("n_scored"),
        (F.sum("sum_p") / F.sum("n_scored")).alias("fraud_probability"),
        F.max("max_probability").alias("max_probability"),
    )


def hourly_partials(records: DataFrame) -> DataFrame:
    """Per hour of transaction time and customer: records that came in time, and their amount."""
    kept = (
        records.withColumn("tx_time", valid_time("tx_datetime"))
        .where(F.col("tx_time").isNotNull())
        .where(F.unix_micros("received_at") - F.unix_micros("tx_time") <= LATE_SECONDS * 1_000_000)
    )
    amount = F.when(F.col("tx_amount").isNotNull() & ~F.isnan("tx_amount"), F.col("tx_amount"))
    return kept.groupBy(F.date_trunc("hour", "tx_time").alias("window_start"), "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(amount).alias("total_amount")
    )


def hourly_volume(partials: DataFrame) -> DataFrame:
    """Records, amount and customers per hour."""
    per_customer = partials.groupBy("window_start", "customer_id").agg(
        F.sum("n").alias("n"), F.sum("total_amount").alias("total_amount")
    )
    return per_customer.groupBy("window_start").agg(
        F.sum("n").cast("long").alias("n"),
        F.sum("total_amount").alias("total_amount"),
        F.count("customer_id").alias("n_customers"),
    )


def close_hours(records: DataFrame, path: str, checkpoint: str) -> None:
    """Emit each hour of a stream of records once, as soon as later records of it would be late.

    ``records`` come once each and in order of arrival. Hours are written to ``path``/closed by
    the micro-batch that closes them. Counts of open hours are kept in ``path``/open, in two
    places that take turns: a repeated batch finds what the one before it left, and what
    belongs to closed hours is gone with the next batch. A row without hour tells how far the
    stream has come.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partials = hourly_partials(batch)
        newest = batch.agg(F.max("received_at")).first()[0]
        if batch_id:
            before = spark.read.schema(OPEN_HOURS_SCHEMA).parquet(f"{path}/open/{(batch_id - 1) % 2}")
            known = before.where("window_start IS NULL").first()["received_until"]
            newest = max((t for t in (newest, known) if t), default=None)
            partials = partials.unionByName(before.where("window_start IS NOT NULL").select(partials.columns))
        until = F.lit(newest).cast("timestamp")
        closed = F.coalesce(F.col("window_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {LATE_AFTER}") <= until, F.lit(False))
        partials = partials.groupBy("window_start", "customer_id").agg(F.sum("n").alias("n"), F.sum("total_amount").alias("total_amount"))
        hourly_volume(partials.where(closed)).write.mode("overwrite").parquet(f"{path}/closed/batch_id={batch_id}")
        mark = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), until.alias("received_until"))
        left = partials.where(~closed).withColumn("batch_id", F.lit(batch_id).cast("long")).unionByName(mark, allowMissingColumns=True)
        left.write.mode("overwrite").parquet(f"{path}/open/{batch_id % 2}")

    _drain(records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def open_hours(spark: SparkSession, path: str) -> DataFrame:
    """Counts of the hours that ``close_hours`` has not closed yet."""
    kept = spark.read.schema(OPEN_HOURS_SCHEMA).parquet(f"{path}/open/*")
    newest = kept.agg(F.max("batch_id")).first()[0]
    return kept.where((F.col("batch_id") == newest) & F.col("window_start").isNotNull())


def minute_delivery_partials(requests: DataFrame) -> DataFrame:
    """Deliveries per arrival minute and request, repeats included."""
    minute = F.date_trunc("minute", "received_at").alias("minute_start")
    return requests.groupBy(minute, "request_id").agg(F.count(F.lit(1)).alias("n"))


def minute_new_partials(records: DataFrame) -> DataFrame:
    """First deliveries of records per arrival minute."""
    return records.groupBy(F.date_trunc("minute", "received_at").alias("minute_start")).agg(F.count(F.lit(1)).alias("n_new"))


def minute_arrivals(deliveries: DataFrame, new: DataFrame) -> DataFrame:
    """Deliveries, new records and requests per arrival minute over all micro-batches."""
    per_request = deliveries.groupBy("minute_start", "request_id").agg(F.sum("n").alias("n"))
    per_minute = per_request.groupBy("minute_start").agg(
        F.sum("n").cast("long").alias("n_deliveries"), F.count(F.lit(1)).alias("n_requests")
    )
    new = new.groupBy("minute_start").agg(F.sum("n_new").alias("n_new"))
    return per_minute.join(new, "minute_start", "left").select(
        "minute_start", "n_deliveries", F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"), "n_requests"
    )


def land_within_horizon(requests: DataFrame, path: str, memory: str, checkpoint: str, horizon: timedelta = timedelta(hours=1)) -> None:
    """Store the deliveries of a stream in arrival order, without repeats that come within ``horizon``.

    A delivery is stored if its record had none in the ``horizon`` before it. What this needs
    to know of earlier micro-batches is each record's last delivery, kept under ``memory``
    until the horizon has passed. So a repeat after that is stored again, unless others came
    in between. Batches are written under their number, and a replayed one overwrites its own.
    """
    length = F.lit(horizon)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("__known", F.lit(False))
        if batch_id:
            known = spark.read.schema(MEMORY_SCHEMA).parquet(f"{memory}/{batch_id - 1}").withColumn("__known", F.lit(True))
            rows = rows.unionByName(known, allowMissingColumns=True)
        others = [F.col(c) for c in batch.columns if c not in RECORD_KEY and c != "received_at"]
        order = Window.partitionBy(*RECORD_KEY).orderBy("received_at", F.desc("__known"), *others)
        before = rows.withColumn("__before", F.lag("received_at").over(order))
        new = before.where("NOT __known").where(F.col("__before").isNull() | (F.col("received_at") > F.col("__before") + length))
        new.select(*batch.columns).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        newest = rows.agg(F.max("received_at")).first()[0]
        last = rows.groupBy(*RECORD_KEY).agg(F.max("received_at").alias("received_at"))
        last.where(F.col("received_at") >= F.lit(newest).cast("timestamp") - length).write.mode("overwrite").parquet(f"{memory}/{batch_id}")

    query = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _drain(query)


# ---- jobs over a table folder ----------------------------------------------------


def _landed(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Run the landing and first-delivery stages; returns (run folder, first deliveries folder)."""
    base = scratch_path(spark, "requests")
    store = f"{base}/store"
    land_requests(table_stream(spark, folder, "live_requests", LIVE_REQUESTS_SCHEMA), store, f"{base}/ck/land")
    publish_first_deliveries(spark, store, f"{base}/firsts", f"{base}/ck/firsts")
    return base, f"{base}/firsts"


def _model(spark: SparkSession, folder: str, name: str = "amount_time_v1") -> LogisticModel:
    return load_model(read_model_terms(spark, folder), name)


def run_stream_request_store(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "requests")
    store = f"{base}/store"
    land_requests(table_stream(spark, folder, "live_requests", LIVE_REQUESTS_SCHEMA), store, f"{base}/ck/land")
    return request_store(spark, store)


def run_stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    base, firsts = _landed(spark, folder)
    _append(score_request_stream(landed_stream(spark, firsts), model), f"{base}/scores", f"{base}/ck/scores")
    return spark.read.parquet(f"{base}/scores")


def run_stream_fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    base, firsts = _landed(spark, folder)
    _append(fraud_alert_stream(landed_stream(spark, firsts), model), f"{base}/alerts", f"{base}/ck/alerts")
    return spark.read.parquet(f"{base}/alerts")


def run_stream_late_records(spark: SparkSession, folder: str) -> DataFrame:
    base, firsts = _landed(spark, folder)
    _append(late_record_stream(landed_stream(spark, firsts)), f"{base}/late", f"{base}/ck/late")
    return spark.read.parquet(f"{base}/late")


def run_stream_customer_risk(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    base, firsts = _landed(spark, folder)
    write_partials(landed_stream(spark, firsts), lambda rows: customer_risk_partials(rows, model), f"{base}/risk", f"{base}/ck/risk")
    return customer_risk(spark.read.parquet(f"{base}/risk"))


def run_stream_minute_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    base, firsts = _landed(spark, folder)
    raw = table_stream(spark, folder, "live_requests", LIVE_REQUESTS_SCHEMA)
    write_partials(raw, minute_delivery_partials, f"{base}/minute_deliveries", f"{base}/ck/minute_deliveries")
    write_partials(landed_stream(spark, firsts), minute_new_partials, f"{base}/minute_new", f"{base}/ck/minute_new")
    return minute_arrivals(spark.read.parquet(f"{base}/minute_deliveries"), spark.read.parquet(f"{base}/minute_new"))


def run_stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly volume of the whole stream; its end closes the hours still open."""
    base, firsts = _landed(spark, folder)
    close_hours(landed_stream(spark, firsts), f"{base}/hours", f"{base}/ck/hours")
    closed = spark.read.parquet(f"{base}/hours/closed").drop("batch_id")
    return closed.unionByName(hourly_volume(open_hours(spark, f"{base}/hours")))


def run_stream_dedup_horizon(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "requests")
    raw = table_stream(spark, folder, "live_requests", LIVE_REQUESTS_SCHEMA)
    land_within_horizon(raw, f"{base}/deliveries", f"{base}/memory", f"{base}/ck/deliveries")
    stored = spark.read.schema(LIVE_REQUESTS_SCHEMA).parquet(f"{base}/deliveries").withColumn("tx_time", valid_time("tx_datetime"))
    return stored.select(*RECORD_KEY, "received_at", "tx_datetime", "tx_time", "customer_id", "terminal_id", "tx_amount", "tx_fraud")


# ---- DuckDB statements of the same results -----------------------------------------

_FIRST_SQL = f"""
  SELECT request_id, transaction_id, received_at, tx_datetime, customer_id, terminal_id, tx_amount, tx_fraud,
         n_deliveries
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id, transaction_id
                  ORDER BY received_at, tx_datetime NULLS FIRST, customer_id NULLS FIRST, terminal_id NULLS FIRST,
                           tx_amount NULLS FIRST, tx_fraud NULLS FIRST) AS k,
               count(*) OVER (PARTITION BY request_id, transaction_id) AS n_deliveries
        FROM live_requests)
  WHERE k = 1
"""

STREAM_REQUEST_STORE_SQL = f"""
SELECT request_id, transaction_id, received_at, tx_datetime, {VALID_TIME_SQL} AS tx_time, customer_id,
       terminal_id, tx_amount, tx_fraud, CAST(n_deliveries AS BIGINT) AS n_deliveries
FROM ({_FIRST_SQL})
"""

_SCORED_REQUESTS_SQL = f"""
  SELECT f.*, CASE WHEN t IS NOT NULL AND tx_amount IS NOT NULL AND NOT isnan(tx_amount) THEN
         1 / (1 + exp(-(m.b0 + m.ca * (tx_amount - m.ma) / m.sa + m.ch * (hour(t) - m.mh) / m.sh
                        + m.cw * ((dayofweek(t) + 1) - m.mw) / m.sw))) END AS p
  FROM (SELECT *, {VALID_LOCAL_TIME_SQL} AS t FROM ({_FIRST_SQL})) f,
       (SELECT max(coefficient) FILTER (WHERE term = '(intercept)') AS b0,
               max(coefficient) FILTER (WHERE term = 'tx_amount') AS ca, max(mean) FILTER (WHERE term = 'tx_amount') AS ma,
               max(std) FILTER (WHERE term = 'tx_amount') AS sa,
               max(coefficient) FILTER (WHERE term = 'tx_hour') AS ch, max(mean) FILTER (WHERE term = 'tx_hour') AS mh,
               max(std) FILTER (WHERE term = 'tx_hour') AS sh,
               max(coefficient) FILTER (WHERE term = 'tx_day_of_week') AS cw,
               max(mean) FILTER (WHERE term = 'tx_day_of_week') AS mw,
               max(std) FILTER (WHERE term = 'tx_day_of_week') AS sw
        FROM model_terms WHERE model_name = 'amount_time_v1') m
"""

STREAM_SCORE_REQUESTS_SQL = f"""
SELECT request_id, transaction_id, received_at, customer_id, p AS fraud_probability,
       CAST(CASE WHEN p IS NULL THEN NULL WHEN p > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM ({_SCORED_REQUESTS_SQL})
"""

STREAM_FRAUD_ALERTS_SQL = f"""
SELECT request_id, transaction_id, received_at, customer_id, terminal_id, tx_amount, p AS fraud_probability
FROM ({_SCORED_REQUESTS_SQL}) WHERE p > 0.5
"""

STREAM_CUSTOMER_RISK_SQL = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_scored, avg(p) AS fraud_probability, max(p) AS max_probability
FROM ({_SCORED_REQUESTS_SQL}) WHERE p IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id
"""

STREAM_LATE_RECORDS_SQL = f"""
SELECT request_id, transaction_id, received_at, tx_datetime,
       CASE WHEN tx_time IS NULL THEN 'no_time' ELSE 'late' END AS reason,
       CAST(floor((epoch_us(received_at) - epoch_us(tx_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT *, {VALID_TIME_SQL} AS tx_time FROM ({_FIRST_SQL}))
WHERE tx_time IS NULL OR epoch_us(received_at) - epoch_us(tx_time) > 7200000000
"""

STREAM_HOURLY_VOLUME_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, tx_time) AS window_start, CAST(count(*) AS BIGINT) AS n,
       sum(tx_amount) FILTER (WHERE tx_amount IS NOT NULL AND NOT isnan(tx_amount)) AS total_amount,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers
FROM (SELECT *, {VALID_TIME_SQL} AS tx_time FROM ({_FIRST_SQL}))
WHERE tx_time IS NOT NULL AND epoch_us(received_at) - epoch_us(tx_time) <= 7200000000
GROUP BY 1
"""

STREAM_MINUTE_ARRIVALS_SQL = f"""
WITH d AS (SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS minute_start, count(*) AS n_deliveries,
                  count(DISTINCT request_id) AS n_requests FROM live_requests GROUP BY 1),
f AS (SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS minute_start, count(*) AS n_new
      FROM ({_FIRST_SQL}) GROUP BY 1)
SELECT d.minute_start, CAST(n_deliveries AS BIGINT) AS n_deliveries, CAST(coalesce(n_new, 0) AS BIGINT) AS n_new,
       CAST(n_requests AS BIGINT) AS n_requests
FROM d LEFT JOIN f USING (minute_start)
"""
