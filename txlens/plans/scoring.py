"""Scoring transactions with a saved logistic model, and the per-customer risk views.

Scoring is a projection (no shuffle); per-customer views add one partial / final
aggregate on ``customer_id``. The hot test card is combined inside each task
before the shuffle, so it never holds more than one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlens.functions.model import (
    TIME_TERMS,
    LogisticModel,
    load_model,
    model_inputs,
    scorable,
    with_model_inputs,
)
from txlens.functions.times import time_feature_columns, valid_time
from txlens.operators.filters import filter_dataset
from txlens.operators.ordering import number_rows
from txlens.plans.sqlparts import VALID_LOCAL_TIME_SQL
from txlens.sources.tables import read_model_terms, read_table, read_transactions

DEFAULT_MODEL = "amount_time_v1"


def time_features(transactions: DataFrame) -> DataFrame:
    """The model's time inputs of every row (null without a valid time)."""
    feats = time_feature_columns(valid_time("tx_datetime"))
    return transactions.select(
        "transaction_id", "dataset_id", "customer_id", "tx_amount", "tx_fraud", *[c.alias(n) for n, c in feats.items()]
    )


def feature_vectors(transactions: DataFrame, model: LogisticModel) -> DataFrame:
    """Raw and standardised inputs of each scorable row, in the model's term order."""
    inputs = model_inputs()
    rows = with_model_inputs(transactions.where(model.has_inputs()))
    return rows.select(
        "transaction_id",
        "dataset_id",
        F.array(*[inputs[t].cast("double") for t in model.inputs]).alias("features"),
        F.array(*model.scaled(inputs)).alias("scaled_features"),
    )


def with_score(rows: DataFrame, model: LogisticModel, name: str = "fraud_probability") -> DataFrame:
    """Append the fraud probability; rows lacking a model input get null."""
    inputs = model_inputs()
    return with_model_inputs(rows).withColumn(name, F.when(model.complete(inputs), model.probability(inputs)))


def prediction(p: str = "fraud_probability") -> F.Column:
    """Class 1 when the probability is above one half (exactly 0.5 gives 0)."""
    return F.when(F.col(p) > 0.5, F.lit(1.0)).when(F.col(p).isNotNull(), F.lit(0.0))


def score_transactions(transactions: DataFrame, model: LogisticModel) -> DataFrame:
    """Fraud probability, class percentages and predicted class of every row with all inputs."""
    scored = with_score(transactions.where(model.has_inputs()), model)
    return scored.select(
        "transaction_id",
        "dataset_id",
        "customer_id",
        "tx_fraud",
        "fraud_probability",
        (100.0 - 100.0 * F.col("fraud_probability")).alias("not_fraud"),
        (100.0 * F.col("fraud_probability")).alias("fraud"),
        prediction().alias("prediction"),
    )


REPORT_COLUMNS = [
    "transaction_id",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_fraud",
    "tx_fraud_scenario",
    "tx_hour",
    "tx_day_of_week",
    "tx_day",
    "tx_month_num",
    "prediction",
]


def score_report_rows(transactions: DataFrame, model: LogisticModel, dataset_id: int = 101) -> DataFrame:
    """One dataset's scorable rows with time features and predicted class, no model internals."""
    rows = with_model_inputs(filter_dataset(transactions, dataset_id).where(scorable()))
    feats = {name: model_inputs()[name] for name in TIME_TERMS}
    p = model.probability(model_inputs())
    return rows.withColumns(feats).withColumn("fraud_probability", p).withColumn("prediction", prediction()).select(
        *REPORT_COLUMNS
    )


def _customer_scores(transactions: DataFrame, model: LogisticModel) -> DataFrame:
    rows = with_model_inputs(transactions.where(F.col("customer_id").isNotNull() & model.has_inputs()))
    return rows.select("customer_id", model.probability(model_inputs()).alias("p"))


def customer_risk(transactions: DataFrame, model: LogisticModel) -> DataFrame:
    """Mean not-fraud / fraud percentages per customer, numbered by customer id."""
    per_customer = _customer_scores(transactions, model).groupBy("customer_id").agg(F.avg("p").alias("p"))
    risk = per_customer.select(
        "customer_id", (100.0 - 100.0 * F.col("p")).alias("not_fraud"), (100.0 * F.col("p")).alias("fraud")
    )
    return number_rows(risk, [F.col("customer_id").asc()], "position").select(
        "position", "customer_id", "not_fraud", "fraud"
    )


def customer_fraud_probability(transactions: DataFrame, model: LogisticModel) -> DataFrame:
    """Mean fraud probability and number of scored rows per customer."""
    return (
        _customer_scores(transactions, model)
        .groupBy("customer_id")
        .agg(F.avg("p").alias("fraud_probability"), F.count(F.lit(1)).alias("n_scored"))
    )


def top_risk_transactions(transactions: DataFrame, model: LogisticModel, k: int = 100) -> DataFrame:
    """The ``k`` distinct rows with the highest fraud probability (exact repeats once).

    The ``k``-th highest distinct probability has at least ``k`` distinct rows at or above
    it, so only those rows are freed of repeats and ordered.
    """
    rows = with_model_inputs(transactions.where(model.has_inputs()))
    scored = rows.select(*transactions.columns, model.probability(model_inputs()).alias("fraud_probability"))
    rank_order = [F.desc("fraud_probability"), F.asc("transaction_id"), F.asc("dataset_id"), F.asc("tx_amount")]
    tie_break = [F.col(c).asc_nulls_first() for c in transactions.columns if c not in ("transaction_id", "dataset_id", "tx_amount")]
    highest = scored.select("fraud_probability").distinct().orderBy(F.desc("fraud_probability")).limit(k)
    lowest = highest.agg(F.min("fraud_probability")).first()[0]
    source = scored.where(F.col("fraud_probability") >= F.lit(lowest))
    top = source.dropDuplicates(transactions.columns).orderBy(*rank_order, *tie_break).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*rank_order, *tie_break)).cast("int").alias("rank"),
        "transaction_id",
        "dataset_id",
        "customer_id",
        "tx_amount",
        "fraud_probability",
    )


def riskiest_customers(
    transactions: DataFrame, model: LogisticModel, k: int = 50, min_scored: int = 20
) -> DataFrame:
    """The ``k`` customers with the highest mean probability among those with ``min_scored`` rows."""
    per_customer = (
        _customer_scores(transactions, model)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_scored"), F.avg("p").alias("fraud_probability"))
        .where(F.col("n_scored") >= min_scored)
    )
    order = [F.desc("fraud_probability"), F.asc("customer_id")]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "customer_id", "n_scored", "fraud_probability"
    )


RECORD_KEY = ["request_id", "transaction_id"]


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per record (request_id, transaction_id): its earliest delivery.

    Deliveries at the same instant are ordered by their remaining fields (nulls
    first), so the choice is deterministic. ``min`` over a struct is a partial
    aggregate, so re-sends and double deliveries collapse inside each task before
    the shuffle on the record key.
    """
    others = [c for c in requests.columns if c not in RECORD_KEY and c != "received_at"]
    first = requests.groupBy(*RECORD_KEY).agg(
        F.min(F.struct("received_at", *others)).alias("__first"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )
    ordered = [c for c in requests.columns if c not in RECORD_KEY]
    return first.select(*RECORD_KEY, *[F.col(f"__first.{c}").alias(c) for c in ordered], "n_deliveries")


def score_requests(requests: DataFrame, model: LogisticModel) -> DataFrame:
    """Score every distinct posted record; records lacking an input get nulls."""
    scored = with_score(first_deliveries(requests), model)
    return scored.select(
        "request_id",
        "transaction_id",
        "received_at",
        "customer_id",
        "tx_fraud",
        "fraud_probability",
        prediction().cast("int").alias("prediction"),
    )


# ---- jobs over a table folder ----------------------------------------------------


def _model(spark: SparkSession, folder: str, name: str = DEFAULT_MODEL) -> LogisticModel:
    return load_model(read_model_terms(spark, folder), name)


def run_time_features(spark: SparkSession, folder: str) -> DataFrame:
    return time_features(read_transactions(spark, folder))


def run_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return feature_vectors(read_transactions(spark, folder), _model(spark, folder))


def run_score_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return score_transactions(read_transactions(spark, folder), _model(spark, folder))


def run_score_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return score_report_rows(read_transactions(spark, folder), _model(spark, folder))


def run_customer_risk(spark: SparkSession, folder: str) -> DataFrame:
    return customer_risk(read_transactions(spark, folder), _model(spark, folder))


def run_customer_fraud_probability(spark: SparkSession, folder: str) -> DataFrame:
    return customer_fraud_probability(read_transactions(spark, folder), _model(spark, folder))


def run_top_risk_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return top_risk_transactions(read_transactions(spark, folder), _model(spark, folder))


def run_riskiest_customers(spark: SparkSession, folder: str) -> DataFrame:
    return riskiest_customers(read_transactions(spark, folder), _model(spark, folder))


def run_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    return score_requests(read_table(spark, folder, "live_requests"), _model(spark, folder))


# ---- DuckDB statements of the same results -----------------------------------------

# Probability of model 'amount_time_v1' from its stored terms, for rows with a valid time
# and a numeric amount (columns t = valid local time).
_SCORED_SQL = f"""
  SELECT c.*, 1 / (1 + exp(-(
      m.b0 + m.ca * (c.tx_amount - m.ma) / m.sa
      + coalesce(m.ch * (hour(t) - m.mh) / m.sh, 0)
      + coalesce(m.cw * ((dayofweek(t) + 1) - m.mw) / m.sw, 0)
      + coalesce(m.cd * (day(t) - m.md) / m.sd, 0)
      + coalesce(m.cm * (month(t) - m.mm) / m.sm, 0)))) AS p
  FROM (SELECT *, {VALID_LOCAL_TIME_SQL} AS t FROM card_transactions) c,
       (SELECT
          max(coefficient) FILTER (WHERE term = '(intercept)') AS b0,
          max(coefficient) FILTER (WHERE term = 'tx_amount') AS ca, max(mean) FILTER (WHERE term = 'tx_amount') AS ma,
          max(std) FILTER (WHERE term = 'tx_amount') AS sa,
          max(coefficient) FILTER (WHERE term = 'tx_hour') AS ch, max(mean) FILTER (WHERE term = 'tx_hour') AS mh,
          max(std) FILTER (WHERE term = 'tx_hour') AS sh,
          max(coefficient) FILTER (WHERE term = 'tx_day_of_week') AS cw, max(mean) FILTER (WHERE term = 'tx_day_of_week') AS mw,
          max(std) FILTER (WHERE term = 'tx_day_of_week') AS sw,
          max(coefficient) FILTER (WHERE term = 'tx_day') AS cd, max(mean) FILTER (WHERE term = 'tx_day') AS md,
          max(std) FILTER (WHERE term = 'tx_day') AS sd,
          max(coefficient) FILTER (WHERE term = 'tx_month_num') AS cm, max(mean) FILTER (WHERE term = 'tx_month_num') AS mm,
          max(std) FILTER (WHERE term = 'tx_month_num') AS sm
        FROM model_terms WHERE model_name = 'amount_time_v1') m
  WHERE c.t IS NOT NULL AND c.tx_amount IS NOT NULL AND NOT isnan(c.tx_amount)
"""

SCORE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, dataset_id, customer_id, tx_fraud, p AS fraud_probability, 100 - 100 * p AS not_fraud,
       100 * p AS fraud, CASE WHEN p > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM ({_SCORED_SQL})
"""

SCORE_REPORT_ROWS_SQL = f"""
SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_fraud, tx_fraud_scenario,
       CAST(hour(t) AS INTEGER) AS tx_hour, CAST(dayofweek(t) + 1 AS INTEGER) AS tx_day_of_week,
       CAST(day(t) AS INTEGER) AS tx_day, CAST(month(t) AS INTEGER) AS tx_month_num,
       CASE WHEN p > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM ({_SCORED_SQL}) WHERE dataset_id = 101
"""

CUSTOMER_RISK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS position, customer_id,
       100 - 100 * avg(p) AS not_fraud, 100 * avg(p) AS fraud
FROM ({_SCORED_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_FRAUD_PROBABILITY_SQL = f"""
SELECT customer_id, avg(p) AS fraud_probability, CAST(count(*) AS BIGINT) AS n_scored
FROM ({_SCORED_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

TOP_RISK_TRANSACTIONS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY p DESC, transaction_id, dataset_id, tx_amount) AS INTEGER) AS rank,
         transaction_id, dataset_id, customer_id, tx_amount, p AS fraud_probability
  FROM (SELECT DISTINCT * FROM ({_SCORED_SQL}))
) WHERE rank <= 100
"""

RISKIEST_CUSTOMERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg(p) DESC, customer_id) AS INTEGER) AS rank, customer_id,
         CAST(count(*) AS BIGINT) AS n_scored, avg(p) AS fraud_probability
  FROM ({_SCORED_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 20
) WHERE rank <= 50
"""

TIME_FEATURES_SQL = f"""
SELECT transaction_id, dataset_id, customer_id, tx_amount, tx_fraud,
       CAST(hour(t) AS INTEGER) AS tx_hour, CAST(dayofweek(t) + 1 AS INTEGER) AS tx_day_of_week,
       CAST(day(t) AS INTEGER) AS tx_day, CAST(month(t) AS INTEGER) AS tx_month_num
FROM (SELECT *, {VALID_LOCAL_TIME_SQL} AS t FROM card_transactions)
"""


def score_file(spark: SparkSession, path: str, model: LogisticModel) -> DataFrame:
    """Score headed transaction CSV files (one or many records, label optional) without storing them.

    Header names are matched case-insensitively; a blank first header (a leftover
    index column) is dropped, the other columns are kept; rows lacking a model input are
    left out.
    """
    from txlens.operators.filters import drop_index_column

    # Read as text: a bad value makes its row unusable, not the file.
    raw = spark.read.option("header", True).csv(path)
    named = drop_index_column(raw.toDF(*[c.strip().lower() for c in raw.columns]))
    keep = [c for c in ("transaction_id", "customer_id", "tx_fraud") if c in named.columns]
    named = named.withColumns({c: F.col(c).try_cast("int" if c == "tx_fraud" else "bigint") for c in keep})
    named = named.withColumn("tx_amount", F.col("tx_amount").try_cast("double"))
    scored = with_score(named.where(model.has_inputs()), model)
    return scored.select(*named.columns, "fraud_probability", prediction().alias("prediction"))

# Earliest delivery of every posted record, ties broken by the remaining fields (nulls first).
_FIRST_DELIVERY_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, transaction_id
              ORDER BY received_at, tx_datetime NULLS FIRST, customer_id NULLS FIRST, terminal_id NULLS FIRST,
                       tx_amount NULLS FIRST, tx_fraud NULLS FIRST) AS k
    FROM live_requests) WHERE k = 1
"""

SCORE_REQUESTS_SQL = f"""
SELECT request_id, transaction_id, received_at, customer_id, tx_fraud, p AS fraud_probability,
       CAST(CASE WHEN p IS NULL THEN NULL WHEN p > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM (
  SELECT f.*, CASE WHEN t IS NOT NULL AND tx_amount IS NOT NULL AND NOT isnan(tx_amount) THEN
         1 / (1 + exp(-(m.b0 + m.ca * (tx_amount - m.ma) / m.sa + m.ch * (hour(t) - m.mh) / m.sh
                        + m.cw * ((dayofweek(t) + 1) - m.mw) / m.sw))) END AS p
  FROM (SELECT *, {VALID_LOCAL_TIME_SQL} AS t FROM ({_FIRST_DELIVERY_SQL})) f,
       (SELECT max(coefficient) FILTER (WHERE term = '(intercept)') AS b0,
               max(coefficient) FILTER (WHERE term = 'tx_amount') AS ca, max(mean) FILTER (WHERE term = 'tx_amount') AS ma,
               max(std) FILTER (WHERE term = 'tx_amount') AS sa,
               max(coefficient) FILTER (WHERE term = 'tx_hour') AS ch, max(mean) FILTER (WHERE term = 'tx_hour') AS mh,
               max(std) FILTER (WHERE term = 'tx_hour') AS sh,
               max(coefficient) FILTER (WHERE term = 'tx_day_of_week') AS cw,
               max(mean) FILTER (WHERE term = 'tx_day_of_week') AS mw,
               max(std) FILTER (WHERE term = 'tx_day_of_week') AS sw
        FROM model_terms WHERE model_name = 'amount_time_v1') m
)
"""

FEATURE_VECTORS_SQL = f"""
SELECT transaction_id, dataset_id,
       [tx_amount, CAST(dayofweek(t) + 1 AS DOUBLE), CAST(hour(t) AS DOUBLE)] AS features,
       [(tx_amount - m.ma) / m.sa, (CAST(dayofweek(t) + 1 AS DOUBLE) - m.mw) / m.sw,
        (CAST(hour(t) AS DOUBLE) - m.mh) / m.sh] AS scaled_features
FROM (SELECT *, {VALID_LOCAL_TIME_SQL} AS t FROM card_transactions) c,
     (SELECT max(mean) FILTER (WHERE term = 'tx_amount') AS ma, max(std) FILTER (WHERE term = 'tx_amount') AS sa,
             max(mean) FILTER (WHERE term = 'tx_day_of_week') AS mw, max(std) FILTER (WHERE term = 'tx_day_of_week') AS sw,
             max(mean) FILTER (WHERE term = 'tx_hour') AS mh, max(std) FILTER (WHERE term = 'tx_hour') AS sh
      FROM model_terms WHERE model_name = 'amount_time_v1') m
WHERE t IS NOT NULL AND tx_amount IS NOT NULL AND NOT isnan(tx_amount)
"""
