"""How far the records posted for scoring have drifted from the stored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.functions.labels import amount_is_number
from txlens.functions.times import TIME_FEATURES, month_text, valid_time
from txlens.operators.grouping import together
from txlens.operators.ordering import prefix_sums
from txlens.plans.scoring import first_deliveries
from txlens.plans.sqlparts import VALID_LOCAL_TIME_SQL
from txlens.session import materialize
from txlens.sources.tables import read_table, read_transactions

DRIFT_INPUTS = ("tx_amount", "tx_hour", "tx_day_of_week")


def input_values(rows: DataFrame, *by: str) -> DataFrame:
    """``by``, ``input``, ``value`` and ``n``: how often each value of a model input occurs."""
    timed = rows.select(*by, F.when(amount_is_number(), F.col("tx_amount")).alias("tx_amount"), valid_time().alias("__time"))
    value = lambda name: F.col(name) if name == "tx_amount" else TIME_FEATURES[name]("__time").cast("double")
    pairs = F.inline(F.array(*[F.struct(F.lit(name).alias("input"), value(name).alias("value")) for name in DRIFT_INPUTS]))
    return timed.select(*by, pairs).where("value IS NOT NULL").groupBy(*by, "input", "value").agg(F.count(F.lit(1)).alias("n"))


def input_drift(requests: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per month of arrival and model input, the greatest distance of its distribution from the stored one.

    That is the Kolmogorov-Smirnov distance: 0 for equal distributions, 1 for values that lie
    wholly apart, null if either side has none. Between two values of a month only the stored
    share grows, so it is needed just at and just below each of them.
    """
    live = first_deliveries(requests).withColumn("received_month", month_text("received_at"))
    live = materialize(live.select("received_month", "tx_amount", "tx_datetime"), "live-inputs")
    monthly = materialize(input_values(live, "received_month"), "live-values")
    stored = input_values(together(transactions).dropDuplicates())
    # Every value on either side, with how often it is stored.
    values = stored.unionByName(monthly.select("input", "value").distinct().withColumn("n", F.lit(0).cast("long"))).groupBy("input", "value").agg(F.sum("n").alias("n"))
    below = materialize(prefix_sums(values, ["input"], "value", ["n"]), "stored-shares").withColumnsRenamed({"n": "stored", "n_before": "stored_before"})
    both = prefix_sums(monthly, ["received_month", "input"], "value", ["n"]).join(below, ["input", "value"])
    n_live = monthly.groupBy("received_month", "input").agg(F.sum("n").alias("n_live"))
    n_stored = below.groupBy("input").agg(F.sum("stored").alias("n_stored"))
    inputs = F.explode(F.array(*map(F.lit, DRIFT_INPUTS))).alias("input")
    totals = live.select("received_month").distinct().select("received_month", inputs).join(n_live, ["received_month", "input"], "left").join(n_stored, "input", "left")
    totals = totals.fillna(0, ["n_live", "n_stored"])
    apart = lambda mine, other: F.abs(F.try_divide(mine.cast("double"), "n_live") - F.try_divide(other.cast("double"), "n_stored"))
    gaps = totals.join(both, ["received_month", "input"], "left").withColumn(
        "gap", F.greatest(apart(F.col("n_before"), F.col("stored_before")), apart(F.col("n_before") + F.col("n"), F.col("stored_before") + F.col("stored")))
    )
    return gaps.groupBy("received_month", "input", "n_live", "n_stored").agg(F.max("gap").alias("drift"))


def run_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    return input_drift(read_table(spark, folder, "live_requests"), read_transactions(spark, folder))


# The same distances in DuckDB SQL: both shares at every value of either side.

_INPUTS_SQL = f"""
  SELECT *, unnest(['tx_amount', 'tx_hour', 'tx_day_of_week']) AS input,
         unnest([CASE WHEN NOT isnan(tx_amount) THEN tx_amount END, CAST(hour(ts) AS DOUBLE), CAST(dayofweek(ts) + 1 AS DOUBLE)]) AS value
"""
INPUT_DRIFT_SQL = f"""
WITH first AS (
  SELECT strftime(received_at AT TIME ZONE 'UTC', '%m-%Y') AS received_month, tx_amount, {VALID_LOCAL_TIME_SQL} AS ts
  FROM live_requests QUALIFY row_number() OVER (PARTITION BY request_id, transaction_id
    ORDER BY received_at, tx_datetime NULLS FIRST, customer_id NULLS FIRST, terminal_id NULLS FIRST, tx_amount NULLS FIRST, tx_fraud NULLS FIRST) = 1),
live AS ({_INPUTS_SQL} FROM first),
stored AS ({_INPUTS_SQL} FROM (SELECT *, {VALID_LOCAL_TIME_SQL} AS ts FROM (SELECT DISTINCT * FROM card_transactions))),
months AS (SELECT received_month, input, count(value) AS n_live FROM live GROUP BY ALL),
stores AS (SELECT input, count(value) AS n_stored FROM stored GROUP BY ALL),
points AS (
  SELECT received_month, input, value, 1 AS live, 0 AS stored FROM live WHERE value IS NOT NULL
  UNION ALL SELECT received_month, input, value, 0, 1 FROM stored JOIN (SELECT DISTINCT received_month FROM live) ON true WHERE value IS NOT NULL),
shares AS (SELECT received_month, input, sum(live) OVER upto AS live, sum(stored) OVER upto AS stored FROM points
           WINDOW upto AS (PARTITION BY received_month, input ORDER BY value))
SELECT m.received_month, m.input, m.n_live, s.n_stored,
       max(CASE WHEN n_live > 0 AND n_stored > 0 THEN abs(live / n_live - stored / n_stored) END) AS drift
FROM months m JOIN stores s USING (input) LEFT JOIN shares h ON h.received_month = m.received_month AND h.input = m.input
GROUP BY ALL
"""
