"""One settled version of every transaction that was sent more than once.

A transaction may be stored again with corrections. Its version furthest down the file
counts. Where no single version is the last one, the values on which the last ones agree are
kept, and the competing versions can be listed for review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.plans.quality import distinct_transactions
from txlens.session import materialize
from txlens.sources.tables import TRANSACTION_COLUMNS, read_transactions

KEY = ["dataset_id", "transaction_id"]
SETTLED_COLUMNS = ["tx_datetime", "customer_id", "terminal_id", "tx_amount", "tx_fraud", "tx_fraud_scenario"]


def _agreed(c: str) -> Column:
    """The group's value of a column if all its rows have it, else null."""
    same = (F.min(c) == F.max(c)) & (F.count(c) == F.count(F.lit(1)))
    return F.when(same, F.min(c)).alias(c)


def settle_transactions(versions: DataFrame) -> DataFrame:
    """One row per dataset and transaction from its different ``versions``.

    ``settled`` is false where several versions share the highest ``row_index`` (null ranks
    lowest); columns in which these differ are null then. Versions are first merged per place
    in the file, so one with very many versions is never gathered in a task.
    """
    places = versions.groupBy(*KEY, "row_index").agg(F.count(F.lit(1)).alias("n"), *map(_agreed, SETTLED_COLUMNS))
    # Places differ within a transaction, so the greatest struct is the last place.
    last = F.max(F.struct("row_index", "n", *SETTLED_COLUMNS)).alias("last")
    return places.groupBy(*KEY).agg(last, F.sum("n").alias("n_versions")).select(
        *KEY, *[f"last.{c}" for c in SETTLED_COLUMNS], "n_versions", (F.col("last.n") == 1).alias("settled"), F.col("last.row_index").alias("row_index")
    )


def competing_versions(versions: DataFrame, settled: DataFrame) -> DataFrame:
    """All versions between which the unsettled transactions of ``settled`` are open."""
    is_open = settled.where("NOT settled").select(*[F.col(c).alias(f"open_{c}") for c in (*KEY, "row_index")])
    same = [F.col(c).eqNullSafe(F.col(f"open_{c}")) for c in (*KEY, "row_index")]
    return versions.join(is_open, same, "left_semi")


def settle_store(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settle ``transactions`` and store the result and, for review, its competing versions; returns both.

    Most transactions have one version. These are known by their smallest and greatest row being
    equal, so that only the others' rows are gathered and compared.
    """
    row = F.struct(*[c for c in TRANSACTION_COLUMNS if c not in KEY])
    found = transactions.groupBy(*KEY).agg(F.min(row).alias("low"), F.max(row).alias("high"))
    found = materialize(found.select(*KEY, *[f"high.{c}" for c in SETTLED_COLUMNS], F.col("low").eqNullSafe(F.col("high")).alias("settled")), "transactions")
    once = found.where("settled").withColumn("n_versions", F.lit(1).cast("long"))
    sent_again = transactions.join(found.where("NOT settled").select(*KEY), KEY, "left_semi")
    versions = materialize(distinct_transactions(sent_again).select(*TRANSACTION_COLUMNS), "transaction-versions")
    settled = materialize(settle_transactions(versions), "settled-transactions")
    both = settled.drop("row_index").unionByName(once)
    return both, materialize(competing_versions(versions, settled), "competing-versions")


def run_settle_transactions(spark: SparkSession, folder: str) -> DataFrame:
    settled, _ = settle_store(read_transactions(spark, folder))
    return settled


SETTLE_TRANSACTIONS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM card_transactions),
r AS (SELECT *, rank() OVER (PARTITION BY dataset_id, transaction_id ORDER BY row_index DESC NULLS LAST) AS place,
             count(*) OVER (PARTITION BY dataset_id, transaction_id) AS n_versions FROM v)
SELECT dataset_id, transaction_id,
{"".join(f"  CASE WHEN count(DISTINCT {c}) = 1 AND count({c}) = count(*) THEN min({c}) END AS {c}," for c in SETTLED_COLUMNS)}
  min(n_versions) AS n_versions, count(*) = 1 AS settled
FROM r WHERE place = 1 GROUP BY 1, 2
"""
