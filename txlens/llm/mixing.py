"""Mixing document sources to target weights, by weighted sampling without replacement.

Each source gets a budget of words. Whole passes over the source (epochs) come first;
what is left of the budget is filled with documents in the order of Efraimidis-Spirakis
keys, -ln(u) / weight with u a hash of the document, so documents of higher quality come
earlier and a rerun takes the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlens.session import materialize
from txlens.sources.tables import read_table

WORD = "[^\\x20\\x09-\\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
# Sampling weight of documents labelled good, not labelled, and labelled poor.
QUALITY_WEIGHTS = {1: 2.0, None: 1.0, 0: 0.5}
# Key ranges per source. Only the range in which the budget ends is sorted.
_KEY_RANGES = 1024


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word budget ``target`` of each ``source`` from its ``source_size``; one row per source.

    Sources in code point order, null last, get ``weights`` in turn and share the sum of
    all sizes. No budget exceeds ``max_epochs`` times its source; the excess goes to the
    others by weight. Sources reach that limit in the order of size per weight, so one
    pass in that order finds all that do.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    n = F.row_number().over(everything)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((n - 1) % len(weights) + 1).cast("int")))
    limit = F.col("source_size").cast("double") * max_epochs
    fill = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    later = fill.rowsBetween(0, Window.unboundedFollowing)
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy()).cast("double")
    level = (total - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levels = weighted.withColumn("level", level).withColumn("full", limit <= F.col("level") * F.col("weight"))
    rest = F.min(F.when(~F.col("full"), F.struct(limit / F.col("weight"), F.col("level")))).over(Window.partitionBy())
    return levels.select(
        "source", "source_size", F.when(F.col("full"), limit).otherwise(F.least(limit, rest["level"] * F.col("weight"))).alias("target")
    )


def mix(docs: DataFrame, max_epochs: int = MAX_EPOCHS, weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Decide how often each document is taken.

    ``docs`` has ``doc_id``, ``source``, ``size`` (words) and ``weight`` (quality; null,
    zero and negative weights sort last). Returns these rows with ``source_size``,
    ``target`` and ``times``. The last document is taken if that ends nearer to the
    target. Empty documents are never taken in part, so ``times`` is their epochs.
    """
    u = (F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(1e-9)
    keyed = docs.withColumn("__key", -F.log(u) / weight)
    # An exponential key's own distribution function deals a source's documents about evenly.
    keyed = keyed.withColumn("__range", F.floor((1 - F.exp(-F.col("__key"))) * _KEY_RANGES).cast("int"))
    cells = materialize(keyed.groupBy("source", "__range").agg(F.sum("size").alias("cell_size")), "mix-ranges")
    before = Window.partitionBy("source").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, max_epochs)
    size = F.col("source_size")
    epochs = F.when(size > 0, F.least(F.floor(F.col("target") / size), F.lit(max_epochs))).otherwise(0).cast("int")
    budget = F.col("target") - epochs * size
    known = cells.withColumn("cell_before", F.coalesce(F.sum("cell_size").over(before), F.lit(0))).withColumnRenamed("source", "s")
    plan = known.join(targets, F.col("s").eqNullSafe(F.col("source"))).select(
        "s", F.col("__range").alias("r"), "source_size", "target", "cell_before", epochs.alias("epochs"), budget.alias("budget"),
        ((F.col("cell_before") < budget) & (F.col("cell_before") + F.col("cell_size") > budget)).alias("ends_here"),
    )
    placed = keyed.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("__range") == F.col("r"))).drop("s", "r")
    whole = F.col("cell_before") < F.col("budget")
    clear = placed.where(~F.col("ends_here")).withColumn("times", F.col("epochs") + whole.cast("int"))
    upto = Window.partitionBy("source", "__range").orderBy("__key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("cell_before") + F.sum("size").over(upto) - F.col("size") / 2
    last = placed.where("ends_here").withColumn("times", F.col("epochs") + (middle < F.col("budget")).cast("int"))
    return clear.unionByName(last).select(*[F.col(f"`{c}`") for c in docs.columns], "source_size", "target", "times")


def quality_weights(labels: DataFrame) -> DataFrame:
    """Sampling weight per labelled ``doc_id``. Where labels of a document differ, the best counts."""
    best = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return best.select(
        "doc_id", F.when(F.col("quality") == 1, QUALITY_WEIGHTS[1]).when(F.col("quality") == 0, QUALITY_WEIGHTS[0]).otherwise(QUALITY_WEIGHTS[None]).alias("weight")
    )


def weigh(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the sampling ``weight`` of each document from its quality label."""
    return docs.join(quality_weights(labels), "doc_id", "left").fillna({"weight": QUALITY_WEIGHTS[None]})


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, repeats counted."""
    sized = read_table(spark, folder, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    weighed = weigh(materialize(sized, "mix-sizes"), read_table(spark, folder, "labels"))
    return mix(weighed).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).cast("long").alias("taken"))
