"""Total orders, pages and distributed row numbers.

``paginate`` plans a bounded top-k (``TakeOrderedAndProject``) for shallow pages.
``number_rows`` numbers every row of an arbitrarily large frame without a
single-partition window: it range-partitions on the order keys (plus an input
position, so even a huge group of identical keys is split across tasks), sorts
within partitions, materialises the result under the session checkpoint folder,
and adds each partition's offset from a per-partition count table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.session import materialize

# Pages ending beyond this position are cut from the distributed numbering
# instead of a per-partition top-k that would hold start + length rows per task.
TOP_K_LIMIT = 100_000

_POS_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "index", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (ties broken by input position)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = "__tie"
    ordered = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(n, *order, F.col(tie))
        .sortWithinPartitions(*order, F.col(tie))
        .withColumn("__pos", F.monotonically_increasing_id())
        .drop(tie)
    )
    ordered = materialize(ordered, "numbered")
    part = F.shiftright(F.col("__pos"), _POS_BITS).alias("__part")
    counts = ordered.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
    # One row per range partition: a bounded table, safe to window and broadcast.
    offsets = counts.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    local = F.col("__pos") - F.shiftleft(F.shiftright(F.col("__pos"), _POS_BITS), _POS_BITS)
    return (
        ordered.join(F.broadcast(offsets), F.shiftright(F.col("__pos"), _POS_BITS) == F.col("__part"))
        .withColumn(name, (F.col("__off") + local + 1).cast("long"))
        .drop("__pos", "__part", "__off")
    )


def paginate(df: DataFrame, order: list[Column], start: int = 0, length: int = 10, name: str = "index") -> DataFrame:
    """Rows at positions ``start + 1 .. start + length`` of ``order``, numbered by position.

    Empty past the end. Shallow pages use a top-k; deep pages use ``number_rows``.
    """
    if start < 0 or length < 0:
        raise ValueError("start and length must be non-negative")
    if start + length <= TOP_K_LIMIT:
        page = df.orderBy(*order).offset(start).limit(length)
        # The page holds at most ``length`` rows, so a global window over it is cheap.
        return page.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + start).cast("long"))
    numbered = number_rows(df, order, name)
    return numbered.where((F.col(name) > start) & (F.col(name) <= start + length))


def prefix_sums(df: DataFrame, by: list[str], order: str, values: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over rows of the same ``by`` group that
    come strictly earlier in ``order`` (ascending, unique within the group).

    Distributed: rows are range-partitioned on (by, order) and materialised; each
    range partition's totals form a small table whose exclusive prefix gives the
    partition offsets; the running sum inside a partition is a window over one
    range partition's slice. No group is ever gathered in a single task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by] + [F.col(order)]
    ranged = materialize(df.repartitionByRange(n, *keys).withColumn("__part", F.spark_partition_id()), "ranged")
    totals = ranged.groupBy("__part", *by).agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    # One row per (range partition, group): small, so windowing and broadcasting it is safe.
    w_parts = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__part", *by, *[F.coalesce(F.sum(f"__t_{v}").over(w_parts), F.lit(0)).alias(f"__o_{v}") for v in values]
    )
    w_rows = Window.partitionBy("__part", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(v).over(w_rows), F.lit(0)).alias(f"__l_{v}") for v in values]
    )
    joined = local.join(F.broadcast(offsets), ["__part", *by])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"__o_{v}") + F.col(f"__l_{v}")).alias(f"{v}_before") for v in values],
    )
