"""Connected components of a distributed graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.session import materialize


_PARTS = 16
# Links that one task joins up; their nodes take some 50 MB there.
_LINKS = 200_000


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link the neighbours ``b`` of every ``a`` to the smallest of them and ``a`` itself.

    A node's neighbours are spread over parts, so that those of a hub don't meet in one task.
    """
    parts = F.explode(F.array(*map(F.lit, range(_PARTS)))).alias("part")
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"), parts)
    return edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(_PARTS)).cast("int")).join(smallest, ["a", "part"]).drop("part")


def _join_within_tasks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link every node of one partition's links to the smallest that these reach."""
    parent: dict[int, int] = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for part in parts:
        for a, b in zip(part["a"].tolist(), part["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    for start in range(0, len(nodes), 100_000):
        some = nodes[start : start + 100_000]
        yield pd.DataFrame({"a": some, "b": [root(x) for x in some]}, dtype="int64")


def _joined(edges: DataFrame) -> DataFrame:
    """``edges`` joined up within each task, and what is left of them within as few tasks as can hold it."""
    join = lambda rows: materialize(rows.mapInPandas(_join_within_tasks, "a bigint, b bigint"), "links")
    edges = join(edges.distinct())
    return join(edges.coalesce(max(1, math.ceil(edges.count() / _LINKS))))


def _settled(edges: DataFrame) -> bool:
    """Whether each node has one link, and to one that has none itself."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("x"), F.lit(1).alias("up")), F.struct(F.col("b").alias("x"), F.lit(0).alias("up")))))
    return ends.groupBy("x").agg(F.sum("up").alias("up"), F.min("up").alias("low")).where("up > 1 OR up = 1 AND low = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest reachable id, of every node in ``links`` (``a``, ``b``).

    Links are first joined up within tasks, which settles those that fit into one. For more,
    rounds link the larger neighbours of each node, and after that its smaller ones, to the
    smallest, until every component is a star; their number grows with the logarithm of the
    longest path. Every round is written, so a lost executor costs no earlier round. Links of a
    node to itself and with a null end are ignored.
    """
    edges = _joined(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a AND b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = _to_smallest(larger)
        edges = _joined(smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a != b"))
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
