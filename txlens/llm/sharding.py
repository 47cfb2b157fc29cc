"""Spreading rows over training shards on a consistent-hash ring with bounded loads.

The ring has ``RING_SLOTS`` positions. Every shard owns several of them (its virtual
nodes); a row's group hashes to a position and belongs to the first virtual node
clockwise from there. A shard takes rows up to its capacity, its own first; rows over
the capacity continue clockwise to the next shard with room. Capacities differ by at
most one row, so the loads do too, and a changed shard count moves few rows.

Only counts per ring position are planned on the driver: at most ``RING_SLOTS +
HOT_PARTS`` of them at any input size. Rows are placed by built-in functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlens.sources.tables import read_table

RING_SLOTS = 1 << 14
# A ring position is split so that no part holds more than about 1 / HOT_PARTS of all rows.
HOT_PARTS = 4096
VIRTUAL_NODES = 64


def _ring(spark: SparkSession, shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(position, shard) of each virtual node, clockwise. A taken position keeps its lowest shard."""
    nodes = spark.range(shards * virtual_nodes).select(
        (F.col("id") % shards).alias("shard"),
        F.pmod(F.xxhash64(F.lit("node"), F.col("id") % shards, F.floor(F.col("id") / shards)), F.lit(RING_SLOTS)).alias("at"),
    )
    taken: dict[int, int] = {}
    for at, shard in sorted((r["at"], r["shard"]) for r in nodes.collect()):
        taken.setdefault(at, shard)
    # Every shard needs a place, also where others took all of its positions.
    for shard in sorted(set(range(shards)) - set(taken.values())):
        taken[next(p for p in range(shard % RING_SLOTS, 2 * RING_SLOTS) if p % RING_SLOTS not in taken) % RING_SLOTS] = shard
    return sorted(taken.items())


def place_counts(cells: list[tuple[int, int, int]], ring: list[tuple[int, int]], shards: int) -> list[dict]:
    """Ranges of rows per shard for ``cells`` (position, part, rows).

    Returns pieces: rows ``first`` to ``last`` (exclusive) of a cell go to ``shard``,
    numbered from ``slot``.
    """
    total = sum(n for _, _, n in cells)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    pieces = []

    def put(cell, first, last, shard):
        n = min(last - first, room[shard])
        if n > 0:
            pieces.append({"at": cell[0], "part": cell[1], "first": first, "last": first + n, "shard": shard, "slot": filled[shard]})
            room[shard] -= n
            filled[shard] += n
        return first + n

    over: dict[int, list] = {}
    node = 0
    for cell in sorted(cells):
        while node < len(ring) and ring[node][0] < cell[0]:
            node += 1
        at = node % len(ring)
        done = put(cell, 0, cell[2], ring[at][1])
        if done < cell[2]:
            over.setdefault(at, []).append((cell, done))
    # Two rounds pass every shard after each overflow, and the rooms add up to all rows.
    waiting: list = []
    for step in range(2 * len(ring)):
        at = step % len(ring)
        still = []
        for cell, first in waiting:
            first = put(cell, first, cell[2], ring[at][1])
            if first < cell[2]:
                still.append((cell, first))
        waiting = still + over.pop(at, [])
    return pieces


def assign_shards(rows: DataFrame, group: Column, order: list[Column], shards: int = 40, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    Rows of one ``group`` share a ring position and so a shard, as far as its capacity
    allows; a group larger than that runs on into the next shards. ``order`` decides
    among rows of a position; equal rows are interchangeable. A null group is a group
    of its own. An empty input gives an empty result. Input columns named ``shard`` or
    ``slot`` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    spread = F.xxhash64(F.lit("part"), *order)
    placed = rows.withColumn("__group", F.xxhash64(F.lit("group"), group)).withColumn("__at", F.pmod("__group", F.lit(RING_SLOTS)))
    counts = {r["__at"]: r["n"] for r in placed.groupBy("__at").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    hot = {at: -(-n * HOT_PARTS // total) for at, n in counts.items() if n * HOT_PARTS > 4 * total and n > 1000}
    parts = F.lit(0)
    if hot:
        table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps([{"__at": a, "__parts": p} for a, p in hot.items()])), "array<struct<__at:bigint,__parts:bigint>>")))
        placed = placed.join(F.broadcast(table), "__at", "left")
        parts = F.when(F.col("__parts").isNull(), 0).otherwise(F.pmod(spread, F.col("__parts")))
    placed = placed.withColumn("__part", parts.cast("long"))
    cells = [(at, 0, n) for at, n in counts.items() if at not in hot]
    if hot:
        split = placed.where(F.col("__parts").isNotNull()).groupBy("__at", "__part").agg(F.count(F.lit(1)).alias("n"))
        cells += [(r["__at"], r["__part"], r["n"]) for r in split.collect()]
    pieces = place_counts(cells, _ring(spark, shards, virtual_nodes), shards)
    plan = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(pieces)), "array<struct<at:bigint,part:bigint,first:bigint,last:bigint,shard:int,slot:bigint>>"))
    )
    rank = F.row_number().over(Window.partitionBy("__at", "__part").orderBy("__group", *order)) - 1
    ranked = placed.withColumn("__rank", rank)
    inside = (
        (F.col("__at") == F.col("at")) & (F.col("__part") == F.col("part"))
        & (F.col("__rank") >= F.col("first")) & (F.col("__rank") < F.col("last"))
    )
    return ranked.join(F.broadcast(plan), inside).select(
        *[F.col(f"`{c}`") for c in rows.columns], "shard", (F.col("slot") + F.col("__rank") - F.col("first")).cast("long").alias("slot")
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard: row counts differ by at most one.

    Equal texts share a shard unless it fills up among them; the rest then goes to the next.
    A null text has size 16 and the checksum of an empty text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(rows, F.col("text_hash"), [F.col("text_hash"), F.col("doc_id")], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
