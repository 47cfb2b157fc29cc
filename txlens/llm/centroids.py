"""Exact k-means over vectors that are cut into blocks of columns.

Each block of columns is kept apart, in chunks of vectors. In a round, every block's tasks
compute the squared distances of their columns to their slice of the centroids; the distances
of a chunk are added up over its blocks, which gives the nearest centroid of each vector; and
each block moves its own slice to the mean of the vectors that chose it. Only centroids pass
through the driver. Everything is integer arithmetic, so results don't depend on the order of
sums.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.session import materialize
from txlens.sources.tables import read_table

CLUSTERS = 8
ROUNDS = 10
SEED = 3
# Steps per 1.0 of a component.
SCALE = 1024
BLOCK_COLUMNS = 32

_CHUNK = 4096
# Sums of squares of up to 1,024 such differences fit 64 bits.
_LARGEST = 1 << 25


def _packed(values: np.ndarray) -> bytes:
    """Integers in the smallest type that holds them all."""
    kind = next(k for k in ("<i2", "<i4", "<i8") if not values.size or np.abs(values).max() <= np.iinfo(k).max)
    return values.astype(kind).tobytes()


def _unpacked(data: bytes, rows: int, columns: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{len(data) // (rows * columns)}").reshape(rows, columns).astype(np.int64)


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = 0
    for batch in batches:
        for start in range(0, len(batch), _CHUNK):
            part = batch.slice(start, _CHUNK)
            values = part["vector"].flatten().to_numpy().reshape(len(part), -1)
            if np.abs(values).max() > _LARGEST:
                raise ValueError(f"a component is beyond {_LARGEST} steps; use a smaller scale")
            cuts = range(0, values.shape[1], BLOCK_COLUMNS)
            # Ids travel with the first block alone.
            ids = [part["vec_id"].to_pylist()] + [None] * (len(cuts) - 1)
            yield pa.RecordBatch.from_arrays([
                pa.array([(part["task"][0].as_py() << 32) + number] * len(cuts), pa.int64()), pa.array(range(len(cuts)), pa.int32()), pa.array([len(part)] * len(cuts), pa.int32()),
                pa.array([_packed(values[:, c : c + BLOCK_COLUMNS]) for c in cuts], pa.binary()), pa.array(ids, pa.list_(pa.int64())),
            ], ["chunk", "block", "size", "data", "ids"])
            number += 1


def _nearest(slices: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Per chunk, the number of the nearest centroid and its squared distance for each vector."""
    k = len(centroids)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block, size, data in zip(*(batch[c].to_pylist() for c in ("block", "size", "data"))):
                mine = centroids[:, block * BLOCK_COLUMNS : (block + 1) * BLOCK_COLUMNS]
                values = _unpacked(data, size, mine.shape[1])
                rows.append(_packed(np.stack([((values - c) ** 2).sum(axis=1) for c in mine])))
            yield pa.RecordBatch.from_arrays([batch["chunk"], batch["size"], pa.array(rows, pa.binary()), batch["ids"]], ["chunk", "size", "data", "ids"])

    def choose(parts: pa.Table) -> pa.Table:
        size = parts["size"][0].as_py()
        total = sum(_unpacked(data, k, size) for data in parts["data"].to_pylist())
        ids = [i for i in parts["ids"] if i.is_valid]
        return pa.table({
            "chunk": parts["chunk"][:1], "nearest": pa.array([total.argmin(axis=0).tolist()], pa.list_(pa.int32())),
            "distances": pa.array([total.min(axis=0).tolist()], pa.list_(pa.int64())), "ids": pa.array([ids[0].as_py()], pa.list_(pa.int64())),
        })

    distances = slices.mapInArrow(partial, "chunk bigint, size int, data binary, ids array<bigint>")
    return distances.groupBy("chunk").applyInArrow(choose, "chunk bigint, nearest array<int>, distances array<bigint>, ids array<bigint>")


def _moved(slices: DataFrame, nearest: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after each block has moved its slice to the means, rounded down."""
    k = len(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block, size, data, chosen in zip(*(batch[c].to_pylist() for c in ("block", "size", "data", "nearest"))):
                values, chosen = _unpacked(data, size, min(BLOCK_COLUMNS, centroids.shape[1] - block * BLOCK_COLUMNS)), np.array(chosen)
                found = np.stack([np.append(values[chosen == c].sum(axis=0), np.count_nonzero(chosen == c)) for c in range(k)])
                sums[block] = sums.get(block, 0) + found
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.ravel().tolist() for s in sums.values()], pa.list_(pa.int64()))], ["block", "sums"])

    def mean(parts: pa.Table) -> pa.Table:
        block = parts["block"][0].as_py()
        sums = np.array(parts["sums"].to_pylist()).sum(axis=0).reshape(k, -1)
        old, count = centroids[:, block * BLOCK_COLUMNS : (block + 1) * BLOCK_COLUMNS], sums[:, -1:]
        return pa.table({"block": parts["block"][:1], "slice": [np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), old).ravel().tolist()]})

    chosen = slices.drop("ids").join(nearest.select("chunk", "nearest"), "chunk")
    new = chosen.mapInArrow(add, "block int, sums array<bigint>").groupBy("block").applyInArrow(mean, "block int, slice array<bigint>").collect()
    return np.concatenate([np.array(row["slice"]).reshape(k, -1) for row in sorted(new)], axis=1)


def cluster(vectors: DataFrame, dimensions: int, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, scale: int = SCALE) -> DataFrame:
    """Assign every vector to one of ``k`` clusters by ``rounds`` rounds of Lloyd's algorithm.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors of another size than ``dimensions``
    and those with a null or non-finite component are left out; components count in whole
    steps of 1 / ``scale``, rounded down. The vectors with the smallest hashes of seed and id
    are the first centroids (null ids last, repeated ids by their components; fewer than ``k``
    if there are fewer vectors). Ties go to the smaller cluster number, and a cluster
    without vectors stays where it is.

    Returns ``vec_id``, ``cluster``, squared ``distance``, its sums over the cluster and over
    all (``cluster_inertia``, ``inertia``), and ``centroid_sha256`` of the components.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    kept = vectors.where((F.size("embedding") == dimensions) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("vector"))
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector").limit(k)
    centroids = np.array([row["vector"] for row in first.collect()], np.int64)
    result = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], result)
    # In buckets, so that the vectors themselves are shuffled once and not in every round.
    table, buckets = f"column_blocks_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = kept.withColumn("task", F.spark_partition_id().cast("long")).mapInArrow(_sliced, "chunk bigint, block int, size int, data binary, ids array<bigint>")
    blocks.repartition(buckets, "chunk").write.bucketBy(buckets, "chunk").saveAsTable(table)
    try:
        slices = spark.table(table)
        for _ in range(rounds):
            moved = _moved(slices, _nearest(slices, centroids), centroids)
            if (moved == centroids).all():
                # Further rounds would change nothing.
                break
            centroids = moved
        nearest = _nearest(slices, centroids).select(F.inline(F.arrays_zip("ids", "nearest", "distances")))
        assigned = materialize(nearest.toDF("vec_id", "cluster", "distance"), "clusters")
    finally:
        spark.sql(f"DROP TABLE {table}")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # One row per cluster.
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn("inertia", F.expr("sum(cluster_inertia) OVER ()"))
    sums = sums.withColumn("centroid_sha256", F.element_at(F.array(*map(F.lit, digests)), F.col("cluster") + 1))
    return assigned.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings with 64 components."""
    return cluster(read_table(spark, folder, "embeddings"), dimensions=64)
