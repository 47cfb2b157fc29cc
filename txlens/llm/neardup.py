"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every set of shingles gets SetSketch registers: minima of hash values on an exponential
scale. Sets that agree in a whole band of registers are candidates. Candidates that belong
together are compared in one task each, or in blocks where they are many: first by the
likelihood of their registers, then on the full sets.

Texts with equal sets are represented by one of them from the start, so copies cost nothing
beyond their sketch.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.llm.prefilter import maybe_in
from txlens.llm.words import BASE, SPACES, between, bound_batches, hash_words, mix
from txlens.operators.components import components
from txlens.session import materialize
from txlens.sources.tables import read_table

SIMILARITY = 0.8
SHINGLE_WORDS = 5
# 40 bands of 6 registers: two sets of similarity 0.8 miss every band five times in a million.
BANDS, ROWS = 40, 6
# Candidates compared in one task.
BLOCK = 400

# Base and rate of the registers, and their largest value.
_SCALE, _RATE, _LARGEST = 1.001, 20.0, 65535
# Candidates are dropped where their registers are this much (in log-likelihood) likelier at a lower similarity.
_UNLIKELY = 10.0
# Sets up to this size are compared as Python sets, which is faster; larger ones as arrays.
_SMALL_SET = 4000
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_SPACE = np.isin(np.arange(256), SPACES)


class Shingler:
    """Distinct shingles of texts as sorted hashes. Case of A-Z doesn't count."""

    def __init__(self, words: int):
        self.words = words

    def __call__(self, text: str | None) -> np.ndarray:
        return np.unique(self.ordered(text))

    def ordered(self, text: str | None) -> np.ndarray:
        """Hashes of all shingles in text order."""
        data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
        word = hash_words(data, *between(data, _SPACE))
        width = min(self.words, len(word))
        if not width:
            return word
        shingle = np.full(len(word) - width + 1, width, np.uint64)
        for k in range(width):
            shingle = (shingle + word[k : len(word) - width + 1 + k]) * np.uint64(BASE)
        return mix(shingle)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set. Those of a union are the larger ones of its parts."""
    low = np.full(len(_FACTORS), (1 << 32) - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 1024):
        low = np.minimum(low, (values[start : start + 1024, None] * _FACTORS + _SHIFTS).min(axis=0))
    exponential = -np.log1p(-(low + 0.5) / 2.0**32) / _RATE
    return np.clip(np.floor(1 - np.log(exponential) / math.log(_SCALE)), 0, _LARGEST).astype(np.uint16)


def _bands(of: np.ndarray) -> np.ndarray:
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in of.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(BASE) + column)
    return key.view(np.int64)


def _may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Whether pairs may be as similar as ``similarity``, and their likeliest similarity.

    ``a`` and ``b`` count the registers in which the first and the second set is larger.
    With the sizes known, the two counts have a likelihood for each similarity.
    """
    u = size_a / (size_a + size_b)
    v = 1 - u
    more = lambda x: -np.log1p(-np.clip(x, 0, 1) * (_SCALE - 1) / _SCALE) / math.log(_SCALE)
    equal = BANDS * ROWS - a - b

    def likelihood(j):
        j = np.minimum(j, np.minimum(u / v, v / u))
        p, q = np.maximum(more(u - v * j), 1e-9), np.maximum(more(v - u * j), 1e-9)
        return a * np.log(p) + b * np.log(q) + equal * np.log(np.maximum(1 - p - q, 1e-9))

    best, at = np.full(len(a), -np.inf), np.zeros(len(a))
    for j in np.linspace(0.5, 1, 26):
        now = likelihood(j)
        at, best = np.where(now > best, j, at), np.maximum(now, best)
    fits = np.minimum(size_a, size_b) >= similarity * np.maximum(size_a, size_b) - 1e-6
    return fits & ((at >= similarity) | (best - likelihood(similarity) < _UNLIKELY)), at


def link_block(ids: np.ndarray, known: np.ndarray, texts: list[str], words: int, percent: int) -> list[tuple[int, int]]:
    """Verified links that join the similar ones of a block, as few as that takes.

    ``known`` names the component that each is already in. Likelier pairs are compared first,
    and pairs that are connected by then aren't compared.
    """
    shingler = Shingler(words)
    sets = [shingler(t) for t in texts]
    sketches, sizes = np.array([registers(s) for s in sets]), np.array([len(s) for s in sets], float)
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    found = []
    for i in range(len(ids) - 1):
        other = np.flatnonzero(known[i + 1 :] != known[i]) + i + 1
        if len(other):
            # Far fewer equal registers than the similarity makes likely: not worth a closer look.
            other = other[np.count_nonzero(sketches[other] == sketches[i], axis=1) > BANDS * ROWS * (percent / 100 - 0.2)]
            above, below = np.count_nonzero(sketches[other] < sketches[i], axis=1), np.count_nonzero(sketches[other] > sketches[i], axis=1)
            maybe, likely = _may_reach(above, below, np.full(len(other), sizes[i]), sizes[other], percent / 100)
            found.append(np.stack([likely[maybe], np.full(maybe.sum(), i), other[maybe]]))
    links = []
    quick = {i: set(s.tolist()) for i, s in enumerate(sets) if len(s) <= _SMALL_SET}
    pairs = np.concatenate(found, axis=1) if found else np.zeros((3, 0))
    for _, i, j in pairs[:, np.argsort(-pairs[0], kind="stable")].T:
        i, j = int(i), int(j)
        if root(known[i]) != root(known[j]):
            a, b = quick.get(i), quick.get(j)
            shared = len(a & b) if a and b else len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                parent[root(known[i])] = root(known[j])
                links.append((int(ids[i]), int(ids[j])))
    return links


def _link(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among the rows of each ``task``; rows have ``id``, ``text`` and ``known``."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")
        return pd.DataFrame(link_block(rows["id"].to_numpy(), rows["known"].to_numpy(), list(rows["text"]), words, percent), columns=["a", "b"], dtype="int64")

    return rows.groupBy("task").applyInPandas(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = round(100 * SIMILARITY)) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents are linked where their shingle sets share ``percent`` of their union or more;
    ``component_id`` is the smallest ``doc_id`` reachable over links. A text with fewer
    words than a shingle is one shingle. Null and blank texts have none and aren't linked.
    Rows of one ``doc_id`` count as linked, and a null ``doc_id`` only follows equal texts.
    """

    @F.pandas_udf("struct<n:bigint,one:bigint,two:bigint,bands:array<bigint>>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        shingler, rows = Shingler(words), []
        for text in texts:
            found = shingler(text)
            ends = [int(mix(found + np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for salt in (1, 2)]
            rows.append((len(found), *ends, _bands(registers(found)) if len(found) else []))
        return pd.DataFrame(rows, columns=["n", "one", "two", "bands"])

    bound_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketched = materialize(docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"), "sketches")
    distinct = materialize(
        sketched.where("n > 0").groupBy("one", "two").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")).where("id IS NOT NULL"), "distinct-sets"
    )
    banded = distinct.select("id", F.explode("bands").alias("band"))
    shared = materialize(banded.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("z")).where("a < z").select("band", "a"), "bands")
    candidates = components(maybe_in(banded, shared, "band").join(shared, "band").select("a", F.col("id").alias("b")))
    links = _verified(docs, candidates, words, percent)
    linked = components(links).withColumnRenamed("id", "of")
    classes = distinct.select("one", "two", "id").join(linked, F.col("id") == F.col("of"), "left").select(
        "one", "two", F.coalesce("component", "id").alias("component_id")
    )
    own = sketched.drop("bands")
    return own.join(classes, ["one", "two"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _verified(docs: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect all candidates that are similar.

    A group of candidates larger than a block is dealt into blocks, with a few members in all
    of them. What this leaves outside the group's largest component is then compared with
    every block, so no link between components is missed.
    """
    sizes = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = candidates.join(sizes, "component").withColumn("blocks", F.ceil(F.col("size") / BLOCK))
    spread = lambda salt: F.xxhash64(F.lit(salt), "id")
    # Texts of other documents are left out before they are shuffled.
    texts = maybe_in(docs.withColumnRenamed("doc_id", "id"), candidates, "id")
    members = members.join(texts, "id").withColumn("block", F.pmod(spread("block"), F.col("blocks")))
    members = materialize(members, "candidates")
    shared = F.pmod(spread("shared"), F.col("size")) < BLOCK // 10
    blocks = F.when(shared, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = members.withColumn("block", F.explode(blocks)).select("id", "text", F.col("id").alias("known"), F.struct("component", "block").alias("task"))
    links = materialize(_link(first, words, percent), "links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    found = components(links).select("id", F.col("component").alias("part"))
    large = materialize(large.join(found, "id", "left").withColumn("known", F.coalesce("part", "id")).drop("part"), "large-groups")
    parts = large.groupBy("component", "known").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("component").agg(F.max_by("known", F.struct("n", "known")).alias("largest"))
    rest = large.join(largest, "component").where("known != largest")
    rests = rest.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("rests"))
    series = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    outside = rest.join(rests, "component").withColumn("rest", F.pmod(spread("rest"), F.col("rests"))).withColumn("block", series(F.col("blocks")))
    inside = large.join(rests, "component").withColumn("rest", series(F.col("rests")))
    task = F.struct("component", "block", "rest").alias("task")
    again = outside.select("id", "text", "known", task).unionByName(inside.select("id", "text", "known", task))
    return links.unionByName(materialize(_link(again, words, percent), "links"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by word pairs, and which document of each stays."""
    found = near_duplicates(read_table(spark, folder, "documents"), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
