"""Leaving out rows before a shuffle, with a bitmap of fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 16 million bits in words of 64, about 10 MB as a broadcast table.
_BITS = 24


def _marked(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``__maybe``: false where ``key`` surely isn't in ``keys``."""
    slot = F.xxhash64(key).bitwiseAND(F.lit((1 << _BITS) - 1))
    word, bit = F.shiftright(slot, 6), F.expr(f"shiftleft(1L, CAST(xxhash64(`{key}`) & 63 AS INT))")
    bitmap = keys.where(F.col(key).isNotNull()).groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    found = rows.withColumn("__slot", word).join(F.broadcast(bitmap), F.col("__slot") == F.col("__word"), "left")
    maybe = F.col(key).isNotNull() & (F.coalesce("__bits", F.lit(0)).bitwiseAND(bit) != 0)
    return found.select(*rows.columns, maybe.alias("__maybe"))


def maybe_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs in ``wanted``, and some others.

    Meant before a join of wide or many rows with few keys. The bitmap doesn't grow with
    ``wanted``; the fuller it gets, the more other rows pass. Null keys never do.
    """
    return _marked(rows, wanted, key).where("__maybe").drop("__maybe")


def without(rows: DataFrame, unwanted: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` doesn't occur in ``unwanted``. Most of the others aren't shuffled."""
    marked = _marked(rows, unwanted, key)
    unclear = marked.where("__maybe").join(unwanted.select(key), key, "left_anti")
    return marked.where("NOT __maybe").unionByName(unclear).drop("__maybe")
