"""Frequent phrases whose words belong together, mined from a weighted de Bruijn graph.

Every word of a text starts a path over the next words of its piece; a path of the longest
size is an edge between two overlapping nodes. Counts of shorter phrases are never taken from
the text: they are what flows through a node, the sum over the paths that start with it,
where a piece's end has cut some of the paths short. Nodes that pass most of their flow on
to one edge are merged into it.

Most paths are rare. A first look at the texts finds out which path starts may be frequent
and keeps this in a bitmap of fixed size, so the others are cut before they are counted. What
the bitmap can't tell apart is only counted in vain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlens.llm.words import BASE, between, bound_batches, hash_words, mix, summed, text_blocks
from txlens.session import materialize
from txlens.sources.tables import read_table

PHRASE_WORDS = 3
LEAST = 10
# A phrase goes if a longer one has this share of its occurrences, in percent.
SHARE = 50
REPORTED = 2000
# Characters that end a piece of text: line ends and . , ; : ! ?
PIECE_ENDS = (10, 11, 12, 13, *b".,;:!?")

_ENDS = np.isin(np.arange(256), PIECE_ENDS)
_GAPS = _ENDS | np.isin(np.arange(256), [9, 32])
_BITMAP_BITS = 27
# Text per range of hashes in which frequent path starts are sought.
_RANGE_BYTES = 32 << 20


class Paths:
    """Paths of up to ``longest`` words from every word of some texts, as hashes by length."""

    def __init__(self, block: pa.Table, longest: int):
        parts = [t or b"" for t in block["text"].cast(pa.binary()).to_pylist()]
        self.data = np.frombuffer(b"\n".join(parts).lower(), np.uint8)
        self.first, self.end = between(self.data, _GAPS)
        starts = np.cumsum([0] + [len(p) + 1 for p in parts])[:-1]
        langs = block["lang"].combine_chunks().dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        words = np.diff(np.append(np.searchsorted(self.first, starts), len(self.first)))
        self.lang = np.repeat(langs.indices.to_numpy(), words)
        names = [np.frombuffer(name.encode(), np.uint8) for name in self.langs]
        salts = np.array([hash_words(n, np.zeros(1, int), np.array([len(n)]))[0] if len(n) else 0 for n in names], np.uint64)
        word = hash_words(self.data, self.first, self.end)
        piece = np.cumsum(_ENDS[self.data], dtype=np.int32)[self.first]
        self.starts, self.whole = [mix(word + salts[self.lang] * np.uint64(BASE))], [np.ones(len(word), bool)]
        for size in range(1, longest):
            longer, whole = np.zeros(len(word), np.uint64), np.zeros(len(word), bool)
            whole[: len(word) - size] = piece[size:] == piece[: len(word) - size]
            longer[: len(word) - size] = mix(self.starts[-1][: len(word) - size] * np.uint64(BASE) + word[size:])
            self.starts.append(longer)
            self.whole.append(whole)

    def text(self, at: int, size: int) -> str:
        return b" ".join(self.data[self.first[i] : self.end[i]].tobytes() for i in range(at, at + size)).decode()


def _frequent_starts(docs: DataFrame, longest: int, least: int) -> np.ndarray:
    """Bitmap over the highest bits of path hashes; set where ``least`` or more paths may start alike."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = min(16, (size // _RANGE_BYTES).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            paths = Paths(block, longest)
            keys = np.concatenate([(s[w] >> np.uint64(32)).astype(np.uint32) for s, w in zip(paths.starts, paths.whole)])
            keys, counts = np.unique(keys, return_counts=True)
            counts = np.minimum(counts, min(least, 255)).astype(np.uint8)
            cuts = np.searchsorted(keys, np.arange(1 << range_bits, dtype=np.uint64) << np.uint64(32 - range_bits)).tolist() + [len(keys)]
            rows = [(i, keys[a:b].tobytes(), counts[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_pylist([dict(zip(("range", "keys", "counts"), r)) for r in rows], pa.schema([("range", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))

    def mark(rows: pa.Table) -> pa.Table:
        keys, counts = summed(*(np.concatenate([np.frombuffer(x, kind) for x in rows[name].to_pylist()]) for name, kind in (("keys", np.uint32), ("counts", np.uint8))))
        bits = np.zeros(1 << (_BITMAP_BITS - range_bits), bool)
        bits[(keys[counts >= min(least, 255)] >> np.uint32(32 - _BITMAP_BITS)) & np.uint32(len(bits) - 1)] = True
        return pa.table({"range": rows["range"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    counted = docs.mapInArrow(count, "range int, keys binary, counts binary")
    marked = counted.groupBy("range").applyInArrow(mark, "range int, bits binary")
    found = np.zeros((1 << range_bits, (1 << _BITMAP_BITS) >> (3 + range_bits)), np.uint8)
    for row in marked.toLocalIterator():
        found[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def phrase_graph(docs: DataFrame, longest: int = PHRASE_WORDS, least: int = LEAST) -> DataFrame:
    """``lang``, ``path`` (words with single spaces) and ``n``: how many words start this path.

    A path ends early at the end of its piece, and before the word from which on it occurs
    less than ``least`` times; it can be empty then. Null languages are ``und``, null texts
    have no words.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    frequent = _frequent_starts(docs, longest, least)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            paths = Paths(block, longest)
            size = np.zeros(len(paths.first), np.int8)
            for i, (start, whole) in enumerate(zip(paths.starts, paths.whole)):
                bit = start >> np.uint64(64 - _BITMAP_BITS)
                known = whole & ((frequent[bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8)) & 128 > 0)
                size[known] = i + 1
            rows = []
            for length in range(longest + 1):
                at = np.flatnonzero(size == length)
                keys = paths.starts[length - 1][at] if length else paths.lang[at]
                _, one, n = np.unique(keys, return_index=True, return_counts=True)
                rows += [(paths.langs[paths.lang[i]], paths.text(i, length), int(c)) for i, c in zip(at[one].tolist(), n.tolist())]
            lang, path, n = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(path, pa.string()), pa.array(n, pa.int64())], ["lang", "path", "n"])

    return docs.mapInArrow(walk, "lang string, path string, n bigint").groupBy("lang", "path").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, longest: int = PHRASE_WORDS, least: int = LEAST, share: int = SHARE, reported: int = REPORTED) -> DataFrame:
    """The ``reported`` best phrases of two to ``longest`` words of every language.

    ``a`` counts a phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of
    the language. ``score`` is the millionfold of a * a / (l * r), rounded down. Phrases of
    fewer than ``least`` occurrences are left out, and those of which a longer phrase has
    ``share`` percent. Ties go to the more frequent phrase, then by code point.
    """
    graph = materialize(phrase_graph(docs, longest, least), "phrase-graph")
    totals = graph.groupBy("lang").agg(F.sum("n").alias("n"))
    size = F.size(F.split("path", " "))
    starts = graph.where("path != ''").select("lang", "n", F.explode(F.sequence(F.lit(1), size)).alias("size"), "path")
    flows = starts.groupBy("lang", F.expr("substring_index(path, ' ', size)").alias("phrase"), "size").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    flows = materialize(flows, "phrases")
    phrases = flows.where("size > 1")
    shorter = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase")
    onward = phrases.where("size > 2").select("lang", shorter, "a").groupBy("lang", "phrase").agg(F.max("a").alias("onward"))
    kept = phrases.join(onward, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("onward") < share * F.col("a"), F.lit(True))).drop("onward")
    cuts = kept.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - size)").alias("right")
    )
    part = lambda side, count: flows.select("lang", F.col("phrase").alias(side), F.col("a").alias(count))
    # Decimals of 13 digits hold every count, and 38 the product of two with a million.
    exact = lambda c: F.col(c).cast("decimal(13,0)")
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("above", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("below", exact("l") * exact("r"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of two and three words that belong together, by language."""
    return collocations(read_table(spark, folder, "documents"))
