"""How well a corpus predicts its texts: prediction by partial matching on bytes.

Every byte is predicted from up to ``ORDER`` bytes before it. The longest of these contexts
that the training texts have predicts first; a byte that never followed it costs an escape,
and the next shorter context predicts without the bytes that the longer one has ruled out.

The tree of contexts isn't held by any task. Documents are dealt into chunks; a chunk lists
the different n-grams it has, the cost of each is found by joining the levels of the tree, and
the costs return to the chunks that asked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlens.llm.words import SPACES, between, bound_batches, hash_words, summed, text_blocks
from txlens.session import materialize
from txlens.sources.tables import read_table

ORDER = 4
# Text per chunk of documents, and n-grams looked at together within it.
CHUNK_BYTES = 32 << 20
_BLOCK = 1 << 20
# UTF-8 never has this byte. It ends every text, and stands before the first byte.
_END = 0xFF
_GAPS = np.isin(np.arange(256), [_END, *SPACES])


def _joined(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts with ``order`` end bytes around each, A-Z in lower case, and where each text starts."""
    parts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    gap = bytes([_END]) * order
    starts = np.cumsum([order] + [len(p) + order for p in parts])[:-1]
    return np.frombuffer(gap + gap.join(parts).lower() + gap + b"\0" * 8, np.uint8), starts


def _grams(data: np.ndarray, order: int) -> np.ndarray:
    """The eight bytes from every place on as one number, the first byte lowest. The first
    ``order + 1`` of them are an n-gram."""
    return np.ndarray((len(data) - 8 - order,), "<u8", data, strides=(1,))


def _between_texts(starts: np.ndarray, size: int, order: int) -> np.ndarray:
    """Places of n-grams that predict no byte of a text: those beyond the end byte of each."""
    after = np.append(starts[1:], size) - order + 1
    return (after[:, None] + np.arange(order - 1) - order).ravel() if order > 1 else np.zeros(0, np.int64)


def count_grams(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Different n-grams of ``order + 1`` bytes that end inside a text or with it, and their counts."""
    data, starts = _joined(texts, order)
    windows, mask = _grams(data, order), np.uint64((1 << 8 * (order + 1)) - 1)
    skipped, found = _between_texts(starts, len(data) - 8, order), []
    for at in range(0, len(windows), _BLOCK):
        keys = windows[at : at + _BLOCK] & mask
        keep = np.ones(len(keys), bool)
        keep[skipped[(skipped >= at) & (skipped < at + len(keys))] - at] = False
        found.append(np.unique(keys[keep], return_counts=True))
    return summed(*(np.concatenate(part) for part in zip(*found))) if found and len(texts) else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def count_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different words, and their counts."""
    data, _ = _joined(texts, 1)
    return np.unique(hash_words(data, *between(data[:-8], _GAPS)), return_counts=True)


def code_lengths(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Cost in nats of the last byte of every n-gram, given the bytes before it.

    ``counts`` has ``key`` (``order + 1`` bytes) and ``n``, how often training texts have it;
    zero for those that only need a cost. Escapes weigh as much as the context has seen
    different bytes.
    """
    every = F.explode(F.array(*[F.struct(F.lit(size).alias("size"), F.shiftright("key", 8 * (order + 1 - size)).alias("key")) for size in range(1, order + 2)]))
    nodes = counts.select(every.alias("node"), "n").groupBy("node").agg(F.sum("n").alias("n")).select("node.*", "n")
    nodes = materialize(nodes, "context-tree")
    lower = None
    for size in range(1, order + 2):
        level = nodes.where(F.col("size") == size).select("key", "n")
        context = Window.partitionBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1)))
        total, kinds = F.sum("n").over(context), F.count_if(F.col("n") > 0).over(context)
        if lower is None:
            # Below single bytes, all 256 are alike.
            level = level.select("*", F.lit(1).alias("n_"), F.lit(256).alias("total_"), kinds.alias("kinds_"), F.lit(0.0).alias("escaped_"), F.lit(math.log(256)).alias("cost_"))
        else:
            level = level.join(lower, F.shiftright("key", 8) == F.col("key_")).drop("key_")
        level = level.select("*", total.alias("total"), kinds.alias("kinds"), F.sum(F.when(F.col("n") > 0, F.col("n_"))).over(context).alias("ruled_out"))
        new = F.col("kinds_") - F.col("kinds")
        rest = F.col("total_") - F.coalesce("ruled_out", F.lit(0)) + new
        again = F.when(new > 0, F.ln(rest / new)).otherwise(0.0) + F.col("escaped_")
        escaped = F.when((F.col("n") == 0) & (F.col("total") > 0), F.when(F.col("n_") > 0, F.ln(rest / F.col("n_"))).otherwise(again))
        both = F.col("total") + F.col("kinds")
        cost = F.when(F.col("total") == 0, F.col("cost_")).when(F.col("n") > 0, F.ln(both / F.col("n"))).otherwise(F.ln(both / F.col("kinds")) + F.col("escaped"))
        lower = level.withColumn("escaped", escaped).select(*[F.col(c).alias(f"{c}_") for c in ("key", "n", "total", "kinds", "escaped")], cost.alias("cost_"))
    return lower.select(F.col("key_").alias("key"), F.col("cost_").alias("cost"))


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER) -> DataFrame:
    """Log10 probability of every text under a model of the texts where ``learn`` is true.

    Returns, for each row of ``docs``, ``doc_id``, ``learnt``, ``n_tokens`` (words and one end),
    ``n_known`` (those that training texts have), ``train_tokens``, ``base_score`` (single
    words, one added to every count) and ``score`` (bytes by partial matching, the end
    included). Null texts count as empty, and a null ``learn`` as false. A-Z are scored in
    lower case. ``order`` is at most 6.
    """

    def ask(part: pa.Table) -> pa.Table:
        grams, words = [], []
        for learnt in (True, False):
            for block in text_blocks(part.filter(pa.compute.equal(part["learnt"], learnt)).to_batches()):
                for found, (keys, counts) in ((grams, count_grams(block["text"], order)), (words, count_words(block["text"]))):
                    found.append((keys, counts * learnt))
        (grams, counts), (words, word_counts) = (summed(*(np.concatenate(x) for x in zip(*found))) for found in (grams, words))
        return pa.table({
            "chunk": pa.repeat(part["chunk"][0], len(grams) + len(words)), "word": np.arange(len(grams) + len(words)) >= len(grams),
            "key": np.concatenate([grams, words]).view(np.int64), "n": np.concatenate([counts, word_counts]),
        })

    def score(part: pa.Table, answers: pa.Table) -> pa.Table:
        def table(word):
            some = answers.filter(pa.compute.equal(answers["word"], word))
            keys, values = some["key"].to_numpy().view(np.uint64), some["value"].to_numpy()
            by_key = np.argsort(keys)
            return keys[by_key], values[by_key]

        (grams, costs), (words, counts) = table(False), table(True)
        mask = np.uint64((1 << 8 * (order + 1)) - 1)

        def scored(block: pa.Table) -> pa.Table:
            data, starts = _joined(block["text"], order)
            windows = _grams(data, order)
            cost = np.empty(len(windows), np.float32)
            for at in range(0, len(windows), _BLOCK):
                # N-grams between texts have no cost, and may lie beyond the last.
                cost[at : at + _BLOCK] = costs[np.minimum(np.searchsorted(grams, windows[at : at + _BLOCK] & mask), len(grams) - 1)]
            cost[_between_texts(starts, len(data) - 8, order)] = 0
            first, end = between(data[:-8], _GAPS)
            known = counts[np.searchsorted(words, hash_words(data, first, end))] if len(first) else np.zeros(0)
            # Sums over the words of each text, as differences of running sums.
            ends = np.append(np.searchsorted(first, starts), len(first))
            per_text = lambda values: np.diff(np.append(0.0, np.cumsum(values, dtype=np.float64))[ends])
            return pa.table({
                "doc_id": block["doc_id"], "learnt": block["learnt"], "words": np.diff(ends), "known": per_text(known > 0).astype(np.int64),
                "word_score": per_text(np.log10(known + 1)), "score": -np.add.reduceat(cost, starts - order, dtype=np.float64) / math.log(10),
            })

        return pa.concat_tables(map(scored, text_blocks(part.to_batches())))

    bound_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learnt"))
    size = docs.agg(F.sum(F.octet_length("text") + order)).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // CHUNK_BYTES + 1)).alias("chunk")
    docs = docs.select("*", chunk)
    asked = materialize(docs.groupBy("chunk").applyInArrow(ask, "chunk bigint, word boolean, key bigint, n bigint"), "asked-counts")
    totals = materialize(asked.groupBy("word", "key").agg(F.sum("n").alias("n")), "corpus-counts")
    n_ends = docs.where("learnt").count()
    tokens = totals.where("word AND n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("kinds")).first()
    train_tokens, kinds = tokens["n"] + n_ends, tokens["kinds"] + (n_ends > 0)
    costs = code_lengths(totals.where("NOT word").select("key", "n"), order).select(F.lit(False).alias("word"), "key", F.col("cost").alias("value"))
    values = materialize(costs.unionByName(totals.where("word").select("word", "key", F.col("n").cast("double").alias("value"))), "corpus-values")
    answers = asked.select("chunk", "word", "key").join(values, ["word", "key"])
    scored = docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "doc_id " + docs.schema["doc_id"].dataType.simpleString() + ", learnt boolean, words bigint, known bigint, word_score double, score double"
    )
    n_tokens = F.col("words") + 1
    return scored.select(
        "doc_id", "learnt", n_tokens.alias("n_tokens"), (F.col("known") + int(n_ends > 0)).alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("word_score") + math.log10(n_ends + 1) - n_tokens * math.log10(train_tokens + kinds + 1)).alias("base_score"), "score",
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model of six sevenths of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
