"""Finding benchmark items in documents, small edits included.

An item with at most k edits, cut into k + 1 pieces, leaves at least one piece unchanged.
So all pieces are looked up exactly in one pass over a text, and each hit is verified by
the edit distance of the item to the text around it.

Texts are compared in lower case and with single spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.sources.tables import read_table

# Edits allowed per character of an item.
ERROR_RATE = 0.08
# Items searched for in one pass; larger benchmarks take several.
ITEMS_PER_PASS = 20_000
# Length of the substrings counted before an edit distance is computed.
_GRAM = 4

LEAKS_TYPE = "array<struct<item_id:bigint,start:int,end:int,errors:int>>"


def normalise(text: str) -> str:
    return " ".join(text.lower().split())


def _grams(text: str) -> set[str]:
    return {text[i : i + _GRAM] for i in range(len(text) - _GRAM + 1)}


def best_match(item: str, text: str, limit: int) -> tuple[int, int] | None:
    """(errors, end) of the part of ``text`` nearest to ``item``, if within ``limit`` edits.

    Myers' bit-parallel search: bit i of ``plus`` and ``minus`` says whether the distance
    of the item's first i + 1 characters is one above or below that of the first i.
    """
    at: dict[str, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score = full, 0, len(item)
    best, end = min(limit + 1, len(item)), 0
    for j, c in enumerate(text, 1):
        same = at.get(c, 0)
        straight = same | minus
        across = ((same & plus) + plus ^ plus) | same
        up, down = minus | ~(across | plus) & full, plus & across
        score += bool(up & top) - bool(down & top)
        if score < best:
            best, end = score, j
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(straight | up) & full, up & straight
    return (best, end) if best <= limit else None


class Benchmark:
    """Pieces of many items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        self.items = [(i, text, int(len(text) * error_rate), _grams(text)) for i, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, errors, _) in enumerate(self.items):
            cuts = [len(text) * p // (errors + 1) for p in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((n, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item_id, start, end, errors) of the best place of each item in a normalised text."""
        found: dict[int, tuple[int, int, int]] = {}
        tried: dict[int, int] = {}
        for last, (size, places) in self.pieces.iter(text):
            for n, offset in places:
                item, errors, grams = self.items[n][1:]
                begin = last + 1 - size - offset
                # A window one error budget wider on both sides also covers the next hits at about this place.
                if n in tried and abs(begin - tried[n]) <= errors or n in found and not found[n][0]:
                    continue
                tried[n] = begin
                start = max(0, begin - 2 * errors)
                near = text[start : begin + len(item) + 2 * errors]
                # An edit changes at most _GRAM of the item's substrings of that length.
                if len(grams - _grams(near)) > errors * _GRAM:
                    continue
                match = best_match(item, near, errors)
                if match and (n not in found or match[0] < found[n][0]):
                    end = start + match[1]
                    # The item backwards, from the end found, gives the start.
                    back = best_match(item[::-1], text[max(0, end - len(item) - errors) : end][::-1], errors)
                    found[n] = (match[0], end - (back[1] if back else len(item)), end)
        for n, (errors, start, end) in sorted(found.items()):
            yield self.items[n][0], max(0, start), end, errors


def find_leaks(text: str, benchmark: Benchmark) -> list[dict]:
    """Items in ``text`` with their place in its code points, widened to whole words."""
    plain = normalise(text)
    leaks = list(benchmark.find(plain))
    if not leaks:
        return []
    words = [m.span() for m in re.finditer(r"\S+", text)]
    place = lambda at: words[min(plain.count(" ", 0, at), len(words) - 1)]
    return [{"item_id": i, "start": place(start)[0], "end": place(max(start, end - 1))[1], "errors": e} for i, start, end, e in leaks]


def with_leaks(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE, text: str = "text") -> DataFrame:
    """Add ``leaks``: the benchmark items found in each document, with place and edits.

    ``items`` has ``item_id`` and ``text``; items without a word match nothing. Null and
    empty documents and an empty benchmark give empty arrays. Items are taken in passes
    of about ``ITEMS_PER_PASS``, so the benchmark may have any size. An input column
    named ``leaks`` is replaced.
    """
    # A task gets one pass's items; the whole benchmark is never held at once.
    passes = -(-items.count() // ITEMS_PER_PASS)
    found: Column = F.array().cast(LEAKS_TYPE)
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).where("text IS NOT NULL")
        found = F.concat(found, _finder(sorted({(r["item_id"], t) for r in part.collect() if (t := normalise(r["text"]))}, key=str), error_rate)(F.col(text)))
    return docs.withColumn("leaks", found)


def _finder(items: list[tuple[int, str]], error_rate: float):
    @F.pandas_udf(LEAKS_TYPE)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        benchmark = Benchmark(items, error_rate)
        for texts in batches:
            yield texts.map(lambda t: find_leaks(t, benchmark) if t and items else [])

    return find


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    leaks = with_leaks(docs, read_table(spark, folder, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
