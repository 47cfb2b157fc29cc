"""Hashes of the words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BASE = 0x9E3779B97F4A7C15
SPACES = (9, 10, 11, 12, 13, 32)
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
# Bytes hashed at a time, and texts that are worked on together.
_BLOCK = 1 << 20
TEXT_BLOCK = 1 << 22


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand whole texts to Python in batches of at most ``rows``, for the rest of the session.

    Spark's default of 10,000 long texts takes more memory than the work on them.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def between(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and ends of the stretches of ``data`` without bytes that ``separators`` marks."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    ends = np.flatnonzero(np.diff(inside))
    return ends[::2], ends[1::2]


def hash_words(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[first:end]``. Words are in text order and don't overlap."""
    found = np.empty(len(first), np.uint64)
    at = 0
    while at < len(first):
        # As many words as fit into a block, at least one.
        to = max(at + 1, int(np.searchsorted(end, first[at] + _BLOCK)))
        start, stop = int(first[at]), int(end[to - 1])
        powers = np.full(stop - start, BASE, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        sums = np.zeros(stop - start + 1, np.uint64)
        np.cumsum(_BYTES[data[start:stop]] * powers, out=sums[1:])
        begins, ends = first[at:to] - start, end[at:to] - start
        # Reading a word from its last letter needs no division by the power of its place.
        found[at:to] = mix((sums[ends] - sums[begins]) * _inverse(powers, begins))
        at = to
    return found


def _inverse(powers: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Inverses of the powers at ``places``, modulo two to the 64th."""
    odd = powers[places]
    found = odd * np.uint64(3) ^ np.uint64(2)
    for _ in range(4):
        found *= np.uint64(2) - odd * found
    return found


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of all batches in tables of up to one block of ``text``, or of one longer text."""
    waiting, size = [], 0
    for batch in batches:
        lengths = pa.compute.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)
        start = 0
        for i, length in enumerate(lengths):
            if size and size + length > TEXT_BLOCK:
                waiting.append(batch.slice(start, i - start))
                yield pa.Table.from_batches(waiting)
                waiting, size, start = [], 0, i
            size += int(length)
        waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the sum of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first, dtype=np.int64) if len(first) else counts.astype(np.int64)
