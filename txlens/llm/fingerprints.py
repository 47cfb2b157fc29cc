"""Order-independent document fingerprints that can be updated paragraph by paragraph.

Each paragraph hashes to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors modulo powers of two. So the order of paragraphs doesn't matter, and
a paragraph is added or removed by one vector addition or subtraction, without the rest
of the text.

A fingerprint is an array of 64-bit words: the number of clauses, ``IDENTITY_SEEDS``
sums of paragraph hashes modulo 2^62 (these tell texts apart), and counters modulo 2^14,
four to a word. Each counter sums one bit of every clause's hash; the distance of two
documents' counters estimates how many clauses they don't share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlens.sources.tables import read_table

IDENTITY_SEEDS = (1, 2, 3, 4)
COUNTER_SEEDS = (11, 12)
_CLAUSE_ENDS = r"[\n.,;:!?]+"

# Four counters of 14 bits with a spare bit above each, which keeps them apart.
_ONES = sum(1 << 15 * k for k in range(4))
_COUNTER = (1 << 14) - 1
_COUNTERS = _ONES * _COUNTER
_WHOLE = (1 << 62) - 1
_WORDS_PER_SEED = 15
_HEAD = 1 + len(IDENTITY_SEEDS)
WORDS = _HEAD + _WORDS_PER_SEED * len(COUNTER_SEEDS)

# Rows between two neighbouring range bounds of ``with_next``, and the most ranges it makes.
_RANGE_ROWS = 500
_MAX_RANGES = 10_000


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.transform(F.array(value), body)[0]


def _sum_hashes(parts: Column) -> Column:
    def total(ps, seed):
        return F.aggregate(ps, _long(0), lambda a, p: (a + F.xxhash64(F.lit(seed), p).bitwiseAND(_long(_WHOLE))).bitwiseAND(_long(_WHOLE)))

    return _bound(parts, lambda ps: F.array(*[total(ps, s) for s in IDENTITY_SEEDS]))


def _count_bits(clauses: Column) -> Column:
    def words(seed):
        hashes = F.transform(clauses, lambda c: F.xxhash64(F.lit(seed), c))
        return _bound(hashes, lambda hs: F.transform(
            F.sequence(F.lit(0), F.lit(_WORDS_PER_SEED - 1)),
            lambda i: F.aggregate(hs, _long(0), lambda a, h: (a + F.call_function("shiftright", h, i).bitwiseAND(_long(_ONES))).bitwiseAND(_long(_COUNTERS))),
        ))

    return F.concat(*[words(s) for s in COUNTER_SEEDS])


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text. Null counts as empty; blank paragraphs and clauses count as none."""
    text = F.coalesce(text, F.lit(""))
    filled = lambda parts: F.filter(parts, lambda p: F.trim(p) != "")
    return F.concat(
        _bound(filled(F.split(text, _CLAUSE_ENDS)), lambda clauses: F.concat(F.array(F.size(clauses).cast("long")), _count_bits(clauses))),
        _sum_hashes(filled(F.split(text, "\n"))),
    )


def _mask(i: Column) -> Column:
    counters = (i >= 1) & (i <= _WORDS_PER_SEED * len(COUNTER_SEEDS))
    return F.when(counters, _long(_COUNTERS)).otherwise(_long(_WHOLE))


def add(a: Column, b: Column) -> Column:
    """Fingerprint of two documents' paragraphs together."""
    return F.transform(F.zip_with(a, b, lambda x, y: x + y), lambda w, i: w.bitwiseAND(_mask(i)))


def remove(a: Column, b: Column) -> Column:
    """Fingerprint of what is left of ``a`` without the paragraphs of ``b``."""
    spare = lambda i: F.when(_mask(i) == _long(_WHOLE), _long(_WHOLE + 1)).otherwise(_long(_ONES << 14))
    guarded = F.transform(a, lambda w, i: w.bitwiseOR(spare(i)))
    return F.transform(F.zip_with(guarded, b, lambda x, y: x - y), lambda w, i: w.bitwiseAND(_mask(i)))


def _square_distance(a: Column, b: Column) -> Column:
    """Estimated sum, times the number of counters, of squared differences in clause counts."""
    counters = lambda words: F.slice(words, 2, _WORDS_PER_SEED * len(COUNTER_SEEDS))

    def squares(x, y, clauses):
        def one(k):
            bits = F.shiftright(x, 15 * k).bitwiseAND(_long(_COUNTER)) - F.shiftright(y, 15 * k).bitwiseAND(_long(_COUNTER))
            # Counts of ones to sums of signs, taken modulo the counters' range.
            signs = (2 * bits - clauses + _long(_COUNTER + 1)).bitwiseAND(_long(2 * _COUNTER + 1)) - _long(_COUNTER + 1)
            return signs * signs

        return one(0) + one(1) + one(2) + one(3)

    return _bound(a[0] - b[0], lambda clauses: F.aggregate(
        F.zip_with(counters(a), counters(b), lambda x, y: squares(x, y, clauses)), _long(0), lambda s, w: s + w
    ))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of clauses that two fingerprinted texts have in common, 0 to 1.

    1 for equal fingerprints, two empty texts included; about 0 for unrelated texts.
    """
    nothing = F.array_repeat(_long(0), WORDS)
    size = _square_distance(a, nothing) + _square_distance(b, nothing)
    share = F.coalesce(1 - _square_distance(a, b) / F.nullif(size, F.lit(0)), F.lit(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)))


def as_hex(words: Column) -> Column:
    return F.array_join(F.transform(words, lambda w: F.lpad(F.lower(F.hex(w)), 16, "0")), "")


def with_next(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the row with the next larger ``key``, the last row getting the first's.

    Rows are dealt into ranges of the integer ``key``, and the first row of each range is
    also sent to the range before it, so no task needs the whole order and ``value`` is
    shuffled once. Null keys come first; rows of one key follow each other by value hash.
    """
    at = F.coalesce(F.col(key).cast("long"), _long(-(1 << 63)))
    n = rows.count()
    if n == 0:
        return rows.withColumn(name, F.lit(None).cast(rows.schema[value].dataType))
    ranges = min(_MAX_RANGES, n // _RANGE_ROWS + 1)
    found = rows.agg(
        F.min(at).alias("first"), F.percentile_approx(at, [k / ranges for k in range(1, ranges)] or [0.5], F.lit(max(10_000, 10 * ranges))).alias("bounds")
    ).first()
    bounds = sorted({found["first"], *(found["bounds"] if ranges > 1 else [])})
    # Bounds are searched in two steps: first among every ``step``-th, then among the ones after it.
    step = int(len(bounds) ** 0.5) + 1
    longs = lambda values: F.from_json(F.lit(str(values)), "array<bigint>")
    upto = lambda values: F.size(F.filter(values, lambda b: b <= F.col("__at")))
    dealt = (
        rows.withColumn("__at", at)
        .withColumn("__block", (upto(longs(bounds[::step])) - 1) * step)
        .withColumn("__block", F.col("__block") + upto(F.slice(longs(bounds), F.col("__block") + 1, F.lit(step))) - 1)
    )
    own = F.struct(F.col("__block").alias("block"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("__block") - 1, F.lit(len(bounds))).alias("block"), F.lit(True).alias("guest"))
    opens = F.element_at(longs(bounds), F.col("__block") + 1) == F.col("__at")
    sent = dealt.withColumn("__to", F.explode(F.when(opens, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("__to.block").orderBy("__to.guest", "__at", F.xxhash64(value))
    return sent.withColumn(name, F.lead(value).over(order)).where(~F.col("__to.guest")).drop("__at", "__block", "__to")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how alike they are.

    The edited text ends, instead of its own second half, with the beginning of the next
    document. A null text counts as empty.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    prints = docs.withColumn("text", F.struct("text", fingerprint(F.col("text")).alias("print")))
    prints = with_next(prints, "doc_id", "text", "next").select("doc_id", "text.*", F.col("next.text").alias("next_text"), F.col("next.print").alias("next_print"))
    prints = prints.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        F.col("print"), fingerprint(edited).alias("edited_print"), "next_print",
    )
    return prints.select(
        "doc_id", "n_chars", "edited_sha256",
        as_hex(F.col("print")).alias("fingerprint"), as_hex(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"), likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
