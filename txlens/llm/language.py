"""Language identification by character models with Kneser-Ney smoothing.

Every language has an interpolated model of ``ORDER`` characters, learnt from labelled
documents. A text's language is the one whose model gives it the lowest cross-entropy per
character. How that entropy compares with those of real and of scrambled sample texts
gives the score, and texts nearer to the scrambled ones are rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txlens.llm.words import bound_batches
from txlens.session import materialize
from txlens.sources.tables import read_table

ORDER = 5
# Labelled documents learnt from, about, per language; a fifth of them calibrates the score.
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"

_DISCOUNT = 0.75
# A character no language has seen is one of this many.
_CHARACTERS = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Characters scored at a time.
_CHUNK = 1 << 16
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """Lower-case words with single spaces around them; empty if there is no letter."""
    plain = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not (plain.isascii() and plain) and not any(c.isalpha() for c in plain):
        return ""
    return " " * (ORDER - 1) + plain + " "


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)


def _hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 0, 1, ... ``longest`` characters up to each position (last axis)."""
    found = [np.zeros(codes.shape, np.uint64)]
    for _ in range(longest):
        before = np.zeros(codes.shape, np.uint64)
        before[..., 1:] = found[-1][..., :-1]
        found.append((before + codes + np.uint64(1)) * _BASE)
    return found


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and which are there."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted


@dataclass
class CharacterModels:
    """Per order: sorted n-gram hashes with a column of log-probabilities per language, and
    sorted history hashes with the log-weight that each language leaves to shorter ones."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    histories: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> CharacterModels:
        """``counts`` has ``lang``, ``gram`` (``ORDER`` characters) and ``n``."""
        languages = sorted(counts["lang"].unique())
        column = {lang: i for i, lang in enumerate(languages)}
        lang = counts["lang"].map(column).to_numpy()
        codes = _code_points("".join(counts["gram"])).reshape(-1, ORDER)
        shorter = np.full((1, len(languages)), 1.0 / _CHARACTERS)
        lower_keys = np.zeros(1, np.uint64)
        grams, histories = [], []
        for order in range(1, ORDER + 1):
            tail = np.ascontiguousarray(codes[:, ORDER - order :])
            hashes = _hashes(tail, order)
            gram, history, suffix = hashes[order][:, -1], hashes[order - 1][:, -2] if order > 1 else np.zeros(len(tail), np.uint64), hashes[order - 1][:, -1]
            keys, first, row = np.unique(gram, return_index=True, return_inverse=True)
            # Shorter n-grams count the different characters seen before them.
            seen = np.zeros((len(keys), len(languages)))
            if order == ORDER:
                np.add.at(seen, (row, lang), counts["n"].to_numpy())
            else:
                longer = _hashes(np.ascontiguousarray(codes[:, ORDER - order - 1 :]), order + 1)[order + 1][:, -1]
                once = np.unique(np.stack([longer, lang.astype(np.uint64)]), axis=1, return_index=True)[1]
                np.add.at(seen, (row[once], lang[once]), 1)
            history_keys, of = np.unique(history[first], return_inverse=True)
            total, kinds = np.zeros((2, len(history_keys), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            left = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            at, _ = _look_up(lower_keys, suffix[first])
            chance = np.maximum(seen - _DISCOUNT, 0) / np.maximum(total, 1)[of] + left[of] * shorter[at]
            grams.append((keys, np.log(chance).astype(np.float32)))
            histories.append((history_keys, np.log(left).astype(np.float32)))
            lower_keys, shorter = keys, chance
        return cls(languages, grams, histories)

    def _log_chances(self, hashes: list[np.ndarray], order: int, at: np.ndarray) -> np.ndarray:
        if not order:
            return np.full((len(at), len(self.languages)), -np.log(_CHARACTERS), np.float32)
        keys, chances = self.grams[order - 1]
        place, known = _look_up(keys, hashes[order][at])
        found = chances[place]
        if not known.all():
            new = np.flatnonzero(~known)
            keys, left = self.histories[order - 1]
            place, known = _look_up(keys, hashes[order - 1][at[new] - 1] if order > 1 else np.zeros(len(new), np.uint64))
            found[new] = np.where(known[:, None], left[place], 0) + self._log_chances(hashes, order - 1, at[new])
        return found

    def cross_entropies(self, texts: pd.Series) -> np.ndarray:
        """Nats per character of each text's letters under each language; infinite without any."""
        total, size = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        waiting, length = [], 0

        def score():
            codes = _code_points("".join(part for _, part in waiting))
            hashes = _hashes(codes, ORDER)
            ends = np.cumsum([len(part) for _, part in waiting])
            # The first characters of a part are only history.
            counted = np.ones(len(codes), bool)
            starts = np.concatenate([[0], ends[:-1]])
            for k in range(ORDER - 1):
                counted[starts + k] = False
            at = np.flatnonzero(counted)
            chances = self._log_chances(hashes, ORDER, at)
            sizes = ends - starts - (ORDER - 1)
            sums = np.add.reduceat(chances, np.cumsum(sizes) - sizes, axis=0, dtype=np.float64)
            np.subtract.at(total, [i for i, _ in waiting], sums)
            np.add.at(size, [i for i, _ in waiting], sizes)

        for i, text in enumerate(map(letters, texts)):
            for start in range(0, max(0, len(text) - ORDER + 1), _CHUNK):
                waiting.append((i, text[start : start + _CHUNK + ORDER - 1]))
                length += len(waiting[-1][1])
                if length >= _CHUNK:
                    score()
                    waiting, length = [], 0
        if waiting:
            score()
        return np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], np.inf)


@dataclass
class LanguageIdentifier:
    """Character models with the cross-entropy limits that turn an entropy into a score."""

    models: CharacterModels
    slope: float = 1.0
    middle: float = 0.0

    def calibrate(self, real: np.ndarray, scrambled: np.ndarray) -> None:
        """Fit the chance of being real text, from entropies of real and scrambled samples."""
        spread = (np.var(real) + np.var(scrambled)) / 2 + 1e-3
        self.slope = float(max(np.mean(scrambled) - np.mean(real), 1e-3) / spread)
        self.middle = float((np.mean(scrambled) + np.mean(real)) / 2)

    def identify(self, text: Column) -> Column:
        """Struct of ``lang``, ``entropy`` and ``score`` (0 to 1; below 0.5 is no known language).

        Texts without a letter and null texts get language ``und`` and score 0.
        """
        me = self

        @F.pandas_udf("struct<lang:string,entropy:double,score:double>")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                entropies = me.models.cross_entropies(texts)
                best = entropies.min(axis=1)
                lang = np.array([*me.models.languages, UNKNOWN], object)[np.where(np.isfinite(best), entropies.argmin(axis=1), -1)]
                score = 1 / (1 + np.exp(np.clip(me.slope * (best - me.middle), -50, 50)))
                yield pd.DataFrame({"lang": lang, "entropy": np.where(np.isfinite(best), best, np.nan), "score": np.where(np.isfinite(best), score, 0.0)})

        return predict(text)


def _count_grams(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        for lang, texts in part.groupby("lang")["text"]:
            found = Counter()
            for text in map(letters, texts):
                found.update(text[i : i + ORDER] for i in range(len(text) - ORDER + 1))
            if found:
                yield pd.DataFrame({"lang": lang, "gram": list(found), "n": list(found.values())})


@F.pandas_udf(T.StringType())
def _scramble(texts: pd.Series) -> pd.Series:
    shuffled = lambda t: "".join(np.random.default_rng(len(t)).permutation(list(t)))
    return texts.map(lambda t: shuffled(letters(t)))


def learn(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageIdentifier:
    """Learn from ``text`` and ``lang`` of a sample of about ``sample_per_language`` documents
    per language, chosen by a hash of ``doc_id``.

    Rows with a null language or no letter are left out. Without any other row, everything
    is of language ``und``.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    sample = labelled.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.col("n")) < sample_per_language)
    sample = materialize(sample.withColumn("checks", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0), "language-sample")
    counts = (
        sample.where("NOT checks").select("lang", "text").mapInPandas(_count_grams, "lang string, gram string, n bigint")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    if counts.empty:
        return LanguageIdentifier(CharacterModels([UNKNOWN], [(np.zeros(1, np.uint64), np.zeros((1, 1), np.float32))] * ORDER, [(np.zeros(1, np.uint64), np.zeros((1, 1), np.float32))] * ORDER))
    found = LanguageIdentifier(CharacterModels.fit(counts))
    checks = sample.where("checks").select(found.identify(F.col("text"))["entropy"].alias("real"), found.identify(_scramble("text"))["entropy"].alias("scrambled"))
    checked = checks.toPandas().dropna()
    if len(checked):
        found.calibrate(checked["real"].to_numpy(), checked["scrambled"].to_numpy())
    return found


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), model.identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.entropy")
