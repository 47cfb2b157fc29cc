"""Clustering, text scores and phrases against plain versions of the same rules."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from txlens.llm import centroids, codelength, phrases, words

TEXTS = "doc_id bigint, text string, lang string, n bigint, path string, size string, chunk string, learnt string, key string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: repeats, nulls, empty and blank ones, odd characters, one very long."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(40)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for _ in range(n))
    texts = [text(rng.randint(1, 120)) for _ in range(150)] + [None, "", " \n ", "A", "a", "日本 語 \x00 \x85x", "fixed phrase here. " * 30, text(60_000)]
    found = [(i, t, rng.choice(["en", "de", None]), 1, "x", "x", "x", "x", "x") for i, t in enumerate(texts)]
    return found + found[:3] + [(None, "no id", "en", None, None, None, None, None, None)]


def byte_score(text, children, order):
    data, total = b"\xff" * order + lower(text).encode() + b"\xff", 0.0
    for i in range(order, len(data)):
        ruled_out = set()
        for size in range(order, -1, -1):
            seen = {b: n for b, n in children.get(data[i - size : i], {}).items() if b not in ruled_out}
            both = sum(seen.values()) + len(seen)
            if data[i] in seen:
                total += math.log10(seen[data[i]] / both)
                break
            if seen:
                total += math.log10(len(seen) / both)
            ruled_out |= set(seen)
        else:
            total -= math.log10(256 - len(ruled_out))
    return total


@pytest.mark.parametrize("order, chunk", [(4, 1 << 25), (2, 20_000), (6, 100_000)])
def test_text_scores(spark, rows, order, chunk, monkeypatch):
    monkeypatch.setattr(codelength, "CHUNK_BYTES", chunk)
    learns = lambda i: i is not None and i % 3 > 0
    found = codelength.score_texts(spark.createDataFrame(rows, TEXTS), F.col("doc_id") % 3 > 0, order).collect()
    children, counts = collections.defaultdict(collections.Counter), collections.Counter()
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", lower(text)) + [None]
    for i, text, *_ in rows:
        if learns(i):
            counts.update(tokens(text))
            data = b"\xff" * order + lower(text).encode() + b"\xff"
            for at in range(order, len(data)):
                for size in range(order + 1):
                    children[data[at - size : at]][data[at]] += 1
    total = sum(counts.values())
    expected = collections.Counter()
    for i, text, *_ in rows:
        words = tokens(text)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        score = byte_score(text, children, order) if len(text or "") < 10_000 else None
        expected[i] = (learns(i), len(words), sum(counts[w] > 0 for w in words), total, base, score)
    assert len(found) == len(rows)
    for row in found:
        want = expected[row.doc_id]
        assert tuple(row[1:5]) == want[:4] and row.base_score == pytest.approx(want[4])
        assert want[5] is None or row.score == pytest.approx(want[5], rel=1e-5)


def test_text_scores_without_training_texts_or_rows(spark, rows):
    docs = spark.createDataFrame(rows[:5], TEXTS)
    found = codelength.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert all(r.train_tokens == r.n_known == r.base_score == 0 for r in found)
    sizes = {i: len(lower(t).encode()) + 1 for i, t, *_ in rows[:5]}
    assert all(r.score == pytest.approx(-sizes[r.doc_id] * math.log10(256)) for r in found)
    assert codelength.score_texts(docs.limit(0), F.lit(True)).count() == 0


def best_phrases(rows, longest, least, share, reported):
    counts, totals = collections.Counter(), collections.Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for i in range(len(words)) for n in range(1, longest + 1) if i + n <= len(words))
    found = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    inside = lambda a, b: any(b[i : i + len(a)] == a for i in range(len(b) - len(a) + 1))
    best = collections.defaultdict(list)
    for (lang, words), a in found.items():
        if not any(k == lang and len(w) > len(words) and 100 * n >= share * a and inside(words, w) for (k, w), n in found.items()):
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((1_000_000 * a * a // (x * y), k) for k, (x, y) in enumerate(parts))
            best[lang].append((-score, -a, " ".join(words).encode(), *parts[k]))
    return {(lang, i + 1, p.decode(), -a, x, y, totals[lang], -s) for lang, all_ in best.items() for i, (s, a, p, x, y) in enumerate(sorted(all_)[:reported])}


@pytest.mark.parametrize("longest, least, bits", [(3, 10, 27), (4, 3, 27), (3, 10, 18)])
def test_phrases(spark, rows, longest, least, bits, monkeypatch):
    # A small bitmap mistakes many rare paths for frequent ones, which must not matter.
    monkeypatch.setattr(phrases, "_BITMAP_BITS", bits)
    monkeypatch.setattr(words, "TEXT_BLOCK", 5_000)
    some = [r for r in rows if len(r[1] or "") < 10_000]
    found = phrases.collocations(spark.createDataFrame(some, TEXTS), longest, least, 50, 60)
    assert {tuple(r) for r in found.collect()} == best_phrases(some, longest, least, 50, 60)


def test_phrases_of_nothing(spark, rows):
    assert phrases.collocations(spark.createDataFrame(rows, TEXTS).limit(0)).count() == 0


def lloyd(vectors, k, rounds):
    """Rows of (id, integer vector); ids are unique."""
    first = sorted(vectors, key=lambda v: hashlib.sha256(f"3:{v[0]}".encode()).hexdigest())[:k]
    centres, points = np.array([v for _, v in first]), np.array([v for _, v in vectors])
    nearest = lambda: ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        chosen = nearest().argmin(axis=1)
        for c in set(chosen.tolist()):
            centres[c] = points[chosen == c].sum(axis=0) // np.count_nonzero(chosen == c)
    far = nearest()
    chosen, least = far.argmin(axis=1), far.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return {(i, int(c), int(d), int(least[chosen == c].sum()), int(least.sum()), digest[c]) for (i, _), c, d in zip(vectors, chosen, least)}


def test_clusters(spark, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK_COLUMNS", 3)
    monkeypatch.setattr(centroids, "_CHUNK", 50)
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(i % 5, 0.4, 8).tolist()) for i in range(600)] + [(i, [1.0] * 8) for i in range(600, 900)]
    odd = [(1000, None), (1001, [1.0] * 7), (1002, [1.0] * 7 + [None]), (1003, [float("nan")] * 8), (1004, [float("inf")] * 8), (1005, [])]
    docs = spark.createDataFrame([(i, v, 1, "x") for i, v in vectors + odd], "vec_id bigint, embedding array<double>, cluster int, chunk string")
    steps = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors]
    assert {tuple(r) for r in centroids.cluster(docs, 8, k=6, rounds=7).collect()} == lloyd(steps, 6, 7)
    assert centroids.cluster(docs.where("vec_id > 999"), 8).count() == 0
    few = centroids.cluster(docs.where("vec_id < 3"), 8).collect()
    assert sorted(r.cluster for r in few) == [0, 1, 2] and all(r.inertia == 0 for r in few)


def test_clusters_of_repeated_rows_and_null_ids(spark):
    rows = [(1, [0.0, 0.0])] * 3 + [(None, [5.0, 5.0]), (2, [9.0, 9.0])]
    found = centroids.cluster(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), 2, k=2).collect()
    assert len(found) == 5 and len({r.cluster for r in found if r.vec_id == 1}) == 1
