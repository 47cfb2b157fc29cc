"""Corpus operators on small made-up rows: nulls, empty and repeated texts, ties, empty tables."""

import base64
import gzip
import json
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from txlens.llm import credentials, decontamination, fingerprints, language, licences, mixing, neardup, sharding, webarchive

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, leaks string, secrets string"


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a null, an empty and a blank text, a null source and a null id."""
    base = words(1, 300)
    near = base[:150] + ["changed"] + base[151:]
    texts = [" ".join(base), " ".join(base), " ".join(near), None, "", " \n ", " ".join(words(2, 200)), "one", "One", " ".join(words(3, 80))]
    rows = [(i, t, "en", "ab"[i % 2], 0, "x", "x", "x") for i, t in enumerate(texts)]
    rows += [(20, " ".join(words(4, 90)), None, None, None, None, None, None), (None, "no id here", "en", "a", 1, "x", "x", "x"), rows[9]]
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates(docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs, words=2).collect()}
    assert found[0] == found[1] == (299, 0) and found[2][1] == 0
    assert found[3] == (0, 3) and found[4] == (0, 4) and found[5] == (0, 5)
    assert found[7] == (1, 7) and found[8] == (1, 7) and found[6][1] == 6
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_large_group_is_joined_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 20)
    base = words(5, 200)
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1 :])) for i in range(150)] + [(500, " ".join(words(6, 200)))]
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), words=2).collect()}
    assert {found[i] for i in range(150)} == {0} and found[500] == 500


def test_fingerprints_add_remove_and_ignore_order(spark):
    row = spark.createDataFrame([("one a.\ntwo b.\nthree c.", "three c.\none a.", "two b.", "three c.\ntwo b.\none a.")], "a string, b string, c string, d string")
    a, b, c, d = (fingerprints.fingerprint(F.col(x)) for x in "abcd")
    got = row.select(
        (fingerprints.add(b, c) == a).alias("added"), (fingerprints.remove(a, c) == b).alias("removed"), (a == d).alias("order"), (a != b).alias("differ"),
        fingerprints.likeness(a, d).alias("same"), (fingerprints.fingerprint(F.lit(None)) == fingerprints.fingerprint(F.lit(""))).alias("empty"),
    ).first()
    assert got.added and got.removed and got.order and got.differ and got.same == 1 and got.empty


def test_next_row_over_many_ranges(spark):
    ids = random.Random(7).sample(range(-10_000, 10_000), 3000)
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "k bigint, v string")
    found = {r.k: r.n for r in fingerprints.with_next(rows, "k", "v", "n").collect()}
    order = sorted(ids)
    assert found == {a: str(b) for a, b in zip(order, order[1:] + order[:1])}


def test_mix(docs, spark):
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"), F.lit(1.0).alias("weight"))
    rows = mixing.mix(sized).collect()
    assert len(rows) == docs.count() and all(0 <= r.times <= 3 for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in rows))
    assert sorted(rows, key=str) == sorted(mixing.mix(sized).collect(), key=str)
    assert mixing.mix(sized.limit(0)).count() == 0


def test_shards_are_even_and_stable(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copy").otherwise(F.col("id").cast("string")).alias("text"), F.lit("x").alias("slot"))

    def deal(rows, shards):
        got = sharding.assign_shards(rows, F.col("text"), [F.col("doc_id")], shards).collect()
        by = {}
        for r in got:
            by.setdefault(r.shard, []).append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in by.values())
        assert max(map(len, by.values())) - min(map(len, by.values())) <= 1 and len(by) == shards
        return {r.doc_id: r.shard for r in got}

    deal(rows, 7)
    single = rows.where("text != 'copy'")
    before, after = deal(single, 20), deal(single, 21)
    assert sum(before[i] != after[i] for i in before) < len(before) / 3
    assert sharding.assign_shards(rows.limit(0), F.col("text"), [F.col("doc_id")]).count() == 0


def test_secrets(docs):
    # Made-up credentials.
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    der = bytes([0x30, 3 + 2 + 40, 2, 1, 0, 4, 40]) + bytes(range(40))
    text = f'é token = "abcdef12" secret=short {header}.e30.c2ln AKIA{"A" * 16} {base64.b64encode(der).decode()} {"A" * 60}'
    found = [(k, text[a:b]) for a, b, k in credentials.find_secrets(text)]
    assert found[0] == ("assign", 'token = "abcdef12') and ("jwt", f"{header}.e30.c2ln") in found
    assert [k for k, _ in found] == ["assign", "jwt", "access", "key"]
    assert credentials.find_secrets("secret=token:abcdefgh") == []
    assert all(r.secrets == [] for r in credentials.scan(docs).collect())


def test_unpadded_keys_before_other_text():
    # Made-up keys: the layout of Ed25519, P-256 and OpenSSH keys around meaningless bytes.
    ed25519 = bytes.fromhex("302e020100300506032b657004220420") + bytes(range(32))
    p256 = bytes.fromhex("308187020100301306072a8648ce3d020106082a8648ce3d030107046d") + bytes(range(109))
    part = lambda b: len(b).to_bytes(4, "big") + b
    openssh = b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + bytes([0, 0, 0, 1]) + part(bytes(51)) + part(bytes(range(139)))
    for key in (ed25519, p256, openssh):
        encoded = base64.b64encode(key).decode()
        lines = "\n".join(encoded[i : i + 64] for i in range(0, len(encoded), 64))
        assert "=" not in lines
        for after in ("\n-----END PRIVATE KEY-----\n", "\nThen some text", "\nx", "\n" + lines, ""):
            text = f"-----BEGIN PRIVATE KEY-----\n{lines}{after}"
            found = [text[a:b] for a, b, kind in credentials.find_secrets(text) if kind == "key"]
            assert found == [lines] * text.count(lines)
        text = f"{key.hex()}\nnext line"
        assert [text[a:b] for a, b, kind in credentials.find_secrets(text) if kind == "key"] == [key.hex()]


def test_archives_survive_damage(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://a b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", "WARC/1.1\r\n\r\nx")], "page_id bigint, url string, html string")
    webarchive.write_archives(pages.coalesce(1), f"{scratch_dir}/warc")
    rows = {r.record_id: r for r in webarchive.read_archives(spark, f"{scratch_dir}/warc").collect()}
    first, second = rows["urn:page:1"], rows["urn:page:2"]
    assert first.type == "revisit" and first.refers_to == "urn:page:2" and first.payload_bytes == 9 and first.payload is None
    assert second.payload.decode() == "<p>é</p>" and first.payload_digest == second.payload_digest
    assert rows["urn:page:3"].payload_bytes == 0 and rows["urn:page:4"].payload == b"WARC/1.1\r\n\r\nx"
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    packed = gzip.compress(record)
    for one in (record, packed):
        # Deliberately corrupted: a cut record between two whole ones, and junk at the end.
        data = one + one[:-9] + one + b"junk"
        found = list(webarchive.salvage(data))
        assert ["gap" in r for r in found] == [False, True, False, True]
        assert (found[1]["offset"], found[1]["length"]) == (len(one), len(one) - 9) and found[2]["payload"] == b"abc"


def test_benchmark_leaks(docs, spark):
    item = " ".join(words(1, 300)[40:80])
    items = spark.createDataFrame([(5, item.upper()), (6, None), (7, " ")], "item_id bigint, text string")
    found = {r.doc_id: r for r in decontamination.with_leaks(docs, items).collect()}
    leak = found[0].leaks[0]
    assert leak.item_id == 5 and leak.errors == 0 and found[0].text[leak.start : leak.end] == item
    assert len(found[2].leaks) == 1 and found[3].leaks == [] and found[6].leaks == []
    assert all(r.leaks == [] for r in decontamination.with_leaks(docs, items.limit(0)).collect())


def test_edit_distance_against_full_table():
    rng = random.Random(3)
    for _ in range(500):
        a, b = "".join(rng.choices("abc", k=rng.randint(1, 9))), "".join(rng.choices("abc", k=rng.randint(0, 15)))
        row, best = list(range(len(a) + 1)), len(a)
        for c in b:
            new = [0]
            for i, x in enumerate(a, 1):
                new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (x != c)))
            row, best = new, min(best, new[-1])
        assert decontamination.best_match(a, b, 99)[0] == best


def test_language(spark, sf001):
    found = language.identify_documents(spark, sf001).where("held_out")
    labelled = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    assert found.join(labelled, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(docs):
    model = language.learn(docs)
    got = {r.doc_id: r.f for r in docs.select("doc_id", model.identify(F.col("text")).alias("f")).collect()}
    assert got[3].lang == got[4].lang == got[5].lang == "und" and got[3].score == 0 and got[0].lang == "en"
    assert language.learn(docs.limit(0)).models.languages == ["und"]


def made_up_key():
    """A made-up key for the test: the structure of a P-256 key in PKCS#8 around counted bytes."""
    value = lambda tag, data: bytes([tag, *([0x81] if len(data) > 127 else []), len(data)]) + data
    inner = value(0x30, value(2, b"\1") + value(4, bytes(range(32))) + value(0xA1, value(3, bytes(range(66)))))
    return value(0x30, value(2, b"\0") + value(0x30, value(6, b"\x2a\x86\x48") + value(6, b"\x2a\x87")) + value(4, inner))


def test_keys_are_found_in_any_layout():
    key = base64.b64encode(made_up_key()).decode()
    lines = [key[i : i + 64] for i in range(0, len(key), 64)]
    begin, end = "-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"
    layouts = {
        "plain": "\n".join([begin, *lines, end]),
        "windows": "\r\n".join([begin, *lines, end]),
        "json": '{"private_key": "' + "\\n".join([begin, *lines, end]) + '\\n"}',
        "yaml": "key: |\n    " + "\n    ".join([begin, *lines, end]),
        "dashes": "-" * 60 + "\n" + "\n".join(lines) + "\nmore",
        "path": "key/" + key + " more",
        "hex": "x " + made_up_key().hex() + " more",
    }
    for name, text in layouts.items():
        first = made_up_key().hex() if name == "hex" else lines[0]
        last = made_up_key().hex() if name == "hex" else lines[-1]
        spans = [(a, b) for a, b, kind in credentials.find_secrets(text) if kind == "key"]
        assert spans == [(text.index(first), text.rindex(last) + len(last))], name
    assert not [s for s in credentials.find_secrets("MIGHAgEA" + "A" * 300 + " MIIBVQIB" * 50) if s[2] == "key"]


def test_keys_without_gaps_take_time_in_proportion():
    key = base64.b64encode(made_up_key()).decode().rstrip("=")
    for count in (1, 400, 3200):
        assert len([s for s in credentials.find_secrets(key * count) if s[2] == "key"]) == count


def test_licences(spark):
    plain = [(i, "\n".join(" ".join(words(10 * i + k, 12)) for k in range(3))) for i in range(60)]
    rows = plain + [(100, "some text\nReleased under the MIT License."), (101, "Licensed under the Apache License, Version 2.0."), (102, None), (103, "")]
    found = {r.doc_id: (r.position, r.family) for r in licences.scan(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {100: (1, "mit"), 101: (0, "apache")}


def test_licences_are_learnt_from_all_plain_paragraphs(spark):
    rows = [(i, f"The project of day {i} was fine\n\nIt rained later") for i in range(10_000)] + [(-1, "Released under the MIT License."), (-2, None)]
    model, _ = licences.learn(spark, spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert model.stages[-1].summary.predictions.count() == 20_000 + len(licences.examples())


def test_wrapped_licences(spark):
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    narrow = "Permission is hereby granted,\nfree of charge, to any person\nobtaining a copy of this software\nand associated documentation files"
    plain = [(i, "\n".join(" ".join(words(10 * i + k, 12)) for k in range(3))) for i in range(60)]
    rows = plain + [(100, f"some text\n{gpl}\nmore text"), (101, f"{bsd}\n\nmore text"), (102, f"one\n\n{narrow}"), (103, "text\nReleased under the MIT License.\ntext")]
    found = licences.scan(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.position, r.family) for r in found) == [(100, 1, "gpl"), (101, 0, "bsd"), (102, 2, "mit"), (103, 1, "mit")]


def test_licence_wordings_that_are_not_learnt(spark):
    """Notices in words that are neither learnt from nor templates, and texts that only mention licences."""
    notices = {
        "mit": ["/* SPDX-License-Identifier: MIT */", "The MIT License"],
        "apache": ["Apache License\nVersion 2.0, January 2004"],
        "lgpl": ["This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by"],
        "agpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published"],
        "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse\nPublic License 2.0"],
        "proprietary": ["This document is confidential and may not be\ncopied without written consent"],
    }
    others = ["I like the general public and my driving licence", "The MIT campus is large", "SPDX-License-Identifier: Zlib"]
    wanted = [family for family, texts in notices.items() for _ in texts]
    texts = [t for ts in notices.values() for t in ts] + others
    plain = [(100 + i, " ".join(words(i, 12))) for i in range(180)]
    found = licences.scan(spark, spark.createDataFrame(list(enumerate(texts)) + plain, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.position, r.family) for r in found) == [(i, 0, family) for i, family in enumerate(wanted)]
    assert not {t for _, t in licences.examples()} & {t for ts in licences.NOTICES.values() for t in ts}


def test_telling_words_are_in_every_confirmed_notice():
    telling = set(licences.telling_words())
    for notice in (t for texts in licences.NOTICES.values() for t in texts):
        found = re.findall(r"[^\W_]+", notice.lower())
        pairs = set(zip(found, found[1:]))
        assert len([p for p in pairs if telling.isdisjoint(p)]) < licences.CONFIRMED * len(pairs)


def test_register_agreement_follows_similarity():
    values = np.random.default_rng(1).integers(0, 1 << 63, 1500, dtype=np.uint64)
    assert abs((neardup.registers(values[:1250]) == neardup.registers(values[250:])).mean() - 1000 / 1500) < 0.12
