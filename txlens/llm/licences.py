"""Finding licence notices: a paragraph classifier, confirmed by comparison with templates.

A logistic regression on the examples' words and word pairs learns the licence families from the
examples below, and from all paragraphs of documents without telling words of any notice. The
probability needed is set on all of these paragraphs too. A prediction stands if enough of one
notice of its family is found in the paragraph. Each line is a paragraph, and so is a line with those after it
where a notice is wrapped over them. Texts that share no telling word with any notice can't
be confirmed, whatever the classifier says, and are left out first.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txlens.operators.ordering import paginate
from txlens.session import materialize
from txlens.sources.tables import read_table

# Notices that a prediction is confirmed by, by family. None of them is learnt from.
NOTICES = {
    "agpl": [
        "GNU Affero General Public License",
        "Identifier: AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ],
    "apache": [
        "Apache License",
        "Identifier: Apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "bsd": [
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD License",
        "Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "creative-commons": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Identifier: CC",
        "licensed under a Creative Commons Attribution",
    ],
    "epl": ["Eclipse Public License", "Identifier: EPL"],
    "gpl": [
        "GNU General Public License",
        "Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "Identifier: LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "mit": [
        "MIT License",
        "Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": ["Mozilla Public License", "Identifier: MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "proprietary": ["All rights reserved.", "This document is confidential and may not be copied without written permission."],
}
# Names of licences, as the wordings below take them.
NAMES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "GNU Affero General Public License v3.0"],
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License, Version 1.1", "Apache Software License"],
    "bsd": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD License", "New BSD License"],
    "creative-commons": [
        "CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC BY-ND 4.0", "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution-ShareAlike 3.0 License",
    ],
    "epl": ["Eclipse Public License", "Eclipse Public License v2.0", "Eclipse Public License, Version 1.0"],
    "gpl": ["GNU General Public License", "GNU General Public License, version 3", "GNU General Public License v2.0"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "GNU Lesser General Public License, version 2.1"],
    "mit": ["MIT License", "MIT License (MIT)", "Expat MIT License"],
    "mpl": ["Mozilla Public License", "Mozilla Public License 2.0", "Mozilla Public License, Version 1.1"],
}
WORDINGS = ["{}", "Released under the {}.", "Licensed under {}", "This project is licensed under the terms of the {}.", "Distributed under the {}, see the file LICENSE for details"]
IDENTIFIERS = {
    "agpl": ["AGPL-3.0-only", "AGPL-3.0-or-later"],
    "apache": ["Apache-2.0", "Apache-1.1"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "creative-commons": ["CC-BY-4.0", "CC-BY-SA-4.0"],
    "epl": ["EPL-1.0", "EPL-2.0"],
    "gpl": ["GPL-2.0-only", "GPL-3.0-or-later"],
    "lgpl": ["LGPL-2.1-only", "LGPL-3.0-or-later"],
    "mit": ["MIT"],
    "mpl": ["MPL-1.1", "MPL-2.0"],
}
# Further texts to learn from; those under None mention licences and rights, but are no notices.
TEXTS = {
    None: [
        "You need a driving licence to rent a car.",
        "The city renewed the licence of the restaurant last year.",
        "Workers asked for permission to leave early and for more rights.",
        "All people have equal rights before the law.",
        "The written test is free of charge for any person under the age of ten.",
        "The software was modified and the following conditions were tested.",
        "Her copy of the document was lost.",
        "The general public may visit the library.",
    ],
    "agpl": ["You may change and share this server under the GNU Affero General Public License as published by the Free Software Foundation."],
    "apache": ["You may use these files only as the Apache License allows; a copy of the License is at http://www.apache.org/licenses/LICENSE-2.0"],
    "bsd": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistribution and use in binary and source forms are permitted, with or without modification, if these conditions are met:",
    ],
    "gpl": ["You can redistribute this program and modify it under the GNU General Public License as published by the Free Software Foundation."],
    "lgpl": ["You can redistribute this library and modify it under the GNU Lesser General Public License as published by the Free Software Foundation."],
    "mit": [
        "Permission is hereby granted to any person obtaining a copy of this software and its documentation, free of charge, to use and sell it",
        "Permission is granted free of charge to any person who obtains a copy of this software and its documentation files, to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies of the Software.",
    ],
    "mpl": ["The source code in this file is subject to the Mozilla Public License; you can obtain one at http://mozilla.org/MPL/2.0/."],
    "proprietary": [
        "Copyright 2020 Example Ltd. All rights reserved.",
        "All rights reserved",
        "All rights are reserved by the authors.",
        "Confidential: this document may not be copied or shared without prior written consent.",
        "No part of this text may be copied without the written permission of the owner.",
        "This confidential report may not be copied.",
    ],
}
FAMILIES = [None, *sorted(NOTICES)]
# Weight of all paragraphs without a licence together, and of each example.
PLAIN_WEIGHT, EXAMPLE_WEIGHT = 4000.0, 100.0
# One in so many paragraphs without a licence may exceed the probability needed.
PLAIN_PER_MISTAKE = 1000
# Share of a notice's word pairs that must be in the paragraph.
CONFIRMED = 0.6
# Words that are in too many other texts to tell notices apart.
_FREQUENT = {"by", "under", "any", "all", "following", "version", "general", "public"}
# Paragraphs with these, or with the word "rights", are no examples of text without a licence.
_MENTIONS = ["licenc", "licens", "copyright", "permit", "permission", "redistribut"]
_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def examples() -> list[tuple[str | None, str]]:
    """The texts that families are learnt from."""
    named = [(family, wording.format(name)) for family, names in NAMES.items() for name in names for wording in WORDINGS]
    tagged = [(family, f"SPDX-License-Identifier: {name}") for family, names in IDENTIFIERS.items() for name in names]
    texts = named + tagged + [(family, text) for family, texts in TEXTS.items() for text in texts]
    return [(family, text) for family, text in texts if text not in NOTICES.get(family, [])]


def telling_words() -> list[str]:
    """Words of which every confirmed notice has at least one.

    So many word pairs of each notice hold one of them that the others are too few to confirm it.
    """
    chosen: set[str] = set()
    for notice in (t for texts in NOTICES.values() for t in texts):
        words = re.findall(r"[^\W_]+", notice.lower())
        pairs = set(zip(words, words[1:]))
        for word in sorted(set(words), key=lambda w: (w in _FREQUENT, -len(w), w)):
            if sum(chosen.isdisjoint(pair) for pair in pairs) < CONFIRMED * len(pairs):
                break
            chosen.add(word)
    return sorted(chosen)


def _may_hold_notice(text: str) -> Column:
    return F.lower(text).rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(telling_words())})(?![\p{{L}}\p{{N}}])")


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _BETWEEN_WORDS), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``position`` (from 0) and ``terms``, its words and word pairs, of each paragraph with words."""
    parts = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("position", "paragraph"))
    return _with_terms(parts)


def _share(notice: Column, pairs: Column) -> Column:
    return F.size(F.array_intersect(notice, pairs)) / F.size(F.array_distinct(notice))


def wrapped_notices(docs: DataFrame) -> DataFrame:
    """Like ``paragraphs``, where a notice starts in one line and goes on in the next, and no line has enough of it."""
    notices = [t for texts in NOTICES.values() for t in texts]
    longest = max(len(t.split()) for t in notices)
    lines = docs.select("doc_id", F.split("text", "\n").alias("lines"))
    near = F.transform("lines", lambda line, i: F.struct(
        i.alias("position"), line.alias("line"), F.when(i > 0, F.get("lines", i - 1)).otherwise("").alias("before"),
        F.slice("lines", i + 2, F.lit(longest)).alias("after"),
    ))
    parts = lines.select("doc_id", F.explode(near).alias("n")).select("doc_id", "n.*").where("trim(line) != '' AND size(after) > 0")
    # A blank line ends the notice.
    after = F.split(F.array_join("after", "\n"), r"(?:^|\n)\s*(?:\n|$)", 2)[0]
    parts = _computed(parts, own=_words(F.col("line")), rest=F.slice(_words(after), 1, longest), first=_words(F.col("before")), lines=F.split(after, "\n"))
    parts = parts.where("size(own) > 0 AND size(rest) > 0")
    words = F.concat("own", "rest")
    parts = _computed(parts, words=words, pairs=_pairs(words), later=_pairs(F.col("rest")), earlier=_pairs(F.concat("first", words)))
    known = F.array(*[_pairs(_words(F.lit(t))) for t in notices])
    whole = _computed(parts, held=F.filter(known, lambda n: _share(n, F.col("pairs")) >= CONFIRMED)).where("size(held) > 0")
    starts = lambda n: (
        (_share(n, F.col("pairs")) > _share(n, F.col("later"))) & (_share(n, F.col("pairs")) >= _share(n, F.col("earlier")))
        & ~F.exists(F.concat(F.array("line"), "lines"), lambda line: _share(n, _pairs(_words(line))) >= CONFIRMED)
    )
    found = whole.withColumn("held", F.filter("held", starts)).where("size(held) > 0")
    length = F.array_max(F.transform("held", lambda n: F.size(n))) + 1
    # Lines after the first that begin before the notice can have ended.
    covered = F.filter("lines", lambda _, i: F.size("own") + F.size(_words(F.array_join(F.slice("lines", F.lit(1), i), " "))) < length)
    return found.select(
        "doc_id", "position", F.array_join("words", " ").alias("paragraph"), F.concat("words", "pairs").alias("terms"), (F.col("position") + F.size(covered)).alias("until")
    )


def _computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once a row, and not again wherever they are used."""
    made = F.explode(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))).alias("made")
    return rows.select("*", made).select(*rows.columns, "made.*")


def _with_terms(parts: DataFrame) -> DataFrame:
    worded = parts.withColumn("words", _words(F.col("paragraph"))).where("size(words) > 0")
    return worded.withColumn("terms", F.concat("words", _pairs(F.col("words")))).drop("words")


def _family_chances(scored: DataFrame) -> DataFrame:
    """Add the likeliest ``family`` and its ``probability``; class 0 is no licence."""
    chances = scored.withColumn("chances", F.slice(vector_to_array("probability"), 2, len(FAMILIES) - 1)).withColumn("probability", F.array_max("chances"))
    families = F.array(*[F.lit(f) for f in FAMILIES[1:]])
    return chances.withColumn("family", F.element_at(families, F.array_position("chances", F.col("probability")).cast("int")))


def plain_paragraphs(docs: DataFrame, known: list[str]) -> DataFrame:
    """``terms`` of all paragraphs with words but without a licence, as far as they are ``known``; there may be none."""
    array = lambda texts: F.array(*map(F.lit, texts))
    lines = F.transform(F.split(F.lower("text"), "\n"), lambda line: F.struct(line.alias("line"), F.split(line, _BETWEEN_WORDS).alias("words")))
    texts = _computed(docs.select("text"), lines=lines)
    # Lines of a wrapped notice look plain, so texts that may hold one are no examples.
    plain = texts.where(~F.exists("lines", lambda line: F.arrays_overlap(line["words"], array(telling_words())))).select(F.inline("lines"))
    mentions = F.array_contains("words", "rights")
    for part in _MENTIONS:
        mentions = mentions | F.col("line").contains(part)
    # Words that are known or in a known pair.
    single = sorted({word for term in known for word in term.split(" ")})
    plain = _computed(plain.where(~mentions & (F.array_max("words") != "")).select("words"), own=F.transform("words", lambda w: F.when(w.isin(single), w)))
    pairs = F.zip_with("own", F.slice("own", 2, F.size("own")), lambda a, b: F.concat(a, F.lit(" "), b))
    return plain.select(F.filter(F.concat("own", pairs), lambda term: term.isin(known)).alias("terms"))


def learn(spark: SparkSession, docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier and the probability that a notice must exceed."""
    written = spark.createDataFrame([(float(FAMILIES.index(family)), text) for family, text in examples()], "label double, paragraph string")
    written = _with_terms(written).withColumn("weight", F.lit(EXAMPLE_WEIGHT))
    # Terms that are in no example can't tell families apart, and words like "be" only do so in pairs. Without them a paragraph is small.
    common = StopWordsRemover.loadDefaultStopWords("english")
    known = sorted(r["term"] for r in written.select(F.explode("terms").alias("term")).where(~F.col("term").isin(common)).distinct().collect())
    terms = CountVectorizerModel.from_vocabulary(known, inputCol="terms", outputCol="features").setBinary(True)
    plain = materialize(terms.transform(plain_paragraphs(docs, known)).select("features", F.size("terms").alias("known")), "plain-paragraphs")
    n = plain.count()
    # Few plain paragraphs weigh as much as many, so that the odds don't depend on the table's size.
    # Those without a known term say nothing about any, and are never taken for a notice.
    negative = plain.where("known > 0").select(F.lit(0.0).alias("label"), "features", F.lit(PLAIN_WEIGHT / max(1, n)).alias("weight"))
    model = LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-3, maxIter=25).fit(
        terms.transform(written).select("label", "features", "weight").unionByName(negative)
    )
    likely = _family_chances(model.transform(plain)).where("probability > 0.5").select("probability")
    # The highest that no more than the allowed mistakes exceed.
    needed = paginate(likely, [F.desc("probability")], start=n // PLAIN_PER_MISTAKE, length=1).first()
    return PipelineModel([terms, model]), needed["probability"] if needed else 0.5


def scan(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``position`` (its first line), ``family``, ``probability`` and ``confirmed`` of every licence notice.

    ``confirmed`` is the share of the nearest notice's word pairs in the paragraph. Null and
    empty texts have no notices. A licence's name inside a longer notice of it isn't a second one. Rows of one ``doc_id`` are scanned separately.
    """
    model, needed = learn(spark, docs)
    # Copies of a document id with other texts stay apart.
    docs = docs.where(_may_hold_notice("text")).select(F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc_id"), "text")
    docs = materialize(docs, "texts-with-telling-words")
    lines = paragraphs(docs).where(_may_hold_notice("paragraph")).withColumn("until", F.col("position"))
    found = _family_chances(model.transform(lines.unionByName(wrapped_notices(docs)))).where(F.col("probability") > needed)
    known = F.create_map(*[x for f, texts in NOTICES.items() for x in (F.lit(f), F.array(*[_pairs(_words(F.lit(t))) for t in texts]))])
    share = F.array_max(F.transform(known[F.col("family")], lambda pairs: _share(pairs, F.col("terms"))))
    confirmed = found.withColumn("confirmed", share).where(F.col("confirmed") >= CONFIRMED)
    earlier = Window.partitionBy("doc_id", "family").orderBy("position").rangeBetween(Window.unboundedPreceding, -1)
    whole = confirmed.withColumn("covered", F.coalesce(F.max("until").over(earlier), F.lit(-1))).where("position > covered")
    return whole.select("doc_id.doc_id", "position", "family", "probability", "confirmed")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, one row per notice."""
    return scan(spark, read_table(spark, folder, "documents").select("doc_id", "text"))
