"""Licence statements in documents, by family.

A paragraph (a line of the text) is searched for stretches that share enough word
pairs with a family's statement, wherever they stand in it. Each stretch is judged
by its words and word pairs with multinomial logistic regression. One of the
classes is "unknown", learned from paragraphs of the corpus, and the scores are
made less sure until they are right as often as they say. A family is only
reported if the regression names it too.

Paragraphs without any telling word pair of the statements drop out first. The
scan is DataFrame expressions.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm.common import table

UNKNOWN = "unknown"
#: How licence families are commonly stated in notices. The GNU licences, the lesser one included, are one family.
STATEMENTS = {
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT license. See LICENSE file in the project root for full license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is available under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Distributed under the GNU GPL v2 or later.",
        "GNU General Public License, Version 3, 29 June 2007",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "GNU Lesser General Public License, Version 3, 29 June 2007",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "creative-commons": [
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Available under CC BY-SA 3.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work (CC0).",
    ],
    "all-rights-reserved": ["All rights reserved.", "Copyright 2020 the authors. All rights reserved."],
}
#: Corpus paragraphs that the class "unknown" is learned from, at most: one for each of so many hash buckets.
SAMPLE = 2000
#: The share of word pairs, of the stretch's and the statement's together, that must agree.
ALIKE = 0.5
SPLIT = r"[^\p{L}]+"


def terms(text: str) -> list[str]:
    """The words and pairs of neighbouring words, in small letters."""
    words = re.findall(r"[^\W\d_]+", text.lower())
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def fit_families(unknown: list[str], steps: int = 400) -> tuple[dict[str, np.ndarray], np.ndarray, list[str]]:
    """Weights of each term for each class, the classes' constants, and the classes.

    Statements are learned whole and with every sixth word left out. Near
    misses are learned as unknown: what is left of a statement without the
    words that only its family uses, such as "released under the license".
    Half of the ``unknown`` paragraphs are kept back to set how sure the scores are.
    """
    classes = [UNKNOWN, *STATEMENTS]
    whole = [(s, classes.index(family)) for family, statements in STATEMENTS.items() for s in statements]
    said = {y: {t for s, k in whole if k == y for t in terms(s) if " " not in t} for y in range(1, len(classes))}
    own = {y: words.difference(*(said[k] for k in said if k != y)) for y, words in said.items()}
    cut = [(" ".join(w for i, w in enumerate(s.split()) if i % 6 != k), y) for s, y in whole for k in range(6) if len(s.split()) > 3]
    cut = [(s, y) for s, y in cut if own[y] & set(terms(s))]
    misses = []
    for s, y in whole:
        words = [w for w in terms(s) if " " not in w]
        left = " ".join(w if w not in own[y] else "|" for w in words)
        misses += [left, *left.split("|")]
    vocabulary = {t: i for i, t in enumerate(sorted({t for s, _ in whole for t in terms(s)}))}

    def rows(texts: list[str]) -> np.ndarray:
        x = np.zeros((len(texts), len(vocabulary) + 1))
        x[:, -1] = 1
        for row, text in zip(x, texts):
            row[[vocabulary[t] for t in set(terms(text)) if t in vocabulary]] = 1
        return x

    # Single words of the statements alone say nothing of a licence.
    plain = [*misses, *unknown[::2], "", *(t for t in vocabulary if " " not in t)]
    x = rows([s for s, _ in whole + cut] + plain)
    y = np.eye(len(classes))[[k for _, k in whole + cut] + [0] * len(plain)]
    share = np.where(y[:, 0] == 1, 1 / max(1, len(plain)), 1 / len(whole + cut))[:, None]
    weights = np.zeros((x.shape[1], len(classes)))
    for _ in range(steps):
        weights += 2 * (x.T @ (share * (y - _softmax(x @ weights))) - 1e-4 * weights)
    held = rows([s for s, _ in whole] + unknown[1::2])
    truth = np.array([k for _, k in whole] + [0] * len(unknown[1::2]))
    loss = {t: -np.log(_softmax(held @ weights * t)[np.arange(len(held)), truth] + 1e-12).mean() for t in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0)}
    weights *= min(loss, key=loss.get)
    return {t: weights[i] for t, i in vocabulary.items()}, weights[-1], classes


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def pair_hashes(words: Column) -> Column:
    """The hashes of all pairs of neighbouring words."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def term_hashes(words: Column) -> Column:
    """The hashes of a stretch's distinct words and pairs."""
    return F.array_distinct(F.concat(F.transform(words, lambda w: F.xxhash64(w)), pair_hashes(words)))


def stated_pairs(statement: str) -> list[str]:
    """The distinct pairs of neighbouring words in a statement."""
    return sorted({t for t in terms(statement) if " " in t})


def telling_pairs() -> str:
    """A pattern that every text with a stretch alike to some statement matches.

    Such a stretch has at least half of the statement's pairs, so it has one of
    any choice of more than half. The longest are chosen, as they are rare.
    """
    chosen: dict[str, set[str]] = {}
    for statement in (s for statements in STATEMENTS.values() for s in statements):
        pairs = sorted(stated_pairs(statement), key=len, reverse=True)
        for a, b in (p.split(" ") for p in pairs[: len(pairs) // 2 + 1]):
            chosen.setdefault(a, set()).add(b)
    either = "|".join(f"{a}{SPLIT}(?:{'|'.join(sorted(chosen[a]))})" for a in sorted(chosen))
    return rf"(?<!\p{{L}})(?:{either})(?!\p{{L}})"


def alike_stretches(pairs: Column, stated: Column) -> Column:
    """Where a text is ``alike`` enough to a statement: the best stretch from each pair that the statement has too.

    ``at`` and ``length`` count pairs. A stretch of more than twice the
    statement's pairs can't be alike enough.
    """
    most = F.size(stated) * 2
    hits = F.filter(F.transform(pairs, lambda h, i: F.struct(i.alias("at"), h.alias("pair"))), lambda x: F.array_contains(stated, x["pair"]))

    def best_from(first: Column, i: Column, hits: Column) -> Column:
        near = F.filter(F.slice(hits, i + 1, most), lambda x: x["at"] < first["at"] + most)

        def until(last: Column, j: Column) -> Column:
            common = F.size(F.array_distinct(F.transform(F.slice(near, 1, j + 1), lambda x: x["pair"])))
            length = last["at"] - first["at"] + 1
            return F.struct((common / (length + F.size(stated) - common)).alias("alike"), first["at"].alias("at"), length.alias("length"))

        return F.array_max(F.transform(near, until))

    return F.filter(F.transform(hits, lambda first, i: best_from(first, i, hits)), lambda x: x["alike"] >= ALIKE)


def licence_paragraphs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``paragraph`` (from 0), ``family``, ``probability`` and ``alike`` of every licence stated in a paragraph.

    A statement may stand anywhere in its paragraph, and a paragraph that
    states several families gives a row for each. Null keys and texts, and
    texts without words, give no rows; repeated paragraphs and documents give
    one each. The tables that are broadcast hold the terms of the built-in
    statements, whatever the corpus.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    paragraphs = docs.select(F.xxhash64("key").alias("hash"), F.element_at(F.split("text", "\n"), -1).alias("p"))
    sample = paragraphs.groupBy(F.pmod("hash", F.lit(SAMPLE)).alias("bucket")).agg(F.min(F.struct("hash", "p")).alias("first")).orderBy("bucket").select("first.p")
    marks = {t for statements in STATEMENTS.values() for s in statements for t in terms(s) if " " in t}
    unknown = [r.p for r in sample.toLocalIterator() if not marks & set(terms(r.p))]
    weights, constant, classes = fit_families(unknown)
    model = spark.createDataFrame([(*(t.split(" ") + [None])[:2], w.tolist()) for t, w in weights.items()], "a string, b string, weights array<double>")
    hashed = F.when(F.col("b").isNull(), F.xxhash64("a")).otherwise(F.xxhash64("a", "b")).alias("term")
    model = model.select(hashed, "weights")

    statements = spark.createDataFrame(
        [(f, [t.split(" ") for t in stated_pairs(s)]) for f, ss in STATEMENTS.items() for s in ss], "family string, stated array<array<string>>"
    ).select("family", F.transform("stated", lambda p: F.xxhash64(p[0], p[1])).alias("stated"))
    words = F.filter(F.split(F.lower(F.col("line")), SPLIT), lambda w: w != "")
    lines = docs.select(F.monotonically_increasing_id().alias("row"), "key", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    stretches = (
        lines.where(F.lower("line").rlike(telling_pairs()))
        .select("row", "key", "paragraph", words.alias("words"))
        .withColumn("pairs", pair_hashes(F.col("words")))
        .crossJoin(F.broadcast(statements))
        .select("row", "key", "paragraph", "family", "words", "stated", F.explode(alike_stretches(F.col("pairs"), F.col("stated"))).alias("found"))
        .select("row", "key", "paragraph", "family", "found", F.slice("words", F.col("found.at") + 1, F.col("found.length") + 1).alias("words"))
    )
    found = (
        stretches.select("row", "key", "paragraph", "family", "found", F.explode(term_hashes(F.col("words"))).alias("term"))
        .join(F.broadcast(model), "term")
        .groupBy("row", "key", "paragraph", "family", "found")
        .agg(*(F.sum(F.col("weights")[i]).alias(f"w{i}") for i in range(len(classes))))
    )
    odds = F.array(*(F.exp(F.least(F.col(f"w{i}") + float(constant[i]), F.lit(500.0))) for i in range(len(classes))))
    judged = found.withColumn("odds", odds).withColumn("best", F.array_position("odds", F.array_max("odds")).cast("int"))
    judged = judged.where(F.col("family") == F.element_at(F.array(*map(F.lit, classes)), F.col("best"))).withColumn(
        "probability", F.array_max("odds") / F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    )
    best = F.max(F.struct("found.alike", "probability")).alias("best")
    return judged.groupBy("row", F.col("key").alias(key), "paragraph", "family").agg(best).select(key, "paragraph", "family", "best.probability", "best.alike")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence statements of all documents."""
    return licence_paragraphs(table(spark, data_dir, "documents"))
