"""The corpus operators against plain versions, on small rows made up here."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

pytest.importorskip("airq.llm.common")

from airq.llm import bpe, decontamination, licences, main_text, quality, scoring, sharding, simhash, topk, toxicity

DOCS = "doc_id long, text string, size string, key string"


def rows(spark, texts):
    """Documents with a null and an empty text, a repeated row, and columns whose names clash."""
    found = [(i, t, "s", "k") for i, t in enumerate([*texts, None, ""])]
    return spark.createDataFrame([*found, found[0]], DOCS)


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


def test_jump_hash_moves_rows_only_into_the_new_shard(spark):
    docs = rows(spark, [prose(i, 3) for i in range(300)])
    got = sharding.assign_shards(docs, shards=5).collect()
    assert len(got) == docs.count()
    for shard in range(5):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 30
    assert all(r.grown_shard in (r.shard, 5) for r in got)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_byte_pairs_match_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = bpe.default_vocabulary()
    texts = ["Hello  world\n\n é漢字🙂", "a" * 700, " \t x<|endoftext|>y", "don't we'll", prose(1)]
    library = Tokenizer.from_file(path)
    for r in bpe.with_tokens(rows(spark, texts), path).collect():
        text = (texts + ["", ""])[r.doc_id]
        assert r.ids == library.encode(text, add_special_tokens=False).ids and r.decoded == text


def test_every_pair_within_the_radius_meets_under_a_mask():
    rng = random.Random(3)
    for kept in (0, simhash.covering_masks(0, 3)[4]):
        masks = simhash.covering_masks(kept, 3)
        free = [i for i in range(64) if not kept >> i & 1]
        for _ in range(2000):
            difference = sum(1 << i for i in rng.sample(free, 3))
            assert any(not difference & m for m in masks)


@pytest.mark.parametrize("largest", [8, 1024])
def test_near_links_connect_what_all_pairs_connect(spark, largest):
    rng = random.Random(5)
    centre, other = rng.getrandbits(62), rng.getrandbits(62)
    marks = {centre ^ 1 << i for i in range(12)} | {other, other ^ 7, other ^ 15, other ^ 255 << 20}
    from airq.llm.graph import connected_components

    def grouped(pairs):
        root = {m: m for m in marks}
        for _ in marks:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    want = grouped([(a, b) for a in marks for b in marks if a < b and (a ^ b).bit_count() <= 3])
    links = simhash.near_links(spark.createDataFrame([(m,) for m in marks], "mark long"), 3, largest)
    got = {m: m for m in marks} | {r.node: r.component for r in connected_components(links).collect()}
    assert got == want


def test_near_duplicates_with_odd_rows(spark):
    got = {r.doc_id: r for r in simhash.near_duplicates(rows(spark, [prose(1), prose(2), prose(1).upper()])).collect()}
    assert got[2].component_id == 0 and got[1].component_id == 1
    assert got[3].fingerprint == "0" * 16 and got[4].component_id == 3


def test_fingerprints_of_texts_that_start_with_a_long_stretch():
    for start in (" " * (simhash.PIECE + 9), "x" * (simhash.PIECE + 9), "a " + "x" * (simhash.PIECE + 9)):
        text = f"{start} {prose(1, 200)}"
        words = text.split()
        hashes = [simhash.xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
        plain = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % (1 << 64) == plain
    spread = "one" + " " * (simhash.PIECE + 9) + "two"
    assert simhash.fingerprint(spread) == simhash.fingerprint("one two") != simhash.fingerprint(" ") == 0


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (60, 5))
    df = spark.createDataFrame([(i, [int(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    got = [tuple(r) for r in topk.top_inner_products(df.where("vec_id < 9"), df, 7).orderBy("query_id", "rank").collect()]
    want = []
    for q in range(9):
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(60) if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == want
    _, _, stopped = topk.best_rows((rng.pareto(1.2, (3000, 3)) * 50).astype(int), np.array([[5, 1, 1]]), 5)
    assert stopped == 1
    even = np.floor(rng.normal(0, 10, (2000, 64))).astype(int)
    picked, scores, stopped = topk.best_rows(even, even[:50], 20)
    assert stopped > 0.5 and all((s == np.sort(even @ q)[::-1][:20]).all() for s, q in zip(scores, even[:50]))


def test_odd_vectors_take_no_part(spark):
    df = spark.createDataFrame([(1, [1.0, 0.5]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0])], "vec_id long, embedding array<double>")
    assert [(r.vec_id, r.vector) for r in topk.whole_vectors(df).collect()] == [(1, [64, 32])]


def test_quality_learns_lines(spark):
    good, bad = [prose(i) + ".\n" + prose(i + 50) for i in range(40)], ["BUY!! NOW!! " * 20 + "\n" + "### $$$ " * 9 for _ in range(40)]
    sample = spark.createDataFrame([(t, 1) for t in good] + [(t, 0) for t in bad], "text string, label int")
    got = {r.doc_id: r for r in quality.score_texts(rows(spark, [prose(999), "BUY!! NOW!! " * 9]), quality.fit_quality(sample)).collect()}
    assert got[0].predicted == 1 and got[1].predicted == 0 and all(0 <= r.score <= 1 for r in got.values())


def test_toxicity_tolerates_gaps_and_endings(spark):
    clean = [prose(i) for i in range(80)]
    sample = spark.createDataFrame([(t, 0) for t in clean] + [(t + " zorkun " + t[:30], 1) for t in clean[:40]], "text string, label int")
    model = toxicity.fit_toxicity(sample, 0.3)
    assert (model.margins(["zorkun", "zor-kun", "zorkunab"]) > 0).all() and (model.margins(prose(500).split()) < 0.2).all()
    assert toxicity.plain_words("z o r k u n") == ["zorkun"]
    assert list(model.scores([prose(700), prose(701) + " zorkun"]) >= 0.5) == [False, True]


def test_likelihood_counts_and_base(spark):
    texts = ["The cat sat", "the dog"]
    got = {r.doc_id: r for r in scoring.score_likelihood(rows(spark, texts), __import__("pyspark").sql.functions.col("doc_id") == 0).collect()}
    # learned from two equal rows: the, cat, sat and the end, twice each
    assert got[0].train_tokens == 8 and (got[1].n_tokens, got[1].n_known) == (3, 2)
    assert math.isclose(got[1].base_score, 2 * math.log10(3 / 13) + math.log10(1 / 13))
    assert got[0].score > got[1].score and got[2].n_tokens == got[3].n_tokens == 1


def test_tree_probabilities_add_up_to_one():
    from airq.llm.tree_weighting import DEPTH, ContextTree, coded_bytes, shorter

    codes, _ = coded_bytes([b"abab", b"abba", b"b"])
    tables = [np.unique(shorter(codes, d), return_counts=True) for d in range(DEPTH + 1)]
    tree = ContextTree.grow(tables)
    first = [10 ** tree.word_scores([bytes([b])])[0] for b in b"ab"]
    assert 0 < sum(first) < 1 and all(((c > 0) & (c < 1)).all() for c in tree.chance)


def test_likelihood_keeps_rare_contexts(spark):
    texts = [" ".join(prose(i, 3000) for i in range(20)) + " zyxwvq", "zyxwvq", "qvwxyz"]
    assert len(texts[0]) > 1 << 17
    got = {r.doc_id: r.score for r in scoring.score_likelihood(rows(spark, texts), F.col("doc_id") == 0).collect()}
    assert got[1] > got[2] + 3


def test_likelihood_depends_on_word_order(spark):
    from airq.llm.tree_weighting import DEPTH, ContextTree, coded_bytes, shorter

    texts = ["one two three four " * 50, "one two three four", "two one four three"]
    got = {r.doc_id: r.score for r in scoring.score_likelihood(rows(spark, texts), F.col("doc_id") == 0).collect()}
    assert got[1] > got[2] + 1
    # Branches weighed apart give what the whole tree gives; the first row comes twice.
    codes, _ = coded_bytes([b" ".join(scoring.words_of(texts[0]))] * 2)
    tree = ContextTree.grow([np.unique(shorter(codes, d), return_counts=True) for d in range(DEPTH + 1)])
    for i in (1, 2):
        assert math.isclose(got[i], tree.word_scores([b" ".join(scoring.words_of(texts[i]))])[0] + sum(math.log10(3000 / (3000 + n)) for n in range(5)), rel_tol=1e-9)


def test_leaks_need_four_fifths_of_the_shingles(spark):
    item = prose(9, 30)
    words = item.split()
    texts = [f"{prose(1)} {item.upper()}! {prose(2)}", prose(3), f"{prose(4)} {' '.join(words[:15])} {prose(5)}", "so short"]
    items = spark.createDataFrame([(7, item), (8, "so short"), (9, None)], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.first_word) for r in decontamination.benchmark_leaks(rows(spark, texts), items).collect())
    assert got == [(0, 7, 60), (3, 8, 0)]


def test_no_edited_passage_at_the_limit_is_missed(spark):
    # 45 shingles of five words, of which a changed word in the middle takes five: 40 of 50 agree.
    items = [(i, prose(100 + i, 49)) for i in range(300)]
    texts = []
    for _, item in items:
        words = item.split()
        words[20] = "changed"
        texts.append(f"{prose(1, 9)} {' '.join(words)} {prose(2, 9)}")
    leaks = decontamination.benchmark_leaks(rows(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(i, i) for i in range(300)}


def test_licences_are_named_by_family(spark):
    texts = [prose(1) + "\nReleased under the MIT License.", "The license of the public was free.", "Licensed under the Apache License, Version 2.0."]
    got = {(r.doc_id, r.paragraph, r.family) for r in licences.licence_paragraphs(rows(spark, texts)).collect()}
    assert got == {(0, 1, "mit"), (2, 0, "apache")}


def test_licences_are_found_within_longer_paragraphs(spark):
    # Made-up notices.
    texts = [
        "This project was written by Jane Doe and is released under the MIT License.",
        f"{prose(1, 400)} released under the terms of the MIT License. {prose(2, 400)} Licensed under the Apache License, Version 2.0. {prose(3)}",
        f"{prose(4, 400)} The license of the public was free. {prose(5, 400)}",
    ]
    got = {(r.doc_id, r.paragraph, r.family) for r in licences.licence_paragraphs(rows(spark, texts)).collect()}
    assert got == {(0, 0, "mit"), (1, 0, "mit"), (1, 0, "apache")}


def test_near_misses_are_no_licences(spark):
    # Made-up sentences and common notices.
    notices = {
        "SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: Apache-2.0": "apache",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007": "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by": "gpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "gpl",
        "This software is released under the MIT license.": "mit", "All rights reserved.": "all-rights-reserved",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:": "bsd",
    }
    others = [
        "The album was released under the Columbia label.", "The film was released under the title Home.", "Released under the ISC License.",
        "SPDX-License-Identifier: ISC", "He was licensed under the old rules.", "This project is available under the bridge.",
    ]
    got = {(r.doc_id, r.family) for r in licences.licence_paragraphs(rows(spark, [*notices, *others])).collect()}
    assert got == set(enumerate(notices.values()))


def test_main_text_of_pages():
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"
        "<div class='ad'>Buy this now.</div><article><h1>A title</h1><p>One &amp; two\n three.<p>Four <b>five</b>.</article>"
        "<div class='comments'><div class='comment'><p>First!</p></div></div><footer>&copy; us</footer></body></html>"
    )
    trees = main_text.fitted_trees()
    assert main_text.main_texts([page, "", "<p"], trees) == ["A title\nOne & two three.\nFour five.", "", ""]
