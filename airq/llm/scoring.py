"""How likely a text is, by a byte model learned from the corpus.

The corpus is cut into blocks of documents. Each block lists its distinct words
and its distinct byte codes: a byte with the six before it. Codes that share the
nearest bytes of context make one branch of the context tree, and each branch is
weighed and scored by itself. The few shortest contexts, which all branches
share, are the only part of the model that goes to all tasks. Words are dealt to
the same groups, and counted there. Every block then
gets back the counts of its own words and the scores of its own codes, so no
context is left out and no task holds the whole model. Codes and words travel
sorted and packed, many to a row.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm.branches import branch_evidence, branch_of, branch_scores, from_planes, packed, planes, unpacked
from airq.llm.common import fold, table
from airq.llm.tree_weighting import ContextTree, added, coded_bytes, step_levels
from airq.session import scratch_dir

BLOCK_BYTES = 32 << 20
#: Contexts of at least so many bytes are weighed in branches, by their nearest bytes.
BRANCH = 3
#: A group of branches for so many bytes of text.
GROUP_BYTES = 8 << 20
#: Texts are coded together up to about so many bytes.
PIECE = 1 << 20
#: Codes of so many entries wait before they are added up.
PENDING = 1 << 20
#: How many words of a text weigh as much, in what comes next, as the byte model does.
PATIENCE = 3000
END = b"\n"
#: Scores are sent in whole steps of one over so many.
FINE = 2.0**35


def words_of(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in small letters, and the end mark, which no word contains."""
    return [*(text or "").encode().lower().split(), END]


def unjoined(words: pa.Scalar) -> list[bytes]:
    """The words of a packed list."""
    return words.as_py().split(b" ") if len(words.as_py()) else []


def pieces(texts: Iterator[list[bytes]]) -> Iterator[list[list[bytes]]]:
    """Texts, as words, in lists of about ``PIECE`` bytes."""
    piece, size = [], 0
    for words in texts:
        piece.append(words)
        size += sum(map(len, words)) + len(words)
        if size >= PIECE:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def code_counts(texts: Iterator[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes of all texts and how often each comes."""
    codes, counts, waiting = np.empty(0, np.int64), np.empty(0), []
    for piece in pieces(texts):
        waiting.append(np.unique(coded_bytes([b" ".join(t) for t in piece])[0], return_counts=True))
        if sum(len(w[0]) for w in waiting) >= PENDING:
            codes, counts = added(*map(np.concatenate, zip((codes, counts), *waiting)))
            waiting = []
    return added(*map(np.concatenate, zip((codes, counts), *waiting)))


def merged(lists: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes of some packed lists, how often each was learned, and where each list's codes stand among them."""
    codes = [unpacked(c.as_py()) for c in lists.column("codes")]
    counts = [from_planes(c.as_py()) for c in lists.column("counts")]
    distinct, at = np.unique(np.concatenate(codes), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)), np.split(at, np.cumsum([len(c) for c in codes])[:-1])


def word_totals(lists: pa.Table) -> dict[bytes, int]:
    """How often each word of some packed lists was learned."""
    totals: dict[bytes, int] = {}
    for words, often in zip(lists.column("words"), lists.column("often")):
        for word, n in zip(unjoined(words), from_planes(often.as_py()).tolist()):
            totals[word] = totals.get(word, 0) + n
    return totals


def grow_top(lists: DataFrame) -> tuple[ContextTree, int, int]:
    """The tree's part above the branches, contexts of fewer than ``BRANCH`` bytes whatever the corpus; and the learned words, all and distinct."""

    def evidence(group: pa.Table) -> pa.Table:
        codes, counts, _ = merged(group)
        known, often = counts > 0, [n for n in word_totals(group).values() if n]
        columns = branch_evidence(codes[known], counts[known], BRANCH) if known.any() else [np.empty(0)] * 4
        words = (-1, sum(often), len(often), 0)  # in the place of a step
        return pa.table([pa.array(np.append(c, w), t) for c, w, t in zip(columns, words, [pa.int64(), *[pa.float64()] * 3])], names=["step", "zeros", "ones", "longer"])

    parts = lists.groupBy("branch").applyInArrow(evidence, "step long, zeros double, ones double, longer double")
    rows = parts.groupBy("step").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer"))).orderBy("step").toArrow()
    steps, zeros, ones, longer = (c.to_numpy() for c in rows.columns)
    return ContextTree.join(step_levels((steps[1:], zeros[1:], ones[1:]), BRANCH - 1), longer[1:]), int(zeros[0]), int(ones[0])


def text_scores(ids: np.ndarray, text: np.ndarray, scores: np.ndarray, patience: float = PATIENCE) -> np.ndarray:
    """The log10 probability of every word of some texts, whose own words count for what follows them.

    ``ids`` are the words as numbers and ``text`` is the number, from 0, of the text that each is in.
    A word that has come ``m`` times in the ``n`` words before it is expected
    with ``(m + patience * p) / (n + patience)``, ``p`` being the byte model's
    probability of the word at this place, in ``scores`` as log10.
    """
    place = np.arange(len(ids))
    order = np.lexsort((ids, text))  # stable, so equal words of a text stay in their order
    new = np.append(True, (np.diff(ids[order]) != 0) | (np.diff(text[order]) != 0))
    before = np.empty(len(ids))
    before[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    total = scores + math.log10(patience)
    again = before > 0
    total[again] = np.log10(before[again] + patience * 10 ** scores[again])
    return total - np.log10(place - np.searchsorted(text, text) + patience)


def score_likelihood(docs: DataFrame, learned: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``score``, the model's log10 probability of its words and end.

    The model learns from the rows where ``learned`` holds. ``base_score`` is
    the same for single words with one added to every count, ``n_tokens`` and
    ``n_known`` are the document's words and end, all and those learned, and
    ``train_tokens`` is the number learned from. ``bits_per_byte`` is the
    code length that the byte model alone gives, the end included. A null text is an empty one,
    with the end alone. If nothing is learned, every byte step has one half.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    rows = docs.select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"),
        F.pmod(F.xxhash64(key, text), F.lit(1 + size // BLOCK_BYTES)).alias("block"),
    )

    def list_parts(block: pa.Table) -> pa.Table:
        trained = Counter()

        def texts(wanted: bool) -> Iterator[list[bytes]]:
            for t, known in zip(block.column("text"), block.column("learned")):
                if known.as_py() == wanted:
                    words = words_of(t.as_py())
                    if wanted:
                        trained.update(words)
                    else:  # listed with a count of 0
                        trained.update(dict.fromkeys(words, 0))
                    yield words

        codes, counts = code_counts(texts(True))
        others, _ = code_counts(texts(False))
        codes, counts = added(np.concatenate([codes, others]), np.concatenate([counts, np.zeros(len(others))]))
        del others
        group = branch_of(codes, BRANCH, groups)
        order = np.argsort(group, kind="stable")
        found, starts = np.unique(group[order], return_index=True)
        coded = dict(zip(found.tolist(), np.split(order, starts[1:])))
        words: dict[int, list[bytes]] = {}
        for word in sorted(trained):
            words.setdefault(crc32(word) % groups, []).append(word)
        rows = []
        for branch in coded.keys() | words.keys():
            at, mine = coded.get(branch, order[:0]), words.get(branch, [])
            rows.append((branch, packed(codes[at]), planes(counts[at]), b" ".join(mine), planes(np.array([trained[w] for w in mine], np.int64))))
        branches, *lists = zip(*rows)
        return pa.table([
            pa.array(np.full(len(rows), block.column("block")[0].as_py(), np.int64)), pa.array(branches, pa.int64()), *(pa.array(c, pa.binary()) for c in lists),
        ], names=["block", "branch", "codes", "counts", "words", "often"])

    layout = "block long, branch long, codes binary, counts binary, words binary, often binary"
    path = scratch_dir(spark, "block-parts")
    rows.groupBy("block").applyInArrow(list_parts, layout).write.option("compression", "zstd").parquet(path)
    lists = spark.read.schema(layout).parquet(path)
    top, trained, distinct = grow_top(lists.drop("block"))

    def answer(group: pa.Table) -> pa.Table:
        codes, counts, places = merged(group)
        scores, totals = np.round(branch_scores(codes, counts, top) * -FINE), word_totals(group)
        often = [planes(np.array([totals[w] for w in unjoined(words)], np.int64)) for words in group.column("words")]
        return pa.table([
            group.column("block"), group.column("codes"), pa.array([planes(scores[p]) for p in places], pa.binary()),
            group.column("words"), pa.array(often, pa.binary()),
        ], names=["block", "codes", "scores", "words", "often"])

    answers = lists.groupBy("branch").applyInArrow(answer, "block long, codes binary, scores binary, words binary, often binary")

    def score_block(block: pa.Table, parts: pa.Table) -> pa.Table:
        totals = word_totals(parts)
        often = np.fromiter(totals.values(), np.int64, len(totals))
        number = dict(zip(totals, range(len(totals))))
        del totals
        bases = np.log10((often + 1) / (trained + distinct + 1))
        codes = np.concatenate([unpacked(c.as_py()) for c in parts.column("codes")])
        scores = np.concatenate([from_planes(s.as_py()) for s in parts.column("scores")]) / -FINE
        order = np.argsort(codes)
        codes, scores = codes[order], scores[order]
        out = []
        for piece in pieces(words_of(t.as_py()) for t in block.column("text")):
            here, at = np.unique(coded_bytes([b" ".join(t) for t in piece])[0], return_inverse=True)
            steps = scores[np.searchsorted(codes, here)][at]
            words = [w for t in piece for w in t]
            sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
            ends = np.cumsum(sizes)
            each = np.add.reduceat(steps, ends - sizes)
            ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
            lengths = np.fromiter(map(len, piece), np.int64, len(piece))
            text, starts = np.repeat(np.arange(len(piece)), lengths), np.cumsum(lengths) - lengths
            values = (often[ids] > 0, bases[ids], text_scores(ids, text, each), each, sizes)
            known, base, score, bytewise, size = (np.add.reduceat(v, starts, dtype=np.int64 if v.dtype == bool else None) for v in values)
            out.append((lengths, known, base, score, -bytewise * math.log2(10) / size))
        tokens, seen, bases, values, bits = map(np.concatenate, zip(*out)) if out else [[]] * 5
        return pa.table([
            block.column("key"), pa.array(tokens, pa.int64()), pa.array(seen, pa.int64()),
            *(pa.array(c, pa.float64()) for c in (bases, values, bits)),
        ], names=["key", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"])

    kind = rows.schema["key"].dataType.simpleString()
    result = rows.drop("learned").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score_block, f"key {kind}, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    )
    return result.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score; the held-out seventh is not learned from."""
    held_out = fold("doc_id", 7) == 2
    scored = score_likelihood(table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
