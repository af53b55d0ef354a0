"""Toxic documents, found by a support vector machine over a gapped-subsequence kernel.

Two words are alike as far as they share subsequences of three letters, where
letters may be skipped: a subsequence counts less the further it stretches. So
an insult is still known with letters put in, left out or joined to an ending.
The machine compares words with a fixed set of landmark words (the Nyström
method), which turns the kernel into a short vector. As the kernel is a sum
over subsequences, what was learned folds into one weight for each of them.

A sentence is as toxic as its worst word, and a document is judged by its
sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm.common import fold, labelled_sample, slices, table, texts_of
from airq.llm.quality import ascend, score_texts

#: Labelled documents of either kind, landmark words, and words of clean texts that a model is fitted on, at most.
SAMPLE, LANDMARKS, CLEAN_WORDS = 2000, 400, 8000
LETTERS = 64
DECAY = 0.5
#: How far after the first letter the second and the third may stand.
GAPS = [(i, j) for j in range(2, 5) for i in range(1, j)]
LONGEST = 24
CACHED = 400_000

#: Single letters with one sign between them, as in "b a d" or "b.a.d", are read as one word.
SPACED = re.compile(r"(?<!\w)\w(?:[ .*_-]\w){2,}(?!\w)")
SENTENCES = re.compile(r"[.!?\n]+")
WORD = re.compile(r"\w[\w'*@$.-]*")


def plain_words(text: str) -> list[str]:
    """The words of a text in small letters; long ones in overlapping parts."""
    text = SPACED.sub(lambda m: m[0][::2], text.lower())
    words = WORD.findall(text)
    if any(len(w) > LONGEST for w in words):
        words = [w[i : i + LONGEST] for w in words for i in range(0, max(1, len(w) - LONGEST // 2), LONGEST // 2)]
    return words


def subsequences(words: list[str], alphabet: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The subsequences of all words as numbers, their weights, and the word each belongs to.

    A word has a mark (1) before and after it. Letters outside the alphabet are
    0, and subsequences with such a letter are left out.
    """
    codes = np.array([c for w in words for c in (1, *map(alphabet.get, w, [0] * len(w)), 1)], np.int64)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    numbers, weights, owners = [], [], []
    for i, j in GAPS:
        if len(codes) > j:
            a, b, c = codes[:-j], codes[i : len(codes) - j + i], codes[j:]
            whole = (owner[:-j] == owner[j:]) & (a > 0) & (b > 0) & (c > 0)
            numbers.append(((a * LETTERS + b) * LETTERS + c)[whole])
            owners.append(owner[:-j][whole])
            weights.append(np.full(len(numbers[-1]), DECAY ** (j - 2)))
    if not numbers:
        return np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
    return np.concatenate(numbers), np.concatenate(weights), np.concatenate(owners)


def norms(words: list[str], numbers: np.ndarray, weights: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The length of each word's vector of subsequences, without adding up those that repeat in it."""
    return np.sqrt(np.maximum(np.bincount(owners, weights**2, len(words)), 1e-9))


@dataclass
class SubsequenceMachine:
    """``weights`` of the subsequences, and the curve from a document's evidence to its score."""

    alphabet: dict[str, int]
    weights: np.ndarray
    bias: float
    curve: np.ndarray = field(default_factory=lambda: np.zeros(4))
    seen: dict[str, float] = field(default_factory=dict)

    def margins(self, words: list[str]) -> np.ndarray:
        """How far each word lies on the toxic side."""
        numbers, weights, owners = subsequences(words, self.alphabet)
        sums = np.bincount(owners, weights * self.weights[numbers], len(words))
        return sums / norms(words, numbers, weights, owners) + self.bias

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Per text: a constant, the margin of its worst word, its distinct toxic words (log), and its words (log)."""
        split = [plain_words(t) for t in texts]
        distinct = [set(words) for words in split]
        if len(self.seen) > CACHED:
            self.seen.clear()
        new = list(set().union(*(words.difference(self.seen) for words in distinct)))
        self.seen.update(zip(new, self.margins(new).tolist()))
        rows = np.zeros((len(texts), 4))
        for row, words, own in zip(rows, split, distinct):
            margins = np.fromiter(map(self.seen.__getitem__, own), float, len(own))
            row[:] = 1, margins.max(initial=-1.0).clip(-1, 2), np.log1p((margins > 0).sum()), np.log1p(len(words)) / 10
        return rows

    def scores(self, texts: list[str]) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.curve, -30, 30)))


def train_margin(features: np.ndarray, labels: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton's method; ``labels`` are -1 and 1."""
    w = np.zeros(features.shape[1])
    ridge = penalty * np.eye(len(w))
    labels, weight = labels.astype(np.float32), weight.astype(np.float32)
    for _ in range(15):
        inside = labels * (features @ w) < 1
        x, r = features[inside], weight[inside]
        new = np.linalg.solve((x * r[:, None]).T @ x + ridge, x.T @ (r * labels[inside]))
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def landmark_kernel(words: list[str], landmarks: list[str], alphabet: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kernel of all words with the landmarks, the landmarks' subsequences, and their weights in each landmark."""
    numbers, weights, owners = subsequences(landmarks, alphabet)
    used, column = np.unique(numbers, return_inverse=True)
    vectors = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    np.add.at(vectors, (column, owners), weights / norms(landmarks, numbers, weights, owners)[owners])
    place = np.full(LETTERS**3, len(used))
    place[used] = np.arange(len(used))
    kernel = np.zeros((len(words), len(landmarks)), np.float32)
    for start in range(0, len(words), 250):
        part = words[start : start + 250]
        numbers, weights, owners = subsequences(part, alphabet)
        share = np.zeros((len(part), len(used) + 1), np.float32)
        np.add.at(share, (owners, place[numbers]), weights / norms(part, numbers, weights, owners)[owners])
        kernel[start : start + 250] = share @ vectors
    return kernel, used, vectors[:-1]


def fit_words(documents: list[list[str]], labels: np.ndarray) -> SubsequenceMachine:
    """Fit on documents' distinct words.

    At first any word that toxic documents have and clean ones don't may be an
    insult. The machine is then fitted anew on the words that it holds toxic
    itself, with the worst word of each toxic document always among them.
    """
    clean = Counter(w for words, y in zip(documents, labels) if not y for w in words)
    toxic = Counter(w for words, y in zip(documents, labels) if y for w in words if w not in clean)
    letters = Counter(c for w, n in (clean + toxic).items() for c in w * min(n, 50))
    alphabet = {c: i for i, (c, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))[: LETTERS - 2], 2)}
    if not clean or not toxic:
        return SubsequenceMachine(alphabet, np.zeros(LETTERS**3), -1.0, np.array([3.0 if toxic else -3.0, 0, 0, 0]))
    rng = np.random.default_rng(7)
    good = sorted(clean)
    good = [good[i] for i in rng.permutation(len(good))[:CLEAN_WORDS]]
    suspects = sorted(toxic, key=lambda w: (-toxic[w], w))[:CLEAN_WORDS]
    landmarks = suspects[: LANDMARKS * 3 // 4] + good[: LANDMARKS // 4]
    words = suspects + good
    kernel, used, vectors = landmark_kernel(words, landmarks, alphabet)
    row = {w: i for i, w in enumerate(words)}
    values, basis = np.linalg.eigh(kernel[[row[w] for w in landmarks]])
    kept = values > 1e-4 * values.max()
    root = basis[:, kept] / np.sqrt(values[kept])
    features = np.hstack([kernel @ root, np.ones((len(words), 1))]).astype(np.float32)
    del kernel
    at = {w: i for i, w in enumerate(suspects)}
    bags = [np.array([at[w] for w in d if w in at]) for d, y in zip(documents, labels) if y]
    often = np.array([toxic[w] for w in suspects], float) ** 1.5  # words that recur in toxic documents only
    bad = np.ones(len(suspects), bool)
    for _ in range(6):
        rows = np.concatenate([np.flatnonzero(bad), np.arange(len(suspects), len(words))])
        y = np.where(rows < len(suspects), 1.0, -1.0)
        weight = np.concatenate([often[bad] / often[bad].sum(), np.full(len(good), 3 / len(good))])
        w = train_margin(features[rows], y, weight)
        margin = features[: len(suspects)] @ w
        now = margin > 0
        for bag in bags:
            if len(bag):
                now[bag[np.argmax(margin[bag])]] = True
        if (now == bad).all():
            break
        bad = now
    weights = np.zeros(LETTERS**3)
    weights[used] = vectors @ (root @ w[:-1])
    return SubsequenceMachine(alphabet, weights, float(w[-1]))


def fit_curve(evidence: np.ndarray, labels: np.ndarray, share: float) -> np.ndarray:
    """Logistic regression from documents' evidence to their labels, where toxic ones have the given share."""
    toxic = labels.mean()
    weight = np.where(labels == 1, share / max(toxic, 1e-9), (1 - share) / max(1 - toxic, 1e-9))

    def gradient(p: np.ndarray) -> np.ndarray:
        return (weight * (labels - 1 / (1 + np.exp(-evidence @ p)))) @ evidence / len(labels) - 1e-4 * p

    return ascend(gradient, np.zeros(evidence.shape[1]), 800, 0.1)


def fit_toxicity(sample: DataFrame, share: float) -> SubsequenceMachine:
    """Fit on a bounded sample of ``text`` and ``label``, where ``share`` of all labelled documents are toxic.

    Spark's tasks split the sample's texts into words. Without toxic or without
    clean documents every text gets the same score.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = texts_of(batch)
            split = pa.array([sorted(set(plain_words(t))) for t in texts], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), split, batch.column("label")], names=["text", "words", "label"])

    rows = sample.select("text", "label").mapInArrow(words, "text string, words array<string>, label int").toArrow()
    labels = np.array(rows.column("label").to_pylist(), int)
    machine = fit_words(rows.column("words").to_pylist(), labels)
    if 0 < labels.sum() < len(labels):
        parts = (rows.column("text").slice(i, 256).to_pylist() for i in range(0, len(rows), 256))
        machine.curve = fit_curve(np.concatenate([machine.evidence(p) for p in parts]), labels, share)
    machine.seen.clear()
    return machine


def learned_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> SubsequenceMachine:
    """Fit on the labelled documents outside the held-out fold, as many of either kind at most."""
    known = labels.where((fold("doc_id", folds) != held_out) & F.col("toxic").isNotNull())
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    sample = labelled_sample(docs, known, "doc_id", "toxic", SAMPLE)
    return fit_toxicity(sample, share)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; labels of the held-out fifth are not learned from."""
    docs = table(spark, data_dir, "documents")
    model = learned_toxicity(docs, table(spark, data_dir, "labels"))
    scored = score_texts(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
