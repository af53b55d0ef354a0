"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are the line's own make-up,
that of its neighbours, and the label of the line before. The forward-backward
pass gives each line's probability of being good, and the mean over lines,
weighted by their lengths, is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.llm.common import fold, labelled_sample, slices, table, texts_of

#: Labelled documents of either kind that a model is fitted on, at most.
SAMPLE = 1000
#: Lines worked out side by side, the shorter texts' missing ones included.
CELLS = 1 << 18
SYMBOL, UPPER, LOWER, DIGIT, SPACE = range(5)


def byte_classes() -> np.ndarray:
    """The class of each byte; the bytes of letters beyond ASCII count as small letters."""
    classes = np.full(256, SYMBOL, np.uint8)
    classes[128:] = LOWER
    for low, high, kind in ((b"a", b"z", LOWER), (b"A", b"Z", UPPER), (b"0", b"9", DIGIT), (b"\t", b"\r", SPACE), (b" ", b" ", SPACE)):
        classes[low[0] : high[0] + 1] = kind
    return classes


CLASSES = byte_classes()


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for every line that isn't blank, and the lines' lengths in bytes.

    The last third of the columns tell of the line after, the middle third of
    the line before; past either end they are 0. A text without words has one
    line of length 1 and no features but the constant.
    """
    lines = [line for line in text.encode().split(b"\n") if line and not line.isspace()]
    own = np.zeros((max(1, len(lines)), 9))
    own[:, 0] = 1
    for row, line in zip(own, lines):
        counts = np.bincount(CLASSES[np.frombuffer(line, np.uint8)], minlength=5)
        words = line.split()
        row[1:] = (
            counts[SYMBOL] / len(line), counts[UPPER] / len(line), counts[DIGIT] / len(line), counts[SPACE] / len(line),
            1 - len(set(words)) / len(words), sum(a == b for a, b in zip(words, words[1:])) / len(words),
            min(len(line) / len(words), 50) / 10, np.log1p(len(line)) / 10,
        )
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    return np.hstack([own, before, after]), np.array([len(line) for line in lines] or [1], float)


@dataclass
class LineField:
    """``weights`` of the features toward good, ``moves[a, b]`` for label b after a, and the scale of the result.

    Label 0 is bad and 1 good.
    """

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, chains: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """Each line's probability of being good, and the expected number of each move in all chains.

        Chains of similar length are worked out side by side, long ones by themselves.
        """
        sizes = np.array([len(c) for c in chains])
        order, start = np.argsort(-sizes, kind="stable"), 0
        result: list[np.ndarray] = [np.empty(0)] * len(chains)
        moved = np.zeros((2, 2))
        while start < len(order):
            together = order[start : start + max(1, CELLS // sizes[order[start]])]
            found, moves = self._side_by_side([chains[i] for i in together])
            for i, good in zip(together, found):
                result[i] = good
            moved, start = moved + moves, start + len(together)
        return result, moved

    def _side_by_side(self, chains: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        sizes = np.array([len(c) for c in chains])
        order = np.argsort(-sizes, kind="stable")
        longest, many = sizes[order[0]], len(chains)
        alive = np.searchsorted(-sizes[order], -np.arange(longest), side="left")  # chains longer than t
        score = np.zeros((longest, many, 2))
        for column, i in enumerate(order):
            score[: sizes[i], column, 1] = chains[i] @ self.weights
        factor, step = np.exp(score - score.max(axis=2, keepdims=True)), np.exp(self.moves)
        forward, backward = np.zeros_like(factor), np.ones_like(factor)
        forward[0] = factor[0] / factor[0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            now = (forward[t - 1, : alive[t]] @ step) * factor[t, : alive[t]]
            forward[t, : alive[t]] = now / now.sum(axis=1, keepdims=True)
        moved = np.zeros((2, 2))
        for t in range(longest - 2, -1, -1):
            ahead = factor[t + 1, : alive[t + 1]] * backward[t + 1, : alive[t + 1]]
            both = forward[t, : alive[t + 1], :, None] * step * ahead[:, None, :]
            moved += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back = ahead @ step.T
            backward[t, : alive[t + 1]] = back / back.sum(axis=1, keepdims=True)
        good = forward * backward
        good = good[:, :, 1] / np.maximum(good.sum(axis=2), 1e-300)
        result: list[np.ndarray] = [np.empty(0)] * many
        for column, i in enumerate(order):
            result[i] = good[: sizes[i], column]
        return result, moved

    def scores(self, texts: list[str]) -> np.ndarray:
        """The quality of each text, from 0 to 1."""
        chains, lengths = zip(*map(line_features, texts))
        good, _ = self.marginals(list(chains))
        means = np.array([g @ n / n.sum() for g, n in zip(good, lengths)])
        return 1 / (1 + np.exp(-(self.slope * means + self.shift)))


def ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Gradient ascent with a step size of its own for each weight (Adam)."""
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(at)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        at += rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return at


def scale_to_labels(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns ``values`` into probabilities of label 1."""

    def gradient(p: np.ndarray) -> np.ndarray:
        miss = labels - 1 / (1 + np.exp(-(p[0] * values + p[1])))
        return np.array([miss @ values, miss.sum()]) / len(values) - 1e-4 * p

    return tuple(map(float, ascend(gradient, np.array([1.0, 0.0]), 600, 0.1)))


def fit_lines(chains: list[np.ndarray], lengths: list[np.ndarray], labels: np.ndarray, steps: int = 120) -> LineField:
    """Fit the field on documents whose lines all bear the document's label.

    With one label only, or no documents, the field says what is commoner, or one half.
    """
    if len(set(labels.tolist())) < 2:
        likely = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        return LineField(np.zeros(27), np.zeros((2, 2)), 0.0, float(np.log(likely / (1 - likely))))
    width, total = chains[0].shape[1], sum(map(len, chains))
    seen = sum((c.sum(axis=0) for c, y in zip(chains, labels) if y), np.zeros(width))
    stays = np.array([[sum(len(c) - 1 for c, y in zip(chains, labels) if y == a) if a == b else 0 for b in (0, 1)] for a in (0, 1)], float)

    def gradient(p: np.ndarray) -> np.ndarray:
        good, moved = LineField(p[:width], p[width:].reshape(2, 2)).marginals(chains)
        expected = sum((g @ c for g, c in zip(good, chains)), np.zeros(width))
        return np.concatenate([seen - expected, (stays - moved).ravel()]) / total - 1e-3 * p

    p = ascend(gradient, np.zeros(width + 4), steps, 0.1)
    field = LineField(p[:width], p[width:].reshape(2, 2))
    good, _ = field.marginals(chains)
    field.slope, field.shift = scale_to_labels(np.array([g @ n / n.sum() for g, n in zip(good, lengths)]), labels)
    return field


def fit_quality(sample: DataFrame) -> LineField:
    """Fit on a bounded sample of ``text`` and ``label`` (1 for good); features are made by Spark's tasks."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = [line_features(t) for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([c.ravel() for c, _ in made], pa.list_(pa.float64())), pa.array([n for _, n in made], pa.list_(pa.float64())), batch.column("label")],
                names=["features", "lengths", "label"],
            )

    rows = sample.select("text", "label").mapInArrow(features, "features array<double>, lengths array<double>, label int").toArrow()
    lengths = [np.array(n) for n in rows.column("lengths").to_pylist()]
    chains = [np.array(c).reshape(len(n), -1) for c, n in zip(rows.column("features").to_pylist(), lengths)]
    return fit_lines(chains, lengths, np.array(rows.column("label").to_pylist(), int))


def score_texts(docs: DataFrame, model, text: str = "text") -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 and ``predicted``, 1 from one half on.

    ``model`` has ``scores(texts)``. Null texts are scored as empty ones.
    Columns of those two names that ``docs`` has already are replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("score", "predicted")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if batch.num_rows:
                values = pa.array(model.scores(texts_of(batch, text)), pa.float64())
                yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*(f.name for f in kept), "score"])

    schema = T.StructType([*kept, T.StructField("score", T.DoubleType())])
    scored = docs.select([f"`{f.name}`" for f in kept]).mapInArrow(score, schema)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def learned_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> LineField:
    """Fit on the labelled documents outside the held-out fold."""
    known = labels.where(fold("doc_id", folds) != held_out)
    return fit_quality(labelled_sample(docs, known, "doc_id", "quality", SAMPLE))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality; labels of the held-out third are not learned from."""
    docs = table(spark, data_dir, "documents")
    model = learned_quality(docs, table(spark, data_dir, "labels"))
    scored = score_texts(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
