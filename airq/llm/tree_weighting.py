"""A byte model by context-tree weighting.

Each byte is coded as eight yes-or-no steps, and each step is foretold from the
bytes before it. Every context, from none to the longest, has its own
Krichevsky-Trofimov estimate; the weighting mixes them along the path, each by
how well trees that stop there have coded the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 6
HALF = np.log(0.5)
#: Sorted steps, and how often 0 and 1 followed each.
Steps = tuple[np.ndarray, np.ndarray, np.ndarray]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers, by Stirling's series from 8 upward."""
    shift = np.zeros_like(x)
    y = x.copy()
    for _ in range(8):
        low = y < 8
        shift[low] += np.log(y[low])
        y[low] += 1
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


#: For whole numbers below this many, the logarithms of the gamma function of n + 1/2 and of n + 1.
SMALL = 1 << 12
HALVES, WHOLES = log_gamma(np.arange(SMALL) + 0.5), log_gamma(np.arange(SMALL) + 1.0)


def _log_gamma_of(counts: np.ndarray, known: np.ndarray, shift: float) -> np.ndarray:
    found = known[np.minimum(counts, SMALL - 1).astype(np.int64)]
    large = counts >= SMALL
    found[large] = log_gamma(counts[large] + shift)
    return found


def estimator(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones, whole numbers."""
    return _log_gamma_of(zeros, HALVES, 0.5) + _log_gamma_of(ones, HALVES, 0.5) - _log_gamma_of(zeros + ones, WHOLES, 1.0) - np.log(np.pi)


def coded_bytes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every word or text, the six before it and itself as one number; and the one it belongs to.

    Each is closed by a space. Before its start the context holds zeros.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    text = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    codes = text.copy()
    for back in range(1, DEPTH + 1):
        codes[back:] |= text[:-back] << 8 * back
    starts = np.cumsum(sizes) - sizes
    for place in range(DEPTH):  # these see what lies before the start
        codes[starts[sizes > place] + place] &= (1 << 8 * (place + 1)) - 1
    return codes, owner


def byte_steps(codes: np.ndarray, counts: np.ndarray) -> Steps:
    """The steps in all contexts: context and steps so far as one number, and how often 0 and 1 followed."""
    context, byte = codes >> 8 << 8, codes & 255
    nodes = np.concatenate([context | 1 << s | byte >> 8 - s for s in range(8)])
    bits = np.concatenate([byte >> 7 - s & 1 for s in range(8)])
    weight = np.tile(counts.astype(float), 8)
    return added(nodes, weight * (1 - bits), weight * bits)


def shorter(codes: np.ndarray, depth: int) -> np.ndarray:
    """The same codes, or steps, with only the nearest ``depth`` bytes of context."""
    return codes & (1 << 8 * (depth + 1)) - 1


def added(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys, sorted, and the sum of each one's values."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], *(np.add.reduceat(v[order], starts) for v in values)


def step_levels(steps: Steps, deepest: int, first: int = 0) -> list[Steps]:
    """The steps in contexts of each length from ``first`` to ``deepest``, added up from those of the longest."""
    levels = [steps]
    for depth in reversed(range(first, deepest)):
        keys, zeros, ones = levels[-1]
        levels.append(added(shorter(keys, depth), zeros, ones))
    return levels[::-1]


def weigh(levels: list[Steps], first: int = 0, longer: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """How much each context's own estimate weighs against longer ones, and the evidence of the shortest contexts.

    ``levels`` start with contexts of ``first`` bytes. ``longer`` is the
    evidence of contexts longer than the last level's, added up for each step.
    """
    stops = []
    for d in reversed(range(len(levels))):
        keys, zeros, ones = levels[d]
        total = own = estimator(zeros, ones)
        if longer is not None:
            total = np.logaddexp(HALF + own, HALF + longer)
        stops.append(np.ones(len(keys)) if longer is None else np.exp(HALF + own - total))
        if d:
            parents = np.searchsorted(levels[d - 1][0], shorter(keys, first + d - 1))
            longer = np.bincount(parents, total, len(levels[d - 1][0]))
    return stops[::-1], total


@dataclass
class ContextTree:
    """For each depth, the sorted steps and the mixed probability of a 1 when no longer context is known.

    ``mixed`` and ``left`` belong to the deepest steps: what the estimates up
    to there add to the probability, and the weight left for longer contexts.
    """

    keys: list[np.ndarray]
    chance: list[np.ndarray]
    mixed: np.ndarray
    left: np.ndarray

    @classmethod
    def grow(cls, tables: list[tuple[np.ndarray, np.ndarray]]) -> ContextTree:
        """Weigh the tree whose contexts of each length, from 0 on, are in ``tables`` as codes and counts."""
        return cls.join([byte_steps(*t) for t in tables])

    @classmethod
    def join(cls, levels: list[Steps], longer: np.ndarray | None = None, top: ContextTree | None = None) -> ContextTree:
        """Weigh ``levels``, which go on where ``top`` ends; ``longer`` is the evidence of contexts below them."""
        first = len(top.keys) if top else 0
        keys, chance = (list(top.keys), list(top.chance)) if top else ([], [])
        mixed, left = (top.mixed, top.left) if top else (np.zeros(1), np.ones(1))
        for depth, ((steps, zeros, ones), stop) in enumerate(zip(levels, weigh(levels, first, longer)[0]), first):
            up = np.searchsorted(keys[-1], shorter(steps, depth - 1)) if depth else np.zeros(len(steps), int)
            own = (ones + 0.5) / (zeros + ones + 1)
            mixed, left = mixed[up] + left[up] * stop * own, left[up] * (1 - stop)
            keys.append(steps)
            chance.append(mixed + left * own)
        return cls(keys, chance, mixed, left)

    def chances(self, steps: np.ndarray) -> np.ndarray:
        """The probability of a 1 at each step, by the longest known context."""
        ones, open_ = np.full(len(steps), 0.5), np.arange(len(steps))
        for d in reversed(range(len(self.keys))):
            keys = self.keys[d]
            wanted = shorter(steps[open_], d)
            found = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
            hit = keys[found] == wanted if len(keys) else np.zeros(len(wanted), bool)
            ones[open_[hit]] = self.chance[d][found[hit]]
            open_ = open_[~hit]
        return ones

    def code_scores(self, codes: np.ndarray) -> np.ndarray:
        """The log10 probability of each code's byte after its context."""
        total = np.zeros(len(codes))
        for s in range(8):
            byte = codes & 255
            ones = self.chances(codes >> 8 << 8 | 1 << s | byte >> 8 - s)
            total += np.log10(np.where(byte >> 7 - s & 1, ones, 1 - ones))
        return total

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """The log10 probability of each word, taken as a text of its own, and the space that ends it."""
        codes, owner = coded_bytes(words)
        distinct, at = np.unique(codes, return_inverse=True)
        return np.bincount(owner, self.code_scores(distinct)[at], len(words))
