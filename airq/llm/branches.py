"""Branches of a context tree, weighed and scored from sorted codes.

A branch holds all contexts that share their nearest bytes. Its codes are kept
sorted for each length of context, so that the binary steps of a byte are runs
of neighbours and nothing has to be looked up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from airq.llm.tree_weighting import DEPTH, HALF, ContextTree, added, estimator, shorter


@dataclass
class Level:
    """The codes with contexts of one length, and where each stands among those of the next shorter one."""

    depth: int
    codes: np.ndarray
    counts: np.ndarray
    shorter: np.ndarray | None = None

    def nodes(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """For one of the eight steps of a byte, each code's node, and the first code of each node."""
        prefix = self.codes >> 8 - step
        new = np.append(True, prefix[1:] != prefix[:-1])
        return np.cumsum(new) - 1, np.flatnonzero(new)


def levels_of(codes: np.ndarray, counts: np.ndarray, first: int) -> list[Level]:
    """Levels from contexts of ``first`` bytes to the longest, of sorted, distinct codes."""
    levels = [Level(DEPTH, codes, counts)]
    while (last := levels[-1]).depth > first:
        keys, last.shorter = np.unique(shorter(last.codes, last.depth - 1), return_inverse=True)
        levels.append(Level(last.depth - 1, keys, np.bincount(last.shorter, last.counts, len(keys))))
    return levels[::-1]


def weighed(levels: list[Level], step: int) -> tuple[list[tuple], np.ndarray]:
    """For one step: each level's nodes, first codes, counts and share of its own estimate, and the evidence of the first level."""
    found, below = [], None
    for level in reversed(levels):
        node, first = level.nodes(step)
        total = np.add.reduceat(level.counts, first)
        ones = np.add.reduceat(level.counts * (level.codes >> 7 - step & 1), first)
        evidence = own = estimator(total - ones, ones)
        if below is not None:
            parents, longer = below
            evidence = np.logaddexp(HALF + own, HALF + np.bincount(node[parents], longer, len(first)))
        found.append((node, first, total, ones, np.ones(len(first)) if below is None else np.exp(HALF + own - evidence)))
        below = (level.shorter[first], evidence) if level.shorter is not None else None
    return found[::-1], evidence


def step_keys(level: Level, first: np.ndarray, step: int) -> np.ndarray:
    """The tree's keys for the nodes of one step whose first codes are given."""
    codes = level.codes[first]
    return codes >> 8 << 8 | 1 << step | (codes & 255) >> 8 - step


def branch_evidence(codes: np.ndarray, counts: np.ndarray, first: int) -> tuple[np.ndarray, ...]:
    """What a branch tells the contexts one byte shorter than its own: their steps, zeros, ones and evidence."""
    levels, parts = levels_of(codes, counts, first), []
    for step in range(8):
        (_, starts, total, ones, _), *_ = (nodes := weighed(levels, step))[0]
        parts.append((shorter(step_keys(levels[0], starts, step), first - 1), total - ones, ones, nodes[1]))
    return added(*map(np.concatenate, zip(*parts)))


def branch_scores(codes: np.ndarray, counts: np.ndarray, top: ContextTree) -> np.ndarray:
    """The log10 probability of each code's byte after its context; ``top`` is the tree above the branch.

    A code with a count of 0 wasn't learned from: the longest context that was decides.
    """
    first = len(top.keys)
    levels, scores = levels_of(codes, counts, first), np.zeros(len(codes))
    for step in range(8):
        above = None
        for level, (node, starts, total, ones, stop) in zip(levels, weighed(levels, step)[0]):
            if above is None:
                keys = shorter(step_keys(level, starts, step), first - 1)
                chance, at = top.chances(keys), np.searchsorted(top.keys[-1], keys).clip(max=max(len(top.keys[-1]) - 1, 0))
                mixed, left = (top.mixed[at], top.left[at]) if len(top.mixed) else (np.zeros(len(keys)), np.ones(len(keys)))
            else:
                up = above[level.shorter[starts]]
                chance, mixed, left = chance[up], mixed[up], left[up]
            own = (ones + 0.5) / (total + 1)
            mixed, left = mixed + left * stop * own, left * (1 - stop)
            chance = np.where(total > 0, mixed + left * own, chance)
            above = node
        ones_ahead = chance[node]
        scores += np.log10(np.where(codes >> 7 - step & 1, ones_ahead, 1 - ones_ahead))
    return scores


def branch_of(codes: np.ndarray, first: int, groups: int) -> np.ndarray:
    """The group, from 0 to ``groups - 1``, of each code's branch: codes with the same ``first`` nearest bytes share one."""
    near = codes >> 8 & (1 << 8 * first) - 1
    return (near * 2654435761 >> 7) % groups


def planes(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes that compress well if they are small: all lowest bytes first."""
    return numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def packed(rising: np.ndarray) -> bytes:
    """Rising whole numbers by their differences."""
    return planes(np.diff(rising, prepend=0))


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data))
