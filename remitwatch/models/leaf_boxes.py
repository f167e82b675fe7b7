"""Scoring a batch of rows against a forest, inside a task.

A leaf is a box with one interval per feature, and a row lies in exactly one box of each tree. Instead
of walking down every tree, each feature's value looks up the bit set of the leaves that it fits; where
those sets intersect are the row's leaves (after Lucchese et al., "QuickScorer", 2015).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from remitwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WORD_BITS = 64
# The words of all rows in one step, chosen so that the working arrays stay in the processor's cache.
_WORDS_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class LeafBoxes:
    """A forest's leaves in tree order. A row lies in a leaf if ``above < x <= up_to`` for each feature."""

    tree: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    outputs: np.ndarray


class LeafIndex:
    """The bit sets of a forest's leaves. Trees never share a word, so at most one bit per word survives."""

    def __init__(self, leaves: LeafBoxes):
        _, first, tree, sizes = np.unique(
            leaves.tree, return_index=True, return_inverse=True, return_counts=True
        )
        words = -(-sizes // _WORD_BITS)
        word, bit = np.divmod(np.arange(len(tree)) - first[tree], _WORD_BITS)
        word += (np.cumsum(words) - words)[tree]

        # One more slot than a word has bits: an empty word selects it, and it holds 0.
        self._word_starts = np.arange(words.sum()) * (_WORD_BITS + 1)
        self._outputs = np.zeros(
            (leaves.outputs.shape[1], words.sum() * (_WORD_BITS + 1))
        )
        self._outputs[:, self._word_starts[word] + bit] = leaves.outputs.T

        self._features = []
        for bounds in zip(leaves.above.T, leaves.up_to.T, strict=True):
            edges = np.unique(bounds)
            switches = np.zeros((len(edges) + 1, words.sum()), np.uint64)
            for bound in bounds:
                np.bitwise_xor.at(
                    switches,
                    (np.searchsorted(edges, bound) + 1, word),
                    1 << bit.astype(np.uint64),
                )
            self._features.append((edges, np.bitwise_xor.accumulate(switches)))

    def total_outputs(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """For each row, the sum over all trees of its leaf's outputs."""
        (first_fitting, first_ranges), *others = [
            (fitting, np.searchsorted(edges, column))
            for (edges, fitting), column in zip(self._features, columns, strict=True)
        ]
        totals = np.empty((len(columns[0]), len(self._outputs)))
        step = max(_WORDS_PER_CHUNK // len(self._word_starts), 1)
        # All steps share two arrays. No index is out of range, but ``take`` writes in place only if it need not check.
        working = np.empty((2, step, len(self._word_starts)), np.uint64)
        for start in range(0, len(totals), step):
            rows = slice(start, start + step)
            reached, spare = working[:, : len(totals) - start]
            first_fitting.take(first_ranges[rows], axis=0, out=reached, mode="clip")
            for fitting, ranges in others:
                reached &= fitting.take(ranges[rows], axis=0, out=spare, mode="clip")
            reached -= 1
            slots = np.add(
                self._word_starts, np.bitwise_count(reached), out=reached.view(np.int64)
            )
            for number, outputs in enumerate(self._outputs):
                totals[rows, number] = outputs.take(
                    slots, out=spare.view(np.float64), mode="wrap"
                ).sum(axis=1)
        return totals


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )
