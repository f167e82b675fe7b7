"""Sample lattice paths without replacement using perturbed A* search.

Adding independent Gumbel noise to each path's log-probability and taking the top k yields a sample without replacement
(Kool, van Hoof and Welling, 2019). The search draws this noise top-down (Maddison, Tarlow and Minka, 2014). Its
priority queue holds regions (sets of paths with a common prefix), each keyed by its maximum perturbed value. The
lattice's backward sums make this heuristic exact, so one descent finds the best path in the best region, and each
alternative branch along that path is enqueued with its noise truncated at the path's value.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from heapq import nlargest
from math import exp, expm1, inf, log
from typing import NamedTuple

import numpy as np

from remitwatch.llm.piece_lattice import NO_EDGE, Lattice


class Segmentation(NamedTuple):
    ids: np.ndarray
    log_prob: float
    # Log inclusion probability, conditioned on the perturbed value of the best unsampled path.
    inclusion_score: float


class SearchRegion(NamedTuple):
    """The set of paths that start with the edges in ``prefix`` and whose next edge is not in ``barred``."""

    value: float
    prefix: np.ndarray
    barred: tuple[int, ...]


def sample_without_replacement(
    lattice: Lattice, seeds: Sequence[int], num_samples: int
) -> list[list[Segmentation]]:
    """Return each text's top ``num_samples`` segmentations ordered by perturbed value, or all if it has fewer.

    The searches run in lockstep so they can share one lattice walk, but each uses only its own random generator.
    """
    offsets = lattice.text_borders.tolist()
    searches = [_GumbelSearch(lattice, seed, num_samples) for seed in seeds]
    for _ in range(num_samples):
        uniforms = [
            search.random.random(stop - start)
            for search, start, stop in zip(searches, offsets, offsets[1:])
        ]
        walk = lattice.walk(np.concatenate(uniforms))
        for search, start, stop in zip(searches, offsets, offsets[1:]):
            search.descend(walk[start:stop])
    return [search.segmentations() for search in searches]


class _GumbelSearch:
    def __init__(self, lattice: Lattice, seed: int, num_samples: int):
        self.random = np.random.default_rng(seed)
        self._lattice = lattice
        self._samples = num_samples
        self._queue = [SearchRegion(self.random.gumbel(), np.empty(0, np.intp), ())]
        self._found: list[tuple[np.ndarray, float]] = []

    def descend(self, walk: np.ndarray) -> None:
        """Pop the best region and find its best path, taking the suffix from this text's newly sampled ``walk``."""
        if not self._queue:
            return
        region, *other_regions = self._queue
        prefix = (
            np.append(region.prefix, self._leave_stretch(region))
            if region.barred
            else region.prefix
        )
        suffix = walk[self._lattice.length[prefix].sum() :]
        path = np.concatenate([prefix, suffix.compress(suffix != NO_EDGE)])
        log_probs = self._lattice.log_prob[path]
        self._found.append((self._lattice.piece[path], float(log_probs.sum())))

        # Keep one region per remaining sample, plus one whose value is the inclusion threshold.
        queue_size = self._samples - len(self._found) + 1
        subregions = (
            self._turns_not_taken(region, path, log_probs, queue_size)
            if len(path)
            else []
        )
        self._queue = nlargest(
            queue_size,
            [*other_regions, *subregions],
            key=lambda candidate: candidate.value,
        )

    def _leave_stretch(self, region: SearchRegion) -> list[int]:
        """Sample edges from the end of the prefix to the end of its lattice segment."""
        edges = [self._choose(self._open_edges(region.barred))]
        while (node := self._lattice.target[edges[-1]]) != self._lattice.end:
            edges.append(self._choose(self._lattice.edges_from(node)))
        return edges

    def _open_edges(self, excluded: tuple[int, ...]) -> list[int]:
        return [
            edge
            for edge in self._lattice.edges_from(self._lattice.source[excluded[0]])
            if edge not in excluded
        ]

    def _choose(self, edges: Iterable[int]) -> int:
        return max(
            edges, key=lambda edge: self._lattice.log_prob[edge] + self.random.gumbel()
        )

    def _turns_not_taken(
        self, region: SearchRegion, path: np.ndarray, log_probs: np.ndarray, k: int
    ) -> list[SearchRegion]:
        """Partition the region's remaining paths by where they diverge from ``path``; return the top ``k`` subregions."""
        start = len(region.prefix)
        first_excluded = (*region.barred, path[start])
        branch_probs = -np.expm1(log_probs[start:])
        branch_probs[0] = sum(
            exp(self._lattice.log_prob[edge])
            for edge in self._open_edges(first_excluded)
        )
        prefix_log_probs = (np.cumsum(log_probs) - log_probs)[start:]
        with np.errstate(divide="ignore"):
            perturbed = prefix_log_probs + np.log(
                branch_probs / self.random.standard_exponential(len(branch_probs))
            )
        top_k = np.argpartition(-perturbed, min(k, len(perturbed)) - 1)[:k]
        truncated = -np.logaddexp(-region.value, -perturbed[top_k])
        return [
            SearchRegion(
                value, path[: start + n], (path[start + n],) if n else first_excluded
            )
            for n, value in zip(top_k.tolist(), truncated.tolist(), strict=True)
            if value > -inf
        ]

    def segmentations(self) -> list[Segmentation]:
        threshold = self._queue[0].value if self._queue else -inf
        return [
            Segmentation(ids, log_prob, _log_survival(log_prob - threshold))
            for ids, log_prob in self._found
        ]


def _log_survival(margin: float) -> float:
    """Return the log-probability that standard Gumbel noise exceeds ``-margin``, using the asymptote in either tail."""
    return min(margin, 0.0) if abs(margin) > 36 else log(-expm1(-exp(margin)))
