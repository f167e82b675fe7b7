"""Query-aware LSH with collision counting over one shard of vectors (Gan et al., 2012; Huang et al., 2015).

Each random projection defines a sort order for the vectors. A vector collides with a query on a projection if it
falls in a window centred on the query, and near vectors collide on more projections than far ones. Widening the
windows replaces rehashing at a larger radius (virtual rehashing), so one set of sorted arrays serves every radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Each sorted projection is quantised into pages, so that a vector's page index fits in one byte.
PAGES = 256
# Half-width of a window, in standard deviations of the projected radius.
WINDOW_REACH = 1.25
# Radii are distances on the unit sphere. A search whose radius reaches the diameter verifies every vector.
FIRST_RADIUS = 0.5
LEAST_GROWTH = 1.15
DIAMETER = 2.0
# Number of queries per batch when counting collisions.
QUERY_TILE = 16
CALIBRATION_DIRECTIONS = 4096


class CollisionIndex:
    """Maximum inner product search index that finds each result with probability >= ``1 - miss_rate`` for any data.

    The vectors are scaled into the unit ball and mapped onto a sphere by appending one coordinate (Neyshabur and
    Srebro, 2015). On the sphere, a smaller distance to the normalised query means a larger original inner product.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        num_projections: int,
        miss_rate: float,
        seed: int,
    ):
        self._ids, self._vectors = ids, vectors
        norms = _stable_norms(vectors)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )

        rng = np.random.default_rng(seed)
        self._lines = _random_projections(rng, augmented.shape[1], num_projections)
        self.threshold = _collision_threshold(rng, self._lines, miss_rate)
        self._counter_type = np.min_scalar_type(num_projections)

        projected = self._lines @ augmented.T
        self._page_starts = np.sort(projected, axis=1)[
            :, np.arange(1, PAGES) * len(ids) // PAGES
        ]
        self._pages = self._pages_of(projected)
        self.verified = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ids and exact scores of the top ``k`` vectors found for each query, excluding its own id.

        Each query's search radius grows until it contains ``k`` verified vectors.
        """
        norms = _stable_norms(queries)
        centres = self._lines[:, :-1] @ (queries / norms[:, None]).T
        top_k = [(np.empty(0, np.intp), np.empty(0))] * len(queries)
        radii = np.full(
            len(queries), FIRST_RADIUS if len(self._ids) > k + 1 else DIAMETER
        )
        active = np.arange(len(queries))
        while len(active):
            next_radii = radii.copy()
            for query_idx, collisions in zip(
                active, self._count_collisions(centres[:, active], radii[active])
            ):
                above_threshold = np.flatnonzero(
                    collisions >= (self.threshold if radii[query_idx] < DIAMETER else 0)
                )
                candidates = above_threshold[
                    self._ids[above_threshold] != query_ids[query_idx]
                ]
                if len(candidates):
                    top_k[query_idx] = self._verify(
                        np.union1d(candidates, top_k[query_idx][0]),
                        queries[query_idx],
                        k,
                    )
                scores = top_k[query_idx][1]
                if len(scores) == k:
                    next_radii[query_idx] = np.sqrt(
                        max(2 - 2 * scores[-1] / norms[query_idx] / self._scale, 0)
                    )
                else:
                    next_radii[query_idx] *= max(
                        self.threshold / _nth_largest(collisions, k + 1), LEAST_GROWTH
                    )
            active = np.flatnonzero((next_radii > radii) & (radii < DIAMETER))
            radii = np.minimum(next_radii, DIAMETER)
        return [(self._ids[indices], scores) for indices, scores in top_k]

    def _pages_of(self, projected: np.ndarray) -> np.ndarray:
        pages = [
            starts.searchsorted(values, "right")
            for starts, values in zip(self._page_starts, projected, strict=True)
        ]
        return np.array(pages, np.uint8)

    def _count_collisions(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, for each query, the number of its windows that contain each vector."""
        window_starts = self._pages_of(centres - WINDOW_REACH * radii)[:, :, None]
        window_spans = (
            self._pages_of(centres + WINDOW_REACH * radii)[:, :, None] - window_starts
        )
        for start in range(0, len(radii), QUERY_TILE):
            tile = slice(start, start + QUERY_TILE)
            collisions = np.zeros(
                (len(radii[tile]), len(self._ids)), self._counter_type
            )
            for pages, first_pages, spans in zip(
                self._pages, window_starts[:, tile], window_spans[:, tile], strict=True
            ):
                # uint8 subtraction wraps around, so pages before the window also exceed the span.
                collisions += (pages - first_pages <= spans).view(np.uint8)
            yield from collisions

    def _verify(
        self, indices: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        self.verified += len(indices)
        scores = np.einsum("ij,j->i", self._vectors.take(indices, axis=0), query)
        top_k = np.lexsort([self._ids[indices], -scores])[:k]
        return indices[top_k], scores[top_k]


def _stable_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms, rescaling first to avoid overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _nth_largest(collisions: np.ndarray, n: int) -> int:
    """Return the nth largest count (minimum 1). Counts grow at most linearly with the radius, so this bounds safe growth."""
    tail_counts = np.bincount(collisions)[::-1].cumsum()[::-1]
    return max(np.count_nonzero(tail_counts >= n) - 1, 1)


def _random_projections(
    rng: np.random.Generator, dimensions: int, num_projections: int
) -> np.ndarray:
    """Draw directions from random orthogonal bases, which give lower-variance counts than independent directions.

    They are scaled so that a unit vector's projections have variance 1.
    """
    sizes = np.diff([*range(0, num_projections, dimensions), num_projections])
    bases = [
        np.linalg.qr(rng.standard_normal((dimensions, size))).Q.T for size in sizes
    ]
    return np.concatenate(bases) * np.sqrt(dimensions)


def _collision_threshold(
    rng: np.random.Generator, projections: np.ndarray, miss_rate: float
) -> int:
    """Estimate the collision count reached by all but ``miss_rate`` of the vectors exactly one radius from a query."""
    offsets = rng.standard_normal((CALIBRATION_DIRECTIONS, projections.shape[1]))
    collisions = (
        np.abs(offsets @ projections.T)
        <= WINDOW_REACH * _stable_norms(offsets)[:, None]
    ).sum(axis=1)
    return int(np.quantile(collisions, miss_rate, method="lower"))
