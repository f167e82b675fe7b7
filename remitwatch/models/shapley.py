"""Exact path-dependent Shapley values (TreeSHAP) of a forest for a batch of rows (Lundberg et al., 2020).

Each feature gives a leaf one factor. For a known feature, it is 1 if the row is inside the leaf's
interval and 0 otherwise. For an absent feature, it is the cover ratio: the fraction of training weight
that follows the leaf's path at splits on that feature. The leaf contributes its output times the product
of these factors. For such a product, a feature's Shapley value is the integral over t from 0 to 1 of
its marginal contribution when every other feature is known with probability t (Owen, 1972). The
integrand is a polynomial, so Gauss-Legendre quadrature is exact with only a few points.

A leaf's contribution depends only on which of its intervals contain the row. Eight features give 256
possible bit patterns, so the integrals are precomputed per leaf and pattern, then looked up for each row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from remitwatch.models.leaf_boxes import LeafBoxes
from remitwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Sized so that the lookup tables for one chunk fit in the CPU cache.
_LEAVES_PER_CHUNK = 16


@dataclass(frozen=True)
class WeightedLeaves(LeafBoxes):
    """Leaves with per-feature cover ratios: ``passing`` is the fraction of training weight following a leaf's path."""

    passing: np.ndarray

    def base_total(self, output_idx: int) -> float:
        """Return the expected value of one output with every feature absent, summed over all trees."""
        return float(self.outputs[:, output_idx] @ self.passing.prod(axis=1))


def shapley_totals(
    leaves: WeightedLeaves, output_idx: int, rows: np.ndarray
) -> np.ndarray:
    """Return Shapley values by row and feature. With ``base_total``, they sum to the row's output over all trees."""
    is_nonzero = leaves.outputs[:, output_idx] != 0
    tables = _build_shapley_tables(
        leaves.outputs[is_nonzero, output_idx], leaves.passing[is_nonzero]
    )
    masks, lower_indices, upper_indices = _build_bound_masks(
        leaves.above[is_nonzero], leaves.up_to[is_nonzero], rows
    )

    totals = np.zeros(rows.shape)
    contributions = np.empty(rows.shape)
    for table, lower_idx, upper_idx in zip(
        tables, lower_indices, upper_indices, strict=True
    ):
        patterns = np.bitwise_or.reduce(masks[lower_idx]) & ~np.bitwise_or.reduce(
            masks[upper_idx]
        )
        totals += table.take(patterns, axis=0, out=contributions, mode="clip")
    return totals


def _build_bound_masks(
    lower: np.ndarray, upper: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return one mask per distinct bound, followed by the mask indices of each leaf's lower and upper bounds.

    Each mask sets its feature's bit for the rows that exceed the bound.
    """
    pattern_dtype = np.min_scalar_type(2 ** rows.shape[1] - 1)
    masks = []
    mask_indices = np.empty((2, *lower.shape), np.intp)
    for feature_idx, column in enumerate(rows.T):
        bounds = np.stack([lower[:, feature_idx], upper[:, feature_idx]])
        edges = np.unique(bounds)
        mask_indices[..., feature_idx] = len(masks) + np.searchsorted(edges, bounds)
        masks.extend((column > edges[:, None]).astype(pattern_dtype) << feature_idx)
    return np.array(masks), *mask_indices


def _build_shapley_tables(
    leaf_values: np.ndarray, cover_ratios: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each leaf's Shapley values by pattern and feature. A set bit marks a feature inside its interval."""
    feature_count = cover_ratios.shape[1]
    points, weights = np.polynomial.legendre.leggauss((feature_count + 1) // 2)
    prob_known = (points + 1) / 2
    weights = weights / 2
    is_inside = (
        np.arange(2**feature_count)[:, None] >> np.arange(feature_count) & 1
    ).astype(bool)
    for start in range(0, len(leaf_values), _LEAVES_PER_CHUNK):
        values, ratios = (
            array[start : start + _LEAVES_PER_CHUNK, ..., None]
            for array in (leaf_values, cover_ratios)
        )
        # Each feature's expected factor at each quadrature point, for rows outside and inside its interval.
        factor_outside = (1 - prob_known) * ratios
        factor_inside = factor_outside + prob_known
        log_product = is_inside @ np.log(factor_inside / factor_outside) + np.log(
            factor_outside
        ).sum(axis=1, keepdims=True)
        product = np.exp(log_product) * (values * weights)[:, None]
        # Divide out each feature's own factor to get the product over the remaining features.
        effect_outside = -1 / (1 - prob_known)
        effect_inside = (1 - ratios) / factor_inside
        yield from np.where(
            is_inside,
            product @ effect_inside.swapaxes(1, 2),
            product @ effect_outside[:, None],
        )
