"""Tests that batch Shapley values are exact and integrated per leaf rather than per row."""

import math

import numpy as np
import pytest

from remitwatch.models.shapley import WeightedLeaves, shapley_totals

LEAVES, WIDTH = 40, 8


@pytest.fixture
def leaves():
    rng = np.random.default_rng(1)
    lower_bounds = rng.choice([-np.inf, -np.inf, 0, 1], (LEAVES, WIDTH))
    upper_bounds = rng.choice([2, 3, np.inf, np.inf], (LEAVES, WIDTH))
    cover_fractions = np.where(
        np.isinf(lower_bounds) & np.isinf(upper_bounds),
        1,
        rng.uniform(0.1, 0.9, lower_bounds.shape),
    )
    outputs = np.column_stack([rng.choice([0, 0.25, 1], LEAVES), np.zeros(LEAVES)])
    return WeightedLeaves(
        np.arange(LEAVES), lower_bounds, upper_bounds, outputs, cover_fractions
    )


@pytest.fixture
def rows():
    """Return integer-valued feature rows, so that many values fall exactly on a split threshold."""
    return np.random.default_rng(2).integers(5, size=(3000, WIDTH)).astype(float)


def brute_force_shapley_values(leaves, row) -> list[float]:
    in_bounds = (leaves.above < row) & (row <= leaves.up_to)
    subsets = range(2**WIDTH)
    leaf_weights = (
        np.where(subset >> np.arange(WIDTH) & 1, in_bounds, leaves.passing).prod(axis=1)
        for subset in subsets
    )
    subset_values = [weights @ leaves.outputs[:, 0] for weights in leaf_weights]
    return [
        sum(
            (subset_values[subset | 1 << feature] - subset_values[subset])
            / (WIDTH * math.comb(WIDTH - 1, subset.bit_count()))
            for subset in subsets
            if not subset >> feature & 1
        )
        for feature in range(WIDTH)
    ]


def test_integration_cost_does_not_grow_with_row_count(leaves, rows, monkeypatch):
    def count_integration_points(batch) -> int:
        sizes, original_exp = [], np.exp
        with monkeypatch.context() as patch:
            patch.setattr(
                np,
                "exp",
                lambda values: sizes.append(values.size) or original_exp(values),
            )
            shapley_totals(leaves, 0, batch)
        return sum(sizes)

    assert 0 < count_integration_points(rows) == count_integration_points(rows[:300])


def test_values_match_brute_force_regardless_of_batch_size(leaves, rows):
    totals = shapley_totals(leaves, 0, rows)
    for row, values in zip(rows[:10], totals):
        assert values == pytest.approx(
            brute_force_shapley_values(leaves, row), abs=1e-12
        )
        assert np.array_equal(shapley_totals(leaves, 0, row[None])[0], values)


def test_class_with_zero_leaf_outputs_has_zero_attributions(leaves, rows):
    assert np.array_equal(shapley_totals(leaves, 1, rows), np.zeros(rows.shape))
