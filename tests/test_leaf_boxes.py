"""Tests for batch scoring, which processes rows in chunks that reuse the same buffers."""

import numpy as np
import pyarrow as pa
import pytest

from remitwatch.models import isolation_trees
from remitwatch.models.leaf_boxes import LeafIndex


@pytest.mark.parametrize("size", [0, 1, 1501])
def test_batch_outputs_match_brute_force_leaf_lookup(size):
    rng = np.random.default_rng(3)
    trees = [
        isolation_trees.build_tree(rng.uniform(size=(256, 3)), rng, 8)
        for _ in range(30)
    ]
    leaves = isolation_trees.trees_to_leaf_boxes(trees, 3)
    points = rng.uniform(size=(size, 3))
    leaf_mask = (
        (leaves.above < points[:, None]) & (points[:, None] <= leaves.up_to)
    ).all(axis=2)
    totals = LeafIndex(leaves).total_outputs([pa.array(column) for column in points.T])
    np.testing.assert_allclose(totals, leaf_mask @ leaves.outputs, rtol=1e-12)
