"""Growing one isolation tree, inside a task.

A tree is nested lists, ``[feature, threshold, left, right]``; a leaf is the path length that it stands for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from remitwatch.models.leaf_boxes import LeafBoxes
from remitwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

Tree = list | float


def expected_path_length(size: int) -> float:
    """The mean number of random cuts that isolates one of ``size`` points."""
    if size < 3:
        return float(max(size - 1, 0))
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def build_tree(
    points: np.ndarray, random: np.random.Generator, max_depth: int, depth: int = 0
) -> Tree:
    """Cut a random feature at a random place until the points are alone, alike or ``max_depth`` cuts deep."""
    varying = (
        np.flatnonzero(np.ptp(points, axis=0))
        if len(points) > 1 and depth < max_depth
        else []
    )
    if not len(varying):
        return depth + expected_path_length(len(points))
    feature = int(varying[random.integers(len(varying))])
    values = points[:, feature]
    threshold = float(random.uniform(values.min(), values.max()))
    sides = (points[values <= threshold], points[values > threshold])
    return [
        feature,
        threshold,
        *(build_tree(side, random, max_depth, depth + 1) for side in sides),
    ]


def trees_to_leaf_boxes(trees: list[Tree], feature_count: int) -> LeafBoxes:
    """The leaves of all trees, each with its path length as its one output."""

    def descend(node: Tree, above: list[float], up_to: list[float]) -> Iterator[tuple]:
        if not isinstance(node, list):
            yield above, up_to, [node]
            return
        feature, threshold, left, right = node
        yield from descend(
            left, above, [*up_to[:feature], threshold, *up_to[feature + 1 :]]
        )
        yield from descend(
            right, [*above[:feature], threshold, *above[feature + 1 :]], up_to
        )

    everywhere = ([-math.inf] * feature_count, [math.inf] * feature_count)
    leaves = [
        (number, *leaf)
        for number, tree in enumerate(trees)
        for leaf in descend(tree, *everywhere)
    ]
    return LeafBoxes(*map(np.array, zip(*leaves, strict=True)))
