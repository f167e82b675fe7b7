"""Read the leaves of a saved MLlib forest. MLlib exposes its tree structure to Python only through the saved files."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from remitwatch.models.shapley import WeightedLeaves

_NODE_SCHEMA = """treeID int, nodeData struct<id: int, impurityStats: array<double>, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


def read_leaves(
    spark: SparkSession, location: str, feature_count: int
) -> WeightedLeaves:
    """Collect the leaves with class probabilities as outputs. Size is bounded by tree count and depth, not the data."""
    nodes = (
        spark.read.schema(_NODE_SCHEMA)
        .parquet(f"{location}/data")
        .select("treeID", "nodeData.*", "nodeData.split.featureIndex")
        .withColumn("threshold", F.get("split.leftCategoriesOrThreshold", 0))
        .drop("split")
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    tree_id, node_id, left_id, right_id, split_feature, split_threshold = (
        nodes[name].to_numpy()
        for name in (
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "featureIndex",
            "threshold",
        )
    )
    class_weights = (
        nodes["impurityStats"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(nodes), -1)
    )
    node_weight = class_weights.sum(axis=1)
    is_leaf = left_id < 0

    shape = (len(nodes), feature_count)
    lower = np.full(shape, -np.inf)
    upper = np.full(shape, np.inf)
    cover_ratios = np.ones(shape)
    frontier = np.flatnonzero(node_id == 0)
    while len(parents := frontier[~is_leaf[frontier]]):
        feature = split_feature[parents]
        threshold = split_threshold[parents]
        root = parents - node_id[parents]
        left = root + left_id[parents]
        right = root + right_id[parents]
        for children in (left, right):
            lower[children], upper[children], cover_ratios[children] = (
                lower[parents],
                upper[parents],
                cover_ratios[parents],
            )
            cover_ratios[children, feature] *= (
                node_weight[children] / node_weight[parents]
            )
        upper[left, feature] = np.minimum(upper[left, feature], threshold)
        lower[right, feature] = np.maximum(lower[right, feature], threshold)
        frontier = np.concatenate([left, right])

    # Exclude trees whose bootstrap sample was empty; they do not contribute to predictions.
    is_valid = is_leaf & (node_weight > 0)
    probabilities = class_weights[is_valid] / node_weight[is_valid, None]
    return WeightedLeaves(
        tree_id[is_valid],
        lower[is_valid],
        upper[is_valid],
        probabilities,
        cover_ratios[is_valid],
    )
