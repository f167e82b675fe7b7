"""Isolation forest (Liu, Ting and Zhou, 2008) as a ``pyspark.ml`` estimator, since MLlib does not provide one."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.randomness import lot, bernoulli_trial
from remitwatch.models.isolation_trees import (
    Tree,
    expected_path_length,
    build_tree,
    trees_to_leaf_boxes,
)
from remitwatch.models.leaf_boxes import LeafIndex
from remitwatch.models.scaling import FeatureScale, fit_scales, standardize
from remitwatch.operators.outliers import compute_contamination_cutoff
from remitwatch.policy import CONTAMINATION, SEED
from remitwatch.sources.scratch import materialize

# Score assigned to every row when the training set is too small to split.
NEUTRAL_SCORE = 0.5


def _make_param(name: str, doc: str, type_converter=None) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class TrainingSummary(NamedTuple):
    """Training results. ``scored`` holds the materialized training rows with the ``raw_score`` used for the cutoff."""

    n_samples: int
    n_flagged: int
    scored: DataFrame


class IsolationForestModel(
    Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Fitted scales, trees and cutoff. Adds ``raw_score``, ``decision_value`` and ``is_outlier`` without a shuffle.

    Model size depends on the number of trees and their sample size, not on the size of the training set.
    """

    scales = _make_param("scales", "each input column's name, mean and deviation")
    trees = _make_param("trees", "the trees, as nested lists")
    sampleSize = _make_param(
        "sampleSize", "rows that each tree was grown on", TypeConverters.toInt
    )
    cutoff = _make_param(
        "cutoff", "outliers score strictly above this", TypeConverters.toFloat
    )

    # Only set on a newly fitted model.
    summary: TrainingSummary | None = None

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def getCutoff(self) -> float:
        return self.getOrDefault(self.cutoff)

    def raw_score(self) -> Column:
        """Return the anomaly score, between 0 and 1. A shorter average path length gives a higher score."""
        trees = self.getOrDefault(self.trees)
        sample_size = self.getOrDefault(self.sampleSize)
        if sample_size < 2:
            return F.lit(NEUTRAL_SCORE)
        leaves = trees_to_leaf_boxes(trees, len(self.getInputCols()))
        expected_total = len(trees) * expected_path_length(sample_size)

        @F.arrow_udf("double")
        def isolation_score(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            index = LeafIndex(leaves)
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                yield pa.array(
                    np.exp2(-index.total_outputs(columns)[:, 0] / expected_total)
                )

        return isolation_score(
            *(
                FeatureScale(*scale).applied()
                for scale in self.getOrDefault(self.scales)
            )
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.apply_cutoff(dataset.withColumn("raw_score", self.raw_score()))

    def apply_cutoff(self, scored: DataFrame) -> DataFrame:
        """Add ``decision_value`` and ``is_outlier`` to rows that already have this model's ``raw_score``."""
        margin = self.getCutoff() - F.col("raw_score")
        return scored.withColumns({"decision_value": margin, "is_outlier": margin < 0})


class IsolationForest(
    Estimator, HasInputCols, HasSeed, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits an ``IsolationForestModel``. The input is scanned several times, so materialize it first.

    All randomness is derived from the seed and ``keyCol``, so the model does not depend on partitioning.
    """

    keyCol = _make_param(
        "keyCol", "the column that identifies a row", TypeConverters.toString
    )
    numTrees = _make_param("numTrees", "number of trees", TypeConverters.toInt)
    sampleSize = _make_param(
        "sampleSize", "rows to grow each tree on", TypeConverters.toInt
    )
    contamination = _make_param(
        "contamination",
        "share of the training rows to call outliers",
        TypeConverters.toFloat,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            numTrees=100, sampleSize=256, contamination=CONTAMINATION, seed=SEED
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> IsolationForestModel:
        return self.fit_keeping(dataset, dataset.drop("raw_score").columns)

    def fit_keeping(
        self, dataset: DataFrame, summary_columns: Sequence[str]
    ) -> IsolationForestModel:
        """Like ``fit``, but store only ``summary_columns`` and the scores in the training summary."""
        features = self.getInputCols()
        row_count = dataset.count()
        scales = [scale.rounded() for scale in fit_scales(dataset, features)]
        sample_size = min(self.getOrDefault(self.sampleSize), row_count)
        trees = (
            self._grow_trees(standardize(dataset, scales), row_count, sample_size)
            if row_count
            else []
        )
        model = IsolationForestModel(
            inputCols=features, scales=scales, trees=trees, sampleSize=sample_size
        )

        scored = materialize(
            dataset.select(*summary_columns, model.raw_score().alias("raw_score"))
        )
        cutoff = (
            compute_contamination_cutoff(
                scored, "raw_score", self.getOrDefault(self.contamination)
            )
            or NEUTRAL_SCORE
        )
        model.summary = TrainingSummary(
            row_count, scored.filter(F.col("raw_score") > cutoff).count(), scored
        )
        return model._set(cutoff=cutoff)

    def _grow_trees(
        self, points: DataFrame, row_count: int, sample_size: int
    ) -> list[Tree]:
        """Downsample to a pool without a shuffle, subsample the pool per tree, and build each tree within a task."""
        key = self.getOrDefault(self.keyCol)
        features = self.getInputCols()
        seed = self.getSeed()
        tree_count = self.getOrDefault(self.numTrees)
        max_depth = math.ceil(math.log2(sample_size))
        # Oversample by a wide margin so that every tree gets at least sample_size candidates.
        candidates_per_tree = 2 * sample_size + 100
        pool_size = min(row_count, max(tree_count * sample_size, candidates_per_tree))
        candidates = (
            points.withColumn("lot", lot(seed, "pool", key))
            .filter(bernoulli_trial(pool_size / row_count, F.col("lot")))
            .withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(tree_count))))
            .select("tree", F.xxhash64("lot", "tree").alias("lot"), *features)
            .filter(bernoulli_trial(candidates_per_tree / pool_size, F.col("lot")))
        )

        def fit_tree(group: pa.Table) -> pa.Table:
            tree_id = group["tree"][0].as_py()
            sample = np.column_stack(
                group.sort_by("lot").slice(0, sample_size).select(features).columns
            )
            tree = build_tree(sample, np.random.default_rng([seed, tree_id]), max_depth)
            return pa.table({"number": [tree_id], "tree": [json.dumps(tree)]})

        fitted_trees = candidates.groupBy("tree").applyInArrow(
            fit_tree, "number bigint, tree string"
        )
        return [json.loads(tree) for _, tree in sorted(fitted_trees.collect())]
