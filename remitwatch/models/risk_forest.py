"""Vendor risk model: an MLlib random forest and the category encoding it was trained with."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.functions.constants import nested_literal
from remitwatch.functions.numbers import round_to_scale
from remitwatch.models.cache_room import cache_room
from remitwatch.models.leaf_boxes import LeafIndex, as_list_array
from remitwatch.models.saved_trees import read_leaves
from remitwatch.models.shapley import WeightedLeaves, shapley_totals
from remitwatch.operators.features import build_vendor_features
from remitwatch.policy import HIGH, LOW, RISK_LABELS, SEED
from remitwatch.schemas import VENDOR_FEATURES
from remitwatch.session import create_local_df
from remitwatch.sources import files

# Class labels in index order. Probability ties resolve to the lowest index.
CLASSES = tuple(sorted(RISK_LABELS))

FOREST_PARAMS = {
    "numTrees": 200,
    "maxDepth": 8,
    "seed": SEED,
    # The square root of eight features, rounded down; MLlib's "sqrt" would round up.
    "featureSubsetStrategy": "2",
    # MLlib splits only at bin edges, and its default of 32 is too coarse to learn the rule thresholds.
    "maxBins": 128,
}

# Per-partition overhead (sending one histogram per tree node), expressed as an equivalent number of vendors.
_PARTITION_COST = 200
# Quantize weights to multiples of this step so that their sums are exact regardless of summation order.
_WEIGHT_STEP = 2.0**-20
# Training caches three integers per vendor per tree. The remainder is headroom for histograms.
_BYTES_PER_VENDOR = 4_000


def feature_columns() -> list[Column]:
    return [F.col(name).cast("double") for name in VENDOR_FEATURES]


def class_sizes(labelled_df: DataFrame) -> dict[str, int]:
    """Count vendors per risk label, including labels with no vendors."""
    counts_df = labelled_df.agg(
        *(
            F.count_if(F.col("risk_label") == label).alias(label)
            for label in RISK_LABELS
        )
    )
    return counts_df.first().asDict()


def with_balanced_class_weights(
    labelled_df: DataFrame, class_counts: dict[str, int]
) -> DataFrame:
    """Add ``class_size`` and a ``weight`` that gives every non-empty class the same total weight."""
    class_size = F.coalesce(
        *(
            F.when(F.col("risk_label") == label, count)
            for label, count in class_counts.items()
        )
    )
    nonzero_counts = [count for count in class_counts.values() if count]
    mean_size = sum(nonzero_counts) / max(len(nonzero_counts), 1)
    return labelled_df.withColumns(
        {"class_size": class_size.cast("bigint"), "weight": mean_size / class_size}
    )


def _training_instances(
    training_df: DataFrame, class_counts: dict[str, int]
) -> DataFrame:
    """Return the label, weight and feature vector columns with deterministic partitioning and row order."""
    # Bootstrap samples are drawn per partition, so the partition count must depend on the data, not the cluster.
    num_partitions = math.ceil(math.sqrt(sum(class_counts.values()) / _PARTITION_COST))
    label_index = (
        F.array_position(nested_literal(CLASSES), F.col("risk_label")) - 1
    ).cast("double")
    return (
        with_balanced_class_weights(training_df, class_counts)
        .repartition(num_partitions, "vendor_id")
        .sortWithinPartitions("vendor_id")
        .select(
            label_index.alias(
                "label",
                metadata={"ml_attr": {"type": "nominal", "vals": list(CLASSES)}},
            ),
            (F.round(F.col("weight") / _WEIGHT_STEP) * _WEIGHT_STEP).alias("weight"),
            array_to_vector(F.array(*feature_columns())).alias("features"),
        )
    )


class RiskForest:
    """A random forest trained and saved by MLlib, loaded as leaf arrays.

    Predictions and explanations are both computed from the leaves in Arrow batches. Predictions match
    MLlib's ``transform``, which traverses the trees row by row and is many times slower.

    With no training data (e.g. before the first payment), the forest has no trees and every vendor is low risk.
    """

    def __init__(self, spark: SparkSession, location: str):
        metadata = files.read_json(spark, f"{location}/forest.json")
        if tuple(metadata["features"]) != VENDOR_FEATURES:
            raise ValueError(f"The forest in {location} was trained on other features")
        self.spark, self.location = spark, location
        self.classes = metadata["classes"]
        self.importances = metadata["importances"]
        self.has_trees = metadata.get("has_trees", True)

    @classmethod
    def fit(cls, training_df: DataFrame, location: str) -> RiskForest:
        """Train on materialized rows of ``vendor_id``, the features and ``risk_label``, and save to a new directory."""
        class_counts = class_sizes(training_df)
        importances = [0.0] * len(VENDOR_FEATURES)
        if has_trees := any(class_counts.values()):
            estimator = RandomForestClassifier(
                weightCol="weight", cacheNodeIds=True, **FOREST_PARAMS
            )
            with cache_room(
                training_df.sparkSession, sum(class_counts.values()) * _BYTES_PER_VENDOR
            ):
                # The JVM model only needs to be saved. Calling ``fit`` would spend seconds wrapping each tree for Python.
                java_model = estimator._fit_java(
                    _training_instances(training_df, class_counts)
                )
            java_model.save(f"{location}/forest")
            importances = list(java_model.featureImportances().toArray())
        metadata = {
            "classes": CLASSES,
            "features": VENDOR_FEATURES,
            "importances": importances,
            "has_trees": has_trees,
        }
        files.create_json_atomically(
            training_df.sparkSession, f"{location}/forest.json", metadata
        )
        return cls(training_df.sparkSession, location)

    @cached_property
    def leaves(self) -> WeightedLeaves:
        return read_leaves(self.spark, f"{self.location}/forest", len(VENDOR_FEATURES))

    @property
    def tree_count(self) -> int:
        return len(np.unique(self.leaves.tree))

    def probabilities(self) -> Column:
        """Return an array of class probabilities in ``classes`` order, computed from the feature columns."""
        if not self.has_trees:
            return nested_literal(
                [float(label == LOW) for label in self.classes], "array<double>"
            )
        leaves, tree_count = self.leaves, self.tree_count

        @F.arrow_udf("array<double>")
        def class_probabilities(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            index = LeafIndex(leaves)
            for columns in batches:
                yield as_list_array(index.total_outputs(columns) / tree_count)

        return class_probabilities(*feature_columns())

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add ``risk_score`` (the high-risk probability) and ``predicted_label`` to a DataFrame of features."""
        probabilities = F.col("_chances")
        argmax_position = F.array_position(
            probabilities, F.array_max(probabilities)
        ).cast("int")
        return features_df.withColumn("_chances", self.probabilities()).select(
            *features_df.columns,
            round_to_scale(probabilities[self.classes.index(HIGH)]).alias("risk_score"),
            F.element_at(nested_literal(self.classes), argmax_position).alias(
                "predicted_label"
            ),
        )

    def base_value(self, target_class: str) -> float:
        """Return the SHAP base value: the expected probability of a class when no features are known."""
        if not self.has_trees:
            return float(target_class == LOW)
        return (
            self.leaves.base_total(self.classes.index(target_class)) / self.tree_count
        )

    def shapley_values(self, target_class: str) -> Column:
        """Return each feature's contribution to the difference between a row's class probability and ``base_value``."""
        if not self.has_trees:
            return nested_literal([0.0] * len(VENDOR_FEATURES), "array<double>")
        leaves = self.leaves
        tree_count = self.tree_count
        class_idx = self.classes.index(target_class)

        @F.arrow_udf("array<double>")
        def shapley_values(*columns: pa.Array) -> pa.Array:
            return as_list_array(
                shapley_totals(leaves, class_idx, np.column_stack(columns)) / tree_count
            )

        return shapley_values(*feature_columns())

    def feature_importances(self) -> DataFrame:
        """Return each feature's importance (its share of the total impurity decrease) and rank."""
        importances = self.importances
        ranked_indices = sorted(
            range(len(importances)), key=lambda idx: -importances[idx]
        )
        rows = [
            (VENDOR_FEATURES[idx], idx + 1, importances[idx], rank + 1)
            for rank, idx in enumerate(ranked_indices)
        ]
        schema = "feature string, feature_no int, importance double, position int"
        return create_local_df(self.spark, rows, schema)


@dataclass(frozen=True)
class VendorRiskModel:
    """A forest and its category encoding, saved together so that new categories cannot change the trained codes."""

    forest: RiskForest
    codes: DataFrame

    @classmethod
    def fit(
        cls, training_df: DataFrame, codes_df: DataFrame, location: str
    ) -> VendorRiskModel:
        codes_df.write.parquet(f"{location}/codes")
        return cls(RiskForest.fit(training_df, location), codes_df)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> VendorRiskModel:
        codes_df = spark.read.schema("category string, category_encoded int").parquet(
            f"{location}/codes"
        )
        return cls(RiskForest(spark, location), codes_df)

    def features(self, profiles_df: DataFrame) -> DataFrame:
        return build_vendor_features(profiles_df, self.codes)

    def score(self, profiles_df: DataFrame) -> DataFrame:
        """Add ``risk_score`` and ``predicted_label`` to vendor profiles."""
        return self.forest.predict(self.features(profiles_df)).select(
            *profiles_df.columns, "risk_score", "predicted_label"
        )
