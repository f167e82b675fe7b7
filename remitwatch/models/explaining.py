"""Feature attributions (Shapley values) for vendor risk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.functions.attributions import feature_position, top_drivers
from remitwatch.functions.constants import nested_literal
from remitwatch.models.risk_forest import VendorRiskModel, feature_columns
from remitwatch.policy import HIGH
from remitwatch.schemas import VENDOR_FEATURES
from remitwatch.sources.scratch import materialize

# Explaining a vendor costs one lookup per leaf, far more than its byte size suggests, so size partitions by row count.
VENDORS_PER_TASK = 50_000


def high_risk_profiles(profiles: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the profiles of vendors labeled high risk in ``summary``, with their ``risk_score``."""
    high_risk = summary.filter(F.col("risk_label") == HIGH).select(
        "vendor_id", "risk_score"
    )
    return profiles.join(high_risk, "vendor_id")


def explain_risk(
    model: VendorRiskModel, profiles: DataFrame, target: str = HIGH
) -> DataFrame:
    """Add ``base_value`` and ``attributions``, each feature's contribution to P(``target``) rounded to 6 decimals."""
    vendors = materialize(model.features(profiles))
    num_partitions = max(
        profiles.sparkSession.sparkContext.defaultParallelism,
        vendors.count() // VENDORS_PER_TASK,
    )
    attributions = F.zip_with(
        nested_literal(VENDOR_FEATURES),
        model.forest.shapley_values(target),
        lambda name, value: F.struct(
            name.alias("name"), F.round(value, 6).alias("attribution")
        ),
    )
    explanation = {
        "attributions": attributions,
        "base_value": F.lit(model.forest.base_value(target)),
    }
    return materialize(
        vendors.repartition(num_partitions, "vendor_id").withColumns(explanation)
    )


def explode_attributions(explained: DataFrame) -> DataFrame:
    """Return one row per explained vendor and feature, ranked by attribution magnitude."""
    ranked = explained.select(
        "*", F.posexplode(top_drivers(F.col("attributions"))).alias("place", "entry")
    )
    return ranked.select(
        "vendor_id",
        F.col("entry.name").alias("feature"),
        F.element_at(
            F.array(*feature_columns()), feature_position(F.col("entry.name"))
        ).alias("feature_value"),
        "entry.attribution",
        (F.col("place") + 1).alias("driver_rank"),
        "base_value",
        "risk_score",
    )
