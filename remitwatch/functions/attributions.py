"""Feature attributions: how much each feature or signal contributes to a vendor's risk.

Attributions are represented as an array of structs with ``name`` and ``attribution``, and stored as a JSON object.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitwatch.functions.constants import nested_literal
from remitwatch.functions.text import format_signed
from remitwatch.schemas import VENDOR_FEATURES

# Chart labels for the vendor features.
DISPLAY_NAMES = {
    "avg_days_late": "Avg Days Late",
    "payment_count": "Payment Count",
    "dispute_rate": "Dispute Rate",
    "days_since_last_payment": "Days Since Last Payment",
    "po_to_payment_ratio": "PO to Payment Ratio",
    "stddev_payment_amount": "Std Dev Payment Amount",
    "credit_tier_encoded": "Credit Tier",
    "category_encoded": "Category",
}


def feature_display_name(feature: Column) -> Column:
    """Return a feature's display name. Unknown names are returned unchanged."""
    display_names = nested_literal(DISPLAY_NAMES, "map<string,string>")
    return F.coalesce(F.try_element_at(display_names, feature), feature)


def feature_position(feature: Column) -> Column:
    """Return a vendor feature's 1-based position in the feature vector. Unknown names sort last."""
    position = F.array_position(nested_literal(VENDOR_FEATURES), feature)
    return (
        F.when(position > 0, position).otherwise(len(VENDOR_FEATURES) + 1).cast("int")
    )


def sort_array_by_key(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Sort an array by a key function. The sort is stable."""
    keyed_entries = F.transform(
        entries,
        lambda entry, index: F.struct(
            key(entry).alias("key"), index.alias("place"), entry.alias("entry")
        ),
    )
    return F.sort_array(keyed_entries)["entry"]


def top_drivers(attributions: Column, count: int | None = None) -> Column:
    """Sort attributions by descending absolute value, keeping only the top ``count`` if given."""
    ranked = sort_array_by_key(attributions, lambda entry: -F.abs(entry["attribution"]))
    return ranked if count is None else F.slice(ranked, 1, count)


def attributions_to_json(attributions: Column) -> Column:
    return F.to_json(F.map_from_entries(attributions))


def attributions_from_json(json_col: Column | str) -> Column:
    """Parse JSON attributions into an array in feature order, regardless of key order. Null input returns null."""
    entries = F.map_entries(F.from_json(json_col, "map<string,double>"))
    sorted_by_name = F.sort_array(
        entries.cast("array<struct<name:string,attribution:double>>")
    )
    return sort_array_by_key(
        sorted_by_name, lambda entry: feature_position(entry["name"])
    )


def with_display_names(attributions: Column) -> Column:
    return F.transform(
        attributions,
        lambda entry: entry.withField("name", feature_display_name(entry["name"])),
    )


def format_drivers(attributions: Column) -> Column:
    """Format attributions as an array of strings like ``lateness=+1.250``."""
    return F.transform(
        attributions,
        lambda entry: F.concat_ws(
            "=", entry["name"], format_signed(entry["attribution"])
        ),
    )


def drivers_text(attributions: Column) -> Column:
    """Format attributions as a string like ``lateness=+1.250, tier=-0.200``, or null if there are none."""
    return F.when(
        F.size(attributions) > 0, F.array_join(format_drivers(attributions), ", ")
    )
