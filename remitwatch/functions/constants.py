"""Literal columns for arrays and structs."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: Any, data_type: str = "array<string>") -> Column:
    """Build a single literal from nested lists and dicts. ``F.lit`` would make a JVM call for every element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
