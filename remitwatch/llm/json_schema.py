"""Validate Spark variant columns against the subset of JSON Schema used for tool arguments."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitwatch.llm.columns import bind_once

# Maps each bound keyword to the JSON type it applies to and the comparison that detects a violation.
BOUND_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    *BOUND_KEYWORDS,
    *OBJECT_KEYWORDS,
    *ANNOTATION_KEYWORDS,
}

# The Spark cast target for each JSON container type, and the Spark type name pattern for each JSON scalar type.
CONTAINER_TYPES = {"object": "map<string,variant>", "array": "array<variant>"}
SCALAR_TYPE_PATTERNS = {
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
}


def schema_violations(value: Column, schema: Mapping, path: Column) -> Column:
    """Return an array with an entry such as ``$.limit: maximum`` for each keyword the value or a nested value violates.

    Unsupported keywords raise ``ValueError`` so that they cannot silently pass validation.
    """
    if unsupported := sorted(schema.keys() - SUPPORTED_KEYWORDS):
        raise ValueError(f"Unsupported JSON Schema keywords: {unsupported}")
    messages = (
        F.when(is_violated, _format_violation(path, keyword))
        for keyword, is_violated in _keyword_violations(value, schema)
    )
    violations = [F.array_compact(F.array(*messages).cast("array<string>"))]
    if "items" in schema:
        violations.append(
            _item_violations(
                _try_cast_variant(value, "array<variant>"), schema["items"], path
            )
        )
    if schema.keys() & OBJECT_KEYWORDS:
        violations.append(
            bind_once(
                _try_cast_variant(value, "map<string,variant>"),
                lambda fields: _field_violations(fields, schema, path),
            )
        )
    return _concat_non_null_arrays(violations)


def _keyword_violations(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~F.array_contains(
            F.array(*(_has_type(value, name) for name in allowed_types)), True
        )
    if "enum" in schema:
        options = (
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        )
        yield "enum", ~F.to_json(value).isin(*options)
    if "pattern" in schema:
        yield "pattern", _has_type(value, "string") & ~_try_cast_variant(
            value, "string"
        ).rlike(schema["pattern"])
    for keyword, (json_type, violates_bound) in BOUND_KEYWORDS.items():
        if keyword in schema:
            yield keyword, _has_type(value, json_type) & violates_bound(
                _value_or_length(value, json_type), schema[keyword]
            )


def _item_violations(items: Column, schema: Mapping, path: Column) -> Column:
    def validate_item(item: Column, index: Column) -> Column:
        return schema_violations(item, schema, F.format_string("%s[%d]", path, index))

    return F.flatten(F.transform(items, validate_item))


def _field_violations(fields: Column, schema: Mapping, path: Column) -> Column:
    """Return object keyword violations. Null ``fields`` has none, since these keywords only apply to objects."""
    properties = schema.get("properties", {})
    additional_schema = schema.get("additionalProperties", True)

    def child_path(name: Column | str) -> Column:
        return F.concat_ws(".", path, F.lit(name))

    def validate_additional(name: Column) -> Column:
        if additional_schema is False:
            return F.array(_format_violation(child_path(name), "additionalProperties"))
        return schema_violations(fields[name], additional_schema, child_path(name))

    violations = [
        F.when(
            ~F.map_contains_key(fields, name),
            F.array(_format_violation(child_path(name), "required")),
        )
        for name in schema.get("required", ())
    ]
    for name, subschema in properties.items():
        violations.append(
            F.when(
                F.map_contains_key(fields, name),
                schema_violations(fields[name], subschema, child_path(name)),
            )
        )
    if additional_schema is not True:
        additional_keys = F.filter(
            F.map_keys(fields), lambda name: ~name.isin(list(properties))
        )
        violations.append(F.flatten(F.transform(additional_keys, validate_additional)))
    return _concat_non_null_arrays(violations)


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (
            _try_cast_variant(value, "double") % 1 == 0
        )
    if json_type in CONTAINER_TYPES:
        return _try_cast_variant(value, CONTAINER_TYPES[json_type]).isNotNull()
    return F.schema_of_variant(value).rlike(SCALAR_TYPE_PATTERNS[json_type])


def _value_or_length(value: Column, json_type: str) -> Column:
    if json_type == "number":
        return _try_cast_variant(value, "double")
    return (
        F.length(_try_cast_variant(value, "string"))
        if json_type == "string"
        else F.size(_try_cast_variant(value, "array<variant>"))
    )


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)


def _format_violation(path: Column, keyword: str) -> Column:
    return F.concat(path, F.lit(f": {keyword}"))


def _concat_non_null_arrays(arrays: list[Column]) -> Column:
    return F.flatten(F.array_compact(F.array(*arrays).cast("array<array<string>>")))
