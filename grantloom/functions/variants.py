"""Helpers for reading VARIANT values, which preserve the original type of each value in a JSON document."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TYPED_PATHS_SCHEMA = "array<struct<key_path: string, json_type: string>>"
_PATH_VALUES_SCHEMA = "array<struct<path: string, value: variant>>"


def variant_to_map(value: Column) -> Column:
    """Convert a JSON object to a map of variants. Return null for any other type."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def variant_to_array(value: Column) -> Column:
    """Convert a JSON array to an array of variants. Return null for any other type."""
    return F.try_variant_get(value, "$", "array<variant>")


def whole_number(value: Column) -> Column:
    """Cast a JSON integer to bigint. Unlike a plain cast, return null for values such as "5", 5.7 and true."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_type(value: Column) -> Column:
    """Return the JSON type name: "object", "array", "string", "number", "boolean" or "null"."""
    scalar_types = F.map_from_arrays(
        F.lit(["STRING", "BOOLEAN", "VOID"]), F.lit(["string", "boolean", "null"])
    )
    return (
        F.when(variant_to_map(value).isNotNull(), "object")
        .when(variant_to_array(value).isNotNull(), "array")
        .otherwise(
            F.coalesce(
                F.try_element_at(scalar_types, F.schema_of_variant(value)),
                F.lit("number"),
            )
        )
    )


def extract_typed_paths(value: Column) -> Column:
    """Return the distinct (`key_path`, `json_type`) pairs of all nested values, at any depth.

    The traversal is breadth-first. The number of opening brackets in the JSON text is an upper bound on its depth.
    """

    def to_typed_path(placed: Column) -> Column:
        return F.struct(
            placed["path"].alias("key_path"),
            json_type(placed["value"]).alias("json_type"),
        )

    def visit_level(acc: Column, _bracket: Column) -> Column:
        typed_paths = F.array_union(
            acc["found"], F.transform(acc["level"], to_typed_path)
        )
        next_state = F.struct(
            typed_paths.alias("found"),
            F.flatten(F.transform(acc["level"], _child_nodes)).alias("level"),
        )
        return F.when(F.size(acc["level"]) > 0, next_state).otherwise(acc)

    top_level = _child_nodes(_path_value_struct(F.lit(None).cast("string"), value))
    initial_state = F.struct(
        F.array().cast(_TYPED_PATHS_SCHEMA).alias("found"), top_level.alias("level")
    )
    brackets = F.regexp_extract_all(
        F.coalesce(F.to_json(value), F.lit("")), F.lit(r"[{\[]"), 0
    )
    return F.aggregate(brackets, initial_state, visit_level)["found"]


def _child_nodes(placed: Column) -> Column:
    """Return the direct children of an object or array node as (path, value) structs."""
    path, value = placed["path"], placed["value"]
    fields = F.map_entries(variant_to_map(value))
    return F.coalesce(
        F.transform(
            fields,
            lambda field: _path_value_struct(
                F.concat_ws(".", path, field["key"]), field["value"]
            ),
        ),
        F.transform(
            variant_to_array(value),
            lambda element: _path_value_struct(
                F.concat_ws("", path, F.lit("[]")), element
            ),
        ),
        F.array().cast(_PATH_VALUES_SCHEMA),
    )


def _path_value_struct(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))
