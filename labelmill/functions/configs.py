"""Parse class names and counts from a model's JSON config, which may be malformed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CLASS_COUNT = 5

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def class_name_map(config_json: Column) -> Column:
    """Parse ``id2label`` as a map from class index (as a string) to name, or null if missing."""
    return _parse_json_field(config_json, "id2label", "map<string,string>")


def class_name(name_map: Column, class_index: Column) -> Column:
    """Look up a class name in ``name_map``, falling back to the index as a string."""
    key = class_index.cast("string")
    return F.coalesce(F.try_element_at(name_map, key), key)


def class_names(name_map: Column, class_count: Column) -> Column:
    """Return all class names in index order."""
    return F.transform(
        _class_indices(class_count), lambda index: class_name(name_map, index)
    )


def unnamed_class_count(name_map: Column, class_count: Column) -> Column:
    """Count the classes that have no entry in ``name_map``."""
    unnamed_indices = F.filter(
        _class_indices(class_count),
        lambda index: F.try_element_at(name_map, index.cast("string")).isNull(),
    )
    return F.size(unnamed_indices)


def declared_class_count(config_json: Column) -> Column:
    """Return ``num_labels``, or the model loaders' default if it is missing or unparseable."""
    return F.coalesce(
        _parse_json_field(config_json, "num_labels", "int"), F.lit(DEFAULT_CLASS_COUNT)
    )


def _class_indices(class_count: Column) -> Column:
    return F.sequence(F.lit(0), class_count - 1)


def _parse_json_field(config_json: Column, field_name: str, data_type: str) -> Column:
    """Parse one top-level field on its own, so a type mismatch in another field cannot null it.

    Wrapping the JSON in an array forces the parser to consume the whole input; otherwise it
    ignores trailing content after an object.
    """
    json_array = F.concat(F.lit("["), config_json, F.lit("]"))
    parsed = F.from_json(
        json_array, f"array<struct<{field_name}:{data_type}>>", _STRICT_JSON_OPTIONS
    )
    return F.when(F.size(parsed) == 1, parsed[0][field_name])
