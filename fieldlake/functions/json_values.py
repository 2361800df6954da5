"""Strict JSON parsing built on Spark's VARIANT type.

``from_json`` returns partial results for truncated documents and drops an entire array if one
element does not match the schema. Here a document is either valid or null, keys are case-sensitive,
and a type mismatch nulls only the affected value.

VARIANT also normalises numbers, so ``1.10`` becomes ``1.1`` and ``2.0`` becomes ``2``.
When formatting matters, ``exact_numbers`` stores such numbers as marker-prefixed strings, which
the functions in this module convert back to the original numeric literals.
"""

import json
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.arrays import coalesce_to_empty
from fieldlake.functions.evaluation import let
from fieldlake.functions.text import concat

OBJECT = "map<string, variant>"
ARRAY = "array<variant>"

# A Unicode noncharacter reserved for internal use, so it is not expected in input data.
_NUMBER_MARKER = "\ufdd0"
_MARKED_NUMBER = f'^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"'
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SMALL_INTEGER = r"-?[0-9]{1,18}+(?![0-9.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*+[,\]}])"
_UP_TO_NEXT_DECIMAL = rf'\G((?:[^"0-9-]++|{_STRING}|{_SMALL_INTEGER})*+)({_NUMBER})'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

_NODES_SCHEMA = "array<struct<steps: array<string>, value: variant>>"

# Few documents exceed the typical depth, and Spark cannot parse any nested beyond the limit.
_TYPICAL_DEPTH = 12
_PARSER_DEPTH_LIMIT = 1_000


def _append_end_marker(text: Column) -> Column:
    """Wrap the text in a JSON array ending in a sentinel, to detect trailing content.

    Parsers stop after the first value. The sentinel is at index 1 only if the text is one value.
    """
    return concat("[", text, f",{json.dumps(_NUMBER_MARKER)}]")


def _quote_decimals(text: Column, prefix: str) -> Column:
    return F.regexp_replace(text, _UP_TO_NEXT_DECIMAL, f'$1"{prefix}$2"')


def _read(text: Column, schema: str, number_prefix: str | None) -> Column:
    wrapped = _append_end_marker(text)
    if number_prefix is not None:
        wrapped = _quote_decimals(wrapped, number_prefix)

    def unwrap(parsed: Column) -> Column:
        return F.when(
            member(parsed, "$[1]", "string") == _NUMBER_MARKER,
            member(parsed, "$[0]", schema),
        )

    return let(F.try_parse_json(wrapped), unwrap)


def is_json(text: Column) -> Column:
    """Check that the entire text is valid JSON. No VARIANT is built, so there is no size limit."""
    values = F.from_json(
        _append_end_marker(text), "array<string>", _STRICT_JSON_OPTIONS
    )
    return F.get(values, 1).eqNullSafe(_NUMBER_MARKER)


def _build_nested_schema(paths: Mapping[tuple[str, ...], str]) -> str:
    if () in paths:
        return paths[()]
    children = defaultdict(dict)
    for (name, *rest), leaf_type in paths.items():
        children[name][tuple(rest)] = leaf_type
    return f"struct<{', '.join(f'`{name}`: {_build_nested_schema(children[name])}' for name in children)}>"


def extract_paths(
    text: Column, paths: Mapping[str, str], exact_numbers: bool = False
) -> Column:
    """Extract JSON paths from a valid document of any size, preserving their nesting.

    ``paths`` maps paths such as ``$.result.count`` to ``variant`` or :data:`ARRAY`. Each value or
    element is a separate VARIANT, so the VARIANT size limit does not apply to the whole document.
    """
    schema = _build_nested_schema(
        {tuple(path.split(".")[1:]): leaf_type for path, leaf_type in paths.items()}
    )
    return F.from_json(
        _quote_decimals(text, _NUMBER_MARKER) if exact_numbers else text,
        schema,
        _STRICT_JSON_OPTIONS,
    )


def parse_json(text: Column, exact_numbers: bool = False) -> Column:
    """Parse JSON into a VARIANT, returning null unless the entire text is valid JSON."""
    return _read(text, "variant", _NUMBER_MARKER if exact_numbers else None)


def read_json(text: Column, schema: str, exact_numbers: bool = False) -> Column:
    """Parse JSON with the given schema, returning null unless the entire text is valid JSON."""
    return _read(text, schema, "" if exact_numbers else None)


def member(value: Column | str, path: str, schema: str = "variant") -> Column:
    """Return the value at a JSON path, or null if it is missing or cannot be cast to the schema."""
    return F.try_variant_get(value, path, schema)


def members(value: Column | str) -> Column:
    """Return the members of a JSON object as a map, or null for any other type."""
    return member(value, "$", OBJECT)


def elements(value: Column | str) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return member(value, "$", ARRAY)


def _remove_number_markers(text: Column) -> Column:
    def restore_numbers(value: Column) -> Column:
        restored = F.regexp_replace(value, _MARKED_NUMBER, "$1")
        return F.when(value.contains(_NUMBER_MARKER), restored).otherwise(value)

    return let(text, restore_numbers)


def as_text(value: Column) -> Column:
    """Return strings unquoted, JSON null as SQL null, and any other value as compact JSON."""
    return _remove_number_markers(value.cast("string"))


def as_json(value: Column) -> Column:
    """Serialise a value as compact JSON with sorted keys and unescaped non-ASCII characters."""
    return _remove_number_markers(F.to_json(value))


def is_object(value: Column | str) -> Column:
    """Check if a value is a JSON object. Unlike :func:`members`, this copies no content."""
    return member(value, "$", "struct<>").isNotNull()


def is_list(value: Column | str) -> Column:
    """Check if a value is a JSON array. Unlike :func:`elements`, this copies no content."""
    return member(value, "$", "array<struct<>>").isNotNull()


def cast_to_schema(value: Column, schema: str) -> Column:
    """Cast a value parsed with ``exact_numbers`` to the given schema."""
    return member(
        F.try_parse_json(F.replace(F.to_json(value), F.lit(_NUMBER_MARKER))),
        "$",
        schema,
    )


def json_type(value: Column) -> Column:
    """Return the type name of a value: object, array, string, boolean, bigint, double or null.

    The value must have been parsed with ``exact_numbers``. A bigint is a number written without
    a fractional part or exponent.
    """

    def infer_scalar_type(text: Column) -> Column:
        return (
            F.when(text.isNull(), "null")
            .when(
                text.startswith(_NUMBER_MARKER),
                F.when(text.rlike("[.eE]"), "double").otherwise("bigint"),
            )
            .when(F.schema_of_variant(value) == "STRING", "string")
            .when(text.isin("true", "false"), "boolean")
            .otherwise("bigint")
        )

    scalar_type = let(value.cast("string"), infer_scalar_type)
    return (
        F.when(is_object(value), "object")
        .when(is_list(value), "array")
        .otherwise(scalar_type)
    )


def is_blank_or_zero(value: Column) -> Column:
    """Check if a value is missing, null, an empty string or numeric 0 (but not the string "0")."""
    pattern = r'^(null|""|-?0(\.0+)?([eE].*)?)\z'
    return F.coalesce(as_json(value).rlike(pattern), F.lit(True))


def json_nodes(
    value: Column, enter_lists: bool, max_depth: int | None = None
) -> Column:
    """Return all descendants of the root as an array of ``(steps, value)`` structs.

    ``steps`` is the key path to the value, with null for an array element. Traversal is
    breadth-first within each row, so any depth is reached in a single pass over the data.
    """

    def get_children(node: Column) -> Column:
        def build_child(key: Column, child_value: Column) -> Column:
            steps = F.array_append(node["steps"], key)
            return F.struct(steps.alias("steps"), child_value.alias("value"))

        entries = F.map_entries(members(node["value"]))
        children = F.transform(
            entries, lambda entry: build_child(entry["key"], entry["value"])
        )
        if enter_lists:
            null_key = F.lit(None).cast("string")
            array_children = F.transform(
                elements(node["value"]), lambda item: build_child(null_key, item)
            )
            children = F.coalesce(children, array_children)
        return coalesce_to_empty(children)

    def append_next_level(levels: Column, _: Column) -> Column:
        frontier = F.element_at(levels, -1)
        next_level = F.flatten(F.transform(frontier, get_children))
        return F.when(F.size(frontier) == 0, levels).otherwise(
            F.concat(levels, F.array(next_level))
        )

    def expand_levels(levels: Column, depth: int) -> Column:
        expanded = F.aggregate(
            F.array_repeat(F.lit(0), depth), levels, append_next_level
        )
        return F.when(F.size(F.element_at(levels, -1)) == 0, levels).otherwise(expanded)

    root = F.array(F.array(F.struct(F.array(), value))).cast(f"array<{_NODES_SCHEMA}>")
    if max_depth:
        levels = expand_levels(root, max_depth)
    else:
        levels = let(
            expand_levels(root, _TYPICAL_DEPTH),
            lambda visited: expand_levels(visited, _PARSER_DEPTH_LIMIT),
        )
    return F.filter(F.flatten(levels), lambda _, index: index > 0)


def struct_to_json(value: Column) -> Column:
    """Serialise a struct as JSON, including null fields."""
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    }
    return F.to_json(value, options)


def record(**fields: Column | str | int | float | bool) -> Column:
    """Build a struct from keyword arguments, treating plain Python values as literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
