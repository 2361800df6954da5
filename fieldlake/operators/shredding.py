"""Shred schemaless JSON records into typed parent and child tables.

Shredding first converts each output row to a map of cells, in a single pass without a shuffle. The
schema is then inferred from all rows, so a key that appears in only one record is never dropped.
Each distinct key is mapped to a column name once, and each table is a projection of the stored rows.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.json_values import (
    as_text,
    elements,
    is_list,
    is_object,
    json_nodes,
    json_type,
    members,
)
from fieldlake.functions.text import concat, snake_case
from fieldlake.operators.columns import column, deduplicate_names

ROW_ID, PARENT_ID, LIST_INDEX = BOOKKEEPING = ("_row_id", "_parent_id", "_list_idx")

# Separates nested field names in a cell key. Unicode reserves this noncharacter for internal use.
_PATH_SEPARATOR = "\ufdd1"
_CELLS_TYPE = "map<string, struct<type: string, text: string>>"


def _column_name(key: Column) -> Column:
    name = F.array_join(
        F.transform(F.split(key, _PATH_SEPARATOR), lambda part: snake_case(part)), "__"
    )
    return F.regexp_replace(name, f"^({'|'.join(BOOKKEEPING)}|)$", "$1_")


def _to_cell(value: Column) -> Column:
    return F.struct(json_type(value).alias("type"), as_text(value).alias("text"))


def fields_to_cells(fields: Column) -> Column:
    """Convert a JSON object's fields to a map of cells keyed by field name."""
    return F.transform_values(fields, lambda _, value: _to_cell(value))


def _nodes_to_cells(nodes: Column) -> Column:
    """Convert an array of ``(steps, value)`` nodes to a map from key path to type and text."""

    def to_map_entry(node: Column) -> Column:
        return F.struct(
            F.array_join(node["steps"], _PATH_SEPARATOR), _to_cell(node["value"])
        )

    return F.map_from_entries(F.transform(nodes, to_map_entry))


def _as_object(value: Column) -> Column:
    """Return objects unchanged and wrap anything else in an object with a ``value`` field."""
    wrapped = F.to_variant_object(F.struct(value.alias("value")))
    return F.when(is_object(value), value).otherwise(wrapped)


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten each ``(table_name, record)`` into one row of cells.

    Nested objects of any depth become ``parent__field`` columns, and arrays remain JSON. Other
    columns of ``records`` are passed through.
    """
    nodes = json_nodes(F.col("_object"), enter_lists=False)
    leaves = F.filter(nodes, lambda node: ~is_object(node["value"]))
    objects_df = compute_once(records, _object=_as_object(F.col("record")))
    return objects_df.select(
        *records.drop("record").columns, _nodes_to_cells(leaves).alias("cells")
    )


def shred_records(records: DataFrame) -> DataFrame:
    """Shred each ``(table_name, record_key, record)`` into parent and child rows of cells.

    A top-level scalar becomes a column and a top-level object becomes ``parent__field`` columns. A
    top-level array becomes the child table ``table__array``, with one row per element holding its
    parent id and index. Deeper values remain JSON. A parent's row id is its record key, so ids are
    stable across reruns.
    """

    def is_parent_column(node: Column) -> Column:
        return (F.size(node["steps"]) == 2) | ~(
            is_object(node["value"]) | is_list(node["value"])
        )

    def build_child_table(entry: Column) -> Column:
        def to_cells(element: Column) -> Column:
            return fields_to_cells(
                F.coalesce(members(element), F.create_map(F.lit("value"), element))
            )

        name = concat(F.col("table_name"), "__", snake_case(entry["key"]))
        return F.struct(
            name, F.lit(True), F.transform(elements(entry["value"]), to_cells)
        )

    nodes = json_nodes(F.col("_object"), enter_lists=False, max_depth=2)
    parent = F.struct(
        "table_name",
        F.lit(False),
        F.array(_nodes_to_cells(F.filter(nodes, is_parent_column))),
    )
    arrays = F.filter(
        F.map_entries(members("_object")), lambda entry: is_list(entry["value"])
    )
    schema = f"array<struct<table_name: string, is_child: boolean, rows: array<{_CELLS_TYPE}>>>"
    tables = F.concat(
        F.array(parent).cast(schema),
        F.transform(arrays, build_child_table).cast(schema),
    )
    return (
        compute_once(records, _object=_as_object(F.col("record")))
        .select("record_key", F.inline(tables))
        .selectExpr("*", "posexplode(rows) AS (position, cells)")
        .selectExpr(
            "table_name",
            f"if(is_child, NULL, record_key) AS {ROW_ID}",
            f"if(is_child, record_key, NULL) AS {PARENT_ID}",
            f"if(is_child, position, NULL) AS {LIST_INDEX}",
            "cells",
        )
    )


def cell_text(*keys: str) -> Column:
    """Return the cell text for the first of ``keys`` present in a shredded row."""
    return F.coalesce(*(F.col("cells")[key] for key in keys))["text"]


def get_cell_by_name(name: str) -> Column:
    """Return a shredded row's cell (``type`` and ``text``) for a normalized column name."""
    matching_cells = F.filter(
        F.map_entries("cells"),
        lambda cell: cell["value"]["text"].isNotNull()
        & (_column_name(cell["key"]) == name),
    )
    return F.array_max(matching_cells)["value"]


def _observed_types(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct cell ``(key, type)`` pairs; both are null for a row without cells."""
    overflow_sql = "value.type = 'bigint' AND try_cast(value.text AS bigint) IS NULL"
    return (
        df.select(*group_cols, F.explode_outer("cells"))
        .selectExpr(
            *group_cols, "key", f"if({overflow_sql}, 'double', value.type) AS type"
        )
        .distinct()
    )


def _common_type(types: Iterable[str], decimals_as_text: bool) -> str:
    non_null_types = set(types) - {"null"}
    if non_null_types in ({"boolean"}, {"bigint"}):
        return non_null_types.pop()
    is_numeric = bool(non_null_types) and non_null_types <= {"bigint", "double"}
    return "double" if is_numeric and not decimals_as_text else "string"


def build_typed_tables(
    df: DataFrame, parent_tables: Sequence[str], decimals_as_text: bool = False
) -> dict[str, DataFrame]:
    """Build one typed DataFrame per ``table_name`` from stored shredded rows.

    ``parent_tables`` are included even when empty. A column is boolean, bigint or double if all its
    values fit that type, and string otherwise. Set ``decimals_as_text`` to preserve decimals as
    written, for example when ``1.10`` and ``1.1`` may be different codes.
    """
    column_types_df = (
        _observed_types(df, "table_name")
        .groupBy("table_name", _column_name(F.col("key")))
        .agg(F.sort_array(F.collect_set("key"), asc=False), F.collect_set("type"))
    )
    projections: dict[str, dict[str, Column]] = {table: {} for table in parent_tables}
    for table, name, source_keys, types in column_types_df.collect():
        projection = projections.setdefault(table, {})
        if name is not None:
            projection[name] = cell_text(*source_keys).cast(
                _common_type(types, decimals_as_text)
            )

    def project_table(table: str) -> DataFrame:
        key_cols = [ROW_ID] if table in parent_tables else [PARENT_ID, LIST_INDEX]
        key_cols = [name for name in key_cols if name in df.columns]
        value_cols = [
            projections[table][name].alias(name) for name in sorted(projections[table])
        ]
        # Parquet cannot store a table without columns.
        placeholder = [F.lit(None).cast("string").alias(ROW_ID)]
        return df.where(F.col("table_name") == table).select(
            [*key_cols, *value_cols] or placeholder
        )

    return {table: project_table(table) for table in sorted(projections)}


def with_cell_columns(df: DataFrame) -> DataFrame:
    """Expand ``cells`` into one column per key, typed from all rows; decimals remain strings."""
    key_types_df = (
        _observed_types(df)
        .where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.collect_set("type"))
    )
    types_by_key = dict(sorted(key_types_df.collect()))
    existing_cols = df.drop("cells").columns
    values = (
        cell_text(key).cast(_common_type(types_by_key[key], True))
        for key in types_by_key
    )
    names = deduplicate_names(types_by_key, existing_cols)
    return df.select(
        *existing_cols, *(value.alias(name) for value, name in zip(values, names))
    )


def data_columns(df: DataFrame) -> dict[str, str]:
    """Return a mapping of column name to data type, excluding bookkeeping columns."""
    return {name: data_type for name, data_type in df.dtypes if name not in BOOKKEEPING}


def unpivot_table(df: DataFrame, *id_cols: Column) -> DataFrame:
    """Unpivot a typed table into rows of ``column_name``, ``data_type`` and a string ``cell``."""
    cells = [
        F.struct(
            F.lit(name), F.lit(data_type), column(name).cast("string").alias("cell")
        )
        for name, data_type in data_columns(df).items()
    ]
    schema = "array<struct<column_name: string, data_type: string, cell: string>>"
    return df.select(*id_cols, F.inline(F.array(*cells).cast(schema)))
