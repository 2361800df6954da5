"""Remove colour table entries, which make up most of a raster's metadata."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.arrays import length, coalesce_to_empty
from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.json_values import (
    as_json,
    elements,
    member,
    members,
    parse_json,
)


def _edit_member(
    json_object: Column, name: str, transform: Callable[[Column], Column]
) -> Column:
    """Transform one member, keeping its value if the result is null. Return null for non-objects."""

    def update_value(key: Column, value: Column) -> Column:
        return F.coalesce(F.when(key == name, transform(value)), value)

    return F.to_variant_object(F.transform_values(members(json_object), update_value))


def remove_color_entries(document: Column) -> Column:
    """Return JSON text with ``bands[].colorTable.entries`` emptied, or null for a non-object.

    All other values are preserved. Numbers keep their original formatting if parsed exactly.
    """

    def clear_entries(table: Column) -> Column:
        other_members = F.map_filter(members(table), lambda key, _: key != "entries")
        return F.to_variant_object(
            F.map_concat(other_members, F.expr("map('entries', parse_json('[]'))"))
        )

    def trim_band(band: Column) -> Column:
        return F.coalesce(_edit_member(band, "colorTable", clear_entries), band)

    def trim_bands(bands: Column) -> Column:
        return F.to_variant_object(F.transform(elements(bands), trim_band))

    return as_json(_edit_member(document, "bands", trim_bands))


def trim_color_tables(layers: DataFrame) -> DataFrame:
    """Return each layer's trimmed metadata and counts of bands, colour tables and removed entries."""
    parsed = compute_once(
        layers, document=parse_json(F.col("metadata"), exact_numbers=True)
    )
    band_schema = "array<struct<colorTable: struct<entries: array<boolean>>>>"
    with_bands = compute_once(
        parsed,
        trimmed=remove_color_entries(F.col("document")),
        band_list=coalesce_to_empty(member("document", "$.bands", band_schema)),
    )
    color_tables = F.array_compact("band_list.colorTable")
    counts = {
        "bands": F.size("band_list"),
        "color_tables": F.size(color_tables),
        "entries_removed": F.aggregate(
            color_tables,
            F.expr("0L"),
            lambda acc, table: acc + length(table["entries"]),
        ),
    }
    is_object = F.col("trimmed").isNotNull()
    return with_bands.select(
        "file",
        *(F.when(is_object, count).alias(name) for name, count in counts.items()),
        "trimmed"
    )
