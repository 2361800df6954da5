"""Array column expressions. All operate within a row, so none requires a shuffle."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import let


def coalesce_to_empty(items: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(items, F.array())


def length(items: Column | str) -> Column:
    """Return the array size, or 0 for null."""
    return F.coalesce(F.array_size(items), F.lit(0))


def group_elements(
    items: Column, key_field: str, agg_fn: Callable[[Column, Column], Column]
) -> Column:
    """Group array elements by ``key_field`` and return ``agg_fn(key, group)`` for each group.

    Groups are ordered by first occurrence and preserve element order. Null keys form one group.
    """

    def aggregate_by_key(elements: Column) -> Column:
        def aggregate_group(key: Column) -> Column:
            matches = F.filter(elements, lambda item: item[key_field].eqNullSafe(key))
            return let(matches, lambda group: agg_fn(key, group))

        return F.transform(F.array_distinct(elements[key_field]), aggregate_group)

    return let(items, aggregate_by_key)


def nested_literal(value: list | dict, schema: str) -> Column:
    """Build a column from a nested Python value using a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), schema)
