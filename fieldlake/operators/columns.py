"""Helpers for column names derived from the data."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_column(table: DataFrame, name: str) -> Column:
    """Return the column cast to string, or null if it is missing from the table."""
    return (column(name) if name in table.columns else F.lit(None)).cast("string")


def deduplicate_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Append ``_2``, ``_3``, ... to duplicate names, comparing case-insensitively as Spark does."""
    used = {"", *(name.lower() for name in reserved)}
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used.add(candidate.lower())
        result.append(candidate)
    return result
