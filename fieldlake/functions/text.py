"""String expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def concat(*parts: Column | str) -> Column:
    """Concatenate columns and string literals; return null if any column is null."""
    return F.concat(*(F.lit(part) if isinstance(part, str) else part for part in parts))


def lookup(mapping: Mapping[str, str | int], key: Column) -> Column:
    """Look up ``key`` in a small constant mapping; return null if it is not found."""
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))[
        key
    ]


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def split_part(text: Column, separator: str, index: int) -> Column:
    """Split on a literal separator and return the part at 0-based ``index``, or null if absent."""
    return F.get(F.split(text, rf"\Q{separator}\E"), index)


def lower_first(text: Column) -> Column:
    """Lowercase the first character, e.g. ``DataCollector`` to ``dataCollector``."""
    return F.concat(F.lower(F.substring(text, 1, 1)), F.substr(text, F.lit(2)))


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest of the string."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def snake_case(name: Column) -> Column:
    """Convert to snake case: ``startDate``, ``Start date`` or ``STARTDate`` to ``start_date``."""
    word_boundary = (
        r"[^\p{L}\p{N}_]+|(?<=[\p{Ll}\p{N}])(?=\p{Lu})|(?<=\p{Lu})(?=\p{Lu}\p{Ll})"
    )
    return F.lower(F.regexp_replace(name, word_boundary, "_"))


def to_number(text: Column) -> Column:
    """Parse decimal or scientific notation. Unlike a cast, return null for ``NaN``, ``1d``, etc."""
    return F.when(text.rlike(rf"^\s*{DECIMAL_NUMBER}\s*\z"), text.try_cast("double"))


def contains_pattern(text: Column, pattern: str) -> Column:
    """Check if the text contains a LIKE pattern (``%`` and ``_`` wildcards); false for null."""
    escaped = pattern.replace("\\", "\\\\")
    return F.coalesce(text.like(f"%{escaped}%"), F.lit(False))
