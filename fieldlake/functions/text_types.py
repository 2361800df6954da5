"""Type inference for string columns, based on all of their values.

Each value maps to a bitmask of compatible types. Aggregating the masks with ``bit_and`` yields
the types compatible with the whole column, with partial aggregation before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers with leading zeros are treated as codes and remain strings.
_INTEGER = r"-?(0|[1-9][0-9]*)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"

# In order of preference.
_TYPE_PATTERNS = {
    "boolean": "(?i)(true|false)",
    "bigint": _INTEGER,
    "double": rf"{_INTEGER}(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "date": _DATE,
    "timestamp": f"{_DATE}[T ]{_TIME}",
}


def compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types compatible with the raw value, or null for null input."""
    flags = (
        F.when(
            value.rlike(rf"\A{pattern}\z") & value.try_cast(dtype).isNotNull(), 1 << bit
        )
        for bit, (dtype, pattern) in enumerate(_TYPE_PATTERNS.items())
    )
    return F.when(value.isNotNull(), sum(flag.otherwise(0) for flag in flags))


def preferred_type(mask: Column) -> Column:
    """Return the highest-priority type name in the mask, or ``string`` if it is zero or null."""
    candidates = (
        F.when(mask.bitwiseAND(1 << bit) > 0, dtype)
        for bit, dtype in enumerate(_TYPE_PATTERNS)
    )
    return F.coalesce(*candidates, F.lit("string"))
