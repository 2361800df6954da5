"""Helpers that control where and how often expensive expressions are evaluated."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return F.transform(F.array(value), body)[0]


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters can reference without re-evaluating them.

    With ``withColumn``, Catalyst pushes filters below the projection and inlines the expression
    at every reference to the column. Using a generator prevents this predicate pushdown.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def decode_in_batches(value: Column, decoder: Callable, result_type: str) -> Column:
    """Apply a Python decoder to the non-null values of a column, one Arrow batch at a time."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def decode(batch: pa.Array) -> pa.Array:
        decoded = [
            None if item is None else decoder(item) for item in batch.to_pylist()
        ]
        return pa.array(decoded, arrow_type)

    return F.arrow_udf(decode, data_type)(value)
