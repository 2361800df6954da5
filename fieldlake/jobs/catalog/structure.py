"""Schema inference for free-form dataset metadata."""

from pyspark.sql import DataFrame, SparkSession

from fieldlake.operators.json_structure import (
    count_paths,
    schema_from_counts,
    statistics_from_counts,
)
from fieldlake.session import materialize
from fieldlake.storage import Location


def export_metadata_schema(datasets: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the schema inferred from all metadata; return JSON path statistics.

    Both are computed in a single pass. The statistics give each JSON path's type, value count,
    null count and the number of ``datasets`` that use it.
    """
    counts = materialize(count_paths(datasets, "metadata"))
    Location(datasets.sparkSession, path).write([schema_from_counts(counts).json()])
    return statistics_from_counts(counts).withColumnRenamed("documents", "datasets")


def read_metadata_schema(spark: SparkSession, path: str) -> str:
    """Read an exported schema as a JSON string accepted by ``from_json``."""
    return Location(spark, path).read_text()
