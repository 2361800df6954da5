"""Column-level profiling of the harvested tables, computed from their Parquet files."""

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlake.jobs.archives.metadata import DATASET_FOLDER
from fieldlake.jobs.archives.tables import ARROW_TYPES
from fieldlake.sources.folders import filter_files_by_glob, read_folder
from fieldlake.storage import Location, task_file_system

_PROFILE_SCHEMA = """dataset_id string, member_no int, position int, header string, data_type string,
    filled bigint, min_number double, max_number double, min_date date, max_date date"""
_TYPE_NAMES = {arrow_type: name for name, arrow_type in ARROW_TYPES.items()}
_RANGE_KIND_BY_TYPE = {"bigint": "number", "double": "number", "date": "date"}


def _profile_file(uri: str) -> Iterator[dict]:
    filesystem, path = task_file_system(uri)
    table = pq.ParquetFile(path, filesystem=filesystem).read(use_threads=False)
    dataset_id = table.schema.metadata[b"dataset_id"].decode()
    for field, values in zip(table.schema, table.columns):
        if source := (field.metadata or {}).get(b"source"):
            data_type = _TYPE_NAMES[field.type]
            non_null_count = len(values) - values.null_count
            row = {
                "dataset_id": dataset_id,
                "data_type": data_type,
                "filled": non_null_count,
            }
            if kind := _RANGE_KIND_BY_TYPE.get(data_type):
                for stat, bound in pc.min_max(values).as_py().items():
                    row[f"{stat}_{kind}"] = (
                        float(bound) if isinstance(bound, int) else bound
                    )
            yield row | json.loads(source)


def profile_tables(spark: SparkSession, output: str) -> DataFrame:
    """Return the type, non-null count and min/max of each column sourced from an archive."""
    schema = StructType.fromDDL(_PROFILE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["uri"].to_pylist():
                yield pa.RecordBatch.from_pylist(list(_profile_file(uri)), arrow_schema)

    folder = f"{output}/{DATASET_FOLDER}"
    if not Location(spark, folder).exists():
        return spark.createDataFrame([], schema)
    files = filter_files_by_glob(read_folder(spark, folder), "*.parquet/*.parquet")
    file_profiles = files.select("uri").mapInArrow(profile_partition, schema)
    return file_profiles.groupBy(
        "dataset_id", "member_no", "position", "header", "data_type"
    ).agg(
        F.sum("filled").alias("filled"),
        F.min("min_number").alias("min_number"),
        F.max("max_number").alias("max_number"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    )
