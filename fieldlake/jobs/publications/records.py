"""Read the publication records and child tables used as input by the export jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldlake.operators.columns import text_column
from fieldlake.operators.shredding import LIST_INDEX, PARENT_ID, ROW_ID
from fieldlake.session import configure
from fieldlake.sinks.releases import open_release
from fieldlake.sources.tables import SCHEMAS, read_table
from fieldlake.storage import Location

IDENTIFIERS_TABLE = "publications__additional_identifiers"
PROJECTS_TABLE = "publications__projects"


def _conform_to_input_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Rename, add and cast columns to conform to the input schema for ``table_name``."""
    column_mapping = {
        ROW_ID: "row_id",
        PARENT_ID: "parent_row_id",
        LIST_INDEX: "list_idx",
    }
    renamed_df = df.withColumnsRenamed(column_mapping)
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return renamed_df.withColumns(
        {
            field.name: text_column(renamed_df, field.name).cast(field.dataType)
            for field in schema
        }
    )


def read_records(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame | None]:
    """Read ``(records, identifiers)``; ``identifiers`` is ``None`` if that table is missing.

    ``input_dir`` may contain either input tables or the output of ``sync_publications``.
    """
    if not input_dir.strip():
        raise ValueError("An input folder is required")
    release = open_release(configure(spark), input_dir)
    if "publications" in release.tables:
        records = _conform_to_input_schema(release["publications"], "publications")
        if IDENTIFIERS_TABLE not in release.tables:
            return records, None
        return records, _conform_to_input_schema(
            release[IDENTIFIERS_TABLE], "publication_identifiers"
        )
    records = read_table(spark, input_dir, "publications")
    if not Location(spark, f"{input_dir}/publication_identifiers.parquet").exists():
        return records, None
    return records, read_table(spark, input_dir, "publication_identifiers")


def read_projects(spark: SparkSession, input_dir: str) -> DataFrame | None:
    """Read ``parent_row_id, id`` from the projects child table, or return ``None`` if missing."""
    release = open_release(spark, input_dir)
    if PROJECTS_TABLE not in release.tables:
        return None
    projects = release[PROJECTS_TABLE]
    return projects.select(PARENT_ID, text_column(projects, "id")).toDF(
        "parent_row_id", "id"
    )
