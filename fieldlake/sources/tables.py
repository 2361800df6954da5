"""Schemas and readers for the landed input tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldlake.session import configure
from fieldlake.sources.folders import stream_reader
from fieldlake.storage import escape_glob

SCHEMAS = {
    "api_pages": """
        page_id bigint, endpoint string, tenant string, segment string, url string,
        page_offset int, http_status int, fetched_at timestamp, body string""",
    "stored_files": "path string, modified_at timestamp, body string, content binary",
    "station_readings": """
        arrival_id bigint, fetched_at timestamp, feed string, site_code string,
        reader struct<serial: string, site: struct<slug: string>>, antenna int, tag string,
        detected_at timestamp, read_at timestamp, voltage double, water_temp double,
        water_level double""",
    "publications": """
        row_id string, id string, identifier string, status string,
        entity_description__main_title string, entity_description__abstract string,
        entity_description__language string, entity_description__reference string,
        entity_description__publication_date string, entity_description__contributors string""",
    "publication_identifiers": """
        parent_row_id string, list_idx bigint, source_name string, value string""",
    "employees": """
        row_no bigint, employee_id bigint, firstname string, lastname string,
        researcher_id bigint""",
    "catalog_datasets": """
        id string, project_id string, title string, version string, metadata string""",
    "catalog_resources": """
        id string, kind string, dataset_id string, title string, description string, uri string,
        extent string, metadata string, metadata_url string, is_metadata_manual boolean,
        map_type string, created_at timestamp, last_modified_at timestamp,
        datatables array<struct<name: string, extent: string, fields: string, metadata: string>>""",
    "catalog_contributions": """
        contribution_id bigint, dataset_id string, roles string, first_name string,
        last_name string, email string""",
    "gis_layers": "file string, metadata string",
    "taxa": """
        taxon_id bigint, parent_id bigint, accepted_id bigint, scientific_name string,
        canonical_name string, taxon_rank string, taxonomic_status string""",
    "vernacular_names": """
        taxon_id bigint, vernacular_name string, language string, checklist string""",
    "events": """
        event_id bigint, ts timestamp, user_id bigint, event_type string, value double,
        props string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``, which can be a single file or a directory."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream that ingests files as they land in its directory.

    ``max_bytes_per_batch`` splits a backlog into multiple micro-batches.
    """
    reader = stream_reader(spark, max_bytes_per_batch).schema(SCHEMAS[name])
    # The file stream source rejects a literal path to a single file, but accepts a matching glob.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
