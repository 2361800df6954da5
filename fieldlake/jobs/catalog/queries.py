"""Entry points that run the catalog jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldlake.jobs.catalog import collections, maps, resources
from fieldlake.jobs.catalog.contacts import build_contact_table
from fieldlake.jobs.catalog.datasets import build_keyword_table
from fieldlake.jobs.catalog.records import publish_metadata_records
from fieldlake.jobs.catalog.structure import export_metadata_schema
from fieldlake.session import scratch_folder
from fieldlake.settings import DEFAULT_PUBLISHER
from fieldlake.sources.tables import read_table, read_tables

TITLE_SEARCHES = ("river", "Salmon", "100%r")
_CATALOG_TABLES = ("catalog_resources", "catalog_datasets")


def resource_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource with its dataset's abstracts and licences, by language."""
    return resources.build_abstract_table(
        *read_tables(spark, data_dir, *_CATALOG_TABLES)
    )


def resource_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of each raster or tabular resource."""
    return resources.build_extent_table(
        read_table(spark, data_dir, "catalog_resources")
    )


def collection_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's keywords and per-language collection descriptions."""
    return resources.build_description_table(
        *read_tables(spark, data_dir, *_CATALOG_TABLES)
    )


def catalog_title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resources and layers that match the predefined title searches."""
    return resources.search_titles(
        *read_tables(spark, data_dir, *_CATALOG_TABLES), TITLE_SEARCHES
    )


def dataset_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each dataset's subjects into keyword sets by scheme."""
    return build_keyword_table(read_table(spark, data_dir, "catalog_datasets"))


def dataset_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dataset contributors as numbered contacts, with the institute as point of contact."""
    return build_contact_table(read_table(spark, data_dir, "catalog_contributions"))


def metadata_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged schema of the datasets' metadata and return all of its field paths."""
    path = f"{scratch_folder(spark, 'metadata-schema')}/schema.json"
    return export_metadata_schema(read_table(spark, data_dir, "catalog_datasets"), path)


def metadata_records_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an ISO 19139 record per resource and return each with its content as JSON."""
    inputs = read_tables(spark, data_dir, *_CATALOG_TABLES, "catalog_contributions")
    release = publish_metadata_records(*inputs, scratch_folder(spark, "records"))
    records = release["records"].drop("created_at", "xml")
    return records.withColumnRenamed("identifier", "resource_id")


def raster_collections_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a map-server collection per raster and return the published configurations."""
    inputs = read_tables(spark, data_dir, *_CATALOG_TABLES, "stored_files")
    release = collections.publish_raster_collections(
        *inputs, scratch_folder(spark, "rasters")
    )
    configs = release["configurations"]
    return configs.select(*configs.drop("extent", "config").columns, "config")


def vector_collections_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a map-server collection per table layer and return the published configurations."""
    inputs = read_tables(spark, data_dir, *_CATALOG_TABLES, "stored_files")
    release = collections.publish_vector_collections(
        *inputs, scratch_folder(spark, "vectors")
    )
    return release["configurations"].drop("description", "keywords", "extent")


def maps_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the in-house maps document and read back its entries."""
    path = f"{scratch_folder(spark, 'maps')}/maps.json"
    icon_url = f"{DEFAULT_PUBLISHER.store_url}/maps/logo.png"
    maps.export_maps_document(
        read_table(spark, data_dir, "catalog_resources"), icon_url, path
    )
    return maps.read_maps_document(spark, path)
