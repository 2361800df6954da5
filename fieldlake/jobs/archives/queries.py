"""Entry points that run the archive jobs on a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.jobs.archives import conversion, feeds, metadata, occurrences
from fieldlake.jobs.archives.harvest import (
    CatalogTarget,
    harvest,
    get_harvest_status,
    upsert_catalog,
)
from fieldlake.jobs.archives.profiles import profile_tables
from fieldlake.jobs.archives.tables import read_geometry_tables, write_geometry_tables
from fieldlake.jobs.archives.unpacking import describe_archives
from fieldlake.session import materialize, materialize_with_counts, scratch_folder
from fieldlake.settings import REPORTING_DATE
from fieldlake.sources.folders import filter_files_by_glob
from fieldlake.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

PROJECT_ID = "500400"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_files")


def _metadata(files: DataFrame) -> DataFrame:
    return metadata.read_metadata(feeds.read_feed_datasets(files), files)


def _convert_feed_archives(files: DataFrame) -> conversion.Conversion:
    return conversion.convert_archives(feeds.read_feed_datasets(files), files)


def _load_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.occurrences(_convert_feed_archives(_files(spark, data_dir)))


def _write_tables(spark: SparkSession, data_dir: str) -> str:
    output = scratch_folder(spark, "occurrences")
    write_geometry_tables(_convert_feed_archives(_files(spark, data_dir)), output)
    return output


def _load_catalog(spark: SparkSession, data_dir: str) -> CatalogTarget:
    tables = read_tables(spark, data_dir, "catalog_datasets", "catalog_resources")
    return CatalogTarget(*tables, PROJECT_ID, REPORTING_DATE)


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datasets listed in the feeds, logging counts of dropped items and feeds."""
    items, dropped_counts = materialize_with_counts(
        feeds.read_feed_items(_files(spark, data_dir)),
        items=F.expr("problem IS NOT NULL AND position IS NOT NULL"),
        feeds=F.col("position").isNull(),
    )
    if any(dropped_counts.values()):
        log.warning(
            "Dropped %(items)d incomplete items and %(feeds)d ill-formed feeds",
            dropped_counts,
        )
    return feeds.parse_dataset_entries(items)


def archive_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format, key column, header and size of each archive's data members."""
    return describe_archives(
        filter_files_by_glob(_files(spark, data_dir), "archives/*.zip")
    )


def metadata_text_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each metadata document into one line of plain text."""
    return metadata.extract_search_texts(_files(spark, data_dir))


def archive_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full harvest and return each dataset's status."""
    output = scratch_folder(spark, "harvest")
    release = harvest(_files(spark, data_dir), output, _load_catalog(spark, data_dir))
    return release["status"].drop("data_failure", "metadata_failure")


def archive_geoparquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the geometry tables and read back their keys, names and geometries."""
    return read_geometry_tables(spark, _write_tables(spark, data_dir)).select(
        "dataset_id",
        "core_row",
        "extension_rows",
        "fid",
        "scientific_name",
        F.hex("geom").alias("geom_hex"),
        "srid",
    )


def occurrence_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the geometry tables and profile each source column's type and range in the output."""
    return profile_tables(spark, _write_tables(spark, data_dir))


def archive_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the harvested datasets' catalog entries and return each entry with its action."""
    files = _files(spark, data_dir)
    status = materialize(
        get_harvest_status(_metadata(files), _convert_feed_archives(files))
    )
    release = upsert_catalog(
        status, _load_catalog(spark, data_dir), scratch_folder(spark, "harvest")
    )
    dataset_plan = release["dataset_plan"].withColumn("kind", F.lit("dataset"))
    return dataset_plan.unionByName(
        release["resource_plan"], allowMissingColumns=True
    ).selectExpr(
        "kind AS entity", "id", "title", "version", "uri", "metadata_url", "action"
    )


def archive_records_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a discovery record per dataset and return its creators, contact and download links."""
    output = scratch_folder(spark, "harvest")
    release = metadata.publish_archive_records(
        _metadata(_files(spark, data_dir)), output
    )
    return release["records"].select(
        "identifier",
        "title",
        "creators",
        "contact_name",
        "contact_organization",
        "contact_email",
        "geoparquet_url",
        "archive_url",
        "features_url",
    )


def archive_collections_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a map-server collection per dataset and return the published collections."""
    files = _files(spark, data_dir)
    output = scratch_folder(spark, "harvest")
    release = metadata.publish_archive_collections(_metadata(files), files, output)
    return release["configurations"].drop("config")


def occurrence_extent_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dataset's actual spatial extent with the bounding box in its metadata."""
    dataset_metadata = _metadata(_files(spark, data_dir))
    return occurrences.check_extents(
        _load_occurrences(spark, data_dir), dataset_metadata
    )


def occurrence_taxon_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each occurrence to a backbone taxon."""
    taxa = read_table(spark, data_dir, "taxa")
    return occurrences.match_taxa(_load_occurrences(spark, data_dir), taxa).select(
        "dataset_id", "core_row", "match_type", "taxon_id", "taxon_rank", "accepted_id"
    )


def taxon_occurrence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a checklist of all harvested taxa, rolled up through each rank to kingdom."""
    return occurrences.checklist(
        _load_occurrences(spark, data_dir), read_table(spark, data_dir, "taxa")
    )


def occurrence_fuzzy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a backbone taxon for each misspelled scientific name."""
    taxa = read_table(spark, data_dir, "taxa")
    return occurrences.suggest_taxa(_load_occurrences(spark, data_dir), taxa)


def occurrence_grid_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences and taxa in each cell of a half-degree grid."""
    taxa = read_table(spark, data_dir, "taxa")
    return occurrences.compute_grid_richness(_load_occurrences(spark, data_dir), taxa)


def raster_occurrence_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences covered by each catalog raster."""
    resources = read_table(spark, data_dir, "catalog_resources")
    return occurrences.compute_raster_coverage(
        _load_occurrences(spark, data_dir), resources
    )
