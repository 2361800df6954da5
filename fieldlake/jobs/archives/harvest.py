"""End-to-end harvest pipeline from feeds to geometry tables, records, collections and catalog."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.jobs.archives.conversion import Conversion, convert_archives
from fieldlake.jobs.archives.feeds import get_latest_entries, read_feed_items
from fieldlake.jobs.archives.metadata import (
    publish_archive_collections,
    publish_archive_records,
    read_metadata,
    build_public_url,
)
from fieldlake.jobs.archives.tables import write_geometry_tables
from fieldlake.jobs.catalog.entries import (
    DATASET_UPSERT,
    new_dataset_defaults,
    new_resource_defaults,
)
from fieldlake.plans.upserts import UpsertSpec
from fieldlake.session import run_concurrently, materialize
from fieldlake.settings import DEFAULT_PUBLISHER, Publisher
from fieldlake.sinks.releases import Release, publish

STEPS = ("data", "catalog", "records", "collections")
CATALOG_PREFIX = "IPT__"
RESOURCE_UPSERT = UpsertSpec(fields=("title", "uri", "metadata_url"))


@dataclass(frozen=True)
class CatalogTarget:
    """The current catalog tables, plus the project id and run date to assign to new entries."""

    datasets: DataFrame
    resources: DataFrame
    project_id: str
    run_date: date


def get_harvest_status(
    metadata: DataFrame,
    conversion: Conversion | None,
    publisher: Publisher = DEFAULT_PUBLISHER,
) -> DataFrame:
    """Return each dataset's data and metadata status; data is ``skipped`` without a conversion."""
    if conversion is None:
        joined = metadata.selectExpr(
            "*",
            "'skipped' AS data_status",
            "string(NULL) AS failure",
            "bigint(NULL) AS joined_rows",
        )
    else:
        statuses = conversion.datasets.select("dataset_id", "data_status", "failure")
        statuses_with_counts = statuses.join(
            conversion.row_counts, "dataset_id", "left"
        )
        joined = metadata.join(statuses_with_counts, "dataset_id")
    is_converted = F.col("data_status") == "converted"
    metadata_failure = F.when(
        F.col("metadata_status") == "failed", "not well-formed XML"
    )
    return joined.select(
        "dataset_id",
        "title",
        "version",
        "dwca_url",
        "data_status",
        F.when(is_converted, F.zeroifnull("joined_rows")).alias("rows_written"),
        F.when(is_converted, build_public_url("parquet", publisher)).alias(
            "parquet_url"
        ),
        "metadata_status",
        F.when(
            F.col("metadata_status") == "ok", build_public_url("xml", publisher)
        ).alias("xml_url"),
        F.col("failure").alias("data_failure"),
        metadata_failure.alias("metadata_failure"),
    )


def upsert_catalog(status: DataFrame, catalog: CatalogTarget, output: str) -> Release:
    """Upsert fully harvested datasets and their table and archive resources into the catalog.

    Writes both upsert plans and the merged ``datasets`` and ``resources``. The upsert is
    idempotent: rerunning it against the merged tables skips every entry.
    """
    harvested = status.where(
        "data_status = 'converted' AND metadata_status = 'ok'"
    ).withColumn("dataset_id", F.concat(F.lit(CATALOG_PREFIX), "dataset_id"))
    datasets = harvested.selectExpr("dataset_id AS id", "title", "'latest' AS version")
    resources = harvested.selectExpr(
        "dataset_id",
        "xml_url AS metadata_url",
        """stack(2, 'tabular', dataset_id || '_parquet', title || ' Parquet', parquet_url,
                    'other', dataset_id || '_dwca', title || ' DWCA', dwca_url)
           AS (kind, id, resource_title, uri)""",
    ).withColumnRenamed("resource_title", "title")
    dataset_plan = DATASET_UPSERT.plan(datasets, catalog.datasets)
    resource_plan = RESOURCE_UPSERT.plan(resources, catalog.resources)
    resource_defaults = new_resource_defaults("public", catalog.run_date)
    resource_defaults["dataset_id"] = F.col("dataset_id")
    tables = {
        "dataset_plan": dataset_plan,
        "resource_plan": resource_plan,
        "datasets": DATASET_UPSERT.apply(
            dataset_plan, catalog.datasets, new_dataset_defaults(catalog.project_id)
        ),
        "resources": RESOURCE_UPSERT.apply(
            resource_plan, catalog.resources, resource_defaults
        ),
    }
    return publish(f"{output}/catalog", tables)


def harvest(
    files: DataFrame,
    output: str,
    catalog: CatalogTarget | None = None,
    skip: Collection[str] = (),
    search: str | None = None,
    limit: int | None = None,
    publisher: Publisher = DEFAULT_PUBLISHER,
) -> Release:
    """Harvest the feeds' datasets into ``output``, overwriting the ``status`` table last.

    ``search`` filters dataset ids by substring, and ``limit`` keeps the first N ordered by id.
    ``skip`` lists the :data:`STEPS` to omit. A failed dataset is recorded with its failure reason
    and does not block the others. Each step overwrites its own output, so an interrupted harvest
    is safe to rerun.
    """
    if not output.strip():
        raise ValueError("An output location is required")
    if unknown_steps := set(skip) - set(STEPS):
        raise ValueError(
            f"Cannot skip {sorted(unknown_steps)}; the steps are {', '.join(STEPS)}"
        )
    if catalog is None and "catalog" not in skip:
        raise ValueError("Give the catalog to update, or skip that step")
    items = materialize(read_feed_items(files))
    datasets = get_latest_entries(items)
    if search:
        datasets = datasets.where(F.col("dataset_id").contains(search))
    if limit is not None:
        datasets = datasets.orderBy("dataset_id").limit(limit)
    metadata = materialize(read_metadata(datasets, files))
    conversion = None if "data" in skip else convert_archives(datasets, files)
    steps = {
        "status": lambda: materialize(
            get_harvest_status(metadata, conversion, publisher)
        ),
        "data": lambda: write_geometry_tables(conversion, output),
        "records": lambda: publish_archive_records(metadata, output, files, publisher),
        "collections": lambda: publish_archive_collections(
            metadata, files, output, publisher
        ),
    }
    status, *_ = run_concurrently(
        files.sparkSession, [steps[name] for name in steps if name not in skip]
    )
    if "catalog" not in skip:
        upsert_catalog(status, catalog, output)
    reports = {"status": status, "feed_problems": items.where("problem IS NOT NULL")}
    return publish(f"{output}/harvest", reports)
