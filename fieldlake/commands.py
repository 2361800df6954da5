"""CLI commands. Each resolves its inputs and calls one job's entry point."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from fieldlake import jobs
from fieldlake.jobs.archives.harvest import CatalogTarget, harvest
from fieldlake.jobs.catalog import collections, maps, records, structure
from fieldlake.jobs.crawls.audits import (
    LINK_PATHS,
    RECORD_PATHS,
    find_incomplete_crawls,
)
from fieldlake.jobs.discovery.outbox import COLLECTIONS, RECORDS, reconcile_outbox
from fieldlake.jobs.genetics import assignment, plates, sheets
from fieldlake.jobs.gis.registration import register_layers
from fieldlake.jobs.portal.analytics import sync_analytics
from fieldlake.jobs.portal.packages import sync_packages
from fieldlake.jobs.portal.refresh import refresh_public_tables
from fieldlake.jobs.publications import filtering, loading, researchers
from fieldlake.jobs.publications.records import read_projects, read_records
from fieldlake.jobs.publications.search import export_search
from fieldlake.jobs.services.dashboards import publish_dashboards, read_base_config
from fieldlake.jobs.services.tables import export_service_tables
from fieldlake.jobs.staff.business_system import sync_snapshots
from fieldlake.jobs.staff.portraits import sync_portraits
from fieldlake.jobs.stations.backfill import Backfill, sync_stations
from fieldlake.jobs.stations.export import export_database
from fieldlake.jobs.stations.responses import load_site_responses
from fieldlake.jobs.taxonomy import name_index
from fieldlake.jobs.taxonomy.backbone import import_backbone
from fieldlake.session import materialize
from fieldlake.settings import Publisher
from fieldlake.sinks.releases import open_release, publish
from fieldlake.sources.folders import read_folder, stream_folder
from fieldlake.sources.pages import filter_by_endpoints
from fieldlake.sources.tables import read_table, stream_table
from fieldlake.sources.workbooks import with_workbook_text
from fieldlake.streaming import stations as station_streams
from fieldlake.streaming.plates import convert_landing_reports
from fieldlake.streaming.running import StreamJob

COMMANDS: list[Callable] = []

STREAMS = {
    "voltages": ("station_readings", station_streams.upsert_voltages),
    "water": ("station_readings", station_streams.append_water_readings),
    "archive": ("station_readings", station_streams.archive_deliveries),
    "hourly": ("station_readings", station_streams.count_hourly_detections),
    "tags": ("station_readings", station_streams.track_tags),
    "plates": ("stored_files", convert_landing_reports),
}


@dataclass(frozen=True)
class Landing:
    """Input locations for a command. Index by table name to read an input as a DataFrame."""

    spark: SparkSession
    data: str | None
    files: str | None

    @property
    def folder(self) -> str:
        """The input table folder. Raises ValueError if --data was not provided."""
        if not self.data:
            raise ValueError("This command needs --data")
        return self.data

    def __getitem__(self, name: str) -> DataFrame:
        if name == "stored_files" and self.files:
            return read_folder(self.spark, self.files)
        return read_table(self.spark, self.folder, name)

    def stream(self, name: str, max_bytes_per_batch: int | None) -> DataFrame:
        """Read the named input as a streaming DataFrame."""
        if name == "stored_files" and self.files:
            return stream_folder(self.spark, self.files, max_bytes_per_batch)
        return stream_table(self.spark, self.folder, name, max_bytes_per_batch)


def _command(function: Callable) -> Callable:
    COMMANDS.append(function)
    return function


def _resolve_run_date(run_date: date | None) -> date:
    return run_date or datetime.now(UTC).date()


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the batch and streaming ``queries`` modules, keyed by name."""
    packages = [
        info.name for info in pkgutil.iter_modules(jobs.__path__, "fieldlake.jobs.")
    ]
    modules = [
        importlib.import_module(f"{name}.queries")
        for name in [*packages, "fieldlake.streaming"]
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@_command
def query(landing: Landing, name: str, output: str | None = None) -> None:
    """Run a predefined query, and show its result or publish it as a table."""
    available_queries = discover_queries()
    if name not in available_queries:
        raise ValueError(f"Choose one of: {', '.join(sorted(available_queries))}")
    result = available_queries[name](landing.spark, landing.folder)
    if output:
        publish(output, {name: result}, keep_others=True)
    else:
        result.show()


@_command
def check_crawls(landing: Landing, endpoints: Sequence[str]) -> None:
    """Exit with status 1 if any crawl of the paginated endpoints is missing or incomplete.

    Schedule this before a load so that a partial crawl never overwrites a complete table.
    """
    if unknown := set(endpoints) - {*RECORD_PATHS, *LINK_PATHS}:
        raise ValueError(f"Not a paged endpoint: {', '.join(sorted(unknown))}")
    pages = filter_by_endpoints(landing["api_pages"], *endpoints)
    if missing := [
        name for name in endpoints if filter_by_endpoints(pages, name).isEmpty()
    ]:
        raise SystemExit(f"Nothing has landed for {', '.join(missing)}")
    incomplete_crawls = materialize(find_incomplete_crawls(pages))
    if count := incomplete_crawls.count():
        incomplete_crawls.show(truncate=False)
        raise SystemExit(f"Incomplete crawls: {count}")


@_command
def portal_packages(landing: Landing, output: str) -> None:
    """Load the portal's packages and their resources."""
    sync_packages(landing["api_pages"], output)


@_command
def portal_analytics(landing: Landing, output: str) -> None:
    """Load the web-analytics time series and breakdown."""
    sync_analytics(landing["api_pages"], output)


@_command
def public_tables(landing: Landing, output: str, list_superseded: bool = False) -> None:
    """Refresh the portal, analytics and service tables together, each at a stable path.

    --list-superseded prints only the paths of the folder's earlier versions, for retention cleanup.
    """
    release = refresh_public_tables(
        landing["api_pages"], landing["stored_files"], output
    )
    if list_superseded:
        print("\n".join(release.superseded_paths()))


@_command
def business_system(landing: Landing, output: str) -> None:
    """Overwrite the five business system tables."""
    sync_snapshots(landing["api_pages"], output)


@_command
def portraits(landing: Landing, output: str) -> None:
    """Copy each employee's latest portrait unless the copy is up to date."""
    sync_portraits(
        landing["employees"], landing["api_pages"], landing["stored_files"], output
    )


@_command
def publications_load(landing: Landing, output: str, today: date | None = None) -> None:
    """Load the crawled publications into parent and child tables."""
    loading.sync_publications(
        landing["api_pages"], _resolve_run_date(today).year, output
    )


@_command
def reference_lists(
    landing: Landing, output: str, lists: Sequence[str] = loading.REFERENCE_LISTS
) -> None:
    """Load the selected reference lists: persons, projects, categories or funding_sources."""
    loading.sync_reference_lists(landing["api_pages"], output, lists)


@_command
def publications_columns(landing: Landing) -> None:
    """List the columns that publications-filter can filter on (read-only)."""
    print("\n".join(filtering.get_filterable_columns(landing.spark, landing.folder)))


@_command
def publications_filter(
    landing: Landing,
    output: str,
    name: str,
    filters: Sequence[str] = (),
    today: date | None = None,
) -> None:
    """Export the published records that match any column=value filter."""
    filtering.export_filtered(
        landing.spark, landing.folder, output, name, filters, _resolve_run_date(today)
    )


@_command
def publications_search(
    landing: Landing,
    output: str,
    name: str,
    parameters: Sequence[str],
    enrich: bool = False,
    mark_run: bool = False,
) -> None:
    """Export the records that match the key=value search parameters."""
    inputs = read_records(landing.spark, landing.folder)
    projects = read_projects(landing.spark, landing.folder)
    export_search(*inputs, name, parameters, output, enrich, mark_run, projects)


@_command
def publications_per_researcher(
    landing: Landing, output: str, trial: bool = False
) -> None:
    """Write a folder of publications for every staff researcher."""
    inputs = read_records(landing.spark, landing.folder)
    researchers.export_per_researcher(landing["employees"], *inputs, output, trial)


@_command
def catalog_records(
    landing: Landing, output: str, search: str | None = None, limit: int | None = None
) -> None:
    """Write an ISO 19139 record per catalog resource, and plan changes to the metadata server."""
    records.publish_metadata_records(
        landing["catalog_resources"],
        landing["catalog_datasets"],
        landing["catalog_contributions"],
        output,
        search,
        limit,
        live_files=landing["stored_files"],
        publisher=Publisher.of_session(landing.spark),
    )


@_command
def catalog_collections(
    landing: Landing,
    output: str,
    search: str | None = None,
    describe_in: str | None = None,
) -> None:
    """Write the raster and vector collections, and plan changes to the map server."""
    inputs = (
        landing["catalog_resources"],
        landing["catalog_datasets"],
        landing["stored_files"],
    )
    collections.publish_raster_collections(
        *inputs, f"{output}/rasters", search, describe_in
    )
    collections.publish_vector_collections(
        *inputs, f"{output}/vectors", search, describe_in
    )


@_command
def catalog_maps(landing: Landing, output: str, icon: str, where: str = "true") -> None:
    """Write the JSON document of in-house maps to the --output file."""
    maps.export_maps_document(landing["catalog_resources"], icon, output, where)


@_command
def catalog_schema(landing: Landing, output: str) -> None:
    """Write the merged schema of the datasets' free-form metadata to the --output file."""
    json_paths = structure.export_metadata_schema(landing["catalog_datasets"], output)
    json_paths.orderBy("datasets", "json_path").show(truncate=False)


@_command
def outbox(
    landing: Landing, output: str, kind: Literal["collections", "records"]
) -> None:
    """Plan changes from pending manual documents, and apply them to a copy of the live folder."""
    kinds = {"collections": COLLECTIONS, "records": RECORDS}
    reconcile_outbox(landing["stored_files"], kinds[kind], output)


@_command
def gis_register(
    landing: Landing,
    output: str,
    project: str,
    base_folder: str,
    today: date | None = None,
) -> None:
    """Register a scanned GIS database's mapsets and layers in the catalog."""
    inputs = (
        landing["gis_layers"],
        landing["catalog_datasets"],
        landing["catalog_resources"],
    )
    register_layers(*inputs, project, base_folder, _resolve_run_date(today), output)


@_command
def service_tables(landing: Landing, output: str) -> None:
    """Export the service descriptions as six tables."""
    export_service_tables(landing["stored_files"], output)


@_command
def service_dashboards(landing: Landing, output: str) -> None:
    """Write the curated and complete link dashboards."""
    files = landing["stored_files"]
    publish_dashboards(files, read_base_config(files), output)


@_command
def archives(
    landing: Landing,
    output: str,
    project: str | None = None,
    skip: Sequence[str] = (),
    search: str | None = None,
    limit: int | None = None,
    today: date | None = None,
) -> None:
    """Harvest the announced occurrence archives.

    --skip accepts any of data, catalog, records and collections. The catalog step needs --project.
    """
    catalog = None
    if project:
        tables = landing["catalog_datasets"], landing["catalog_resources"]
        catalog = CatalogTarget(*tables, project, _resolve_run_date(today))
    publisher = Publisher.of_session(landing.spark)
    harvest(landing["stored_files"], output, catalog, skip, search, limit, publisher)


@_command
def backbone(
    landing: Landing, source: str, database: str, escaped: bool = False
) -> None:
    """Import the taxonomic backbone from a folder or zip into a catalog database."""
    import_backbone(landing.spark, source, database, escaped)


@_command
def name_search(
    landing: Landing,
    database: str,
    queries: Sequence[str],
    index: Literal["vernacular_name", "taxon"] = "vernacular_name",
    best: int = 20,
) -> None:
    """Search an imported backbone by common or scientific name and show top matches per query."""
    postings, taxa = (
        landing.spark.table(f"{database}.{name}")
        for name in (f"{index}_index", "taxon")
    )
    matches = name_index.search(postings, taxa, queries, best)
    matches.orderBy("query", "rank").show(best * len(queries), truncate=False)


@_command
def genotype_sheets(
    landing: Landing,
    source: str,
    output: str,
    sheet: str | None = None,
    header_row: int = 1,
    first_allele_column: int = sheets.FIRST_ALLELE_COLUMN,
) -> None:
    """Normalise a genotype sheet (.tsv or .xlsx), or a folder of them, to long and wide formats."""
    files = with_workbook_text(read_folder(landing.spark, source), sheet)
    sheets.normalize_sheets(files, output, header_row, first_allele_column)


@_command
def populations(
    landing: Landing, genotypes: str, model: str, output: str, train: bool = False
) -> None:
    """Assign the fish in the output of genotype-sheets to populations with a saved model.

    With --train, the labelled fish first replace the model, and only the others are assigned.
    """
    samples = sheets.samples_from_long(open_release(landing.spark, genotypes)["long"])
    if train:
        predictions = assignment.assign_populations(samples, model).predictions
    else:
        predictions = assignment.score_samples(
            samples, open_release(landing.spark, model)["model"]
        )
    publish(output, {"predictions": predictions}, keep_others=True)


@_command
def plate_reports(landing: Landing, source: str, output: str) -> None:
    """Convert an instrument report, or a folder of them, to encoded genotype calls.

    Reports are keyed by full URI, so the key does not depend on how --source is specified.
    """
    files = read_folder(landing.spark, source)
    plates.convert_reports(files.withColumn("path", files["uri"]), output)


@_command
def stations_load(
    landing: Landing,
    database: str,
    feeds: Sequence[str],
    site: str | None = None,
    all_sites: bool = False,
    begin: date | None = None,
    end: date | None = None,
    yesterday: bool = False,
    today: date | None = None,
) -> None:
    """Load the selected feeds (tags, readers_voltage, environment_data) into managed tables."""
    if yesterday:
        backfill = Backfill.yesterday(
            _resolve_run_date(today), feeds, site=site, all_sites=all_sites
        )
    else:
        backfill = Backfill(feeds, site, all_sites, begin, end)
    result = sync_stations(landing["station_readings"], backfill, database)
    result.report.show(100)
    if result.failed_sites:
        raise SystemExit(f"Sites that failed: {', '.join(result.failed_sites)}")


@_command
def stations_responses(landing: Landing, output: str) -> None:
    """Load the per-site responses, skipping and reporting failed requests."""
    load_site_responses(landing["api_pages"], output)


@_command
def stations_export(landing: Landing, database: str, output: str) -> None:
    """Incrementally export the managed feed tables, partitioned by site and day."""
    export_database(landing.spark, database, output)


@_command
def stream(
    landing: Landing,
    job: Literal[*STREAMS],
    output: str,
    interval: str | None = None,
    max_bytes_per_batch: int | None = None,
) -> None:
    """Run a streaming job over the available data, or continuously with --interval."""
    table, run_job = STREAMS[job]
    run_job(landing.stream(table, max_bytes_per_batch), StreamJob(output, interval))
