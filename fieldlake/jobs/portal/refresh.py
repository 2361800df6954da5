"""Atomically refresh all tables read by the public web pages, in a single output directory."""

from pyspark.sql import DataFrame

from fieldlake.jobs.portal.analytics import build_analytics_tables
from fieldlake.jobs.portal.packages import build_package_tables, read_packages
from fieldlake.jobs.services.tables import service_tables
from fieldlake.session import run_concurrently, materialize
from fieldlake.sinks.releases import Release, publish
from fieldlake.sources.pages import check_pages, filter_by_endpoints

# Maps internal service table names to the names used by external consumers.
SERVICE_TABLES = {
    "raw": "services_raw",
    "service": "services_service",
    "resource": "services_resource",
    "project": "services_projectservice",
    "contributor": "services_contributor",
    "related": "services_servicerelated",
}
PUBLIC_TABLES = (
    "packages",
    "resources",
    "timeseries",
    "breakdown",
    *SERVICE_TABLES.values(),
)


def refresh_public_tables(
    api_pages: DataFrame, files: DataFrame, output_dir: str
) -> Release:
    """Atomically overwrite the portal, analytics and service tables and their error tables."""
    crawl = check_pages(filter_by_endpoints(api_pages, "packages", "analytics"))
    builders = [
        lambda: build_package_tables(materialize(read_packages(crawl))),
        lambda: build_analytics_tables(crawl),
        lambda: service_tables(files),
    ]
    packages, analytics, services = run_concurrently(files.sparkSession, builders)
    renamed = {
        SERVICE_TABLES.get(name, name): table for name, table in services.items()
    }
    return publish(
        output_dir, packages | analytics | renamed | {"page_problems": crawl.problems}
    )
