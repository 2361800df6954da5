"""Entry points that run the publication jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldlake.jobs.publications import enrichment, links, loading, researchers
from fieldlake.jobs.publications.authors import with_authors
from fieldlake.jobs.publications.duplicates import cluster_duplicates
from fieldlake.jobs.publications.filtering import export_filtered
from fieldlake.jobs.publications.records import read_projects, read_records
from fieldlake.jobs.publications.search import export_search, table_name
from fieldlake.operators.shredding import ROW_ID
from fieldlake.session import run_concurrently, scratch_folder
from fieldlake.settings import REPORTING_DATE
from fieldlake.sources.tables import read_table, read_tables

ACADEMIC_FILTERS = (
    "pub_instance_type=academicarticle",
    " pub_instance_type = AcademicMonograph",
    "online_issn=0000-2000",
    "ctx_print_issn=0000-1001",
    "colour=green",
    "draft",
)
SALMON_RIVER_SEARCH = (
    "status=PUBLISHED",
    "publication_language=en",
    "publication_language=nb",
    "category_not=DataSet",
    "title_should=river",
    "abstract_should=salmon",
    "publication_year_since=2000",
    "publication_year_before=2025",
)
_TITLE = "entity_description__main_title AS main_title"


def publication_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the year-by-year crawl and return the written records joined to their child tables."""
    pages = read_table(spark, data_dir, "api_pages")
    output_dir = scratch_folder(spark, "publications")
    release = loading.sync_publications(pages, REPORTING_DATE.year, output_dir)
    return loading.build_publication_overview(release)


def reference_lists_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load persons, projects, categories and funding sources, and return them unpivoted."""
    pages = read_table(spark, data_dir, "api_pages")
    releases = loading.sync_reference_lists(pages, scratch_folder(spark, "lists"))
    return loading.unpivot_reference_lists(releases)


def enriched_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records enriched with channel, date, handle and author columns."""
    return enrichment.enrich(*read_records(spark, data_dir))


def publication_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's type, channel, series and date."""
    records = read_table(spark, data_dir, "publications")
    enriched_df = enrichment.with_dates(enrichment.with_channel(records))
    return enriched_df.select(
        "row_id", *enrichment.REFERENCE_COLUMNS, *enrichment.DATE_COLUMNS
    )


def publication_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's first identifier from each of the eight handle sources."""
    handles_df = enrichment.with_handles(*read_records(spark, data_dir))
    return handles_df.select("row_id", *enrichment.HANDLE_SOURCES)


def citation_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's contributors as a citation string and as a plain list of names."""
    records = with_authors(read_table(spark, data_dir, "publications"))
    return records.select("row_id", "citation_contributors_names", "contributors_names")


def publication_filter_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published academic records and return their distinct citation details."""
    output_dir = scratch_folder(spark, "filtered")
    result = export_filtered(
        spark, data_dir, output_dir, "academic", ACADEMIC_FILTERS, REPORTING_DATE
    )
    citations = result.release["academic"].selectExpr(
        "id",
        _TITLE,
        "publication_date",
        "pub_instance_type",
        "online_issn",
        "ctx_print_issn",
        "doi_url",
        "hub_agency_handle",
        "citation_contributors_names",
    )
    return citations.distinct()


def publication_search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and enrich the salmon and river search results, and return the written records."""
    search_name = "salmon-rivers"
    prefix = scratch_folder(spark, "searches")
    records, identifiers = read_records(spark, data_dir)
    release = export_search(
        records,
        identifiers,
        search_name,
        SALMON_RIVER_SEARCH,
        prefix,
        enriched=True,
        mark_run=True,
    )
    return release[table_name(search_name)].selectExpr(
        "identifier",
        "row_id",
        _TITLE,
        "pub_instance_type",
        "publication_year",
        "publication_date",
        "registry_home_handle",
        "contributors_names",
    )


def publication_link_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawled and stored records linked to each project and source identifier."""
    pages = read_table(spark, data_dir, "api_pages")
    output_dir = scratch_folder(spark, "links")
    load_tasks = [
        lambda: loading.sync_publications(pages, REPORTING_DATE.year, output_dir),
        lambda: loading.sync_reference_lists(
            pages, f"{output_dir}/lists", ["projects"]
        ),
    ]
    _, reference_releases = run_concurrently(spark, load_tasks)
    origins = {
        "crawl": (*read_records(spark, output_dir), read_projects(spark, output_dir)),
        "table": (*read_records(spark, data_dir), None),
    }
    project_searches = reference_releases["projects"]["projects"].selectExpr(
        "'project'", ROW_ID
    )
    searches = links.build_identifier_searches(origins).union(project_searches)
    return links.export_link_searches(origins, searches, output_dir)[
        "link_matches"
    ].drop("row_id")


def researcher_publications_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export publications partitioned by staff researcher and return a summary of the output."""
    result = researchers.export_per_researcher(
        read_table(spark, data_dir, "employees"),
        *read_records(spark, data_dir),
        scratch_folder(spark, "researchers"),
    )
    exported_df = result.release.scan("researchers", *researchers.SUMMARY_COLUMNS)
    return researchers.summarize_exported_records(exported_df)


def researcher_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the researcher IDs in the staff export and the employees missing one."""
    return researchers.compute_id_coverage(read_table(spark, data_dir, "employees"))


def researcher_output_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each staff researcher's publications per year, with a running total."""
    inputs = read_tables(spark, data_dir, "employees", "publications")
    return researchers.count_publications_by_year(*inputs, REPORTING_DATE)


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collaboration network of staff researchers."""
    inputs = read_tables(spark, data_dir, "employees", "publications")
    return researchers.build_collaboration_network(*inputs)


def publication_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate records connected by a shared ID, DOI or source identifier."""
    return cluster_duplicates(*read_records(spark, data_dir))
