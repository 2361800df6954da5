"""Build and publish one discovery metadata record per catalog resource."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.geometry import BOUNDS
from fieldlake.functions.text import contains_pattern
from fieldlake.jobs.catalog.contacts import build_contact_table
from fieldlake.jobs.catalog.datasets import (
    abstracts_by_language,
    keywords_by_scheme,
    rights_by_language,
)
from fieldlake.jobs.catalog.resources import full_abstract, join_datasets, with_extent
from fieldlake.jobs.discovery.records import (
    contact,
    build_keyword_set,
    link,
    store_records,
)
from fieldlake.settings import DEFAULT_PUBLISHER, Publisher
from fieldlake.sinks.releases import Release

_RECORD_COLUMNS = (
    "id AS identifier",
    "'/data/project/' || project_id || '/datasets/' || dataset_id || '/' || id || '.xml' AS path",
    "dataset_title || ' - ' || title AS title",
    "if(extent IS NULL, 'nonGeographicDataset', 'dataset') AS hierarchy_level",
    "if(kind = 'raster', 'grid', if(extent IS NULL, 'textTable', 'vector')) AS datatype",
    "if(kind = 'raster', 'coverage', 'feature_catalogue') AS content_type",
    "link_type",
    "language",
    "version AS edition",
    "created_at",
    "last_modified_at AS datestamp",
    "uri AS url",
)


def _contacts_by_dataset(contributions: DataFrame, publisher: Publisher) -> DataFrame:
    """Aggregate contacts into one map per dataset, since each of its records lists them all."""
    person = F.struct("role", "individual_name", "email")
    entries = F.sort_array(F.collect_list(F.struct("contact_key", person)))
    by_dataset = build_contact_table(contributions, publisher).groupBy("dataset_id")
    return by_dataset.agg(F.map_from_entries(entries).alias("contacts"))


def _add_publisher_details(contacts_col: str, publisher: Publisher) -> Column:
    """Add the constant publisher fields to each contact, keeping them out of the earlier joins."""
    address = publisher.website, publisher.city, publisher.country

    def enrich_contact(_: Column, person: Column) -> Column:
        role = person["role"]
        name = person["individual_name"]
        email = person["email"]
        return contact(role, name, publisher.organization, email, *address)

    return F.transform_values(contacts_col, enrich_contact)


def _build_keyword_sets() -> Column:
    def to_map_entry(scheme: Column) -> Column:
        fields = (
            scheme[name] for name in ("keywords", "vocabulary_name", "vocabulary_url")
        )
        return F.struct(scheme["scheme_key"], build_keyword_set(*fields))

    return F.map_from_entries(
        F.transform(F.sort_array(keywords_by_scheme()), to_map_entry)
    )


def build_metadata_records(
    resources: DataFrame,
    datasets: DataFrame,
    contributions: DataFrame,
    publisher: Publisher = DEFAULT_PUBLISHER,
) -> DataFrame:
    """Build a record for each data resource whose dataset has both metadata and contacts.

    For multilingual datasets, the first abstract and licence listed are used.
    """
    enriched = join_datasets(
        resources,
        datasets,
        _contacts_by_dataset(contributions, publisher),
        language=F.col("about.language"),
        dataset_abstract=F.get(abstracts_by_language(), 0)["abstract_text"],
        rights=F.get(rights_by_language(), 0)["rights"],
        keyword_sets=_build_keyword_sets(),
    )
    link_type = F.expr(
        "if(kind = 'raster' OR extent IS NOT NULL, 'FILE:GEO', 'WWW:FILE')"
    )
    download_link = link(*map(F.col, ("uri", "link_type", "title", "description")))
    return (
        with_extent(enriched)
        .withColumn("link_type", link_type)
        .select(
            *map(F.expr, _RECORD_COLUMNS),
            F.array(*BOUNDS).alias("bbox"),
            F.map_keys("contacts").alias("contact_keys"),
            F.map_keys("keyword_sets").alias("scheme_keys"),
            full_abstract(F.col("dataset_abstract")).alias("abstract"),
            "rights",
            "keyword_sets",
            F.create_map(F.lit("file"), download_link).alias("links"),
            _add_publisher_details("contacts", publisher).alias("contacts"),
        )
    )


def publish_metadata_records(
    resources: DataFrame,
    datasets: DataFrame,
    contributions: DataFrame,
    output_dir: str,
    search: str | None = None,
    limit: int | None = None,
    live_files: DataFrame | None = None,
    publisher: Publisher = DEFAULT_PUBLISHER,
) -> Release:
    """Write one record per resource under ``output_dir``; a rerun overwrites the same paths.

    ``search`` filters on the resource title, and ``limit`` keeps the first N records ordered by
    id. See :func:`~fieldlake.jobs.discovery.records.store_records` for the reports.
    """
    if search:
        resources = resources.where(contains_pattern(F.col("title"), search))
    records = build_metadata_records(resources, datasets, contributions, publisher)
    if limit is not None:
        records = records.orderBy("identifier").limit(limit)
    return store_records(
        records, output_dir, f"{output_dir}/catalog_records", live_files
    )
