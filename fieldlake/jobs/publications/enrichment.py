"""Enrich bibliographic records with columns extracted from JSON fields and child tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.dates import parse_date
from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.json_values import read_json
from fieldlake.jobs.publications.authors import with_authors

REFERENCE_SCHEMA = """struct<
    doi: string,
    publicationInstance: struct<type: string, volume: string>,
    publicationContext: struct<
        identifier: string, year: string, name: string, type: string, seriesNumber: string,
        series: struct<name: string, printIssn: string, onlineIssn: string>
    >
>"""
DATE_SCHEMA = "struct<year: string, month: string, day: string>"

# Maps each output column to its field path in the reference JSON.
REFERENCE_COLUMNS = {
    "doi_url": "doi",
    "pub_instance_type": "publicationInstance.type",
    "volume": "publicationInstance.volume",
    "ctx_identifier": "publicationContext.identifier",
    "ctx_year": "publicationContext.year",
    "ctx_name": "publicationContext.name",
    "ctx_type": "publicationContext.type",
    "series_number": "publicationContext.seriesNumber",
    "series_name": "publicationContext.series.name",
    "ctx_print_issn": "publicationContext.series.printIssn",
    "online_issn": "publicationContext.series.onlineIssn",
}
DATE_COLUMNS = (
    "publication_year",
    "publication_month",
    "publication_day",
    "publication_date",
    "bad_date",
)

# Maps each handle column to its identifier source. "hub@nnull" is the registry's actual spelling.
HANDLE_SOURCES = {
    "hub_agency_handle": "hub@agency",
    "hub_repo_handle": "hub@repo",
    "registry_home_handle": "registry@home",
    "repo_home_handle": "repo@home",
    "hub_null_handle": "hub@nnull",
    "registry_north_handle": "registry@north",
    "registry_water_handle": "registry@water",
    "registry_farm_handle": "registry@farm",
}


def with_channel(publications: DataFrame) -> DataFrame:
    """Add each record's DOI, type, publication channel and series as string columns."""
    reference = read_json(
        F.col("entity_description__reference"), REFERENCE_SCHEMA, True
    )
    columns = {
        name: F.col(f"_reference.{path}") for name, path in REFERENCE_COLUMNS.items()
    }
    return (
        compute_once(publications, _reference=reference)
        .withColumns(columns)
        .drop("_reference")
    )


def with_dates(publications: DataFrame) -> DataFrame:
    """Add the publication date and its parts, defaulting to 1 January if month or day is missing.

    A malformed part or an invalid date sets ``bad_date`` and nulls the month, day and date while
    keeping the raw year string, so one invalid record does not fail the run.
    """
    date_parts = read_json(
        F.col("entity_description__publication_date"), DATE_SCHEMA, True
    )
    year, month, day = (F.col(f"_date.{part}") for part in ("year", "month", "day"))
    is_malformed = F.exists(
        F.array(year, month, day), lambda part: ~part.rlike(r"^[0-9]{1,4}\z")
    )
    month_and_day = F.concat(month.try_cast("int"), F.lit("-"), day.try_cast("int"))
    date = parse_date(
        F.concat(
            F.lpad(year, 4, "0"), F.lit("-"), F.coalesce(month_and_day, F.lit("1-1"))
        )
    )
    is_valid_date = ~F.col("bad_date")
    return (
        compute_once(publications, _date=date_parts)
        .withColumn(
            "bad_date",
            is_malformed.eqNullSafe(True) | (year.isNotNull() & date.isNull()),
        )
        .select(
            *publications.columns,
            year.alias("publication_year"),
            F.when(is_valid_date, month.try_cast("int")).alias("publication_month"),
            F.when(is_valid_date, day.try_cast("int")).alias("publication_day"),
            F.when(is_valid_date, date).alias("publication_date"),
            "bad_date",
        )
    )


def with_handles(publications: DataFrame, identifiers: DataFrame | None) -> DataFrame:
    """Add each record's first identifier from each known source, even if its value is null.

    All eight sources are pivoted with a single aggregation and join. If ``identifiers`` is
    ``None``, all handle columns are null.
    """
    if identifiers is None:
        return publications.withColumns(
            dict.fromkeys(HANDLE_SOURCES, F.lit(None).cast("string"))
        )
    source = F.col("source_name")
    first_values = [
        F.min_by("value", F.when(source == name, F.col("list_idx"))).alias(column)
        for column, name in HANDLE_SOURCES.items()
    ]
    handles = (
        identifiers.where(source.isin(*HANDLE_SOURCES.values()))
        .groupBy(F.col("parent_row_id").alias("row_id"))
        .agg(*first_values)
    )
    return publications.join(handles, "row_id", "left")


def enrich(publications: DataFrame, identifiers: DataFrame | None) -> DataFrame:
    """Add channel, date, handle and author columns, recomputing any that already exist."""
    base_df = publications.drop(*DATE_COLUMNS, *HANDLE_SOURCES)
    return with_authors(with_handles(with_dates(with_channel(base_df)), identifiers))
