"""Export published records that match any user-supplied ``column=value`` filter."""

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.jobs.publications.enrichment import enrich, with_dates
from fieldlake.jobs.publications.records import read_records
from fieldlake.session import materialize_with_counts
from fieldlake.sinks.releases import Release, mark_successful_run, publish

log = logging.getLogger(__name__)

CASE_INSENSITIVE_COLUMNS = {"pub_instance_type"}


@dataclass(frozen=True)
class FilterResult:
    """The output release and the published record counts before and after filtering."""

    release: Release
    rows_before: int
    rows_after: int


def build_filter_condition(filters: Sequence[str], columns: Sequence[str]) -> Column:
    """Combine the filters with OR, even across columns. With no valid filters, all rows match.

    Entries that lack ``=`` or reference an unknown column are skipped with a warning.
    """
    conditions = []
    for entry in filters:
        name, separator, value = (part.strip() for part in entry.partition("="))
        if not separator or name not in columns:
            log.warning(
                "Skipping the filter %r: it is not column=value for a known column",
                entry,
            )
        elif name in CASE_INSENSITIVE_COLUMNS:
            conditions.append(F.lower(name).eqNullSafe(F.lower(F.lit(value))))
        else:
            conditions.append(F.col(name).cast("string").eqNullSafe(value))
    return reduce(operator.or_, conditions) if conditions else F.lit(True)


def filter_published_as_of(records: DataFrame, as_of_date: date) -> DataFrame:
    """Return the records published on or before ``as_of_date``."""
    return records.where(F.col("publication_date") <= F.lit(as_of_date))


def get_filterable_columns(spark: SparkSession, input_dir: str) -> list[str]:
    """Return the columns available for filtering, without scanning or writing any data."""
    return enrich(*read_records(spark, input_dir)).columns


def export_filtered(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    table_name: str,
    filters: Sequence[str],
    as_of_date: date,
) -> FilterResult:
    """Overwrite ``table_name`` in ``output_dir`` with matching enriched records, newest first."""
    records, identifiers = read_records(spark, input_dir)
    published_df = filter_published_as_of(enrich(records, identifiers), as_of_date)
    filtered_df = published_df.where(
        build_filter_condition(filters, published_df.columns)
    )
    materialized_df, counts = materialize_with_counts(
        filtered_df, rows_after=F.lit(True)
    )
    # Count using only the date column, so that only the matching records are fully enriched.
    counts["rows_before"] = filter_published_as_of(
        with_dates(records), as_of_date
    ).count()
    log.info("Filters kept %(rows_after)d of %(rows_before)d published records", counts)
    sorted_df = materialized_df.orderBy(
        F.desc("publication_date"),
        F.asc_nulls_last("entity_description__main_title"),
        "row_id",
    )
    release = publish(output_dir, {table_name: sorted_df}, keep_others=True)
    mark_successful_run(spark, output_dir)
    return FilterResult(release, **counts)
