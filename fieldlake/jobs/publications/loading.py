"""Load the research registry's raw API pages into parent and child tables."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.arrays import length, coalesce_to_empty
from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.json_values import ARRAY, as_text, member, read_json
from fieldlake.operators.columns import text_column
from fieldlake.operators.keyed import keep_last
from fieldlake.operators.shredding import (
    LIST_INDEX,
    PARENT_ID,
    ROW_ID,
    cell_text,
    shred_records,
    unpivot_table,
    build_typed_tables,
)
from fieldlake.session import run_concurrently, stage_as_parquet
from fieldlake.sinks.releases import Release, mark_successful_run, publish
from fieldlake.sources.pages import (
    LANDING_ORDER,
    Crawl,
    check_pages,
    filter_by_endpoints,
)

FIRST_YEAR = 1979

# Primary key field for each endpoint. Categories have none and are keyed by position.
KEY_FIELDS = {
    "publications": "id",
    "persons": "id",
    "projects": "id",
    "categories": None,
    "funding_sources": "identifier",
}
REFERENCE_LISTS = ("persons", "projects", "categories", "funding_sources")
REJECTED_TABLE = "rejected_hits"


def _get_latest_records(crawl: Crawl, name: str) -> DataFrame:
    """Return the latest record per key, routing hits with a null key to the rejected table."""
    key_field = KEY_FIELDS[name]
    positional_key = F.concat_ws(":", *LANDING_ORDER)
    key = as_text(member("record", f"$.{key_field}")) if key_field else positional_key
    has_null_key = F.col("key").isNull()
    rejected_record = F.to_variant_object(
        F.struct(*LANDING_ORDER, as_text(F.col("record")).alias("record"))
    )
    hits = compute_once(crawl.records("$.hits", exact_numbers=True), key=key).select(
        F.when(has_null_key, REJECTED_TABLE).otherwise(name).alias("table_name"),
        F.coalesce("key", positional_key).alias("record_key"),
        F.when(has_null_key, rejected_record)
        .otherwise(F.col("record"))
        .alias("record"),
        *LANDING_ORDER,
    )
    return keep_last(hits, ["record_key", "table_name"], LANDING_ORDER)


def _load_endpoint(pages: DataFrame, name: str, folder: str) -> Release:
    """Overwrite one endpoint's tables, including its rejected hits and page problems."""
    crawl = check_pages(pages)
    staged_df = stage_as_parquet(
        shred_records(_get_latest_records(crawl, name)), "table_name"
    )
    is_rejected = F.col("table_name") == REJECTED_TABLE
    tables = build_typed_tables(
        staged_df.where(~is_rejected), [name], decimals_as_text=True
    )
    rejected_df = staged_df.where(is_rejected).select(
        cell_text("page_id").cast("bigint").alias("page_id"),
        cell_text("position").cast("int").alias("position"),
        cell_text("record").alias("record"),
    )
    return publish(
        folder, tables | {REJECTED_TABLE: rejected_df, "page_problems": crawl.problems}
    )


def filter_pages_by_year(api_pages: DataFrame, current_year: int) -> DataFrame:
    """Return the publication pages for the years ``FIRST_YEAR`` through ``current_year``."""
    years = [str(year) for year in range(FIRST_YEAR, current_year + 1)]
    return filter_by_endpoints(api_pages, "publications").where(
        F.col("segment").isin(years)
    )


def sync_publications(
    api_pages: DataFrame, current_year: int, output_dir: str
) -> Release:
    """Overwrite ``publications`` and its child tables from a crawl segmented by year.

    The year segments overlap, so records are deduplicated, keeping the last occurrence and its
    child rows.
    """
    release = _load_endpoint(
        filter_pages_by_year(api_pages, current_year), "publications", output_dir
    )
    mark_successful_run(api_pages.sparkSession, output_dir)
    return release


def sync_reference_lists(
    api_pages: DataFrame, output_dir: str, list_names: Sequence[str] = REFERENCE_LISTS
) -> dict[str, Release]:
    """Overwrite the tables of only the selected lists, each under ``{output_dir}/{name}``."""
    if not list_names or set(list_names) - set(REFERENCE_LISTS):
        raise ValueError(f"Choose one or more of {', '.join(REFERENCE_LISTS)}")
    spark = api_pages.sparkSession
    load_tasks = {
        name: partial(
            _load_endpoint,
            filter_by_endpoints(api_pages, name),
            name,
            f"{output_dir}/{name}",
        )
        for name in list_names
    }
    releases = dict(zip(load_tasks, run_concurrently(spark, load_tasks.values())))
    mark_successful_run(spark, output_dir)
    return releases


def _with_child_arrays(
    release: Release, parent_df: DataFrame, table_name: str, **columns: str
) -> DataFrame:
    """Collect the given child table columns into arrays on the parent, in their original order."""
    if table_name not in release.tables:
        return parent_df.withColumns(
            dict.fromkeys(columns, F.array().cast("array<string>"))
        )
    child_df = release[table_name]
    values = [
        text_column(child_df, source).alias(name) for name, source in columns.items()
    ]
    # Each parent's child rows came from one array in one page, so they fit in a single row.
    aggregated_df = child_df.groupBy(F.col(PARENT_ID).alias("id")).agg(
        F.array_sort(F.collect_list(F.struct(LIST_INDEX, *values))).alias("_items")
    )
    array_columns = {name: coalesce_to_empty(f"_items.{name}") for name in columns}
    return (
        parent_df.join(aggregated_df, "id", "left")
        .withColumns(array_columns)
        .drop("_items")
    )


def build_publication_overview(release: Release) -> DataFrame:
    """Return one row per loaded publication with its main fields, identifiers and projects."""
    records = release["publications"]
    text_col = partial(text_column, records)
    date = read_json(
        text_col("entity_description__publication_date"), "struct<year: string>", True
    )
    overview = records.select(
        F.col(ROW_ID).alias("id"),
        text_col("identifier").alias("identifier"),
        text_col("status").alias("status"),
        text_col("entity_description__main_title").alias("main_title"),
        text_col("entity_description__language").alias("language"),
        date["year"].alias("publication_year"),
        length(read_json(text_col("entity_description__contributors"), ARRAY)).alias(
            "contributors"
        ),
    )
    overview = _with_child_arrays(
        release,
        overview,
        "publications__additional_identifiers",
        identifier_sources="source_name",
        identifier_values="value",
    )
    return _with_child_arrays(
        release, overview, "publications__projects", project_ids="id"
    )


def unpivot_reference_lists(releases: dict[str, Release]) -> DataFrame:
    """Unpivot the lists to one row per non-null cell; ``list_idx`` is -1 for parent tables."""

    def unpivot_with_keys(df: DataFrame, table_name: str) -> DataFrame:
        is_child = PARENT_ID in df.columns
        return unpivot_table(
            df,
            F.lit(table_name).alias("table_name"),
            F.col(PARENT_ID if is_child else ROW_ID).alias("record_key"),
            (F.col(LIST_INDEX) if is_child else F.lit(-1)).alias("list_idx"),
        )

    unpivoted_dfs = [
        unpivot_with_keys(release[table_name], table_name)
        for list_name, release in releases.items()
        for table_name in release.tables
        if table_name.partition("__")[0] == list_name
    ]
    return (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .where("cell IS NOT NULL")
        .drop("data_type")
    )
