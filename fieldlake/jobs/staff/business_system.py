"""Load snapshots from the business system's schemaless exports."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.shredding import (
    flatten_records,
    unpivot_table,
    build_typed_tables,
)
from fieldlake.session import stage_as_parquet, task_count
from fieldlake.sinks.releases import Release, publish
from fieldlake.sources.pages import (
    LANDING_ORDER,
    Crawl,
    check_pages,
    filter_by_endpoints,
)

TABLES = ("budget", "projects", "resources", "units", "employees")
ENDPOINT_PREFIX = "erp_"


def check_exports(api_pages: DataFrame) -> Crawl:
    """Select and validate the landed API pages of the five exports."""
    return check_pages(
        filter_by_endpoints(api_pages, *(ENDPOINT_PREFIX + table for table in TABLES))
    )


def parse_export_rows(exports: Crawl) -> DataFrame:
    """Flatten records into rows of cells with tenant and landing order, and stage them by table."""
    raw_records = exports.records("$", exact_numbers=True).drop("segment")
    # An export is a single page of unbounded size, so repartition its records before flattening.
    records = raw_records.repartition(
        task_count(raw_records), *LANDING_ORDER
    ).withColumn("table_name", F.substr("endpoint", F.lit(len(ENDPOINT_PREFIX) + 1)))
    return stage_as_parquet(flatten_records(records.drop("endpoint")), "table_name")


def sync_snapshots(api_pages: DataFrame, output: str) -> Release:
    """Replace the five tables in one release, inferring each schema from all of its records."""
    exports = check_exports(api_pages)
    tables = build_typed_tables(parse_export_rows(exports), TABLES)
    return publish(output, tables | {"page_problems": exports.problems})


def profile_columns(snapshot: Release) -> DataFrame:
    """Return each column's type, non-null and distinct counts, and sum; skip all-null columns."""
    cells = reduce(
        DataFrame.unionByName,
        (
            unpivot_table(snapshot[table], F.lit(table).alias("table_name"))
            for table in TABLES
        ),
    )
    numeric_value = F.expr(
        "if(data_type IN ('bigint', 'double'), try_cast(cell AS double), NULL)"
    )
    without_signed_zero = F.expr(
        "if(data_type = 'double' AND cell = '-0.0', '0.0', cell)"
    )
    return (
        cells.groupBy("table_name", "column_name", "data_type")
        .agg(
            F.count("*").alias("table_rows"),
            F.count("cell").alias("filled"),
            F.count_distinct(without_signed_zero).alias("distinct_values"),
            F.sum(numeric_value).alias("total"),
        )
        .where("filled > 0")
    )
