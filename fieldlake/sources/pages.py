"""Validate and deduplicate landed API response pages, and extract their records."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.json_values import ARRAY, is_json, member, extract_paths
from fieldlake.operators.keyed import MAX_BROADCAST_BYTES
from fieldlake.session import materialize_with_counts

HTTP_OK = 200
HTTP_FORBIDDEN = 403

# Deduplication order: if a record landed more than once, its last occurrence is the current one.
LANDING_ORDER = ("page_id", "position")

_BYTES_PER_BROADCAST_ID = 32


def filter_by_endpoints(pages: DataFrame, *endpoints: str) -> DataFrame:
    """Return the pages from the given endpoints."""
    return pages.where(F.col("endpoint").isin(*endpoints))


def is_valid_page() -> Column:
    """Return whether a page has status 200 and a valid JSON body, regardless of its size."""
    return (F.col("http_status") == HTTP_OK) & is_json(F.col("body"))


def parse_pages(pages: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Replace ``body`` with a ``good`` validity flag and a ``document`` of the extracted paths."""
    document = F.when(F.col("good"), extract_paths(F.col("body"), paths))
    return compute_once(
        compute_once(pages, good=is_valid_page()), document=document
    ).drop("body")


@dataclass(frozen=True)
class Crawl:
    """API pages validated once up front, so only valid, deduplicated pages are parsed.

    Requests may be repeated; ``counted`` holds the page ID of the latest valid response to each.
    """

    pages: DataFrame
    counted: DataFrame
    problems: DataFrame

    def of(self, *endpoints: str) -> "Crawl":
        """Return this crawl filtered to the given endpoints."""
        pages, problems = (
            filter_by_endpoints(df, *endpoints) for df in (self.pages, self.problems)
        )
        return Crawl(pages, self.counted, problems)

    def records(
        self, path: str, schema: str = "variant", exact_numbers: bool = False
    ) -> DataFrame:
        """Explode the array at ``path`` into ``record`` rows with page and zero-based ``position``.

        The array can be any length, but a single element too large for Spark fails the run.
        """

        def extract_as(leaf_type: str) -> Column:
            document = extract_paths(F.col("body"), {path: leaf_type}, exact_numbers)
            return reduce(Column.getField, path.split(".")[1:], document)

        is_too_large = extract_as("variant").isNull() & F.get_json_object(
            "body", path
        ).startswith("[")
        size_error = F.raise_error(
            F.format_string("A record of page %d is too large", "page_id")
        )
        exploded = F.posexplode(
            F.coalesce(extract_as(ARRAY), F.when(is_too_large, size_error))
        )
        return (
            self.pages.join(self.counted, "page_id", "left_semi")
            .select(
                "endpoint",
                "tenant",
                "segment",
                "page_id",
                exploded.alias("position", "record"),
            )
            .withColumn("record", member("record", "$", schema))
        )


def check_pages(pages: DataFrame) -> Crawl:
    """Find the latest valid page per request; flag invalid ones as ``failed`` or ``unreadable``."""
    metadata_cols = "page_id", "endpoint", "tenant", "segment", "url", "http_status"
    validated_df, counts = materialize_with_counts(
        pages.select(*metadata_cols, is_valid_page().alias("good")), good=F.col("good")
    )
    by_request = validated_df.where("good").groupBy("endpoint", "url")
    latest_page_ids = by_request.agg(F.max("page_id").alias("page_id")).select(
        "page_id"
    )
    if counts["good"] * _BYTES_PER_BROADCAST_ID <= MAX_BROADCAST_BYTES:
        latest_page_ids = F.broadcast(latest_page_ids)
    problem = F.when(F.col("http_status") == HTTP_OK, "unreadable").otherwise("failed")
    problems = validated_df.where("good IS NOT TRUE").select(
        *metadata_cols, problem.alias("problem")
    )
    return Crawl(pages, latest_page_ids, problems)
