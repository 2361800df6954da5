"""Crawl completeness audits. A crawl is all requests for one endpoint, tenant and segment."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.arrays import length
from fieldlake.functions.json_values import ARRAY, member
from fieldlake.functions.text import blank_to_null
from fieldlake.operators.chains import find_reachable_nodes
from fieldlake.operators.keyed import keep_last, skew_join
from fieldlake.session import materialize
from fieldlake.sources.pages import filter_by_endpoints, parse_pages

CRAWL_KEYS = ["endpoint", "tenant", "segment"]

# JSON paths to the records array and declared total for each offset-paginated endpoint.
RECORD_PATHS = {
    "packages": "$.result.results",
    "analytics": "$.results",
    "assets": "$.data",
}
TOTAL_PATHS = {
    "packages": "$.result.count",
    "analytics": "$.meta.total_rows",
    "assets": "$._page.total",
}
# JSON path to the next-page link for each link-paginated endpoint.
LINK_PATHS = {
    "publications": "$.nextSearchAfterResults",
    "persons": "$.nextResults",
    "projects": "$.nextResults",
    "categories": "$.nextResults",
    "funding_sources": "$.nextResults",
}


def _extract_by_endpoint(paths: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("endpoint") == endpoint, F.col(f"document{path[1:]}"))
            for endpoint, path in paths.items()
        )
    )


def audit_completeness(api_pages: DataFrame) -> DataFrame:
    """Reconcile each offset-paginated crawl's record count with the total declared by the API.

    A crawl is ``complete`` if every URL has a valid response and the counts match. Response bodies
    are reduced to these two counts before the shuffle.
    """
    page_summary = F.struct(
        "page_id",
        length(_extract_by_endpoint(RECORD_PATHS)).alias("records"),
        member(_extract_by_endpoint(TOTAL_PATHS), "$", "bigint").alias("total"),
    )
    record_types = dict.fromkeys(RECORD_PATHS.values(), ARRAY)
    total_types = dict.fromkeys(TOTAL_PATHS.values(), "variant")
    url_stats = (
        parse_pages(
            filter_by_endpoints(api_pages, *RECORD_PATHS), record_types | total_types
        )
        .select(*CRAWL_KEYS, "url", F.when(F.col("good"), page_summary).alias("page"))
        .groupBy(*CRAWL_KEYS, "url")
        .agg(F.count("*").alias("requests"), F.max("page").alias("page"))
    )
    crawls = url_stats.groupBy(*CRAWL_KEYS).agg(
        F.sum("requests").alias("requests"),
        F.count("page").alias("pages"),
        F.expr("count_if(page IS NULL) AS failed_urls"),
        F.zeroifnull(F.sum("page.records")).alias("records"),
        F.max("page.total").alias("declared_total"),
    )
    return crawls.withColumn(
        "complete", F.expr("failed_urls = 0 AND records <=> declared_total")
    )


def _deduplicate_linked_pages(api_pages: DataFrame) -> DataFrame:
    """Keep the latest valid response per crawl and URL, falling back to an invalid one."""
    path_types = {"$.hits": ARRAY} | dict.fromkeys(LINK_PATHS.values(), "variant")
    responses = parse_pages(
        filter_by_endpoints(api_pages, *LINK_PATHS), path_types
    ).select(
        *CRAWL_KEYS,
        "url",
        "page_id",
        "page_offset",
        "good",
        length("document.hits").alias("hits"),
        blank_to_null(member(_extract_by_endpoint(LINK_PATHS), "$", "string")).alias(
            "link"
        ),
    )
    return keep_last(responses, [*CRAWL_KEYS, "url"], ["good", "page_id"])


def audit_link_chains(api_pages: DataFrame) -> DataFrame:
    """Traverse each link-paginated crawl from its first page, with no depth limit.

    ``outcome`` is ``complete`` if the chain ends at a page with no next link, ``loop`` if it has a
    cycle, ``broken`` if a link has no valid target, and ``no_start`` if no valid first page exists.
    """
    pages = materialize(_deduplicate_linked_pages(api_pages))
    valid = pages.where("good")
    targets = valid.where("url <> ''").selectExpr(
        *CRAWL_KEYS, "url AS link", "page_id AS next"
    )
    first_pages = (
        valid.where("page_offset = 0")
        .groupBy(*CRAWL_KEYS)
        .agg(F.min("page_id").alias("first_page"))
    )
    resolved = skew_join(
        skew_join(pages, targets, [*CRAWL_KEYS, "link"], "left"),
        first_pages,
        CRAWL_KEYS,
        "left",
    )
    links = materialize(
        resolved.selectExpr(
            *CRAWL_KEYS,
            "page_id AS node",
            "next",
            "page_id <=> first_page AS start",
            "link IS NULL AS is_last",
            "good",
            "hits",
        )
    )
    reachable_nodes = find_reachable_nodes(links).withColumn("reached", F.lit(True))
    outcome_expr = """CASE WHEN NOT bool_or(start) THEN 'no_start'
                      WHEN bool_or(reached AND is_last) THEN 'complete'
                      WHEN bool_or(reached AND next IS NULL) THEN 'broken'
                      ELSE 'loop' END"""
    return (
        links.join(reachable_nodes, "node", "left")
        .groupBy(*CRAWL_KEYS)
        .agg(
            F.expr(outcome_expr).alias("outcome"),
            F.count("reached").alias("pages_reached"),
            F.expr("sum(if(reached, hits, 0)) AS hits_reached"),
            F.expr("count_if(good AND reached IS NULL) AS pages_unreached"),
        )
    )


def find_incomplete_crawls(api_pages: DataFrame) -> DataFrame:
    """Return the ``outcome`` of crawls that fail either audit and should not overwrite a table."""
    offset_failures = audit_completeness(api_pages).where("NOT complete")
    outcome_expr = "if(failed_urls > 0, 'failed_requests', 'wrong_total') AS outcome"
    link_failures = audit_link_chains(api_pages).where("outcome <> 'complete'")
    return offset_failures.selectExpr(*CRAWL_KEYS, outcome_expr).unionByName(
        link_failures.select(*CRAWL_KEYS, "outcome")
    )
