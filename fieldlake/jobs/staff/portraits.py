"""Sync one portrait per employee from the media library."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.dates import parse_timestamp
from fieldlake.operators.keyed import broadcast_if_small, keep_last
from fieldlake.session import materialize_with_counts
from fieldlake.sinks.documents import write_documents
from fieldlake.sinks.releases import Release, publish
from fieldlake.sources.folders import read_folder
from fieldlake.sources.pages import Crawl, check_pages, filter_by_endpoints
from fieldlake.storage import Location

log = logging.getLogger(__name__)

ASSET_SCHEMA = "struct<id: string, headline: string, dateArchived: string>"
ORIGINALS, COPIES = "media/", "portraits/"


@dataclass(frozen=True)
class PortraitSyncResult:
    """Sync counts and reports, including ``actions``, ``without_portrait`` and ``page_problems``."""

    employees: int
    matched: int
    missing: int
    reports: Release


def get_latest_photos(crawl: Crawl) -> DataFrame:
    """Return the most recently archived asset per headline, keeping the first listed on ties."""
    assets = (
        crawl.records("$.data", ASSET_SCHEMA)
        .select("page_id", "position", "record.*")
        .withColumn("archived_at", parse_timestamp(F.col("dateArchived")))
        .dropna(subset=["id", "headline", "archived_at"])
    )
    order_by = ["dateArchived", -F.col("page_id"), -F.col("position")]
    latest_assets = keep_last(assets, ["headline"], order_by)
    return latest_assets.selectExpr("headline AS name", "id AS asset_id", "archived_at")


def match_photos(employees: DataFrame, photos: DataFrame) -> DataFrame:
    """Left join employees to photos by name; for duplicate names, only the last listed matches."""
    employee_names = employees.selectExpr(
        "employee_id", "row_no", "firstname || ' ' || lastname AS name"
    )
    latest_by_id = keep_last(employee_names, ["employee_id"], ["row_no"])
    latest_by_name = keep_last(
        latest_by_id.where("name IS NOT NULL"), ["name"], ["row_no"]
    )
    matches = latest_by_name.join(photos, "name").select(
        "employee_id", "asset_id", "archived_at"
    )
    return latest_by_id.drop("row_no").join(matches, "employee_id", "left")


def without_portrait(matches: DataFrame) -> DataFrame:
    """Return employees with no matching photo, ordered by ID, so they can be photographed."""
    return (
        matches.where("asset_id IS NULL")
        .select("employee_id", "name")
        .orderBy("employee_id")
    )


def plan_copies(
    matches: DataFrame, originals: DataFrame, copies: DataFrame
) -> DataFrame:
    """Determine each employee's ``action`` from the listings of originals and existing copies."""
    copy_timestamps = copies.groupBy(F.col("path").alias("target_path")).agg(
        F.max("modified_at").alias("copied_at")
    )
    action = """CASE WHEN archived_at <= copied_at THEN 'up_to_date'
                     WHEN available IS NULL THEN 'download_failed'
                     WHEN copied_at IS NOT NULL THEN 'replace'
                     ELSE 'create' END"""
    available_originals = originals.selectExpr(
        "path AS source_path", "true AS available"
    )
    targets = matches.selectExpr(
        "*",
        f"'{ORIGINALS}' || asset_id || '.jpg' AS source_path",
        f"'{COPIES}' || employee_id || '.jpg' AS target_path",
    )
    with_photo = (
        targets.where("asset_id IS NOT NULL")
        .join(copy_timestamps, "target_path", "left")
        .join(available_originals, "source_path", "left")
        .select(*targets.columns, F.expr(action).alias("action"))
    )
    without_photo = targets.where("asset_id IS NULL").withColumn(
        "action", F.lit("no_portrait")
    )
    return with_photo.unionByName(without_photo)


def sync_portraits(
    employees: DataFrame, api_pages: DataFrame, files: DataFrame, target: str
) -> PortraitSyncResult:
    """Copy each employee's latest photo to ``{target}/portraits`` unless the copy is up to date.

    ``files`` contains the originals under ``media/``. Existing copies are those in the target
    directory and any that ``files`` lists under ``portraits/``.
    """
    spark = employees.sparkSession
    crawl = check_pages(filter_by_endpoints(api_pages, "assets"))
    originals = files.where(
        F.col("path").startswith(ORIGINALS) & F.col("content").isNotNull()
    )
    copies = files.where(F.col("path").startswith(COPIES))
    if Location(spark, f"{target}/{COPIES}").exists():
        target_files = read_folder(spark, f"{target}/{COPIES}", prefix=COPIES)
        copies = copies.unionByName(target_files.select(copies.columns))
    plan, counts = materialize_with_counts(
        plan_copies(
            match_photos(employees, get_latest_photos(crawl)), originals, copies
        ),
        employees=F.lit(True),
        matched=F.col("asset_id").isNotNull(),
        missing=F.col("asset_id").isNull(),
    )
    pending_copies = plan.where("action IN ('create', 'replace')").selectExpr(
        "source_path", "employee_id", "target_path AS path"
    )
    source_images = originals.selectExpr("path AS source_path", "content")
    copy_results = write_documents(
        source_images.join(broadcast_if_small(pending_copies), "source_path"), target
    )
    actions = plan.select("employee_id", "name", "asset_id", "target_path", "action")
    reports = {
        "actions": actions,
        "failed_copies": copy_results.where("error IS NOT NULL"),
        "without_portrait": without_portrait(plan),
        "page_problems": crawl.problems,
    }
    log.info(
        "Portraits: %(employees)d employees, %(matched)d matched, %(missing)d missing",
        counts,
    )
    return PortraitSyncResult(
        **counts, reports=publish(f"{target}/portrait_reports", reports)
    )
