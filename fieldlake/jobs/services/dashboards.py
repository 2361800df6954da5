"""Build two link dashboards: ``curated`` (manually grouped) and ``all`` (grouped by project)."""

import logging
from functools import partial

import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.json_values import (
    as_json,
    as_text,
    is_blank_or_zero,
    record,
    struct_to_json,
)
from fieldlake.functions.text import capitalize, concat, lookup
from fieldlake.functions.yaml_documents import json_to_yaml_line
from fieldlake.jobs.services.descriptions import read_descriptions, readable, unreadable
from fieldlake.operators.keyed import skew_join
from fieldlake.operators.ordered import number_rows
from fieldlake.session import run_concurrently, materialize
from fieldlake.sinks.documents import write_ordered_lines
from fieldlake.sinks.releases import Release, publish

log = logging.getLogger(__name__)

BASE_CONFIG_PATH = "dashboard/base-config.yml"

# The dashboard's icon for each resource type, and its tag style for each access level.
ICONS = {
    "web": "fas fa-globe",
    "code": "fab fa-github",
    "data": "fas fa-database",
    "docs": "fas fa-book",
    "mobileApp": "fas fa-mobile",
    "template": "fas fa-copy",
    "scripts": "fas fa-wrench",
    "other": "",
}
TAG_STYLES = {"permit": "is-danger", "private": "is-info", "public": "is-success"}

# Navigation link from each dashboard to the other.
CROSS_LINKS = {
    "curated": {"name": "All services", "url": "#all"},
    "all": {"name": "Curated services", "url": "/"},
}
ITEM_COLUMNS = ("name", "subtitle", "url", "tag", "tagstyle", "icon")


def _get_first_present(*values: Column, default: str) -> Column:
    """Return the first present value as a string; an explicit null counts as present."""
    return as_text(F.coalesce(*values, F.lit(default).cast("variant")))


def extract_dashboard_links(services: DataFrame) -> DataFrame:
    """Extract non-external web links, setting a ``rejection`` reason on invalid ones."""
    resource = F.col("resource")
    is_internal = is_blank_or_zero(resource["external"]) | (
        as_json(resource["external"]) == "false"
    )
    rejection = """CASE WHEN tagstyle IS NULL THEN 'unknown access'
                        WHEN icon IS NULL THEN 'unknown type' END"""
    return (
        services.selectExpr("*", "posexplode(service.resources) AS (index, resource)")
        .where(as_text(resource["uri"]).startswith("http") & is_internal)
        .select(
            "path",
            "index",
            "project",
            as_text(resource["group"]).alias("group"),
            _get_first_present(
                resource["title"], F.col("service.title"), default=""
            ).alias("name"),
            _get_first_present(resource["description"], default="").alias("subtitle"),
            as_text(resource["uri"]).alias("url"),
            as_text(resource["access"]).alias("tag"),
            lookup(TAG_STYLES, as_text(resource["access"])).alias("tagstyle"),
            lookup(ICONS, _get_first_present(resource["type"], default="web")).alias(
                "icon"
            ),
        )
        .withColumn("rejection", F.expr(rejection))
    )


def build_dashboard_items(links: DataFrame) -> DataFrame:
    """Assign valid links to the dashboards, numbering groups and items in order of appearance."""
    group_columns = ["dashboard", "group_key"]
    assigned_links = (
        links.where("rejection IS NULL")
        .selectExpr(
            "*", "stack(2, 'all', project, 'curated', group) AS (dashboard, group_key)"
        )
        .where("dashboard = 'all' OR group_key <> ''")
    )
    first_links = assigned_links.groupBy(*group_columns).agg(
        F.min(F.struct("path", "index")).alias("opening")
    )
    groups = number_rows(first_links, ["dashboard"], ["opening"], "group_position")
    items = number_rows(
        assigned_links, group_columns, ["path", "index"], "item_position"
    )
    key = F.col("group_key")
    return skew_join(items, groups, group_columns).select(
        "dashboard",
        "group_position",
        "item_position",
        F.when(F.col("dashboard") == "all", capitalize(key))
        .otherwise(key)
        .alias("group_name"),
        *ITEM_COLUMNS,
    )


def _write_dashboard(
    items: DataFrame, base_config: dict, prefix: str, dashboard: str
) -> None:
    items = items.where(F.col("dashboard") == dashboard)
    config = {key: value for key, value in base_config.items() if key != "services"}
    config["links"] = [*(config.get("links") or []), CROSS_LINKS[dashboard]]
    header = yaml.safe_dump(config, allow_unicode=True, sort_keys=False)
    header += "services: []\n" if items.isEmpty() else "services:\n"
    item = record(**{name: F.col(name) for name in ITEM_COLUMNS}, target="_blank")
    group_name = json_to_yaml_line(F.to_json(F.col("group_name").cast("variant")))
    heading = F.when(
        F.col("item_position") == 1, concat("- name: ", group_name, "\n  items:\n")
    )
    line = F.concat_ws(
        "", heading, F.lit("  - "), json_to_yaml_line(struct_to_json(item))
    )
    order_by = ["group_position", "item_position"]
    write_ordered_lines(
        items.withColumn("line", line), order_by, f"{prefix}/{dashboard}.yml", header
    )


def read_base_config(files: DataFrame) -> dict:
    """Read the shared dashboard config; warn and return ``{}`` if it is missing or invalid."""
    config_row = files.where(F.col("path") == BASE_CONFIG_PATH).select("body").first()
    try:
        config = yaml.safe_load(config_row.body or "") if config_row else None
    except (yaml.YAMLError, ValueError):
        config = None
    if isinstance(config, dict) and isinstance(config.get("links") or [], list):
        return config
    log.warning(
        "%s is absent or unusable; the dashboards get no base settings",
        BASE_CONFIG_PATH,
    )
    return {}


def publish_dashboards(files: DataFrame, base_config: dict, prefix: str) -> Release:
    """Overwrite ``curated.yml``, ``all.yml``, and the item and rejection tables."""
    descriptions = materialize(read_descriptions(files))
    links = extract_dashboard_links(readable(descriptions))
    tables = {
        "items": build_dashboard_items(links),
        "rejected_resources": links.where("rejection IS NOT NULL"),
        "rejected_files": unreadable(descriptions),
    }
    release = publish(f"{prefix}/dashboard_tables", tables)
    write = partial(_write_dashboard, release["items"], base_config, prefix)
    run_concurrently(
        files.sparkSession, [partial(write, dashboard) for dashboard in CROSS_LINKS]
    )
    return release
