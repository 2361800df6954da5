"""Normalize service descriptions into relational tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.arrays import coalesce_to_empty
from fieldlake.functions.json_values import as_text, record
from fieldlake.functions.text import concat
from fieldlake.jobs.services.descriptions import read_descriptions, readable, unreadable
from fieldlake.operators.graphs import transitive_closure
from fieldlake.operators.keyed import skew_join
from fieldlake.session import materialize
from fieldlake.sinks.releases import Release, publish

TRUTHY_STRINGS = ("true", "t", "yes", "y", "1")


def _format_array_literal(items: Column) -> Column:
    """Format an array as a ``{"a","b"}`` literal for import into the catalog database."""
    quoted = F.transform(items, lambda item: concat('"', as_text(item), '"'))
    return concat("{", F.array_join(quoted, ","), "}")


def build_service_table(services: DataFrame) -> DataFrame:
    """Return one row per service."""
    return services.select(
        "path",
        F.col("service_id").alias("id"),
        as_text(F.col("service.title")).alias("title"),
        as_text(F.col("service.description")).alias("description"),
        _format_array_literal(F.col("service.keywords")).alias("keywords"),
        _format_array_literal(coalesce_to_empty("service.technologies")).alias(
            "technologies"
        ),
    )


def build_resource_table(services: DataFrame) -> DataFrame:
    """Return one typed row per resource, with an ID derived from its service ID and position."""

    def get_string(key: str) -> Column:
        return F.nullif(as_text(F.col("resource")[key]), F.lit("null"))

    def get_boolean(key: str) -> Column:
        return F.lower(get_string(key)).isin(*TRUTHY_STRINGS).eqNullSafe(True)

    string_keys = ("title", "type", "uri", "description", "access", "internal_ref")
    resources = services.selectExpr(
        "*", "posexplode(service.resources) AS (index, resource)"
    )
    return resources.select(
        "path",
        F.expr("index + 1 AS position"),
        F.expr("service_id || '_' || (index + 1) AS id"),
        "service_id",
        *(get_string(key).alias(key) for key in string_keys),
        get_boolean("external").alias("external"),
        get_boolean("dms_featured").alias("featured"),
        get_string("dms_featured_order").alias("featured_order"),
        get_string("dms_featured_icon").alias("featured_icon"),
    )


def build_link_table(services: DataFrame) -> DataFrame:
    """Return one row per ``project``, ``contributor`` and ``related`` link of each service."""

    def build_links(link_type: str, key: str) -> Column:
        def build_link(item: Column, index: Column) -> Column:
            is_contributor = link_type == "contributor"
            return record(
                link=link_type,
                position=index + 1,
                target=as_text(item["email"] if is_contributor else item),
                role=(
                    as_text(item["role"])
                    if is_contributor
                    else F.lit(None).cast("string")
                ),
            )

        return coalesce_to_empty(F.transform(F.col("service")[key], build_link))

    all_links = F.concat(
        build_links("project", "projects"),
        build_links("contributor", "contributors"),
        build_links("related", "related_projects"),
    )
    exploded_links = services.select("path", "service_id", F.inline(all_links))
    return exploded_links.select(
        "path", "link", "position", "service_id", "target", "role"
    )


def service_tables(files: DataFrame) -> dict[str, DataFrame]:
    """Build the six service tables and a table of rejected files."""
    descriptions = materialize(read_descriptions(files))
    services = readable(descriptions)
    links = build_link_table(services)

    def select_links(link_type: str, *columns: str) -> DataFrame:
        return links.where(F.col("link") == link_type).selectExpr(
            "path", "position", *columns
        )

    return {
        "raw": services.select("path", "project", "module", "record"),
        "service": build_service_table(services),
        "project": select_links("project", "service_id", "target AS project_id"),
        "contributor": select_links(
            "contributor", "service_id", "target AS email", "role"
        ),
        "resource": build_resource_table(services),
        "related": select_links(
            "related", "service_id AS from_service_id", "target AS to_service_id"
        ),
        "rejected_files": unreadable(descriptions),
    }


def export_service_tables(files: DataFrame, prefix: str) -> Release:
    """Replace all service tables in a single release."""
    return publish(prefix, service_tables(files))


def build_service_overview(release: Release) -> DataFrame:
    """Return each published service with its child table row counts."""
    child_tables = {
        "projects": "project",
        "contributors": "contributor",
        "resources": "resource",
        "related": "related",
    }
    child_dfs = (
        release[table].select("path", F.lit(name).alias("list"))
        for name, table in child_tables.items()
    )
    by_service = reduce(DataFrame.unionByName, child_dfs).groupBy("path")
    counts = by_service.agg(
        *(
            F.count_if(F.col("list") == name).cast("int").alias(name)
            for name in child_tables
        )
    )
    return release["service"].join(counts, "path", "left").fillna(0, list(child_tables))


def compute_dependency_closure(services: DataFrame) -> DataFrame:
    """Compute the transitive closure of related services, with the minimum ``hops`` per pair.

    ``known`` is true if the dependency ID matches a service in ``services``.
    """
    related = F.transform("service.related_projects", lambda item: as_text(item))
    nodes = materialize(services.select("service_id", related.alias("related")))
    paths = transitive_closure(
        nodes.selectExpr("service_id AS source", "explode(related) AS target")
    )
    known_services = nodes.selectExpr(
        "service_id AS target", "true AS known"
    ).distinct()
    return skew_join(paths, known_services, ["target"], "left").selectExpr(
        "source AS service_id",
        "target AS depends_on",
        "hops",
        "known IS NOT NULL AS known",
    )
