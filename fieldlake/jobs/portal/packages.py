"""Load the portal's landed package pages into the packages and resources tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.arrays import coalesce_to_empty
from fieldlake.functions.dates import parse_date
from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.json_values import (
    OBJECT,
    cast_to_schema,
    as_text,
    is_blank_or_zero,
    member,
)
from fieldlake.functions.text import concat, strip
from fieldlake.operators.keyed import keep_last
from fieldlake.operators.shredding import fields_to_cells, with_cell_columns
from fieldlake.session import run_concurrently, materialize
from fieldlake.sinks.releases import Release, publish
from fieldlake.sources.pages import (
    LANDING_ORDER,
    Crawl,
    check_pages,
    filter_by_endpoints,
)

# Package fields that need parsing: comma-separated lists and dates.
COMMA_SEPARATED_FIELDS = (
    "associated_parties",
    "datasets",
    "funding",
    "location",
    "persons",
    "protocol",
    "scientific_name",
)
DATE_FIELDS = ("embargo", "temporal_start", "temporal_end")

# Aliases under which some uploads duplicate resource fields, and the portal's upload flag.
RESOURCE_FIELD_ALIASES = {
    "size": "Size",
    "created": "Created",
    "mimetype": "Media type",
}
UPLOAD_FLAG = "__force"

PACKAGE_SCHEMA = f"""struct<
    name: string, title: string, private: boolean,
    organization: struct<name: string, title: string>,
    {", ".join(f"{name}: string" for name in COMMA_SEPARATED_FIELDS + DATE_FIELDS)},
    extras: array<struct<key: string, value: string>>,
    tags: array<struct<name: string>>
>"""


def read_packages(crawl: Crawl) -> DataFrame:
    """Return the latest record for each package, with a ``rejection`` reason if it is invalid.

    Packages without an id are not deduplicated against each other; each is kept as a rejected row.
    """
    records = crawl.of("packages").records("$.result.results", exact_numbers=True)
    with_keys = records.withColumn("id", as_text(member("record", "$.id"))).withColumn(
        "_anonymous", F.when(F.col("id").isNull(), F.struct(*LANDING_ORDER))
    )
    latest = compute_once(
        keep_last(with_keys, ["id", "_anonymous"], LANDING_ORDER),
        package=cast_to_schema(F.col("record"), PACKAGE_SCHEMA),
    )
    rejection = F.when(F.col("id").isNull(), "no id")
    for name in DATE_FIELDS:
        raw_date = F.col("package")[name]
        rejection = rejection.when(
            (raw_date != "") & parse_date(raw_date).isNull(), f"bad {name}"
        )
    return latest.withColumn("rejection", rejection).drop("_anonymous")


def _split_comma_separated(text: Column) -> Column:
    return coalesce_to_empty(
        F.when(text != "", F.transform(F.split(text, ","), lambda item: strip(item)))
    )


def _extract_extra_fields(fields: Column, known_fields: list[str]) -> Column:
    return fields_to_cells(
        F.map_filter(fields, lambda key, _: ~key.isin(known_fields))
    ).alias("cells")


def build_package_table(packages: DataFrame) -> DataFrame:
    """Return one normalised row per valid package. Fields outside the schema become extra columns."""
    package = F.col("package")
    known_fields = ["id", "resources", *packages.schema["package"].dataType.names]
    extras = F.map_from_entries(
        F.filter(package["extras"], lambda extra: extra["key"].isNotNull())
    )
    resources = coalesce_to_empty(
        member("record", "$.resources", "array<struct<id: variant>>")
    )
    resource_ids = F.array_remove(
        F.transform(resources, lambda item: as_text(item["id"])), ""
    )
    valid_packages = packages.where("rejection IS NULL").select(
        "id",
        "package.name",
        "package.title",
        "package.private",
        *(
            _split_comma_separated(package[name]).alias(name)
            for name in COMMA_SEPARATED_FIELDS
        ),
        *(parse_date(package[name]).alias(name) for name in DATE_FIELDS),
        F.col("package.organization.name").alias("organization_name"),
        F.col("package.organization.title").alias("organization_title"),
        F.coalesce(extras, F.create_map()).alias("extras"),
        extras["base_name"].alias("extras_base_name"),
        coalesce_to_empty("package.tags.name").alias("tags"),
        concat("[", F.array_join(resource_ids, ", "), "]").alias("resources_ids"),
        F.expr("tenant || '/dataset/' || coalesce(package.name, '') AS url"),
        _extract_extra_fields(member("record", "$", OBJECT), known_fields),
    )
    return with_cell_columns(valid_packages)


def explode_resources(packages: DataFrame) -> DataFrame:
    """Explode valid packages to one row per ``resource`` (a map of fields) with its ``position``."""
    exploded = F.posexplode(member("record", "$.resources", f"array<{OBJECT}>"))
    valid_packages = packages.where("rejection IS NULL")
    return valid_packages.select(
        "id", "package", "record", exploded.alias("position", "resource")
    )


def build_resource_table(resources: DataFrame) -> DataFrame:
    """Flatten the output of :func:`explode_resources`. Unknown fields become extra columns.

    A field that is missing, empty or 0 falls back to its alias, unless the alias holds the string
    ``None``.
    """
    resource = F.col("resource")

    def resolve_field(key: str) -> Column:
        alias_value = as_text(resource[RESOURCE_FIELD_ALIASES[key]])
        use_alias = is_blank_or_zero(resource[key]) & (alias_value != "None")
        return (
            F.when(use_alias, alias_value).otherwise(as_text(resource[key])).alias(key)
        )

    known_fields = [
        "id",
        "name",
        UPLOAD_FLAG,
        *RESOURCE_FIELD_ALIASES,
        *RESOURCE_FIELD_ALIASES.values(),
    ]
    flattened = resources.select(
        F.col("id").alias("package_id"),
        "position",
        F.col("package.name").alias("package_name"),
        as_text(resource["id"]).alias("id"),
        as_text(resource["name"]).alias("name"),
        *(resolve_field(key) for key in RESOURCE_FIELD_ALIASES),
        _extract_extra_fields(resource, known_fields),
    )
    return with_cell_columns(flattened)


def build_package_tables(packages: DataFrame) -> dict[str, DataFrame]:
    """Build the output and rejection tables from the materialized :func:`read_packages` result."""
    rejected = packages.where("rejection IS NOT NULL").select(
        *LANDING_ORDER, "id", "rejection", as_text(F.col("record")).alias("record")
    )
    builders = {
        "packages": lambda: build_package_table(packages),
        "resources": lambda: build_resource_table(explode_resources(packages)),
    }
    tables = run_concurrently(packages.sparkSession, builders.values())
    return dict(zip(builders, tables), rejected_packages=rejected)


def sync_packages(api_pages: DataFrame, output_dir: str) -> Release:
    """Atomically overwrite ``packages``, ``resources`` and their error tables."""
    crawl = check_pages(filter_by_endpoints(api_pages, "packages"))
    tables = build_package_tables(materialize(read_packages(crawl)))
    return publish(output_dir, tables | {"page_problems": crawl.problems})
