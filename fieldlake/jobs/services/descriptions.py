"""Read service descriptions from ``services/{project}/{module}/metadata.yml`` files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import compute_once
from fieldlake.functions.json_values import member, parse_json
from fieldlake.functions.yaml_documents import MAX_VALUES_PER_CHARACTER, read_yaml
from fieldlake.sources.folders import filter_files_by_glob

# Hand-written files mix numbers, booleans and strings, and distinguish missing keys from explicit
# nulls, so scalars are declared as variants and converted to strings where they are used.
SERVICE_SCHEMA = """struct<
    title: variant, description: variant,
    keywords: array<variant>, technologies: array<variant>,
    projects: array<variant>, related_projects: array<variant>,
    contributors: array<struct<email: variant, role: variant>>,
    resources: array<struct<
        uri: variant, title: variant, type: variant, description: variant, access: variant,
        internal_ref: variant, external: variant, group: variant,
        dms_featured: variant, dms_featured_order: variant, dms_featured_icon: variant
    >>
>"""


def read_descriptions(
    files: DataFrame, max_values_per_character: int = MAX_VALUES_PER_CHARACTER
) -> DataFrame:
    """Return one row per description file, with the full JSON ``record`` and parsed ``service``.

    ``service`` is null for a file that is not a YAML mapping, or whose aliases expand to more
    than ``max_values_per_character`` times its length.
    """
    parsed_files = filter_files_by_glob(files, "services/*/*/metadata.yml").select(
        "path",
        F.expr("split_part(path, '/', 2) AS project"),
        F.expr("split_part(path, '/', 3) AS module"),
        read_yaml(F.col("body"), max_values_per_character).alias("yaml"),
    )
    parsed_files = parsed_files.selectExpr(
        "*", "yaml.json AS record", "yaml.problem"
    ).drop("yaml")
    service = member(
        parse_json(F.col("record"), exact_numbers=True), "$", SERVICE_SCHEMA
    )
    descriptions = parsed_files.withColumn(
        "service_id", F.expr("project || '__' || module")
    )
    return compute_once(descriptions, service=service)


def readable(descriptions: DataFrame) -> DataFrame:
    """Return the descriptions that parsed successfully."""
    return descriptions.where("service IS NOT NULL")


def unreadable(descriptions: DataFrame) -> DataFrame:
    """Return the path and rejection reason of each description that failed to parse."""
    reason = "if(record IS NULL, coalesce(problem, 'not YAML'), 'not a mapping') AS rejection"
    return descriptions.where("service IS NULL").selectExpr("path", reason)
