"""Export and report on publications by the institute's staff researchers."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.json_values import read_json
from fieldlake.functions.text import concat
from fieldlake.jobs.publications.authors import CONTRIBUTORS_COLUMN
from fieldlake.jobs.publications.enrichment import with_channel, with_dates
from fieldlake.jobs.publications.filtering import filter_published_as_of
from fieldlake.operators.keyed import keep_first, skew_join
from fieldlake.operators.memberships import count_shared_groups
from fieldlake.session import materialize, materialize_with_counts
from fieldlake.sinks.releases import Release, mark_successful_run, publish

log = logging.getLogger(__name__)

PERSON_URL = "https://api.research.example/person/"
TRIAL_RESEARCHER_LIMIT = 3

# Columns required by ``summarize_exported_records``.
SUMMARY_COLUMNS = (
    "researcher_id",
    "row_id",
    "identifier",
    "entity_description__main_title",
    "row_kind",
)


@dataclass(frozen=True)
class ResearcherExportResult:
    """The release containing the ``researchers`` table, and the run's researcher counts.

    All partitions are published together, so the export succeeds for every researcher or raises.
    """

    release: Release
    total: int
    succeeded: int
    failed: int


def get_researcher_ids(employees: DataFrame) -> DataFrame:
    """Return the distinct non-null researcher IDs in ``employees``."""
    return (
        employees.where("researcher_id IS NOT NULL").select("researcher_id").distinct()
    )


def compute_id_coverage(employees: DataFrame) -> DataFrame:
    """Count employee rows per researcher ID, or per name where the ID is missing."""
    has_id = F.col("researcher_id").isNotNull()
    id_or_name = F.expr(
        "coalesce(string(researcher_id), firstname || ' ' || lastname) AS entry"
    )
    totals = employees.agg(
        F.struct(
            F.count("*").alias("total_rows"), F.count_if(~has_id).alias("missing_rows")
        )
    )
    return (
        employees.groupBy(
            F.when(has_id, "researcher_id").otherwise("missing").alias("finding"),
            id_or_name,
        )
        .agg(F.count("*").alias("employee_rows"))
        .withColumn("totals", totals.scalar())
        .select("finding", "entry", "employee_rows", "totals.*")
    )


def match_authorships(
    researchers: DataFrame,
    publications: DataFrame,
    *columns: str,
    person_url: str = PERSON_URL,
) -> DataFrame:
    """Return one row per researcher and record ``identifier`` that lists them as a contributor.

    If several rows of a record list the researcher, the additional ``columns`` come from the one
    with the lowest ``row_id``.
    """
    contributors = read_json(
        F.col(CONTRIBUTORS_COLUMN), "array<struct<identity: struct<id: string>>>"
    )
    contributions = publications.where("identifier IS NOT NULL").select(
        "identifier",
        "row_id",
        *columns,
        F.explode(F.array_distinct(contributors["identity"]["id"])).alias("person"),
    )
    staff = researchers.withColumn("person", concat(person_url, F.col("researcher_id")))
    matched_df = skew_join(contributions.where("person IS NOT NULL"), staff, ["person"])
    authorships = matched_df.select("researcher_id", "identifier", "row_id", *columns)
    return keep_first(authorships, ["researcher_id", "identifier"], ["row_id"])


def _build_export_rows(
    researchers: DataFrame,
    publications: DataFrame,
    identifiers: DataFrame | None,
    person_url: str,
) -> DataFrame:
    authorships = match_authorships(researchers, publications, person_url=person_url)
    authorship_keys = materialize(authorships.select("researcher_id", "row_id"))
    records = authorship_keys.join(publications, "row_id").withColumn(
        "row_kind", F.lit("record")
    )
    if identifiers is None:
        return records
    identifier_rows = skew_join(
        identifiers.withColumnRenamed("parent_row_id", "row_id"),
        authorship_keys,
        ["row_id"],
    )
    identifier_rows = identifier_rows.withColumn("row_kind", F.lit("identifier"))
    return records.unionByName(identifier_rows, allowMissingColumns=True)


def export_per_researcher(
    employees: DataFrame,
    publications: DataFrame,
    identifiers: DataFrame | None,
    prefix: str,
    trial: bool = False,
    person_url: str = PERSON_URL,
) -> ResearcherExportResult:
    """Replace the table ``researchers``, which has one ``researcher_id=`` folder per researcher.

    A folder holds the researcher's records and their identifier rows, told apart by ``row_kind``
    and linked by ``row_id``. A ``trial`` covers the three lowest ids and is written to
    ``{prefix}/trial``, so that it never replaces a full export.
    """
    employees_without_id = employees.where("researcher_id IS NULL").select(
        "employee_id", "firstname", "lastname"
    )
    if missing_id_count := employees_without_id.count():
        log.warning(
            "%d employees have no researcher id; see employees_without_id",
            missing_id_count,
        )
    researchers = get_researcher_ids(employees)
    if trial:
        researchers = researchers.orderBy("researcher_id").limit(TRIAL_RESEARCHER_LIMIT)
        prefix = f"{prefix}/trial"
    researchers, counts = materialize_with_counts(researchers, total=F.lit(True))
    total = counts["total"]
    tables = {
        "researchers": _build_export_rows(
            researchers, publications, identifiers, person_url
        ),
        "employees_without_id": employees_without_id,
    }
    succeeded = 0
    try:
        release = publish(
            prefix, tables, partition_by={"researchers": ["researcher_id"]}
        )
        succeeded = total
    finally:
        log.info(
            "Researchers: %d, %d succeeded, %d failed",
            total,
            succeeded,
            total - succeeded,
        )
    mark_successful_run(employees.sparkSession, prefix)
    return ResearcherExportResult(release, total, succeeded, total - succeeded)


def summarize_exported_records(exported_df: DataFrame) -> DataFrame:
    """Return each researcher's exported records with their identifier row counts."""
    return (
        exported_df.groupBy("researcher_id", "row_id")
        .agg(
            F.max("identifier").alias("identifier"),
            F.max("entity_description__main_title").alias("main_title"),
            F.expr("count_if(row_kind = 'identifier') AS identifier_rows"),
        )
        .select(
            "researcher_id", "identifier", "row_id", "main_title", "identifier_rows"
        )
    )


def count_publications_by_year(
    employees: DataFrame, publications: DataFrame, as_of_date: date
) -> DataFrame:
    """Count each researcher's publications, articles and DOIs per year, with a running total."""
    enriched_df = with_dates(with_channel(publications)).withColumns(
        {
            "is_article": F.lower("pub_instance_type") == "academicarticle",
            "has_doi": F.col("doi_url") != "",
        }
    )
    authorships = match_authorships(
        get_researcher_ids(employees),
        enriched_df,
        "publication_date",
        "is_article",
        "has_doi",
    )
    cumulative_window = Window.partitionBy("researcher_id").orderBy("year")
    return (
        filter_published_as_of(authorships, as_of_date)
        .groupBy("researcher_id", F.year("publication_date").alias("year"))
        .agg(
            F.count("*").alias("publications"),
            F.count_if("is_article").alias("articles"),
            F.count_if("has_doi").alias("with_doi"),
        )
        .withColumn("cumulative", F.sum("publications").over(cumulative_window))
    )


def build_collaboration_network(
    employees: DataFrame, publications: DataFrame
) -> DataFrame:
    """Return each pair of staff co-authors with the Jaccard index of their publications.

    External authors are filtered out first, so records with hundreds of them add no extra pairs.
    """
    authorships = match_authorships(get_researcher_ids(employees), publications)
    authorships = materialize(
        authorships.selectExpr("identifier AS group", "researcher_id AS member")
    )
    pairs = count_shared_groups(authorships).toDF(
        "researcher_a", "researcher_b", "joint"
    )
    totals = authorships.groupBy("member").count()
    for side in "ab":
        join_key = f"researcher_{side}"
        pairs = skew_join(
            pairs, totals.toDF(join_key, f"publications_{side}"), [join_key]
        )
    return pairs.withColumn(
        "jaccard", F.expr("joint / (publications_a + publications_b - joint)")
    )
