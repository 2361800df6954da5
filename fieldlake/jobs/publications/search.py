"""Filter bibliographic records using the research registry's search parameters.

A parameter is a field name with an optional suffix:

* no suffix: the field equals one of the parameter's values;
* ``_not``: the field is null or equals none of the values;
* ``_should``: across all such parameters, at least one value is a case-insensitive substring match;
* ``_since`` (inclusive), ``_before`` (exclusive) and ``_between`` (``since,before``): a range.

There are two special parameters: ``query`` requires every word to occur somewhere in the record's
free-text fields (case-insensitive), and ``has_issn`` accepts ``true`` or ``false``.
"""

import operator
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.evaluation import let
from fieldlake.functions.json_values import read_json
from fieldlake.jobs.publications.authors import CONTRIBUTORS_COLUMN
from fieldlake.jobs.publications.enrichment import enrich, with_channel, with_dates
from fieldlake.jobs.publications.links import LINK_PARAMETERS, extract_record_links
from fieldlake.operators.keyed import keep_first
from fieldlake.session import materialize
from fieldlake.sinks.releases import Release, mark_successful_run, open_release, publish

# SQL expression for each scalar or array field, evaluated after adding channel, date and links.
SCALAR_FIELDS = {
    "abstract": "entity_description__abstract",
    "category": "pub_instance_type",
    "context_type": "ctx_type",
    "doi": "doi_url",
    "instance_type": "pub_instance_type",
    "publication_language": "entity_description__language",
    "publication_year": "publication_year",
    "publisher": "ctx_name",
    "publisher_id": "ctx_identifier",
    "series": "series_name",
    "status": "status",
    "title": "entity_description__main_title",
}
ARRAY_FIELDS = {
    "contributor": "contributors.identity.id",
    "contributor_name": "contributors.identity.name",
    "id": "array(id, identifier)",
    "issn": "array(ctx_print_issn, online_issn)",
} | {
    name: f"filter(_links, link -> link.parameter = '{name}').value"
    for name in LINK_PARAMETERS
}
FIELDS = SCALAR_FIELDS | ARRAY_FIELDS
# Fields that support range filters, mapped to (SQL expression, bound parser).
RANGE_FIELDS = {
    "publication_year": (r"int(regexp_substr(publication_year, r'^[0-9]{4}\z'))", int),
    "published": (
        "publication_date",
        lambda text: date.fromisoformat(text).isoformat(),
    ),
}
FREE_TEXT_FIELDS = ("title", "abstract", "contributor_name", "publisher", "series")
PARAMETERS = {
    field + suffix: (field, suffix)
    for fields, suffixes in [
        (FIELDS, ("", "_not", "_should")),
        (RANGE_FIELDS, ("_since", "_before", "_between")),
        (("query", "has_issn"), ("",)),
    ]
    for field in fields
    for suffix in suffixes
}


def group_parameters(parameters: Sequence[str]) -> dict[str, list[str]]:
    """Group ``key=value`` entries by key. Raise ``ValueError`` on invalid entries or no input."""
    values_by_key = defaultdict(list)
    for entry in parameters:
        key, separator, value = (part.strip() for part in entry.partition("="))
        if not separator or key not in PARAMETERS:
            raise ValueError(
                f"{entry!r} is not key=value with one of: {', '.join(PARAMETERS)}"
            )
        values_by_key[key].append(value)
    if not values_by_key:
        raise ValueError("At least one search parameter is required")
    return dict(values_by_key)


def _in_range(field: str, suffix: str, text: str) -> Column:
    expression, parse_bound = RANGE_FIELDS[field]
    value = F.expr(expression)
    if suffix == "_between":
        lower_bound, upper_bound = (
            parse_bound(bound.strip()) for bound in text.split(",")
        )
        return (value >= lower_bound) & (value < upper_bound)
    return (
        value >= parse_bound(text) if suffix == "_since" else value < parse_bound(text)
    )


def _has_words(queries: Sequence[str]) -> Column:
    text = F.lower(
        F.concat_ws(" ", *(F.expr(FIELDS[field]) for field in FREE_TEXT_FIELDS))
    )
    words = F.lit(" ".join(queries).lower().split()).cast("array<string>")
    return let(
        text, lambda text_col: F.forall(words, lambda word: text_col.contains(word))
    )


def _has_issn(values: Sequence[str]) -> Column:
    if set(values) - {"true", "false"}:
        raise ValueError("has_issn must be true or false")
    has_issn = F.exists(F.expr(FIELDS["issn"]), lambda issn: issn != "").eqNullSafe(
        True
    )
    return has_issn.cast("string").isin(*values)


def _build_condition(key: str, values: Sequence[str]) -> Column:
    field, suffix = PARAMETERS[key]
    if field == "query":
        return _has_words(values)
    if field == "has_issn":
        return _has_issn(values)
    if suffix in ("_since", "_before", "_between"):
        return reduce(
            operator.and_, (_in_range(field, suffix, value) for value in values)
        )

    def matches_any(text: Column) -> Column:
        if suffix != "_should":
            return text.isin(*values)
        return reduce(
            operator.or_, (F.lower(text).contains(value.lower()) for value in values)
        )

    field_col = F.expr(FIELDS[field])
    is_match = (
        F.exists(field_col, matches_any)
        if field in ARRAY_FIELDS
        else matches_any(field_col)
    )
    return is_match.isNull() | ~is_match if suffix == "_not" else is_match


def search(
    publications: DataFrame,
    parameters: Sequence[str],
    identifiers: DataFrame | None = None,
    projects: DataFrame | None = None,
) -> DataFrame:
    """Return matching records deduplicated by identifier, keeping the lowest ``row_id``."""
    conditions = {
        key: _build_condition(key, values)
        for key, values in group_parameters(parameters).items()
    }
    must_clauses = [
        condition
        for key, condition in conditions.items()
        if not key.endswith("_should")
    ]
    should_clauses = [
        condition for key, condition in conditions.items() if key.endswith("_should")
    ]
    if should_clauses:
        must_clauses.append(reduce(operator.or_, should_clauses))
    contributors_schema = "array<struct<identity: struct<id: string, name: string>>>"
    records = publications.where("identifier IS NOT NULL")
    if any(PARAMETERS[key][0] in LINK_PARAMETERS for key in conditions):
        grouped_links = extract_record_links(
            publications, identifiers, projects
        ).groupBy("row_id")
        links_df = grouped_links.agg(
            F.collect_set(F.struct("parameter", "value")).alias("_links")
        )
        records = records.join(links_df, "row_id", "left")
    matched_df = (
        with_dates(with_channel(records))
        .withColumn(
            "contributors", read_json(F.col(CONTRIBUTORS_COLUMN), contributors_schema)
        )
        .where(reduce(operator.and_, must_clauses))
        .select(*publications.columns)
    )
    return keep_first(matched_df, ["identifier"], ["row_id"])


def table_name(search_name: str) -> str:
    """Convert a search name to a table name, which cannot contain hyphens."""
    return search_name.replace("-", "_")


def _identifiers_table_name(table: str) -> str:
    return f"{table}__additional_identifiers"


def enrich_in_place(spark: SparkSession, prefix: str, search_name: str) -> Release:
    """Enrich and overwrite a stored search result. An interrupted run leaves it unchanged."""
    table = table_name(search_name)
    release = open_release(spark, f"{prefix}/{table}")
    child_table = _identifiers_table_name(table)
    enriched_df = enrich(
        release[table], release[child_table] if child_table in release.tables else None
    )
    return publish(release.folder.uri, {table: enriched_df}, keep_others=True)


def export_search(
    publications: DataFrame,
    identifiers: DataFrame | None,
    search_name: str,
    parameters: Sequence[str],
    prefix: str,
    enriched: bool = False,
    mark_run: bool = False,
    projects: DataFrame | None = None,
) -> Release:
    """Run a search and overwrite its result and identifier tables under ``prefix``."""
    if not prefix.strip() or not search_name.strip():
        raise ValueError("An output prefix and a table name are required")
    spark = publications.sparkSession
    table = table_name(search_name)
    matched_df = materialize(search(publications, parameters, identifiers, projects))
    tables = {table: matched_df}
    if identifiers is not None:
        join_condition = F.col("parent_row_id") == F.col("row_id")
        tables[_identifiers_table_name(table)] = identifiers.join(
            matched_df, join_condition, "left_semi"
        )
    release = publish(f"{prefix}/{table}", tables)
    if enriched:
        release = enrich_in_place(spark, prefix, search_name)
    if mark_run:
        mark_successful_run(spark, prefix)
    return release
