"""Search for records by linked project or source identifier.

Searches are batched, so a single join handles any number of them.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.keyed import keep_first, skew_join
from fieldlake.session import materialize
from fieldlake.sinks.releases import Release, publish

# Maps each search parameter to the source name prefix of the identifiers it searches.
SOURCE_PREFIXES = {"registry_identifier": "registry@", "index_identifier": "index@"}
LINK_PARAMETERS = ("project", *SOURCE_PREFIXES)

_SEARCH_KEY = ["parameter", "value"]

# (records, identifiers, projects); both child tables are optional.
type LinkedRecords = tuple[DataFrame, DataFrame | None, DataFrame | None]


def extract_record_links(
    records: DataFrame, identifiers: DataFrame | None, projects: DataFrame | None
) -> DataFrame:
    """Return ``row_id, parameter, value`` for each searchable identifier or project row."""
    links = records.selectExpr("row_id", "'' AS parameter", "'' AS value").limit(0)
    if identifiers is not None:
        source = F.col("source_name")
        parameter_exprs = (
            F.when(source.startswith(prefix), name)
            for name, prefix in SOURCE_PREFIXES.items()
        )
        links = links.union(
            identifiers.select("parent_row_id", F.coalesce(*parameter_exprs), "value")
        )
    if projects is not None:
        links = links.union(projects.select("parent_row_id", F.lit("project"), "id"))
    return links.dropna()


def build_identifier_searches(origins: Mapping[str, LinkedRecords]) -> DataFrame:
    """Return all identifier searches that match at least one record."""
    links = reduce(
        DataFrame.union, (extract_record_links(*tables) for tables in origins.values())
    )
    return links.where("parameter <> 'project' AND value <> ''").select(*_SEARCH_KEY)


def export_link_searches(
    origins: Mapping[str, LinkedRecords], searches: DataFrame, prefix: str
) -> Release:
    """Overwrite ``link_matches`` with each origin's matches for every ``parameter, value`` pair.

    Records are deduplicated per search and origin, keeping the lowest matching ``row_id``.
    ``total_hits`` is the record count for the search. Values must match exactly.
    """
    if not prefix.strip():
        raise ValueError("An output prefix is required")
    search_keys = materialize(searches.select(*_SEARCH_KEY).distinct())
    if invalid_search := search_keys.where(
        ~F.col("parameter").isin(*LINK_PARAMETERS).eqNullSafe(True)
    ).first():
        raise ValueError(
            f"{invalid_search.parameter!r} is not one of: {', '.join(LINK_PARAMETERS)}"
        )

    def find_matches(origin: str) -> DataFrame:
        matched_links = extract_record_links(*origins[origin]).join(
            search_keys, _SEARCH_KEY, "left_semi"
        )
        title = F.col("entity_description__main_title").alias("main_title")
        records = origins[origin][0].select(
            "row_id", F.lit(origin).alias("origin"), "id", title
        )
        return matched_links.join(records, "row_id")

    all_matches = reduce(DataFrame.union, map(find_matches, origins))
    hits = materialize(
        keep_first(all_matches, [*_SEARCH_KEY, "origin", "id"], ["row_id"])
    )
    totals = hits.groupBy(*_SEARCH_KEY).agg(F.count("*").alias("total_hits"))
    return publish(
        prefix, {"link_matches": skew_join(hits, totals, _SEARCH_KEY)}, keep_others=True
    )
