"""Taxon relationships: lineages, synonym resolution and preferred common names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.chains import resolve_chain_ends, resolve_chain_paths
from fieldlake.operators.keyed import skew_join

NAMED_RANKS = ("kingdom", "family", "genus")


def build_lineages(taxa: DataFrame, ranks: Sequence[str] = NAMED_RANKS) -> DataFrame:
    """Build each taxon's lineage, starting from itself, with the nearest name at each of ``ranks``.

    ``outcome`` is ``rooted``, ``dangling`` (unknown parent ID) or ``cycle``.
    """
    # Wrap names in an array so the nearest taxon of a rank is selected even if its name is null.
    rank_exprs = [
        f"if(taxon_rank = '{rank}', array(canonical_name), NULL) AS {rank}"
        for rank in ranks
    ]
    edges = taxa.selectExpr("taxon_id AS node", "parent_id AS next", *rank_exprs)
    return resolve_chain_paths(edges, first_of=ranks).selectExpr(
        "node AS taxon_id",
        "if(outcome = 'ended', 'rooted', outcome) AS outcome",
        "size(path) - 1 AS depth",
        "path AS lineage",
        *(f"{rank}[0] AS {rank}" for rank in ranks),
    )


def resolve_synonyms(taxa: DataFrame) -> DataFrame:
    """Resolve each synonym to the accepted taxon at the end of its ``accepted_id`` chain.

    ``outcome`` is ``resolved``, ``dangling`` (unknown ID) or ``cycle``.
    """
    synonyms = taxa.where("accepted_id IS NOT NULL")
    chain_ends = resolve_chain_ends(
        synonyms.selectExpr("taxon_id AS node", "accepted_id AS next")
    )
    accepted_taxa = taxa.where("accepted_id IS NULL").selectExpr(
        "taxon_id AS last", "taxon_id AS final_id", "canonical_name AS final_name"
    )
    return skew_join(chain_ends, accepted_taxa, ["last"], "left").selectExpr(
        "node AS taxon_id",
        "if(last IS NULL, 'cycle', if(final_id IS NULL, 'dangling', 'resolved')) AS outcome",
        "final_id",
        "final_name",
        "if(final_id IS NULL, NULL, int(hops)) AS hops",
    )


def select_preferred_names(taxa: DataFrame, names: DataFrame) -> DataFrame:
    """Select the common name listed by the most checklists per taxon and language.

    Ties are broken by code point order.
    """
    checklist_counts = (
        names.selectExpr(
            "taxon_id", "language", "lower(trim(vernacular_name)) AS name", "checklist"
        )
        .where("name <> ''")
        .distinct()
        .groupBy("taxon_id", "language", "name")
        .count()
    )
    preferred = checklist_counts.groupBy("taxon_id", "language").agg(
        F.expr("min_by(name, (-count, name)) AS preferred_name"),
        F.max("count").alias("support"),
        F.count("*").alias("names"),
    )
    return preferred.join(taxa, "taxon_id").select(
        "taxon_id", "language", "canonical_name", "preferred_name", "support", "names"
    )
