"""Analyses of harvested occurrences: taxon matching, spatial distribution and raster coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.geometry import BOUNDS
from fieldlake.functions.text import blank_to_null, normalize_whitespace
from fieldlake.jobs.catalog.resources import build_extent_table
from fieldlake.jobs.taxonomy.relations import build_lineages, resolve_synonyms
from fieldlake.operators.boxes import count_points_in_boxes
from fieldlake.operators.keyed import broadcast_if_small, keep_first, skew_join
from fieldlake.operators.spelling import nearest_spellings
from fieldlake.session import run_concurrently, materialize

CELLS_PER_DEGREE = 2
_CELL_KEYS = ["cell_x", "cell_y"]


def _normalize_name(column: str) -> Column:
    return blank_to_null(normalize_whitespace(F.lower(column)))


def _extract_binomial(column: str) -> Column:
    return F.substring_index(column, " ", 2)


def _get_lookup_names(df: DataFrame) -> DataFrame:
    """Return the lookup keys for each row: the full ``name`` and its binomial (first two words)."""
    return df.select(
        F.explode(F.array("name", _extract_binomial("name"))).alias("name")
    )


def build_taxon_lookup(taxa: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Map each normalised name to one ``taxon``, preferring accepted taxa, then the lowest id.

    If ``names`` is given, taxa are filtered to those names before deduplication.
    """
    normalized_taxa = taxa.select(
        _normalize_name("canonical_name").alias("name"),
        F.expr("NOT taxonomic_status <=> 'accepted' AS is_other"),
        "taxon_id",
        "taxon_rank",
        "accepted_id",
    ).where("name IS NOT NULL")
    if names is not None:
        normalized_taxa = skew_join(normalized_taxa, names.distinct(), ["name"])
    accepted_id = F.coalesce("accepted_id", "taxon_id").alias("accepted_id")
    taxon = F.struct("taxon_id", "taxon_rank", accepted_id).alias("taxon")
    candidates = normalized_taxa.select("name", "is_other", taxon)
    return keep_first(candidates, ["name"], ["is_other", "taxon.taxon_id"]).drop(
        "is_other"
    )


def _match_names(df: DataFrame, taxon_lookup: DataFrame) -> DataFrame:
    """Match each ``name`` exactly, falling back to its binomial to ignore any author suffix."""
    binomial_lookup = taxon_lookup.toDF("binomial", "binomial_taxon")
    with_exact_match = skew_join(df, taxon_lookup, ["name"], "left")
    with_binomial = with_exact_match.withColumn("binomial", _extract_binomial("name"))
    match_type = """CASE WHEN taxon IS NOT NULL THEN 'exact'
                         WHEN binomial_taxon IS NOT NULL THEN 'two_words' ELSE 'none' END"""
    return (
        skew_join(with_binomial, binomial_lookup, ["binomial"], "left")
        .withColumns(
            {
                "match_type": F.expr(match_type),
                "taxon": F.coalesce("taxon", "binomial_taxon"),
            }
        )
        .select(*df.columns, "match_type", "taxon.*")
    )


def match_taxa(
    occurrences: DataFrame, taxa: DataFrame, materialized: bool = False
) -> DataFrame:
    """Add ``match_type`` (exact, two_words or none) and the taxon's id, rank and accepted id.

    If the occurrences are ``materialized``, their names are scanned first to prefilter the taxa,
    so unreferenced taxa are shuffled only once.
    """
    normalized = occurrences.withColumn("name", _normalize_name("scientific_name"))
    taxon_lookup = build_taxon_lookup(
        taxa, _get_lookup_names(normalized) if materialized else None
    )
    return _match_names(normalized, taxon_lookup).drop("name")


def _filter_by_names(taxon_lookup: DataFrame, names: DataFrame) -> DataFrame:
    """Filter the lookup table to ``names``, broadcasting a small name set to avoid a shuffle."""
    return taxon_lookup.join(
        broadcast_if_small(materialize(names.distinct())), "name", "left_semi"
    )


def suggest_taxa(occurrences: DataFrame, taxa: DataFrame) -> DataFrame:
    """Suggest the closest taxon within an edit distance of two, if any, for each unmatched name."""
    taxon_lookup = materialize(build_taxon_lookup(taxa))
    name_counts = materialize(
        occurrences.groupBy(_normalize_name("scientific_name").alias("name"))
        .agg(F.count("*").alias("occurrences"))
        .where("name IS NOT NULL")
    )
    matched = _match_names(
        name_counts,
        materialize(_filter_by_names(taxon_lookup, _get_lookup_names(name_counts))),
    )
    unmatched = materialize(
        matched.where("match_type = 'none'").select(*name_counts.columns)
    )
    query_names = unmatched.selectExpr("name AS word")
    candidate_names = taxon_lookup.selectExpr("name AS entry")
    nearest = materialize(nearest_spellings(query_names, candidate_names))
    nearest_taxa = _filter_by_names(taxon_lookup, nearest.selectExpr("entry AS name"))
    taxon_ids = nearest_taxa.selectExpr("name AS entry", "taxon.taxon_id")
    suggestions = skew_join(
        nearest.withColumnRenamed("word", "name"), taxon_ids, ["entry"]
    )
    return unmatched.join(suggestions, "name").select(
        "name", "occurrences", "taxon_id", "distance"
    )


def checklist(occurrences: DataFrame, taxa: DataFrame) -> DataFrame:
    """Count occurrences, datasets and species for each taxon, including its descendants.

    A synonym's occurrences are attributed to its accepted taxon, or dropped if it has none.
    Occurrences are pre-aggregated per taxon and dataset before the rollup, so high-level taxa such
    as kingdoms sum partial counts instead of individual rows.
    """
    steps = [
        lambda: materialize(
            occurrences.groupBy("dataset_id", "scientific_name").count()
        ),
        lambda: resolve_synonyms(taxa),
        lambda: materialize(
            build_lineages(taxa, ranks=()).select("taxon_id", "lineage")
        ),
    ]
    occurrence_counts, synonyms, lineages = run_concurrently(taxa.sparkSession, steps)
    matched = match_taxa(occurrence_counts, taxa, materialized=True)

    def explode_lineage(df: DataFrame) -> DataFrame:
        with_lineage = skew_join(df, lineages, ["taxon_id"]).withColumnRenamed(
            "taxon_id", "own_id"
        )
        return with_lineage.withColumn("taxon_id", F.explode("lineage"))

    accepted = skew_join(matched, synonyms, ["taxon_id"], "left").selectExpr(
        "if(outcome IS NULL, taxon_id, final_id) AS taxon_id", "dataset_id", "count"
    )
    totals = (
        explode_lineage(accepted)
        .groupBy("taxon_id")
        .agg(
            F.sum("count").alias("occurrences"),
            F.expr("sum(if(own_id = taxon_id, count, 0)) AS direct_occurrences"),
            F.count_distinct("dataset_id").alias("datasets"),
        )
    )
    taxon_names = taxa.select("taxon_id", "canonical_name", "taxon_rank")
    observed_taxa = materialize(taxon_names.join(totals, "taxon_id"))
    species = explode_lineage(
        observed_taxa.where("taxon_rank = 'species'").select("taxon_id")
    )
    species_counts = species.groupBy("taxon_id").agg(F.count("*").alias("species"))
    return observed_taxa.join(species_counts, "taxon_id", "left").fillna(0, "species")


def check_extents(occurrences: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute each dataset's extent and count occurrences extending outside its declared bbox."""
    out_of_bounds_expr = (
        "xmin < bbox[0] OR ymin < bbox[1] OR xmax > bbox[2] OR ymax > bbox[3]"
    )
    declared_bboxes = broadcast_if_small(
        materialize(metadata.select("dataset_id", "bbox"))
    )
    return (
        skew_join(occurrences, declared_bboxes, ["dataset_id"], "left")
        .groupBy("dataset_id")
        .agg(
            F.count("*").alias("occurrences"),
            F.expr("count_if(xmin IS NULL) AS without_geometry"),
            F.expr(
                f"if(count(bbox) > 0, count_if({out_of_bounds_expr}), NULL) AS outside"
            ),
            *(F.expr(f"{name[1:]}({name}) AS {name}") for name in BOUNDS),
        )
    )


def compute_grid_richness(occurrences: DataFrame, taxa: DataFrame) -> DataFrame:
    """Count occurrences, datasets and taxa per half-degree cell, binning by south-west corner."""
    occurrence_counts = (
        occurrences.where("xmin BETWEEN -180 AND 180 AND ymin BETWEEN -90 AND 90")
        .groupBy(
            F.floor(F.col("xmin") * CELLS_PER_DEGREE).cast("int").alias("cell_x"),
            F.floor(F.col("ymin") * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
            "dataset_id",
            "scientific_name",
        )
        .count()
    )
    # Aggregate by (cell, dataset) and (cell, taxon) in one pass; the unused key is null in each.
    grouped_counts = (
        match_taxa(occurrence_counts, taxa)
        .groupingSets(
            [[*_CELL_KEYS, "dataset_id"], [*_CELL_KEYS, "taxon_id"]],
            *_CELL_KEYS,
            "dataset_id",
            "taxon_id",
        )
        .agg(F.sum("count").alias("n"))
    )
    return grouped_counts.groupBy(*_CELL_KEYS).agg(
        F.expr("sum(n) FILTER (WHERE dataset_id IS NULL) AS occurrences"),
        F.count("dataset_id").alias("datasets"),
        F.count("taxon_id").alias("taxa"),
        F.expr("sum(if(dataset_id IS NULL AND taxon_id IS NULL, n, 0)) AS unmatched"),
        F.expr(
            "min_by(taxon_id, (-n, taxon_id)) FILTER (WHERE taxon_id IS NOT NULL) AS top_taxon_id"
        ),
    )


def compute_raster_coverage(occurrences: DataFrame, resources: DataFrame) -> DataFrame:
    """Count the occurrences whose south-west corner lies within each raster's bounding box."""
    bboxes = build_extent_table(resources.where("kind = 'raster'")).where(
        "extent_status = 'ok'"
    )
    points = occurrences.where("xmin IS NOT NULL").selectExpr("xmin AS x", "ymin AS y")
    counts = count_points_in_boxes(bboxes, points, "resource_id")
    return counts.withColumnRenamed("points", "occurrences")
