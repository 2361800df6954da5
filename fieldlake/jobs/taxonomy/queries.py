"""Entry points that run the taxonomy jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldlake.jobs.taxonomy import name_index, relations
from fieldlake.session import scratch_folder
from fieldlake.sinks.releases import publish
from fieldlake.sources.tables import read_table, read_tables

COMMON_NAME_SEARCHES = ("northern river trout", "Dwarf MOSS", "long-tailed vole")


def name_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both name indexes, then read back and return their postings."""
    indexes = name_index.build_indexes(
        *read_tables(spark, data_dir, "taxa", "vernacular_names")
    )
    release = publish(scratch_folder(spark, "name-indexes"), indexes)
    taxon_postings, vernacular_postings = (
        release[name].selectExpr(
            f"'{name.removesuffix('_index')}' AS index_name",
            "document_id",
            "term",
            "term_count",
            "document_length",
            "document_frequency",
        )
        for name in indexes
    )
    return taxon_postings.unionByName(vernacular_postings)


def name_search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the common names and return the top 20 matches for each predefined query."""
    taxa, names = read_tables(spark, data_dir, "taxa", "vernacular_names")
    index = name_index.build_index(name_index.build_vernacular_documents(names))
    stored_index = publish(scratch_folder(spark, "name-indexes"), {"index": index})[
        "index"
    ]
    return name_index.search(stored_index, taxa, COMMON_NAME_SEARCHES)


def taxon_vernacular_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preferred common name per taxon and language."""
    return relations.select_preferred_names(
        *read_tables(spark, data_dir, "taxa", "vernacular_names")
    )


def taxon_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxon's ancestors, kingdom, family and genus."""
    return relations.build_lineages(read_table(spark, data_dir, "taxa"))


def synonym_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each synonym to its final accepted taxon."""
    return relations.resolve_synonyms(read_table(spark, data_dir, "taxa"))
