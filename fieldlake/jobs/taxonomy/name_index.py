"""Full-text search over scientific and common names, using inverted index tables."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.session import run_concurrently, materialize, task_count

# Standard Okapi BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75


def _normalize_nfd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFD")


def terms(text: Column) -> Column:
    """Tokenize into lowercase, unaccented letter sequences. No stemming or stop word removal."""
    decomposed = F.arrow_udf(_normalize_nfd, "string")(F.lower(text))
    return F.regexp_extract_all(
        F.regexp_replace(decomposed, r"\p{M}", ""), F.lit(r"\p{L}+"), 0
    )


def vernacular_id() -> Column:
    """Build a common name's ID from its taxon ID, language and text, skipping nulls."""
    return F.concat_ws("|", "taxon_id", "language", "vernacular_name")


def build_taxon_documents(taxa: DataFrame) -> DataFrame:
    """Return one ``(document_id, taxon_id, name)`` row per taxon."""
    return taxa.selectExpr(
        "string(taxon_id) AS document_id", "taxon_id", "canonical_name AS name"
    )


def build_vernacular_documents(names: DataFrame) -> DataFrame:
    """Return ``(document_id, taxon_id, name)`` per common name, deduplicated across checklists."""
    grouped = names.groupBy(vernacular_id().alias("document_id"), "taxon_id")
    return grouped.agg(F.max("vernacular_name").alias("name"))


def build_postings(documents: DataFrame) -> DataFrame:
    """Return one row per document and distinct term, computing term counts without a shuffle."""
    return (
        documents.withColumn("terms", terms(F.col("name")))
        .selectExpr("*", "posexplode(array_distinct(terms)) AS (index, term)")
        .selectExpr(
            "document_id",
            "taxon_id",
            "term",
            "size(terms) - size(array_remove(terms, term)) AS term_count",
            "size(terms) AS document_length",
            "index = 0 AS is_first_term",
        )
    )


def build_index(documents: DataFrame) -> DataFrame:
    """Build an inverted index: postings with each term's ``document_frequency``, sorted by term.

    When stored in this order, a term lookup reads only the files whose range contains the term,
    and a very frequent term can span multiple files.

    The postings are shuffled once. To handle skew, the N most frequent terms (N = task count) are
    counted up front so they can be split across range partitions. No other term can exceed one
    task's share of the postings, so each stays in a single partition and is counted there.
    """
    postings = materialize(build_postings(documents))
    frequencies = postings.groupBy("term").count()
    hot_terms = frequencies.orderBy(F.desc("count"), "term").limit(task_count(postings))
    split_key = F.when(F.col("count").isNotNull(), F.col("document_id"))
    term_window = (
        Window.partitionBy("term", "part")
        .orderBy("document_id")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        postings.join(F.broadcast(hot_terms), "term", "left")
        .withColumn("part", split_key)
        .repartitionByRange("term", "part")
        .withColumn(
            "document_frequency", F.coalesce("count", F.count("*").over(term_window))
        )
        .select(*postings.columns, "document_frequency")
    )


def build_indexes(taxa: DataFrame, names: DataFrame) -> dict[str, DataFrame]:
    """Build the scientific name and common name indexes concurrently."""
    documents = {
        "taxon_index": build_taxon_documents(taxa),
        "vernacular_name_index": build_vernacular_documents(names),
    }
    build_tasks = [partial(build_index, df) for df in documents.values()]
    return dict(zip(documents, run_concurrently(taxa.sparkSession, build_tasks)))


def search(
    index: DataFrame, taxa: DataFrame, queries: Sequence[str], top_k: int = 20
) -> DataFrame:
    """Return the ``top_k`` documents per query by BM25 score, with their scientific names.

    Ties are broken by document ID. Each task keeps only its local top k before the shuffle.
    """
    queries_df = index.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.array_distinct(F.lit(list(queries)))).alias("query")
    )
    # Collect the query terms so they can be pushed down to the index scan as a filter.
    query_terms = queries_df.withColumn(
        "term", F.explode(F.array_distinct(terms(F.col("query"))))
    ).toArrow()
    corpus_stats = index.where("is_first_term").agg(
        F.expr("struct(count(*) AS size, avg(document_length) AS mean_length)")
    )
    idf = "ln(1 + (corpus.size - document_frequency + 0.5D) / (document_frequency + 0.5D))"
    length_norm = f"{K1}D * (1 - {B}D + {B}D * document_length / corpus.mean_length)"
    rank_window = Window.partitionBy("query").orderBy(
        F.round("score", 9).desc(), "document_id"
    )
    top_hits = (
        index.where(F.col("term").isin(query_terms["term"].to_pylist()))
        .join(F.broadcast(index.sparkSession.createDataFrame(query_terms)), "term")
        .withColumn("corpus", corpus_stats.scalar())
        .groupBy("query", "document_id", "taxon_id")
        .agg(
            F.expr(
                f"sum({idf} * {K1 + 1}D * term_count / (term_count + {length_norm})) AS score"
            )
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= top_k)
    )
    return top_hits.join(
        taxa.select("taxon_id", "canonical_name"), "taxon_id", "left"
    ).select("query", "rank", "document_id", "taxon_id", "canonical_name", "score")
