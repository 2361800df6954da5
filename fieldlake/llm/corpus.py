"""Corpus readers and the row and word conventions shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.operators.keyed import broadcast_if_small
from fieldlake.session import configure

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return configure(spark).read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, which cover a subset of the documents: ``doc_id, quality, toxic``."""
    return configure(spark).read.parquet(f"{data_dir}/labels.parquet")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and ``extra_cols``."""
    configure(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def is_held_out() -> Column:
    """Flag rows in the 25% holdout set excluded from all training. False for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def keep_canonical_rows(rows: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Deduplicate ``rows`` (``doc_id, digest, row``) and unpack the remaining ``row`` structs.

    ``duplicate_groups`` must be materialized. For each duplicated digest it gives whether a row is
    retained (``stays``), that row's ``keep_id``, and whether several rows share that id (``tied``).
    Ties are broken by keeping the row whose JSON representation sorts first.
    """
    joined = rows.join(broadcast_if_small(duplicate_groups), "digest", "left")
    canonical = joined.where("stays IS NULL OR (stays AND doc_id <=> keep_id)")
    if duplicate_groups.where("stays AND tied").isEmpty():
        return canonical.select("row.*")
    first_row = F.min_by("row", F.to_json("row")).alias("row")
    resolved_ties = (
        canonical.where("tied").groupBy("digest").agg(first_row).select("row")
    )
    return (
        canonical.where("tied IS NOT TRUE")
        .select("row")
        .union(resolved_ties)
        .select("row.*")
    )
