"""Convert raw documents to token ids: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``, including extra ones. Empty input gives empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import bpe, production
from fieldlake.llm.corpus import read_documents
from fieldlake.llm.exact_duplicates import drop_exact_duplicates
from fieldlake.llm.mixing import mix_sources
from fieldlake.llm.near_duplicates import drop_near_duplicates
from fieldlake.llm.shingles import SimilarityConfig
from fieldlake.llm.toxicity import drop_toxic
from fieldlake.session import build_session, scratch_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the ``sf_dir`` labels. Null text counts as empty."""
    return drop_toxic(docs, production.build_toxicity_model(spark, docs, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id.

    Null and empty texts are treated as equal. Fully identical rows are also reduced to one.
    """
    return drop_exact_duplicates(docs, production.DEDUP_CONFIG)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each cluster.

    Texts match at 80% similarity of their 5-word shingles. Texts without words are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight.

    Null counts as a separate source. Rows without words are dropped.
    """
    return mix_sources(docs, production.MIXING_RECIPE)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, ids`` per row, with SHA-256 hashes of the ids and decoded text.

    Null text produces no token ids.
    """
    return bpe.round_trip(docs, production.vocabulary()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("source_mix", mixed),
    ("byte_bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        stage_path = scratch_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(stage_path, compression="zstd")
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
