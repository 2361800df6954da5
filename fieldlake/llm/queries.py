"""Queries that run each operator on the full corpus, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import bpe, production
from fieldlake.llm.corpus import is_held_out, read_documents, split_words
from fieldlake.llm.exact_duplicates import find_exact_duplicates
from fieldlake.llm.language import identify_languages, train_language_model
from fieldlake.llm.licenses import scan_licenses
from fieldlake.llm.mixing import allocate_words
from fieldlake.llm.near_duplicates import find_near_duplicates
from fieldlake.llm.quality import BASE_THRESHOLDS, evaluate_quality
from fieldlake.llm.secret_scan import BASE_RULES, scan_secrets
from fieldlake.llm.shingles import SimilarityConfig
from fieldlake.llm.substrings import remove_repeated_passages
from fieldlake.llm.toxicity import score_toxicity
from fieldlake.session import scratch_folder


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_documents(spark, sf_dir), SimilarityConfig(3, 0.85)
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on all but the 25% holdout set."""
    docs = read_documents(spark, sf_dir)
    return identify_languages(
        docs, train_language_model(docs.where(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the labels outside the 25% holdout set."""
    docs = read_documents(spark, sf_dir)
    scored = score_toxicity(docs, production.build_toxicity_model(spark, docs, sf_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence, with all licences and licence sentences comma-separated."""
    joined_columns = {
        name: F.array_join(name, ",") for name in ("licenses", "sentences")
    }
    return scan_licenses(read_documents(spark, sf_dir)).withColumns(joined_columns)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix the same size as the corpus."""
    return allocate_words(read_documents(spark, sf_dir), production.MIXING_RECIPE)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret findings as ``kind:start:end``.

    Populates a new ledger using the base rules, then runs an incremental scan with all rules.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    docs = read_documents(spark, sf_dir)
    ledger_path = scratch_folder(spark, "ledger")
    scan_secrets(docs, ledger_path, BASE_RULES)
    return scan_secrets(docs, ledger_path).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows; return counts and a digest of the remaining text."""
    return remove_repeated_passages(read_documents(spark, sf_dir), window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.concat_ws(" ", split_words("text")), 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case."""
    return find_exact_duplicates(read_documents(spark, sf_dir), production.DEDUP_CONFIG)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and pass/fail."""
    base_metrics = F.lit([threshold.measure for threshold in BASE_THRESHOLDS])
    return evaluate_quality(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed", base_metrics).alias("base_failed"),
        "kept",
        F.array_join("failed", ",").alias("failed"),
    )


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, sf_dir), production.vocabulary()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
