"""Assign fish to their population of origin (Rannala and Mountain, 1997).

The model is a table of log-likelihood weights per gene, allele and population, so training is one
aggregation and scoring is one join. It requires no fixed gene set: a missing allele, or a gene that
was never genotyped in a population, contributes zero to the score.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.jobs.genetics.alleles import BASE_CODES
from fieldlake.jobs.genetics.sheets import SAMPLE_KEYS
from fieldlake.operators.keyed import skew_join
from fieldlake.session import materialize, materialize_with_counts
from fieldlake.sinks.releases import publish

log = logging.getLogger(__name__)

HOLDOUT_INTERVAL = 5

# Store weights as fixed-point integers so that sums do not depend on the order of addition.
_SCALE = 1_000_000


@dataclass(frozen=True)
class AssignmentResult:
    """Predictions and their holdout accuracy, which is ``None`` if the holdout set is empty."""

    predictions: DataFrame
    held_out_accuracy: float | None


def train_model(samples: DataFrame) -> DataFrame:
    """Fit ``(gene, population, weights)`` on samples with a ``pop_id``, with one weight per base.

    A weight is the log ratio of the allele's smoothed frequency to the uniform frequency. The row
    with a null gene holds the population's prior.
    """
    num_bases = len(BASE_CODES)
    counts_sql = ", ".join(
        f"count_if(allele1 = {code}) + count_if(allele2 = {code})"
        for code in BASE_CODES.values()
    )
    likelihoods = (
        samples.select("pop_id", F.inline("genotypes"))
        .groupBy("gene", F.col("pop_id").alias("population"))
        .agg(F.expr(f"array({counts_sql}) AS counts"))
        .withColumn("total", F.expr("aggregate(counts, 0L, (sum, n) -> sum + n)"))
        .selectExpr(
            "gene",
            "population",
            f"transform(counts, n -> bigint({_SCALE} * ln(({num_bases} * n + 1) / (total + 1))))"
            " AS weights",
        )
    )
    priors = samples.groupBy(F.col("pop_id").alias("population")).agg(
        F.expr(f"array(bigint({_SCALE} * ln(count(*)))) AS weights")
    )
    return likelihoods.unionByName(priors, allowMissingColumns=True)


def score_samples(samples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each sample's most likely population and its posterior ``probability``.

    Both are null if the model is empty. The sample's ``pop_id`` is passed through and does not
    affect the prediction.
    """
    prior_sql = "named_struct('gene', NULL, 'allele1', 1, 'allele2', NULL)"
    evidence = samples.selectExpr(
        *SAMPLE_KEYS, "pop_id", f"inline(concat(genotypes, array({prior_sql})))"
    )
    weight_sql = " + ".join(
        f"coalesce(get(weights, greatest({allele}, 0) - 1), 0)"
        for allele in ("allele1", "allele2")
    )
    normalizer_sql = f"aggregate(ranking, 0D, (sum, other) -> sum + exp((best.cost - other.cost) / {_SCALE}))"
    return (
        skew_join(evidence, model, ["gene"], "left")
        .where("population IS NOT NULL OR gene IS NULL")
        .groupBy(*SAMPLE_KEYS, "pop_id", "population")
        .agg(F.expr(f"-sum({weight_sql}) AS cost"))
        .groupBy(*SAMPLE_KEYS, "pop_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("cost", "population"))).alias(
                "ranking"
            )
        )
        .withColumn("best", F.col("ranking")[0])
        .selectExpr(
            *SAMPLE_KEYS,
            "pop_id",
            "best.population AS predicted_pop",
            f"if(best.population IS NULL, NULL, 1 / {normalizer_sql}) AS probability",
        )
    )


def assign_populations(samples: DataFrame, model_dir: str) -> AssignmentResult:
    """Train on the labelled samples, publish the ``model`` table, and score all other samples.

    Every fifth row of a sheet is held out of training to measure accuracy.
    """
    samples = materialize(samples.select(*SAMPLE_KEYS, "pop_id", "genotypes"))
    is_training = F.col("pop_id").isNotNull() & (
        F.col("row_number") % HOLDOUT_INTERVAL != 0
    )
    model = publish(model_dir, {"model": train_model(samples.where(is_training))})[
        "model"
    ]
    predictions, counts = materialize_with_counts(
        score_samples(samples.where(~is_training), model),
        held_out=F.col("pop_id").isNotNull(),
        right=F.col("pop_id") == F.col("predicted_pop"),
    )
    log.info(
        "Assigned %(right)d of %(held_out)d held-out fish to their own population",
        counts,
    )
    accuracy = counts["right"] / counts["held_out"] if counts["held_out"] else None
    return AssignmentResult(predictions, accuracy)
