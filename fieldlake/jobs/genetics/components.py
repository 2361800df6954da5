"""Principal component analysis (PCA) of genotypes, to show population structure without labels.

The axes are computed by block power iteration. In each iteration, every task multiplies a block of
basis vectors by its partition's Gram matrix without materializing that matrix. Only a matrix of
genes by block size is aggregated and collected, so the method scales in both samples and genes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.jobs.genetics.alleles import is_base
from fieldlake.jobs.genetics.sheets import SAMPLE_KEYS
from fieldlake.session import materialize

# Oversampling speeds up convergence; one iteration suffices if the block size covers all genes.
_OVERSAMPLING_AXES = 62
_RESIDUAL_TOLERANCE = 2e-3
_CELLS_PER_CHUNK = 4 << 20


def _compute_gene_means(samples: DataFrame) -> pa.Table:
    """Return each gene's reference allele (the lowest code) and its mean dosage per call."""
    mean = F.expr("2 * min_by(count, allele) / sum(count) AS mean")
    means = (
        samples.select(F.inline("calls"))
        .selectExpr("gene", "explode(array(allele1, allele2)) AS allele")
        .groupBy("gene", "allele")
        .count()
        .groupBy("gene")
        .agg(F.min("allele").alias("allele"), mean)
    )
    return means.toArrow().sort_by("gene")


def _build_centered_matrix(calls: pa.Array, means: pa.Table) -> np.ndarray:
    """Build a samples-by-genes matrix of mean-centered allele dosages, with 0 for missing calls."""
    genes, allele1, allele2 = calls.flatten().flatten()
    rows = np.repeat(np.arange(len(calls)), calls.value_lengths())
    columns = pc.index_in(genes, means["gene"]).to_numpy()
    ref_allele, mean = (means[name].to_numpy()[columns] for name in ("allele", "mean"))
    matrix = np.zeros((len(calls), len(means)))
    matrix[rows, columns] = (
        sum(allele.to_numpy() == ref_allele for allele in (allele1, allele2)) - mean
    )
    return matrix


def _iter_centered_chunks(calls: pa.Array, means: pa.Table) -> Iterator[np.ndarray]:
    chunk_size = _CELLS_PER_CHUNK // (len(means) + 1) + 1
    for start in range(0, max(len(calls), 1), chunk_size):
        yield _build_centered_matrix(calls[start : start + chunk_size], means)


def _multiply_by_gram_matrix(
    samples: DataFrame, means: pa.Table, basis: np.ndarray
) -> np.ndarray:
    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            for chunk in _iter_centered_chunks(batch["calls"], means):
                total += chunk.T @ (chunk @ basis)
        yield pa.record_batch({"cell": np.arange(total.size), "product": total.ravel()})

    partial_sums = samples.select("calls").mapInArrow(
        compute_partial_sum, "cell bigint, product double"
    )
    cells = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    return cells.sort_by("cell")["product"].to_numpy().reshape(basis.shape)


def _compute_principal_axes(
    samples: DataFrame, means: pa.Table, num_components: int
) -> np.ndarray:
    """Return the leading unit eigenvectors as rows, padded with zero rows if there are too few.

    Signs are normalized so that each eigenvector's largest-magnitude entry is positive.
    """
    product = np.random.default_rng(0).normal(
        size=(len(means), num_components + _OVERSAMPLING_AXES)
    )
    while True:
        basis = np.linalg.qr(product).Q
        product = _multiply_by_gram_matrix(samples, means, basis)
        eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
        eigvals = eigvals[::-1][:num_components]
        eigvecs = eigvecs[:, ::-1][:, :num_components]
        residuals = np.linalg.norm(
            product @ eigvecs - basis @ eigvecs * eigvals, axis=0
        )
        if np.all(residuals <= _RESIDUAL_TOLERANCE * eigvals + 1e-9 * eigvals[:1]):
            break
    axes = np.zeros((num_components, len(means)))
    for row, axis in zip(axes, (basis @ eigvecs).T):
        row[:] = axis * np.sign(axis[np.abs(axis).argmax()])
    return axes


def compute_principal_components(
    samples: DataFrame, num_components: int = 2
) -> DataFrame:
    """Project each sample onto the leading axes, returning unscaled ``pc1``, ``pc2``, etc."""
    calls = F.filter(
        "genotypes",
        lambda genotype: is_base(genotype["allele1"]) & is_base(genotype["allele2"]),
    )
    sample_calls = materialize(
        samples.select(*SAMPLE_KEYS, "pop_id", calls.alias("calls"))
    )
    means = _compute_gene_means(sample_calls)
    axes = _compute_principal_axes(sample_calls, means, num_components)
    pc_names = [f"pc{number}" for number in range(1, num_components + 1)]

    @F.arrow_udf(", ".join(f"{name} double" for name in pc_names))
    def compute_scores(batch: pa.Array) -> pa.Array:
        # Unlike a matrix product, a row-wise sum gives identical samples identical rounding.
        chunk_scores = [
            [(chunk * axis).sum(axis=1) for axis in axes]
            for chunk in _iter_centered_chunks(batch, means)
        ]
        return pa.StructArray.from_arrays(
            list(np.concatenate(chunk_scores, axis=1)), pc_names
        )

    return sample_calls.withColumn("scores", compute_scores("calls")).select(
        *SAMPLE_KEYS, "pop_id", "scores.*"
    )
