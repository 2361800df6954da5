"""A second-order factorization machine (Rendle, 2010) for binary classification."""

from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from fieldlake.llm.words import counts_to_offsets, concat_ranges

ENTRY_DTYPE = np.dtype([("column", "<i4"), ("value", "<f4")])

_BATCH_ROWS = 256


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row r spans ``offsets[r]:offsets[r + 1]`` in ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_idx: np.ndarray) -> tuple[np.ndarray, "SparseRows"]:
        """Return the columns used by the given rows, and those rows reindexed to these columns."""
        counts = self.offsets[row_idx + 1] - self.offsets[row_idx]
        entry_idx = concat_ranges(self.offsets[row_idx], counts)
        encoded = pa.array(self.columns[entry_idx]).dictionary_encode()
        local_cols = encoded.indices.to_numpy().astype(np.intp)
        subset = SparseRows(
            counts_to_offsets(counts), local_cols, self.values[entry_idx]
        )
        return encoded.dictionary.to_numpy().astype(np.intp), subset

    def squared(self) -> "SparseRows":
        """Return the element-wise square."""
        return SparseRows(self.offsets, self.columns, np.square(self.values))

    def row_sums(self, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``vector``."""
        nonempty = np.flatnonzero(np.diff(self.offsets))
        sums = np.zeros(len(self.offsets) - 1)
        products = vector[self.columns] * self.values
        sums[nonempty] = np.add.reduceat(products, self.offsets[nonempty])
        return sums

    def column_sums(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the dot product of each column with ``vector``."""
        products = np.repeat(vector, np.diff(self.offsets)) * self.values
        return np.bincount(self.columns, products, n_columns)


@dataclass(frozen=True)
class DiskBackedSparseRows:
    """Sparse rows in a file: row r is ``sizes[r]`` bytes of ``ENTRY_DTYPE`` at ``starts[r]``.

    Only the requested rows are loaded into memory.
    """

    file: BinaryIO
    starts: np.ndarray
    sizes: np.ndarray

    def _read(self, row: int) -> bytes:
        self.file.seek(self.starts[row])
        return self.file.read(self.sizes[row])

    def take(self, row_idx: np.ndarray) -> tuple[np.ndarray, SparseRows]:
        """See :meth:`SparseRows.take`."""
        entries = np.frombuffer(b"".join(map(self._read, row_idx)), ENTRY_DTYPE)
        offsets = counts_to_offsets(self.sizes[row_idx] // ENTRY_DTYPE.itemsize)
        return SparseRows(offsets, entries["column"], entries["value"]).take(
            np.arange(len(row_idx))
        )

    def uses(self, n_columns: int) -> np.ndarray:
        """Count the entries in each column."""
        counts = np.zeros(n_columns, np.int64)
        for row in range(len(self.sizes)):
            np.add.at(counts, np.frombuffer(self._read(row), ENTRY_DTYPE)["column"], 1)
        return counts


@dataclass(frozen=True)
class TrainingConfig:
    """AdaGrad hyperparameters. Penalties are relative to the logistic loss summed over all rows."""

    factors: int = 8
    steps: int = 800
    weight_rate: float = 1.0
    factor_rate: float = 0.05
    weight_penalty: float = 0.05
    factor_penalty: float = 5.0
    seed: int = 0


@dataclass
class FactorizationMachine:
    """A binary classifier with linear terms and factorized pairwise interactions.

    The log odds are ``bias + sum(weights[i] x[i]) + sum(dot(factors[i], factors[j]) x[i] x[j])``,
    where the second sum is over ``i < j``.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        factor_sums = [rows.row_sums(factor) for factor in self.factors.T]
        sum_of_squares = rows.squared().row_sums(np.square(self.factors).sum(axis=1))
        log_odds = (
            self.bias
            + rows.row_sums(self.weights)
            + (sum(map(np.square, factor_sums)) - sum_of_squares) / 2
        )
        return np.exp(-np.logaddexp(0, -log_odds)), factor_sums

    def _of_columns(self, columns: np.ndarray) -> "FactorizationMachine":
        return FactorizationMachine(
            self.bias, self.weights[columns], self.factors[columns]
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of class 1 for each row, in time linear in its entry count."""
        active_cols, x = rows.take(np.arange(len(rows.offsets) - 1))
        return self._of_columns(active_cols)._forward(x)[0]

    @classmethod
    def fit(
        cls,
        rows: DiskBackedSparseRows,
        labels: np.ndarray,
        prior_scales: np.ndarray,
        config: TrainingConfig,
    ) -> "FactorizationMachine":
        """Train a model with mini-batch AdaGrad.

        ``prior_scales`` gives the expected magnitude of each column's linear weight, from 0 to 1.

        Each step reads and updates only the columns in its batch, so its cost is independent of the
        total column count. A column's penalty is scaled up to compensate for the steps in which it
        is expected to be absent.
        """
        rng = np.random.default_rng(config.seed)
        n_columns = len(prior_scales)
        prior_log_odds = np.log(
            [(labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)], dtype="f4"
        )
        factors = rng.normal(0, 0.01, (n_columns, config.factors)).astype("f4")
        model = cls(prior_log_odds, np.zeros(n_columns, "f4"), factors)
        parameters = model.bias, model.weights, model.factors
        accumulators = [np.full_like(parameter, 1e-6) for parameter in parameters]
        inclusion_prob = (
            1 - (1 - rows.uses(n_columns) / max(len(labels), 1)) ** _BATCH_ROWS
        )
        for _ in range(config.steps if n_columns else 0):
            batch = rng.integers(len(labels), size=_BATCH_ROWS)
            active_cols, x = rows.take(batch)
            submodel = model._of_columns(active_cols)
            penalty_scale = 1 / (len(labels) * inclusion_prob[active_cols])
            predicted, factor_sums = submodel._forward(x)
            errors = (predicted - labels[batch]) / _BATCH_ROWS
            diagonal_terms = (
                x.squared().column_sums(errors, len(active_cols))
                - config.factor_penalty * penalty_scale
            )
            factor_grad = -diagonal_terms.astype("f4")[:, None] * submodel.factors
            for factor, factor_sum in enumerate(factor_sums):
                factor_grad[:, factor] += x.column_sums(
                    errors * factor_sum, len(active_cols)
                )
            l2_grad = (
                config.weight_penalty
                * penalty_scale
                * submodel.weights
                / prior_scales[active_cols] ** 2
            )
            updates = (
                (0, errors.sum(), config.weight_rate / 2),
                (
                    active_cols,
                    x.column_sums(errors, len(active_cols)) + l2_grad,
                    config.weight_rate * prior_scales[active_cols],
                ),
                (active_cols, factor_grad, config.factor_rate),
            )
            for parameter, accumulator, (idx, gradient, learning_rate) in zip(
                parameters, accumulators, updates
            ):
                accumulator[idx] = grad_sq_sum = accumulator[idx] + np.square(gradient)
                parameter[idx] -= learning_rate * gradient / np.sqrt(grad_sq_sum)
        return model
