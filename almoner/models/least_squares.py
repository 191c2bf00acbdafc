"""Single-pass linear regression on a moderate number of dense features.

Spark aggregates the Gram matrix of all columns; any number of targets and penalties can then be
solved from that small matrix. Unlike MLlib's solver, which makes one pass per fit and falls back
to an iterative method for collinear features, this always gives an exact least-squares solution.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, zip_with

from almoner.functions.literals import nested_lit

# Linear combinations of standardized features with less than this fraction of the largest
# variance are treated as exactly collinear.
_COLLINEARITY_CUTOFF = 1e-12


def _to_double_array(expressions: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'double({expr})' for expr in expressions)})")


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of ``inputs``, which are SQL expressions, plus an intercept."""

    inputs: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def predict(self) -> Column:
        weights = nested_lit(self.weights, "array<double>")
        terms = zip_with(
            _to_double_array(self.inputs), weights, lambda x, weight: x * weight
        )
        return aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)


@dataclass(frozen=True)
class Moments:
    """Means and covariances of the input and target columns, with the inputs first."""

    inputs: tuple[str, ...]
    targets: tuple[str, ...]
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def measure(
        cls, df: DataFrame, inputs: Sequence[str], targets: Sequence[str]
    ) -> "Moments":
        """Compute the moments of non-null SQL expressions. All are 0 for an empty DataFrame."""
        vectors_df = df.select(_to_double_array([*inputs, *targets]).alias("vector"))
        n_cols = len(inputs) + len(targets)
        first_row = vectors_df.first()
        if first_row is None:
            return cls(
                tuple(inputs),
                tuple(targets),
                np.zeros(n_cols),
                np.zeros((n_cols, n_cols)),
            )

        # Shifting by one row avoids catastrophic cancellation and makes constant columns exactly 0.
        shift = np.array(first_row.vector)

        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((n_cols + 1, n_cols + 1))
            for batch in batches:
                shifted = (
                    batch["vector"].flatten().to_numpy().reshape(-1, n_cols) - shift
                )
                block = np.column_stack([np.ones(len(shifted)), shifted])
                gram += block.T @ block
            yield pa.record_batch({"cell": np.arange(gram.size), "total": gram.ravel()})

        gram_df = vectors_df.mapInArrow(
            compute_partial_gram, "cell bigint, total double"
        )
        cells = (
            gram_df.groupBy("cell")
            .agg(F.sum("total").alias("total"))
            .toArrow()
            .sort_by("cell")
        )
        sums = cells["total"].to_numpy().reshape(n_cols + 1, n_cols + 1)
        raw_moments = sums / sums[0, 0]
        shifted_means = raw_moments[0, 1:]
        covariances = raw_moments[1:, 1:] - np.outer(shifted_means, shifted_means)
        return cls(tuple(inputs), tuple(targets), shift + shifted_means, covariances)

    def fit(self, target: str, penalty: float = 0.0) -> LinearModel:
        """Minimize mean squared error plus ``penalty`` times the squared standardized weights."""
        n_inputs = len(self.inputs)
        target_index = n_inputs + self.targets.index(target)
        variances = np.diag(self.covariances)[:n_inputs]
        scales = np.sqrt(np.where(variances > 0, variances, 1.0))
        correlations = self.covariances[:n_inputs, :n_inputs] / np.outer(scales, scales)
        target_cov = self.covariances[:n_inputs, target_index] / scales
        if penalty:
            std_weights = np.linalg.solve(
                correlations + penalty * np.eye(n_inputs), target_cov
            )
        else:
            std_weights = np.linalg.lstsq(
                correlations, target_cov, _COLLINEARITY_CUTOFF
            )[0]
        weights = np.where(variances > 0, std_weights / scales, 0.0)
        intercept = self.means[target_index] - weights @ self.means[:n_inputs]
        return LinearModel(self.inputs, tuple(weights.tolist()), float(intercept))
