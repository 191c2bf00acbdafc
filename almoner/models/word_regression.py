"""Bag-of-words ridge regression that fits multiple targets and penalties in shared passes.

All fits are solved in one low-dimensional subspace. Each pass over the missions extends it with
the preconditioned residuals of the unconverged fits, so each fit also speeds up the others.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer

from almoner.models.word_matrix import (
    DocumentTermMatrix,
    orthonormalize_against,
    word_matrix,
)
from almoner.models.word_model import INTERCEPT_ID, WordModel, active_feature_ids
from almoner.operators.vocabulary import Encoder
from almoner.reporting import report

TOLERANCE = 1e-3

# The most frequent ids are the most correlated. Seeding a basis vector for each saves passes.
_N_INITIAL_BASIS_IDS = 48


def fit_ridges(
    examples: DataFrame,
    encoder: Encoder,
    trials: Sequence[tuple[str, float]],
    tolerance: float = TOLERANCE,
) -> list[WordModel]:
    """Fit one model per (target, penalty), minimizing MSE plus penalty times squared weights.

    The intercept is not penalized. If there are no examples, all models predict 0.
    """
    targets, penalties = zip(*trials)
    features_df = examples.withColumn("ids", active_feature_ids(encoder))
    # Decimal sums are exact, so the fit does not depend on how the rows are partitioned.
    sum_exprs = [
        F.expr(f"double(sum(CAST({expr} AS decimal(18, 6))))")
        for expr in ("1", *targets)
    ]
    sums_df = (
        features_df.withColumn("id", explode_outer("ids")).groupBy("id").agg(*sum_exprs)
    )
    ids, *columns = sums_df.toDF(*map(str, range(len(sum_exprs) + 1))).toArrow().columns
    doc_counts, *target_sums = (
        np.bincount(ids, column, encoder.n_ids) for column in columns
    )

    is_word = np.arange(encoder.n_ids) != INTERCEPT_ID
    ridge_terms = np.outer(is_word, penalties) * doc_counts[INTERCEPT_ID]
    with word_matrix(features_df) as matrix:
        weights = _solve_ridge_systems(
            matrix, doc_counts, ridge_terms, np.column_stack(target_sums), tolerance
        )
    return [WordModel.from_vector(encoder, column) for column in weights.T]


def _solve_ridge_systems(
    matrix: DocumentTermMatrix,
    gram_diagonal: np.ndarray,
    ridge_terms: np.ndarray,
    rhs: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve the normal equations ``(X.T @ X + diag(ridge)) @ w = b`` for each column of ``rhs``."""
    preconditioner = 1 / np.maximum(gram_diagonal[:, None] + ridge_terms, 1e-12)
    thresholds = tolerance**2 * (preconditioner * rhs**2).sum(axis=0)
    weights, basis = np.zeros(rhs.shape), np.zeros((len(rhs), 0))
    gram_basis, n_passes = basis, 0
    directions = np.hstack(
        [
            np.eye(len(rhs), _N_INITIAL_BASIS_IDS) * gram_diagonal[:, None],
            preconditioner * rhs,
        ]
    )
    while (new_vectors := orthonormalize_against(directions, basis)).size:
        basis, gram_basis = np.hstack([basis, new_vectors]), np.hstack(
            [gram_basis, matrix.gram_times(new_vectors)]
        )
        projected_systems = [
            basis.T @ (gram_basis + ridge[:, None] * basis) for ridge in ridge_terms.T
        ]
        coefficients = np.column_stack(
            list(map(np.linalg.solve, projected_systems, rhs.T @ basis))
        )
        weights = basis @ coefficients
        residuals = rhs - gram_basis @ coefficients - ridge_terms * weights
        directions = (preconditioner * residuals)[
            :, (preconditioner * residuals**2).sum(axis=0) > thresholds
        ]
        n_passes += 1
    report("converged", model="ridge regressions on words", n_steps=n_passes)
    return weights
