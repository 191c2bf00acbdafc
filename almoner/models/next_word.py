"""A count-based language model of mission text whose size does not grow with the row count.

For each lag, Spark counts how often one token follows another at that distance. The previous token
gives the base next-token distribution. Each earlier token multiplies it by its lift over the
unigram probability, with an exponent that halves at each lag. Padding never precedes a word, so
its id also serves as the start-of-sequence marker.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from almoner.models.limits import check_model_size
from almoner.operators.vocabulary import PADDING_ID

# Absolute discount subtracted from each observed count to reserve probability for unseen pairs.
DISCOUNT = 0.75

# Bounds memory use: each position needs a vocabulary-sized row of weights.
POSITIONS_PER_CHUNK = 128


@dataclass(frozen=True)
class NextWordModel:
    """``factors[lag, prev, next]`` weights ``next`` given ``prev`` ``lag + 1`` positions back."""

    factors: np.ndarray

    @classmethod
    def fit(cls, encoded: DataFrame, n_ids: int, depth: int = 2) -> "NextWordModel":
        """Fit on all rows of padded ``ids``, using a context of ``depth`` tokens."""
        if depth < 1:
            raise ValueError("the model must look back at least one id")
        check_model_size("the language model", depth * n_ids**2)
        pairs_df = _explode_positions(encoded, depth).selectExpr(
            "posexplode(recent)", "target_id"
        )
        *indices, n = pairs_df.groupBy(*pairs_df.columns).count().toArrow().columns
        counts = np.zeros((depth, n_ids, n_ids), np.float32)
        counts[tuple(map(np.asarray, indices))] = n

        p_unigram = counts[0].sum(axis=0) + 1
        p_unigram /= p_unigram.sum()
        totals = counts.sum(axis=2, keepdims=True)
        discounted = np.maximum(counts - DISCOUNT, 0)
        backoff_mass = np.where(
            totals > 0, DISCOUNT * (counts > 0).sum(axis=2, keepdims=True), 1
        )
        factors = (
            discounted + backoff_mass.astype(np.float32) * p_unigram
        ) / np.maximum(totals, 1)
        for lag in range(1, depth):
            factors[lag] = (factors[lag] / p_unigram) ** 0.5**lag
        return cls(factors)

    @property
    def depth(self) -> int:
        return len(self.factors)

    def weights(self, context: np.ndarray) -> np.ndarray:
        """Return unnormalized next-token probabilities for rows of context ids, latest id first."""
        weights = self.factors[0][context[:, 0]]
        for lag in range(1, self.depth):
            weights *= self.factors[lag][context[:, lag]]
        return weights

    def after(
        self, ids: np.ndarray, context: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per sequence and return next-token ``weights`` and the new context."""
        if context is None:
            context = np.full((len(ids), self.depth), PADDING_ID)
        context = np.column_stack([ids, context[:, :-1]])
        return self.weights(context), context

    def score(self, encoded: DataFrame) -> DataFrame:
        """Return each position's ``target_id``, ``predicted_id`` and probability ``p_target``."""
        # Broadcast the raw array: unpickling this class would require the package to be installed.
        factors_bc = encoded.sparkSession.sparkContext.broadcast(self.factors)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                context = batch["recent"].flatten().to_numpy().reshape(len(batch), -1)
                targets = batch["target_id"].to_numpy()
                predicted = np.zeros(len(batch), np.int32)
                probs = np.zeros(len(batch))
                for start in range(0, len(batch), POSITIONS_PER_CHUNK):
                    chunk = slice(start, start + POSITIONS_PER_CHUNK)
                    weights = NextWordModel(factors_bc.value).weights(context[chunk])
                    predicted[chunk] = weights.argmax(axis=1)
                    target_weights = weights[np.arange(len(weights)), targets[chunk]]
                    probs[chunk] = target_weights / weights.sum(axis=1)
                scored = batch.append_column("predicted_id", pa.array(predicted))
                yield scored.append_column("p_target", pa.array(probs)).drop_columns(
                    "recent"
                )

        positions_df = _explode_positions(encoded, self.depth)
        score_schema = "predicted_id int, p_target double"
        passthrough_schema = ", ".join(
            map(" ".join, positions_df.drop("recent").dtypes)
        )
        return positions_df.mapInArrow(
            score_batches, f"{passthrough_schema}, {score_schema}"
        )


def _explode_positions(encoded: DataFrame, depth: int) -> DataFrame:
    """Explode to one row per ``pos`` after a word, with ``target_id`` and context ``recent``."""
    context = ", ".join(
        f"coalesce(get(ids, place - {lag}), {PADDING_ID})" for lag in range(depth)
    )
    n_inputs = f"least(size(array_remove(ids, {PADDING_ID})), size(ids) - 1)"
    return (
        encoded.selectExpr(
            "*", f"posexplode(slice(ids, 2, {n_inputs})) AS (place, target)"
        )
        .selectExpr(
            "*",
            "place + 1 AS pos",
            "target AS target_id",
            f"array({context}) AS recent",
        )
        .drop("ids", "place", "target")
    )
