"""Linear bag-of-words models for mission text, evaluated as column expressions."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_prepend,
    array_remove,
    exp,
    lit,
)

from almoner import storage
from almoner.functions.literals import nested_lit
from almoner.operators.vocabulary import PADDING_ID, UNKNOWN_ID, Encoder

# No word maps to the padding id, so training reuses it for the constant intercept feature.
INTERCEPT_ID = PADDING_ID

_SUCCESS_MARKER = "_SAVED"
_MODEL_SCHEMA = (
    "tokens array<string>, length int, weights array<double>, intercept double"
)


def active_feature_ids(encoder: Encoder) -> Column:
    """Return the training features for ``mission``: the intercept id and the distinct word ids.

    The unknown id is excluded because it mostly leaks which missions the vocabulary was fit on.
    """
    known_ids = array_remove(array_distinct(encoder.word_ids()), UNKNOWN_ID)
    return array_prepend(known_ids, INTERCEPT_ID)


@dataclass(frozen=True)
class WordModel:
    """A linear model over binary word features, with an intercept and one weight per word id."""

    encoder: Encoder
    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def from_vector(cls, encoder: Encoder, coefficients: np.ndarray) -> "WordModel":
        """Build a model from one coefficient per id, with the intercept at ``INTERCEPT_ID``."""
        weights = coefficients.tolist()
        intercept, weights[INTERCEPT_ID] = weights[INTERCEPT_ID], 0.0
        return cls(encoder, tuple(weights), intercept)

    def predict(self, ids: Column | None = None) -> Column:
        """Score the ``mission`` column, or precomputed word ``ids`` shared by several models."""
        weights = nested_lit(self.weights, "array<double>")
        distinct_ids = array_distinct(self.encoder.word_ids() if ids is None else ids)
        return aggregate(
            distinct_ids,
            lit(self.intercept),
            lambda acc, word_id: acc + weights[word_id],
        )

    def probability(self, ids: Column | None = None) -> Column:
        """Convert the prediction from log-odds to a probability."""
        return 1 / (1 + exp(-self.predict(ids)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its vocabulary as a single-row Parquet table."""
        spark.range(1, numPartitions=1).select(
            nested_lit(self.encoder.tokens, "array<string>").alias("tokens"),
            lit(self.encoder.length).alias("length"),
            nested_lit(self.weights, "array<double>").alias("weights"),
            lit(self.intercept).alias("intercept"),
        ).write.mode("overwrite").parquet(path)
        storage.touch(spark, f"{path}/{_SUCCESS_MARKER}")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return storage.exists(spark, f"{path}/{_SUCCESS_MARKER}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordModel":
        row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        return cls(
            Encoder(tuple(row.tokens), row.length), tuple(row.weights), row.intercept
        )
