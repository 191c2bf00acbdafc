"""Distributed training and inference for a network with one hidden layer."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from almoner.models.epochs import TrainingSchedule, StepFn, as_matrix, run_epochs
from almoner.models.layers import AdamOptimizer, NetworkShape
from almoner.models.limits import check_model_size
from almoner.storage import working_copy

# Standardized features are clipped to this bound so an outlier cannot cause an extreme prediction.
_MAX_DEVIATIONS = 10


@dataclass(frozen=True)
class Network:
    """A trained network. Each row of ``history`` holds the weights after one epoch."""

    shape: NetworkShape
    history: np.ndarray

    def estimates(self, spark: SparkSession, features: Column, ids: Column) -> Column:
        """Return an array of one prediction per epoch, given feature and token id array columns."""
        shape = self.shape
        history_bc = spark.sparkContext.broadcast(self.history)

        def predict_batch(features: pa.Array, ids: pa.Array) -> pa.Array:
            inputs = _inputs(features, ids)
            epoch_preds = [
                shape.estimate(weights, *inputs) for weights in history_bc.value
            ]
            # Round to float32 to drop low-order digits that vary with a row's batch position.
            values = (
                np.column_stack(epoch_preds).astype(np.float32).astype(float).ravel()
            )
            return pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, len(epoch_preds)), values
            )

        # Marked nondeterministic so Catalyst does not duplicate the UDF for each use of its result.
        return arrow_udf(predict_batch, "array<double>").asNondeterministic()(
            features, ids
        )


def train(
    examples: DataFrame, shape: NetworkShape, schedule: TrainingSchedule
) -> Network:
    """Train a network to predict ``label`` from ``numbers`` and padded ``ids``.

    ``key`` identifies each row. If all labels are equal, the network always predicts that label;
    if there are no rows, it predicts 0.
    """
    check_model_size("the network's history", shape.n_weights * schedule.epochs)
    weights = shape.initial_weights(schedule.random())
    projected_df = examples.selectExpr(
        "xxhash64(key) AS key",
        "CAST(numbers AS array<float>)",
        "ids",
        "double(label) AS label",
    )
    with working_copy(projected_df) as train_df:
        # Decimal sums are exact, so these moments do not depend on partitioning.
        moment_exprs = [
            f"double(avg(CAST(pow(label, {n}) AS decimal(28, 9))))" for n in (1, 2)
        ]
        n_rows, has_variance, mean, mean_square = train_df.selectExpr(
            "count(*)", "min(label) < max(label)", *moment_exprs
        ).first()
        center, scale = _output_scale(shape, mean or 0.0, mean_square or 0.0)
        history = [weights] * schedule.epochs
        if has_variance:
            if shape.is_classifier:
                shape.layers(weights).output_bias[:], center = center, 0.0
            scaled_df = train_df.withColumn(
                "label", ((col("label") - center) / scale).cast("float")
            )
            step_factory = partial(_make_step_fn, shape, schedule.dropout)
            history = list(
                run_epochs(scaled_df, n_rows, step_factory, weights, schedule)
            )

    network = Network(shape, np.array(history))
    for layers in map(shape.layers, network.history):
        layers.output[:] *= scale
        layers.output_bias[:] = layers.output_bias * scale + center
    return network


def _output_scale(
    shape: NetworkShape, mean: float, mean_square: float
) -> tuple[float, float]:
    """Return the label mean and standard deviation, or the log-odds and 1 for a classifier."""
    if not shape.is_classifier:
        return mean, math.sqrt(max(mean_square - mean**2, 0)) or 1.0
    if mean in (0, 1):
        return math.inf if mean else -math.inf, 1.0
    return math.log(mean / (1 - mean)), 1.0


def _make_step_fn(
    shape: NetworkShape,
    dropout: float,
    weights: np.ndarray,
    random: np.random.Generator,
) -> StepFn:
    optimizer = AdamOptimizer(shape, weights, dropout, random)

    def step(batch: pa.RecordBatch, lr: float) -> None:
        optimizer.step(
            *_inputs(batch["numbers"], batch["ids"]), batch["label"].to_numpy(), lr
        )

    return step


def _inputs(features: pa.Array, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return as_matrix(features).clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS), as_matrix(ids)
