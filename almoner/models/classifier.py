"""Predict binary flags from mission text with class-weighted logistic regression.

``examples`` has one row per organization, with its ``mission``, its flags and a ``split``.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, col, inline

from almoner.functions.literals import nested_lit
from almoner.models.descent import Measured, minimize
from almoner.models.word_model import INTERCEPT_ID, WordModel, active_feature_ids
from almoner.operators import labels
from almoner.operators.vocabulary import Encoder
from almoner.reporting import report
from almoner.session import run_concurrently

VOCAB_SIZE = 3_000
SEQUENCE_LENGTH = 100

EPOCHS = 5
REG_PARAM = 0.01


@dataclass(frozen=True)
class TrainingSpec:
    """The flag to train on and the epoch at which to snapshot its model."""

    category: str
    epoch: int = EPOCHS


def specs_per_epoch(flag: str) -> list[TrainingSpec]:
    """Return one training spec per epoch for a flag."""
    return [TrainingSpec(flag, epoch) for epoch in range(1, EPOCHS + 1)]


def fit_encoder(
    examples: DataFrame, n_ids: int = VOCAB_SIZE, length: int = SEQUENCE_LENGTH
) -> Encoder:
    """Fit the classifiers' vocabulary, excluding the test split."""
    return Encoder.fit(examples.where("split != 'test'"), n_ids, length)


def train(
    examples: DataFrame,
    specs: Sequence[TrainingSpec],
    n_ids: int = VOCAB_SIZE,
    length: int = SEQUENCE_LENGTH,
    steps_per_epoch: int | None = None,
) -> dict[TrainingSpec, WordModel]:
    """Fit one model per spec on the "train" split, using balanced class weights.

    Each flag is trained once, to convergence, and all flags share the same passes over the data.
    An epoch is ``steps_per_epoch`` optimizer steps, by default exactly a fifth of the run.

    A flag with only one class is always predicted as that class, or as 0 if there are no rows.
    """
    flags = list(dict.fromkeys(spec.category for spec in specs))
    train_df = examples.where("split = 'train'")
    encoder, class_stats = run_concurrently(
        examples.sparkSession,
        lambda: fit_encoder(examples, n_ids, length),
        labels.with_class_weights(labels.count_classes(train_df, flags)).collect,
    )
    for row in class_stats:
        report("class weights", **row.asDict())
    class_counts = {
        row.category: (row.n_negative, row.n_positive) for row in class_stats
    }
    histories = _train_classifiers(
        train_df,
        encoder,
        {flag: counts for flag, counts in class_counts.items() if all(counts)},
    )

    def build_model(spec: TrainingSpec) -> WordModel:
        if not (history := histories.get(spec.category)):
            intercept = math.inf if class_counts[spec.category][1] else -math.inf
            return WordModel(encoder, (0.0,) * encoder.n_ids, intercept)
        n_steps = len(history) - 1
        epoch_steps = steps_per_epoch or n_steps // EPOCHS
        _, weights = history[min(spec.epoch * epoch_steps, n_steps)]
        return WordModel.from_vector(encoder, weights)

    return {spec: build_model(spec) for spec in specs}


def _train_classifiers(
    train_df: DataFrame, encoder: Encoder, class_counts: Mapping[str, tuple[int, int]]
) -> dict[str, list[Measured]]:
    """Return each flag's training history. Each pass is a treeReduce over cached Arrow batches."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stream = (
                batch.schema.serialize().to_pybytes() + batch.serialize().to_pybytes()
            )
            yield pa.record_batch({"stream": [stream]})

    def evaluate(weights_by_flag: dict[str, np.ndarray]) -> dict[str, Measured]:
        def evaluate_block(block: tuple[bytes]) -> np.ndarray:
            batch = pa.ipc.open_stream(block[0]).read_next_batch()
            return np.array(
                [
                    _log_loss_and_gradient(
                        batch, flag, weights_by_flag[flag], class_counts[flag]
                    )
                    for flag in weights_by_flag
                ]
            )

        results = {}
        for (flag, weights), total in zip(
            weights_by_flag.items(), blocks.map(evaluate_block).treeReduce(add)
        ):
            word_weights = weights * (np.arange(len(weights)) != INTERCEPT_ID)
            loss = total[-1] + REG_PARAM / 2 * word_weights @ word_weights
            results[flag] = loss, total[:-1] + REG_PARAM * word_weights
        return results

    features_df = train_df.select(
        active_feature_ids(encoder).alias("ids"), *class_counts
    )
    blocks = features_df.mapInArrow(serialize, "stream binary").rdd.cache()
    try:
        initial_weights = {flag: np.zeros(encoder.n_ids) for flag in class_counts}
        histories = minimize(evaluate, initial_weights, n_rounds=EPOCHS)
    finally:
        blocks.unpersist()
    for flag, history in histories.items():
        report(
            "converged",
            model=flag,
            n_steps=len(history) - 1,
            loss=float(history[-1][0]),
        )
    return histories


def _log_loss_and_gradient(
    batch: pa.RecordBatch, flag: str, weights: np.ndarray, class_counts: tuple[int, int]
) -> np.ndarray:
    """Return a batch's contribution to the balanced log loss gradient, with its loss appended."""
    ids = batch["ids"].flatten().to_numpy()
    lengths = batch["ids"].value_lengths().to_numpy()
    actual = batch[flag].to_numpy()
    sample_weights = 0.5 / np.array(class_counts)[actual]
    log_odds = np.add.reduceat(weights[ids], np.cumsum(lengths) - lengths)
    losses = np.logaddexp(0, log_odds) - actual * log_odds
    error = np.exp(-np.logaddexp(0, -log_odds)) - actual
    gradient = np.bincount(
        ids, np.repeat(sample_weights * error, lengths), len(weights)
    )
    return np.append(gradient, sample_weights @ losses)


def score(examples: DataFrame, models: Mapping[TrainingSpec, WordModel]) -> DataFrame:
    """Return one row per example and model, with ``category``, ``epoch``, ``actual`` and ``pred``.

    The models must come from a single ``train`` call, so that each mission is encoded only once.
    """
    (encoder,) = {model.encoder for model in models.values()}
    predictions = arrays_zip(
        nested_lit([spec.category for spec in models], "array<string>"),
        nested_lit([spec.epoch for spec in models], "array<int>"),
        array(*(spec.category for spec in models)),
        array(*(model.probability(col("ids")) for model in models.values())),
    )
    prediction_cols = inline(predictions).alias("category", "epoch", "actual", "pred")
    return examples.withColumn("ids", encoder.word_ids()).select(
        "ein", "split", prediction_cols
    )
