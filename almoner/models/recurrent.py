"""Distributed training and scoring for an LSTM language model of mission text.

Model size depends on the vocabulary and layer sizes rather than the row count, yet any earlier
token can influence the next one. Training shuffles the encoded missions once per epoch; scoring
needs no shuffle.
"""

from collections import deque
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from almoner.models.epochs import TrainingSchedule, StepFn, as_matrix, run_epochs
from almoner.models.limits import check_model_size
from almoner.models.lstm import Lstm, LstmShape, initial_weights
from almoner.models.next_word import POSITIONS_PER_CHUNK
from almoner.operators.vocabulary import PADDING_ID
from almoner.storage import working_copy

N_DIMENSIONS = 64
N_UNITS = 128
LEARNING_RATE = 0.02

# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SCALE_MEMORY = 0.8, 0.99

# Well above the gradients of tokens absent from a batch, which would otherwise get full updates.
_ADAM_EPSILON = 1e-4

_SCORES_SCHEMA = "array<struct<target_id: int, predicted_id: int, p_target: double>>"


def train(
    encoded: DataFrame, sizes: LstmShape, schedule: TrainingSchedule
) -> np.ndarray:
    """Train next-token prediction on padded ``ids`` and return the final weights.

    ``key`` identifies each row. With no training tokens, the model predicts a uniform distribution.
    """
    check_model_size("the recurrent model", sizes.n_weights, bytes_each=8)
    if schedule.dropout:
        raise ValueError("the recurrent model is trained without dropout")
    with working_copy(encoded.selectExpr("xxhash64(key) AS key", "ids")) as df:
        targets_df = df.selectExpr(
            f"explode(slice(ids, 2, size(array_remove(ids, {PADDING_ID}))))"
        )
        ids, counts = targets_df.groupBy("col").count().toArrow().columns
        weights = initial_weights(
            sizes, np.bincount(ids, counts, sizes.n_ids), schedule.random()
        )
        if not len(ids):
            return weights
        history = run_epochs(
            df, df.count(), partial(_make_step_fn, sizes), weights, schedule
        )
        return deque(history, maxlen=1).pop()


def _make_step_fn(
    sizes: LstmShape, weights: np.ndarray, _: np.random.Generator
) -> StepFn:
    grads, avg, avg_sq, scratch = np.zeros((4, len(weights)), weights.dtype)
    model = Lstm.within(weights, sizes)
    step_counter = count(1)

    def update_moment(
        moment: np.ndarray, value: np.ndarray, decay: float, step_num: int
    ) -> None:
        delta = np.subtract(value, moment, out=scratch)
        delta *= (1 - decay) / (1 - decay**step_num)
        moment += delta

    def step(batch: pa.RecordBatch, lr: float) -> None:
        grads[:], step_num = 0, next(step_counter)
        model.back_propagate(as_matrix(batch["ids"]), Lstm.within(grads, sizes))
        update_moment(avg, grads, _MOMENTUM, step_num)
        update_moment(avg_sq, np.square(grads, out=grads), _SCALE_MEMORY, step_num)
        denominator = np.add(np.sqrt(avg_sq, out=scratch), _ADAM_EPSILON, out=scratch)
        weights[:] -= np.divide(np.multiply(avg, lr, out=grads), denominator, out=grads)

    return step


def score(encoded: DataFrame, model: Lstm) -> DataFrame:
    """Explode ``ids`` into one scored row per ``pos`` that follows a word.

    Each row has the ``target_id``, the ``predicted_id`` and the target's probability ``p_target``.
    """
    # Broadcast the raw arrays: unpickling the class would require the package to be installed.
    weights_bc = encoded.sparkSession.sparkContext.broadcast(vars(model))

    def predict(sequences: pa.Array) -> pa.Array:
        ids = as_matrix(sequences)
        # Sort so that sequences with a common prefix land in the same chunk.
        order = np.lexsort(ids.T[::-1])
        chunks = np.split(
            ids[order], range(POSITIONS_PER_CHUNK, len(ids), POSITIONS_PER_CHUNK)
        )
        results = zip(*map(Lstm(**weights_bc.value).judge, chunks))
        predicted, probs = (np.vstack(arrays)[order.argsort()] for arrays in results)
        has_token = ids[:, :-1] != PADDING_ID
        scores = {
            "target_id": ids[:, 1:][has_token],
            "predicted_id": predicted[has_token],
            # Round to float32 to drop low-order digits that vary with a row's batch position.
            "p_target": probs[has_token].astype(np.float32).astype(float),
        }
        offsets = np.append(0, has_token.sum(axis=1).cumsum())
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(scores).to_struct_array()
        )

    # Marked nondeterministic so Catalyst does not duplicate the UDF into a filter on its result.
    scored_df = encoded.withColumn(
        "ids", arrow_udf(predict, _SCORES_SCHEMA).asNondeterministic()("ids")
    )
    return (
        scored_df.selectExpr("*", "posexplode(ids) AS (place, found)")
        .selectExpr("*", "place + 1 AS pos", "found.*")
        .drop("ids", "place", "found")
    )
