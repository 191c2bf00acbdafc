"""Distributed mini-batch gradient descent with model averaging, one full data pass per epoch.

Each epoch reshuffles the rows into shards. Every shard starts from the same weights and trains on
its rows in mini-batches, and the resulting weights are averaged. The number of shards and the
steps per shard both grow with the square root of the row count. Sharding, row order and dropout
depend only on the seed and the row keys, so they are deterministic across retries and clusters.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from almoner.errors import CountMismatchError
from almoner.reporting import report

# Each shard runs roughly this many steps times the number of shards.
_MIN_STEPS_PER_SHARD = 8

# Above this many steps per shard in an epoch, the learning rate scales with 1 / sqrt(steps).
_FULL_STEPS = 200

# A step function takes a mini-batch and a learning rate, and updates in place the weights that
# were passed to its factory.
StepFn = Callable[[pa.RecordBatch, float], None]
StepFnFactory = Callable[[np.ndarray, np.random.Generator], StepFn]


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters. The learning rate decays linearly from ``rate`` over the epochs."""

    epochs: int
    batch_size: int
    dropout: float
    seed: int = 0
    rate: float = 0.005

    def __post_init__(self) -> None:
        if self.epochs < 1 or self.batch_size < 1 or not 0 <= self.dropout < 1:
            raise ValueError(
                "training needs an epoch, a batch size and a dropout below 1"
            )

    def random(self, *stream_ids: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, *stream_ids])


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def run_epochs(
    df: DataFrame,
    n_rows: int,
    stepper: StepFnFactory,
    weights: np.ndarray,
    schedule: TrainingSchedule,
) -> Iterator[np.ndarray]:
    """Yield the float32 weights after each epoch over materialized rows with a unique ``key``.

    Averaging is split into parts so that each task receives only one model's worth of weights.
    """
    n_batches = n_rows / schedule.batch_size
    n_shards = math.ceil(math.sqrt(n_batches / _MIN_STEPS_PER_SHARD))
    initial_rate = schedule.rate / math.sqrt(max(n_batches / n_shards / _FULL_STEPS, 1))
    for epoch in range(1, schedule.epochs + 1):
        hashed_df = df.withColumn(
            "draw", xxhash64(lit(schedule.seed), lit(epoch), "key")
        )
        sharded_df = hashed_df.withColumn(
            "shard", pmod("draw", lit(n_shards)).cast("int")
        )
        shuffled_df = sharded_df.repartitionById(
            n_shards, "shard"
        ).sortWithinPartitions("draw")

        broadcast_weights = df.sparkSession.sparkContext.broadcast(weights)
        rate = initial_rate * (1 - (epoch - 1) / schedule.epochs)
        parts_df = shuffled_df.mapInArrow(
            partial(
                _train_shard,
                stepper,
                broadcast_weights,
                schedule,
                epoch,
                rate,
                n_shards,
            ),
            "part bigint, shard bigint, n_rows bigint, weights binary",
        )
        averaged_df = parts_df.groupBy("part").applyInArrow(
            _average_weights, parts_df.drop("shard").schema
        )
        result = averaged_df.toArrow().sort_by("part")
        broadcast_weights.destroy()

        if (n_seen := result["n_rows"][0].as_py()) != n_rows:
            raise CountMismatchError(f"epoch {epoch} saw {n_seen} of {n_rows} rows")
        report("trained an epoch", epoch=epoch, n_rows=n_seen, n_shards=n_shards)
        weights = np.frombuffer(b"".join(result["weights"].to_pylist()), np.float32)
        yield weights


def _train_shard(
    stepper: StepFnFactory,
    start: Broadcast,
    schedule: TrainingSchedule,
    epoch: int,
    rate: float,
    n_parts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield the final weights, split into ``n_parts`` parts."""
    weights = start.value.copy()
    step_fn = None
    n_rows = 0
    for batch in _mini_batches(batches, schedule.batch_size):
        if not step_fn:
            shard = batch["shard"][0].as_py()
            step_fn = stepper(weights, schedule.random(epoch, shard))
        step_fn(batch, rate)
        n_rows += len(batch)
    if step_fn:
        parts = [part.tobytes() for part in np.array_split(weights, n_parts)]
        shard_metadata = {"shard": [shard] * n_parts, "n_rows": [n_rows] * n_parts}
        yield pa.record_batch(
            {"part": range(n_parts)} | shard_metadata | {"weights": parts}
        )


def _average_weights(versions: pa.Table) -> pa.Table:
    """Average one part of the weights across shards, weighted by each shard's row count."""
    sorted_table = versions.sort_by("shard")
    n_rows = sorted_table["n_rows"].to_numpy()
    shard_weights = [
        np.frombuffer(part, np.float32) for part in sorted_table["weights"].to_pylist()
    ]
    mean = (
        np.average(shard_weights, axis=0, weights=n_rows).astype(np.float32).tobytes()
    )
    return pa.table(
        {"part": sorted_table["part"][:1], "n_rows": [n_rows.sum()], "weights": [mean]}
    )


def _mini_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into mini-batches of ``batch_size``. Only the last may be smaller."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        n_full = len(rows) - len(rows) % batch_size
        yield from (
            rows.slice(offset, batch_size) for offset in range(0, n_full, batch_size)
        )
        remainder = [rows.slice(n_full)]
    yield from filter(len, remainder)
