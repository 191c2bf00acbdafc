"""Generate texts in batches by autoregressive sampling from a language model."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sequence, transform

from almoner.functions import draws
from almoner.models.lstm import Lstm
from almoner.models.next_word import POSITIONS_PER_CHUNK, NextWordModel
from almoner.operators.vocabulary import FIRST_WORD_ID, PADDING_ID, Encoder

LanguageModel = NextWordModel | Lstm


def generate_texts(
    requests: DataFrame, model: LanguageModel, encoder: Encoder, n_words: int, seed: str
) -> DataFrame:
    """Add ``is_known`` and a generated ``mission_text`` that starts with each request's ``word``.

    Special tokens are never sampled, and a text ends early if no word has positive probability.
    An out-of-vocabulary start word gets a null text. The model is broadcast, so nothing is
    shuffled or persisted.
    """
    # Broadcast the fields: a model instance could only be unpickled where the package is installed.
    model_cls, broadcast_params = type(
        model
    ), requests.sparkSession.sparkContext.broadcast(vars(model))

    def generate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), POSITIONS_PER_CHUNK):
                chunk = batch.slice(offset, POSITIONS_PER_CHUNK)
                uniform_samples = (
                    chunk["draws"].flatten().to_numpy().reshape(len(chunk), n_words)
                )
                ids = _generate_batch(
                    model_cls(**broadcast_params.value),
                    chunk["start"].to_numpy(),
                    uniform_samples,
                )
                sequences = pa.ListArray.from_arrays(
                    np.arange(0, ids.size + 1, n_words), ids.ravel()
                )
                yield chunk.select(["request_id", "word"]).append_column(
                    "ids", sequences
                )

    prompts_df = requests.select(
        "request_id", "word", encoder.id_of(col("word")).alias("start")
    )
    steps = sequence(lit(0), lit(n_words - 1))
    known_df = prompts_df.where(col("start") >= FIRST_WORD_ID).withColumn(
        "draws", transform(steps, lambda step: draws.uniform(seed, "request_id", step))
    )
    generated_df = known_df.mapInArrow(
        generate_partition, "request_id bigint, word string, ids array<int>"
    )
    decoded_df = generated_df.select(
        "request_id", "word", encoder.decode("ids").alias("mission_text")
    )
    unknown_df = prompts_df.where(col("start") < FIRST_WORD_ID).drop("start")
    return decoded_df.unionByName(unknown_df, allowMissingColumns=True).selectExpr(
        "request_id", "word", "mission_text IS NOT NULL AS is_known", "mission_text"
    )


def _generate_batch(
    model: LanguageModel, start_ids: np.ndarray, uniform_samples: np.ndarray
) -> np.ndarray:
    """Generate a batch of sequences by inverse CDF sampling, each from its own values in [0, 1)."""
    ids = np.full(uniform_samples.shape, PADDING_ID, np.int32)
    state = None
    ids[:, 0] = start_ids
    for step in range(1, uniform_samples.shape[1]):
        weights, state = model.after(ids[:, step - 1], state)
        cum_weights = weights[:, FIRST_WORD_ID:].cumsum(axis=1, dtype=float)
        exceeds_threshold = (
            cum_weights > uniform_samples[:, [step]] * cum_weights[:, -1:]
        )
        sampled_ids = FIRST_WORD_ID + exceeds_threshold.argmax(axis=1)
        ids[:, step] = np.where(exceeds_threshold[:, -1], sampled_ids, PADDING_ID)
    return ids
