"""Dense word embeddings, in which words with similar co-occurrence patterns lie close together.

Two words co-occur when they appear in the same mission. The embeddings are the leading
eigenvectors of the observed minus expected co-occurrence counts, normalized so that neither the
most frequent nor the rarest words dominate. Subspace iteration computes them in a few passes over
``word_matrix``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_remove, arrow_udf

from almoner.models.limits import check_model_size
from almoner.models.word_matrix import orthonormalize_against, word_matrix
from almoner.operators.vocabulary import (
    FIRST_WORD_ID,
    UNKNOWN_ID,
    UNKNOWN_TOKEN,
    Encoder,
)

N_DIMENSIONS = 32
N_PASSES = 6

_ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class Embedding:
    """An embedding matrix, ``vectors``, with one row per token id of the encoder."""

    encoder: Encoder
    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        missions: DataFrame,
        encoder: Encoder,
        n_dimensions: int = N_DIMENSIONS,
        n_passes: int = N_PASSES,
        seed: int = 0,
    ) -> "Embedding":
        """Fit embeddings on the ``mission`` column of all rows.

        Padding, the unknown id and words with no co-occurrences get zero vectors. Dimensions
        beyond the number of positive eigenvalues are also zero.
        """
        check_model_size("the word vectors", encoder.n_ids * 2 * n_dimensions, 8)
        known_ids = array_remove(array_distinct(encoder.word_ids()), UNKNOWN_ID)
        encoded_df = missions.select(known_ids.alias("ids"))
        exploded_df = encoded_df.selectExpr(
            "explode(ids) AS id", "size(ids) - 1 AS n_others"
        )
        ids, *counts = (
            exploded_df.groupBy("id")
            .agg(F.count("*"), F.sum("n_others"))
            .toArrow()
            .columns
        )
        doc_freq, cooccurrences = (
            np.bincount(ids, count, encoder.n_ids)[:, None] for count in counts
        )
        vectors = np.zeros((encoder.n_ids, n_dimensions))
        if not cooccurrences.any():
            return cls(encoder, vectors)

        smoothed_counts = cooccurrences + cooccurrences.mean()
        random_init = np.random.default_rng(seed).normal(
            size=(encoder.n_ids, 2 * n_dimensions)
        )
        projection = random_init * np.sqrt(cooccurrences)
        with word_matrix(encoded_df) as matrix:
            for _ in range(n_passes):
                basis = orthonormalize_against(projection / smoothed_counts)
                expected = (
                    cooccurrences @ (cooccurrences.T @ basis) / cooccurrences.sum()
                )
                projection = matrix.gram_times(basis) - doc_freq * basis - expected

        whitening = np.linalg.inv(
            np.linalg.cholesky(basis.T @ (smoothed_counts * basis))
        ).T
        eigenvalues, eigenvectors = np.linalg.eigh(
            whitening.T @ basis.T @ projection @ whitening
        )
        top_indices = np.flatnonzero(eigenvalues > 0)[::-1][:n_dimensions]
        components = (
            projection
            @ whitening
            @ eigenvectors[:, top_indices]
            / smoothed_counts
            * np.sqrt(smoothed_counts.sum())
        )
        vectors[:, : len(top_indices)] = components
        return cls(encoder, vectors)

    def words(self, spark: SparkSession) -> DataFrame:
        """Return each ``token_id`` with its ``token`` and ``vector``. Padding is the empty token."""
        tokens = ["", UNKNOWN_TOKEN, *self.encoder.tokens]
        ids = np.arange(len(tokens), dtype=np.int32)
        columns = {
            "token_id": ids,
            "token": tokens,
            "vector": _to_list_array(self.vectors),
        }
        return spark.createDataFrame(pa.table(columns))

    def pooled(self, spark: SparkSession, text: Column | str = "mission") -> Column:
        """Mean-pool the embeddings over all positions of a text, including padding."""
        broadcast_vectors = spark.sparkContext.broadcast(self.vectors)
        length = self.encoder.length

        def mean(encoded: pa.Array) -> pa.Array:
            ids_by_position = encoded.flatten().to_numpy().reshape(-1, length).T
            return _to_list_array(
                sum(broadcast_vectors.value[ids] for ids in ids_by_position) / length
            )

        return arrow_udf(mean, "array<double>")(self.encoder.encode(text))

    def neighbours(self, spark: SparkSession, k: int) -> DataFrame:
        """Return the ``k`` nearest neighbours by cosine ``similarity`` of each nonzero word vector.

        Each task compares one partition of the words against the whole vocabulary. Ties are broken
        in favour of the more frequent word.
        """
        norms = np.linalg.norm(self.vectors, axis=1)
        nonzero_ids = np.flatnonzero(norms)
        tokens = pa.array(self.encoder.tokens, pa.string()).take(
            nonzero_ids - FIRST_WORD_ID
        )
        broadcast_vectors = spark.sparkContext.broadcast(
            self.vectors[nonzero_ids] / norms[nonzero_ids, None]
        )
        k = min(k, len(nonzero_ids) - 1)

        def find_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, len(batch), _ROWS_PER_CHUNK):
                    query_indices = (
                        batch["id"].slice(offset, _ROWS_PER_CHUNK).to_numpy()
                    )
                    similarities = (
                        broadcast_vectors.value[query_indices]
                        @ broadcast_vectors.value.T
                    )
                    similarities[np.arange(len(query_indices)), query_indices] = -np.inf
                    top_k = np.argsort(-similarities, kind="stable")[:, :k]
                    yield pa.record_batch(
                        {
                            "token": tokens.take(np.repeat(query_indices, k)),
                            "rank": np.tile(
                                np.arange(1, k + 1, dtype=np.int32), len(query_indices)
                            ),
                            "neighbour": tokens.take(top_k.ravel()),
                            "similarity": np.take_along_axis(
                                similarities, top_k, 1
                            ).ravel(),
                        }
                    )

        return spark.range(len(nonzero_ids)).mapInArrow(
            find_nearest, "token string, rank int, neighbour string, similarity double"
        )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
