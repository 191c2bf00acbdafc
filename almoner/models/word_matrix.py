"""A sparse document-term matrix of missions, multiplied locally within each partition.

Text models need products with the word co-occurrence (Gram) matrix, which is never materialized.
Each pass multiplies by the document-term matrix and then by its transpose, in time linear in the
words of each mission, and only a few vocabulary-sized vectors are sent over the network.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from almoner.models.limits import check_model_size

_MISSIONS_PER_BLOCK = 1_000
_SUMS_PER_TASK = 64

# Multiples of this sum without rounding error, so products do not depend on partitioning.
_QUANTIZATION_STEP = 2.0**-24

# Directions with less than this fraction of their norm outside a basis are treated as dependent.
_RANK_TOLERANCE = 1e-5


@dataclass(frozen=True)
class DocumentTermMatrix:
    """Cached row blocks, each holding its missions' concatenated token ids and their lengths."""

    blocks: RDD

    def gram_times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the Gram matrix by ``vectors``. Its diagonal holds document frequencies."""
        check_model_size("the word vectors", vectors.size, vectors.itemsize)

        def multiply_partition(
            blocks: Iterator[tuple[bytes, bytes]],
        ) -> Iterator[np.ndarray]:
            partial_sum = np.zeros(vectors.shape[::-1])
            for block in blocks:
                ids, lengths = (np.frombuffer(buffer, np.int32) for buffer in block)
                row_indices = np.repeat(np.arange(len(lengths)), lengths)
                for product, vector in zip(partial_sum, vectors.T):
                    row_sums = np.bincount(row_indices, vector[ids])
                    product += np.bincount(ids, row_sums[row_indices], len(vector))
            yield partial_sum.T

        depth = math.ceil(math.log(self.blocks.getNumPartitions() + 1, _SUMS_PER_TASK))
        return self.blocks.mapPartitions(multiply_partition).treeReduce(add, depth)


@contextmanager
def word_matrix(missions: DataFrame) -> Iterator[DocumentTermMatrix]:
    """Yield a cached document-term matrix for rows whose ``ids`` contain no duplicates.

    Lost blocks are recomputed from lineage.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MISSIONS_PER_BLOCK):
                id_lists = batch["ids"].slice(start, _MISSIONS_PER_BLOCK)
                arrays = {
                    "ids": id_lists.flatten(),
                    "lengths": id_lists.value_lengths(),
                }
                yield pa.record_batch(
                    {col: [arrays[col].to_numpy().tobytes()] for col in arrays}
                )

    blocks = (
        missions.select("ids")
        .mapInArrow(pack_blocks, "ids binary, lengths binary")
        .rdd.cache()
    )
    try:
        yield DocumentTermMatrix(blocks)
    finally:
        blocks.unpersist()


def orthonormalize_against(
    vectors: np.ndarray, basis: np.ndarray | None = None
) -> np.ndarray:
    """Orthonormalize ``vectors`` against an orthonormal ``basis``, dropping dependent directions.

    The result is quantized for use with ``gram_times``, so it is only approximately orthonormal.
    """
    residuals = vectors / np.maximum(
        np.linalg.norm(vectors, axis=0), np.finfo(float).tiny
    )
    if basis is not None:
        residuals -= basis @ (basis.T @ residuals)
    u, singular_values, _ = np.linalg.svd(residuals, full_matrices=False)
    return (
        np.round(u[:, singular_values > _RANK_TOLERANCE] / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    )
