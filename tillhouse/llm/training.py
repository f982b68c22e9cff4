"""Shared helpers for models trained in NumPy: vector summation across partitions, and softmax."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import Ragged

_BLOCK_SIZE = 1 << 10
_BLOCK_SCHEMA = "block long, values binary"


def sum_partition_vectors(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply ``compute`` to each partition and sum the resulting vectors of length ``size``.

    The vectors are split into blocks and summed on the executors, so the driver collects only one vector regardless
    of the number of tasks. All-zero blocks are not sent.
    """
    n_blocks = -(-size // _BLOCK_SIZE)

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros((n_blocks, _BLOCK_SIZE), dtype)
        vector.ravel()[:size] = compute(batches).ravel()
        return emit_nonzero_blocks(vector)

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((n_blocks, _BLOCK_SIZE))
        for batch in batches:
            for block, values in zip(
                batch["block"].to_numpy(), Ragged.of(batch["values"], dtype).rows()
            ):
                total[block] += values
        return total.astype(dtype)

    def emit_nonzero_blocks(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(nonzero := np.flatnonzero(vector.any(axis=1))):
            yield pa.record_batch(
                {
                    "block": nonzero,
                    "values": [vector[block].tobytes() for block in nonzero],
                }
            )

    shuffled = df.mapInArrow(compute_blocks, _BLOCK_SCHEMA).repartition("block")
    summed = shuffled.mapInArrow(
        lambda batches: emit_nonzero_blocks(sum_blocks(batches)), _BLOCK_SCHEMA
    )
    return sum_blocks(summed.toArrow().to_batches()).ravel()[:size]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    probs = np.exp(logits - logits.max(axis=-1, keepdims=True))
    probs /= probs.sum(axis=-1, keepdims=True)
    return probs
