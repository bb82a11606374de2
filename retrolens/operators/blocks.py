"""Pack rows into NumPy blocks for iterative training algorithms.

The rows are converted once into a DataFrame with one serialized block per Arrow batch. Each iteration
then sums a statistic over the cached blocks. As in MLlib, the blocks are cached as an RDD, because a
DataFrame would incur query planning on every iteration.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

Block = TypeVar("Block")
Columns = tuple[np.ndarray, ...]

_MAX_ROWS_PER_PARTITION = 250_000
_CODEC = "zstd"


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert a numeric Arrow array to a vector, or an array of equal-length lists to a matrix."""
    if pa.types.is_list(values.type):
        return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
    return values.to_numpy(zero_copy_only=False)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def take_unchecked(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the elements of the flattened ``array`` at ``indices``.

    The indices must be valid: bounds checking is skipped, which halves the run time.
    """
    return array.take(indices, mode="wrap")


def estimate_num_partitions(
    df: DataFrame, row_count: int, min_rows_per_task: int, cores: int | None = None
) -> int:
    """Return a partition count that fits in memory and uses all ``cores``, unless tasks would be too small."""
    cores = cores or df.sparkSession.sparkContext.defaultParallelism
    parallelism = min(cores, math.ceil(row_count / min_rows_per_task))
    return max(1, parallelism, math.ceil(row_count / _MAX_ROWS_PER_PARTITION))


def pack_blocks(df: DataFrame) -> DataFrame:
    """Serialize each Arrow batch of ``df`` into one row holding all its columns as NumPy arrays.

    Flags and counts stored as doubles are mostly zero bytes, so compressing a block is much cheaper
    than transferring it uncompressed.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                [[_serialize_block(tuple(map(as_numpy, batch.columns)))]], ["block"]
            )

    return df.mapInArrow(pack_batches, "block binary")


def _serialize_block(columns: Columns) -> bytes:
    return pa.compress(pickle.dumps(columns), _CODEC, asbytes=True)


def _deserialize_block(block: bytes | pa.Buffer) -> Columns:
    return pickle.loads(pa.input_stream(pa.py_buffer(block), _CODEC).read())


def map_blocks(
    packed_df: DataFrame, func: Callable[..., Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the columns of each block and return the NumPy columns it yields as a DataFrame."""
    column_names = [field.split()[0] for field in schema.split(",")]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch["block"]):
            for columns in func(*_deserialize_block(block.as_buffer())):
                yield pa.record_batch(
                    [to_list_array(col) if col.ndim > 1 else col for col in columns],
                    column_names,
                )

    return packed_df.mapInArrow(map_batches, schema)


@contextmanager
def cached_blocks(
    packed_df: DataFrame,
    preprocess: Callable[[Iterable[Columns]], Iterable[Block]] = iter,
) -> Iterator[RDD[Block]]:
    """Persist the deserialized blocks for the duration of the context, applying ``preprocess`` per partition first."""
    blocks = packed_df.rdd.map(lambda row: _deserialize_block(row.block)).mapPartitions(
        preprocess
    )
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def sum_over(
    blocks: RDD[Block], statistic: Callable[[Block], np.ndarray]
) -> np.ndarray:
    """Sum ``statistic`` over all blocks, using a multi-level tree reduction when there are many partitions."""
    depth = 1 + blocks.getNumPartitions().bit_length() // 6
    return blocks.map(statistic).treeReduce(np.add, depth)
