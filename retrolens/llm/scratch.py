"""Intermediate storage for iterative model fitting: temporary tables and compressed array serialisation."""

from __future__ import annotations

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from retrolens.llm.frames import shuffles_released
from retrolens.workspace import make_temp_path

# Per-array header: dtype code, element count and compressed size in bytes.
_HEADER_FORMAT = "<3sqq"


class ScratchTables:
    """Manage temporary Parquet tables, each in its own directory, deleted on ``drop`` or when the context exits.

    Checkpoints are only cleaned up on garbage collection, so they could accumulate across iterations.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark, self._prefix = spark, prefix
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to shared storage, release its shuffle files and return the written table."""
        path = make_temp_path(self._spark, self._prefix)
        with shuffles_released(self._spark):
            df.write.parquet(path, mode="errorifexists", compression="zstd")
        table = self._spark.read.schema(df.schema).parquet(path)
        self._folders[table] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables previously returned by ``store``."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(table))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )


def pack_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Losslessly compress 1-D numeric arrays, grouping bytes by significance (byte shuffle) for a better ratio."""
    chunks = []
    for array in arrays:
        byte_planes = (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        )
        compressed = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
        chunks += [
            struct.pack(
                _HEADER_FORMAT, array.dtype.str.encode(), len(array), len(compressed)
            ),
            compressed,
        ]
    return b"".join(chunks)


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialise the arrays written by ``pack_arrays``."""
    arrays, reader = [], pa.BufferReader(packed)
    while header := reader.read(struct.calcsize(_HEADER_FORMAT)):
        dtype_code, length, compressed_size = struct.unpack(_HEADER_FORMAT, header)
        dtype = np.dtype(dtype_code.decode())
        byte_planes = np.frombuffer(
            pa.decompress(
                reader.read(compressed_size), length * dtype.itemsize, "zstd"
            ),
            np.uint8,
        )
        arrays.append(
            byte_planes.reshape(dtype.itemsize, length).T.flatten().view(dtype)
        )
    return arrays
