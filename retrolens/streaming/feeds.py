"""Streaming sources that read clinical tables and predictions from Parquet landing folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from retrolens.sources.schemas import get_schema_ddl


@dataclass(frozen=True)
class LandingFolder:
    """``landing["measurement"]`` streams ``<folder>/measurement.parquet/`` with that table's declared schema.

    The layout matches ``ParquetTables``, so a new job first backfills from the table's existing files.
    ``files_per_batch`` limits the size of those initial micro-batches.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def path(self, table: str) -> str:
        """Return the path of the table's landing folder."""
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        reader = self.spark.readStream.schema(get_schema_ddl(table))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path(table))
