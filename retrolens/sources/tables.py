"""Storage-independent access to clinical tables by name. Jobs take a ``Tables`` and never build paths."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from retrolens.functions.columns import quoted, require_columns
from retrolens.sources.schemas import (
    CLINICAL_TABLES,
    OPTIONAL_COLUMNS,
    get_column_types,
    get_schema_ddl,
)
from retrolens.workspace import in_parallel, path_exists


class Tables(ABC):
    """Base class for table sources. ``tables["measurement"]`` returns that table with its declared schema."""

    spark: SparkSession

    @abstractmethod
    def location(self) -> str:
        """Return a description of the storage location that is stable across sessions."""

    @abstractmethod
    def stored(self, table: str) -> DataFrame:
        """Read the raw table with its source schema."""

    def __getitem__(self, table: str) -> DataFrame:
        raw_df = self.stored(table)
        source_columns = _validate_columns(raw_df, table)
        return raw_df.selectExpr(
            *(
                f"CAST({name if name in source_columns else 'NULL'} AS {sql_type}) AS {name}"
                for name, sql_type in get_column_types(table).items()
            )
        )

    def check(self, tables: Iterable[str]) -> None:
        """Fail fast if a table or a required column is missing."""
        in_parallel(lambda table: _validate_columns(self.stored(table), table), tables)

    def create_views(self, tables: Iterable[str] = tuple(CLINICAL_TABLES)) -> None:
        """Register the tables as temp views so that ``spark.sql`` can query them by unqualified name."""
        for table in tables:
            self[table].createOrReplaceTempView(table)


@dataclass(frozen=True)
class ParquetTables(Tables):
    """Tables exported as ``<folder>/<table>.parquet``, each a file or a folder of files."""

    spark: SparkSession
    folder: str
    _checked: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def location(self) -> str:
        return self.folder

    def path(self, table: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table}.parquet"

    def stored(self, table: str) -> DataFrame:
        if not path_exists(self.spark, self.path(table)):
            raise FileNotFoundError(
                f"Table {table!r} is missing: there is no {self.path(table)}."
            )
        return self.spark.read.parquet(self.path(table))

    def __getitem__(self, table: str) -> DataFrame:
        # Validate first: Spark silently reads a declared column as null if the files lack it.
        self.check([table])
        return self.spark.read.schema(get_schema_ddl(table)).parquet(self.path(table))

    def check(self, tables: Iterable[str]) -> None:
        unchecked = [table for table in tables if table not in self._checked]
        super().check(unchecked)
        self._checked.update(unchecked)


@dataclass(frozen=True)
class CatalogTables(Tables):
    """Tables in one schema of the Spark catalog."""

    spark: SparkSession
    schema: str

    def location(self) -> str:
        return f"schema {self.schema}"

    def stored(self, table: str) -> DataFrame:
        qualified_name = f"{quoted(self.schema)}.{quoted(table)}"
        if not self.spark.catalog.tableExists(qualified_name):
            raise FileNotFoundError(
                f"Table {table!r} is missing from schema {self.schema!r}."
            )
        return self.spark.table(qualified_name)


def _validate_columns(df: DataFrame, table: str) -> set[str]:
    source_columns = {name.lower() for name in df.columns}
    require_columns(
        source_columns,
        set(get_column_types(table)) - OPTIONAL_COLUMNS,
        f"Table {table!r}",
    )
    return source_columns
