"""Load exported clinical tables into a source schema and report row counts and key integrity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count, expr, shiftright

from retrolens.functions.columns import create_local_df, quoted
from retrolens.sources.schemas import CLINICAL_TABLES, get_column_types, get_id_column
from retrolens.sources.stores import CatalogStore
from retrolens.sources.tables import CatalogTables, ParquetTables, Tables
from retrolens.workspace import in_parallel


def load_tables(
    source: Tables, store: CatalogStore, names: Sequence[str] = tuple(CLINICAL_TABLES)
) -> CatalogTables:
    """Copy the tables unchanged, overwriting existing or partial copies. Nothing is written if any is missing."""
    source.check(names)
    store.prepare()
    in_parallel(lambda name: store.replace(name, source[name]), names)
    return CatalogTables(store.spark, store.schema)


def register_external_tables(
    source: ParquetTables, store: CatalogStore, names: Sequence[str]
) -> CatalogTables:
    """Register Parquet exports as external tables without copying data. The tables must not already exist."""
    source.check(names)
    store.prepare()
    for name in names:
        qualified_name = f"{quoted(store.schema)}.{name}"
        store.spark.catalog.createTable(
            qualified_name, source.path(name), "parquet", source[name].schema
        )
    return CatalogTables(store.spark, store.schema)


def build_load_report(
    tables: Tables, names: Sequence[str] = tuple(CLINICAL_TABLES)
) -> DataFrame:
    """Return ``row_count``, ``distinct_ids`` and ``unknown_person_rows`` (no match in ``person``) per table."""
    row_keys = reduce(
        DataFrame.union, (_select_row_keys(tables, name) for name in names)
    )
    # Pack IDs into 64-bit bitmaps so that consecutive IDs add very little shuffle data.
    id_counts = (
        row_keys.groupBy("table_name", shiftright("row_id", 6))
        .agg(
            count("*").alias("rows"),
            expr("bit_or(shiftleft(1L, int(row_id & 63))) AS bits"),
        )
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(bit_count("bits")).alias("distinct_ids"),
        )
    )
    orphan_counts = (
        row_keys.filter("person_id IS NOT NULL")
        .groupBy("table_name", "person_id")
        .count()
        .join(tables["person"], "person_id", "left_anti")
        .groupBy("table_name")
        .agg(F.sum("count").alias("unknown_person_rows"))
    )
    names_df = create_local_df(
        tables.spark, [(name,) for name in names], "table_name string"
    )
    return (
        names_df.join(id_counts, "table_name", "left")
        .join(orphan_counts, "table_name", "left")
        .fillna(0)
    )


def _select_row_keys(tables: Tables, name: str) -> DataFrame:
    person_id_expr = (
        "person_id"
        if "person_id" in get_column_types(name)
        else "CAST(NULL AS bigint) AS person_id"
    )
    return tables[name].selectExpr(
        f"'{name}' AS table_name", f"{get_id_column(name)} AS row_id", person_id_expr
    )
