"""Run user-supplied SQL against the clinical tables of a given schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from retrolens.functions.columns import quoted
from retrolens.sources.stores import CatalogStore
from retrolens.workspace import checkpoint


def query_schema(spark: SparkSession, schema: str, statement: str) -> DataFrame:
    """Run a query, resolving unqualified table names case-insensitively against ``schema``.

    Qualified names keep their schema. The query runs in an isolated session with the caller's settings, so it neither
    depends on nor changes the caller's temp views and current schema. Raises ValueError for an unknown table or column.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    try:
        session.catalog.setCurrentDatabase(quoted(schema))
        return session.sql(statement)
    except AnalysisException as error:
        raise ValueError(
            f"The statement cannot run on schema {schema!r}: {error}"
        ) from error


def store_query(
    schema: str, statement: str, store: CatalogStore, table: str
) -> DataFrame:
    """Overwrite ``table`` in the result schema with the output of ``query_schema``, creating the schema if missing.

    The result is checkpointed first, so the statement may read the table that it overwrites.
    """
    result_df = checkpoint(query_schema(store.spark, schema, statement))
    store.prepare()
    store.replace(table, result_df)
    return store.read(table)
