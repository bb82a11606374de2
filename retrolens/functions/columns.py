"""Helpers for dynamically named columns and for literals in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier. Concept names may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column named ``name``, treating special characters literally."""
    return col(quoted(name))


def as_double(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(CAST({quoted(name)} AS double), NULL)"


def double_literal(value: float) -> str:
    """Return SQL for a double literal with no loss of precision."""
    return f"CAST('{float(value)!r}' AS double)"


def array_literal(values: Iterable[float], element_type: str = "double") -> Column:
    """Build a constant array, passed to Spark as a single string to avoid per-element JVM calls."""
    joined_values = ",".join(str(value) for value in values)
    return (split(lit(joined_values), ",") if joined_values else array()).cast(
        f"array<{element_type}>"
    )


def isin_integers(name: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for integers as a single SQL expression to avoid per-element JVM calls."""
    in_list = ", ".join(f"{int(value)}L" for value in values)
    return expr(f"{quoted(name)} IN ({in_list})" if in_list else "false")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as settings or coefficients, whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise a ``ValueError`` listing any ``required`` columns that are missing from ``available``."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise ValueError(
            f"{source_name} has no column {', '.join(map(repr, missing))}."
        )


def drop_by_prefix(
    df: DataFrame, prefixes: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Drop the columns that start with one of ``prefixes``, except those in ``keep``. Matching is case-sensitive."""
    selected_columns = [
        name
        for name in df.columns
        if name in keep or not name.startswith(tuple(prefixes))
    ]
    return df.selectExpr(*map(quoted, selected_columns))


def get_numeric_columns(
    df: DataFrame, subset: Sequence[str] | None = None
) -> list[str]:
    """Return the names of the numeric columns."""
    return _get_columns_by_type(df, subset, (NumericType,))


def get_categorical_columns(
    df: DataFrame, subset: Sequence[str] | None = None
) -> list[str]:
    """Return the names of the string and boolean columns."""
    return _get_columns_by_type(df, subset, (StringType, BooleanType))


def _get_columns_by_type(
    df: DataFrame, subset: Sequence[str] | None, types: tuple[type, ...]
) -> list[str]:
    names = df.columns if subset is None else subset
    return [name for name in names if isinstance(df.schema[name].dataType, types)]
