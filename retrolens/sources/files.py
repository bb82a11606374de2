"""Read and write the files exchanged between a study's jobs: datasets, rankings and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, monotonically_increasing_id
from pyspark.sql.types import StructType

from retrolens.functions.columns import column, drop_by_prefix, require_columns
from retrolens.workspace import path_exists

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multi-line CSV files are not splittable across tasks, so cap the number of rows per file.
_ROWS_PER_CSV_FILE = 1_000_000

MAX_RANKED_FEATURES = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header, overwriting any existing output."""
    writer = df.write.option("maxRecordsPerFile", _ROWS_PER_CSV_FILE)
    writer.csv(path, mode="overwrite", lineSep="\n", **_CSV_DIALECT)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``, failing on any header or value that does not match ``schema``."""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        lineSep="\n",
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_DIALECT,
    )


def write_report(report_df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write a small table (one row per model, parameter set or feature) as a single CSV or JSON part file."""
    single_partition_df = report_df.repartition(1)
    if order_by:
        single_partition_df = single_partition_df.sortWithinPartitions(*order_by)
    if path.endswith(".json"):
        single_partition_df.write.json(path, mode="overwrite", ignoreNullFields=False)
    else:
        write_csv(single_partition_df, path)


def write_dataset(df: DataFrame, path: str) -> None:
    """Write Parquet if ``path`` ends in ``.parquet`` and CSV otherwise, overwriting any existing dataset."""
    if _is_parquet(path):
        df.write.parquet(path, mode="overwrite")
    else:
        write_csv(df, path)


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    label: str | None = "label",
    drop_prefixes: Sequence[str] = (),
) -> DataFrame:
    """Read a labelled dataset from Parquet or CSV. Without ``schema``, CSV schema inference takes an extra pass."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"There is no dataset at {path}.")
    if _is_parquet(path):
        raw_df = spark.read.parquet(path)
        df = spark.read.schema(schema).parquet(path) if schema else raw_df
    else:
        raw_df = spark.read.csv(
            path, inferSchema=not schema, multiLine=True, **_CSV_DIALECT
        )
        df = read_csv(spark, path, schema) if schema else raw_df
    required_cols = [label] if label else []
    require_columns(
        set(raw_df.columns) & set(df.columns), required_cols, f"The dataset at {path}"
    )
    return drop_by_prefix(df, drop_prefixes, keep=required_cols)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_ranking(spark: SparkSession, path: str) -> list[str]:
    """Read distinct, non-blank feature names in file order from the ``feature`` column, or else the first column."""
    ranking_df = spark.read.csv(path, multiLine=True, **_CSV_DIALECT)
    feature_col = column(
        "feature" if "feature" in ranking_df.columns else ranking_df.columns[0]
    )
    # A multi-line CSV file is never split, so the generated ids follow row order within each file.
    rows = ranking_df.select(
        input_file_name(), monotonically_increasing_id(), feature_col
    ).take(MAX_RANKED_FEATURES + 1)
    if len(rows) > MAX_RANKED_FEATURES:
        raise ValueError(
            f"{path} has over {MAX_RANKED_FEATURES} lines; is it a ranking of features?"
        )
    names = (name for _, _, name in sorted(rows))
    return list(
        dict.fromkeys(name for name in names if name and name.strip() and name != "nan")
    )
