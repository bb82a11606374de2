"""Helpers for building small test tables and comparing results. All patients and their records are synthetic."""

import datetime
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from retrolens.functions.columns import create_local_df
from retrolens.sources.schemas import get_column_types, get_id_column, get_schema_ddl
from retrolens.sources.tables import Tables

INDEX_DATE = datetime.date(2020, 6, 15)


def day(offset):
    """Return the date ``offset`` days after ``INDEX_DATE``."""
    return INDEX_DATE + datetime.timedelta(days=int(offset))


class InMemoryTables(Tables):
    """Clinical tables built from lists of dicts. Missing columns default to null and missing row IDs to the row number."""

    def __init__(self, spark, **rows):
        self.spark, self.rows = spark, rows

    def location(self):
        return "made by hand"

    def stored(self, table):
        records = [
            {get_id_column(table): row_id, **row}
            for row_id, row in enumerate(self.rows.get(table, []), 1)
        ]
        return create_local_df(
            self.spark,
            [list(map(row.get, get_column_types(table))) for row in records],
            get_schema_ddl(table),
        )


def measurement_row(person, offset, value, concept=1, **more):
    measurement_fields = {"measurement_date": day(offset), "value_as_number": value}
    return {
        "person_id": person,
        "measurement_concept_id": concept,
        **measurement_fields,
        **more,
    }


def drug_era_row(person, start_offset, end_offset, concept=1, **more):
    date_fields = {
        "drug_era_start_date": day(start_offset),
        "drug_era_end_date": day(end_offset),
    }
    return {"person_id": person, "drug_concept_id": concept, **date_fields, **more}


def diagnosis(person, offset, concept=1, **more):
    return {
        "person_id": person,
        "condition_concept_id": concept,
        "condition_start_date": day(offset),
        **more,
    }


def prescription(person, offset, concept=1, **more):
    return {
        "person_id": person,
        "drug_concept_id": concept,
        "drug_exposure_start_date": day(offset),
        **more,
    }


def observation_period_row(person, start_offset, end_offset):
    return {
        "person_id": person,
        "observation_period_start_date": day(start_offset),
        "observation_period_end_date": day(end_offset),
    }


def _null_safe_sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_null_safe_sort_key, value))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (0,) if value is None else (1, value)


def _values_equal(left, right):
    if isinstance(left, (list, tuple)) and right is not None:
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(df, expected):
    """Assert that ``df`` contains exactly the ``expected`` rows in any order, comparing doubles to nine significant digits."""
    actual, expected = sorted(
        map(tuple, df.collect()), key=_null_safe_sort_key
    ), sorted(map(tuple, expected), key=_null_safe_sort_key)
    assert [pair for pair in zip(actual, expected) if not _values_equal(*pair)][
        :3
    ] == []
    assert len(actual) == len(expected)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, statement):
    columns, rows = run_sql(data_dir, statement)
    assert df.columns == columns
    assert_rows(df, rows)


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def read_csv_parts(directory):
    """Read a directory of CSV part files into a single pandas DataFrame."""
    return pd.concat(
        map(pd.read_csv, sorted(Path(directory).glob("*.csv"))), ignore_index=True
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
