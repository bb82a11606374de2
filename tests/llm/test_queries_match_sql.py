"""Tests that corpus queries expressible in plain SQL match their reference SQL statements."""

import pandas as pd
import pytest

from retrolens.llm import queries, queries_sql
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def folder(small, tmp_path_factory):
    """Copy the small dataset, replacing some texts with synthetic null, empty and very short values."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, column in (
        ("documents", "text"),
        ("benchmark", "text"),
        ("pages", "html"),
    ):
        table_pdf = pd.read_parquet(f"{small}/{name}.parquet")
        table_pdf.loc[table_pdf.index[:5], column] = [
            None,
            "",
            "Of the",
            "OF  THE",
            "Of the",
        ]
        table_pdf.to_parquet(data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_overlap, queries.near_duplicate_classes, queries.archived_pages],
)
def test_query_matches_sql_on_edge_case_texts(spark, folder, query):
    assert_matches_sql(
        query(spark, folder), folder, getattr(queries_sql, query.__name__.upper())
    )
