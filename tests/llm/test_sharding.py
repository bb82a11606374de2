"""Tests for shard assignment using vector bin packing."""

import zlib

import numpy as np
import pandas as pd
import pytest

from retrolens.llm import queries, sharding
from retrolens.llm.sharding import pack_by_dot_product, pack_shards, with_load_metrics
from tests.llm.corpus import documents, make_edge_case_rows, split_words
from tests.support import assert_rows


def assert_contiguous_slots(sharded_pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


def max_shard_imbalance(sharded_pdf):
    loads = (
        sharded_pdf.assign(rows=1).groupby("shard")[["size", "n_tokens", "rows"]].sum()
    )
    return (loads / loads.mean() - 1).abs().max()


def test_assigns_load_to_shard_with_capacity_in_its_dominant_dimension():
    residual = np.array([[1.0, 0.2], [0.2, 0.9]])
    loads = np.array([[0.0, 0.3], [0.3, 0.0], [0.1, 0.6]])
    assert pack_by_dot_product(loads, residual, np.ones(2)).tolist() == [1, 0, 1]


def test_shards_are_balanced_and_duplicates_are_colocated(spark, medium):
    sharded_pdf = (
        queries.balanced_shards(spark, medium)
        .toPandas()
        .merge(pd.read_parquet(f"{medium}/documents.parquet"))
    )
    encoded = sharded_pdf.text.str.encode("utf-8")
    assert len(sharded_pdf) == 1000 and set(sharded_pdf.shard) == set(range(8))
    assert (sharded_pdf["size"] == encoded.map(len) + 1).all() and (
        sharded_pdf.text_crc32 == encoded.map(zlib.crc32)
    ).all()
    assert sharded_pdf.groupby("text").shard.nunique().max() == 1
    assert (
        max_shard_imbalance(sharded_pdf)["size"] < 0.01
        and max_shard_imbalance(sharded_pdf).max() < 0.06
    )
    assert_contiguous_slots(sharded_pdf)


def test_parallel_packing_balances_skewed_group_with_one_third_of_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "_PANEL_SHARDS", 3)
    skewed_df = spark.range(24_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 20 = 1 THEN 1 ELSE id END AS text_digest",
        "1 + pmod(hash(id), 1000) AS size",
        "nullif(pmod(hash(id, 1), 300), 0) AS n_tokens",
    )
    sharded_pdf = pack_shards(skewed_df, 6, groups_per_lane_and_shard=500).toPandas()
    assert len(sharded_pdf) == 24_000 and max_shard_imbalance(sharded_pdf).max() < 0.03
    assert sharded_pdf[sharded_pdf.text_digest == 1].shard.nunique() == 1
    assert_contiguous_slots(sharded_pdf)


def test_edge_case_slot_assignment_is_independent_of_partitioning(spark):
    def assign_shards(num_partitions):
        docs_df = documents(
            spark,
            make_edge_case_rows(),
            ["slot", "size", "unit", "row"],
            num_partitions,
        )
        return pack_shards(with_load_metrics(docs_df), 20).drop("text")

    sharded_df = assign_shards(1)
    assert sharded_df.columns == [
        "doc_id",
        "size",
        "unit",
        "row",
        "text_digest",
        "n_tokens",
        "shard",
        "slot",
    ]
    rows = sharded_df.collect()
    expected = [
        (len((text or "").encode()) + 1, len(split_words(text)), "own")
        for _, text in make_edge_case_rows()
    ]
    assert sorted((row.size, row.n_tokens, row.unit) for row in rows) == sorted(
        expected
    )
    assert_contiguous_slots(pd.DataFrame(rows, columns=sharded_df.columns))
    assert_rows(assign_shards(4), rows)


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    empty_df = with_load_metrics(documents(spark, []))
    assert pack_shards(empty_df, 8).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        pack_shards(empty_df, 0)
