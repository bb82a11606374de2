"""Test source mixing: token budget allocation, the low-discrepancy schedule and block packing."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from retrolens.functions.columns import create_local_df
from retrolens.llm import queries
from retrolens.llm.mixing import mix_sources, allocate_budget, build_source_schedule
from tests.llm.corpus import make_edge_case_rows, random_text, split_words
from tests.support import assert_rows

SCHEMA = "doc_id bigint, text string, source string"


def test_allocate_budget_redistributes_excess_from_capped_sources():
    assert allocate_budget(
        [10, 30, 160, 0], [3, 1, 2, 3], budget=1.5, max_epochs=2
    ) == [20, 60, 220, 0]
    assert allocate_budget([10, 30], [1, 0], budget=5, max_epochs=1.5) == [15, 0]
    with pytest.raises(ValueError, match="cannot be negative"):
        allocate_budget([1], [-1], 1, 1)


def test_every_schedule_prefix_preserves_source_proportions(spark):
    block_counts = [700, 0, 1, 250, 349]
    schedule_pdf = (
        build_source_schedule(spark, block_counts).toPandas().sort_values("slot")
    )
    for source_index, count in enumerate(block_counts):
        source_mask = schedule_pdf.number == source_index
        assert schedule_pdf.block[source_mask].tolist() == list(range(count))
        assert (
            np.abs(source_mask.cumsum() - np.arange(1, 1301) * count / 1300).max() < 3
        )


def test_blocks_are_fully_packed_without_repeating_tokens_within_an_epoch(spark):
    rows = [(n, random_text(n, n * 7 % 50), "ab"[n % 3 == 0]) for n in range(60)]
    mix = mix_sources(
        create_local_df(spark, rows, SCHEMA), {"a": 1, "b": 1}, block_tokens=16
    )
    pieces_pdf = mix.pieces.toPandas()
    usage_pdf = mix.usage.toPandas().set_index("doc_id")
    for source, group in pieces_pdf.sort_values(["slot", "block_offset"]).groupby(
        "source"
    ):
        offsets = group.block * 16 + group.block_offset
        assert offsets.tolist() == [0, *group.n_tokens.cumsum()[:-1]]
        assert group.n_tokens.sum() == math.floor(
            usage_pdf[usage_pdf.source == source].target.iloc[0]
        )
    for (doc_id, _), group in pieces_pdf.sort_values("first_token").groupby(
        ["doc_id", "epoch"]
    ):
        assert (
            group.first_token.tolist() == [0, *group.n_tokens.cumsum()[:-1]]
            and group.n_tokens.sum() <= usage_pdf["size"][doc_id]
        )
    doc_order_by_epoch = (
        pieces_pdf[pieces_pdf.source == "b"]
        .sort_values(["slot", "block_offset"])
        .groupby("epoch")
        .doc_id.unique()
    )
    assert list(doc_order_by_epoch[0][:5]) != list(doc_order_by_epoch[1][:5])


def test_edge_case_mix_is_independent_of_partitioning(spark):
    rows = [
        (doc_id, text, [None, "é", "left out"][(doc_id or 0) % 3])
        for doc_id, text in make_edge_case_rows()
    ]

    def build_mix(num_partitions):
        docs_df = create_local_df(spark, rows, SCHEMA).selectExpr(
            "*", "'own' AS size", "'own' AS key"
        )
        return mix_sources(
            docs_df.repartition(num_partitions), {None: 1, "é": 1}, budget=0.75
        )

    mix = build_mix(1)
    usage = mix.usage.collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert all(
        row.taken == {None: 2 * row.size, "left out": 0}.get(row.source, row.taken)
        for row in usage
    )
    assert_rows(build_mix(4).usage, usage)
    repeat_counts = {
        (row.doc_id, row.size): round(row.taken / max(row.size, 1)) for row in usage
    }
    expected = [
        (*row, "own", "own")
        for row in rows
        for _ in range(repeat_counts[row[0], len(split_words(row[1]))])
    ]
    assert_rows(mix.documents, expected)


def test_empty_input_returns_empty_outputs(spark):
    mix = mix_sources(create_local_df(spark, [], SCHEMA), {})
    assert [df.collect() for df in (mix.usage, mix.pieces, mix.documents)] == [
        [],
        [],
        [],
    ]


def test_source_usage_query_meets_each_source_token_target(spark, small):
    docs_pdf = pd.read_parquet(f"{small}/documents.parquet").merge(
        queries.source_usage(spark, small).toPandas()
    )
    sources_pdf = docs_pdf.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (
        docs_pdf["size"].tolist() == [len(split_words(text)) for text in docs_pdf.text]
        and len(docs_pdf) == 200
    )
    assert (sources_pdf["size"] == sources_pdf.source_size).all() and (
        docs_pdf.taken <= 2 * docs_pdf["size"]
    ).all()
    assert (sources_pdf.taken == np.floor(sources_pdf.target)).all()
    assert sources_pdf.target.sum() == pytest.approx(1.5 * docs_pdf["size"].sum())
    weights = np.resize([3, 1, 2], len(sources_pdf))
    assert np.allclose(
        sources_pdf.target,
        np.minimum(
            (sources_pdf.target / weights).max() * weights, 2 * sources_pdf["size"]
        ),
    )
