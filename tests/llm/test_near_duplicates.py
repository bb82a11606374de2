"""Tests for SetSketch, connected components and near-duplicate detection against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from retrolens.functions.columns import create_local_df
from retrolens.llm import components, queries, set_sketch
from retrolens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    lower,
    make_edge_case_rows,
    random_text,
    split_words,
)
from tests.support import assert_rows


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def reference_clusters(rows, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    pairs = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    )
    edges = [
        (a, b)
        for a, b, shared in pairs
        if 100 * shared
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - shared)
    ]
    roots = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def sketches(*sets):
    return set_sketch.compute_sketches(
        np.concatenate(sets), np.array([len(values) for values in sets]), 256
    )


@pytest.fixture
def elements():
    return np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)


def test_sketches_are_mergeable_and_independent_of_order_duplicates_and_batching(
    elements,
):
    singleton, small_sketch, large_sketch, empty = sketches(
        elements[:1], elements[:30], elements[20:5000], elements[:0]
    )
    (union,) = sketches(elements[4999::-1])
    assert (
        set_sketch.merge(np.stack([singleton, small_sketch, large_sketch, empty]))
        == union
    ).all() and not empty.any()
    assert (
        sketches(np.tile(elements[:30], 2))[0] == small_sketch
    ).all() and singleton.all()


@pytest.mark.parametrize(
    "shared, own, other", [(850, 75, 75), (17, 0, 3), (300, 500, 200)]
)
def test_joint_estimate_approximates_jaccard_similarity(elements, shared, own, other):
    jaccard = shared / (shared + own + other)
    estimates = []
    for sample in elements.reshape(-1, 1000)[:60]:
        left, right = sketches(
            sample[: shared + own], sample[own : shared + own + other]
        )
        likelihood = set_sketch.JointLikelihood(
            left, shared + own, right[None], np.array([shared + other])
        )
        estimates.append(likelihood.estimate()[0])
        assert likelihood.could_reach(0.85, 1e-8)[0] == (jaccard >= 0.85)
    assert (
        np.mean(estimates) == pytest.approx(jaccard, abs=0.01)
        and np.std(estimates) < 0.035
    )


def test_rows_per_band_is_maximized_within_false_negative_bound():
    assert [
        set_sketch.choose_rows_per_band(256, similarity, 1e-8)
        for similarity in (0.8, 0.85, 1.0)
    ] == [5, 6, 256]
    with pytest.raises(ValueError, match="too few"):
        set_sketch.choose_rows_per_band(4, 0.8, 1e-8)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_connected_components_of_path_star_and_random_graphs(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(components, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(20)] + [(99, n) for n in range(50, 100)] * 2
    edges += [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(35)]
    components_df = components.connected_components(
        create_local_df(spark, [*edges, (None, 7)], "a long, b long")
    )
    assert_rows(
        components_df,
        [
            pair
            for pair in reference_connected_components(range(160), edges).items()
            if pair[0] != pair[1]
        ],
    )


def test_large_lsh_buckets_preserve_connectivity(spark):
    rng = random.Random(3)
    template = random_text("template", 90).split()

    def make_variant(num_changes):
        changed_positions = rng.sample(range(0, 90, 4), num_changes)
        return " ".join(
            f"other{i}" if i in changed_positions else word
            for i, word in enumerate(template)
        )

    variants = [make_variant(rng.randrange(1, 5)) for _ in range(70)]
    shared_prefix_texts = [
        f"{random_text('passage', 80)} {random_text(n // 2, 14)} end{n}"
        for n in range(40)
    ]
    sliding_windows = [
        " ".join(random_text("chain", 200).split()[start : start + 100])
        for start in range(0, 100, 6)
    ]
    rows = list(
        enumerate(rng.sample([*variants, *shared_prefix_texts, *sliding_windows], 127))
    )
    expected = reference_clusters(rows, 3, 85)
    assert 25 < sum(is_kept for *_, is_kept in expected) < 60
    short_band_config = SimilarityConfig(3, 0.85, registers=16, tile_shingles=2000)
    assert_rows(
        find_near_duplicate_components(documents(spark, rows), short_band_config),
        expected,
    )


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    words = random_text(1, 14).split()
    texts = [
        " ".join(words),
        " ".join(words[:12]),
        " ".join(words[3:]),
        "ONE\n",
        "a b",
        "b a",
        f"{LONG_TEXT} more",
    ]
    rows = make_edge_case_rows(texts)
    expected = reference_clusters(rows[:-2], 5, 80)
    assert [row[2] for row in expected[:3]] == [0, 0, 2]
    components_df = find_near_duplicate_components(
        documents(spark, rows, ["key", "node", "kept"])
    )
    assert_rows(
        components_df, [*expected, (None, 1, None, True), (None, 0, None, True)]
    )


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    rows = [(2, "A b"), (1, "a  B"), (1, "a  B"), (None, "a b"), (3, None), (4, None)]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, ["key"]))
    assert_rows(
        deduplicated_df, [(1, "a  B", "own"), (3, None, "own"), (4, None, "own")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_components(documents(spark, [])).collect() == []


def test_near_duplicate_query_matches_all_pairs_reference(spark, small):
    rows = pd.read_parquet(f"{small}/documents.parquet")[
        ["doc_id", "text"]
    ].values.tolist()
    assert_rows(
        queries.near_duplicate_classes(spark, small), reference_clusters(rows, 3, 85)
    )
