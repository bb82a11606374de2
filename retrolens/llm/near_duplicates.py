"""Near-duplicate detection using locality-sensitive hashing (LSH) on SetSketch registers.

Documents with identical shingle sets are collapsed into one node. Nodes that match on a band of registers share a
bucket. Two nodes in a bucket are linked if they pass a joint likelihood test on their registers and an exact
Jaccard similarity check on their full sets.

Only the connected components are needed, so the candidate pairs in a bucket are never materialized:

1. Compare every node with the pivot (first node) of each of its buckets. This connects most duplicate clusters.
2. In buckets that still span several components, prune nodes whose component shares too few shingles with all
   others to reach the threshold. This removes documents that only have a passage in common.
3. Compare the nodes outside a bucket's largest component with all remaining nodes, in tiles of bounded size.

None of these steps drops a link that would merge two components, regardless of bucket size.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from retrolens.functions.columns import column
from retrolens.llm.components import connected_components
from retrolens.llm.frames import (
    nest_row,
    salted_lookup_join,
    stored,
    unnest_row,
    with_group_aggregates,
)
from retrolens.llm.set_sketch import (
    JointLikelihood,
    choose_rows_per_band,
    compute_sketches,
)
from retrolens.llm.words import (
    WHITESPACE_TRANSLATION,
    to_binary_column,
    from_binary_column,
    distinct,
    extend,
    counts_to_offsets,
    map_text_batches,
    split_words,
)

_SKETCH_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. LSH banding and the likelihood test each have a false negative rate of at most ``max_miss`` at
    the threshold, and far lower for more similar pairs. Each side of a tile holds about ``tile_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    registers: int = 256
    max_miss: float = 1e-8
    tile_shingles: int = 100_000

    def reached_by(
        self, overlap: Column | np.ndarray, total: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether ``overlap / total`` is at least the threshold, using exact integer arithmetic."""
        exact_threshold = Fraction(str(self.threshold))
        return (
            overlap * exact_threshold.denominator >= total * exact_threshold.numerator
        )


def find_near_duplicate_components(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Each output row has the id, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``
    (whether the row's id equals ``component_id``).

    Texts are split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle is treated as a
    single shingle. A text that is null or has no words has no shingles and is never linked. The threshold is
    inclusive. Duplicate rows get the same result, null ids sort last, other columns are ignored, and empty input
    produces empty output.
    """
    components_df = _assign_components(
        _with_row_key(documents, id_column, text_column), similarity
    )
    return components_df.select(
        col("key.id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_components`` marks as ``kept``, unchanged and deduplicated by id and text."""
    keyed_df = _with_row_key(documents, id_column, text_column)
    retained_keys_df = stored(
        _assign_components(keyed_df, similarity).filter("kept").select("key")
    )
    return unnest_row(
        keyed_df.drop("text")
        .join(retained_keys_df, "key", "left_semi")
        .dropDuplicates(["key"])
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles."""
    words = split_words(texts, WHITESPACE_TRANSLATION)
    hashes_by_length = [words.hashes()]
    for length in range(1, shingle_words):
        hashes_by_length.append(
            extend(hashes_by_length[-1][:-1], hashes_by_length[0][length:])
        )
    shingle_lengths = np.clip(words.counts, 1, shingle_words).tolist()
    spans = zip(shingle_lengths, words.bounds.tolist(), words.bounds[1:].tolist())
    return [
        distinct(hashes_by_length[length - 1][start : end - length + 1])
        for length, start, end in spans
    ]


def _with_row_key(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Add a composite join ``key`` of id and text hash, which works even if ids are null or duplicated."""
    text = column(text_column).cast("string")
    return nest_row(
        documents,
        key=struct(column(id_column).alias("id"), xxhash64(text).alias("text")),
        text=text,
    )


def _assign_components(keyed_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches_df = stored(
        keyed_df.select("key", _sketch_column(similarity).alias("found")).select(
            "key", "found.*"
        )
    )
    representative = F.min(struct("key", "n_shingles", "registers")).alias("first")
    distinct_sets_df = (
        sketches_df.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("key.id").alias("least_id"), representative)
    )
    nodes_df = stored(
        distinct_sets_df.select(
            monotonically_increasing_id().alias("node"), "digest", "least_id", "first.*"
        )
    )

    labelled_df = _with_component(
        nodes_df.select("node", "digest", "least_id"),
        _find_component_roots(keyed_df, nodes_df, similarity),
    )
    component_ids_df = with_group_aggregates(
        stored(labelled_df),
        "component",
        "node",
        [F.min("least_id").alias("component_id")],
    )
    joined_df = salted_lookup_join(
        sketches_df.drop("registers"),
        component_ids_df.select("digest", "component_id"),
        "digest",
        "key",
        "left",
    )
    component_id = coalesce("component_id", "key.id")
    return joined_df.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(col("key.id"))}
    )


def _sketch_column(similarity: SimilarityConfig) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
        registers = []
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        for start in range(0, len(shingle_sets), _SKETCH_BATCH_SIZE):
            batch_slice = slice(start, start + _SKETCH_BATCH_SIZE)
            registers += map(
                bytes,
                compute_sketches(
                    np.concatenate(shingle_sets[batch_slice]),
                    sizes[batch_slice],
                    similarity.registers,
                ),
            )
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ]
        fields = {
            "n_shingles": pa.array(sizes),
            "digest": pa.array(digests),
            "registers": pa.array(registers),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return map_text_batches(
        sketch_batch,
        col("text"),
        "struct<n_shingles long, digest binary, registers binary>",
    )


def _find_component_roots(
    keyed_df: DataFrame, nodes_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of each ``node``, excluding the roots themselves."""
    members_df = stored(_get_bucket_members(nodes_df, similarity))
    profiles_df = stored(
        _build_node_profiles(
            keyed_df,
            nodes_df.join(members_df.select("node").distinct(), "node"),
            similarity,
        )
    )

    non_pivots_df = members_df.filter("node != pivot")
    pivot_groups_df = members_df.select(
        col("pivot").alias("group"), "node", "n_shingles"
    ).distinct()
    pivot_groups_df = pivot_groups_df.withColumns(
        {"component": col("node"), "probes": col("node") == col("group")}
    )
    roots_df = connected_components(
        _find_links(stored(pivot_groups_df), profiles_df, similarity)
    )

    has_multiple_components = (F.min("component") != F.max("component")).alias(
        "divided"
    )
    labelled_df = stored(
        _with_component(
            non_pivots_df.select(col("bucket").alias("group"), "node", "n_shingles"),
            roots_df,
        )
    )
    unresolved_df = stored(
        with_group_aggregates(
            labelled_df, "group", "node", [has_multiple_components], "divided"
        ).drop("divided")
    )
    if unresolved_df.isEmpty():
        return roots_df
    candidates_df = stored(
        unresolved_df.join(
            _filter_link_candidates(unresolved_df, profiles_df, similarity), "node"
        )
    )
    largest_component = F.max(struct("component_size", "component"))["component"].alias(
        "largest"
    )
    candidate_groups_df = with_group_aggregates(
        candidates_df,
        "group",
        "node",
        [has_multiple_components, largest_component],
        "divided",
    )
    candidate_groups_df = stored(
        candidate_groups_df.select(
            *unresolved_df.columns, expr("component != largest AS probes")
        )
    )
    merges_df = connected_components(
        _find_links(candidate_groups_df, profiles_df, similarity)
    )
    remapped_df = salted_lookup_join(
        roots_df, merges_df.toDF("root", "merged"), "root", "node", "left"
    )
    return remapped_df.select("node", coalesce("merged", "root").alias("root")).union(
        merges_df
    )


def _with_component(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return (
        df.join(roots_df, "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def _get_bucket_members(nodes_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of each LSH ``bucket`` that has multiple nodes, with the smallest node id as ``pivot``."""
    rows_per_band = choose_rows_per_band(
        similarity.registers, similarity.threshold, similarity.max_miss
    )
    bands_df = nodes_df.selectExpr(
        "*",
        f"explode(sequence(0, {similarity.registers // rows_per_band - 1})) AS band",
    )
    bucket_expr = f"xxhash64(band, substring(registers, band * {2 * rows_per_band} + 1, {2 * rows_per_band})) AS bucket"
    bucket_aggs = [F.min("node").alias("pivot"), count("*").alias("size")]
    members_df = with_group_aggregates(
        bands_df.selectExpr(bucket_expr, "node", "n_shingles"),
        "bucket",
        "node",
        bucket_aggs,
        "size > 1",
    )
    return members_df.drop("size")


def _build_node_profiles(
    keyed_df: DataFrame, nodes_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``registers`` and full ``shingles`` set of the given nodes. The sets are too large to store for every node."""

    def encode_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
        return to_binary_column(
            np.concatenate(shingle_sets),
            counts_to_offsets([len(shingles) for shingles in shingle_sets]),
        )

    texts_df = (
        keyed_df.select("key", "text")
        .join(nodes_df.select("key", "node", "registers"), "key")
        .dropDuplicates(["key"])
    )
    return texts_df.select(
        "node",
        "registers",
        map_text_batches(encode_shingles, col("text"), "binary").alias("shingles"),
    )


def _filter_link_candidates(
    members_df: DataFrame, profiles_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes whose component shares enough shingles with other components, with their ``component_size``."""
    nodes_df = stored(members_df.select("node", "component", "n_shingles").distinct())
    shingle_expr = "explode(transform(sequence(1, length(shingles), 8), at -> substring(shingles, at, 8))) AS shingle"
    component_shingles_df = (
        nodes_df.join(profiles_df, "node")
        .selectExpr("component", shingle_expr)
        .distinct()
    )
    shingle_counts_df = component_shingles_df.groupBy("shingle").agg(
        F.min("component").alias("component"), count("*").alias("holders")
    )
    deltas_df = (
        component_shingles_df.selectExpr("component", "1 AS shared", "0 AS members")
        .union(
            shingle_counts_df.filter("holders = 1").selectExpr("component", "-1", "0")
        )
        .union(nodes_df.selectExpr("component", "0", "1"))
    )
    component_stats_df = deltas_df.groupBy("component").agg(
        F.sum("shared").alias("shared"), F.sum("members").alias("component_size")
    )
    candidates_df = salted_lookup_join(
        nodes_df, component_stats_df, "component", "node"
    ).filter(similarity.reached_by(col("shared"), col("n_shingles")))
    return candidates_df.select("node", "component_size")


def _find_links(
    groups_df: DataFrame, profiles_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links between components by comparing each node where ``probes`` is true with the nodes in its ``group``.

    A group's probes and targets are each hash-partitioned into chunks of bounded size. A tile pairs one probe chunk
    with one target chunk.
    """
    node_size = col("n_shingles") + similarity.registers
    chunk_count_aggs = [
        ceil(F.sum(when(col("probes"), node_size)) / similarity.tile_shingles).alias(
            "probe_pieces"
        ),
        ceil(F.sum(node_size) / similarity.tile_shingles).alias("target_pieces"),
    ]
    chunk_counts_df = with_group_aggregates(
        groups_df, "group", "node", chunk_count_aggs
    )
    probe_tiles_expr = "transform(sequence(0, target_pieces - 1), other -> (true, pmod(xxhash64(node), probe_pieces), other))"
    target_tiles_expr = "transform(sequence(0, probe_pieces - 1), other -> (false, other, pmod(xxhash64(node), target_pieces)))"
    tiles_type = "array<struct<is_probe boolean, probe_piece long, target_piece long>>"
    tiles_expr = f"inline(concat(IF(probes, CAST({probe_tiles_expr} AS {tiles_type}), array()), CAST({target_tiles_expr} AS {tiles_type})))"
    tiles_df = chunk_counts_df.selectExpr(
        "group", "node", "component", tiles_expr
    ).join(profiles_df, "node")

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, similarity)

    return tiles_df.groupBy("group", "probe_piece", "target_piece").applyInArrow(
        find_tile_links, "one long, other long"
    )


def _find_links_in_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the tile's links, skipping pairs that are already connected."""
    components = tile["component"].to_numpy().copy()
    is_probe = tile["is_probe"].to_numpy()
    registers = from_binary_column(tile["registers"], np.uint16).reshape(len(tile), -1)
    sizes = pc.binary_length(tile["shingles"]).to_numpy().astype(np.int64) // 8
    shingle_sets = np.split(
        from_binary_column(tile["shingles"], np.uint64), np.cumsum(sizes)[:-1]
    )
    links = []
    for probe in np.flatnonzero(is_probe):
        probe_set = shingle_sets[probe]
        probe_size = sizes[probe]
        passes_size_filter = similarity.reached_by(
            np.minimum(sizes, probe_size), np.maximum(sizes, probe_size)
        )
        targets = np.flatnonzero(
            ~is_probe & (components != components[probe]) & passes_size_filter
        )
        likelihood = JointLikelihood(
            registers[probe], probe_size, registers[targets], sizes[targets]
        )
        for target in targets[
            likelihood.could_reach(similarity.threshold, similarity.max_miss)
        ]:
            if components[target] == components[probe]:
                continue
            overlap = np.count_nonzero(
                probe_set.take(
                    np.searchsorted(probe_set, shingle_sets[target]), mode="clip"
                )
                == shingle_sets[target]
            )
            if similarity.reached_by(overlap, probe_size + sizes[target] - overlap):
                links.append((components[probe], components[target]))
                components[components == components[target]] = components[probe]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["one", "other"])
