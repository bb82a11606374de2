"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks of equal token count.
Slot k of the schedule maps to the k-th van der Corput point, which the cumulative weights assign to a source.
A source's n-th slot gets its n-th block. Any contiguous range of the schedule therefore matches the target
proportions, up to an error that grows only logarithmically with its length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    conv,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    reverse,
    struct,
    xxhash64,
    zeroifnull,
)

from retrolens.functions.columns import column, create_local_df
from retrolens.llm.expressions import hashed_fraction, text_or_empty, word_count
from retrolens.llm.frames import (
    nest_row,
    compute_uniform_bounds,
    join_with_copy_index,
    repeat_rows,
    stored,
    unnest_row,
)
from retrolens.operators.ordering import with_running_totals, with_bucket
from retrolens.workspace import get_task_count

Source = str | None
SourceWeights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

MAX_SOURCES = 100_000


@dataclass(frozen=True)
class MixResult:
    """The lazily evaluated outputs of ``mix_sources``.

    - ``usage`` has one row per input row: its id, ``source``, ``size``, ``source_size``, the source's ``target``
      and the number of tokens sampled (``taken``), including repeats.
    - ``pieces`` lists the spans to read for each ``slot``: ``n_tokens`` tokens of a document starting at
      ``first_token``, placed at ``block_offset`` in the source's ``block``. It also has the id, ``source`` and ``epoch``.
    - ``documents`` contains each input row, unchanged, once per epoch in which at least half of it is sampled.
    """

    usage: DataFrame
    pieces: DataFrame
    _make_documents: Callable[[], DataFrame]

    @cached_property
    def documents(self) -> DataFrame:
        """The mixed dataset as complete input rows."""
        return self._make_documents()


def mix_sources(
    documents: DataFrame,
    weights: SourceWeights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_tokens: int = 2048,
    seed: int = 0,
    tokens: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixResult:
    """Sample ``budget`` times the total token count by ``weights``, capping each source at ``max_epochs`` epochs.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a function of the
    sources sorted by code point with null last. Each source contributes its target, rounded down to whole tokens,
    and only its last block may be partial. Token counts default to word counts unless ``tokens`` is given.

    Null is treated as a separate source. Null and empty texts have size 0 and are never sampled. A text longer than
    a block continues in its source's next block. Duplicate rows and rows with a null id are treated as ordinary
    documents. The result depends on the seed but not on the partitioning, and empty input produces empty output.
    """
    spark = documents.sparkSession
    text = text_or_empty(text_column)
    source = column(source_column).cast("string")
    key = struct(
        column(id_column).alias("id"),
        source.alias("source"),
        xxhash64(text).alias("text"),
    )
    keyed_df = nest_row(
        documents,
        key=key,
        size=word_count(text) if tokens is None else zeroifnull(tokens).cast("long"),
    )
    key_counts_df = stored(keyed_df.groupBy("key", "size").count())

    targets = _compute_source_targets(key_counts_df, weights, budget, max_epochs)
    targets_df = create_local_df(
        spark,
        targets,
        "number int, source string, source_size long, target double, quota long",
    )
    entries_df = repeat_rows(key_counts_df, "count").join(
        broadcast(targets_df), col("key.source").eqNullSafe(col("source"))
    )

    schedule_df = build_source_schedule(
        spark, [-(-target.quota // block_tokens) for target in targets]
    )
    pieces_df = _split_into_blocks(entries_df, block_tokens, seed).join(
        schedule_df, ["number", "block"]
    )
    join_keys = ["key", "size", "copy"]
    sampled_tokens_df = pieces_df.groupBy(*join_keys).agg(
        F.sum("n_tokens").alias("taken")
    )
    usage_df = entries_df.join(sampled_tokens_df, join_keys, "left").fillna(
        0, ["taken"]
    )

    doc_id = col("key.id").alias(id_column)
    return MixResult(
        usage_df.select(doc_id, "source", "size", "source_size", "target", "taken"),
        pieces_df.select(
            "slot",
            "source",
            "block",
            "block_offset",
            doc_id,
            "epoch",
            "first_token",
            "n_tokens",
        ),
        partial(_replicate_by_usage, keyed_df.drop("size"), usage_df),
    )


def allocate_budget(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[Fraction]:
    """Return exact token targets proportional to ``weights``, redistributing any excess over a source's epoch cap."""
    if len(weights) != len(sizes) or min([budget, max_epochs, *weights]) < 0:
        raise ValueError(
            "Each source needs a weight, and weights, budget and epochs cannot be negative."
        )
    exact_weights = [Fraction(str(weight)) for weight in weights]
    caps = [Fraction(str(max_epochs)) * size for size in sizes]
    remaining_budget = Fraction(str(budget)) * sum(sizes)
    remaining_weight = sum(exact_weights)
    targets = [Fraction(0)] * len(sizes)
    for index in sorted(
        (index for index, weight in enumerate(exact_weights) if weight),
        key=lambda i: caps[i] / exact_weights[i],
    ):
        targets[index] = min(
            caps[index], remaining_budget * exact_weights[index] / remaining_weight
        )
        remaining_budget = remaining_budget - targets[index]
        remaining_weight = remaining_weight - exact_weights[index]
    return targets


def build_source_schedule(
    spark: SparkSession, block_counts: Sequence[int]
) -> DataFrame:
    """Assign a source ``number`` and ``block`` to each ``slot``, giving source i ``block_counts[i]`` slots.

    The first 2^m van der Corput points cover each multiple of 2^-m exactly once, so weights of
    ``block_counts[i] / 2^m`` give each source its exact count. Points beyond the total weight leave gaps in the
    slot numbers.
    """
    num_bits = max(sum(block_counts) - 1, 1).bit_length()
    slots_df = spark.range(1 << num_bits, numPartitions=get_task_count(spark)).toDF(
        "slot"
    )
    point = conv(reverse(lpad(F.bin("slot"), num_bits, "0")), 2, 10).cast("long")
    used_slots_df = slots_df.withColumn("point", point).filter(
        col("point") < sum(block_counts)
    )
    assigned_df = with_bucket(
        used_slots_df, "point", list(accumulate(block_counts))
    ).selectExpr("slot", "_bucket AS number", "1L AS slots")
    ranked_df = with_running_totals(
        assigned_df,
        ["number"],
        "slot",
        compute_uniform_bounds(spark, 1 << num_bits),
        ["slots"],
    )
    return ranked_df.selectExpr("slot", "number", "slots_before AS block")


class _SourceTarget(NamedTuple):
    number: int
    source: Source
    size: int
    target: float
    quota: int


def _compute_source_targets(
    key_counts_df: DataFrame, weights: SourceWeights, budget: float, max_epochs: float
) -> list[_SourceTarget]:
    totals_df = key_counts_df.groupBy("key.source").agg(
        F.sum(col("size") * col("count"))
    )
    source_sizes = dict(
        totals_df.orderBy(col("source").asc_nulls_last()).take(MAX_SOURCES + 1)
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES:,} sources. Group them first."
        )
    source_weights = (
        weights(list(source_sizes))
        if callable(weights)
        else [weights.get(source, 0) for source in source_sizes]
    )
    targets = allocate_budget(
        list(source_sizes.values()), source_weights, budget, max_epochs
    )
    return [
        _SourceTarget(index, source, size, float(target), math.floor(target))
        for index, ((source, size), target) in enumerate(
            zip(source_sizes.items(), targets)
        )
    ]


def _split_into_blocks(
    entries_df: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Split each source's shuffled token stream into blocks up to its quota, with one row per document, epoch and block."""
    epochs_df = entries_df.filter("size > 0 AND quota > 0").selectExpr(
        "key",
        "size",
        "copy",
        "number",
        "source",
        "source_size",
        "quota",
        "explode(sequence(0, (quota - 1) DIV source_size)) AS epoch",
    )
    shuffled_df = epochs_df.withColumn(
        "order", hashed_fraction(lit(seed), *map(col, ["epoch", "key", "size", "copy"]))
    )
    offsets_df = with_running_totals(
        shuffled_df,
        ["number", "epoch"],
        "order",
        compute_uniform_bounds(entries_df.sparkSession),
        ["size"],
    )
    start = col("epoch") * col("source_size") + col("size_before")
    spans_df = offsets_df.withColumns(
        {"start": start, "stop": least(start + col("size"), "quota")}
    ).filter("start < stop")
    block_indices = expr(
        f"sequence(start DIV {block_tokens}, (stop - 1) DIV {block_tokens})"
    )
    block_start = col("block") * block_tokens
    piece_start = greatest("start", block_start)
    piece_end = least("stop", block_start + block_tokens)
    piece_columns = {
        "block_offset": piece_start - block_start,
        "first_token": piece_start - col("start"),
        "n_tokens": piece_end - piece_start,
    }
    return spans_df.withColumn("block", explode(block_indices)).withColumns(
        piece_columns
    )


def _replicate_by_usage(keyed_df: DataFrame, usage_df: DataFrame) -> DataFrame:
    """Repeat each row once per use, distributing uses evenly across rows with the same key."""
    repeat_count = expr("IF(size > 0, (2 * taken + size) DIV (2 * size), 0)")
    use_counts_df = usage_df.groupBy("key").agg(
        F.sum(repeat_count).alias("uses"), count("*").alias("rows")
    )
    sampled_df = join_with_copy_index(
        keyed_df, stored(use_counts_df), "key", "rows", col("key")
    ).filter("copy < uses")
    return unnest_row(
        sampled_df.withColumn("use", expr("explode(sequence(copy + 1, uses, rows))"))
    )
