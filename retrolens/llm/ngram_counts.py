"""Compute the training-set frequency of every n-gram in every text, using a join of packed arrays.

Texts are stored in blocks. Each block pre-aggregates its n-gram counts, shuffles them by hash range and receives
the corpus totals back. This limits skew, since even the most frequent n-gram contributes one entry per block, and
the full count table is never collected in one place. Rows hold whole arrays because one row per n-gram would take
several times the space. There is one task per range and per block, so task size does not grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from retrolens.llm.frames import stored
from retrolens.llm.words import (
    WHITESPACE_TRANSLATION,
    to_binary_column,
    from_binary_column,
    extend,
    counts_to_offsets,
    find_run_starts,
    iter_text_slices,
    split_words,
)

BLOCK_BYTES = 4 << 20

_BEGIN = np.uint64(1)
_END = np.uint64(0xE7037ED1A0B428DB)
_TOKENS_PER_RANGE = 1_500_000
# Counts are stored in one byte. The rare counts at or above this sentinel value go in a separate overflow list.
_LARGE_COUNT_THRESHOLD = 255
_COUNTS_SCHEMA = "counts binary, large_counts array<long>"


class TokenizedBlock(NamedTuple):
    """A block's ``texts``, their concatenated token ``hashes`` and their ``lengths`` in tokens."""

    texts: pa.Table
    hashes: np.ndarray
    lengths: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """The offset of each text's first token."""
        return counts_to_offsets(self.lengths)[:-1]

    @property
    def training(self) -> np.ndarray:
        """A boolean mask of the tokens that belong to training texts."""
        return np.repeat(self.texts["training"].to_numpy(), self.lengths)

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token. N-grams are truncated at the start of a text."""
        return (
            self.hashes
            if order == 1
            else extend(self.before(self.ngrams(order - 1), _BEGIN), self.hashes)
        )


class NgramFrequencies(NamedTuple):
    """The block-local n-gram id (``number``) and training-set ``count`` for each token in a block."""

    number: np.ndarray
    count: np.ndarray


class CorpusTotals(NamedTuple):
    """The number of texts, tokens and distinct tokens in the training set."""

    texts: int
    tokens: int
    vocabulary: int


class CountedCorpus(NamedTuple):
    """A corpus stored as ``block_count`` ``blocks``, with their n-gram ``counts`` for orders 1 to ``order``."""

    blocks: DataFrame
    block_count: int
    counts: DataFrame
    order: int
    totals: CorpusTotals

    def map_blocks(
        self,
        func: Callable[[TokenizedBlock, list[NgramFrequencies]], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply ``func`` to each block's tokens and per-order n-gram frequencies, and return the resulting rows."""
        orders = range(1, self.order + 1)

        def process_block(block: pa.Table, counts: pa.Table) -> pa.Table:
            tokens = _tokenize_block(block["texts"][0])
            frequencies = []
            for order in orders:
                corpus_counts = _unpack_counts(
                    counts.filter(pc.field("order") == order).sort_by("range")
                )
                ngram_ids = np.unique(tokens.ngrams(order), return_inverse=True)[1]
                frequencies.append(
                    NgramFrequencies(ngram_ids, corpus_counts[ngram_ids])
                )
            return func(tokens, frequencies)

        cogroup_inputs = self.blocks.select("block", "texts"), self.counts
        grouped_blocks, grouped_counts = (
            df.repartition(max(self.block_count, 1), "block").groupBy("block")
            for df in cogroup_inputs
        )
        return grouped_blocks.cogroup(grouped_counts).applyInArrow(
            process_block, schema
        )


def count_ngrams(
    texts_df: DataFrame, order: int, block_bytes: int = BLOCK_BYTES
) -> CountedCorpus:
    """Count how often the n-grams of every ``text`` occur in the rows where ``training`` is true.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended to each text.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"], block_bytes)
        ):
            lengths = split_words(block["text"], WHITESPACE_TRANSLATION).counts + 1
            training_lengths = lengths[block["training"].to_numpy(zero_copy_only=False)]
            row = {
                "texts": _compress_block(block),
                "tokens": lengths.sum(),
                "trained": [len(training_lengths), training_lengths.sum()],
            }
            yield pa.RecordBatch.from_pylist([row])

    packed_df = texts_df.mapInArrow(
        pack_blocks, "texts binary, tokens long, trained array<long>"
    )
    blocks_df = stored(packed_df.withColumn("block", monotonically_increasing_id()))
    stats_row = blocks_df.selectExpr(
        "count(*)", "sum(tokens)", "sum(trained[0])", "sum(trained[1])"
    ).first()
    block_count, total_tokens, training_texts, training_tokens = (
        value or 0 for value in stats_row
    )
    num_ranges = max(
        texts_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_tokens / _TOKENS_PER_RANGE),
    )
    # Materialize one order at a time so that only one of these shuffles is on disk at once.
    count_dfs = [
        stored(_compute_corpus_counts(blocks_df, n, num_ranges))
        for n in range(1, order + 1)
    ]
    totals = CorpusTotals(
        training_texts, training_tokens, count_dfs[0].agg(F.sum("seen")).first()[0] or 0
    )
    return CountedCorpus(
        blocks_df,
        block_count,
        reduce(DataFrame.union, count_dfs).drop("seen"),
        order,
        totals,
    )


def _compute_corpus_counts(
    blocks_df: DataFrame, order: int, num_ranges: int
) -> DataFrame:
    """Return the corpus counts of each block's distinct n-grams, sorted by hash, with one row per block and range.

    In one row per range, ``seen`` holds the number of distinct training n-grams in that range. It is 0 in the rest.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, texts in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            tokens = _tokenize_block(texts)
            hashes, ngram_ids = np.unique(tokens.ngrams(order), return_inverse=True)
            counts = np.bincount(ngram_ids[tokens.training], minlength=len(hashes))
            range_ids = ((hashes >> 32) * num_ranges >> 32).astype(np.int32)
            offsets = np.append(find_run_starts(range_ids), len(hashes))
            keys = {
                "range": range_ids[offsets[:-1]],
                "block": pa.repeat(block_id, len(offsets) - 1),
            }
            yield pa.record_batch(
                {
                    **keys,
                    "hashes": to_binary_column(hashes, offsets),
                    **_pack_counts(counts, offsets),
                }
            )

    def merge_partial_counts(table: pa.Table) -> pa.Table:
        ngram_ids = np.unique(
            from_binary_column(table["hashes"], np.uint64), return_inverse=True
        )[1]
        totals = np.bincount(ngram_ids, _unpack_counts(table)).astype(np.int64)
        packed_counts = _pack_counts(
            totals[ngram_ids],
            counts_to_offsets(pc.binary_length(table["hashes"]).to_numpy() // 8),
        )
        num_seen = np.count_nonzero(totals) * (np.arange(len(table)) == 0)
        return pa.table(
            {
                "range": table["range"],
                "block": table["block"],
                "seen": num_seen,
                **packed_counts,
            }
        )

    partial_counts_df = blocks_df.select("block", "texts").mapInArrow(
        compute_partial_counts,
        f"range int, block long, hashes binary, {_COUNTS_SCHEMA}",
    )
    grouped_by_range = partial_counts_df.repartitionById(num_ranges, "range").groupBy(
        "range"
    )
    corpus_counts_df = grouped_by_range.applyInArrow(
        merge_partial_counts, f"range int, block long, seen long, {_COUNTS_SCHEMA}"
    )
    return corpus_counts_df.withColumn("order", lit(order))


def _compress_block(block: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_batch(block)
    return sink.getvalue().to_pybytes()


def _tokenize_block(block: pa.Scalar) -> TokenizedBlock:
    texts = pa.ipc.open_stream(
        block.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
    words = split_words(texts["text"].combine_chunks(), WHITESPACE_TRANSLATION)
    return TokenizedBlock(
        texts.drop_columns("text"),
        np.insert(words.hashes(), words.bounds[1:], _END),
        words.counts + 1,
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= _LARGE_COUNT_THRESHOLD)
    return {
        "counts": to_binary_column(
            np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.uint8), offsets
        ),
        "large_counts": pa.ListArray.from_arrays(
            np.searchsorted(overflow_indices, offsets).astype(np.int32),
            counts[overflow_indices],
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = from_binary_column(table["counts"], np.uint8).astype(np.int64)
    counts[counts == _LARGE_COUNT_THRESHOLD] = pc.list_flatten(
        table["large_counts"]
    ).to_numpy()
    return counts
