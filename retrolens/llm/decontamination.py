"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
Each benchmark word is one symbol of the automaton and each word n-gram of an item is one pattern, so a single scan
finds all exact matches of all n-grams. The documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    col,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from retrolens.functions.columns import column
from retrolens.llm.expressions import total
from retrolens.llm.frames import nest_row, stored, unnest_row
from retrolens.llm.words import (
    PUNCTUATION_TRANSLATION,
    WordBuffer,
    counts_to_offsets,
    map_text_batches,
    split_words,
)

# An automaton uses about 100 bytes of memory per byte of benchmark text.
AUTOMATON_BYTES = 2 << 20

_SPAN_FIELDS = "first_word", "end_word", "start", "end"
_SPAN_TYPE = f"struct<{', '.join(f'{name} long' for name in _SPAN_FIELDS)}>"
_CONTAMINATION_TYPE = (
    f"struct<n_words long, item_ids array<string>, spans array<{_SPAN_TYPE}>>"
)
# Symbols are Unicode code points, with one reserved for words outside the benchmark vocabulary.
_UNKNOWN_WORD_ID = 1
_MAX_VOCABULARY_SIZE = 0x10FFFF - _UNKNOWN_WORD_ID


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    item_column: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add columns describing each full text's overlap with the benchmark, replacing columns of the same names.

    ``item_texts`` names the benchmark's text columns, such as question and answer. Each pattern is an n-gram of
    ``window`` words from one of these texts, or the whole text if it is shorter. A word inside a match is a hit.

    - ``n_words`` and ``n_hit`` are the total and matched word counts.
    - ``item_ids`` are the distinct ids of the matched items, sorted as strings. Null ids are omitted.
    - ``spans`` are the contiguous runs of matched words, as word offsets (``first_word``, ``end_word``) and code
      point offsets in the original text (``start``, ``end``). Offsets are zero-based and end-exclusive.

    Null and empty document or benchmark texts have no words, and an empty benchmark matches nothing. Rows are
    evaluated independently, including duplicates. A benchmark larger than ``automaton_bytes`` is sharded across
    several automata, which scan sequentially and produce the same result.
    """
    items_df = benchmark.select(
        column(item_column).cast("string").alias("item"),
        explode(array(*(column(name).cast("string") for name in item_texts))).alias(
            "text"
        ),
    )
    num_shards = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
            / automaton_bytes
        ),
    )
    df = nest_row(documents)
    text = col("row")[text_column]
    for shard in range(num_shards):
        shard_df = items_df.filter(
            pmod(xxhash64("text"), lit(num_shards)) == shard
        ).distinct()
        contamination = _detect_contamination(shard_df, window, text)
        if shard:
            df = (
                stored(df)
                .withColumn("more", contamination)
                .select("row", _merge_contamination(col("found"), col("more")))
            )
        else:
            df = df.withColumn("found", contamination)
    n_hit = total(
        transform("found.spans", lambda span: span.end_word - span.first_word)
    )
    return unnest_row(
        df.select("row", "found.*", n_hit.alias("n_hit")),
        ["n_words", "n_hit", "item_ids", "spans"],
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Return the rows with no benchmark match, unchanged. ``options`` are passed to ``with_contamination``."""
    scanned_df = with_contamination(
        nest_row(documents, text=column(text_column)), benchmark, **options
    )
    return unnest_row(scanned_df.filter("n_hit = 0"))


def _detect_contamination(items_df: DataFrame, window: int, text: Column) -> Column:
    matcher = items_df.sparkSession.sparkContext.broadcast(
        _build_matcher(items_df.toArrow(), window)
    )
    return map_text_batches(
        lambda texts: _scan_texts(texts, *matcher.value), text, _CONTAMINATION_TYPE
    )


def _build_matcher(
    items: pa.Table, window: int
) -> tuple[pa.Array, ahocorasick.Automaton, np.ndarray, list[set]]:
    """Return the vocabulary, an automaton mapping n-grams to pattern ids, and each pattern's length and item ids."""
    words = split_words(items["text"].combine_chunks(), PUNCTUATION_TRANSLATION)
    vocabulary = words.strings().unique()
    if len(vocabulary) > _MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"An automaton holds {_MAX_VOCABULARY_SIZE:,} distinct words at most. Lower automaton_bytes."
        )
    symbols = _encode_as_symbols(words, vocabulary)
    items_by_pattern = defaultdict(set)
    for item_id, first_word, end_word in zip(
        items["item"].to_pylist(), words.bounds, words.bounds[1:]
    ):
        length = min(window, end_word - first_word)
        for start in range(first_word, end_word - length + 1 if length else first_word):
            items_by_pattern[symbols[start : start + length]].add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, pattern in enumerate(items_by_pattern):
        automaton.add_word(pattern, pattern_id)
    automaton.make_automaton()
    return (
        vocabulary,
        automaton,
        np.array(list(map(len, items_by_pattern)), int),
        [ids - {None} for ids in items_by_pattern.values()],
    )


def _encode_as_symbols(words: WordBuffer, vocabulary: pa.Array) -> str:
    """Encode ``words`` as a string with one code point per word."""
    vocab_indices = pc.fill_null(
        pc.index_in(words.strings(), vocabulary), -1
    ).to_numpy()
    return (
        (vocab_indices + _UNKNOWN_WORD_ID + 1)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


def _scan_texts(
    texts: pa.Array,
    vocabulary: pa.Array,
    automaton: ahocorasick.Automaton,
    pattern_lengths: np.ndarray,
    pattern_items: list[set],
) -> pa.Array:
    """Scan all ``texts`` as one concatenated string, discarding matches that cross a text boundary."""
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    matches = (
        list(automaton.iter(_encode_as_symbols(words, vocabulary)))
        if pattern_items
        else []
    )
    last_word, pattern_ids = np.array(matches, np.int64).reshape(-1, 2).T
    first_word = last_word + 1 - pattern_lengths[pattern_ids]
    text_ids = np.searchsorted(words.bounds, last_word, "right") - 1
    in_bounds = first_word >= words.bounds[text_ids]

    matched_items: list[set] = [set() for _ in range(len(texts))]
    for text_id, pattern_id in set(
        zip(text_ids[in_bounds].tolist(), pattern_ids[in_bounds].tolist())
    ):
        matched_items[text_id] |= pattern_items[pattern_id]
    item_ids = pa.array(map(sorted, matched_items), pa.list_(pa.string()))
    spans = _build_match_spans(words, first_word[in_bounds], last_word[in_bounds] + 1)
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), item_ids, spans], ["n_words", "item_ids", "spans"]
    )


def _build_match_spans(
    words: WordBuffer, first_word: np.ndarray, end_word: np.ndarray
) -> pa.Array:
    """Merge each text's overlapping or adjacent matches into spans with word and code point offsets."""
    order = np.argsort(first_word)
    first_word = first_word[order]
    running_max_end = np.maximum.accumulate(end_word[order])
    text_ids = np.searchsorted(words.bounds, first_word, "right") - 1
    is_span_start = np.ones(len(first_word), bool)
    is_span_start[1:] = (first_word[1:] > running_max_end[:-1]) | (
        text_ids[1:] != text_ids[:-1]
    )
    first_word = first_word[is_span_start]
    end_word = running_max_end[np.roll(is_span_start, -1)]
    text_ids = text_ids[is_span_start]

    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
    byte_offsets = np.stack(
        [
            words.text_starts[text_ids],
            words.starts[first_word],
            words.ends[end_word - 1],
        ]
    )
    text_start, span_start, span_end = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    fields = (
        first_word - words.bounds[text_ids],
        end_word - words.bounds[text_ids],
        span_start - text_start,
        span_end - text_start,
    )
    list_offsets = counts_to_offsets(
        np.bincount(text_ids, minlength=len(words.counts))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets,
        pa.StructArray.from_arrays(list(map(pa.array, fields)), _SPAN_FIELDS),
    )


def _merge_contamination(left: Column, right: Column) -> Column:
    """Combine the results of two automata, merging adjacent or overlapping spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = last_span.withField(
            "end_word", greatest(last_span.end_word, span.end_word)
        )
        extended_span = extended_span.withField(
            "end", greatest(last_span.end, span.end)
        )
        merged_spans = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        return when(last_span.end_word >= span.first_word, merged_spans).otherwise(
            array_append(acc, span)
        )

    spans = aggregate(
        sort_array(concat(left.spans, right.spans)),
        array().cast(f"array<{_SPAN_TYPE}>"),
        merge_span,
    )
    item_ids = sort_array(array_union(left.item_ids, right.item_ids))
    return struct(
        left.n_words.alias("n_words"), item_ids.alias("item_ids"), spans.alias("spans")
    ).alias("found")
