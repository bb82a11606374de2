"""Vectorized tokenization and word hashing for batches of texts within a task.

Words and n-grams are identified by 64-bit hashes. Any given pair collides with probability 2^-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_SLICE_BYTES = 1 << 20
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return bytes(
        _SPACE if is_separator(bytes([code])) else code for code in range(256)
    ).lower()


WHITESPACE_TRANSLATION = _build_translation_table(bytes.isspace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


class WordBuffer(NamedTuple):
    """The words of a batch of texts, as byte ranges of a single buffer in which each text is preceded by a space.

    Text ``i`` starts at byte ``text_starts[i]`` and contains the words in the range ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = (
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * (counts_to_run_positions(tail_counts) + 1)
        tail_blocks = (
            blocks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64_mix(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return splitmix64_mix(hashes)

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        offsets = counts_to_offsets(self.ends - self.starts)
        return to_binary_column(self.data[self.data != _SPACE], offsets)


def split_words(texts: pa.Array, translation_table: bytes) -> WordBuffer:
    """Tokenize ``texts`` into words, lowercasing A-Z. A null text has no words."""
    padded = pc.binary_join_element_wise(
        "", pc.fill_null(texts.cast(pa.string()), ""), " "
    )
    data = np.frombuffer(
        from_binary_column(padded, np.uint8).tobytes().translate(translation_table)
        + b" " * 8,
        np.uint8,
    )
    text_starts = counts_to_offsets(pc.binary_length(padded).to_numpy()) + 1
    is_word_byte = data != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    return WordBuffer(
        data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def extend(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram extended by one word."""
    return splitmix64_mix(ngram_hashes * GOLDEN_GAMMA + word_hashes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def counts_to_run_positions(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to each element's position within its run."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row ``i`` holds the raw bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int64)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_column(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return the concatenated bytes of all rows in a binary column as a flat array of ``dtype``."""
    array = column.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets, data = array.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [array.offset, array.offset + len(array)]
    ]
    return np.frombuffer(data[start:end] if end > start else b"", dtype)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive row slices of ``texts``, each exceeding ``target_bytes`` by at most one text."""
    offsets = counts_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy() + 1)
    boundaries = [*find_run_starts(offsets[:-1] // target_bytes).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def map_text_batches(
    function: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply ``function`` to ``text`` as an Arrow UDF, in slices small enough to bound its memory use."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    return arrow_udf(apply, result_type).asNondeterministic()(text.cast("string"))
