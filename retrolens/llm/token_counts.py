"""Token counting with a cache keyed by digests of the normalised text and the tokenizer version.

Each run joins its digests to the cached counts, encodes each distinct cache miss once and appends the new counts.
Duplicates, reruns and overlapping crawls therefore cost only a hash, and a changed tokenizer never reads stale counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from importlib import metadata
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, octet_length, regexp_replace, trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from retrolens.functions.columns import column, create_local_df
from retrolens.llm.expressions import digest, text_or_empty
from retrolens.llm.frames import salted_lookup_join, shuffles_released, stored
from retrolens.llm.words import counts_to_offsets, iter_text_slices
from retrolens.operators.skew import make_key_prefilter
from retrolens.workspace import list_matching_paths

TokenCounter = Callable[[pa.Array], np.ndarray]

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "digest binary, n_tokens long"
# Batch sizes in bytes for word-level deduplication and for each tokenizer call, respectively.
_WORD_SLICE_BYTES = 12 << 20
_ENCODE_SLICE_BYTES = 256 << 10
_WHITESPACE_TEST_TEXT = " It's  a\ttest,\n12 . ́é ΟΔΟΣ\r\n<|endoftext|> x "


class TokenizerFile(NamedTuple):
    """The contents of a tokenizer file, read on the driver so that executors need no local copy.

    ``ignores_spacing`` declares that whitespace only separates words. Texts that differ only in whitespace then
    share a cache entry, and a word repeated within a batch is encoded once.
    """

    library: str
    content: bytes
    ignores_spacing: bool

    @property
    def version(self) -> str:
        """A hash of everything that affects token counts: file contents, library version and normalisation."""
        config_json = json.dumps(
            [self.library, metadata.version(self.library), self.ignores_spacing]
        )
        return hashlib.sha256(config_json.encode() + self.content).hexdigest()


class TokenCounts(NamedTuple):
    """The token ``counts`` from a run and the number of distinct texts ``encoded`` (cache misses)."""

    counts: DataFrame
    encoded: int


def read_tokenizer(path: str | Path, ignores_spacing: bool = False) -> TokenizerFile:
    """Read a tokenizers ``.json`` or sentencepiece ``.model`` file, checking ``ignores_spacing`` on a sample text."""
    path = Path(path)
    if path.suffix not in _LIBRARY_BY_EXTENSION:
        raise ValueError(
            f"A tokenizer file must end in {' or '.join(_LIBRARY_BY_EXTENSION)}, unlike {path.name}."
        )
    tokenizer = TokenizerFile(
        _LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes(), ignores_spacing
    )
    if ignores_spacing:
        token_counter = _build_token_counter(tokenizer.library, tokenizer.content)
        sample = pa.array([_WHITESPACE_TEST_TEXT])
        if token_counter(sample)[0] != _count_by_words(token_counter, sample)[0]:
            raise ValueError(f"The counts of {path.name} depend on white space.")
    return tokenizer


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenCounts:
    """Return each row's ID, ``n_bytes`` and ``n_tokens``, reading from and appending to the cache in ``cache_dir``.

    Full texts are counted, without added special tokens, truncation or padding. Null text is treated as empty and
    has no tokens. Null and duplicate IDs are passed through, other columns are ignored, and empty input gives
    empty output. Duplicate cache entries from failed or concurrent runs are harmless.
    """
    spark = documents.sparkSession
    partition_path = f"{cache_dir}/tokenizer={tokenizer.version}"
    text = text_or_empty(text_column)
    texts_df = documents.select(
        column(id_column).alias("id"),
        octet_length(text).cast("long").alias("n_bytes"),
        (_normalize_whitespace(text) if tokenizer.ignores_spacing else text).alias(
            "text"
        ),
    ).withColumn("digest", digest(col("text")))
    keys_df = stored(texts_df.drop("text"))

    misses_df = stored(
        keys_df.select("digest")
        .distinct()
        .join(_read_cached_counts(spark, partition_path), "digest", "left_anti")
    )
    num_misses = misses_df.count()
    if num_misses:
        with shuffles_released(spark):
            _encode_texts(
                _deduplicate_cache_misses(texts_df, misses_df), tokenizer
            ).write.mode("append").parquet(partition_path)
    counts_df = salted_lookup_join(
        keys_df, _read_cached_counts(spark, partition_path), "digest", spread_by="id"
    )
    return TokenCounts(
        counts_df.select(col("id").alias(id_column), "n_bytes", "n_tokens"), num_misses
    )


def _normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to one space and trim. The regex skips single spaces, which are the common case."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def _read_cached_counts(spark: SparkSession, path: str) -> DataFrame:
    if not list_matching_paths(spark, path, "*.parquet"):
        return create_local_df(spark, [], _CACHE_SCHEMA)
    cache_df = spark.read.schema(_CACHE_SCHEMA).parquet(path)
    return cache_df.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _deduplicate_cache_misses(texts_df: DataFrame, misses_df: DataFrame) -> DataFrame:
    """Return one text per cache miss. Duplicates, and cache hits if misses are few, are dropped before the shuffle."""
    candidates_df = (
        make_key_prefilter(misses_df)(texts_df, ["digest"])
        .groupBy("digest")
        .agg(any_value("text").alias("text"))
    )
    return candidates_df.join(misses_df, "digest")


def _encode_texts(texts_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    content_broadcast = texts_df.sparkSession.sparkContext.broadcast(tokenizer.content)
    library = tokenizer.library
    ignores_spacing = tokenizer.ignores_spacing

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        token_counter = None
        for batch in batches:
            token_counter = token_counter or _build_token_counter(
                library, content_broadcast.value
            )
            counts = (
                _count_by_words(token_counter, batch["text"])
                if ignores_spacing
                else token_counter(batch["text"])
            )
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

    return texts_df.mapInArrow(encode_batches, _CACHE_SCHEMA)


def _build_token_counter(library: str, content: bytes) -> TokenCounter:
    """Build a function that maps an array of strings to their token counts."""
    if library == "sentencepiece":
        encode = partial(
            SentencePieceProcessor(model_proto=content).encode, num_threads=1
        )
    else:
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)

    def count_batch(strings: pa.Array) -> np.ndarray:
        slices = iter_text_slices(strings, _ENCODE_SLICE_BYTES)
        return np.fromiter(
            (
                len(tokens)
                for row_slice in slices
                for tokens in encode(strings[row_slice].to_pylist())
            ),
            np.int64,
        )

    return count_batch


def _count_by_words(token_counter: TokenCounter, texts: pa.Array) -> np.ndarray:
    """Sum the per-word token counts of each text, encoding each distinct word once per slice of texts."""
    totals = []
    for row_slice in iter_text_slices(texts, _WORD_SLICE_BYTES):
        words = pc.ascii_split_whitespace(texts[row_slice])
        dict_encoded = words.flatten().dictionary_encode()
        cumulative_counts = counts_to_offsets(
            token_counter(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()]
        )
        totals.append(np.diff(cumulative_counts[words.offsets.to_numpy()]))
    return np.concatenate(totals)
