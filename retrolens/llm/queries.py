"""Queries that run each operator on a full table with production settings. Each takes ``(spark, data_dir)``.

The data directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

import os
from itertools import cycle, islice
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from retrolens.llm import quality, warc
from retrolens.llm.decontamination import with_contamination
from retrolens.llm.expressions import text_or_empty
from retrolens.llm.frames import stored
from retrolens.llm.language_model import score_texts
from retrolens.llm.mixing import MixResult, mix_sources
from retrolens.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_components,
)
from retrolens.llm.sharding import pack_shards, with_load_metrics
from retrolens.llm.token_counts import count_tokens, read_tokenizer
from retrolens.llm.toxicity import fit_toxicity_model, with_toxicity
from retrolens.workspace import make_temp_path

NUM_SHARDS = 8
CONTEXT_TOKENS = 2048
SOURCE_WEIGHT_CYCLE = (3, 1, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold() -> Column:
    """Return a document's fold (0 to 4), derived deterministically from its ID."""
    return crc32(col("doc_id").cast("string")) % 5


def build_training_mix(documents: DataFrame) -> MixResult:
    """Mix sources to a budget of 150% of all words, cycling weights 3, 1, 2 in name order, up to two epochs each."""
    return mix_sources(
        documents,
        lambda sources: list(islice(cycle(SOURCE_WEIGHT_CYCLE), len(sources))),
        budget=1.5,
        max_epochs=2,
        block_tokens=CONTEXT_TOKENS,
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 8 shards balanced by bytes, words and rows, co-locating identical texts."""
    metrics_df = with_load_metrics(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    metadata_df = stored(
        metrics_df.withColumn("text_crc32", crc32(text_or_empty("text"))).drop("text")
    )
    return pack_shards(metadata_df, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def cached_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens with a cold cache, and flag those over the context length."""
    tokenizer = read_tokenizer(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ignores_spacing=True
    )
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        make_temp_path(spark, "token_cache"),
    ).counts
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and results under the minimal and standard policies."""
    metrics_df = quality.write_quality_metrics(
        read_table(spark, data_dir, "documents"),
        make_temp_path(spark, "quality_ledger"),
    )
    base_failed = ~quality.MINIMAL_POLICY.keeps(col("failed"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = quality.apply_policy(metrics_df, quality.STANDARD_POLICY)
    return evaluated_df.select(
        "doc_id",
        *metric_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failed",
        "policy",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_contamination(
        documents, read_table(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with fold 1 held out."""
    result = score_texts(
        read_table(spark, data_dir, "documents"), training=fold() != 1, order=3
    )
    return result.scores.selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        f"{result.totals.tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives and return the records read back."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = make_temp_path(spark, "archives")
    warc.write_archives(pages, archive_dir)
    records_df = stored(
        warc.read_archives(spark, archive_dir).drop("payload", "archive", "url")
    )
    id_type = pages.schema["page_id"].dataType
    return warc.resolve_revisits(records_df).select(
        col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("response_page_id").cast(id_type).alias("refers_to"),
    )


def source_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix uses from each document, with its source's size and target."""
    usage_df = build_training_mix(read_table(spark, data_dir, "documents")).usage
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 3-word shingle similarity of at least 0.85."""
    return find_near_duplicate_components(
        read_table(spark, data_dir, "documents"), SimilarityConfig(3, threshold=0.85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained with the labels of fold 0 held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(fold() != 0)
    )
    score = col("toxicity")
    return with_toxicity(documents, model).select(
        "doc_id",
        (fold() == 0).alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )
