"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage processes texts without truncation, returns an empty result for empty input, and preserves
all input columns regardless of their names or null values. Only the last stage adds columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retrolens.llm.decontamination import drop_contaminated
from retrolens.llm.frames import nest_row, shuffles_released, unnest_row
from retrolens.llm.near_duplicates import drop_near_duplicates
from retrolens.llm.queries import NUM_SHARDS, read_table, build_training_mix
from retrolens.llm.sharding import pack_shards, with_load_metrics
from retrolens.llm.toxicity import drop_toxic, fit_toxicity_model
from retrolens.workspace import make_temp_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents with a toxicity probability above 0.5.

    Ties are kept. Null and empty texts are scored at the base rate, and duplicate rows get the same prediction.
    """
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% 5-word shingle similarity, keeping the smallest id per cluster.

    Null and empty texts are not clustered, null ids sort last, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, so that each document appears zero, one or two times.

    Null counts as its own source, duplicate rows count as separate documents, and texts with no words are dropped.
    """
    return build_training_mix(docs).documents


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, balancing bytes, words and rows across shards.

    Null texts are treated as empty. Duplicate rows go to the same shard but get distinct slots.
    """
    metrics_df = with_load_metrics(
        nest_row(docs, doc_id=docs["doc_id"], text=docs["text"])
    ).drop("text")
    return unnest_row(pack_shards(metrics_df, NUM_SHARDS), ["shard", "slot"])


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = make_temp_path(spark, "corpus")
    for name, stage in STAGES:
        with shuffles_released(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}.parquet")
        docs = read_table(spark, staging_dir, name)
    return docs
