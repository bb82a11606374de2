"""Data skew tests in which exact duplicates of one row, including its ID, make up a third of the table."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from retrolens.llm import frames
from retrolens.llm.mixing import mix_sources
from retrolens.llm.sharding import pack_shards, with_load_metrics
from tests.support import assert_rows

COPIES = 1000


@pytest.fixture
def rows(spark):
    ids_df = spark.range(3 * COPIES, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, NULL, id DIV 2) AS doc_id"
    )
    return ids_df.selectExpr(
        "doc_id",
        "concat_ws(' ', 'text', doc_id) AS text",
        "string(doc_id % 2) AS source",
    )


@pytest.fixture
def many_tasks(spark, no_broadcasts):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_copies_are_indexed_and_distributed_across_partitions(
    rows, many_tasks, monkeypatch
):
    monkeypatch.setattr(frames, "COPIES_PER_TASK", 15)
    counts_df = frames.stored(rows.groupBy("text").count())
    indexed_df = frames.join_with_copy_index(
        rows, counts_df, "text", "count", col("doc_id")
    )
    for start_index, result_df in enumerate(
        [indexed_df, frames.repeat_rows(counts_df, "count")]
    ):
        actual_pdf = result_df.select(
            "text", "copy", spark_partition_id().alias("task")
        ).toPandas()
        expected = [
            (text, start_index + offset)
            for text, count in counts_df.collect()
            for offset in range(count)
        ]
        assert sorted(zip(actual_pdf["text"], actual_pdf["copy"])) == sorted(expected)
        assert (
            actual_pdf[actual_pdf.text == "text"].task.value_counts().max()
            < 0.3 * COPIES
        )


def test_splitting_skewed_keys_does_not_change_mixing_or_sharding(rows, monkeypatch):
    def compute_outputs():
        mix = mix_sources(rows, {None: 1, "0": 2, "1": 1}, budget=1.25, block_tokens=64)
        return (
            mix.usage,
            mix.documents,
            pack_shards(with_load_metrics(rows), 2).drop("text_digest"),
        )

    baseline_outputs = [df.collect() for df in compute_outputs()]
    monkeypatch.setattr(frames, "COPIES_PER_TASK", 15)
    for actual_df, expected in zip(compute_outputs(), baseline_outputs):
        assert_rows(actual_df, expected)
