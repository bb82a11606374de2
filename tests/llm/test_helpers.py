"""Test word splitting, array expressions and salted joins."""

import re
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, lit, spark_partition_id

from retrolens.functions.columns import create_local_df
from retrolens.llm.expressions import prefix_sums
from retrolens.llm.frames import (
    nest_row,
    salted_lookup_join,
    unnest_row,
    with_group_aggregates,
)
from retrolens.llm.words import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    iter_text_slices,
    split_words,
)
from tests.llm.corpus import lower
from tests.support import assert_rows

TEXTS = st.lists(st.none() | st.text("aB \n\x00é😀_,", max_size=30), max_size=6)


@pytest.mark.parametrize(
    "folding, pattern",
    [(WHITESPACE_TRANSLATION, r"[^ \n]+"), (PUNCTUATION_TRANSLATION, r"[abé😀]+")],
    ids=["white space", "punctuation"],
)
@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_regex_and_hashes_consistently(folding, pattern, texts):
    expected = [re.findall(pattern, lower(text)) for text in texts]
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], folding)
    actual = [word.decode() for word in words.strings().to_pylist()]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == list(map(len, expected)) and actual == sum(
        expected, []
    )
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_slices_cover_each_text_exactly_once():
    texts = pa.array(["a" * 25, None, "b", "c" * 9, "d"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in iter_text_slices(texts, 10)
    ] == [(0, 1), (1, 4), (4, 5)]
    assert list(iter_text_slices(texts[:0])) == []


def test_prefix_sums_handles_any_array_length(spark):
    arrays = [list(range(1, length + 1)) for length in range(19)]
    df = create_local_df(spark, zip(arrays), "numbers array<int>")
    assert_rows(
        df.select(prefix_sums(col("numbers"))),
        [(list(accumulate(values)),) for values in arrays],
    )


def test_nest_row_round_trip_handles_special_and_conflicting_column_names(spark):
    df = create_local_df(spark, [(1, 2, 3)], "row int, `a.b``` int, Score int")
    restored_df = unnest_row(nest_row(df, score=lit(9)), ["score"])
    assert restored_df.first().asDict() == {"row": 1, "a.b`": 2, "score": 9}


def test_salted_joins_spread_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(9000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = session.range(9000).selectExpr(
        "id AS key", "IF(id = 0, 3000L, 1L) AS size"
    )
    group_size = count("*").alias("size")
    for joined_df in (
        with_group_aggregates(skewed_df, "key", "id", [group_size]),
        salted_lookup_join(skewed_df, lookup_df, "key", "id"),
    ):
        result_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
        assert result_pdf["size"].value_counts().to_dict() == {1: 6000, 3000: 3000}
        assert result_pdf.task.value_counts().max() < 0.25 * 9000
