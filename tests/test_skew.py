"""Test that work stays balanced across tasks when one hot key holds a third of the rows."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from retrolens.operators import ordering, skew
from retrolens.operators.lookback import prefilter_events, lookback_join
from retrolens.queries import features, features_sql
from tests.support import assert_matches_sql, assert_rows, get_physical_plan

NUM_ROWS = 30_000
SKEWED_KEY_EXPR = "IF(id % 3 = 0, 0, id)"


@pytest.fixture
def session(spark):
    """Disable auto-broadcast and partition coalescing in a new session, so small data is partitioned like large data."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return new_session


def max_task_share(df):
    """Return the largest fraction of rows for which a single task computes the ``work`` column."""
    partition_sizes = (
        df.select(spark_partition_id().alias("task"), "work")
        .toPandas()
        .task.value_counts()
    )
    return max(partition_sizes) / sum(partition_sizes)


def test_lookback_join_spreads_hot_key_across_tasks(session):
    start_date_expr = "date_add(DATE '2012-01-01', int(id % 4000))"
    events = session.range(NUM_ROWS).selectExpr(
        f"{SKEWED_KEY_EXPR} AS person_id",
        f"{start_date_expr} AS start_date",
        "id AS work",
    )
    events = events.withColumn("end_date", col("start_date"))
    cohort = events.selectExpr("person_id", "start_date + 1 AS index_date").distinct()
    assert max_task_share(lookback_join(cohort, events, window_days=1)) < 0.2


def test_salting_spreads_same_day_hot_key_events_in_one_year_window(session):
    date_exprs = ["DATE '2020-01-01' AS start_date", "DATE '2020-01-01' AS end_date"]
    events = session.range(NUM_ROWS).selectExpr(
        f"{SKEWED_KEY_EXPR} AS person_id", "id AS event_id", "id AS work", *date_exprs
    )
    cohort = events.selectExpr("person_id", "start_date + 300 AS index_date").distinct()
    salted_df = lookback_join(cohort, events, window_days=365, salts=8)
    assert salted_df.count() == NUM_ROWS and max_task_share(salted_df) < 0.25


def test_running_totals_spread_skewed_group_across_tasks(session):
    counts_df = session.range(NUM_ROWS).selectExpr(
        f"{SKEWED_KEY_EXPR} % 7 AS run", "double(id) AS value", "1 AS n"
    )
    totals_df = ordering.with_running_totals(
        counts_df,
        ["run"],
        "value",
        ordering.compute_bucket_bounds(counts_df, "value"),
        ["n"],
    )
    assert max_task_share(totals_df.withColumnRenamed("n_before", "work")) < 0.25


def test_shuffled_positions_spread_each_label_across_tasks(session):
    df = session.range(NUM_ROWS).selectExpr("id", "int(id % 3 = 0) AS label")
    numbered_df = ordering.with_shuffled_position(df, "id", "label", 2, seed=1)
    assert max_task_share(numbered_df.withColumnRenamed("position", "work")) < 0.25


def test_group_totals_spread_skewed_group_across_tasks(session):
    df = session.range(NUM_ROWS, numPartitions=8).selectExpr(
        f"nullif({SKEWED_KEY_EXPR}, 0) AS content"
    )
    totals_df = skew.with_group_totals(df, ["content"], {"work": lit(1)}, hot_rows=100)
    assert max_task_share(totals_df) < 0.2
    assert_rows(totals_df.groupBy("work").count(), [(1, 20_000), (10_000, 10_000)])


@pytest.mark.parametrize("how, matches", [("left_semi", 10_002), ("left_anti", 19_998)])
def test_semi_join_persons_supports_aqe_skew_join(session, how, matches):
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", f"{SKEWED_KEY_EXPR} AS person_id"
    )
    joined_df = skew.semi_join_persons(
        df, session.range(9).selectExpr("id % 3 AS person_id"), "id", how
    )
    assert len(joined_df.collect()) == matches
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "value",
    [
        "text",
        "binary(text)",
        "struct(id, text)",
        "array(NULL, text)",
        "map(id, array(struct(text)))",
    ],
)
def test_few_wide_rows_are_not_broadcastable(spark, value):
    def make_df(width):
        text_df = spark.range(200).selectExpr(
            "id", f"IF(id % 2 = 0, repeat('x', {width}), NULL) AS text"
        )
        return text_df.selectExpr("id", f"{value} AS `odd.name`")

    assert skew.is_broadcastable(make_df(1000)) and skew.is_broadcastable(
        make_df(1000).where("id < 0")
    )
    assert not skew.is_broadcastable(make_df(skew.MAX_BROADCAST_BYTES // 100))


@pytest.mark.parametrize("window_days", [1, 365])
def test_prefilter_drops_distant_events_without_losing_matches(session, window_days):
    start_expr = "date_add(DATE '1965-01-01', int(id * 37 % 4000))"
    end_expr = f"date_add({start_expr}, int(IF(id % 5 = 0, id % 901 - 200, 0)))"
    events = (
        session.range(NUM_ROWS)
        .selectExpr(f"{SKEWED_KEY_EXPR} % 499", start_expr, end_expr)
        .toDF("person_id", "start_date", "end_date")
    )
    cohort = session.range(50).selectExpr(
        "int(id) AS person_id", "DATE '1967-01-01' + int(id * 53) AS index_date"
    )
    filtered_events = prefilter_events(cohort, 50, events, window_days)
    expected = lookback_join(cohort, events, window_days).collect()
    assert expected and filtered_events.count() < NUM_ROWS / 6
    assert_rows(lookback_join(cohort, filtered_events, window_days), expected)


def test_lookback_events_are_prefiltered_before_shuffle(session, awkward):
    events = features.lookback_events(session, awkward)
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(events))
    assert_matches_sql(events, awkward, features_sql.LOOKBACK_EVENTS)


def test_features_prefilter_events_when_cohort_is_too_large_to_broadcast(
    session, awkward, monkeypatch
):
    for module in ("skew", "features"):
        monkeypatch.setattr(f"retrolens.operators.{module}.MAX_BROADCAST_ROWS", 0)
    burden_df = features.burden_features(session, awkward)
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(burden_df))
    assert_matches_sql(burden_df, awkward, features_sql.BURDEN_FEATURES)
