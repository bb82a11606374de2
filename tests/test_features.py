"""Tests for lookback windows, feature columns and column naming."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retrolens.functions.columns import create_local_df
from retrolens.operators import naming, skew
from retrolens.operators.features import (
    FEW_INDEX_DATES_THRESHOLD,
    ConceptLists,
    with_lookback_features,
)
from retrolens.operators.lookback import get_domain_events, lookback_join
from retrolens.queries import features as feature_queries
from retrolens.queries.features_sql import NAMED_DEMOGRAPHICS, member_features_sql
from retrolens.sources.tables import ParquetTables
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    InMemoryTables,
    assert_matches_sql,
    assert_rows,
    day,
    diagnosis,
    drug_era_row,
    measurement_row,
    observation_period_row,
)


def make_cohort_df(spark, *members):
    rows = [(person_id, day(offset)) for person_id, offset in members]
    return create_local_df(spark, rows, "person_id bigint, index_date date")


DAY_OFFSETS = st.one_of(st.integers(-400, 400), st.integers(-40_000, 40_000))


@settings(max_examples=12, deadline=None, derandomize=True)
@given(
    st.sets(DAY_OFFSETS, min_size=8),
    st.lists(st.tuples(DAY_OFFSETS, DAY_OFFSETS), min_size=40),
    st.sampled_from([1, 30, 365, 5000]),
)
def test_lookback_join_returns_each_overlap_exactly_once(
    spark, index_days, intervals, window_days
):
    eras_df = get_domain_events(
        InMemoryTables(
            spark, drug_era=[drug_era_row(1, *interval) for interval in intervals]
        ),
        "exposure",
    )
    joined_df = lookback_join(
        make_cohort_df(spark, *((1, index_day) for index_day in index_days)),
        eras_df,
        window_days,
    )
    expected = [
        (event_id, day(index_day))
        for event_id, (start, end) in enumerate(intervals, 1)
        for index_day in index_days
        if start < index_day and end >= index_day - window_days
    ]
    assert_rows(joined_df.select("event_id", "index_date"), expected)


def test_lookback_window_includes_start_date_and_excludes_index_date(spark):
    tables = InMemoryTables(
        spark,
        condition_occurrence=[
            diagnosis(1, offset, concept)
            for concept, offset in enumerate([0, -1, -365, -366])
        ],
        drug_era=[
            drug_era_row(1, *interval, concept)
            for concept, interval in enumerate(
                [(0, 9), (-1, 9), (-999, -365), (-999, -366)]
            )
        ],
    )
    concepts = ConceptLists(exposure=range(4), condition=range(4))
    features_df = with_lookback_features(
        make_cohort_df(spark, (1, 0)), tables, concepts, burden=False
    )
    assert_rows(features_df, [(1, day(0), 0, 1, 1, 0, 0, 1, 1, 0)])


@pytest.mark.parametrize("burden", [True, False])
def test_lab_value_comes_from_latest_measurement_date(spark, burden):
    measurements = [
        *(
            measurement_row(1, -9, 7.0, 1),
            measurement_row(1, -2, 1.0, 1),
            measurement_row(1, -2, 3.0, 1),
            measurement_row(1, -2, float("nan"), 1),
            measurement_row(1, 0, 8.0, 1),
        ),
        *(measurement_row(1, -9, 7.0, 2), measurement_row(1, -2, None, 2)),
    ]
    concepts = ConceptLists(measurement=[1, 2, 3, 1])
    tables = InMemoryTables(spark, measurement=measurements)
    features_df = with_lookback_features(
        make_cohort_df(spark, (1, 0), (1, -5), (2, 0)), tables, concepts, burden=burden
    )
    expected = [
        (1, day(0), 3.0, None, None),
        (1, day(-5), 7.0, 7.0, None),
        (2, day(0), None, None, None),
    ]
    assert_rows(
        features_df.select("person_id", "index_date", *concepts.columns()), expected
    )


def test_burden_features_use_distinct_counts_and_longest_observation(spark):
    visit = {
        "visit_occurrence_id": 5,
        "person_id": 1,
        "visit_concept_id": 0,
        "visit_start_date": day(-3),
    }
    tables = InMemoryTables(
        spark,
        visit_occurrence=[visit, visit, {**visit, "visit_occurrence_id": 6}],
        drug_era=[drug_era_row(1, -9, -1), drug_era_row(1, -30, -20)],
        condition_occurrence=[
            diagnosis(1, -1, 0),
            diagnosis(1, -2, 0),
            diagnosis(1, -2, 5),
        ],
        observation_period=[
            observation_period_row(1, -10, 0),
            observation_period_row(1, -50, 5),
            observation_period_row(1, -50, -1),
            observation_period_row(1, -99, -1),
        ],
    )
    features_df = with_lookback_features(make_cohort_df(spark, (1, 0), (2, 0)), tables)
    assert_rows(features_df, [(1, day(0), 2, 1, 2, 50), (2, day(0), 0, 0, 0, 0)])


def test_computes_features_for_person_with_many_index_dates(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    write_edge_case_tables(tmp_path, seed=3)
    tables = ParquetTables(spark, str(tmp_path))
    tables.create_views(["measurement"])
    cohort_sql = (
        "SELECT DISTINCT person_id, measurement_date AS index_date FROM measurement"
    )
    assert (
        spark.sql(cohort_sql).filter("person_id = 1").count()
        > FEW_INDEX_DATES_THRESHOLD
    )
    concepts = ConceptLists([1100001, 1100030], [3016723], [2100001], [4100001])
    features_df = with_lookback_features(spark.sql(cohort_sql), tables, concepts)
    assert_matches_sql(
        features_df, tmp_path, member_features_sql(cohort_sql, list(concepts.columns()))
    )


def test_events_on_or_after_index_date_do_not_leak_into_features(spark):
    def build_features(*offsets):
        tables = InMemoryTables(
            spark,
            measurement=[
                measurement_row(1, offset, float(offset)) for offset in offsets
            ],
            drug_era=[
                drug_era_row(1, offset, offset + 30, concept)
                for concept, offset in enumerate(offsets)
            ],
            condition_occurrence=[
                diagnosis(1, offset, concept) for concept, offset in enumerate(offsets)
            ],
        )
        return with_lookback_features(
            make_cohort_df(spark, (1, 0)),
            tables,
            ConceptLists(range(4), [1], [], range(4)),
        )

    assert_rows(build_features(-5, 0, 1, 400), build_features(-5).collect())


def test_concept_filters_are_pushed_down_to_parquet_scan(spark, small, capsys):
    get_domain_events(ParquetTables(spark, small), "measurement", [7, 8]).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "In(measurement_concept_id, [7,8])" in plan
    assert "value_source_value" not in plan


def test_exported_column_names_are_unique_after_suffixing(spark):
    names = {1: "a b", 2: "A B", 3: "a b 1", 4: None, 6: "Ä", 7: "ä"}
    tables = InMemoryTables(
        spark,
        concept=[
            {"concept_id": concept_id, "concept_name": name}
            for concept_id, name in names.items()
        ],
    )
    column_map = naming.build_readable_column_map(
        ConceptLists(exposure=range(1, 8)), tables["concept"]
    )
    expected = ["a_b_1", "A_B_2", "a_b_1_3", "4", "concept_5", "Ä", "ä_7"]
    assert list(column_map.values()) == [f"exposure_{name}" for name in expected]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_concept_name_lookup_handles_table_too_large_to_broadcast(
    spark, small, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    assert_matches_sql(
        feature_queries.named_demographics(spark, small), small, NAMED_DEMOGRAPHICS
    )
