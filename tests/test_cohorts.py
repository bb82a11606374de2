"""Tests for cohort definitions on hand-written rows, and for cohort storage."""

import hashlib
from pathlib import Path

import pytest

from retrolens.operators import cohorts
from retrolens.sources import keyed_table
from retrolens.sources.keyed_table import KeyedTable
from tests.support import (
    InMemoryTables,
    assert_rows,
    day,
    diagnosis,
    measurement_row,
    observation_period_row,
)

OUTCOME = cohorts.ThresholdOutcome(concept_id=1, threshold=1.2)

MEASUREMENTS = [
    *(
        measurement_row(1, 0, 1.0),
        measurement_row(1, 5, 2.0),
        measurement_row(1, 9, 3.0),
    ),
    *(measurement_row(2, 0, 2.0), measurement_row(2, 5, 1.0)),
    *(
        measurement_row(3, 0, 1.2),
        measurement_row(3, 4, 1.1),
        measurement_row(3, 4, 1.1),
        measurement_row(3, 2, float("nan")),
        measurement_row(3, 1, 9.0, concept=2),
    ),
    *(
        measurement_row(4, 0, 1.2),
        measurement_row(5, 0, None),
        measurement_row(6, 0, float("nan")),
    ),
]
EXPECTED_COHORT = [(1, 1, day(5)), (2, 1, day(0)), (3, 0, day(4))]


def measurements(spark, rows):
    return InMemoryTables(spark, measurement=rows)["measurement"]


def test_ignores_missing_values_and_values_equal_to_threshold(spark):
    assert_rows(
        cohorts.build_threshold_cohort(measurements(spark, MEASUREMENTS), OUTCOME),
        EXPECTED_COHORT,
    )


def test_counts_are_zero_not_null_for_empty_input(spark):
    tables = InMemoryTables(spark)
    source_dfs = (
        tables[name] for name in ("measurement", "observation_period", "person")
    )
    attrition_df = cohorts.compute_threshold_attrition(*source_dfs, OUTCOME)
    assert [row.persons for row in attrition_df.collect()] == [0] * 7
    assert_rows(
        cohorts.sweep_thresholds(tables["measurement"], 1, [1.0, 2.0]),
        [(1.0, 0, 0, 0), (2.0, 0, 0, 0)],
    )


def test_recurring_diagnosis_returns_first_or_all_distinct_dates(spark):
    rows = [
        diagnosis(1, 7),
        diagnosis(1, 3),
        diagnosis(1, 3),
        diagnosis(2, 0, concept=2),
    ]
    conditions_df = InMemoryTables(spark, condition_occurrence=rows)[
        "condition_occurrence"
    ]
    outcome = cohorts.DiagnosisOutcome(1)
    assert_rows(cohorts.build_outcome_cohort(conditions_df, outcome), [(1, day(3))])
    assert_rows(
        cohorts.build_outcome_cohort(conditions_df, outcome, first_only=False),
        [(1, day(3)), (1, day(7))],
    )


@pytest.mark.parametrize("observed_window, shift", [(False, 0), (True, 365)])
def test_random_index_dates_match_seeded_hash(spark, observed_window, shift):
    rows = [
        observation_period_row(1, 0, 364),
        observation_period_row(2, 0, 365),
        observation_period_row(3, 400, 0),
        observation_period_row(-4, 0, 4000),
        observation_period_row(2**62, 0, 900),
    ]
    periods_df = InMemoryTables(spark, observation_period=rows)["observation_period"]

    def expected_row(person_id, period_days):
        hash_bucket = (
            int(hashlib.md5(f"{person_id}_7".encode()).hexdigest()[:8], 16) % 10**6
        )
        return person_id, day(hash_bucket * (period_days - 365) // 10**6 + shift)

    index_dates_df = cohorts.assign_random_index_dates(
        periods_df, seed=7, observed_window=observed_window
    )
    assert_rows(
        index_dates_df.select("person_id", "index_date"),
        [expected_row(2, 365), expected_row(-4, 4000), expected_row(2**62, 900)],
    )


def test_retention_removes_only_superseded_versions_from_same_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FULL_VERSION_EVERY", 2)
    KeyedTable(spark, str(tmp_path), ["id"]).upsert(
        spark.range(1).selectExpr("id", "0 AS batch")
    )
    table = KeyedTable(spark, str(tmp_path), ["id"], retained_versions=2)
    for batch in range(1, 5):
        table.upsert(
            spark.range(batch, batch + 1).selectExpr("id", f"{batch} AS batch")
        )
    assert table.versions() == [0, 2, 3, 4]
    assert (table.read().count(), table.read(as_of=3).count()) == (5, 4)
    with pytest.raises(FileNotFoundError, match="not retained"):
        table.read(as_of=1)
