"""Tests for streaming jobs across restarts, covering late data, duplicate rows and batch replay."""

import pytest

from retrolens.functions.columns import create_local_df
from retrolens.operators.cohorts import ThresholdOutcome
from retrolens.sources.keyed_table import KeyedTable
from retrolens.streaming import jobs
from retrolens.streaming.feeds import LandingFolder
from tests.support import (
    InMemoryTables,
    assert_rows,
    day,
    diagnosis,
    measurement_row,
    prescription,
)


@pytest.fixture
def run(tmp_path):
    return jobs.StreamConfig(str(tmp_path / "progress"), state_partitions=2)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends rows to a table's landing folder and returns a stream over that folder."""

    def append_rows(table_name, *rows):
        landing = LandingFolder(spark, str(tmp_path))
        InMemoryTables(spark, **{table_name: rows})[table_name].write.parquet(
            landing.path(table_name), mode="append"
        )
        return landing[table_name]

    return append_rows


def simulate_crash_before_commit(tmp_path, batch_id):
    """Delete a batch's commit files from the checkpoint to simulate a crash between its write and its commit."""
    for commit_file in (tmp_path / "progress" / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


def test_threshold_cohort_updates_labels_from_negative_to_positive(
    spark, tmp_path, land, run
):
    table = KeyedTable(spark, str(tmp_path / "cohort"), ["person_id"])

    def run_batch(*rows):
        jobs.maintain_threshold_cohort(
            land("measurement", *rows), ThresholdOutcome(1), table, run
        ).awaitTermination()

    run_batch(
        measurement_row(1, 0, 1.0),
        measurement_row(2, 5, 2.0),
        measurement_row(3, 0, 1.0),
    )
    run_batch(
        measurement_row(1, 9, 2.0),
        measurement_row(2, -900, 3.0),
        measurement_row(2, -999, 1.0),
        measurement_row(4, 0, 1.2),
    )
    assert_rows(table.read(), [(1, 1, day(9)), (2, 1, day(-900)), (3, 0, day(0))])
    assert spark.read.parquet(f"{table.folder}/version=1").count() == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_latest_measurements_deduplicates_redelivered_rows(spark, tmp_path, land, run):
    table = KeyedTable(
        spark,
        str(tmp_path / "latest"),
        ["person_id", "index_date", "measurement_concept_id"],
    )
    cohort_df = create_local_df(
        spark, [(1, day(0))], "person_id bigint, index_date date"
    )
    first_row = measurement_row(1, -2, 5.0, measurement_id=1)
    late_row = measurement_row(1, -300, 9.0, measurement_id=2)
    for rows in (
        [first_row],
        [first_row, late_row, measurement_row(1, 0, 7.0, measurement_id=3)],
    ):
        jobs.maintain_latest_measurements(
            land("measurement", *rows), cohort_df, table, run
        ).awaitTermination()
    assert_rows(
        table.read().select("results", "measurement_date", "value"), [(2, day(-2), 5.0)]
    )


def test_confusion_counts_are_idempotent_on_batch_replay(spark, tmp_path, land, run):
    table = KeyedTable(spark, str(tmp_path / "counts"), ["model_name"])

    def run_batch(*label_pairs):
        rows = [
            {"model_name": "m", "y_true": y_true, "y_pred": y_pred}
            for y_true, y_pred in label_pairs
        ]
        jobs.maintain_confusion_counts(
            land("scored_set", *rows), ["model_name"], table, run
        ).awaitTermination()

    run_batch((0, 0))
    run_batch((0, 1), (1, 1))
    simulate_crash_before_commit(tmp_path, 1)
    run_batch((0, 1), (0, 1))
    assert_rows(table.read(), [("m", 1, 3, 0, 1, 0.75, 0.0)])


def test_exposure_outcome_pairs_are_appended_exactly_once_in_any_arrival_order(
    spark, tmp_path, land, run
):
    output_path = str(tmp_path / "pairs")

    def run_batch(prescriptions, diagnoses):
        streams = land("drug_exposure", *prescriptions), land(
            "condition_occurrence", *diagnoses
        )
        jobs.emit_exposure_outcome_pairs(
            *streams, [1], [1], output_path, run
        ).awaitTermination()

    exposure_row = prescription(1, 0, drug_exposure_id=1)
    outcome_row = diagnosis(1, 3, condition_occurrence_id=7)
    run_batch([exposure_row], [])
    run_batch([exposure_row], [outcome_row])
    simulate_crash_before_commit(tmp_path, 1)
    run_batch([prescription(1, 800, drug_exposure_id=2)], [outcome_row])
    assert_rows(
        spark.read.parquet(output_path), [(1, 7, 1, 3, True), (2, 7, 1, -797, False)]
    )
