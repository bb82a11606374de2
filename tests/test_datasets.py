"""Tests for building, cleaning and exporting labelled datasets."""

from collections import Counter
from dataclasses import replace

import pytest

from retrolens.functions.columns import create_local_df
from retrolens.operators import dataset
from retrolens.operators.cohorts import DiagnosisOutcome, ThresholdOutcome
from retrolens.operators.features import ConceptLists
from retrolens.plans.dataset import (
    DatasetSpec,
    RowSelection,
    build_dataset,
    export_dataset,
)
from retrolens.queries.preparation_sql import MAJORITY_LABEL_ROWS
from retrolens.queries.study import ALL_FEATURES, read_labelled_dataset
from tests.support import (
    InMemoryTables,
    assert_matches_sql,
    assert_rows,
    day,
    diagnosis,
    drug_era_row,
    measurement_row,
    observation_period_row,
    read_csv_parts,
)

SPEC = DatasetSpec(
    ThresholdOutcome(1, 1.2),
    ConceptLists(exposure=[10, 11, 10], measurement=[1, 2]),
    burden=False,
)


@pytest.fixture(scope="module")
def clinic(spark):
    return InMemoryTables(
        spark,
        person=[
            {"person_id": 1, "year_of_birth": 1970, "gender_concept_id": 5},
            {"person_id": 2},
        ],
        measurement=[
            measurement_row(1, 0, 2.0),
            measurement_row(2, 9, 1.0),
            measurement_row(3, 0, 2.0),
            measurement_row(1, -1, 4.0, concept=3),
        ],
        observation_period=[
            observation_period_row(2, 0, 365),
            observation_period_row(2, 0, 365),
        ],
        drug_era=[
            drug_era_row(1, -5, -2, 10),
            drug_era_row(1, -5, -2, 12),
            drug_era_row(3, -5, -2, 12),
        ],
        condition_occurrence=[diagnosis(1, 0, 7), diagnosis(1, 30, 7)],
        concept=[{"concept_id": 10, "concept_name": "a.b, `c` d"}],
    )


def test_export_uses_readable_names_and_drops_identifier_leakage_and_empty_columns(
    clinic, tmp_path
):
    export = build_dataset(clinic, SPEC, str(tmp_path)).export
    exported_pdf = read_csv_parts(export.path).sort_values("label").fillna("missing")
    assert list(exported_pdf.columns) == [
        "age_at_outcome",
        "exposure_a.b,_`c`_d",
        "measurement_concept_2",
        "label",
    ]
    assert exported_pdf.values.tolist() == [[0, 0, 0.0, 0], [50, 1, "missing", 1]]
    assert (export.positives, export.negatives) == (1, 1)


@pytest.mark.parametrize("rule, filled", [("none", None), ("all", 0.0)])
def test_fill_missing_rule_applies_to_both_classes(clinic, tmp_path, rule, filled):
    spec = replace(SPEC, fill_missing=rule, anchor_at_first_reading=True)
    features_df = build_dataset(clinic, spec, str(tmp_path)).features
    assert_rows(
        features_df.select("label", "index_date", "measurement_2"),
        [(1, day(0), filled), (0, day(9), filled)],
    )


def test_drops_only_all_zero_columns(spark):
    schema = "zeros int, nulls int, mixed double, text string, label int"
    df = create_local_df(
        spark, [(0, None, 0.0, "0", 0), (0, None, None, "0", 0)], schema
    )
    assert dataset.drop_all_zero_columns(df).columns == [
        "nulls",
        "mixed",
        "text",
        "label",
    ]


def test_export_supports_majority_filter_deduplication_and_sampling(spark, tmp_path):
    df = create_local_df(
        spark,
        [(1, 1), (1, 1), (1, 0), (2, 0), (2, 1), (3, 0), (None, 0)],
        "`x.y` int, label int",
    )
    path = str(tmp_path / "dataset.parquet")
    export_dataset(df, path, RowSelection(majority_only=True, deduplicate=True))
    assert_rows(spark.read.parquet(path), [(1, 1), (2, 0), (3, 0), (None, 0)])
    sampled_export = export_dataset(df, path, RowSelection(max_per_class=3))
    assert (sampled_export.positives, sampled_export.negatives) == (3, 3)


def test_majority_label_filter_handles_hot_keys(spark, medium):
    majority_df = dataset.filter_majority_label_rows(
        read_labelled_dataset(spark, medium), ALL_FEATURES, hot_rows=2
    )
    assert_matches_sql(
        majority_df.select("row_id", "label", "group_rows", "kept_rows"),
        medium,
        MAJORITY_LABEL_ROWS,
    )


def test_majority_label_is_computed_per_training_fold(spark):
    columns = [
        "id",
        "nullif(id % 9, 0) AS x",
        "int(pmod(hash(id), 2)) AS label",
        "pmod(hash(id, 1), 3) + 1 AS fold",
    ]
    df = spark.range(70).selectExpr(*columns)
    rows = df.collect()

    def has_minority_label(row, fold):
        label_counts = Counter(
            other.label for other in rows if other.x == row.x and other.fold != fold
        )
        return row.fold != fold and row.label != int(label_counts[1] > label_counts[0])

    expected = [
        (row.id, [fold for fold in (1, 2, 3) if has_minority_label(row, fold)])
        for row in rows
    ]
    assert_rows(
        dataset.with_minority_folds(df, ["x"], "fold", 3).select("id", "removed_in"),
        expected,
    )


def test_row_ids_are_unique_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(dataset, "_COPIES_PER_CHUNK", 7)
    df = spark.range(200).selectExpr("nullif(id % 2, 0) AS a", "nullif(id % 3, 0) AS b")
    keyed_df = dataset.with_row_ids(df)
    assert keyed_df.select("row_id").distinct().count() == 200
    assert_rows(keyed_df.drop("row_id"), df.collect())
    assert_rows(dataset.with_row_ids(df.repartition(3)), keyed_df.collect())
