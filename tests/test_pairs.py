"""Test exposure-outcome pairs, pair features and salting of skewed person IDs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from retrolens.functions.columns import create_local_df
from retrolens.operators import pairs, skew
from retrolens.operators.screening import screen_drugs
from retrolens.operators.skew import SaltingPlan, plan_skew_salting, salted_join
from retrolens.queries.features_sql import (
    BUILD_EXPOSURE_OUTCOME_PAIRS,
    DRUG_OUTCOME_SCREEN,
)
from retrolens.sources.tables import ParquetTables
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    InMemoryTables,
    assert_matches_sql,
    assert_rows,
    day,
    diagnosis,
    drug_era_row,
    prescription,
)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=2)
    return ParquetTables(spark, str(folder))


def test_enrichment_blocks_can_be_toggled(spark):
    observation_row = {
        "person_id": 1,
        "visit_occurrence_id": 2,
        "observation_concept_id": 8,
        "observation_date": day(0),
    }
    tables = InMemoryTables(
        spark,
        drug_exposure=[prescription(1, 0, visit_occurrence_id=2), prescription(1, 1)],
        condition_occurrence=[diagnosis(1, 5)],
        observation=[observation_row, {**observation_row, "visit_occurrence_id": None}],
    )
    assert_rows(
        pairs.join_exposures_to_outcomes(tables, [1], [1], blocks=[]),
        [(1, 1, 1), (1, 2, 1)],
    )
    enriched_df = pairs.join_exposures_to_outcomes(
        tables, [1], [1], blocks=["observations"]
    )
    assert_rows(enriched_df, [(1, 1, 1, 8, day(0)), (1, 2, 1, None, None)])
    assert pairs.join_exposures_to_outcomes(
        tables, [1], [1], blocks=["demographics"]
    ).isEmpty()
    with pytest.raises(ValueError, match="Unknown blocks"):
        pairs.join_exposures_to_outcomes(tables, [1], [1], blocks=["genes"])


def test_pair_features_handle_missing_columns_and_malformed_dates(spark):
    rows = [("2020-01-01", " 2020-01-11 ", float("nan")), ("soon", "2020-01-11", 4.0)]
    schema = "drug_exposure_start_date string, condition_start_date string, drug_exposure_count double"
    input_df = create_local_df(spark, rows, schema)
    features_df = pairs.with_pair_features(input_df).drop(*input_df.columns)
    assert features_df.columns == [
        "days_to_outcome",
        "outcome_after_exposure",
        "chronic_use_flag",
    ]
    assert_rows(features_df, [(10, True, False), (None, False, True)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    left = spark.range(60).selectExpr(
        "id % 4 AS person_id", "nullif(id % 5, 0) AS visit", "id % 30 AS a"
    )
    right = spark.range(40).selectExpr(
        "id % 3 AS person_id", "id % 2 + 1 AS visit", "nullif(id % 10, 0) AS b"
    )
    join_keys = ["person_id", "visit"]
    salting_plans = [SaltingPlan(0, 3, 9), SaltingPlan(1, 4, 1), SaltingPlan(3, 2, 2)]
    assert_rows(
        salted_join(left, right, join_keys, salting_plans, how),
        left.join(right, join_keys, how).collect(),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, no_broadcasts):
    df = spark.range(3000).selectExpr("IF(id < 1000, 0, id) AS person_id", "id")
    left = df.withColumnRenamed("id", "a")
    right = df.withColumnRenamed("id", "b")
    (salting_plans,) = plan_skew_salting(left, [right], rows_per_task=10_000)
    assert [plan.person_id for plan in salting_plans] == [0]
    partition_sizes = (
        salted_join(left, right, ["person_id"], salting_plans)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_sizes) == 1000**2 + 2000
    assert max(row["count"] for row in partition_sizes) < 0.3 * 1000**2


def test_hot_key_is_salted_across_chained_joins(spark, no_broadcasts):
    row_factories = {
        "drug_exposure": prescription,
        "condition_occurrence": diagnosis,
        "drug_era": lambda *args: drug_era_row(*args, 400),
    }
    tables = InMemoryTables(
        spark,
        **{
            table: [make_row(1, offset) for offset in range(300)]
            for table, make_row in row_factories.items()
        },
    )
    pairs_df = pairs.join_exposures_to_outcomes(
        tables, [1], [1], blocks=["drug_history"]
    )
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300**3 and max(partition_sizes) < 0.3 * 300**3


def test_salting_plan_estimates_visit_joins_per_visit(spark):
    df = spark.range(200).selectExpr(
        "id % 2 AS person_id", "IF(id % 2 = 0, id, 1) AS _visit"
    )
    plans_per_join = plan_skew_salting(
        df, [df, df.limit(4).drop("_visit")], rows_per_task=150
    )
    assert [[plan.person_id for plan in plans] for plans in plans_per_join] == [
        [1],
        [1, 0],
    ]


def test_salted_join_spreads_duplicate_rows(spark, no_broadcasts):
    df = spark.range(400).selectExpr("id DIV 400 AS person_id")
    partition_sizes_df = (
        salted_join(df, df, ["person_id"], [SaltingPlan(0, 10, 10)])
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(
        F.sum("count") == 400**2, F.max("count") < 0.3 * 400**2
    ).first() == (True, True)


def test_exceeding_max_hot_keys_is_logged(spark, monkeypatch, caplog):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    df = spark.range(30).selectExpr("id % 3 AS person_id")
    assert (
        len(plan_skew_salting(df, [df], rows_per_task=10)[0]) == 2
        and "stay unsplit" in caplog.text
    )


def test_salting_does_not_change_enriched_pairs(awkward, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    drug_ids = [1100001, 1100020]
    outcome_ids = [4100001, 4100050]
    salted_df = pairs.join_exposures_to_outcomes(
        awkward, drug_ids, outcome_ids, with_names=True, rows_per_task=20
    )
    actual_df = salted_df.drop("condition_occurrence_id", "drug_era_id")
    assert_matches_sql(actual_df, awkward.folder, BUILD_EXPOSURE_OUTCOME_PAIRS)


def test_salting_does_not_change_drug_screen(awkward):
    screen_df = screen_drugs(
        awkward["drug_exposure"], awkward["condition_occurrence"], rows_per_task=20
    )
    assert_matches_sql(screen_df, awkward.folder, DRUG_OUTCOME_SCREEN)
