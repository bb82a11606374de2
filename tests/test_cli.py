"""End-to-end CLI tests that chain commands, passing the output of one as the input of the next."""

import json

import pandas as pd
import pytest

from retrolens.cli import COMMANDS, build_parser, main
from retrolens.queries.cohorts_sql import LABELLED_PERSONS
from retrolens.queries.features_sql import DRUG_OUTCOME_SCREEN
from retrolens.sources.keyed_table import KeyedTable
from retrolens.streaming.jobs import LATEST_VALUE_KEY
from tests.support import (
    InMemoryTables,
    assert_matches_sql,
    assert_rows,
    day,
    diagnosis,
    measurement_row,
    pairwise_auc,
    prescription,
    read_csv_parts,
)

TRAINING_CONFIG = {
    "globals": {"cv": 2, "inner_cv": 2},
    "models": [
        {
            "name": "trees",
            "estimator": "boosted_trees",
            "fixed_params": {"max_depth": 2},
            "param_grid": {"n_estimators": [2, 3]},
        }
    ],
}


@pytest.fixture(scope="module")
def work(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("commands")
    (work_dir / "training.json").write_text(json.dumps(TRAINING_CONFIG))
    return work_dir


@pytest.fixture(scope="module")
def run(spark):
    return lambda command_line: main(command_line.split())


@pytest.fixture(scope="module")
def dataset(run, small, work):
    run(f"load --tables {small} --into cli_source --location {work}/source")
    run(
        f"build --schema cli_source --result-schema cli_results --exposures 1100001 1100002 --output {work}"
    )
    return work / "dataset.csv"


@pytest.fixture(scope="module")
def model(run, dataset, work):
    run(
        f"compare --data {dataset} --config {work}/training.json --output {work}/compared"
    )
    return work / "compared" / "model_trees" / "model"


@pytest.mark.parametrize(
    "name", [command.job.__name__.replace("_", "-") for command in COMMANDS]
)
def test_every_command_prints_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert f"usage: retrolens {name}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, message",
    [
        ("train --data {work}/absent.csv --output {work}", "There is no dataset at"),
        (
            "train --data {small}/person.parquet --output {work}",
            "has no column 'label'",
        ),
        (
            "train --data {small}/labelled_dataset.parquet --test-size 2 --output {work}",
            "between 0 and 1",
        ),
        ("screen --tables {work} --output {work}", "'drug_exposure' is missing"),
        (
            "cohorts --schema a --result-schema b --jdbc-url host:5432",
            "JDBC address is required",
        ),
    ],
)
def test_invalid_input_exits_with_single_line_error(run, small, work, line, message):
    with pytest.raises(SystemExit, match=f"^error: .*{message}.*$"):
        run(line.format(work=work, small=small))


def test_builds_dataset_from_loaded_schema(spark, dataset):
    exported = read_csv_parts(dataset)
    assert [exported.columns[0], exported.columns[-1]] == ["age_at_outcome", "label"]
    positives_df = spark.table("cli_results.outcome_patients").join(
        spark.table("cli_source.person"), "person_id"
    )
    assert exported.label.sum() == positives_df.count() > 0


def test_scores_and_evaluates_saved_model(run, dataset, model, work):
    run(f"score --model {model} --data {dataset} --output {work}/scored")
    run(
        f"evaluate --predictions {work}/scored/predictions.parquet --label label --output {work}/scored"
    )
    predictions = pd.read_parquet(work / "scored" / "predictions.parquet")
    assert len(predictions) == len(read_csv_parts(dataset))
    (auc,) = read_csv_parts(work / "scored" / "metrics.csv").auc
    assert auc == pytest.approx(pairwise_auc(predictions.label, predictions.y_prob))
    assert read_csv_parts(
        work / "scored" / "thresholds.csv"
    ).is_best.value_counts().to_dict() == {False: 198, True: 1}


def test_explain_covers_all_features_of_saved_model(run, dataset, model, work):
    run(
        f"explain --model {model} --data {dataset} --repeats 2 --output {work}/explained"
    )
    features = set(read_csv_parts(dataset).columns) - {"label"}
    for table in (
        "permutation_importance",
        "partial_dependence",
        "attribution_profile",
    ):
        assert (
            set(read_csv_parts(work / "explained" / f"{table}.csv").feature) == features
        )


def test_top_k_selects_features_from_saved_ranking(run, dataset, model, work):
    ranking_path = model.with_name("attribution_ranking.csv")
    config_path = work / "training.json"
    run(
        f"top-k --data {dataset} --ranking {ranking_path} --config {config_path} --min-k 2 --max-k 2 --output {work}/grown"
    )
    (selected_features,) = read_csv_parts(work / "grown" / "metrics.csv").topk_features
    assert (
        selected_features.split(";")
        == read_csv_parts(ranking_path).feature[:2].tolist()
    )


def test_writes_effects_dot_graph_and_drug_report(run, dataset, work):
    output_dir = work / "effects"
    drug = read_csv_parts(dataset).filter(like="exposure_").columns[0]
    run(
        f"effects --data {dataset} --replicates 3 --confidence 0.5 --output {output_dir}"
    )
    run(
        f"drug-report --effects {output_dir}/all_effects.csv --drug {drug} --output {output_dir}"
    )
    effects = read_csv_parts(output_dir / "all_effects.csv")
    report = read_csv_parts(output_dir / "drug_report.csv")
    assert (report.section == "from_drug").sum() == effects.source_feature.nunique() - 1
    dot_source = "".join(
        part_file.read_text() for part_file in (output_dir / "graph.dot").glob("*.txt")
    )
    assert dot_source.count("->") == (effects.pruned_effect != 0).sum() > 0


def test_screen_and_pairs_write_parquet_output(spark, run, small, work):
    run(f"screen --tables {small} --output {work}")
    run(
        f"pairs --tables {small} --drugs 1100001 --outcomes 4100001 --blocks drug condition --output {work}"
    )
    assert_matches_sql(
        spark.read.parquet(f"{work}/screen.parquet"), small, DRUG_OUTCOME_SCREEN
    )
    assert {"drug_concept_id_name", "days_to_outcome"} < set(
        pd.read_parquet(work / "pairs.parquet")
    )


def test_update_cohort_upserts_batch_into_cohort_table(spark, run, small, work):
    run(f"update-cohort --tables {small} --output {work}")
    assert_matches_sql(
        KeyedTable(spark, f"{work}/cohort", ["person_id"]).read(),
        small,
        LABELLED_PERSONS,
    )


def test_streaming_jobs_can_share_output_directory(spark, run, tmp_path):
    source_tables = InMemoryTables(
        spark,
        measurement=[measurement_row(1, -3, 2.0)],
        condition_occurrence=[diagnosis(1, 0)],
        drug_exposure=[prescription(1, -9)],
        scored_set=[{"model_name": "m", "y_true": 1, "y_pred": 0}],
    )
    for table_name in source_tables.rows:
        source_tables[table_name].write.parquet(f"{tmp_path}/{table_name}.parquet")
    for job in (
        "cohort --lab-id 1",
        "labs --outcome-id 1",
        "pairs --drugs 1 --outcomes 1",
        "errors --by model_name",
    ):
        run(
            f"stream-{job} --tables {tmp_path} --state-partitions 1 --output {tmp_path}/out"
        )

    def read_table(name, keys):
        return KeyedTable(spark, f"{tmp_path}/out/{name}", keys).read()

    assert_rows(read_table("streamed_cohort", ["person_id"]), [(1, 1, day(-3))])
    assert_rows(
        read_table("latest_measurements", LATEST_VALUE_KEY),
        [(1, 1, day(0), 1, day(-3), 2.0)],
    )
    assert_rows(
        read_table("confusion_counts", ["model_name"]), [("m", 0, 0, 1, 0, 0.0, 1.0)]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/streamed_pairs.parquet"),
        [(1, 1, 1, 9, True)],
    )


def test_sql_saves_query_result_as_table(spark, run, dataset):
    statement = "SELECT count(*) FROM person"
    main(
        [
            "sql",
            "--schema",
            "cli_source",
            "--statement",
            statement,
            "--into",
            "cli_answers",
            "people",
        ]
    )
    assert_rows(
        spark.table("cli_answers.people"), [(spark.table("cli_source.person").count(),)]
    )
    with pytest.raises(SystemExit, match="nobody"):
        main(["sql", "--schema", "cli_source", "--statement", "SELECT * FROM nobody"])


def test_writes_adjusted_risks(run, small, work):
    column_args = "--drugs exposure_loravide --confounders age_at_outcome"
    run(f"risks --data {small}/labelled_dataset.parquet {column_args} --output {work}")
    assert read_csv_parts(work / "adjusted_risks.csv").adjusted_risk_ratio.item() > 1
