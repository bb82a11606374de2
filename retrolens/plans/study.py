"""Resumable study pipeline with three stages: dataset build, model training and causal discovery."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from retrolens.causal.effects import get_incoming_effects
from retrolens.causal.lingam import BootstrapConfig
from retrolens.causal.stability import PruningRule, StabilityRule
from retrolens.functions.columns import create_local_df
from retrolens.models.config import TrainingConfig
from retrolens.operators.dataset import compute_class_counts, with_row_ids
from retrolens.plans.causal import estimate_bootstrap_effects, read_effects
from retrolens.plans.dataset import DatasetSpec, build_dataset
from retrolens.plans.training import compare_models
from retrolens.sources.files import read_csv, write_dataset
from retrolens.sources.stores import TableStore
from retrolens.sources.tables import Tables
from retrolens.workspace import list_matching_paths, run_concurrently, make_unique_name

log = logging.getLogger(__name__)

_REPORTED_METRICS = ["auc", "pr_auc", "balanced_accuracy", "recall"]
_CHECKPOINT_SCHEMA = "fingerprint string, run string, result_schema string"


@dataclass(frozen=True)
class StudyConfig:
    """All settings that determine a study's results, apart from the input clinical tables."""

    dataset: DatasetSpec
    training: TrainingConfig
    bootstrap: BootstrapConfig = BootstrapConfig()
    rule: PruningRule = StabilityRule()
    dependence_feature: str | None = None


def run_study(
    tables: Tables, config: StudyConfig, folder: str, store: TableStore | None = None
) -> DataFrame:
    """Run the stages not yet completed in ``folder`` and return the findings as ``stage, subject, measure, value``.

    A stage is skipped if it already completed with the same settings and, for downstream stages, on the
    same build of the dataset. Use a new folder when the clinical tables have changed.
    """
    spark = tables.spark
    cases_path = f"{folder}/dataset/cases.parquet"

    def build_cases(output_folder: str) -> DataFrame:
        cases = with_row_ids(
            build_dataset(tables, config.dataset, output_folder, store).export.rows
        )
        write_dataset(cases, cases_path)
        return cases

    build_id, schema = _run_stage(
        spark, folder, "dataset", (tables.location(), config.dataset), build_cases
    )
    dataset = spark.read.schema(schema).parquet(cases_path)

    def train_models(output_folder: str) -> DataFrame:
        return compare_models(
            dataset, config.training, output_folder, config.dependence_feature
        )

    def estimate_effects(output_folder: str) -> DataFrame:
        return estimate_bootstrap_effects(
            dataset, output_folder, bootstrap=config.bootstrap, rule=config.rule
        )

    (_, metrics_schema), _ = run_concurrently(
        lambda: _run_stage(
            spark,
            folder,
            "models",
            (build_id, config.training, config.dependence_feature),
            train_models,
        ),
        lambda: _run_stage(
            spark,
            folder,
            "causal",
            (build_id, config.bootstrap, config.rule),
            estimate_effects,
        ),
    )
    class_counts = compute_class_counts(dataset).withColumn("subject", lit("rows"))
    metrics = read_csv(spark, f"{folder}/models/metrics.csv", metrics_schema)
    effects = get_incoming_effects(
        read_effects(spark, f"{folder}/causal/all_effects.csv"),
        "label",
        "effect_on_outcome",
    )
    return (
        _unpivot_findings(
            "dataset", class_counts, "subject", ["positives", "negatives"]
        )
        .union(_unpivot_findings("models", metrics, "model_name", _REPORTED_METRICS))
        .union(_unpivot_findings("causal", effects, "feature", ["effect_on_outcome"]))
    )


def _run_stage(
    spark: SparkSession,
    folder: str,
    name: str,
    inputs: object,
    job: Callable[[str], DataFrame],
) -> tuple[str, StructType]:
    """Run ``job`` unless the stage's checkpoint matches ``inputs``. Return the run ID and result schema."""
    checkpoint_path = f"{folder}/receipts/{name}"
    fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()

    def write_checkpoint(*records: tuple[str, str, str]) -> None:
        create_local_df(spark, records, _CHECKPOINT_SCHEMA).write.json(
            checkpoint_path, mode="overwrite"
        )

    if list_matching_paths(spark, checkpoint_path, "_SUCCESS"):
        record = (
            spark.read.json(checkpoint_path, _CHECKPOINT_SCHEMA)
            .filter(col("fingerprint") == fingerprint)
            .first()
        )
        if record:
            log.info("Stage %s is already done", name)
            return record.run, StructType.fromJson(json.loads(record.result_schema))
        # Clear the stale checkpoint first, so it cannot mark partially overwritten outputs as complete.
        write_checkpoint()
    run_id = make_unique_name(name)
    schema = job(f"{folder}/{name}").schema
    write_checkpoint((fingerprint, run_id, schema.json()))
    return run_id, schema


def _unpivot_findings(
    stage: str, df: DataFrame, subject_col: str, measure_cols: list[str]
) -> DataFrame:
    long_df = df.unpivot(subject_col, measure_cols, "measure", "value")
    return long_df.selectExpr(
        f"'{stage}' AS stage",
        f"{subject_col} AS subject",
        "measure",
        "double(value) AS value",
    )
