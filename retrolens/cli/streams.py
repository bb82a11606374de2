"""Streaming commands that update results as files arrive. Rerun a command with the same output folder to resume it."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from retrolens.cli import options
from retrolens.cli.options import command, option
from retrolens.operators.cohorts import DiagnosisOutcome, build_outcome_cohort
from retrolens.sources.keyed_table import KeyedTable
from retrolens.sources.tables import ParquetTables
from retrolens.streaming import jobs
from retrolens.streaming.feeds import LandingFolder


def _add_stream_options(parser: ArgumentParser) -> None:
    options.OUTPUT_OPTION(parser)
    add = parser.add_argument_group("stream").add_argument
    add(
        "--tables",
        required=True,
        help="folder of <table>.parquet folders in which files land",
    )
    add(
        "--interval",
        help="keep running, with a batch every '5 minutes' or so; by default stop once caught up",
    )
    add("--files-per-batch", type=int, help="most files in one batch")
    add(
        "--state-partitions",
        type=int,
        help="partitions of the job's state, fixed at its first start",
    )
    add(
        "--retained-versions",
        type=int,
        default=64,
        help="how many of a table's newest versions stay readable",
    )


def _build_landing_folder(spark: SparkSession, arguments: Namespace) -> LandingFolder:
    return LandingFolder(spark, arguments.tables, arguments.files_per_batch)


def _build_keyed_table(
    spark: SparkSession, arguments: Namespace, name: str, keys: Sequence[str]
) -> KeyedTable:
    return KeyedTable(
        spark, f"{arguments.output}/{name}", keys, arguments.retained_versions
    )


def _build_stream_run(arguments: Namespace) -> jobs.StreamConfig:
    checkpoint_dir = f"{arguments.output}/progress/{arguments.command}"
    return jobs.StreamConfig(
        checkpoint_dir, arguments.interval, arguments.state_partitions
    )


@command(_add_stream_options, options.threshold_options)
def stream_cohort(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally update the threshold cohort as lab results arrive."""
    cohort_table = _build_keyed_table(
        spark, arguments, "streamed_cohort", jobs.COHORT_KEY
    )
    measurements = _build_landing_folder(spark, arguments)["measurement"]
    outcome = options.build_threshold_outcome(arguments)
    jobs.maintain_threshold_cohort(
        measurements, outcome, cohort_table, _build_stream_run(arguments)
    ).awaitTermination()


@command(
    _add_stream_options,
    options.WINDOW_OPTION,
    option("--outcome-id", type=int, required=True, help="the cases' diagnosis"),
)
def stream_labs(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally update the latest pre-index lab values for the cases known when the job first started."""
    cases_table = KeyedTable(spark, f"{arguments.output}/cases", jobs.COHORT_KEY)
    if not cases_table.versions():
        conditions_df = ParquetTables(spark, arguments.tables)["condition_occurrence"]
        cases_table.upsert(
            build_outcome_cohort(conditions_df, DiagnosisOutcome(arguments.outcome_id))
        )
    latest_table = _build_keyed_table(
        spark, arguments, "latest_measurements", jobs.LATEST_VALUE_KEY
    )
    measurements = _build_landing_folder(spark, arguments)["measurement"]
    config = _build_stream_run(arguments)
    jobs.maintain_latest_measurements(
        measurements, cases_table.read(), latest_table, config, arguments.window_days
    ).awaitTermination()


@command(_add_stream_options, options.DRUGS_OPTION, options.OUTCOMES_OPTION)
def stream_pairs(spark: SparkSession, arguments: Namespace) -> None:
    """Append each drug exposure and diagnosis pair once both records have arrived."""
    landing_folder = _build_landing_folder(spark, arguments)
    output_path = f"{arguments.output}/streamed_pairs.parquet"
    streams = (landing_folder["drug_exposure"], landing_folder["condition_occurrence"])
    config = _build_stream_run(arguments)
    jobs.emit_exposure_outcome_pairs(
        *streams, arguments.drugs, arguments.outcomes, output_path, config
    ).awaitTermination()


@command(
    _add_stream_options,
    option(
        "--by",
        nargs="+",
        default=["model_name", "k"],
        help="columns that name a model run",
    ),
)
def stream_errors(spark: SparkSession, arguments: Namespace) -> None:
    """Incrementally update each model run's confusion counts and error rates as predictions arrive."""
    counts_table = _build_keyed_table(
        spark, arguments, "confusion_counts", arguments.by
    )
    predictions = _build_landing_folder(spark, arguments)["scored_set"]
    jobs.maintain_confusion_counts(
        predictions, arguments.by, counts_table, _build_stream_run(arguments)
    ).awaitTermination()
