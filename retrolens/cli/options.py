"""Helpers for declaring CLI commands, and options shared across commands."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from retrolens.operators.cohorts import (
    DEFAULT_WINDOW_DAYS,
    DiagnosisOutcome,
    ThresholdOutcome,
)
from retrolens.operators.discovery import Discovery
from retrolens.operators.features import ConceptLists
from retrolens.plans.dataset import DEFAULT_DISCOVERY, FILL_RULES, DatasetSpec
from retrolens.sources.database import Database, DatabaseStore, DatabaseTables
from retrolens.sources.stores import CatalogStore, SessionStore, TableStore
from retrolens.sources.tables import CatalogTables, ParquetTables, Tables

Job = Callable[[SparkSession, Namespace], DataFrame | None]
OptionAdder = Callable[[ArgumentParser], object]


class Command(NamedTuple):
    """A job and the callables that register its options. The job supplies the command's name and help text."""

    job: Job
    options: Sequence[OptionAdder]


def command(*options: OptionAdder) -> Callable[[Job], Command]:
    """Return a decorator that wraps a job in a ``Command`` with the given options."""
    return lambda job: Command(job, options)


def option(flag: str, **kwargs: Any) -> OptionAdder:
    """Return a callable that adds one option to a parser, forwarding ``kwargs`` to ``add_argument``."""
    return lambda parser: parser.add_argument(flag, **kwargs)


OUTPUT_OPTION = option(
    "--output", required=True, help="folder in which the results are written"
)
DATA_OPTION = option("--data", required=True, help="dataset, CSV or Parquet")
LABEL_OPTION = option("--label", default="label", help="the outcome's column")
CONFIG_OPTION = option(
    "--config", required=True, help="JSON or YAML file of models and global options"
)
DEPENDENCE_FEATURE_OPTION = option(
    "--dependence-feature", help="feature for which dependence curves are written"
)
RESULT_SCHEMA_OPTION = option(
    "--result-schema",
    help="schema for the threshold cohorts; without it they last for the session",
)
WINDOW_OPTION = option(
    "--window-days",
    type=int,
    default=DEFAULT_WINDOW_DAYS,
    help="length of the lookback",
)
DRUGS_OPTION = option(
    "--drugs", type=int, nargs="+", required=True, help="drug concept ids"
)
OUTCOMES_OPTION = option(
    "--outcomes", type=int, nargs="+", required=True, help="condition concept ids"
)


def source_options(parser: ArgumentParser) -> None:
    """Add the options that specify the source of the clinical tables."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="folder of <table>.parquet exports")
    source_group.add_argument(
        "--schema",
        help="schema of the clinical tables, in the catalog or at --jdbc-url",
    )
    parser.add_argument(
        "--jdbc-url",
        help="address of the database that holds --schema and --result-schema",
    )
    parser.add_argument(
        "--jdbc-options",
        help="JSON file of connection options, such as user and password",
    )
    parser.add_argument(
        "--jdbc-connections",
        type=int,
        default=Database.connections,
        help="connections per table",
    )


def load_source_tables(
    spark: SparkSession, arguments: Namespace, required_tables: Sequence[str] = ()
) -> Tables:
    """Return the tables specified by ``source_options``, after validating ``required_tables``."""
    if arguments.tables:
        tables = ParquetTables(spark, arguments.tables)
    elif arguments.jdbc_url is not None:
        tables = DatabaseTables(_build_database(spark, arguments), arguments.schema)
    else:
        tables = CatalogTables(spark, arguments.schema)
    tables.check(required_tables)
    return tables


def get_result_store(spark: SparkSession, arguments: Namespace) -> TableStore:
    """Return the cohort store specified by ``RESULT_SCHEMA_OPTION``, or a session-scoped store if it is unset."""
    if not arguments.result_schema:
        return SessionStore(spark)
    if arguments.jdbc_url is not None:
        return DatabaseStore(_build_database(spark, arguments), arguments.result_schema)
    return CatalogStore(spark, arguments.result_schema)


def _build_database(spark: SparkSession, arguments: Namespace) -> Database:
    jdbc_options = (
        json.loads(Path(arguments.jdbc_options).read_text(encoding="utf-8"))
        if arguments.jdbc_options
        else {}
    )
    return Database(spark, arguments.jdbc_url, jdbc_options, arguments.jdbc_connections)


def threshold_options(parser: ArgumentParser) -> None:
    """Add the lab test and threshold options that define an outcome."""
    parser.add_argument(
        "--lab-id",
        type=int,
        default=ThresholdOutcome.concept_id,
        help="concept id of the lab test",
    )
    parser.add_argument(
        "--threshold",
        type=float,
        default=ThresholdOutcome.threshold,
        help="highest normal value",
    )


def build_threshold_outcome(arguments: Namespace) -> ThresholdOutcome:
    """Build a ``ThresholdOutcome`` from the parsed ``threshold_options``."""
    return ThresholdOutcome(arguments.lab_id, arguments.threshold)


def dataset_options(parser: ArgumentParser) -> None:
    """Add the options that configure a labelled dataset."""
    for add_options in (threshold_options, RESULT_SCHEMA_OPTION, WINDOW_OPTION):
        add_options(parser)
    add = parser.add_argument_group("dataset").add_argument
    add(
        "--outcome-id",
        type=int,
        help="concept id of a known diagnosis; without it the lab threshold applies",
    )
    for domain in ("exposures", "measurements", "procedures", "conditions"):
        add(
            f"--{domain}",
            type=int,
            nargs="*",
            default=[],
            help=f"concept ids of {domain} to use as features",
        )
    add(
        "--discover",
        action="store_true",
        help="use the concepts seen most often before the outcome",
    )
    add(
        "--discover-window-days",
        type=int,
        default=DEFAULT_DISCOVERY.window_days,
        help="lookback of the discovery",
    )
    for domain in ("exposures", "measurements", "procedures"):
        add(
            f"--discover-{domain}",
            type=int,
            default=getattr(DEFAULT_DISCOVERY, domain),
            help="how many to discover",
        )
    add(
        "--keep-listed",
        action="store_true",
        help="add discovered concepts to all listed ones",
    )
    add(
        "--fill-missing",
        choices=list(FILL_RULES),
        default=DatasetSpec.fill_missing,
        help="who gets 0 for null",
    )
    add("--no-burden", action="store_true", help="leave out the burden counts")
    add(
        "--every-occurrence",
        action="store_true",
        help="one row per day of the diagnosis, not only the first",
    )
    add("--anchor-seed", type=int, help="seed of the negatives' index dates")
    add(
        "--anchor-at-first-reading",
        action="store_true",
        help="index negatives at their first low value",
    )
    add(
        "--observed-window",
        action="store_true",
        help="keep a negative's lookback inside its observed period",
    )


def build_dataset_spec(arguments: Namespace) -> DatasetSpec:
    """Build a ``DatasetSpec`` from the parsed ``dataset_options``."""
    has_outcome_id = arguments.outcome_id is not None
    concept_lists = (arguments.exposures, arguments.measurements, arguments.procedures)
    discovery_limits = (
        arguments.discover_exposures,
        arguments.discover_measurements,
        arguments.discover_procedures,
    )
    use_discovery = arguments.discover or (has_outcome_id and not any(concept_lists))
    return DatasetSpec(
        (
            DiagnosisOutcome(arguments.outcome_id)
            if has_outcome_id
            else build_threshold_outcome(arguments)
        ),
        ConceptLists(*concept_lists, arguments.conditions),
        window_days=arguments.window_days,
        discovery=(
            Discovery(*discovery_limits, arguments.discover_window_days)
            if use_discovery
            else None
        ),
        keep_listed=arguments.keep_listed,
        burden=not arguments.no_burden,
        first_occurrence_only=not arguments.every_occurrence,
        anchor_seed=arguments.anchor_seed,
        anchor_at_first_reading=arguments.anchor_at_first_reading,
        observed_window=arguments.observed_window,
        fill_missing=arguments.fill_missing,
    )
