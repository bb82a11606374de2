"""CLI commands that read the clinical tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from retrolens.cli import options
from retrolens.cli.options import command, option
from retrolens.operators.dataset import compute_class_counts
from retrolens.operators.pairs import (
    BLOCKS,
    DEFAULT_BLOCKS,
    join_exposures_to_outcomes,
    with_pair_features,
)
from retrolens.operators.sampling import DEFAULT_SEED
from retrolens.operators.screening import screen_drugs
from retrolens.plans.cohorts import merge_lab_results, store_threshold_cohorts
from retrolens.plans.dataset import DATASET_SOURCES, RowSelection, build_dataset
from retrolens.plans.loading import build_load_report, load_tables
from retrolens.sources.files import write_dataset
from retrolens.sources.keyed_table import KeyedTable
from retrolens.sources.statements import query_schema, store_query
from retrolens.sources.stores import CatalogStore

_PAIRED_TABLES = ("drug_exposure", "condition_occurrence")


@command(
    options.source_options,
    option("--into", required=True, help="catalog schema to load the tables into"),
    option("--location", help="folder of that schema, if it has to be created"),
)
def load(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Load exported clinical tables into a catalog schema."""
    store = CatalogStore(spark, arguments.into, arguments.location)
    return build_load_report(
        load_tables(options.load_source_tables(spark, arguments), store)
    )


@command(
    option(
        "--schema", required=True, help="catalog schema that bare table names refer to"
    ),
    option("--statement", required=True, help="text of a query in Spark SQL"),
    option(
        "--into",
        nargs=2,
        metavar=("SCHEMA", "TABLE"),
        help="table to replace by the result",
    ),
)
def sql(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Run a Spark SQL query against the clinical tables in a schema."""
    if not arguments.into:
        return query_schema(spark, arguments.schema, arguments.statement)
    result_schema, table = arguments.into
    return store_query(
        arguments.schema, arguments.statement, CatalogStore(spark, result_schema), table
    )


@command(
    options.source_options,
    options.threshold_options,
    option(
        "--result-schema",
        required=True,
        help="schema in which both cohort tables are replaced",
    ),
)
def cohorts(spark: SparkSession, arguments: Namespace) -> None:
    """Write the cohorts of patients with and without a lab value above the threshold."""
    tables = options.load_source_tables(spark, arguments, ["measurement"])
    store_threshold_cohorts(
        tables,
        options.build_threshold_outcome(arguments),
        options.get_result_store(spark, arguments),
    )


@command(options.source_options, options.threshold_options, options.OUTPUT_OPTION)
def update_cohort(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Merge a batch of lab results into the threshold cohort in the output folder."""
    measurements_df = options.load_source_tables(spark, arguments, ["measurement"])[
        "measurement"
    ]
    cohort_table = KeyedTable(spark, f"{arguments.output}/cohort", ["person_id"])
    merge_lab_results(
        cohort_table, measurements_df, options.build_threshold_outcome(arguments)
    )
    return compute_class_counts(cohort_table.read())


@command(
    options.source_options,
    options.dataset_options,
    options.OUTPUT_OPTION,
    option("--name", default="dataset", help="file name of the export"),
    option(
        "--format",
        choices=["csv", "parquet"],
        default="csv",
        help="file format of the export",
    ),
    option(
        "--majority-only",
        action="store_true",
        help="drop rows whose label is outvoted by equal rows",
    ),
    option("--deduplicate", action="store_true", help="drop repeated rows"),
    option("--max-per-class", type=int, help="sample at most this many rows per label"),
    option("--seed", type=int, default=DEFAULT_SEED, help="seed of that sample"),
)
def build(spark: SparkSession, arguments: Namespace) -> DataFrame:
    """Build and export a labelled dataset for a lab threshold or diagnosis outcome."""
    result = build_dataset(
        options.load_source_tables(spark, arguments, DATASET_SOURCES),
        options.build_dataset_spec(arguments),
        arguments.output,
        options.get_result_store(spark, arguments),
        f"{arguments.name}.{arguments.format}",
        RowSelection(
            arguments.majority_only,
            arguments.deduplicate,
            arguments.max_per_class,
            arguments.seed,
        ),
    )
    return result.export.rows


@command(
    options.source_options,
    options.DRUGS_OPTION,
    options.OUTCOMES_OPTION,
    options.OUTPUT_OPTION,
    option(
        "--blocks",
        nargs="*",
        choices=list(BLOCKS),
        default=DEFAULT_BLOCKS,
        help="column groups to include",
    ),
)
def pairs(spark: SparkSession, arguments: Namespace) -> None:
    """Join drug exposures to diagnoses and add concept names and timing features."""
    required_tables = {
        *_PAIRED_TABLES,
        "concept",
        *(BLOCKS[name].table for name in arguments.blocks),
    }
    tables = options.load_source_tables(spark, arguments, sorted(required_tables))
    pairs_df = join_exposures_to_outcomes(
        tables, arguments.drugs, arguments.outcomes, arguments.blocks, with_names=True
    )
    write_dataset(with_pair_features(pairs_df), f"{arguments.output}/pairs.parquet")


@command(options.source_options, options.OUTPUT_OPTION)
def screen(spark: SparkSession, arguments: Namespace) -> None:
    """Compute how often and how soon each diagnosis follows exposure to each drug."""
    tables = options.load_source_tables(spark, arguments, _PAIRED_TABLES)
    counts_df = screen_drugs(tables["drug_exposure"], tables["condition_occurrence"])
    write_dataset(counts_df, f"{arguments.output}/screen.parquet")
