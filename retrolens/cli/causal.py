"""CLI commands for estimating and reporting causal effects, and for running the end-to-end study."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from retrolens.causal.lingam import BootstrapConfig
from retrolens.causal.priors import PriorKnowledge
from retrolens.causal.stability import IntervalRule, PruningRule, StabilityRule
from retrolens.cli import options
from retrolens.cli.options import (
    DATA_OPTION,
    LABEL_OPTION,
    OUTPUT_OPTION,
    command,
    option,
)
from retrolens.models.config import TrainingConfig
from retrolens.plans.causal import (
    estimate_bootstrap_effects,
    select_causal_variables,
    report_on_drug,
    fit_single_graph,
)
from retrolens.plans.dataset import DATASET_SOURCES
from retrolens.plans.risks import report_adjusted_risks
from retrolens.plans.study import StudyConfig, run_study
from retrolens.sources.files import read_dataset, write_csv


def _add_graph_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("graph").add_argument
    add(
        "--prior",
        choices=["tiered", "minimal"],
        default="tiered",
        help="what is assumed about the order",
    )
    add(
        "--drop-prefixes",
        nargs="*",
        default=["measurement_"],
        help="columns that are no variables",
    )


def _build_prior(args: Namespace) -> PriorKnowledge:
    return (
        PriorKnowledge.tiered(args.label)
        if args.prior == "tiered"
        else PriorKnowledge.minimal(args.label)
    )


def _add_bootstrap_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("bootstrap").add_argument
    add(
        "--replicates",
        type=int,
        default=BootstrapConfig.replicates,
        help="number of resamples",
    )
    add(
        "--bootstrap-seed",
        type=int,
        default=BootstrapConfig.seed,
        help="seed of the resamples",
    )
    add(
        "--min-weight",
        type=float,
        default=StabilityRule.min_weight,
        help="least magnitude of a selected weight",
    )
    add(
        "--min-frequency",
        type=float,
        default=StabilityRule.min_frequency,
        help="least selected share",
    )
    add(
        "--min-sign-share",
        type=float,
        default=StabilityRule.min_sign_share,
        help="least share of one sign",
    )
    add(
        "--confidence",
        type=float,
        help="keep the edges whose interval of this level excludes 0 instead",
    )


def _build_bootstrap_config(args: Namespace) -> tuple[BootstrapConfig, PruningRule]:
    bootstrap = BootstrapConfig(args.replicates, args.bootstrap_seed)
    if args.confidence is not None:
        return bootstrap, IntervalRule(args.confidence)
    return bootstrap, StabilityRule(
        args.min_weight, args.min_frequency, args.min_sign_share
    )


@command(
    DATA_OPTION,
    LABEL_OPTION,
    _add_graph_options,
    OUTPUT_OPTION,
    option(
        "--original-units",
        action="store_true",
        help="report weights in the variables' own units",
    ),
)
def graph(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit one linear causal graph."""
    dataset = read_dataset(spark, args.data, label=args.label)
    variables = select_causal_variables(dataset, drop_prefixes=args.drop_prefixes)
    return fit_single_graph(
        dataset, args.output, _build_prior(args), not args.original_units, variables
    )


@command(
    DATA_OPTION, LABEL_OPTION, _add_graph_options, _add_bootstrap_options, OUTPUT_OPTION
)
def effects(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit causal graphs on bootstrap resamples and rank the stable effects."""
    dataset = read_dataset(spark, args.data, label=args.label)
    variables = select_causal_variables(dataset, drop_prefixes=args.drop_prefixes)
    bootstrap, rule = _build_bootstrap_config(args)
    effects_df = estimate_bootstrap_effects(
        dataset, args.output, args.label, bootstrap, rule, _build_prior(args), variables
    )
    return effects_df.drop("weights").orderBy("rank")


@command(
    option(
        "--effects",
        required=True,
        help="all_effects.csv, as the effects command writes it",
    ),
    option("--drug", required=True, help="the drug's variable"),
    option("--outcome", default="label", help="the outcome's variable"),
    OUTPUT_OPTION,
)
def drug_report(spark: SparkSession, args: Namespace) -> None:
    """Report on one drug from a stored effect table."""
    report = report_on_drug(spark, args.effects, args.drug, args.outcome)
    write_csv(report, f"{args.output}/drug_report.csv")


@command(
    options.source_options,
    options.dataset_options,
    options.CONFIG_OPTION,
    options.DEPENDENCE_FEATURE_OPTION,
    _add_bootstrap_options,
    OUTPUT_OPTION,
)
def study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a dataset, compare models and rank effects, skipping the stages that are done."""
    tables = options.load_source_tables(spark, args, DATASET_SOURCES)
    training_config = TrainingConfig.load(args.config)
    study_config = StudyConfig(
        options.build_dataset_spec(args),
        training_config,
        *_build_bootstrap_config(args),
        args.dependence_feature,
    )
    return run_study(
        tables, study_config, args.output, options.get_result_store(spark, args)
    )


@command(
    DATA_OPTION,
    LABEL_OPTION,
    OUTPUT_OPTION,
    option(
        "--drugs", nargs="+", required=True, help="columns that are 1 for the exposed"
    ),
    option(
        "--confounders", nargs="+", required=True, help="numeric columns to balance"
    ),
)
def risks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate each drug's risk ratio with the confounders balanced by weighting."""
    dataset = read_dataset(spark, args.data, label=args.label)
    return report_adjusted_risks(
        dataset, args.drugs, args.confounders, args.output, args.label
    )
