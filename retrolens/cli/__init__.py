"""Command-line interface with one subcommand per end-to-end job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from retrolens.cli import causal, clinical, modelling, streams
from retrolens.session import build_session

COMMANDS = (
    clinical.load,
    clinical.sql,
    clinical.cohorts,
    clinical.update_cohort,
    clinical.build,
    clinical.pairs,
    clinical.screen,
    modelling.train,
    modelling.compare,
    modelling.cross_validate,
    modelling.top_k,
    modelling.score,
    modelling.evaluate,
    modelling.explain,
    causal.graph,
    causal.effects,
    causal.drug_report,
    causal.risks,
    causal.study,
    streams.stream_cohort,
    streams.stream_labs,
    streams.stream_pairs,
    streams.stream_errors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result. Exit with a one-line error message on invalid input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("retrolens").setLevel(logging.INFO)
    app_name = f"retrolens {args.command}"
    spark = SparkSession.getActiveSession() or build_session(
        app_name, args.master, dict(args.conf)
    )
    try:
        result = args.job(spark, args)
    except (ValueError, FileNotFoundError) as error:
        raise SystemExit(f"error: {error}") from error
    if result is not None:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Parsed arguments expose the selected command's function as ``job``."""
    parser = argparse.ArgumentParser(
        prog="retrolens", description="Retrospective drug-safety studies on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not the configured one")
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for job, options in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_option in options:
            add_option(subparser)
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
