"""Estimate each drug's effect on outcome risk, adjusted for confounders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from retrolens.causal.weighting import compute_adjusted_risks
from retrolens.functions.columns import require_columns
from retrolens.sources.files import write_report
from retrolens.workspace import checkpoint


def report_adjusted_risks(
    dataset: DataFrame,
    drugs: Sequence[str],
    confounders: Sequence[str],
    output_folder: str,
    label: str = "label",
) -> DataFrame:
    """Write and return each drug's adjusted and crude risk ratio."""
    require_columns(dataset.columns, [label, *drugs, *confounders], "The dataset")
    risks = checkpoint(compute_adjusted_risks(dataset, drugs, confounders, label))
    write_report(risks, f"{output_folder}/adjusted_risks.csv", ["drug"])
    return risks
