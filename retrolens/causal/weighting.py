"""Drug risk ratios, adjusted for confounders by inverse probability weighting."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from retrolens.functions.columns import column, create_local_df, quoted
from retrolens.models import newton
from retrolens.models.encoding import FeatureEncoder
from retrolens.models.exact_logistic import MAX_ITERATIONS, TOLERANCE
from retrolens.operators.blocks import Columns, map_blocks, pack_blocks
from retrolens.operators.preprocessing import summarise_columns
from retrolens.workspace import checkpoint, run_concurrently

_SUMS_SCHEMA = "slot bigint, exposed boolean, n bigint, cases bigint, weight double, weighted_cases double"


def compute_adjusted_risks(
    dataset: DataFrame,
    drugs: Sequence[str],
    confounders: Sequence[str],
    label: str = "label",
) -> DataFrame:
    """Return exposed and unexposed row counts, weighted risks, and adjusted and crude risk ratios per ``drug``.

    A row is exposed if the drug's column is 1. Its weight is the inverse probability of its observed exposure under
    an L2-penalised logistic regression on the standardised numeric ``confounders``. Weights are not trimmed. The
    propensity models of all drugs are fitted in the same passes. Risks and ratios are null if either group is empty.
    """
    if not drugs or not 0 < len(confounders) <= newton.MAX_SLOTS:
        raise ValueError(
            f"Weighting needs at least one drug and 1 to {newton.MAX_SLOTS} confounders."
        )
    exposure_exprs = [f"{quoted(drug)} <=> 1" for drug in drugs]
    summaries, exposure_stats = run_concurrently(
        lambda: summarise_columns(dataset, confounders),
        dataset.selectExpr(
            "count(*)",
            *(f"min({exposed}) != max({exposed})" for exposed in exposure_exprs),
        ).first,
    )
    features = FeatureEncoder.scaled(summaries, {}, "standard").values()
    targets = expr(f"CAST(array({', '.join(exposure_exprs)}) AS array<int>)")
    encoded_df = dataset.select(features, targets, lit(0), column(label).cast("int"))
    blocks_df = checkpoint(
        pack_blocks(encoded_df.toDF("values", "exposures", "fold", "label"))
    )
    models = _fit_propensity_models(
        blocks_df,
        exposure_stats[0],
        len(confounders),
        np.flatnonzero(exposure_stats[1:]).tolist(),
    )
    drug_count = len(drugs)

    def compute_block_sums(
        values: np.ndarray, exposed: np.ndarray, _: np.ndarray, labels: np.ndarray
    ) -> Iterator[Columns]:
        sums = []
        for drug_index in range(drug_count):
            log_odds = (
                models[drug_index].output(values)
                if drug_index in models
                else np.zeros(len(values))
            )
            for group, sign in ((True, -1), (False, 1)):
                in_group = exposed[:, drug_index] == group
                weights = 1 + np.exp(sign * log_odds[in_group])
                cases = labels[in_group]
                sums.append(
                    (
                        drug_index,
                        group,
                        len(cases),
                        cases.sum(),
                        weights.sum(),
                        weights @ cases,
                    )
                )
        yield tuple(map(np.array, zip(*sums)))

    drugs_df = create_local_df(
        dataset.sparkSession, enumerate(drugs), "slot bigint, drug string"
    )
    risks_df = drugs_df.join(
        _build_risk_table(map_blocks(blocks_df, compute_block_sums, _SUMS_SCHEMA)),
        "slot",
        "left",
    )
    return risks_df.fillna(0, ["exposed_rows", "unexposed_rows"]).drop("slot")


def _fit_propensity_models(
    blocks_df: DataFrame, row_count: int, num_features: int, targets: Sequence[int]
) -> dict[int, newton.FittedRegression]:
    identity_scaling = newton.StandardizationStats(
        np.zeros(num_features), np.ones(num_features)
    )
    specs = [
        newton.RegressionSpec(
            None,
            identity_scaling,
            (1.0, 1.0),
            range(num_features),
            np.ones(num_features),
            MAX_ITERATIONS,
            TOLERANCE,
            target,
        )
        for target in targets
    ]
    return (
        dict(zip(targets, newton.fit_regressions(blocks_df, row_count, specs)))
        if targets
        else {}
    )


def _build_risk_table(sums_df: DataFrame) -> DataFrame:
    def sum_sql(col_name: str, condition: str) -> str:
        return f"sum(IF({condition}, {col_name}, 0))"

    def risk_sql(cases_col: str, total_col: str, condition: str) -> str:
        has_both_groups = (
            f"{sum_sql('n', 'exposed')} > 0 AND {sum_sql('n', 'NOT exposed')} > 0"
        )
        return f"IF({has_both_groups}, try_divide({sum_sql(cases_col, condition)}, {sum_sql(total_col, condition)}), NULL)"

    weighted_risks = [
        risk_sql("weighted_cases", "weight", condition)
        for condition in ("exposed", "NOT exposed")
    ]
    crude_risks = [
        risk_sql("cases", "n", condition) for condition in ("exposed", "NOT exposed")
    ]
    measures = {
        "exposed_rows": sum_sql("n", "exposed"),
        "unexposed_rows": sum_sql("n", "NOT exposed"),
        "risk_exposed": weighted_risks[0],
        "risk_unexposed": weighted_risks[1],
        "adjusted_risk_ratio": f"try_divide({', '.join(weighted_risks)})",
        "crude_risk_ratio": f"try_divide({', '.join(crude_risks)})",
    }
    return sums_df.groupBy("slot").agg(
        *(expr(measure).alias(name) for name, measure in measures.items())
    )
