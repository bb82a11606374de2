"""Compute explanations for a fitted model on a labelled dataset and write them as tables for plotting."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from retrolens.explain.attributions import (
    attribution_profile,
    explain,
    is_transparent,
    rank_by_attribution,
)
from retrolens.explain.dependence import model_dependence
from retrolens.explain.importance import (
    native_importance,
    normalise_importance,
    permutation_importance,
)
from retrolens.functions.columns import get_numeric_columns, require_columns
from retrolens.models.config import TrainingOptions
from retrolens.plans.runs import attributions_of, prepare
from retrolens.sources.files import write_dataset, write_report
from retrolens.workspace import checkpoint, ensure_min_partitions, run_concurrently


def explain_model(
    model: PipelineModel,
    dataset: DataFrame,
    output_folder: str,
    options: TrainingOptions = TrainingOptions(),
    repeats: int = 10,
) -> DataFrame:
    """Write attributions, the attribution profile, partial dependence curves and permutation importances.

    Returns the permutation importances. The profile covers numeric features only. The profile and per-category
    tables require a linear or tree model. ``dataset`` should be held-out data.
    """
    features = model.stages[0].features()
    require_columns(dataset.columns, features, "The dataset")
    key, label = options.key, options.label
    df = checkpoint(ensure_min_partitions(prepare(dataset, options)[0]))
    numeric_cols = get_numeric_columns(df, features)

    def write_partial_dependence() -> None:
        curves = model_dependence(model, df)
        write_report(
            curves, f"{output_folder}/partial_dependence.csv", ["feature", "grid_index"]
        )

    def write_exact_reports() -> None:
        if is_transparent(model):
            explain_categories(model, df, output_folder, key)
            profile = attribution_profile(model, df, numeric_cols, key)
            write_report(
                profile,
                f"{output_folder}/attribution_profile.csv",
                ["feature", "quarter"],
            )

    importances, *_ = run_concurrently(
        lambda: permutation_importance(
            model, df, features, key, label, repeats, options.seed
        ).drop("drops"),
        lambda: write_dataset(
            attributions_of(model, df, options), f"{output_folder}/attributions.parquet"
        ),
        write_partial_dependence,
        write_exact_reports,
    )
    write_report(
        importances, f"{output_folder}/permutation_importance.csv", ["feature"]
    )
    return importances


def explain_categories(
    model: PipelineModel, df: DataFrame, output_folder: str, key: str = "row_id"
) -> DataFrame:
    """Write per-category importances and ranked attributions for a linear or tree model.

    Returns both, joined on ``feature``. ``df`` should be held-out data.
    """
    raw_importances = native_importance(
        df.sparkSession, model, "model", by_category=True
    )
    importances = normalise_importance(raw_importances).drop("model_name", "method")
    ranking = checkpoint(
        rank_by_attribution(explain(model, df, key, by_category=True), [])
    )
    run_concurrently(
        lambda: write_report(
            importances, f"{output_folder}/category_importance.csv", ["feature"]
        ),
        lambda: write_report(
            ranking, f"{output_folder}/category_attribution_ranking.csv", ["rank"]
        ),
    )
    return importances.join(ranking, "feature")
