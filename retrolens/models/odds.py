"""Odds ratios from penalised logistic regression, for feature columns or for all drugs jointly."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, get

from retrolens.functions.columns import create_local_df, array_literal
from retrolens.models.exact_logistic import (
    MAX_ITERATIONS,
    TOLERANCE,
    fit_exact_logistic,
)
from retrolens.models.families.mllib import build_penalised_logistic
from retrolens.models.training_set import TrainingSet
from retrolens.operators.cohorts import DEFAULT_WINDOW_DAYS
from retrolens.operators.dataset import compute_class_counts
from retrolens.operators.features import compute_exposure_recency
from retrolens.sources.tables import Tables
from retrolens.workspace import checkpoint, run_concurrently

# The coefficients are broadcast to every task, so the size of the drug vocabulary is limited.
MAX_DRUGS = 5_000_000


def compute_feature_odds_ratios(training: TrainingSet, c: float = 1.0) -> DataFrame:
    """Return ``feature, odds_ratio`` per standard deviation, plus an intercept row. Ratios are null with only one class."""
    if training.size(0) and training.size(1):
        encoder, classifier = fit_exact_logistic(training, c).stages
        odds_ratios = zip(
            [*encoder.slots(), "intercept"],
            map(math.exp, [*classifier.coefficients, classifier.intercept]),
        )
    else:
        odds_ratios = ((name, None) for name in [*training.features, "intercept"])
    return create_local_df(
        training.rows.sparkSession, odds_ratios, "feature string, odds_ratio double"
    )


def compute_drug_odds_ratios(
    cohort: DataFrame,
    tables: Tables,
    c: float = 1.0,
    window_days: int = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Return ``drug_concept_id, exposed_persons, odds_ratio`` from one class-balanced model over all drugs.

    Each person in the labelled ``cohort`` is encoded as a sparse vector, so the cost scales with the number of
    exposures rather than persons * drugs. ``odds_ratio`` is null if only one class is present.
    """
    drug_list = collect_list(col("drug_concept_id").cast("string")).alias("drugs")
    exposures_df = (
        compute_exposure_recency(cohort, tables, window_days)
        .groupBy("person_id")
        .agg(drug_list)
    )
    joined_df = cohort.join(exposures_df, "person_id", "left")
    persons_df = checkpoint(
        joined_df.selectExpr("label", "coalesce(drugs, array()) AS drugs")
    )
    drug_counts_df = (
        persons_df.select(explode("drugs").alias("drug")).groupBy("drug").count()
    )
    class_counts, vocabulary = run_concurrently(
        compute_class_counts(persons_df).first,
        lambda: sorted(drug_counts_df.take(MAX_DRUGS + 1)),
    )
    if len(vocabulary) > MAX_DRUGS:
        raise ValueError(
            f"Over {MAX_DRUGS} drug concepts occur; map them to ingredients first."
        )

    odds_ratios = [None] * len(vocabulary)
    if vocabulary and class_counts.positives and class_counts.negatives:
        encoder = CountVectorizerModel.from_vocabulary(
            [row.drug for row in vocabulary], "drugs", "features"
        )
        weight = get(
            array_literal(
                [
                    class_counts.balanced_weight_negative,
                    class_counts.balanced_weight_positive,
                ]
            ),
            "label",
        )
        estimator = build_penalised_logistic(
            c,
            class_counts.positives + class_counts.negatives,
            MAX_ITERATIONS,
            TOLERANCE,
        )
        model = estimator.setWeightCol("weight").fit(
            encoder.transform(persons_df).withColumn("weight", weight)
        )
        odds_ratios = np.exp(model.coefficients.toArray())
    rows = [
        (int(drug), person_count, ratio)
        for (drug, person_count), ratio in zip(vocabulary, odds_ratios)
    ]
    return create_local_df(
        tables.spark,
        rows,
        "drug_concept_id bigint, exposed_persons bigint, odds_ratio double",
    )
