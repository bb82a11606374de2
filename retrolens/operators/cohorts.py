"""Build outcome and comparison cohorts, assign index dates and compute cohort sizes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from retrolens.functions.columns import double_literal
from retrolens.functions.scalars import MILLION, nan_as_null, seeded_hash_bucket
from retrolens.operators.skew import semi_join_persons

# Standard concept ID for serum creatinine, and the value in mg/dL above which it is considered elevated.
CREATININE_CONCEPT_ID = 3016723
CREATININE_THRESHOLD = 1.2

DEFAULT_WINDOW_DAYS = 365


@dataclass(frozen=True)
class ThresholdOutcome:
    """An outcome defined by a lab result strictly above a threshold."""

    concept_id: int = CREATININE_CONCEPT_ID
    threshold: float = CREATININE_THRESHOLD


@dataclass(frozen=True)
class DiagnosisOutcome:
    """An outcome defined by a recorded diagnosis."""

    concept_id: int


def get_lab_results(measurement: DataFrame, concept_id: int) -> DataFrame:
    """Return the results of one lab test, excluding null and NaN values."""
    value = col("value_as_number")
    return measurement.filter(
        (col("measurement_concept_id") == concept_id)
        & value.isNotNull()
        & ~value.isNaN()
    )


def build_threshold_cohort(
    measurement: DataFrame, outcome: ThresholdOutcome
) -> DataFrame:
    """Return ``person_id, label, index_date`` from a single aggregation over batch or streaming lab results.

    Persons with a value above the threshold get label 1, indexed at the first such value. The rest get
    label 0, indexed at their first value below it. Values equal to the threshold are ignored.
    """
    value = col("value_as_number")
    measurement_date = col("measurement_date")
    first_date_above = F.min(when(value > outcome.threshold, measurement_date))
    return (
        get_lab_results(measurement, outcome.concept_id)
        .filter(value != outcome.threshold)
        .groupBy("person_id")
        .agg(
            first_date_above.isNotNull().cast("int").alias("label"),
            coalesce(first_date_above, F.min(measurement_date)).alias("index_date"),
        )
    )


def with_change_kind(cohort: DataFrame, previous_cohort: DataFrame) -> DataFrame:
    """Add ``change_kind``, describing how each threshold cohort member changed since ``previous_cohort``.

    The value is 'new', 'flipped' (from label 0 to 1), 'earlier' (an earlier index date) or 'same'.
    """
    previous = previous_cohort.selectExpr(
        "person_id", "label AS _label", "index_date AS _index_date"
    )
    change_kind = expr("""CASE WHEN _label IS NULL THEN 'new'
                WHEN label > _label THEN 'flipped'
                WHEN label = _label AND index_date < _index_date THEN 'earlier'
                ELSE 'same' END""")
    return cohort.join(previous, "person_id", "left").select(
        *cohort.columns, change_kind.alias("change_kind")
    )


def get_outcome_occurrences(
    conditions: DataFrame, outcome: DiagnosisOutcome
) -> DataFrame:
    """Return ``person_id, index_date`` for every occurrence of the diagnosis, including duplicates."""
    diagnoses = conditions.filter(col("condition_concept_id") == outcome.concept_id)
    return diagnoses.selectExpr("person_id", "condition_start_date AS index_date")


def build_outcome_cohort(
    conditions: DataFrame, outcome: DiagnosisOutcome, first_only: bool = True
) -> DataFrame:
    """Return ``person_id, index_date`` for each distinct diagnosis date, or each person's first if ``first_only``."""
    occurrences = get_outcome_occurrences(conditions, outcome)
    if not first_only:
        return occurrences.distinct()
    return occurrences.groupBy("person_id").agg(F.min("index_date").alias("index_date"))


def filter_eligible_periods(
    periods: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Keep observation periods lasting at least ``window_days`` and add ``duration_days``."""
    duration = datediff("observation_period_end_date", "observation_period_start_date")
    return periods.withColumn("duration_days", duration).filter(
        col("duration_days") >= window_days
    )


def assign_random_index_dates(
    periods: DataFrame,
    seed: int,
    window_days: int = DEFAULT_WINDOW_DAYS,
    observed_window: bool = False,
) -> DataFrame:
    """Assign each eligible period a pseudorandom ``index_date`` determined by its person, its dates and the seed.

    The date falls between the period's start and ``window_days`` before its end. With ``observed_window``
    it is shifted forward by ``window_days``, so that the whole lookback window falls inside the period.
    """
    offset = expr(
        f"CAST(_millionths * (duration_days - {window_days}) DIV {MILLION} AS int)"
    )
    shift = window_days if observed_window else 0
    return (
        filter_eligible_periods(periods, window_days)
        .withColumn("_millionths", seeded_hash_bucket("person_id", seed))
        .withColumn(
            "index_date", date_add("observation_period_start_date", offset + shift)
        )
        .select("observation_period_id", "person_id", "duration_days", "index_date")
    )


def filter_outcome_free_periods(
    periods: DataFrame, conditions: DataFrame, outcome: DiagnosisOutcome
) -> DataFrame:
    """Keep the observation periods of persons with no record of the diagnosis."""
    return semi_join_persons(
        periods,
        get_outcome_occurrences(conditions, outcome),
        "observation_period_id",
        "left_anti",
    )


def compute_threshold_attrition(
    measurement: DataFrame,
    periods: DataFrame,
    person: DataFrame,
    outcome: ThresholdOutcome,
    window_days: int = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Return ``stage, persons``: the number of persons remaining after each criterion of a threshold study."""
    lab_results = measurement.filter(
        col("measurement_concept_id") == outcome.concept_id
    )
    eligible_persons = (
        filter_eligible_periods(periods, window_days).select("person_id").distinct()
    )
    person_summary = (
        _compute_value_ranges(lab_results)
        .join(eligible_persons.withColumn("observed", lit(True)), "person_id", "left")
        .join(person.selectExpr("person_id", "true AS registered"), "person_id", "left")
    )
    is_positive, is_negative, _ = _threshold_label_conditions(outcome.threshold)
    stages = {
        "tested": "true",
        "with_reading": "highest IS NOT NULL",
        "positive": is_positive,
        "positive_final": f"{is_positive} AND registered",
        "negative": is_negative,
        "negative_observed": f"{is_negative} AND observed",
        "negative_final": f"{is_negative} AND observed AND registered",
    }
    count_exprs = [
        f"struct('{stage}' AS stage, count_if({predicate}) AS persons)"
        for stage, predicate in stages.items()
    ]
    return _aggregate_to_rows(person_summary, count_exprs)


def sweep_thresholds(
    measurement: DataFrame, concept_id: int, thresholds: Sequence[float]
) -> DataFrame:
    """Compute cohort sizes for each candidate threshold in a single pass over the lab results."""
    count_exprs = []
    for threshold in thresholds:
        is_positive, is_negative, is_undecided = _threshold_label_conditions(threshold)
        count_exprs.append(
            f"struct({double_literal(threshold)} AS threshold, count_if({is_positive}) AS positives, "
            f"count_if({is_negative}) AS negatives, count_if({is_undecided}) AS undecided)"
        )
    return _aggregate_to_rows(
        _compute_value_ranges(get_lab_results(measurement, concept_id)), count_exprs
    )


def compute_cohort_sizes(
    conditions: DataFrame, periods: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Compute case and comparison cohort sizes for every diagnosis.

    Negatives are counted by subtracting eligible cases from all eligible persons, which avoids a
    cross join between persons and diagnoses.
    """
    eligible = (
        filter_eligible_periods(periods, window_days)
        .groupBy("person_id")
        .agg(count("*").alias("periods"))
    )
    person_count = count("periods")
    period_count = zeroifnull(F.sum("periods"))
    totals = eligible.agg(
        struct(person_count.alias("people"), period_count.alias("periods"))
    ).scalar()
    return (
        conditions.select("person_id", "condition_concept_id")
        .distinct()
        .join(eligible, "person_id", "left")
        .groupBy("condition_concept_id")
        .agg(
            count("*").alias("positives"),
            person_count.alias("people"),
            period_count.alias("periods"),
        )
        .withColumn("everyone", totals)
        .selectExpr(
            "condition_concept_id",
            "positives",
            "everyone.people - people AS negatives",
            "everyone.periods - periods AS negative_periods",
        )
    )


def _compute_value_ranges(lab_results: DataFrame) -> DataFrame:
    value: Column = nan_as_null("value_as_number")
    return lab_results.groupBy("person_id").agg(
        F.min(value).alias("lowest"), F.max(value).alias("highest")
    )


def _threshold_label_conditions(threshold: float) -> tuple[str, str, str]:
    """Return SQL predicates that classify a person's value range as positive, negative or undecided."""
    threshold_sql = double_literal(threshold)
    return (
        f"highest > {threshold_sql}",
        f"highest <= {threshold_sql} AND lowest < {threshold_sql}",
        f"highest = {threshold_sql} AND lowest = {threshold_sql}",
    )


def _aggregate_to_rows(df: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
    """Evaluate struct-valued aggregates in one pass and return one row for each."""
    return df.selectExpr(f"array({', '.join(agg_exprs)}) AS counts").selectExpr(
        "inline(counts)"
    )
