"""Screen all drugs against all diagnoses without materialising individual event pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
)

from retrolens.operators.ordering import with_searchsorted_index
from retrolens.operators.skew import ROWS_PER_TASK, plan_skew_salting, salted_join
from retrolens.workspace import (
    checkpoint,
    in_parallel,
    get_task_count,
    run_concurrently,
)


def screen_drugs(
    exposures: DataFrame, conditions: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute how often and how soon each diagnosis follows each drug recorded for the same person.

    Prescription-diagnosis pairs are counted without being materialised. A timeline of daily running totals
    is built per person and drug, and each diagnosis day is looked up in that timeline.
    """
    diagnoses, timelines = in_parallel(
        checkpoint,
        [_aggregate_diagnosis_days(conditions), _build_drug_timelines(exposures)],
    )
    (salting_plans,), (max_length,) = run_concurrently(
        lambda: plan_skew_salting(diagnoses, [timelines], rows_per_task),
        timelines.agg(F.max(size("days"))).first,
    )
    if not salting_plans:
        diagnoses = diagnoses.repartition(
            get_task_count(exposures.sparkSession), "person_id"
        )
    joined = salted_join(diagnoses, timelines, ["person_id"], salting_plans)
    prior_count, prior_day_sum = (
        f"coalesce(get({name}, reached - 1), 0)" for name in ("counts", "day_sums")
    )
    return (
        with_searchsorted_index(joined, "reached", "days", "day", max_length or 0)
        .groupBy("drug_concept_id", "condition_concept_id")
        .agg(
            expr("sum(n * prescriptions) AS pairs"),
            expr("count_if(is_first) AS persons"),
            expr(f"sum(n * {prior_count}) AS pairs_after"),
            expr(
                f"sum(n * double({prior_count} * day - {prior_day_sum})) AS total_gap"
            ),
        )
        .withColumn("mean_days_to_outcome", try_divide("total_gap", "pairs_after"))
        .drop("total_gap")
    )


def _count_daily_events(
    events: DataFrame, event_id_col: str, concept_col: str, date_col: str
) -> DataFrame:
    grouped = events.groupBy("person_id", concept_col, unix_date(date_col).alias("day"))
    return grouped.agg(count_distinct(event_id_col).alias("n"))


def _aggregate_diagnosis_days(conditions: DataFrame) -> DataFrame:
    """Return one row per person, diagnosis and day, flagging the first day so each person is counted once."""
    daily = _count_daily_events(
        conditions,
        "condition_occurrence_id",
        "condition_concept_id",
        "condition_start_date",
    )
    window = Window.partitionBy("person_id", "condition_concept_id").orderBy("day")
    return daily.withColumn("is_first", row_number().over(window) == 1)


def _build_drug_timelines(exposures: DataFrame) -> DataFrame:
    """Return sorted ``days`` with cumulative prescription ``counts`` and ``day_sums`` per person and drug."""
    window = Window.partitionBy("person_id", "drug_concept_id").orderBy("day")
    entry = struct(
        "day",
        F.sum("n").over(window).alias("count"),
        F.sum(col("n") * col("day")).over(window).alias("day_sum"),
    )
    return (
        _count_daily_events(
            exposures, "drug_exposure_id", "drug_concept_id", "drug_exposure_start_date"
        )
        .withColumn("entry", entry)
        .groupBy("person_id", "drug_concept_id")
        .agg(
            F.sum("n").alias("prescriptions"),
            sort_array(collect_list("entry")).alias("entries"),
        )
        .selectExpr(
            "* EXCEPT (entries)",
            "entries.day AS days",
            "entries.count AS counts",
            "entries.day_sum AS day_sums",
        )
    )
