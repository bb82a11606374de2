"""Streaming jobs built from the same operators as the batch jobs.

Clinical rows can arrive years late, so there is no watermark and late data is never dropped. State is
kept small by filtering first: it grows with the cohort, not with the input stream. Each job resumes from
its checkpoint location, and writes are idempotent, so a micro-batch can safely be replayed.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from retrolens.operators.cohorts import (
    DEFAULT_WINDOW_DAYS,
    ThresholdOutcome,
    build_threshold_cohort,
)
from retrolens.operators.lookback import (
    to_event_schema,
    get_latest_values,
    lookback_join,
)
from retrolens.operators.metrics import confusion_counts, with_rates
from retrolens.operators.pairs import with_pair_features
from retrolens.sources.keyed_table import KeyedTable

COHORT_KEY = ("person_id",)
LATEST_VALUE_KEY = ("person_id", "index_date", "measurement_concept_id")
PAIRS_SCHEMA = (
    "drug_exposure_id bigint, condition_occurrence_id bigint, person_id bigint, "
    "days_to_outcome int, outcome_after_exposure boolean"
)

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint, trigger and state store settings for a streaming job.

    Without a trigger ``interval`` such as "5 minutes", the job processes all available data and stops.
    The state settings are fixed at the job's first start: ``state_partitions`` defaults to the session's
    shuffle partition count, and ``state_on_disk`` uses RocksDB so that state can exceed executor memory.
    """

    progress_folder: str
    interval: str | None = None
    state_partitions: int | None = None
    state_on_disk: bool = True

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume the streaming query defined by ``writer``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(_ROCKSDB_STATE_SETTINGS) if self.state_on_disk else {}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session's settings on start, so they can be restored immediately afterwards.
        with _temporary_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.progress_folder)
                .trigger(**trigger)
                .start()
            )

    def upsert(self, updates_df: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert each micro-batch's changed rows into ``table``, using the batch ID as the table version."""
        return self.start(
            updates_df.sparkSession,
            updates_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        )


def maintain_threshold_cohort(
    measurements_df: DataFrame,
    outcome: ThresholdOutcome,
    table: KeyedTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Incrementally update ``person_id, label, index_date``; a high value changes a person's label from 0 to 1."""
    return config.upsert(build_threshold_cohort(measurements_df, outcome), table)


def maintain_latest_measurements(
    measurements_df: DataFrame,
    cohort_df: DataFrame,
    table: KeyedTable,
    config: StreamConfig,
    window_days: int = DEFAULT_WINDOW_DAYS,
    num_salts: int = 8,
) -> StreamingQuery:
    """Incrementally update the latest pre-index lab values of a static cohort, deduplicating redelivered results.

    A person's results within one period are salted across ``num_salts`` join keys to mitigate skew.
    """
    in_window_df = lookback_join(
        cohort_df,
        to_event_schema(measurements_df, "measurement"),
        window_days,
        salts=num_salts,
    )
    return config.upsert(
        get_latest_values(in_window_df.dropDuplicates(["event_id", "index_date"])),
        table,
    )


def maintain_confusion_counts(
    predictions_df: DataFrame,
    run_columns: Sequence[str],
    table: KeyedTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Incrementally update the confusion counts and error rates of each model run."""
    return config.upsert(
        with_rates(
            confusion_counts(predictions_df, run_columns),
            ["type1_error", "type2_error"],
        ),
        table,
    )


def emit_exposure_outcome_pairs(
    exposures_df: DataFrame,
    conditions_df: DataFrame,
    drug_ids: Sequence[int],
    outcome_ids: Sequence[int],
    output_folder: str,
    config: StreamConfig,
    num_salts: int = 8,
) -> StreamingQuery:
    """Append each prescription-diagnosis pair exactly once, as soon as both records have arrived.

    A person's prescriptions are salted across ``num_salts`` join keys and each diagnosis is replicated to
    all of them, so that the state and pairs of a hot key are spread across partitions.
    """
    prescriptions_df = (
        exposures_df.filter(col("drug_concept_id").isin(*drug_ids))
        .select("drug_exposure_id", "person_id", "drug_exposure_start_date")
        .dropDuplicates(["drug_exposure_id"])
        .withColumn("salt", pmod(F.hash("drug_exposure_id"), lit(num_salts)))
    )
    diagnoses_df = (
        conditions_df.filter(col("condition_concept_id").isin(*outcome_ids))
        .select("condition_occurrence_id", "person_id", "condition_start_date")
        .dropDuplicates(["condition_occurrence_id"])
        .withColumn("salt", expr(f"explode(sequence(0, {num_salts - 1}))"))
    )
    pairs_df = with_pair_features(
        prescriptions_df.join(diagnoses_df, ["person_id", "salt"])
    ).select(
        "drug_exposure_id",
        "condition_occurrence_id",
        "person_id",
        "days_to_outcome",
        "outcome_after_exposure",
    )
    return config.start(
        pairs_df.sparkSession,
        pairs_df.writeStream.format("parquet").option("path", output_folder),
    )
