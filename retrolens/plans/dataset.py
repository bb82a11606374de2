"""Build and export a labelled dataset from clinical tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from retrolens.functions.columns import quoted, require_columns
from retrolens.operators import cohorts
from retrolens.operators.cohorts import (
    DEFAULT_WINDOW_DAYS,
    DiagnosisOutcome,
    ThresholdOutcome,
)
from retrolens.operators.dataset import (
    ColumnCounts,
    compute_column_counts,
    drop_all_zero_columns,
    filter_majority_label_rows,
    with_row_ids,
)
from retrolens.operators.discovery import Discovery, as_concept_lists, top_concepts
from retrolens.operators.features import (
    BURDEN_COUNTS,
    MEMBER_KEY,
    ConceptLists,
    fill_nulls_with_zero,
    with_lookback_features,
    with_demographics,
)
from retrolens.operators.lookback import DOMAINS
from retrolens.operators.naming import build_readable_column_map
from retrolens.operators.sampling import DEFAULT_SEED, sample_per_class
from retrolens.operators.skew import semi_join_persons
from retrolens.plans.cohorts import store_threshold_cohorts, stored_threshold_cohort
from retrolens.sources.files import write_dataset
from retrolens.sources.schemas import CLINICAL_TABLES
from retrolens.sources.stores import SessionStore, TableStore
from retrolens.sources.tables import Tables
from retrolens.workspace import checkpoint, run_concurrently

log = logging.getLogger(__name__)

DATASET_SOURCES = tuple(name for name in CLINICAL_TABLES if name != "drug_exposure")

# Identifier and demographic columns excluded from exports.
PRIVATE_COLUMNS = (
    *MEMBER_KEY,
    "row_id",
    "dataset_name",
    "gender_concept_id",
    "race_concept_id",
    "gender",
    "race",
)

# Default seeds for the negative cohort's index dates, and discovery settings used when no concepts are listed.
THRESHOLD_INDEX_DATE_SEED = 25
DIAGNOSIS_INDEX_DATE_SEED = 42
DEFAULT_DISCOVERY = Discovery(exposures=5, measurements=5, procedures=5)

# SQL predicates selecting the rows whose missing lab values and age are filled with 0.
FILL_RULES = {"negatives": "label = 0", "all": "true", "none": "false"}


@dataclass(frozen=True)
class DatasetSpec:
    """Configuration for building a labelled dataset.

    ``fill_missing="negatives"`` is the established format, but it leaks the label through missing
    values; prefer ``"none"`` or ``"all"`` for new models. ``anchor_at_first_reading`` uses the first low
    value as the index date for threshold negatives. ``observed_window`` keeps a negative's entire lookback
    window within its observation period. ``keep_listed`` merges discovered concepts into all
    user-supplied lists.
    """

    outcome: ThresholdOutcome | DiagnosisOutcome = ThresholdOutcome()
    concepts: ConceptLists = ConceptLists()
    window_days: int = DEFAULT_WINDOW_DAYS
    discovery: Discovery | None = None
    keep_listed: bool = False
    burden: bool = True
    first_occurrence_only: bool = True
    anchor_seed: int | None = None
    anchor_at_first_reading: bool = False
    observed_window: bool = False
    fill_missing: str = "negatives"

    def __post_init__(self) -> None:
        if self.fill_missing not in FILL_RULES:
            raise ValueError(
                f"Unknown fill rule {self.fill_missing!r}; choose from {', '.join(FILL_RULES)}."
            )
        if self.window_days < 1:
            raise ValueError(
                f"The lookback window must be at least one day, not {self.window_days}."
            )


@dataclass(frozen=True)
class RowSelection:
    """Optional row filters for an export, applied in field order."""

    majority_only: bool = False
    deduplicate: bool = False
    max_per_class: int | None = None
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class ExportResult:
    """The output path, rows and per-column counts of an exported dataset."""

    path: str
    rows: DataFrame
    counts: Mapping[str, ColumnCounts]

    @property
    def positives(self) -> int:
        """The number of rows with label 1."""
        return self.counts["label"].nonzero

    @property
    def negatives(self) -> int:
        """The number of rows with label 0."""
        return self.counts["label"].rows - self.positives


@dataclass(frozen=True)
class BuiltDataset:
    """The feature table with identifiers, the concepts used to build it, and the export without identifiers."""

    features: DataFrame
    concepts: ConceptLists
    export: ExportResult


def build_dataset(
    tables: Tables,
    spec: DatasetSpec,
    output_folder: str,
    store: TableStore | None = None,
    file_name: str = "dataset.csv",
    selection: RowSelection = RowSelection(),
) -> BuiltDataset:
    """Build both cohorts, select concepts, compute features and export them with readable column names.

    Cohorts for a threshold outcome are saved to ``store``, which is session-scoped by default. Required tables
    and columns are validated before anything is written.
    """
    tables.check(_get_source_tables(spec))
    if isinstance(spec.outcome, ThresholdOutcome):
        store = store or SessionStore(tables.spark)
        store_threshold_cohorts(tables, spec.outcome, store)
        stored_cohort = stored_threshold_cohort(store).select(*MEMBER_KEY, "label")
        members, index_events = _build_threshold_members(
            tables, spec, stored_cohort
        ), stored_cohort.filter("label = 1")
    else:
        members = _build_diagnosis_members(tables, spec)
        index_events = cohorts.get_outcome_occurrences(
            tables["condition_occurrence"], spec.outcome
        )
    cohort, concepts = run_concurrently(
        lambda: checkpoint(with_demographics(members, tables["person"])),
        lambda: _resolve_concepts(tables, spec, index_events),
    )
    raw_features = with_lookback_features(
        cohort, tables, concepts, spec.window_days, spec.burden
    )
    filled = fill_nulls_with_zero(
        raw_features,
        ["age_at_outcome", *concepts.columns()],
        FILL_RULES[spec.fill_missing],
    )
    features, column_map = run_concurrently(
        lambda: checkpoint(filled),
        lambda: build_readable_column_map(concepts, tables["concept"]),
    )
    reordered = features.select(
        *(name for name in features.columns if name != "label"), "label"
    )
    renamed = reordered.toDF(
        *(column_map.get(name, name) for name in reordered.columns)
    )
    return BuiltDataset(
        features,
        concepts,
        export_dataset(renamed, f"{output_folder}/{file_name}", selection),
    )


def _get_source_tables(spec: DatasetSpec) -> list[str]:
    """Return the names of the source tables that ``spec`` requires."""
    domains = {
        *spec.concepts.by_domain(),
        *(BURDEN_COUNTS.values() if spec.burden else ()),
    }
    domains.add(
        "measurement" if isinstance(spec.outcome, ThresholdOutcome) else "condition"
    )
    if _resolve_discovery(spec):
        domains |= {"exposure", "measurement", "procedure"}
    return [
        "person",
        "observation_period",
        "concept",
        *sorted(DOMAINS[domain].table for domain in domains),
    ]


def _resolve_discovery(spec: DatasetSpec) -> Discovery | None:
    """Return the discovery settings, using the defaults if a diagnosis study lists no drugs, labs or procedures."""
    listed = (
        spec.concepts.exposure or spec.concepts.measurement or spec.concepts.procedure
    )
    return spec.discovery or (
        None
        if listed or isinstance(spec.outcome, ThresholdOutcome)
        else DEFAULT_DISCOVERY
    )


def _build_threshold_members(
    tables: Tables, spec: DatasetSpec, stored_cohort: DataFrame
) -> DataFrame:
    if spec.anchor_at_first_reading:
        return stored_cohort
    periods = semi_join_persons(
        tables["observation_period"],
        stored_cohort.filter("label = 0"),
        "observation_period_id",
    )
    return stored_cohort.filter("label = 1").union(
        _build_negative_cohort(periods, spec, THRESHOLD_INDEX_DATE_SEED)
    )


def _build_diagnosis_members(tables: Tables, spec: DatasetSpec) -> DataFrame:
    conditions = tables["condition_occurrence"]
    positives = cohorts.build_outcome_cohort(
        conditions, spec.outcome, spec.first_occurrence_only
    )
    periods = cohorts.filter_outcome_free_periods(
        tables["observation_period"], conditions, spec.outcome
    )
    return positives.withColumn("label", lit(1)).union(
        _build_negative_cohort(periods, spec, DIAGNOSIS_INDEX_DATE_SEED)
    )


def _build_negative_cohort(
    periods: DataFrame, spec: DatasetSpec, default_seed: int
) -> DataFrame:
    seed = default_seed if spec.anchor_seed is None else spec.anchor_seed
    index_dates = cohorts.assign_random_index_dates(
        periods, seed, spec.window_days, spec.observed_window
    )
    return index_dates.select(*MEMBER_KEY).distinct().withColumn("label", lit(0))


def _resolve_concepts(
    tables: Tables, spec: DatasetSpec, index_events: DataFrame
) -> ConceptLists:
    """Combine listed and discovered concepts.

    Listed diagnoses are always retained, as are listed drugs in a threshold study. Discovered concepts replace
    the other lists unless ``keep_listed`` is set.
    """
    concepts = spec.concepts
    discovery = _resolve_discovery(spec)
    is_threshold = isinstance(spec.outcome, ThresholdOutcome)
    if discovery:
        if not spec.keep_listed:
            concepts = ConceptLists(
                exposure=concepts.exposure if is_threshold else (),
                condition=concepts.condition,
            )
        concepts = concepts.merged(
            as_concept_lists(
                top_concepts(index_events, tables, discovery, not is_threshold)
            )
        )
    if is_threshold:
        concepts = concepts.without_measurement(spec.outcome.concept_id)
    log.info("Concept features: %s", concepts.by_domain())
    return concepts


def export_dataset(
    dataset: DataFrame,
    path: str,
    selection: RowSelection = RowSelection(),
    private_cols: Sequence[str] = PRIVATE_COLUMNS,
) -> ExportResult:
    """Drop ``private_cols`` and all-zero columns, then write Parquet or CSV (the default) based on ``path``."""
    require_columns(dataset.columns, ["label"], "The dataset")
    public_df = dataset.selectExpr(
        *(quoted(name) for name in dataset.columns if name not in private_cols)
    )
    if selection != RowSelection(seed=selection.seed):
        public_df = checkpoint(_apply_row_selection(public_df, selection))
    counts = compute_column_counts(public_df)
    export = ExportResult(path, drop_all_zero_columns(public_df, counts=counts), counts)
    write_dataset(export.rows, path)
    log.info(
        "Exported %d positive and %d negative rows to %s",
        export.positives,
        export.negatives,
        path,
    )
    return export


def _apply_row_selection(dataset: DataFrame, selection: RowSelection) -> DataFrame:
    output_cols = [quoted(name) for name in dataset.columns]
    if selection.majority_only:
        features = [name for name in dataset.columns if name != "label"]
        dataset = filter_majority_label_rows(dataset, features).selectExpr(*output_cols)
    if selection.deduplicate:
        dataset = dataset.distinct()
    if selection.max_per_class is not None:
        keyed = checkpoint(with_row_ids(dataset))
        dataset = sample_per_class(
            keyed, "row_id", selection.max_per_class, seed=selection.seed
        ).selectExpr(*output_cols)
    return dataset
