"""Join drug exposures to the same person's outcomes, enrich the pairs and derive timing features."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit

from retrolens.functions.columns import isin_integers
from retrolens.functions.scalars import age_in_years, try_parse_date, nan_as_null
from retrolens.operators.naming import ConceptNameLookup
from retrolens.operators.skew import (
    ROWS_PER_TASK,
    semi_join_persons,
    make_key_prefilter,
    plan_skew_salting,
    salted_join,
)
from retrolens.sources.tables import Tables
from retrolens.workspace import checkpoint, get_task_count, run_concurrently

# A drug era with more prescriptions than this is flagged as chronic use.
CHRONIC_PRESCRIPTION_THRESHOLD = 3


class Block(NamedTuple):
    """A group of output columns and their source table."""

    table: str
    columns: Sequence[str]
    by_visit: bool = False

    def names(self) -> list[str]:
        """Return the output column names, with aliases applied."""
        return [expression.split()[-1] for expression in self.columns]


BLOCKS = {
    "drug": Block(
        "drug_exposure",
        [
            "drug_concept_id",
            "drug_exposure_start_date",
            "drug_exposure_end_date",
            "days_supply",
            "visit_occurrence_id",
            "visit_detail_id",
        ],
    ),
    "condition": Block(
        "condition_occurrence",
        ["condition_concept_id", "condition_start_date", "condition_end_date"],
    ),
    "demographics": Block(
        "person", ["gender_concept_id", "race_concept_id", "year_of_birth"]
    ),
    "visit": Block(
        "visit_occurrence",
        ["visit_concept_id", "visit_start_date", "visit_end_date"],
        True,
    ),
    "measurements": Block(
        "measurement",
        ["measurement_concept_id", "measurement_date", "value_as_number"],
        True,
    ),
    "drug_history": Block(
        "drug_era",
        [
            "drug_era_id",
            "drug_era_start_date",
            "drug_era_end_date",
            "drug_concept_id AS prior_drug_concept_id",
            "drug_exposure_count",
        ],
    ),
    "observations": Block(
        "observation", ["observation_concept_id", "observation_date"], True
    ),
    "procedures": Block(
        "procedure_occurrence", ["procedure_concept_id", "procedure_date"], True
    ),
}

# Many sources have no observation table, so that block is opt-in.
DEFAULT_BLOCKS = tuple(name for name in BLOCKS if name != "observations")

# Exposures with a null visit id never match, but are salted so that they do not skew a single partition.
# The event side's salt is always 0, but the optimizer would drop a plain literal from the join keys.
_VISIT_JOIN_KEYS = ("person_id", "_visit", "_salt")
_EXPOSURE_VISIT_KEY_EXPRS = (
    "visit_occurrence_id AS _visit",
    "IF(visit_occurrence_id IS NULL, drug_exposure_id, 0) AS _salt",
)
_EVENT_VISIT_KEY_EXPRS = (
    "visit_occurrence_id AS _visit",
    "IF(visit_occurrence_id IS NULL, NULL, 0L) AS _salt",
)


def join_exposures_to_outcomes(
    tables: Tables,
    drug_ids: Sequence[int],
    outcome_ids: Sequence[int],
    blocks: Collection[str] = DEFAULT_BLOCKS,
    with_names: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join each exposure to the given drugs with each of the person's outcome rows, regardless of dates.

    A block with several matches fans out the pair, and a block with no match yields nulls. Only
    ``demographics`` drops pairs, namely those missing from the person table. The joins with the highest
    fan-out run last, and skewed persons are salted across tasks.
    """
    unknown_blocks = sorted(set(blocks) - set(BLOCKS))
    if unknown_blocks:
        raise ValueError(
            f"Unknown blocks {unknown_blocks}; choose from {', '.join(BLOCKS)}."
        )
    exposures = _select_block_columns(tables, "drug", "drug_exposure_id").filter(
        isin_integers("drug_concept_id", drug_ids)
    )
    outcomes = _select_block_columns(tables, "condition", "condition_occurrence_id")
    outcomes = outcomes.filter(isin_integers("condition_concept_id", outcome_ids))
    matched_exposures = semi_join_persons(
        exposures, outcomes, "drug_exposure_id"
    ).selectExpr("*", *_EXPOSURE_VISIT_KEY_EXPRS)
    exposures, name_lookup = run_concurrently(
        lambda: checkpoint(matched_exposures),
        lambda: ConceptNameLookup(tables["concept"]) if with_names else None,
    )

    def add_concept_names(df: DataFrame, source_df: DataFrame) -> DataFrame:
        id_columns = [
            column for column in source_df.columns if column.endswith("_concept_id")
        ]
        return name_lookup.add(df, id_columns, source_df) if name_lookup else df

    prefilter = make_key_prefilter(exposures)
    joins = [
        join._replace(rows=prefilter(join.rows, join.keys))
        for join in _plan_joins(tables, outcomes, blocks)
    ]
    salting_plans = plan_skew_salting(
        exposures, [join.rows for join in joins], rows_per_task
    )
    pairs = add_concept_names(
        exposures.repartition(get_task_count(tables.spark), *_VISIT_JOIN_KEYS),
        exposures,
    )
    for join, salting_plan in zip(joins, salting_plans):
        pairs = add_concept_names(
            salted_join(pairs, join.rows, join.keys, salting_plan, join.how), join.rows
        )

    columns = [
        column
        for name, block in BLOCKS.items()
        if name in blocks
        for column in block.names()
    ]
    if with_names:
        columns += [
            f"{column}_name" for column in columns if column.endswith("_concept_id")
        ]
    return pairs.select(
        "person_id", "drug_exposure_id", "condition_occurrence_id", *columns
    )


class _JoinSpec(NamedTuple):
    rows: DataFrame
    keys: Sequence[str]
    how: str


def _plan_joins(
    tables: Tables, outcomes: DataFrame, blocks: Collection[str]
) -> Iterator[_JoinSpec]:
    """Yield visit-level joins, then person-level joins, so that joins on the same keys share one shuffle."""
    for name, block in BLOCKS.items():
        if block.by_visit and name in blocks:
            yield _JoinSpec(
                _select_block_columns(tables, name, *_EVENT_VISIT_KEY_EXPRS).filter(
                    "_visit IS NOT NULL"
                ),
                _VISIT_JOIN_KEYS,
                "left",
            )
    if "demographics" in blocks:
        yield _JoinSpec(
            _select_block_columns(tables, "demographics"), ["person_id"], "inner"
        )
    yield _JoinSpec(outcomes, ["person_id"], "inner")
    if "drug_history" in blocks:
        yield _JoinSpec(
            _select_block_columns(tables, "drug_history"), ["person_id"], "left"
        )


def _select_block_columns(
    tables: Tables, block_name: str, *key_exprs: str
) -> DataFrame:
    return tables[BLOCKS[block_name].table].selectExpr(
        "person_id", *key_exprs, *BLOCKS[block_name].columns
    )


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add each timing and drug-history feature whose input columns are present.

    String dates are parsed leniently: malformed values become null instead of raising an error.
    """
    dtypes = dict(pairs.dtypes)

    def as_date(col_name: str) -> Column:
        return (
            try_parse_date(col_name)
            if dtypes.get(col_name) == "string"
            else col(col_name)
        )

    def days_between(start_col: str, end_col: str) -> tuple[set[str], Column]:
        return {start_col, end_col}, datediff(as_date(end_col), as_date(start_col))

    exposure_start = "drug_exposure_start_date"
    gap_inputs, gap_days = days_between(exposure_start, "condition_start_date")
    is_chronic = nan_as_null("drug_exposure_count") > CHRONIC_PRESCRIPTION_THRESHOLD
    features = {
        "age_at_exposure": (
            {exposure_start, "year_of_birth"},
            age_in_years(as_date(exposure_start)),
        ),
        "exposure_duration_days": days_between(
            exposure_start, "drug_exposure_end_date"
        ),
        "days_to_outcome": (gap_inputs, gap_days),
        "visit_length": days_between("visit_start_date", "visit_end_date"),
        "outcome_after_exposure": (gap_inputs, coalesce(gap_days >= 0, lit(False))),
        "chronic_use_flag": ({"drug_exposure_count"}, coalesce(is_chronic, lit(False))),
        "had_outcome": (
            {"condition_concept_id"},
            col("condition_concept_id").isNotNull(),
        ),
    }
    return pairs.withColumns(
        {
            name: expr
            for name, (inputs, expr) in features.items()
            if inputs <= set(dtypes)
        }
    )


def parse_verbatim_end_dates(exposures: DataFrame) -> DataFrame:
    """Parse each exposure's free-text end date into ``parsed_end_date`` and derive the exposure duration."""
    parsed = exposures.withColumn(
        "parsed_end_date", try_parse_date("verbatim_end_date")
    )
    duration = datediff("parsed_end_date", "drug_exposure_start_date").alias(
        "exposure_duration_days"
    )
    return parsed.select("drug_exposure_id", "parsed_end_date", duration).distinct()
