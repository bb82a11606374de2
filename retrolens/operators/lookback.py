"""Long-format clinical events and the lookback join that selects events before an index date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from retrolens.functions.columns import isin_integers
from retrolens.operators.cohorts import DEFAULT_WINDOW_DAYS
from retrolens.operators.skew import bloom_prefilter
from retrolens.sources.schemas import get_id_column
from retrolens.sources.tables import Tables
from retrolens.workspace import checkpoint


class Domain(NamedTuple):
    """Source table and columns of an event domain. Without an ``end`` column, events end on their start date."""

    table: str
    concept: str
    start: str
    end: str | None = None
    value: str | None = None


DOMAINS = {
    "visit": Domain("visit_occurrence", "visit_concept_id", "visit_start_date"),
    "exposure": Domain(
        "drug_era", "drug_concept_id", "drug_era_start_date", end="drug_era_end_date"
    ),
    "measurement": Domain(
        "measurement",
        "measurement_concept_id",
        "measurement_date",
        value="value_as_number",
    ),
    "procedure": Domain(
        "procedure_occurrence", "procedure_concept_id", "procedure_date"
    ),
    "condition": Domain(
        "condition_occurrence", "condition_concept_id", "condition_start_date"
    ),
}

# The domains whose concepts can become feature columns, in column order.
FEATURE_DOMAINS = ("exposure", "measurement", "procedure", "condition")

# Time slice ids wrap around, which caps row replication for eras with a far-future end date.
_SLICE_CYCLE = 64
_MIN_SLICE_DAYS = 32
_SLICES_PER_WINDOW = 3


def get_domain_events(
    tables: Tables, domain_name: str, concept_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the events of one domain, optionally filtered to ``concept_ids``."""
    domain = DOMAINS[domain_name]
    df = tables[domain.table]
    if concept_ids is not None:
        df = df.filter(isin_integers(domain.concept, concept_ids))
    return to_event_schema(df, domain_name)


def to_event_schema(df: DataFrame, domain_name: str) -> DataFrame:
    """Project a domain's rows to ``domain, event_id, person_id, concept_id, start_date, end_date, value``."""
    domain = DOMAINS[domain_name]
    return df.selectExpr(
        f"'{domain_name}' AS domain",
        f"{get_id_column(domain.table)} AS event_id",
        "person_id",
        f"{domain.concept} AS concept_id",
        f"{domain.start} AS start_date",
        f"{domain.end or domain.start} AS end_date",
        (
            f"nanvl({domain.value}, NULL) AS value"
            if domain.value
            else "CAST(NULL AS double) AS value"
        ),
    )


def get_clinical_events(
    tables: Tables, domains: Sequence[str] | Mapping[str, Sequence[int] | None]
) -> DataFrame:
    """Union the events of several domains. A mapping filters each domain by concept id; None keeps all concepts."""
    concept_filters = (
        domains if isinstance(domains, Mapping) else dict.fromkeys(domains)
    )
    return reduce(
        DataFrame.union,
        (get_domain_events(tables, name, ids) for name, ids in concept_filters.items()),
    )


def aggregate_daily_events(
    events: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Aggregate events by domain, person, concept and dates into an ``events`` count and the maximum ``value``.

    This bounds the rows per person by the number of dates and concepts, regardless of the raw event count.
    With ``num_partitions``, events are repartitioned first so that no task aggregates an entire large file.
    """
    keys = ["domain", "person_id", "concept_id", "start_date", "end_date"]
    grouped = (
        events.repartition(num_partitions, *keys) if num_partitions else events
    ).groupBy(*keys)
    return grouped.agg(count("*").alias("events"), F.max("value").alias("value"))


def _time_slice_sql(window_days: int, day: str) -> str:
    return f"floor(unix_date({day}) / {max(window_days // 2 + 1, _MIN_SLICE_DAYS)})"


def prefilter_events(
    cohort: DataFrame, cohort_size: int, events: DataFrame, window_days: int
) -> DataFrame:
    """Use a Bloom filter to drop, before any shuffle, most events that ``lookback_join`` would not match.

    ``cohort`` should be materialized. Events within a single time slice are looked up by person and slice,
    and events spanning several slices by person only.
    """
    slice_sql = partial(_time_slice_sql, window_days)
    slice_range = f"sequence({slice_sql(f'date_sub(index_date, {window_days})')}, {slice_sql('index_date')})"
    windows = cohort.selectExpr(
        "person_id", f"explode(concat({slice_range}, array(bigint(NULL)))) AS _slice"
    )
    # Cast to the events' id type, because equal numbers of different types hash differently.
    cohort_keys = windows.select(
        xxhash64(
            col("person_id").try_cast(events.schema["person_id"].dataType), "_slice"
        )
    )
    first_slice = slice_sql("least(start_date, end_date)")
    last_slice = slice_sql("end_date")
    event_key = xxhash64(
        "person_id", expr(f"IF({first_slice} = {last_slice}, {last_slice}, NULL)")
    )
    return bloom_prefilter(
        events, event_key, cohort_keys, cohort_size * (_SLICES_PER_WINDOW + 1)
    )


def lookback_join(
    cohort: DataFrame,
    events: DataFrame,
    window_days: int = DEFAULT_WINDOW_DAYS,
    index_day_domains: Sequence[str] = (),
    salts: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join cohort rows to the person's events that start before ``index_date`` and overlap the lookback window.

    An event overlaps the window if it ends at most ``window_days`` before the index date. Events of
    ``index_day_domains`` may also start on the index date itself.

    The join key is the person and a time slice. This spreads a high-volume person across tasks and
    compares each event only with nearby index dates. A window spans at most three slices. To avoid
    duplicates, an era that shares several slices with a window is matched only in the first.

    Adaptive query execution (AQE) splits slices that are still skewed. Streaming joins lack AQE and should set
    ``salts``: events are hashed by id into that many salt values, and the cohort is replicated for each. Inputs
    aggregated by day have no skewed slices, and can set ``num_partitions`` to limit how much each task sorts.
    """
    join_keys = ["person_id", "_slice"]
    if salts > 1:
        join_keys.append("_salt")
        events = events.withColumn("_salt", pmod(F.hash("event_id"), lit(salts)))
        cohort = cohort.withColumn("_salt", expr(f"explode(sequence(0, {salts - 1}))"))
    slice_sql = partial(_time_slice_sql, window_days)

    def explode_slices(df: DataFrame, start_sql: str, end_sql: str) -> DataFrame:
        first_slice = slice_sql(start_sql)
        slice_range = f"sequence({first_slice}, least({slice_sql(end_sql)}, {first_slice} + {_SLICE_CYCLE - 1}))"
        exploded = df.selectExpr("*", f"explode({slice_range}) AS _slice").withColumn(
            "_slice", expr(f"pmod(_slice, {_SLICE_CYCLE})")
        )
        return (
            exploded.repartition(num_partitions, *join_keys)
            if num_partitions
            else exploded
        )

    window_start = f"date_sub(index_date, {window_days})"
    event_start = "least(start_date, end_date)"
    start_condition = expr("start_date < index_date")
    if index_day_domains:
        start_condition |= expr("start_date = index_date") & col("domain").isin(
            *index_day_domains
        )
    return (
        explode_slices(events, event_start, "end_date")
        .join(explode_slices(cohort, window_start, "index_date"), join_keys)
        .filter(start_condition & expr(f"end_date >= {window_start}"))
        .filter(
            f"_slice = pmod({slice_sql(f'greatest({event_start}, {window_start})')}, {_SLICE_CYCLE})"
        )
        .drop("_slice", "_salt")
    )


def list_lookback_events(
    cohort: DataFrame, events: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Return the distinct events in each cohort row's window, with ``days_before`` from event start to index date."""
    cohort = checkpoint(cohort)
    matched = lookback_join(
        cohort,
        prefilter_events(cohort, cohort.count(), events, window_days),
        window_days,
    )
    days_before = datediff("index_date", "start_date").alias("days_before")
    return matched.select(
        "domain", "event_id", *cohort.columns, "concept_id", days_before, "value"
    ).distinct()


def get_latest_values(measurements: DataFrame) -> DataFrame:
    """Return the latest ``value`` per cohort row and lab test from batch or streaming lookback results.

    Ties on the latest date resolve to the maximum value. If that date has only nulls, the result is null
    rather than an older value. ``results`` is the number of input rows in the group.
    """
    return (
        measurements.groupBy("person_id", "index_date", "concept_id")
        .agg(
            count("*").alias("results"),
            F.max(struct("start_date", "value")).alias("latest"),
        )
        .selectExpr(
            "person_id",
            "concept_id AS measurement_concept_id",
            "index_date",
            "results",
            "latest.start_date AS measurement_date",
            "latest.value AS value",
        )
    )
