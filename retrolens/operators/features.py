"""Build a wide table of lookback features for a cohort, with one row per person and index date."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    datediff,
    desc,
    explode,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from retrolens.functions.columns import isin_integers, array_literal, quoted
from retrolens.functions.scalars import age_in_years, safe_divide
from retrolens.operators.cohorts import DEFAULT_WINDOW_DAYS
from retrolens.operators.lookback import (
    FEATURE_DOMAINS,
    get_clinical_events,
    get_domain_events,
    prefilter_events,
    lookback_join,
)
from retrolens.operators.skew import MAX_BROADCAST_ROWS, broadcast_if_small
from retrolens.sources.tables import Tables

MEMBER_KEY = ["person_id", "index_date"]

# Maps each burden column to the domain whose distinct items it counts.
BURDEN_COUNTS = {
    "visit_count": "visit",
    "distinct_drug_count": "exposure",
    "distinct_condition_count": "condition",
}
DAYS_OBSERVED_COLUMN = "days_observed_before_index"

# Each event joins to all of its person's nearby index dates. If any person has more index dates than this,
# events are deduplicated first to limit the join fan-out.
FEW_INDEX_DATES_THRESHOLD = 16


@dataclass(frozen=True)
class ConceptLists:
    """The concept IDs to use as feature columns, per domain. Duplicate IDs are removed."""

    exposure: Sequence[int] = ()
    measurement: Sequence[int] = ()
    procedure: Sequence[int] = ()
    condition: Sequence[int] = ()

    def __post_init__(self) -> None:
        for domain in FEATURE_DOMAINS:
            object.__setattr__(
                self, domain, tuple(dict.fromkeys(map(int, getattr(self, domain))))
            )

    def by_domain(self) -> dict[str, Sequence[int]]:
        """Return the non-empty concept lists, keyed by domain."""
        return {
            domain: getattr(self, domain)
            for domain in FEATURE_DOMAINS
            if getattr(self, domain)
        }

    def columns(self) -> dict[str, tuple[str, int]]:
        """Map each column name, ``<domain>_<concept id>``, to its domain and concept ID, in column order."""
        concepts = self.by_domain()
        return {
            f"{domain}_{concept}": (domain, concept)
            for domain in concepts
            for concept in concepts[domain]
        }

    def merged(self, other: ConceptLists) -> ConceptLists:
        """Return the union of these lists and ``other``, preserving order."""
        return ConceptLists(
            *(
                (*getattr(self, domain), *getattr(other, domain))
                for domain in FEATURE_DOMAINS
            )
        )

    def without_measurement(self, concept_id: int) -> ConceptLists:
        """Exclude a lab test, such as the one that defines the label and would cause label leakage."""
        return replace(
            self,
            measurement=[
                concept for concept in self.measurement if concept != concept_id
            ],
        )


def with_lookback_features(
    cohort: DataFrame,
    tables: Tables,
    concepts: ConceptLists = ConceptLists(),
    window_days: int = DEFAULT_WINDOW_DAYS,
    burden: bool = True,
) -> DataFrame:
    """Add burden counts and one column per concept to a cohort that is unique by person and index date.

    Drugs, procedures and diagnoses become 0/1 indicators. A lab test takes the maximum value on its most
    recent date, or null. All domains share a single join, which avoids fan-out across domains. The cohort
    is read more than once, so materialize it first if it is expensive to compute.
    """
    members = cohort.select(*MEMBER_KEY)
    features = cohort
    burden_columns = [*BURDEN_COUNTS, DAYS_OBSERVED_COLUMN] if burden else []
    if burden or concepts.columns():
        event_features = _aggregate_event_features(
            members, tables, concepts, window_days, burden
        )
        features = features.join(event_features, MEMBER_KEY, "left")
    if burden:
        features = features.join(
            compute_days_observed(members, tables["observation_period"]),
            MEMBER_KEY,
            "left",
        )
    return features.selectExpr(
        *map(quoted, cohort.columns),
        *(f"coalesce({name}, 0) AS {name}" for name in burden_columns),
        *(
            f"{_concept_feature_sql(*concept)} AS {quoted(name)}"
            for name, concept in concepts.columns().items()
        ),
    )


def _aggregate_event_features(
    members: DataFrame,
    tables: Tables,
    concepts: ConceptLists,
    window_days: int,
    burden: bool,
) -> DataFrame:
    burden_domains = BURDEN_COUNTS if burden else {}
    events = get_clinical_events(
        tables, {**concepts.by_domain(), **dict.fromkeys(burden_domains.values())}
    )
    # Visits are keyed by event ID rather than concept. A visit row's value is the number of visits it represents.
    visit_overrides = {"concept_id": "event_id", "value": "1"}
    events = events.withColumns(
        {
            name: F.expr(f"IF(domain = 'visit', {expr}, {name})")
            for name, expr in visit_overrides.items()
        }
    )
    cohort_size, max_index_dates = (
        members.groupBy("person_id")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    if cohort_size > MAX_BROADCAST_ROWS:
        events = prefilter_events(members, cohort_size, events, window_days)
    if max_index_dates > FEW_INDEX_DATES_THRESHOLD:
        events = _deduplicate_by_day(events, with_visits=burden)

    agg_exprs = [
        F.expr(
            f"bigint(sum(IF(domain = '{domain}', {'value' if domain == 'visit' else 1}, 0))) AS {name}"
        )
        for name, domain in burden_domains.items()
    ]
    # Collect a member's matching events into one array per domain, so per-event cost does not grow with the concept lists.
    for domain, concept_ids in concepts.by_domain().items():
        item = (
            struct("day", "concept_id", "value")
            if domain == "measurement"
            else col("concept_id")
        )
        items = collect_list(
            when(
                (col("domain") == domain) & isin_integers("concept_id", concept_ids),
                item,
            )
        )
        agg_exprs.append(sort_array(items, asc=False).alias(f"_{domain}"))
    event_features = (
        lookback_join(broadcast_if_small(members, cohort_size), events, window_days)
        .withColumn("day", F.expr("IF(domain = 'measurement', start_date, NULL)"))
        .groupBy(*MEMBER_KEY, "domain", "concept_id", "day")
        .agg(F.max("value").alias("value"))
        .groupBy(*MEMBER_KEY)
        .agg(*agg_exprs)
    )
    if not concepts.measurement:
        return event_features
    return event_features.withColumns(
        {
            "_values": col("_measurement.value"),
            "_measurement": col("_measurement.concept_id"),
        }
    )


def _concept_feature_sql(domain: str, concept_id: int) -> str:
    """Return SQL that extracts a concept's feature from the per-domain arrays. Lab results are sorted latest first."""
    if domain == "measurement":
        return f"get(_values, int(array_position(_measurement, {concept_id}L)) - 1)"
    return f"int(array_contains(_{domain}, {concept_id}L) <=> true)"


def _deduplicate_by_day(events: DataFrame, with_visits: bool) -> DataFrame:
    """Deduplicate to one event per person, concept and day, bounding a person's rows by days times concepts."""
    group_cols = ["domain", "person_id", "start_date"]
    daily_events = (
        events.filter("domain != 'visit'")
        .groupBy(*group_cols, "concept_id")
        .agg(F.max("end_date").alias("end_date"), F.max("value").alias("value"))
    )
    if not with_visits:
        return daily_events
    visits = (
        events.filter("domain = 'visit'")
        .groupBy(*group_cols)
        .agg(count_distinct("concept_id").alias("value"))
    )
    return daily_events.unionByName(
        visits.selectExpr(
            "*", "unix_date(start_date) AS concept_id", "start_date AS end_date"
        )
    )


def compute_days_observed(members: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute the days since the earliest start of any observation period containing the index date.

    Index dates outside every period are omitted. Instead of a range join, a running minimum in descending
    date order tracks the earliest start among the periods ending on or after each date. Each person has at
    most one row per day, regardless of how many periods were recorded.
    """
    period_ends = periods.selectExpr(
        "person_id",
        "observation_period_end_date AS day",
        "observation_period_start_date AS start",
        "false AS indexed",
    )
    timeline = (
        period_ends.union(members.selectExpr(*MEMBER_KEY, "NULL", "true"))
        .groupBy("person_id", "day")
        .agg(F.min("start").alias("start"), F.max("indexed").alias("indexed"))
    )
    window_spec = (
        Window.partitionBy("person_id")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    days_observed = timeline.withColumn(
        DAYS_OBSERVED_COLUMN, datediff("day", F.min("start").over(window_spec))
    )
    index_rows = days_observed.filter(f"indexed AND {DAYS_OBSERVED_COLUMN} >= 0")
    return index_rows.selectExpr("person_id", "day AS index_date", DAYS_OBSERVED_COLUMN)


def with_demographics(cohort: DataFrame, person: DataFrame) -> DataFrame:
    """Add gender, race and ``age_at_outcome``. Members with no matching ``person`` row are dropped."""
    age = age_in_years("index_date").alias("age_at_outcome")
    return cohort.join(person, "person_id").select(
        *cohort.columns, "gender_concept_id", "race_concept_id", age
    )


def fill_nulls_with_zero(
    df: DataFrame, columns: Iterable[str], where: str = "true"
) -> DataFrame:
    """Replace nulls with 0 in ``columns`` for rows matching the SQL predicate ``where``."""
    fill_exprs = {
        name: f"coalesce({quoted(name)}, IF({where}, 0, NULL)) AS {quoted(name)}"
        for name in columns
    }
    return df.selectExpr(*(fill_exprs.get(name, quoted(name)) for name in df.columns))


def unpivot_features(
    features: DataFrame, key_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``feature_cols`` to long format, returning ``key_cols``, ``feature`` and a double ``value``."""
    values_sql = ", ".join(f"CAST({quoted(name)} AS double)" for name in feature_cols)
    exploded = features.selectExpr(
        *map(quoted, key_cols),
        f"posexplode(CAST(array({values_sql}) AS array<double>)) AS (slot, value)",
    )
    feature_name = get(lit(list(feature_cols)).cast("array<string>"), "slot")
    return exploded.select(
        *map(quoted, key_cols), feature_name.alias("feature"), "value"
    )


def compute_exposure_recency(
    cohort: DataFrame, tables: Tables, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Return one row per cohort row and drug in its lookback window, with ``days_since`` the last exposure."""
    return (
        lookback_join(cohort, get_domain_events(tables, "exposure"), window_days)
        .groupBy(*cohort.columns, col("concept_id").alias("drug_concept_id"))
        .agg(
            F.min(greatest(datediff("index_date", "end_date"), lit(0))).alias(
                "days_since"
            )
        )
    )


def compute_exposure_prevalence(
    cohort: DataFrame, tables: Tables, windows: Sequence[int]
) -> DataFrame:
    """Count the positives and negatives exposed to each drug per window, using one join on the longest window."""
    positives = F.expr("count_if(label = 1)")
    negatives = F.expr("count_if(label = 0)")
    class_counts = cohort.agg(
        struct(positives.alias("positives"), negatives.alias("negatives"))
    ).scalar()
    return (
        compute_exposure_recency(cohort, tables, max(windows))
        .withColumn("window_days", explode(array_literal(sorted(set(windows)), "int")))
        .filter("days_since <= window_days")
        .groupBy("window_days", "drug_concept_id")
        .agg(positives.alias("exposed_positives"), negatives.alias("exposed_negatives"))
        .withColumn("cohort", class_counts)
        .withColumn(
            "positive_share", safe_divide("exposed_positives", "cohort.positives")
        )
        .withColumn(
            "negative_share", safe_divide("exposed_negatives", "cohort.negatives")
        )
        .drop("cohort")
    )
