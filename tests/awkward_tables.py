"""Synthetic tables that cover the edge cases their schemas allow.

The data is skewed: a third of the rows belong to one person, graph or score. It includes dates on window
boundaries, ties, nulls, NaN, duplicate rows, reversed date ranges and names that need quoting.
"""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq

from retrolens.queries.study import CASE_COLUMNS, LAB_FEATURES, NUMERIC_FEATURES
from retrolens.sources.schemas import get_column_types
from tests.support import day

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DRUGS = [0, 1100001, 1100001, 1100002, 1100003, 1100020, *range(1100030, 1100042)]
_CONDITIONS = [0, 4100001, 4100002, 4100003, 4100050, *range(4100060, 4100066)]
_LABS = [0, *[3016723] * 6, 3100001, 3100002, *range(3100010, 3100020)]
_PROCEDURES = [0, 2100001, *range(2100002, 2100008)]
_NAMES = [
    None,
    "",
    "Same name",
    "same NAME",
    " a [b] <c>, d ",
    "back`tick.dot",
    "Ärger",
    "ärger",
    'say "x"\nnow',
]
_TEXTS = [
    None,
    "",
    "A",
    "a",
    " A ",
    "x,y",
    'q"q',
    "two\nlines",
    "cr\r\nlf",
    "é",
    "back\\slash",
    "#hash",
    "\U0001f600",
]
_RAW_DATE_STRINGS = [
    *(
        None,
        "",
        "unknown",
        "2020-02-29",
        " 2021-02-28  ",
        "2021-02-29",
        "2020-1-5",
        "2020-01-05T23:59:59",
    ),
    *(
        "2020-01-05 24:00:00",
        "2020-01-05\n",
        "\t2020-01-05",
        "1677-12-31",
        "1678-01-01",
        "2261-12-31",
        "2262-01-01",
    ),
    *("2020-01-05?", "２０２０-01-05", "0000-00-00"),
]
_VARIABLES = [
    "outcome",
    "age_at_outcome",
    "exposure_ferrozane",
    "exposure_é",
    "Exposure_x",
    'condition_a,"b"',
    " z ",
]


def write_edge_case_tables(folder, seed):
    """Write all tables of the example study to ``folder``."""
    rng = random.Random(seed)
    tables = {
        **_generate_clinical_rows(rng),
        "scored_set": _scores(rng),
        "edge_weights": _generate_weights(rng),
    }
    for name, rows in tables.items():
        _write_parquet(folder / f"{name}.parquet", get_column_types(name), rows)
    feature_types = {
        name: "double" if name in LAB_FEATURES else "int" for name in NUMERIC_FEATURES
    }
    _write_parquet(
        folder / "labelled_dataset.parquet",
        {**CASE_COLUMNS, **feature_types, "label": "int"},
        _generate_cases(rng),
    )


def _write_parquet(path, column_types, rows):
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in column_types.items()]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema),
        path,
    )


def _generate_clinical_rows(rng):
    def pick(*values):
        return rng.choice(values)

    def random_person_id():
        return pick(1, rng.randint(-2, 70), rng.randint(-2, 70))

    def random_date():
        return day(
            pick(-366, -365, -364, -90, -30, -1, 0, 0, 1, 365, rng.randint(-900, 900))
        )

    def random_visit_id():
        return pick(None, 0, rng.randint(1, 150))

    def random_loaded_at():
        return datetime.datetime(2020, 1, 1) + datetime.timedelta(
            seconds=pick(-1, 0, 1)
        )

    def generate_rows(num_rows, make_fields, add_duplicates=True):
        rows = [
            (row_id, random_person_id(), *make_fields()) for row_id in range(num_rows)
        ]
        return rows + rng.sample(rows, num_rows // 10 * add_duplicates)

    def random_lab_value():
        return pick(None, float("nan"), 1.2, 1.2, 1.0, 0.9, -1.0, 0.5, 1.3, 99999.0)

    def random_drug_exposure():
        exposure_fields = (
            pick(*_DRUGS),
            random_date(),
            pick(None, random_date()),
            pick(None, -1, 30),
        )
        return (
            *exposure_fields,
            random_visit_id(),
            None,
            pick(*_RAW_DATE_STRINGS),
            None,
            random_loaded_at(),
        )

    def random_drug_era():
        return (
            pick(*_DRUGS),
            random_date(),
            pick(random_date(), random_date(), datetime.date(9999, 12, 31)),
            pick(None, 3, 4),
        )

    concept_ids = sorted({*_DRUGS, *_CONDITIONS, *_LABS, *_PROCEDURES, 8507, 9201})
    return {
        "concept": [
            (concept_id, pick(*_NAMES), "Any")
            for concept_id in concept_ids
            if rng.random() < 0.85
        ],
        "person": [
            (person_id, pick(None, 0, 8507), pick(None, 7), pick(None, 1900, 1970))
            for person_id in range(-2, 64)
        ],
        "observation_period": generate_rows(
            150, lambda: (random_date(), random_date()), add_duplicates=False
        ),
        "visit_occurrence": generate_rows(
            150, lambda: (9201, random_date(), pick(None, random_date()))
        ),
        "condition_occurrence": generate_rows(
            240,
            lambda: (
                pick(*_CONDITIONS),
                random_date(),
                pick(None, random_date()),
                random_loaded_at(),
            ),
        ),
        "drug_exposure": generate_rows(120, random_drug_exposure),
        "drug_era": generate_rows(150, random_drug_era, add_duplicates=False),
        "procedure_occurrence": generate_rows(
            90,
            lambda: (
                pick(None, None, random_visit_id()),
                pick(*_PROCEDURES),
                random_date(),
            ),
        ),
        "measurement": generate_rows(
            600,
            lambda: (
                pick(*[None] * 19, random_visit_id()),
                pick(*_LABS),
                random_date(),
                random_lab_value(),
                None,
                random_loaded_at(),
            ),
        ),
    }


def _generate_cases(rng):
    def random_features():
        choices = {
            "age_at_outcome": [None, *range(18, 90)],
            "visit_count": range(49),
            "exposure_zinthovide": [0],
        }
        choices |= {"measurement_kalexin": [None], "measurement_hemarase": [None, 0.0]}
        choices["measurement_urelate"] = [None, 1e-7, rng.uniform(0, 90)]
        numeric_values = (
            rng.choice(choices.get(name, [0, 1])) for name in NUMERIC_FEATURES
        )
        return rng.choice(_TEXTS), rng.choice(_TEXTS), *numeric_values

    common_row = random_features()
    rare_rows = [random_features() for _ in range(40)]
    rows = [
        rng.choice([common_row, rng.choice(rare_rows), random_features()])
        for _ in range(300)
    ]
    sites = ["site_a", "site_a", "site_b", "Site_a"]
    cases = [
        (index - 5, rng.choice(sites), *row, rng.randint(0, 1))
        for index, row in enumerate(rows)
    ]
    return [*cases, (1000, "one case", "unseen", "unseen", *common_row[2:], 0)]


def _scores(rng):
    threshold_values = [(99 + 49 * step) / 9900 for step in (0, 1, 57, 99, 198)]
    samplers = {
        "mixed": lambda: (
            rng.randint(0, 1),
            rng.choice([None, 0.0, 1.0, 0.5, rng.random(), *threshold_values]),
        ),
        "all tied": lambda: (rng.randint(0, 1), 0.5),
        "below every threshold": lambda: (rng.randint(0, 1), rng.random() * 1e-9),
        "no probabilities": lambda: (rng.randint(0, 1), None),
        "only negatives": lambda: (0, rng.random()),
        "only positives": lambda: (1, rng.random()),
    }
    rows = []
    for index, (model_name, sample) in enumerate(samplers.items()):
        for case_id in range(120 if model_name == "mixed" else 20):
            (label, probability), margin = sample(), rng.choice(
                [None, -3.0, rng.gauss(0, 5)]
            )
            run_key = model_name, index + case_id % 2
            rows.append(
                (
                    case_id,
                    *run_key,
                    rng.randint(0, 2),
                    label,
                    rng.randint(0, 1),
                    probability,
                    margin,
                )
            )
    return rows + rng.sample(rows, 20)


def _generate_weights(rng):
    rows = []
    for graph_id, num_replicates in enumerate([1, 2, 5, 10, 10, 10, 30]):
        variables = (
            _VARIABLES
            if graph_id % 2 == 0
            else rng.sample(_VARIABLES, rng.randint(1, 5))
        )
        for source in variables:
            for target in variables:
                base_weight, edge_probability = rng.choice(
                    [0.02, -0.02, 0.5, -0.25, 0.0199]
                ), rng.choice([0, 0.5, 0.9, 1])
                for replicate in (
                    i for i in range(num_replicates) if rng.random() < edge_probability
                ):
                    weight = rng.choice(
                        [*[base_weight] * 8, -base_weight, 0.0, 2 * base_weight]
                    )
                    rows.append((graph_id, 3 * replicate, source, target, weight))
    return rows
