"""Row-level expressions shared by the operators. All of them run inside the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    md5,
    nanvl,
    regexp_extract,
    replace,
    substring,
    translate,
    try_divide,
    when,
    year,
)

MILLION = 1_000_000

# Matches an ISO date with an optional time and surrounding spaces; group 1 captures the date.
_DATE_PATTERN = r"\A *([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])? *\z"
# Limit dates to the full years within the nanosecond timestamp range, so they load into any analysis tool.
_FIRST_DAY, _LAST_DAY = "1678-01-01", "2261-12-31"

# Characters that explainability tools reject in feature names, mapped to their replacements.
UNSAFE_CHARACTERS = {"[": "(", "]": ")", "<": "lt", ">": "gt", " ": "_", ",": "_"}


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null. Apply before any comparison, because Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float = 0.0
) -> Column:
    """Return ``numerator / denominator``, or ``default`` if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(default))


def seeded_digest(key: Column | str, seed: int) -> Column:
    """Return the MD5 hex digest of ``<key>_<seed>``, a pseudo-random sort key that any database can reproduce."""
    return md5(concat_ws("_", key, lit(str(seed))))


def seeded_hash_bucket(key: Column | str, seed: int) -> Column:
    """Hash each key to a deterministic bucket from 0 to 999,999."""
    return (
        conv(substring(seeded_digest(key, seed), 1, 8), 16, 10).cast("bigint") % MILLION
    )


def try_parse_date(text: Column | str) -> Column:
    """Parse an ISO date from manually entered text, returning null if it is invalid or out of range."""
    parsed_date = regexp_extract(text, _DATE_PATTERN, 1).try_cast("date")
    return when(
        parsed_date.between(lit(_FIRST_DAY).cast("date"), lit(_LAST_DAY).cast("date")),
        parsed_date,
    )


def age_in_years(as_of_date: Column | str) -> Column:
    """Return the year of ``as_of_date`` minus the row's ``year_of_birth``."""
    return year(as_of_date) - col("year_of_birth")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A to Z, leaving other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sanitize_name(name: Column | str) -> Column:
    """Replace any ``UNSAFE_CHARACTERS`` in a feature name."""
    for unsafe_char, replacement in UNSAFE_CHARACTERS.items():
        name = replace(name, lit(unsafe_char), lit(replacement))
    return name
