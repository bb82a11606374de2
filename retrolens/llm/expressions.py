"""Text and array column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    transform,
    unhex,
    xxhash64,
)

from retrolens.functions.columns import column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def extract_all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the leftmost non-overlapping matches of ``pattern``, or one capture group from each."""
    return regexp_extract_all(text, lit(pattern), group)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return unhex(sha2(text, 256))


def hashed_fraction(*columns: Column) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` and its lambdas reference it."""
    return transform(array(value), body)[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums with a Hillis-Steele scan; appending them one by one would take quadratic time."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return let(numbers, scan)
