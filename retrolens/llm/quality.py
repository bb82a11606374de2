"""Rule-based text quality filtering: metrics are computed once per text, and each failed rule sets a bit in a bitmask.

Policies and ablations read only the stored metrics table, so changing a policy never rescans the texts. Everything
uses built-in Spark SQL functions, and computing the metrics requires no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    expr,
    get,
    getbit,
    least,
    length,
    lit,
    posexplode,
    raise_error,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from retrolens.functions.columns import column
from retrolens.llm.expressions import (
    WORD_PATTERN,
    extract_all_matches,
    let,
    text_or_empty,
    total,
)

REPEAT_WINDOW = 8


class QualityRule(NamedTuple):
    """A named SQL predicate over the quality metrics that is true when a text fails the rule."""

    name: str
    fails_when: str


@dataclass(frozen=True)
class RuleSet:
    """An ordered set of up to 63 rules. A rule's index is its bit position in the failure bitmask."""

    rules: tuple[QualityRule, ...]

    def __post_init__(self) -> None:
        if not 0 < len(self.rules) < 64 or len(set(self.names)) < len(self.rules):
            raise ValueError("A rule set holds 1 to 63 rules with different names.")

    @property
    def names(self) -> list[str]:
        """The rule names in bit order."""
        return [rule.name for rule in self.rules]

    @property
    def version(self) -> str:
        """A hash of the rules, stored with the metrics so that a bitmask is never decoded with the wrong rule set."""
        return hashlib.sha256(repr(list(map(tuple, self.rules))).encode()).hexdigest()[
            :12
        ]

    def mask(self, names: Sequence[str]) -> int:
        """Return the bitmask for the named rules."""
        if unknown := set(names) - set(self.names):
            raise ValueError(f"There is no rule {', '.join(sorted(unknown))}.")
        return sum(1 << self.names.index(name) for name in set(names))


DEFAULT_RULES = RuleSet(
    (
        QualityRule("too_short", "n_words < 20"),
        QualityRule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
        QualityRule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
        QualityRule("many_symbols", "100 * n_symbols > 10 * n_words"),
        QualityRule("mostly_capitals", "100 * n_capitals > 50 * word_chars"),
        QualityRule(
            "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words"
        ),
        QualityRule("few_letters", "100 * n_non_letters > 30 * word_chars"),
        QualityRule("short_lines", "n_words < 4 * n_lines"),
    )
)


class Policy(NamedTuple):
    """A filter policy that keeps texts failing no ``fatal`` rule and at most ``tolerated`` of the ``warnings``."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0
    rules: RuleSet = DEFAULT_RULES

    def keeps(self, failure_mask: Column) -> Column:
        """Return whether a row with this bitmask passes. Rows from a different rule set raise an error."""
        warning_count = bit_count(
            failure_mask.bitwiseAND(self.rules.mask(self.warnings))
        )
        passes = (failure_mask.bitwiseAND(self.rules.mask(self.fatal)) == 0) & (
            warning_count <= self.tolerated
        )
        version_error = raise_error(
            f"Policy {self.version} needs a ledger of rule set {self.rules.version}."
        )
        return when(col("rule_set") == self.rules.version, passes).otherwise(
            version_error
        )


MINIMAL_POLICY = Policy("minimal-1", fatal=("too_short", "repeated_passages"))
STANDARD_POLICY = Policy(
    "standard-1",
    fatal=(*MINIMAL_POLICY.fatal, "many_symbols", "mostly_capitals"),
    warnings=("repeated_lines", "odd_word_length", "few_letters", "short_lines"),
    tolerated=1,
)


def compute_quality_metrics(
    documents: DataFrame,
    keep_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return ``keep_columns`` and the full-text quality metrics of each row. Metrics replace same-named columns.

    Words are split on ASCII whitespace, lines are split on line feeds and counted only if they contain a word, and
    characters are code points. ``n_repeat_words`` counts the words covered by 8-grams that occur more than once.
    Null text is treated as empty, so all its metrics are 0. Duplicate rows are preserved, and empty input gives
    empty output.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
    }
    passthrough = [name for name in keep_columns if name.lower() not in metrics]
    texts_df = documents.select(
        struct(*map(column, passthrough)).alias("row"),
        text_or_empty(text_column).alias("text"),
    )
    tokenized_df = texts_df.withColumns(
        {
            "words": extract_all_matches(text, WORD_PATTERN),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    return tokenized_df.select(
        "row.*", *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def with_failure_bits(
    metrics_df: DataFrame, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Add the ``failed`` bitmask and ``rule_set`` version. Can also re-evaluate stored metrics against new rules."""
    bits = [
        when(expr(rule.fails_when), 1 << bit).otherwise(0).cast("long")
        for bit, rule in enumerate(rules.rules)
    ]
    return metrics_df.withColumns({"failed": sum(bits), "rule_set": lit(rules.version)})


def write_quality_metrics(
    documents: DataFrame,
    output_path: str,
    rules: RuleSet = DEFAULT_RULES,
    keep_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Write each row's metrics and failure bitmask to a new Parquet directory and return the written table."""
    metrics_df = with_failure_bits(
        compute_quality_metrics(documents, keep_columns, text_column), rules
    )
    metrics_df.write.parquet(output_path)
    return documents.sparkSession.read.schema(metrics_df.schema).parquet(output_path)


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy`` version that produced it."""
    return metrics_df.withColumns(
        {"kept": policy.keeps(col("failed")), "policy": lit(policy.version)}
    )


def ablate_rules(
    metrics_df: DataFrame, policy: Policy = STANDARD_POLICY, by: Sequence[str] = ()
) -> DataFrame:
    """Measure each rule's effect on ``policy``, returning one row per ``rule`` and group of the ``by`` columns.

    ``n_failed`` counts the documents that fail the rule. ``n_rescued`` and ``words_rescued`` count the additional
    documents and words that would be kept without it. ``always_with`` and ``ever_with`` are bitmasks of the other
    rules failed by all and by any of the failing documents, respectively; both are null if no document fails.
    """
    group_key = struct(*map(column, by)).alias("group")
    mask_counts_df = metrics_df.groupBy(group_key, "rule_set", "failed").agg(
        count("*").alias("n"), F.sum("n_words").alias("words")
    )
    per_rule_df = mask_counts_df.select(
        "*", posexplode(lit(policy.rules.names)).alias("bit", "rule")
    )
    fails_rule = getbit("failed", "bit") == 1
    other_failures = expr("failed & ~shiftleft(1L, bit)")
    is_rescued = policy.keeps(other_failures) & ~policy.keeps(col("failed"))
    totals_df = per_rule_df.groupBy("group", "rule").agg(
        F.sum(when(fails_rule, col("n")).otherwise(0)).alias("n_failed"),
        F.sum(when(is_rescued, col("n")).otherwise(0)).alias("n_rescued"),
        F.sum(when(is_rescued, col("words")).otherwise(0)).alias("words_rescued"),
        bit_and(when(fails_rule, other_failures)).alias("always_with"),
        bit_or(when(fails_rule, other_failures)).alias("ever_with"),
    )
    return totals_df.select("group.*", *totals_df.columns[1:])


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. A hash prefilter skips most texts; the rest are compared as strings."""
    num_windows = size(words) - REPEAT_WINDOW + 1
    hashes = transform(words, lambda word: xxhash64(word))
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes = _extend_window_hashes(hashes, step)
        width = width + step

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    sorted_windows = sort_array(transform(sequence(lit(1), num_windows), build_window))
    covered_count = let(
        let(sorted_windows, _find_repeated_starts), _count_covered_words
    )
    return when(
        (num_windows >= 2) & (size(array_distinct(hashes)) < num_windows), covered_count
    ).otherwise(0)


def _extend_window_hashes(hashes: Column, step: int) -> Column:
    """Combine window hashes into the hashes of windows that are ``step`` words longer."""

    def hash_pairs(values: Column) -> Column:
        shifted = F.slice(values, step + 1, size(values))
        return transform(shifted, lambda value, index: xxhash64(values[index], value))

    return let(hashes, hash_pairs)


def _find_repeated_starts(sorted_windows: Column) -> Column:
    """Return the ascending start positions of duplicate windows, found by comparing neighbours in sort order."""

    def is_duplicate(window: Column, index: Column) -> Column:
        return (window.words == get(sorted_windows, index - 1).words) | (
            window.words == get(sorted_windows, index + 1).words
        )

    return sort_array(F.filter(sorted_windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, clipping each at the next start to avoid double counting."""
    return total(
        transform(
            starts,
            lambda start, index: least(
                get(starts, index + 1) - start, lit(REPEAT_WINDOW)
            ),
        )
    )
