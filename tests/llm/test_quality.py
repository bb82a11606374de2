"""Tests for quality metrics, filtering policies and rule ablations."""

import re
from collections import Counter

import pandas as pd
import pytest

from retrolens.functions.columns import create_local_df
from retrolens.llm import quality, queries
from retrolens.llm.quality import Policy, QualityRule, RuleSet
from tests.llm.corpus import documents, make_edge_case_rows, random_text, split_words
from tests.support import assert_rows, get_physical_plan

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RULES = RuleSet(
    (
        QualityRule("short", "n_words < 5"),
        QualityRule("odd", "n_words % 2 = 1"),
        QualityRule("triple", "n_words % 3 = 0"),
    )
)
POLICY = Policy(
    "test-1", fatal=("short",), warnings=("odd", "triple"), tolerated=1, rules=RULES
)


def measured_by_hand(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_rows(spark):
    repetitive_texts = [
        random_text(seed, 7 + 5 * seed, vocabulary=2) for seed in range(12)
    ]
    rows = make_edge_case_rows(
        ["a " * 8, "a " * 9, "<b> # | 100%", "go on " * 20_000, *repetitive_texts]
    )
    metrics_df = quality.compute_quality_metrics(
        documents(spark, rows, ["words", "n_words", "row"]),
        ["doc_id", "words", "n_words"],
    )
    expected = [(doc_id, "own", *measured_by_hand(text)) for doc_id, text in rows]
    assert_rows(metrics_df.select("doc_id", "words", *BASE_METRICS), expected)


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, small):
    plan = get_physical_plan(
        quality.with_failure_bits(
            quality.compute_quality_metrics(
                queries.read_table(spark, small, "documents")
            )
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_keeps_clean_documents_and_rejects_low_quality_documents(spark, medium):
    verdicts_pdf = pd.read_parquet(f"{medium}/documents.parquet").merge(
        queries.quality_verdicts(spark, medium).toPandas()
    )
    assert list(verdicts_pdf[BASE_METRICS].itertuples(index=False)) == list(
        map(measured_by_hand, verdicts_pdf.text)
    )
    assert (
        verdicts_pdf.base_failed
        == verdicts_pdf.eval("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    ).all()
    assert (
        len(verdicts_pdf) == 1000
        and not (verdicts_pdf.base_failed & verdicts_pdf.kept).any()
    )
    keep_rate = (
        verdicts_pdf[~verdicts_pdf.base_failed]
        .merge(pd.read_parquet(f"{medium}/labels.parquet"))
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.1


@pytest.fixture
def ledger(spark):
    metrics_df = create_local_df(
        spark,
        [(n_words, "a" if n_words < 10 else None) for n_words in range(20)],
        "n_words long, source string",
    )
    return quality.with_failure_bits(metrics_df, RULES)


def test_policy_allows_warnings_up_to_tolerance(ledger):
    rejected_df = (
        quality.apply_policy(ledger, POLICY)
        .where("NOT kept")
        .select("n_words", "policy")
    )
    assert_rows(
        rejected_df, [(n_words, "test-1") for n_words in (0, 1, 2, 3, 4, 9, 15)]
    )


def test_ablation_reports_marginal_rejections_per_rule(ledger):
    assert_rows(
        quality.ablate_rules(ledger, POLICY),
        [
            ("short", 5, 4, 7, 0, 0b110),
            ("odd", 10, 2, 24, 0, 0b101),
            ("triple", 7, 2, 24, 0, 0b011),
        ],
    )
    by_source_df = quality.ablate_rules(ledger, POLICY, by=["source"]).where(
        "source IS NULL AND rule != 'odd'"
    )
    assert_rows(
        by_source_df,
        [(None, "short", 0, 0, 0, None, None), (None, "triple", 3, 1, 15, 0, 0b010)],
    )


def test_mismatched_rule_set_or_unknown_rule_raises(ledger):
    with pytest.raises(Exception, match="needs a ledger of rule set"):
        quality.apply_policy(ledger, quality.STANDARD_POLICY).collect()
    with pytest.raises(ValueError, match="no rule long"):
        quality.apply_policy(ledger, POLICY._replace(fatal=("long",)))


def test_empty_input_produces_empty_metrics_table(spark, tmp_path):
    empty_df = quality.write_quality_metrics(
        documents(spark, []), str(tmp_path / "ledger")
    )
    assert (
        quality.apply_policy(empty_df).collect()
        == quality.ablate_rules(empty_df).collect()
        == []
    )
