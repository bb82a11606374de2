"""Test automaton-based decontamination against a brute-force n-gram search."""

import hashlib
import re
from collections import defaultdict
from itertools import groupby

import pandas as pd
import pytest

from retrolens.functions.columns import create_local_df
from retrolens.llm import queries
from retrolens.llm.decontamination import drop_contaminated, with_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    lower,
    make_edge_case_rows,
    random_text,
)
from tests.support import assert_rows

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BENCHMARK_ITEMS = [
    (10, "What is the answer, dear École?", "Forty-two"),
    (9, "what IS the answer", None),
    (9, "", "?!"),
    (None, "𝒳😀", "one école"),
    (3, " ".join(LONG_TEXT.split()[-6:]), random_text(0, 12, vocabulary=3)),
]
TEXTS = [
    "é😀 -- WHAT is\nthe answer... dear École! forty two",
    "somewhat is the answer",
    "ends with forty",
    "two starts",
    *(random_text(seed, 40, vocabulary=3) for seed in range(1, 6)),
]


def build_ngram_index(items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, *texts in items:
        for words in filter(
            None, (WORD_PATTERN.findall(lower(text)) for text in texts)
        ):
            for start in range(max(len(words) - ngram_size, 0) + 1):
                ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    return ngram_index


def reference_contamination(text, ngram_index):
    word_matches = list(WORD_PATTERN.finditer(lower(text)))
    words = [match[0] for match in word_matches]
    hit_positions = set()
    item_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                item_ids |= matched_ids
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        (run[0], run[-1] + 1, word_matches[run[0]].start(), word_matches[run[-1]].end())
        for run in runs
    ]
    return len(words), len(hit_positions), sorted(map(str, item_ids - {None})), spans


@pytest.fixture
def benchmark(spark):
    return create_local_df(
        spark, BENCHMARK_ITEMS, "item_id int, question string, answer string"
    )


@pytest.mark.parametrize(
    "automaton_bytes", [10_000, 70], ids=["one automaton", "three automata"]
)
def test_edge_case_hits_and_spans_match_reference(spark, benchmark, automaton_bytes):
    rows = make_edge_case_rows(TEXTS)
    ngram_index = build_ngram_index(BENCHMARK_ITEMS, 4)
    docs_df = documents(
        spark, rows, ["spans", "found", "row"], partitions=1
    ).sortWithinPartitions("doc_id")
    result_df = with_contamination(
        docs_df,
        benchmark,
        4,
        item_texts=["question", "answer"],
        automaton_bytes=automaton_bytes,
    )
    assert_rows(
        result_df.drop("text"),
        [
            (doc_id, "own", "own", *reference_contamination(text, ngram_index))
            for doc_id, text in rows
        ],
    )


def test_drop_contaminated_keeps_clean_rows_unchanged(spark, benchmark):
    docs_df = documents(spark, list(enumerate([*TEXTS[:2], None])), ["n_hit"])
    assert_rows(
        drop_contaminated(docs_df, benchmark, item_texts=["answer"]),
        [(1, TEXTS[1], "own"), (2, None, "own")],
    )


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    answers_df = benchmark.withColumnRenamed("answer", "text")
    assert with_contamination(documents(spark, []), answers_df).collect() == []
    assert_rows(
        with_contamination(documents(spark, [(1, "a b")]), answers_df.limit(0)),
        [(1, "a b", 2, 0, [], [])],
    )


def test_benchmark_overlap_query_matches_reference(spark, medium):
    ngram_index = build_ngram_index(
        pd.read_parquet(f"{medium}/benchmark.parquet").values, 10
    )
    expected = []
    for row in pd.read_parquet(f"{medium}/documents.parquet").itertuples():
        n_words, n_hit, item_ids, _ = reference_contamination(row.text, ngram_index)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append((row.doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, medium), expected)
