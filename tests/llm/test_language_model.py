"""Test the deleted-interpolation language model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from retrolens.llm import queries
from retrolens.llm.language_model import (
    FREQUENCY_BUCKETS,
    fit_mixture_weights,
    score_texts,
)
from tests.llm.corpus import (
    documents,
    lower,
    make_edge_case_rows,
    random_text,
    split_words,
)
from tests.support import assert_rows

END, BEGIN = " end", " begin"


def token_contexts(text, order):
    """Return the (context, token) pairs for each token, from the empty context to the longest."""
    tokens = [*[BEGIN] * order, *split_words(lower(text)), END]
    return [
        [(tuple(tokens[pos - size : pos]), tokens[pos]) for size in range(order)]
        for pos in range(order, len(tokens))
    ]


def count_ngrams(texts, order):
    ngrams = [
        ngram
        for text in texts
        for event in token_contexts(text, order)
        for ngram in event
    ]
    return Counter(ngrams), Counter(context for context, _ in ngrams)


def bucket_and_estimates(event, ngram_counts, context_counts, vocab_size):
    nonzero_counts = [
        context_counts[context] for context, _ in event if context_counts[context]
    ]
    bucket = len(nonzero_counts) * FREQUENCY_BUCKETS + (
        nonzero_counts[-1].bit_length() if len(nonzero_counts) > 1 else 0
    )
    return bucket, [
        1 / (vocab_size + 1),
        *(ngram_counts[ngram] / max(context_counts[ngram[0]], 1) for ngram in event),
    ]


@pytest.mark.parametrize("order", [1, 3])
def test_edge_case_scores_match_reference_model(spark, order):
    rows = make_edge_case_rows(
        [
            f"{random_text(seed, 10 * seed, vocabulary=6)} {random_text(seed % 3, 9)}"
            for seed in range(30)
        ]
    )
    docs_df = documents(spark, rows, ["training", "block", "score"])
    result = score_texts(docs_df, col("doc_id") % 4 != 1, order, block_bytes=3000)

    train_mask = [doc_id is not None and doc_id % 4 != 1 for doc_id, _ in rows]
    ngram_counts, context_counts = count_ngrams(
        [text for (_, text), is_train in zip(rows, train_mask) if is_train], order
    )
    vocab_size = sum(not context for context, _ in ngram_counts)
    weights = result.weights.reshape(-1, order + 1)
    expected = []
    for (doc_id, text), is_train in zip(rows, train_mask):
        events = token_contexts(text, order)
        counts = np.array([ngram_counts[event[0]] for event in events])
        buckets, estimates = zip(
            *(
                bucket_and_estimates(event, ngram_counts, context_counts, vocab_size)
                for event in events
            )
        )
        unigram_score = np.log10(
            (counts + 0.5) / (context_counts[()] + 0.5 * (vocab_size + 1))
        ).sum()
        interpolated_score = np.log10(
            (weights[list(buckets)] * estimates).sum(axis=1)
        ).sum()
        expected.append(
            (
                doc_id,
                is_train,
                len(events),
                np.count_nonzero(counts),
                unigram_score,
                interpolated_score,
            )
        )
    assert (
        result.totals == (sum(train_mask), context_counts[()], vocab_size)
        and max(ngram_counts.values()) > 255
    )
    assert_rows(result.scores, expected)


def test_weights_match_leave_one_out_likelihood_and_yield_normalized_probabilities(
    spark,
):
    texts = [
        " ".join(random_text((seed * step) % 11, 3, 40) for step in range(9))
        + f" rare{seed}"
        for seed in range(24)
    ]
    result = score_texts(documents(spark, list(enumerate(texts))), lit(True))
    held_out = []
    for index, text in enumerate(texts):
        train_counts = count_ngrams(texts[:index] + texts[index + 1 :], 3)
        held_out += [
            bucket_and_estimates(event, *train_counts, result.totals.vocabulary)
            for event in token_contexts(text, 3)
        ]
    buckets, estimates = map(np.array, zip(*held_out))

    def mean_log_likelihood(weights):
        return np.log((weights.reshape(-1, 4)[buckets] * estimates).sum(axis=1)).mean()

    reference_weights = fit_mixture_weights(buckets, np.ones(len(buckets)), estimates.T)
    assert mean_log_likelihood(result.weights) == pytest.approx(
        mean_log_likelihood(reference_weights), abs=0.002
    )

    counts = count_ngrams(texts, 3)
    vocabulary = {END, "unknown", *" ".join(texts).split()}
    for history in [
        (BEGIN, BEGIN),
        tuple(texts[1].split()[:2]),
        ("never", texts[1].split()[0]),
        ("never", "seen"),
    ]:
        next_word_events = (
            [((), word), (history[1:], word), (history, word)] for word in vocabulary
        )
        bucketed_estimates = (
            bucket_and_estimates(event, *counts, result.totals.vocabulary)
            for event in next_word_events
        )
        assert sum(
            result.weights.reshape(-1, 4)[bucket] @ probs
            for bucket, probs in bucketed_estimates
        ) == pytest.approx(1)


def test_expectation_maximisation_recovers_known_weights():
    components = np.array([[0.5, 0.3, 0.2], [0.1, 0.1, 0.8]])
    weights = np.array([0.3, 0.7])
    fitted = fit_mixture_weights(
        np.full(3, FREQUENCY_BUCKETS), 1e6 * weights @ components, components
    )
    assert fitted[1, 0] == pytest.approx(weights, abs=1e-3)


def test_scores_are_zero_without_training_rows(spark):
    untrained = score_texts(documents(spark, [(1, "a b")]), lit(False), order=2)
    assert_rows(untrained.scores, [(1, False, 3, 0, 0.0, 0.0)])
    assert score_texts(documents(spark, []), lit(True), order=1).scores.collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium):
    scores_pdf = queries.language_model_scores(spark, medium).toPandas()
    docs_pdf = pd.read_parquet(f"{medium}/documents.parquet").merge(scores_pdf)
    assert docs_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in docs_pdf.doc_id
    ]
    counts = Counter(
        word
        for text in docs_pdf[~docs_pdf.held_out].text
        for word in [*split_words(lower(text)), END]
    )
    held_out_pdf = docs_pdf[docs_pdf.held_out]
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    for row in held_out_pdf.itertuples():
        tokens = [*split_words(lower(row.text)), END]
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[word] + 0.5) / denominator) for word in tokens)
        )
    assert len(docs_pdf) == 1000 and set(docs_pdf.train_tokens) == {counts.total()}
    assert held_out_pdf.score.sum() > 0.9 * held_out_pdf.base_score.sum()
