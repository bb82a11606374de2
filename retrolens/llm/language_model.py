"""Score texts with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of every order.
The weights depend on a bucket, defined by the longest context seen in training and its log2-binned frequency.

The weights are fitted by leave-one-out estimation: each training text is subtracted from the counts and predicted
from the rest. Held-out tokens are aggregated into cells by bucket and quantized estimates. The number of cells is
bounded regardless of corpus size, and expectation-maximisation (EM) runs on them until convergence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructField, StructType

from retrolens.functions.columns import column
from retrolens.llm.expressions import text_or_empty
from retrolens.llm.frames import shuffles_released
from retrolens.llm.ngram_counts import (
    BLOCK_BYTES,
    CorpusTotals,
    CountedCorpus,
    NgramFrequencies,
    TokenizedBlock,
    count_ngrams,
)
from retrolens.llm.words import counts_to_run_ids

# The number of cells grows by a factor of _QUANTIZATION_LEVELS with each order.
MAX_ORDER = 4
FREQUENCY_BUCKETS = 64

# Normalized estimates are quantized to powers of 2, down to 2^-10, with a separate level for 0.
_QUANTIZATION_LEVELS = 12
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-5
_SCORES_SCHEMA = (
    "training boolean, n_tokens long, n_known long, unigram_score double, score double"
)


class ScoredCorpus(NamedTuple):
    """Per-document ``scores``, training corpus ``totals`` and fitted interpolation ``weights``.

    ``weights[order, frequency]`` holds the weights of the uniform, unigram, bigram and higher-order estimates for
    tokens whose longest seen context belongs to ``order`` and has a count with bit length ``frequency``.
    """

    scores: DataFrame
    totals: CorpusTotals
    weights: np.ndarray


def score_texts(
    documents: DataFrame,
    training: Column,
    order: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> ScoredCorpus:
    """Train on the rows where ``training`` is true and score the full text of every row.

    Each output row has the id, ``training``, ``n_tokens`` (words plus one end token), ``n_known`` (tokens seen in
    training), and the text's log10 probability under an add-half unigram model (``unigram_score``) and under the
    interpolated model (``score``). All out-of-vocabulary words share one entry in the uniform distribution.

    A null or empty text contains only the end token, and a null ``training`` is treated as false. Duplicate rows
    are each counted, ids are passed through and other columns are ignored. Without training rows every score is 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    texts_df = documents.select(
        column(id_column).alias("id"),
        text_or_empty(text_column).alias("text"),
        coalesce(training, lit(False)).alias("training"),
    )
    corpus = count_ngrams(texts_df, order, block_bytes)
    totals = corpus.totals
    weights = fit_mixture_weights(*_aggregate_held_out_cells(corpus))

    def score_block(
        tokens: TokenizedBlock, frequencies: list[NgramFrequencies]
    ) -> pa.Table:
        counts = [freq.count for freq in frequencies]
        buckets, estimates = _compute_ngram_estimates(
            tokens, counts, totals.tokens, totals.texts, totals.vocabulary
        )
        interpolated_probs = sum(
            weight[buckets] * estimate
            for weight, estimate in zip(weights.reshape(-1, order + 1).T, estimates)
        )
        unigram_probs = (counts[0] + 0.5) / (
            totals.tokens + 0.5 * (totals.vocabulary + 1)
        )
        token_metrics = {
            "n_known": np.sign(counts[0]),
            "unigram_score": np.log10(unigram_probs),
            "score": np.log10(interpolated_probs),
        }
        text_metrics = {
            name: np.add.reduceat(values, tokens.firsts)
            for name, values in token_metrics.items()
        }
        return pa.table(
            {
                **dict(zip(["id", "training"], tokens.texts.columns)),
                "n_tokens": tokens.lengths,
                **text_metrics,
            }
        )

    schema = StructType(
        [
            StructField("id", texts_df.schema["id"].dataType),
            *StructType.fromDDL(_SCORES_SCHEMA),
        ]
    )
    return ScoredCorpus(
        corpus.map_blocks(score_block, schema).withColumnRenamed("id", id_column),
        totals,
        weights,
    )


def fit_mixture_weights(
    buckets: np.ndarray, counts: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Fit the mixture weights that maximise the held-out likelihood, using EM.

    Event i occurs ``counts[i]`` times in ``buckets[i]``, and column i of ``estimates`` is proportional to its
    probability under each component. Each bucket gets one pseudo-count, distributed like the pooled events of its
    order, so that sparse or empty buckets have usable weights and no text has probability 0.
    """
    num_components = len(estimates)
    component_mask = np.tri(num_components)[:, None, :]
    weights = np.broadcast_to(
        component_mask / component_mask.sum(axis=2, keepdims=True),
        (num_components, FREQUENCY_BUCKETS, num_components),
    )
    for _ in range(_MAX_ITERATIONS):
        joint_probs = weights.reshape(-1, num_components).T[:, buckets] * estimates
        responsibilities = joint_probs * (counts / joint_probs.sum(axis=0))
        expected_counts = np.stack(
            [
                np.bincount(buckets, resp, num_components * FREQUENCY_BUCKETS)
                for resp in responsibilities
            ],
            axis=1,
        )
        expected_counts = expected_counts.reshape(weights.shape)
        pooled_counts = expected_counts.sum(axis=1, keepdims=True) + component_mask
        expected_counts = expected_counts + pooled_counts / pooled_counts.sum(
            axis=2, keepdims=True
        )
        weights, prev_weights = (
            expected_counts / expected_counts.sum(axis=2, keepdims=True),
            weights,
        )
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _compute_ngram_estimates(
    tokens: TokenizedBlock,
    counts: list[np.ndarray],
    total_tokens: int | np.ndarray,
    num_texts: int,
    vocab_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and one row of estimates per mixture component, with 0 for unseen contexts.

    Every occurrence of a context is followed by a token, so its count equals that of the preceding (n-1)-gram.
    """
    num_tokens = len(tokens.hashes)
    context_counts = [
        np.broadcast_to(total_tokens, num_tokens),
        *(tokens.before(count, num_texts) for count in counts[:-1]),
    ]
    buckets = np.where(context_counts[0] > 0, FREQUENCY_BUCKETS, 0)
    for order, context_count in enumerate(context_counts[1:], 2):
        buckets = np.where(
            context_count > 0,
            order * FREQUENCY_BUCKETS + np.frexp(context_count)[1],
            buckets,
        )
    ml_estimates = [
        count / np.maximum(context_count, 1)
        for count, context_count in zip(counts, context_counts)
    ]
    return buckets, np.stack([np.full(num_tokens, 1 / (vocab_size + 1)), *ml_estimates])


def _aggregate_held_out_cells(
    corpus: CountedCorpus,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket, token count and summed normalized estimates for each cell of held-out tokens."""
    totals = corpus.totals
    num_components = corpus.order + 1
    share_columns = [f"share{component}" for component in range(num_components)]

    def aggregate_block(
        tokens: TokenizedBlock, frequencies: list[NgramFrequencies]
    ) -> pa.Table:
        text_ids = counts_to_run_ids(tokens.lengths)
        is_training = tokens.training
        leave_one_out_counts = []
        for ngram_ids, corpus_counts in frequencies:
            _, pair_ids, in_text_counts = np.unique(
                text_ids << 32 | ngram_ids, return_inverse=True, return_counts=True
            )
            leave_one_out_counts.append(corpus_counts - in_text_counts[pair_ids])
        remaining_tokens = totals.tokens - tokens.lengths[text_ids]
        buckets, estimates = _compute_ngram_estimates(
            tokens,
            leave_one_out_counts,
            remaining_tokens,
            totals.texts - 1,
            totals.vocabulary,
        )
        cell_ids, shares = buckets[is_training], estimates[:, is_training]
        shares /= shares.sum(axis=0)
        for share in shares:
            cell_ids = cell_ids * _QUANTIZATION_LEVELS + np.where(
                share > 0,
                np.clip(1 - np.frexp(share)[1], 1, _QUANTIZATION_LEVELS - 1),
                0,
            )
        encoded_cells = pa.array(cell_ids).dictionary_encode()
        cell_indices = encoded_cells.indices.to_numpy()
        share_sums = {
            name: np.bincount(cell_indices, share).astype(float)
            for name, share in zip(share_columns, shares)
        }
        return pa.table(
            {
                "cell": encoded_cells.dictionary,
                "n": np.bincount(cell_indices),
                **share_sums,
            }
        )

    partial_sums_df = corpus.map_blocks(
        aggregate_block, f"cell long, n long, {' double, '.join(share_columns)} double"
    )
    with shuffles_released(partial_sums_df.sparkSession):
        cell_table = (
            partial_sums_df.groupBy("cell")
            .sum("n", *share_columns)
            .toArrow()
            .sort_by("cell")
        )
    cells, counts, *shares = (values.to_numpy() for values in cell_table.columns)
    return cells // _QUANTIZATION_LEVELS**num_components, counts, np.stack(shares)
