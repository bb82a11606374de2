"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

The update follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Examples are sharded
across learners of bounded size, whose gradients are summed after every epoch in a table partitioned by feature.
Signal too weak to produce a weight in any single learner or epoch therefore still accumulates. The L1 penalty keeps
nearly all weights at zero, and the model stores only the nonzero ones.

Learners that share a feature would each correct the same error and collectively overshoot. Within an epoch, each
therefore updates a feature as if all learners sharing it saw the same gradients (following Ma et al., "Adding vs.
Averaging in Distributed Primal-Dual Optimization", 2015).

Features are scaled by their log-count ratio (Wang and Manning, "Baselines and Bigrams", 2012). Without scaling, the
hundreds of ordinary words in a toxic text fit its label before the rare word that caused it gets a weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, xxhash64

from retrolens.functions.columns import column
from retrolens.llm.expressions import hashed_fraction, text_or_empty
from retrolens.llm.frames import nest_row, stored, unnest_row
from retrolens.llm.scratch import ScratchTables, pack_arrays, unpack_arrays
from retrolens.llm.words import (
    PUNCTUATION_TRANSLATION,
    distinct,
    extend,
    counts_to_offsets,
    counts_to_run_ids,
    map_text_batches,
    iter_text_slices,
    split_words,
)
from retrolens.operators.skew import broadcast_if_small

MAX_WEIGHTS = 2_000_000

# Features are 32-bit hashes. Unigrams use the lower half, so the far more numerous n-grams cannot collide with them.
_NGRAM_FEATURE_OFFSET = 1 << 31
_BIAS_FEATURE = 0
_PREFILTER_BITS = 20
_BISECTION_STEPS = 40

# Schemas of the messages between learners and feature table partitions, and of the partitions themselves.
_MESSAGES_SCHEMA = "learner long, part long, arrays binary"
_PARTITIONS_SCHEMA = "part long, arrays binary"


@dataclass(frozen=True)
class FtrlSettings:
    """Training hyperparameters for the classifier.

    ``grams`` lists the word offsets of the features used in addition to unigrams: (0, 1) is a bigram and (0, 2) a
    skip-gram. Features are binary; a unigram has value 1 and an n-gram ``gram_value``, so that the penalty favours a
    word over the n-grams containing it. The value is multiplied by the feature's absolute log-count ratio, smoothed
    as if ``ratio_prior`` more texts contained it regardless of label; ``None`` disables this scaling.
    The per-weight learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    All labels are used unless ``max_examples`` is set, which samples about that many by a hash of ``seed`` and the
    id. In each of the ``epochs``, a learner makes ``passes`` over its shard of about ``learner_bytes`` of text.
    """

    grams: tuple[tuple[int, ...], ...] = ((0, 1), (0, 2))
    gram_value: float = 0.5
    ratio_prior: float | None = 4.0
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 4
    passes: int = 2
    max_examples: int | None = None
    learner_bytes: int = 8 << 20
    seed: int = 0


class ToxicityModel(NamedTuple):
    """A sparse model: the ``features`` with nonzero weight, sorted ascending, and their log-odds contributions."""

    grams: tuple[tuple[int, ...], ...]
    features: np.ndarray
    log_odds: np.ndarray


class _FeaturePartition(NamedTuple):
    """A feature table partition: each ``feature`` with its scaled ``value`` and FTRL accumulators ``z`` and ``n``.

    The remaining arrays are concatenated in the order of ``learners``. ``counted`` is each learner's number of
    features in this partition, and ``kept`` is a mask of those retained in the table. For retained features,
    ``steps`` holds their delta-encoded table indices and ``rows`` the number of the learner's rows containing them.
    """

    feature: np.ndarray
    value: np.ndarray
    z: np.ndarray
    n: np.ndarray
    learners: np.ndarray
    counted: np.ndarray
    kept: np.ndarray
    steps: np.ndarray
    rows: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on the documents whose id is labelled 0 or 1. The model is independent of the input partitioning.

    Rows with a null id or any other label are skipped. Null text is treated as empty, and other columns are ignored.
    Duplicate texts are merged into one example weighted by their count, but count once per label in the log-count
    ratios, since duplicates add no information about which words matter. With no examples, the model has no weights
    and scores everything 0.5.
    """
    valid_labels = labels.select(
        column(id_column).alias("id"), column(label_column).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    if settings.max_examples is not None:
        sample_fraction = settings.max_examples / max(valid_labels.count(), 1)
        valid_labels = valid_labels.filter(
            hashed_fraction(lit(settings.seed), col("id")) < sample_fraction
        )
    texts = documents.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    labelled = texts.join(broadcast_if_small(stored(valid_labels)), "id")
    deduplicated = labelled.groupBy("text").agg(
        *map(expr, ["min(id) AS id", "avg(label) AS label", "count(*) AS copies"])
    )

    with ScratchTables(documents.sparkSession, "toxicity") as scratch:
        examples = scratch.store(deduplicated)
        total_bytes = examples.agg(F.sum(octet_length("text") + 1)).first()[0]
        if not total_bytes:
            return ToxicityModel(settings.grams, np.empty(0, np.uint32), np.empty(0))
        feature_table = _fit_feature_table(
            examples, math.ceil(total_bytes / settings.learner_bytes), settings, scratch
        )
        weights_df = feature_table.mapInArrow(
            partial(_extract_feature_weights, settings), "feature long, log_odds double"
        )
        weights = weights_df.limit(MAX_WEIGHTS + 1).toArrow().sort_by("feature")
    if len(weights) > MAX_WEIGHTS:
        raise ValueError(
            f"The model has more than {MAX_WEIGHTS:,} weights. Raise the L1 penalty."
        )
    return ToxicityModel(
        settings.grams,
        weights["feature"].to_numpy().astype(np.uint32),
        weights["log_odds"].to_numpy(),
    )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` column with the probability of label 1, replacing any existing column of that name.

    Each row is scored independently on its full text. Null or empty text gets the model's base rate.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        (model.features, model.log_odds)
    )
    grams = model.grams

    def score(texts: pa.Array) -> pa.Array:
        model_features, log_odds = broadcast_weights.value
        text_indices, features = _hash_features(texts, grams)
        # A small lookup table of hash prefixes filters out nearly all features before the slower binary search.
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[model_features >> 32 - _PREFILTER_BITS] = True
        is_candidate = prefilter[features >> 32 - _PREFILTER_BITS]
        text_indices, features = _deduplicate_features(
            text_indices[is_candidate], features[is_candidate]
        )
        indices = np.minimum(
            np.searchsorted(model_features, features), len(model_features) - 1
        )
        margins = np.bincount(
            text_indices,
            log_odds[indices] * (model_features[indices] == features),
            len(texts),
        )
        return pa.array(0.5 + 0.5 * np.tanh(margins / 2))

    return documents.withColumn(
        "toxicity", map_text_batches(score, column(text_column), "double")
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows scoring at most ``threshold``, unchanged. By default, a model without weights drops nothing."""
    scored = with_toxicity(nest_row(documents, text=column(text_column)), model)
    return unnest_row(scored.filter(col("toxicity") <= threshold))


def _hash_features(
    texts: pa.Array, grams: tuple[tuple[int, ...], ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every feature occurrence, including the bias."""
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    hashes = words.hashes()
    word_to_text = counts_to_run_ids(words.counts)
    text_indices = [np.arange(len(texts)), word_to_text]
    features = [np.full(len(texts), _BIAS_FEATURE, np.uint64), hashes >> 33]
    for offsets in grams:
        num_grams = max(len(hashes) - offsets[-1], 0)
        gram_hashes = hashes[:num_grams]
        for offset in offsets[1:]:
            gram_hashes = extend(
                gram_hashes + np.uint64(offset), hashes[offset : offset + num_grams]
            )
        in_same_text = word_to_text[:num_grams] == word_to_text[offsets[-1] :]
        text_indices.append(word_to_text[:num_grams][in_same_text])
        features.append(gram_hashes[in_same_text] >> 33 | _NGRAM_FEATURE_OFFSET)
    return np.concatenate(text_indices), np.concatenate(
        features, dtype=np.uint32, casting="unsafe"
    )


def _deduplicate_features(
    text_indices: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = distinct(text_indices << 32 | features)
    return pairs >> 32, pairs.astype(np.uint32)


def _values(
    features: np.ndarray, counts: np.ndarray, totals: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Compute scaled feature values from per-label document ``counts`` and their ``totals`` over all features."""
    values = np.where(features < _NGRAM_FEATURE_OFFSET, 1.0, settings.gram_value)
    # The ratio is undefined if all examples have the same label.
    if settings.ratio_prior is not None and totals.all():
        log_clean, log_toxic = np.log1p(
            counts / (settings.ratio_prior * totals / totals.sum())[:, None]
        )
        values *= np.where(features == _BIAS_FEATURE, 1, np.abs(log_toxic - log_clean))
    return values.astype(np.float32)


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Compute the closed-form weights: zero where ``|z| <= l1``, otherwise shrunk at a per-coordinate rate."""
    return (z.clip(-settings.l1, settings.l1) - z) / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _fit_feature_table(
    examples: DataFrame,
    num_learners: int,
    settings: FtrlSettings,
    scratch: ScratchTables,
) -> DataFrame:
    """Run all epochs and return the feature table. It has one partition per learner, which bounds partition size."""

    def group_by(key: str, df: DataFrame) -> GroupedData:
        # A fixed partition count stops AQE, which only considers byte size, from coalescing groups into few tasks.
        return df.repartition(2 * num_learners, key).groupBy(key)

    shards = group_by(
        "learner",
        examples.withColumn("learner", pmod(xxhash64("text"), lit(num_learners))),
    )
    counts = shards.applyInArrow(
        lambda shard: _count_features(shard, num_learners, settings), _MESSAGES_SCHEMA
    )
    table = scratch.store(
        group_by("part", counts).applyInArrow(
            lambda messages: _init_feature_partition(messages, num_learners, settings),
            _PARTITIONS_SCHEMA,
        )
    )
    for epoch in range(settings.epochs):
        shards_with_state = shards.cogroup(
            group_by(
                "learner",
                table.mapInArrow(partial(_scatter_state, settings), _MESSAGES_SCHEMA),
            )
        )
        updates = scratch.store(
            shards_with_state.applyInArrow(
                lambda shard, messages: _train_learner(
                    shard, messages, settings, epoch
                ),
                _MESSAGES_SCHEMA,
            )
        )
        previous_table = table
        table = scratch.store(
            group_by("part", table)
            .cogroup(group_by("part", updates))
            .applyInArrow(_aggregate_updates, _PARTITIONS_SCHEMA)
        )
        scratch.drop(previous_table, updates)
    return table


def _count_features(
    shard: pa.Table, num_partitions: int, settings: FtrlSettings
) -> pa.Table:
    """Build a message per partition with a learner's features, their per-label document counts and row counts."""
    vocabulary, column_indices, row_offsets = _build_design_matrix(
        shard["text"].combine_chunks(), settings.grams
    )
    labels = shard["label"].to_numpy()
    lengths = np.diff(row_offsets)
    clean_counts, toxic_counts, row_counts = (
        np.bincount(column_indices, np.repeat(text_weights, lengths)).astype(np.int64)
        for text_weights in (labels < 1, labels > 0, shard["copies"].to_numpy())
    )
    totals = np.array([clean_counts.sum(), toxic_counts.sum()])
    duplicate_counts = row_counts - clean_counts - toxic_counts
    payloads = [
        pack_arrays(
            [
                np.diff(vocabulary[indices] // num_partitions, prepend=0),
                clean_counts[indices],
                toxic_counts[indices],
                duplicate_counts[indices],
                totals,
            ]
        )
        for indices in _get_indices_by_partition(vocabulary, num_partitions)
    ]
    return _build_messages(
        shard["learner"][0].as_py(), np.arange(num_partitions), payloads
    )


def _init_feature_partition(
    messages: pa.Table, num_partitions: int, settings: FtrlSettings
) -> pa.Table:
    """Initialise a partition, scaling its features by the counts aggregated over all learners."""
    partition_id = messages["part"][0].as_py()
    feature_deltas, *count_arrays, totals = zip(*_unpack_messages(messages, "learner"))
    clean_counts, toxic_counts, duplicate_counts = map(np.concatenate, count_arrays)
    features, indices = np.unique(
        np.concatenate(list(map(np.cumsum, feature_deltas))) * num_partitions
        + partition_id,
        return_inverse=True,
    )
    counts = np.stack(
        [np.bincount(indices, clean_counts), np.bincount(indices, toxic_counts)]
    )
    values = _values(features, counts, sum(totals), settings)
    row_counts = clean_counts + toxic_counts + duplicate_counts

    # Errors are at most 1. Prune features whose z stays within the L1 penalty even then, as they never get a weight.
    z_bound = (
        (np.bincount(indices) * values)[indices]
        * row_counts
        * settings.passes
        * settings.epochs
    )
    is_candidate = (
        np.bincount(indices[z_bound > settings.l1], minlength=len(features)) > 0
    )
    keep_mask = is_candidate[indices]
    partition = _FeaturePartition(
        features[is_candidate],
        values[is_candidate],
        *np.zeros((2, is_candidate.sum()), np.float32),
        learners=np.sort(messages["learner"].to_numpy()),
        counted=np.array(list(map(len, feature_deltas))),
        kept=keep_mask,
        steps=np.diff(counts_to_offsets(is_candidate)[indices[keep_mask]], prepend=0),
        rows=row_counts[keep_mask],
    )
    return pa.table({"part": [partition_id], "arrays": [pack_arrays(partition)]})


def _scatter_state(
    settings: FtrlSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send each learner a mask of the features to report, and the state of those that can be nonzero this epoch."""
    for partition_id, partition in _iter_feature_partitions(batches):
        indices = np.cumsum(partition.steps)
        learner_counts = np.bincount(indices)
        is_active = (
            np.abs(partition.z)[indices]
            + (learner_counts * partition.value)[indices]
            * partition.rows
            * settings.passes
            > settings.l1
        )
        keep_masks = np.split(partition.kept, np.cumsum(partition.counted)[:-1])
        split_points = np.cumsum([mask.sum() for mask in keep_masks])[:-1]
        payloads = [
            pack_arrays(
                [
                    keep_mask,
                    active_mask,
                    *(
                        array[table_indices[active_mask]]
                        for array in (
                            partition.value,
                            learner_counts,
                            partition.z,
                            partition.n,
                        )
                    ),
                ]
            )
            for keep_mask, active_mask, table_indices in zip(
                keep_masks,
                np.split(is_active, split_points),
                np.split(indices, split_points),
            )
        ]
        yield from _build_messages(
            partition.learners, partition_id, payloads
        ).to_batches()


def _train_learner(
    shard: pa.Table, messages: pa.Table, settings: FtrlSettings, epoch: int
) -> pa.Table:
    """Run online FTRL-proximal over one learner's shard.

    For each of its features in the table, including those with zero weight, report the summed errors and squared
    errors of the rows containing it, and the accumulated proximal term that moves ``z`` towards past weights.
    """
    shard = shard.sort_by([("id", "ascending"), ("text", "ascending")])
    vocabulary, column_indices, row_offsets = _build_design_matrix(
        shard["text"].combine_chunks(), settings.grams
    )
    labels = shard["label"].to_pylist()
    copies = shard["copies"].to_pylist()
    state = np.zeros((4, len(vocabulary)))
    reported_indices = []
    for indices, (keep_mask, active_mask, *state_arrays) in zip(
        _get_indices_by_partition(vocabulary, len(messages)),
        _unpack_messages(messages, "part"),
    ):
        reported_indices.append(indices[keep_mask])
        state[:, indices[keep_mask][active_mask]] = state_arrays

    values, learner_counts, z, n = state
    proximal_sums = np.zeros(len(vocabulary))
    errors = np.zeros((len(labels), 2))
    rng = np.random.default_rng([settings.seed, epoch])
    for _ in range(settings.passes):
        for example in rng.permutation(len(labels)).tolist():
            indices = column_indices[row_offsets[example] : row_offsets[example + 1]]
            indices = indices[values[indices] > 0]
            error, z[indices], n[indices], proximal_term = _ftrl_update(
                *state[:, indices], labels[example], copies[example], settings
            )
            proximal_sums[indices] += proximal_term
            errors[example] += copies[example] * error, copies[example] * error * error

    sums = np.stack(
        [
            np.bincount(column_indices, np.repeat(per_text, np.diff(row_offsets)))
            for per_text in errors.T
        ],
        1,
        dtype=np.float32,
    )
    # Most features occur in a single text and share its sums, so dictionary-encode the pairs to send each only once.
    pairs = sums.view(np.uint64).ravel()
    payloads = [
        pack_arrays(
            [
                *np.unique_inverse(pairs[indices]),
                proximal_sums[indices].astype(np.float32),
            ]
        )
        for indices in reported_indices
    ]
    return _build_messages(
        shard["learner"][0].as_py(), np.arange(len(messages)), payloads
    )


def _ftrl_update(
    values: np.ndarray,
    learner_counts: np.ndarray,
    z: np.ndarray,
    n: np.ndarray,
    label: float,
    copies: int,
    settings: FtrlSettings,
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Update on all ``copies`` of a text. Return the per-copy error, the new ``z`` and ``n``, and the proximal term."""
    weights = _compute_ftrl_weights(z, n, settings)

    def compute_error(weights: np.ndarray) -> float:
        return 0.5 + 0.5 * math.tanh((weights * values).sum() / 2) - label

    def compute_step(
        count: int, error: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gradients = count * error * learner_counts * values
        new_n = n + gradients * error * values
        proximal_term = (np.sqrt(new_n) - np.sqrt(n)) / settings.alpha * weights
        return z + gradients - proximal_term, new_n, proximal_term

    error = compute_error(weights)
    if copies > 1:
        # Applying the first copy's error to every copy would overshoot. Bisect for the last copy's residual instead.
        low, high = sorted((0.0, error))
        for _ in range(_BISECTION_STEPS):
            error = (low + high) / 2
            residual = compute_error(
                _compute_ftrl_weights(*compute_step(copies - 1, error)[:2], settings)
            )
            low, high = (error, high) if residual > error else (low, error)
    return error, *compute_step(copies, error)


def _aggregate_updates(table: pa.Table, messages: pa.Table) -> pa.Table:
    """Update a partition: sum the learners' gradients and average their proximal terms, each scaled for all of them."""
    ((partition_id, partition),) = _iter_feature_partitions(table.to_batches())
    pairs, proximal_terms = zip(
        *(
            (unique_pairs[inverse], proximal_term)
            for unique_pairs, inverse, proximal_term in _unpack_messages(
                messages, "learner"
            )
        )
    )
    indices = np.cumsum(partition.steps)
    sums = np.concatenate(pairs).view(np.float32).reshape(-1, 2)
    errors, squared_errors, proximal_sums = (
        np.bincount(indices, terms)
        for terms in (*sums.T, np.concatenate(proximal_terms))
    )
    z = partition.z + partition.value * errors - proximal_sums / np.bincount(indices)
    n = partition.n + partition.value**2 * squared_errors
    partition = partition._replace(z=z.astype(np.float32), n=n.astype(np.float32))
    return pa.table({"part": [partition_id], "arrays": [pack_arrays(partition)]})


def _extract_feature_weights(
    settings: FtrlSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, partition in _iter_feature_partitions(batches):
        log_odds = (
            _compute_ftrl_weights(
                partition.z.astype(float), partition.n.astype(float), settings
            )
            * partition.value
        )
        yield pa.record_batch(
            {
                "feature": partition.feature[log_odds != 0],
                "log_odds": log_odds[log_odds != 0],
            }
        )


def _get_indices_by_partition(
    vocabulary: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    """Return, for each partition, the indices of its features in ``vocabulary``."""
    partition_ids = (vocabulary % num_partitions).astype(
        np.min_scalar_type(num_partitions)
    )
    return np.split(
        np.argsort(partition_ids, kind="stable"),
        np.cumsum(np.bincount(partition_ids, minlength=num_partitions))[:-1],
    )


def _iter_feature_partitions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, _FeaturePartition]]:
    for batch in batches:
        for partition_id, payload in zip(batch["part"], batch["arrays"]):
            yield partition_id.as_py(), _FeaturePartition(
                *unpack_arrays(payload.as_py())
            )


def _build_messages(
    learner_ids: np.ndarray | int,
    partition_ids: np.ndarray | int,
    payloads: list[bytes],
) -> pa.Table:
    learner_ids, partition_ids = (
        np.full(len(payloads), ids, np.int64) for ids in (learner_ids, partition_ids)
    )
    return pa.table({"learner": learner_ids, "part": partition_ids, "arrays": payloads})


def _unpack_messages(
    messages: pa.Table, sender_column: str
) -> Iterator[list[np.ndarray]]:
    """Unpack each message's arrays, sorted by sender so that sums do not depend on arrival order."""
    return (
        unpack_arrays(payload.as_py())
        for payload in messages.sort_by(sender_column)["arrays"]
    )


def _build_design_matrix(
    texts: pa.Array, grams: tuple[tuple[int, ...], ...]
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the vocabulary and the CSR column indices and row offsets of the binary text-by-feature matrix."""
    counts, features = [], []
    for text_slice in iter_text_slices(texts):
        text_indices, slice_features = _deduplicate_features(
            *_hash_features(texts[text_slice], grams)
        )
        counts.append(np.bincount(text_indices))
        features.append(slice_features)
    vocabulary, column_indices = np.unique(
        np.concatenate(features), return_inverse=True
    )
    return (
        vocabulary,
        column_indices,
        counts_to_offsets(np.concatenate(counts)).tolist(),
    )
