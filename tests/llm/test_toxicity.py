"""Tests for the FTRL toxicity classifier, evaluated on held-out texts. All toxic terms are synthetic."""

import math
import zlib
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from retrolens.functions.columns import create_local_df
from retrolens.llm import queries
from retrolens.llm.toxicity import (
    FtrlSettings,
    drop_toxic,
    fit_toxicity_model,
    with_toxicity,
)
from retrolens.workspace import list_matching_paths, get_shared_folder
from tests.llm.corpus import LONG_TEXT, documents, make_edge_case_rows, random_text
from tests.support import assert_rows, pairwise_auc

# One unigram, one bigram and one skip-gram are toxic; the same words in reverse order are not.
PHRASES = [
    ("GRAWLIX!", 1),
    ("you turnip", 1),
    ("go {} away", 1),
    ("turnip you", 0),
    ("away {} go", 0),
    ("", 0),
]
MULTI_LEARNER_SETTINGS = FtrlSettings(learner_bytes=40_000)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def make_labelled_example(doc_id):
    phrase, label = PHRASES[doc_id % len(PHRASES)]
    return (
        f"{random_text(doc_id, 8, 500)} {phrase.format(random_text(-doc_id, 1))} {random_text(f'{doc_id}b', 8, 500)}",
        label,
    )


def fit_example_model(spark, settings, partitions=3):
    train_df = documents(
        spark,
        [(doc_id, make_labelled_example(doc_id)[0]) for doc_id in range(1200)],
        ["label", "id"],
        partitions,
    )
    return fit_toxicity_model(
        train_df,
        make_labels_df(
            spark,
            [(doc_id, make_labelled_example(doc_id)[1]) for doc_id in range(1200)],
        ),
        settings,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_example_model(spark, MULTI_LEARNER_SETTINGS)


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    rows = [(doc_id, make_labelled_example(doc_id)[0]) for doc_id in range(2000, 2120)]
    assert_rows(
        drop_toxic(documents(spark, rows), model),
        [row for row in rows if not make_labelled_example(row[0])[1]],
    )
    assert len(model.features) < 40


def test_model_is_independent_of_partitioning(spark, model):
    single_partition_model = fit_example_model(
        spark, MULTI_LEARNER_SETTINGS, partitions=1
    )
    assert (
        single_partition_model.features.tolist() == model.features.tolist()
        and np.allclose(single_partition_model.log_odds, model.log_odds)
    )


def test_max_examples_limits_training_sample(spark):
    settings = FtrlSettings(l1=0, epochs=1, passes=1, grams=())
    small_model_size, large_model_size = (
        len(fit_example_model(spark, replace(settings, max_examples=limit)).features)
        for limit in (5, 99)
    )
    assert 0 < small_model_size < 250 < large_model_size


def test_weight_updates_match_ftrl_proximal_paper(spark):
    settings, z, n = (
        FtrlSettings(alpha=0.7, beta=2, l1=0.2, l2=0.5, epochs=2, passes=3),
        0.0,
        0.0,
    )

    def compute_weight():
        return (
            0.0
            if abs(z) <= 0.2
            else -(z - math.copysign(0.2, z)) / ((2 + math.sqrt(n)) / 0.7 + 0.5)
        )

    for _ in range(6):
        gradient = 1 / (1 + math.exp(-2 * compute_weight())) - 1
        z, n = (
            z
            + gradient
            - (math.sqrt(n + gradient**2) - math.sqrt(n)) / 0.7 * compute_weight(),
            n + gradient**2,
        )
    single_word_model = fit_toxicity_model(
        documents(spark, [(1, "grawlix")]), make_labels_df(spark, [(1, 1)]), settings
    )
    assert single_word_model.log_odds == pytest.approx([compute_weight()] * 2)


def test_feature_scaling_detects_rare_toxic_terms_among_common_words(spark):
    def make_text(doc_id):
        return random_text(doc_id, 200, 1000) + (
            f" grawlix{doc_id // 5 % 30}" if doc_id % 5 == 0 else ""
        )

    train_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(900)])
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(900)]
    )
    test_df = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(900, 1050)]
    )
    scaled_model, unscaled_model = (
        fit_toxicity_model(train_df, labels_df, settings)
        for settings in (FtrlSettings(), FtrlSettings(ratio_prior=None))
    )
    assert_rows(
        drop_toxic(test_df, scaled_model).select("doc_id"),
        [(doc_id,) for doc_id in range(900, 1050) if doc_id % 5],
    )
    assert drop_toxic(test_df, unscaled_model).where("doc_id % 5 = 0").count() > 0
    assert len(scaled_model.features) < len(unscaled_model.features)


def make_rare_toxic_text(doc_id):
    return random_text(doc_id, 200, 1000) + (
        f" grawlix{doc_id // 5 % 30}" if doc_id % 5 == 0 else ""
    )


@pytest.mark.xfail(
    raises=AssertionError,
    reason="Learners with about 100 texts each still miss a few such insults.",
)
@pytest.mark.parametrize(
    ("learners", "copies", "copied_label"), [(8, 0, 0), (8, 3000, 0), (16, 3000, 1)]
)
def test_small_learners_detect_all_toxic_terms_with_six_examples(
    spark, learners, copies, copied_label
):
    rows = [
        (doc_id, make_rare_toxic_text(doc_id), int(doc_id % 5 == 0))
        for doc_id in range(900)
    ]
    settings = FtrlSettings(
        learner_bytes=sum(len(text) for _, text, _ in rows) // learners
    )
    duplicate_text = random_text("copied", 200, 1000) + " turnip" * copied_label
    rows += [
        (doc_id, duplicate_text, copied_label) for doc_id in range(2000, 2000 + copies)
    ]
    train_df = documents(spark, [row[:2] for row in rows])
    labels_df = make_labels_df(spark, [row[::2] for row in rows])
    test_df = documents(
        spark, [(doc_id, make_rare_toxic_text(doc_id)) for doc_id in range(900, 1050)]
    )
    filtered_df = drop_toxic(test_df, fit_toxicity_model(train_df, labels_df, settings))
    assert_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id in range(900, 1050) if doc_id % 5],
    )


@pytest.mark.parametrize("copied_label", [0, 1])
def test_rare_toxic_terms_are_learned_across_learners_despite_duplicate_skew(
    spark, data_folder, copied_label
):
    docs_df, labels_df = (
        queries.read_table(spark, f"{data_folder}/sf0.1", name)
        for name in ("documents", "labels")
    )
    labelled_df = docs_df.join(labels_df, "doc_id").select("doc_id", "text", "toxic")
    train_df = labelled_df.where(queries.fold() != 0)
    test_df = labelled_df.where(queries.fold() == 0)
    duplicate_df = (
        train_df.where(f"toxic = {copied_label} AND length(text) BETWEEN 2000 AND 3000")
        .orderBy("doc_id")
        .limit(1)
    )
    train_df = train_df.union(
        spark.range(-5000, 0).crossJoin(duplicate_df.drop("doc_id"))
    )
    # At this learner size, the distinct texts alone require eight learners.
    model = fit_toxicity_model(train_df, train_df, FtrlSettings(learner_bytes=1 << 20))
    scores_pdf = with_toxicity(test_df, model).drop("text").toPandas()
    rejection_rate = (scores_pdf.toxicity > 0.5).groupby(scores_pdf.toxic).mean()
    assert rejection_rate[1] > 0.85 and rejection_rate[0] < 0.01


def test_fit_cleans_up_temporary_tables(spark, model):
    assert list_matching_paths(spark, get_shared_folder(spark), "toxicity*") == []


def test_duplicates_with_conflicting_labels_score_their_positive_rate(spark):
    train_df = documents(spark, [(doc_id, "you turnip") for doc_id in range(1000)])
    model = fit_toxicity_model(
        train_df,
        make_labels_df(spark, [(doc_id, int(doc_id < 800)) for doc_id in range(1000)]),
    )
    assert with_toxicity(train_df, model).first().toxicity == pytest.approx(
        0.8, abs=0.01
    )


def test_duplicates_do_not_displace_other_training_examples(spark):
    train_df = spark.range(100_000).selectExpr(
        "id AS doc_id",
        "if(id < 400, concat('grawlix', id DIV 2), 'good day') AS text",
        "int(id < 400) AS toxic",
    )
    model = fit_toxicity_model(
        train_df, train_df, FtrlSettings(l1=0, epochs=1, grams=(), ratio_prior=None)
    )
    # 200 toxic terms, two non-toxic words and the bias term.
    assert len(model.features) == 203


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    rows = make_edge_case_rows([f"{LONG_TEXT} grawlix"])
    scores = (
        with_toxicity(documents(spark, rows, ["toxicity"]), model)
        .select("doc_id", "toxicity")
        .collect()
    )
    assert len(scores) == len(rows) and all(0 < score < 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [0] and dict(scores)[
        1
    ] == dict(scores)[2]


def test_fit_handles_edge_case_rows_and_labels(spark):
    labels_df = make_labels_df(
        spark, [(0, 0), (1, 0), (3, 1), (3, 1), (4, None), (5, 7), (7, 0), (None, 1)]
    )
    edge_case_model = fit_toxicity_model(
        documents(spark, make_edge_case_rows()), labels_df, FtrlSettings(l1=1, epochs=2)
    )
    assert_rows(
        drop_toxic(
            documents(spark, [(1, "one"), (2, None)]), edge_case_model, threshold=0.7
        ),
        [(2, None)],
    )


def test_untrained_model_rejects_nothing(spark):
    untrained_model = fit_toxicity_model(
        documents(spark, []), make_labels_df(spark, [])
    )
    docs_df = documents(spark, [(1, "a")], ["row"])
    assert_rows(with_toxicity(docs_df, untrained_model), [(1, "a", "own", 0.5)])
    assert_rows(drop_toxic(docs_df, untrained_model), [(1, "a", "own")])
    assert with_toxicity(documents(spark, []), untrained_model).collect() == []


def test_classifies_held_out_documents_accurately(spark, data_folder):
    data_dir = f"{data_folder}/sf0.1"
    scores_pdf = queries.toxicity_scores(spark, data_dir).toPandas()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    assert (
        len(scores_pdf) == 10_000
        and (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    rejection_rate = held_out_pdf.groupby("toxic").predicted.mean()
    assert (
        pairwise_auc(held_out_pdf.toxic, held_out_pdf.score) > 0.98
        and rejection_rate[1] > 0.9
        and rejection_rate[0] < 0.01
    )
