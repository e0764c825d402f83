"""Test the quality classifier on held-out documents, using synthetic low-quality examples."""

import random
import zlib

import numpy as np
import pytest

from shelfrisk.llm import queries
from shelfrisk.llm.network import fit_network, fit_temperature
from shelfrisk.llm.quality import learn_word_vectors, score_quality, train_quality_model
from tests.builders import table
from tests.llm.corpus import documents, random_text, vocabulary
from tests.support import rows, run_sql

WORDS = vocabulary(300)
LABELS = "doc_id bigint, quality int"


def make_labeled_example(doc_id: int) -> tuple[str, int]:
    rng = random.Random(doc_id)
    text = random_text(rng, WORDS, rng.randint(20, 80))
    low_quality_texts = {0: text.replace(" ", "!! "), 1: f"{rng.choice(WORDS)} " * 50}
    return (
        (low_quality_texts[doc_id % 7], 0)
        if doc_id % 7 in low_quality_texts
        else (text, 1)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [
            *((doc_id, make_labeled_example(doc_id)[0]) for doc_id in range(500)),
            (None, "x"),
            (500, None),
        ],
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, make_labeled_example(doc_id)[1]) for doc_id in range(300)]
    edge_case_labels = [(None, 1), (301, None), (9999, 0), (500, 0), *labels[:5]]
    return train_quality_model(
        corpus,
        table(spark, LABELS, labels + edge_case_labels),
        max_examples=250,
        buckets=4096,
    )


def test_classifies_unlabeled_documents_correctly(corpus, model):
    scores = dict(rows(score_quality(corpus, model).select("doc_id", "score")))
    assert [int(scores[doc_id] >= 0.3) for doc_id in range(300, 500)] == [
        make_labeled_example(doc_id)[1] for doc_id in range(300, 500)
    ]


def test_preserves_edge_case_rows_and_scores_full_text(spark, model):
    clean_text = random_text(random.Random(0), WORDS, 60)
    texts = [None, "", clean_text, clean_text, clean_text + " wow!!" * 60_000]
    scored_df = score_quality(documents(spark, enumerate(texts)), model)
    null_score, empty_score, clean_score, duplicate_score, spam_score = (
        score for _, score in rows(scored_df.select("doc_id", "score"))
    )
    assert (
        0 <= null_score == empty_score <= 1
        and clean_score == duplicate_score > 0.9
        and spam_score < 0.3
    )
    assert scored_df.first()["label"] == "extra"


def test_word_vectors_do_not_depend_on_partitioning(corpus):
    np.testing.assert_array_equal(
        *(learn_word_vectors(corpus.repartition(n), 512, 8) for n in (1, 4))
    )


def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, corpus):
    untrained_model = train_quality_model(
        corpus.limit(0), table(spark, LABELS, []), buckets=64
    )
    assert score_quality(corpus.limit(0), untrained_model).count() == 0
    assert {row.score for row in score_quality(corpus, untrained_model).collect()} == {
        0.5
    }
    single_class_network = fit_network(np.eye(3), np.ones(3), hidden_units=2, seed=0)
    assert single_class_network.probabilities(np.eye(3)) == pytest.approx(0.8)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    labels = rng.random(len(log_odds)) < 1 / (1 + np.exp(-log_odds))
    assert fit_temperature(3 * log_odds, labels) == pytest.approx(3, rel=0.07)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = fit_network(features[:2000], labels[:2000], hidden_units=16, seed=0)
    assert (
        (network.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.95


def test_query_is_accurate_on_held_out_split(spark, data_dir):
    predictions = queries.document_quality(spark, data_dir).toPandas()
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions.doc_id
    ]
    labeled_holdout = predictions[predictions.held_out].merge(
        run_sql("FROM labels", data_dir).to_pandas()
    )
    assert (labeled_holdout.predicted == labeled_holdout.quality).mean() >= 0.98
