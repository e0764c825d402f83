"""Tests for term statistics, embeddings and topic models, using synthetic texts with known themes and edge cases."""

from math import hypot, log

import numpy as np
import pytest

from shelfrisk.learning import topic_model
from shelfrisk.learning.embedding import CorpusEncoder, ModelEncoder, embed_text
from shelfrisk.operators import terms
from shelfrisk.plans import refresh
from shelfrisk.plans.categories import category_output_path, score_categories
from shelfrisk.plans.topics import discover_review_topics, fit_topic_model
from shelfrisk.schemas import GENERAL_RISK, NO_DEFECTS, SAFE_LABEL
from shelfrisk.sources.files import read_csv, write_parquet
from tests import brute_force
from tests.builders import (
    THEMES,
    make_gaussian_clusters,
    points,
    reviews,
    table,
    make_theme_encoder,
    make_themed_texts,
    words,
    write_raw_file,
)
from tests.support import assert_rows, with_failing_tasks, rows

EDGE_CASE_TEXTS = [None, "", "the the", "x", "unheard"]


@pytest.fixture(scope="module")
def stop_words(spark):
    return words(spark, "the")


def test_bigrams_span_removed_words_but_not_documents(spark, stop_words):
    df = table(
        spark, "text string", [("Lid the x leak, leak",), ("lid leak",), ("",), (None,)]
    )
    frequent_ngrams = [("leak", 3, 2), ("lid", 2, 2), ("lid leak", 2, 2)]
    assert_rows(
        terms.ngram_counts(df, "text", stop_words, min_df=1),
        [*frequent_ngrams, ("leak leak", 1, 1)],
    )
    assert_rows(
        terms.ngram_counts(df, "text", stop_words, min_df=2, max_features=2),
        frequent_ngrams[:2],
    )


def test_computes_term_weights_topic_names_and_one_star_scores(spark, stop_words):
    records = [
        (0, 1, "leak"),
        (0, 1, "leak"),
        (0, 2, "bad"),
        (-1, 1, "bad"),
        (None, 1, "unread"),
        (1, 1, None),
    ]
    df = table(spark, "topic_id bigint, rating double, text string", records)
    weights_df = terms.topic_terms(df, "text", stop_words, min_df=1)
    idf = log(1 + 2 / 2)
    assert_rows(
        weights_df,
        [
            (0, 1, "leak", 2, idf * 2 / 3),
            (0, 2, "bad", 1, idf / 3),
            (-1, 1, "bad", 1, idf),
        ],
    )
    summary_df = terms.name_topics(terms.topic_info(terms.topic_sizes(df)), weights_df)
    assert_rows(
        summary_df,
        [(0, 3, 0.75, "0_leak_bad"), (1, 1, 0.25, "1"), (-1, 1, None, "-1_bad")],
    )
    assert_rows(
        terms.weighted_topic_words(df, weights_df),
        [(1, "leak", idf * 4 / 3), (2, "bad", idf * 2 / 3)],
    )


def test_representative_texts_deduplicates_and_breaks_ties_by_lowest_id(
    spark, stop_words
):
    texts = [
        (0, "leak"),
        (0, "leak"),
        (0, "bad"),
        (0, "the leak"),
        (0, "the"),
        (0, None),
        (-1, "bad"),
        (None, "bad"),
    ]
    df = table(
        spark,
        "id bigint, topic_id bigint, text string",
        [(9 - i, *row) for i, row in enumerate(texts)],
    )
    leak_weight = 3 * log(1 + 2.5 / 3)
    bad_weight = log(1 + 2.5 / 2)
    expected = [
        (0, 1, 6, "the leak", leak_weight),
        (0, 2, 8, "leak", leak_weight),
        (0, 3, 7, "bad", bad_weight),
    ]
    expected = [
        (*row[:-1], row[-1] / hypot(leak_weight, bad_weight)) for row in expected
    ] + [(-1, 1, 3, "bad", 1.0)]
    assert_rows(
        terms.representative_texts(df, "id", "text", stop_words, k=4, min_df=1),
        expected,
    )


def test_embeddings_cluster_by_theme_and_are_zero_without_vocabulary_words(
    spark, stop_words
):
    corpus = make_themed_texts(40)
    df = table(
        spark,
        "text string",
        [*((text,) for _, text in corpus), (corpus[0][1],), *zip(EDGE_CASE_TEXTS)],
    )
    vectors = np.array(
        [row.vector for row in embed_text(df, "text", stop_words).collect()]
    )
    embeddings, duplicate_vector, edge_case_vectors = np.split(
        vectors, [len(corpus), len(corpus) + 1]
    )
    np.testing.assert_allclose(np.linalg.norm(embeddings, axis=1), 1, atol=1e-6)
    assert (
        brute_force.nearest_label_agreement(
            embeddings @ embeddings.T, np.array([theme for theme, _ in corpus])
        )
        == 1
    )
    assert (duplicate_vector == embeddings[0]).all() and not edge_case_vectors.any()


def test_embeds_rare_words_when_vocabulary_exceeds_50_000_words(spark, stop_words):
    frequent_texts = [
        (" ".join(f"w{doc_id}x{word_id}" for word_id in range(100)),)
        for doc_id in range(520)
    ] * 3
    df = table(
        spark, "text string", [*frequent_texts, ("zipper broke",), ("zipper broke",)]
    )
    encoder = CorpusEncoder.fit(df, "text", stop_words, dimensions=4)
    (vector,) = (
        embed_text(df.filter("text = 'zipper broke'"), "text", stop_words, encoder)
        .select("vector")
        .first()
    )
    assert np.linalg.norm(vector) == pytest.approx(1)


def test_custom_encoder_overrides_default(spark, stop_words):
    encoder = ModelEncoder(
        lambda: lambda texts: np.array([[len(text), 4] for text in texts]), batch_size=2
    )
    df = table(spark, "text string", [("abc",), ("",), (None,)]).coalesce(1)
    vectors = [
        row.vector for row in embed_text(df, "text", stop_words, encoder).collect()
    ]
    assert vectors == [pytest.approx([0.6, 0.8]), [0, 0], [0, 0]]


@pytest.mark.parametrize("topics_per_pass", [1, 100])
def test_assign_topics_breaks_ties_by_lowest_id_and_never_matches_zero_vectors(
    spark, monkeypatch, topics_per_pass
):
    monkeypatch.setattr(topic_model, "TOPICS_PER_PASS", topics_per_pass)
    topics_df = table(
        spark,
        "topic_id bigint, vector array<double>",
        [(4, [0, 9]), (2, [3, 0]), (0, [0, 0])],
    )
    df = points(spark, [[0, 1], [1, 1], [-1, -2], [0, 0]])
    expected = [(0, 4, 1.0), (1, 2, 0.5**0.5), (2, 2, -(0.2**0.5)), (3, -1, None)]
    assert_rows(
        topic_model.assign_topics(df, topics_df, "vector").drop("vector"), expected
    )
    unmatched_df = topic_model.assign_topics(df, topics_df.limit(0), "vector").drop(
        "vector"
    )
    assert_rows(unmatched_df, [(row_id, -1, None) for row_id in range(4)])


def test_fit_recovers_known_topics_and_saved_model_reproduces_assignments(
    spark, stop_words, tmp_path
):
    sizes = {"size": 120, "leak": 100, "noise": 90}
    texts = [
        text
        for target, size in sizes.items()
        for theme, text in make_themed_texts(size)
        if theme == target
    ]
    texts[: len(EDGE_CASE_TEXTS)] = EDGE_CASE_TEXTS
    vectors = [
        *make_gaussian_clusters(sizes.values(), [0.03] * 3, haze=0).tolist(),
        [0] * 8,
    ]
    records = zip(range(0, 3000, 7), [*texts, "no direction"], vectors)
    complaints_df = table(
        spark, "complaint_id bigint, final_text string, embedding array<float>", records
    )
    result = fit_topic_model(complaints_df, stop_words, str(tmp_path))

    actual_pdf = result.table.toPandas().sort_values("complaint_id")
    assert actual_pdf.topic.tolist() == [0] * 120 + [1] * 100 + [2] * 90 + [-1]
    assert list(result.report["largest_topics"].values()) == [120, 100, 90, 1]
    for name, theme in zip(result.report["largest_topics"], sizes):
        assert set(name.split("_")[1:]) < set(THEMES[theme])
    loaded_model = topic_model.load_topic_model(spark, str(tmp_path))
    assigned_df = topic_model.assign_topics(
        complaints_df, loaded_model.topics, "embedding"
    )
    assert_rows(
        assigned_df.select("complaint_id", "predicted_topic"),
        result.table.drop("topic_name"),
    )
    with pytest.raises(ValueError, match="encoder"):
        loaded_model.assigner()


def test_model_fitted_on_sample_assigns_held_out_texts_before_and_after_reload(
    spark, stop_words, tmp_path
):
    themes = {text: theme for theme, text in make_themed_texts(300)}
    df = reviews(
        spark, [{"rating": 1, "text": text} for text in [*themes, *EDGE_CASE_TEXTS]]
    )
    result = discover_review_topics(df, stop_words, str(tmp_path), sample_size=450)
    topic_by_text = dict(rows(result.table.select("text", "topic")))
    assert (
        brute_force.adjusted_rand_index(
            [topic_by_text[text] for text in themes], list(themes.values())
        )
        >= 0.95
    )
    assert {topic_by_text[text] for text in EDGE_CASE_TEXTS if text} == {-1}
    assert sum(topic["size"] for topic in result.report["topics"].values()) == 450
    assert len(result.report["topics"][0]["terms"]) == 10
    assign = topic_model.load_topic_model(spark, str(tmp_path)).assigner()
    assert_rows(
        assign(table(spark, "final_text string", zip(topic_by_text))),
        topic_by_text.items(),
    )


def test_refresh_resumes_after_failure_and_applies_manual_labels(
    spark, stop_words, tmp_path, monkeypatch
):
    complaints = [
        {"parent_asin": theme, "rating": 1, "text": text}
        for theme, text in make_themed_texts(100)
    ]
    other_records = [
        {"parent_asin": "liked", "rating": 5},
        {"parent_asin": "silent", "rating": 2},
        "{",
    ]
    product_keys = [*THEMES, "liked", "silent", "unreviewed"]
    source_paths = (
        write_raw_file(tmp_path / "review/Tools.jsonl", complaints + other_records),
        write_raw_file(
            tmp_path / "meta/meta_Tools.jsonl",
            [{"parent_asin": key} for key in product_keys],
        ),
    )

    def run_refresh(labels_df=None):
        return refresh.refresh_risk(
            spark, *source_paths, str(tmp_path / "out"), stop_words, labels_df
        ).report

    def read_risk_drivers():
        return dict(
            rows(
                spark.read.parquet(f"{tmp_path}/out/master").select(
                    "parent_asin", "dominant_risk_driver"
                )
            )
        )

    run_refresh()
    auto_labels = read_risk_drivers()
    assert all(auto_labels[theme].split("_")[1] in THEMES[theme] for theme in THEMES)
    assert [auto_labels[key] for key in ("liked", "silent", "unreviewed")] == [
        SAFE_LABEL,
        NO_DEFECTS,
        None,
    ]

    labels_df = table(
        spark,
        "topic_id bigint, label string",
        [(int(auto_labels["leak"].split("_")[0]), "Leaks")],
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(
            refresh, "risk_kpis", lambda _, tagged_df: with_failing_tasks(tagged_df)
        )
        run_refresh(labels_df)
    assert read_risk_drivers() == auto_labels
    assert run_refresh(labels_df)["built_stages"] == ["risk_kpis", "master"]
    assert read_risk_drivers() == auto_labels | {"leak": "Leaks"}

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(
            refresh,
            "write_parquet",
            lambda df, path: write_parquet(with_failing_tasks(df), path),
        )
        run_refresh(labels_df)
    assert read_risk_drivers() == auto_labels | {"leak": "Leaks"}

    write_raw_file(tmp_path / "meta/meta_Tools.jsonl", [{"parent_asin": "leak"}])
    assert run_refresh(labels_df)["built_stages"] == ["dimension", "master"]
    assert read_risk_drivers() == {"leak": "Leaks"}


def test_refresh_uses_custom_encoder_and_sample_size_and_includes_them_in_stage_paths(
    spark, stop_words, tmp_path
):
    complaints = [
        {"parent_asin": theme, "rating": 1, "text": text}
        for theme, text in make_themed_texts(120)
    ]
    source_paths = [
        write_raw_file(tmp_path / name, complaints)
        for name in ("review.jsonl", "meta.jsonl")
    ]
    args = (spark, *source_paths, str(tmp_path / "out"), stop_words)
    with pytest.raises(ValueError, match="encoder_name"):
        refresh.refresh_risk(*args, encoder=make_theme_encoder())
    result = refresh.refresh_risk(
        *args, encoder=make_theme_encoder(), encoder_name="themes", sample_size=330
    )
    assert (
        result.report["stage_paths"]["topic_model"].endswith("-themes-330")
        and result.report["sample_size"] == 330
    )
    risk_drivers = dict(
        rows(result.table.select("parent_asin", "dominant_risk_driver"))
    )
    assert all(risk_drivers[theme].split("_")[1] in THEMES[theme] for theme in THEMES)


def test_score_categories_fits_topics_per_category_with_mixed_rating_types(
    spark, stop_words, tmp_path
):
    category_specs = {
        "007": ("bigint", {"leak": 130, "noise": 100}),
        "A/B": ("double", {"size": 130, "leak": 100}),
    }
    for category, (rating_type, sizes) in category_specs.items():
        records = [
            (label, 1, text)
            for theme, n in sizes.items()
            for label, text in make_themed_texts(n)
            if label == theme
        ]
        records += [("liked", 5, "leak"), ("silent", 2, ""), ("unrated", None, "leak")]
        df = table(
            spark,
            f"parent_asin string, rating {rating_type}, final_text string",
            records,
        )
        curated_df = df.selectExpr(
            "*", "'a' AS asin", "1L AS timestamp", f"'{category}' AS source_category"
        )
        curated_df.write.mode("append").partitionBy("source_category").parquet(
            f"{tmp_path}/curated"
        )
    labels_df = table(
        spark,
        "source_category string, topic_id bigint, label string",
        [("007", 1, "Too loud")],
    )
    output_dir = f"{tmp_path}/out"
    result = score_categories(
        spark,
        f"{tmp_path}/curated",
        stop_words,
        output_dir,
        labels_df,
        encoder=make_theme_encoder(),
    )

    tags_df = result.table.select(
        "source_category", "parent_asin", "predicted_topic", "risk_category"
    ).distinct()
    actual = {(category, product): tag for category, product, *tag in rows(tags_df)}
    assert len(actual) == tags_df.count() == 8
    assert [actual["007", key] for key in ("leak", "noise")] == [
        [0, GENERAL_RISK],
        [1, "Too loud"],
    ]
    assert [actual["A/B", key] for key in ("liked", "silent")] == [
        [-2, SAFE_LABEL],
        [-1, GENERAL_RISK],
    ]
    for topic_id, theme in enumerate(category_specs["A/B"][1]):
        id_prefix, *name_terms = actual["A/B", theme][1].split("_")
        assert id_prefix == str(topic_id) and set(name_terms) < set(THEMES[theme])
    assert result.report["largest_topics"]["007"][0]["size"] == 130
    assert (
        read_csv(spark, f"{category_output_path(output_dir, 'A/B')}/kpis/csv").count()
        == 5
    )
