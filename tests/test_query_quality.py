"""Evaluate queries with no SQL equivalent on the sample tables, using brute-force results or held-out labels."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from shelfrisk import schemas
from shelfrisk.queries import (
    cleaning,
    product_profile,
    raw_files,
    review_profile,
    risk,
    text,
    topics,
    updates,
    vectors,
)
from shelfrisk.queries.shared_sql import (
    FINAL_TEXT,
    NUMERIC_PRICE,
    PARSED_REVIEWS,
    REVIEWS,
)
from tests import brute_force
from tests.support import assert_rows, rows, run_sql, table_rows

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


@pytest.fixture(scope="module")
def complaints(data_dir):
    return sql_to_pandas("FROM complaints ORDER BY complaint_id", data_dir).set_index(
        "complaint_id"
    )


@pytest.fixture(scope="module")
def embeddings(complaints):
    return np.stack(complaints.embedding).astype(np.float64)


@pytest.fixture(scope="module")
def has_topic(complaints):
    return (
        complaints.topic_id.notna() & (complaints.topic_id != schemas.NOISE_TOPIC)
    ).to_numpy()


def align_with_complaints(result, complaints) -> pd.DataFrame:
    aligned = result.toPandas().set_index("complaint_id").sort_index()
    assert aligned.index.tolist() == complaints.index.tolist()
    return aligned


def test_density_clusters_match_brute_force_dbscan(
    spark, data_dir, complaints, embeddings
):
    actual = align_with_complaints(
        vectors.density_clusters(spark, data_dir), complaints
    )
    clusters, is_core = brute_force.dbscan(
        embeddings, eps=0.2, min_size=80, min_samples=10
    )
    assert actual.cluster.tolist() == clusters.tolist()
    assert actual.is_core.tolist() == is_core.tolist()


def test_hierarchical_clusters_approximate_brute_force_hdbscan(
    spark, data_dir, complaints, embeddings
):
    actual = align_with_complaints(
        vectors.hierarchical_density_clusters(spark, data_dir), complaints
    ).cluster.to_numpy()
    assert actual.tolist() == brute_force.relabel_by_size(actual, 80).tolist()
    assert (
        brute_force.adjusted_rand_index(actual, brute_force.hdbscan(embeddings, 80, 10))
        >= 0.9
    )


def test_nearest_neighbours_have_high_recall_and_correct_similarities(
    spark, data_dir, complaints, embeddings
):
    actual = (
        vectors.complaint_neighbours(spark, data_dir)
        .toPandas()
        .sort_values(["complaint_id", "rank"])
    )
    query_idx, neighbour_idx = (
        complaints.index.get_indexer(actual[name])
        for name in ("complaint_id", "neighbour_id")
    )
    expected = brute_force.cosine_similarities(embeddings, embeddings)
    np.fill_diagonal(expected, -np.inf)
    assert actual["rank"].tolist() == list(range(1, 16)) * len(complaints)
    assert not actual.duplicated(["complaint_id", "neighbour_id"]).any()
    assert actual.equals(
        actual.sort_values(
            ["complaint_id", "similarity", "neighbour_id"], ascending=[1, 0, 1]
        )
    )
    np.testing.assert_allclose(
        actual.similarity, expected[query_idx, neighbour_idx], atol=1e-5
    )
    assert (
        actual.similarity >= np.sort(expected, axis=1)[query_idx, -15] - 1e-5
    ).mean() >= 0.9


def test_reduced_embeddings_cluster_by_topic(spark, data_dir, complaints, has_topic):
    coordinates = np.stack(
        align_with_complaints(
            vectors.reduce_embeddings(spark, data_dir), complaints
        ).coordinates
    )
    assert coordinates.shape[1] == 5 and np.isfinite(coordinates).all()
    similarities = -brute_force.distances(coordinates[has_topic])
    assert (
        brute_force.nearest_label_agreement(
            similarities, complaints.topic_id.to_numpy()[has_topic]
        )
        >= 0.8
    )


def test_text_embeddings_cluster_by_topic(spark, data_dir, complaints, has_topic):
    text_vectors = np.stack(
        align_with_complaints(
            vectors.embed_complaint_text(spark, data_dir), complaints
        ).vector
    )
    norms = np.linalg.norm(text_vectors, axis=1)
    assert ((norms == 0) | (abs(norms - 1) < 1e-3)).all()
    assert (norms[complaints.final_text.fillna("") == ""] == 0).all()
    eval_mask = has_topic & (norms > 0)
    similarities = text_vectors[eval_mask] @ text_vectors[eval_mask].T
    agreement = brute_force.nearest_label_agreement(
        similarities, complaints.topic_id.to_numpy()[eval_mask]
    )
    assert agreement * eval_mask.sum() / has_topic.sum() >= 0.7


def test_fitted_topics_match_ground_truth_labels(
    spark, data_dir, complaints, has_topic
):
    actual = align_with_complaints(
        topics.fit_complaint_topics(spark, data_dir), complaints
    )
    topic_ids = actual.topic.to_numpy()
    assert topic_ids.tolist() == brute_force.relabel_by_size(topic_ids, 80).tolist()
    assert topic_ids.max() >= 2 and (topic_ids >= 0).mean() >= 0.25
    eval_mask = has_topic & (topic_ids >= 0)
    assert (
        brute_force.purity(topic_ids[eval_mask], complaints.topic_id[eval_mask]) >= 0.7
    )
    assert (actual.groupby("topic").topic_name.nunique() == 1).all()
    stop_words = set(sql_to_pandas("FROM stop_words", data_dir).word)
    for topic_id, name in actual.drop_duplicates().itertuples(index=False):
        prefix, *terms = name.split("_")
        assert (
            prefix == str(topic_id)
            and len(terms) <= 4
            and stop_words.isdisjoint(" ".join(terms).split())
        )


def assert_topics_match_cue_words(
    texts: pd.Series,
    predicted: pd.Series,
    data_dir: str,
    coverage: float,
    purity: float,
):
    """Assert minimum topic coverage and purity on texts whose keywords map to exactly one topic."""
    topics_by_keyword = (
        sql_to_pandas("FROM topic_keywords", data_dir)
        .groupby("word")
        .topic_id.agg(set)
        .to_dict()
    )
    matched_topics = texts.map(
        lambda doc: frozenset().union(
            *(topics_by_keyword.get(word, ()) for word in doc.split())
        )
    )
    is_unambiguous = matched_topics.map(len) == 1
    is_assigned = is_unambiguous & (predicted >= 0)
    assert is_assigned.sum() >= coverage * is_unambiguous.sum()
    assert (
        brute_force.purity(predicted[is_assigned], matched_topics[is_assigned])
        >= purity
    )


def test_discovered_topics_match_held_out_keywords(spark, data_dir):
    result = topics.discover_review_topics(spark, data_dir)
    assert_rows(
        result.drop("topic"), table_rows(run_sql(text.LOW_RATING_CORPUS_SQL, data_dir))
    )
    actual = result.toPandas()
    assert actual.topic.max() + 1 <= len(actual) / 80
    assert_topics_match_cue_words(
        actual.text, actual.topic, data_dir, coverage=0.3, purity=0.55
    )


def test_per_category_topics_match_held_out_keywords(spark, data_dir):
    result = topics.category_topic_models(spark, data_dir)
    rated_reviews = run_sql(
        f"FROM ({text.CURATE_FINAL_TEXT_SQL}) WHERE rating IS NOT NULL", data_dir
    )
    assert_rows(result.select(rated_reviews.column_names), table_rows(rated_reviews))
    for _, group in (
        result.filter("is_high_risk = 1").toPandas().groupby("source_category")
    ):
        assert group.predicted_topic.max() + 1 <= len(group) / 80
        assert_topics_match_cue_words(
            group.final_text, group.predicted_topic, data_dir, coverage=0.7, purity=0.85
        )


def test_streaming_topics_match_held_out_keywords(spark, data_dir):
    result = updates.stream_topic_scoring(spark, data_dir)
    sql = f"SELECT line_id, parent_asin, timestamp, rating, {FINAL_TEXT} FROM {PARSED_REVIEWS} WHERE rating NOTNULL"
    assert_rows(result.select(result.columns[:5]), table_rows(run_sql(sql, data_dir)))
    actual = result.filter("is_high_risk = 1").toPandas()
    assert_topics_match_cue_words(
        actual.final_text, actual.predicted_topic, data_dir, coverage=0.7, purity=0.85
    )


def test_classified_reasons_match_nearest_labelled_neighbour(
    spark, data_dir, complaints, embeddings
):
    is_labelled = complaints.topic_id.notna().to_numpy()
    actual = align_with_complaints(
        topics.classify_complaint_reasons(spark, data_dir), complaints[~is_labelled]
    )
    nearest_idx = brute_force.cosine_similarities(
        embeddings[~is_labelled], embeddings[is_labelled]
    ).argmax(axis=1)
    assert (
        actual.predicted_topic
        == complaints.topic_id.to_numpy()[is_labelled][nearest_idx]
    ).mean() >= 0.7


def assert_languages_match_the_glossary(
    detections: list[tuple[str, str]], data_dir: str
) -> None:
    """Check detection accuracy on texts with at least five language-specific words, all from the same language."""
    unambiguous_sql = "SELECT word, min(lang) FROM glossary GROUP BY word HAVING count(DISTINCT lang) = 1"
    lang_by_word = dict(table_rows(run_sql(unambiguous_sql, data_dir)))
    correct = Counter()
    total = Counter()
    for body, detected in detections:
        langs = [
            lang_by_word[word]
            for word in re.sub(r"[^a-z\s]", "", body.lower()).split()
            if word in lang_by_word
        ]
        if len(langs) >= 5 and len(set(langs)) == 1:
            total[langs[0]] += 1
            correct[langs[0]] += detected == langs[0]
        assert detected is None or any(map(str.isalpha, body))
    assert total and all(
        correct[language] >= 0.95 * count
        for language, count in total.items()
        if count >= 20
    )


def test_learned_languages_match_held_out_glossary(spark, data_dir):
    result = text.learn_review_language(spark, data_dir)
    counts = run_sql(
        "SELECT text, count(*) FROM reviews WHERE text IS NOT NULL GROUP BY text",
        data_dir,
    )
    assert_rows(result.drop("detected_language"), table_rows(counts))
    assert_languages_match_the_glossary(rows(result.drop("review_count")), data_dir)


def test_multilingual_tagging_detects_language_for_every_review(spark, data_dir):
    actual = text.tag_multilingual_reviews(spark, data_dir).toPandas()
    assert (
        actual.detected_language.notna().all()
        and not actual.duplicated(list(actual.columns[:4])).any()
    )
    bodies = actual.title.fillna("") + " " + actual.text
    assert_languages_match_the_glossary(
        list(zip(bodies, actual.detected_language)), data_dir
    )
    joined = actual.merge(
        sql_to_pandas(text.PREPARE_REVIEW_TEXT_SQL, data_dir),
        on=[*actual.columns[:4], "detected_language"],
    )
    assert len(joined) > 0.95 * len(actual) and joined.cleaned_review_text_x.equals(
        joined.cleaned_review_text_y
    )


def test_translation_retains_reviews_with_detected_language_and_preserves_english_text(
    spark, data_dir
):
    result = text.machine_translate_reviews(spark, data_dir)
    expected_sql = f"SELECT user_id, asin, title, text, detected_language FROM ({text.PREPARE_REVIEW_TEXT_SQL})"
    assert_rows(
        result.drop("english_text", "is_translated"),
        table_rows(run_sql(expected_sql, data_dir)),
    )
    actual = result.toPandas()
    is_changed = actual.english_text != actual.text
    assert (
        not is_changed[~actual.is_translated].any()
        and is_changed[actual.is_translated].mean() > 0.9
    )


def test_predicted_risk_meets_auc_and_calibration_thresholds_after_cutoff(
    spark, data_dir
):
    result = risk.predict_review_risk(spark, data_dir)
    cutoff = risk.FORECAST_CUTOFF.timestamp() * 1000
    history_sql = f"""
        SELECT parent_asin, count(rating) FILTER (timestamp < {cutoff})
        FROM (SELECT DISTINCT parent_asin FROM products WHERE parent_asin IS NOT NULL)
        LEFT JOIN {REVIEWS} USING (parent_asin) GROUP BY parent_asin
    """
    assert_rows(
        result.drop("predicted_risk"), table_rows(run_sql(history_sql, data_dir))
    )
    holdout = sql_to_pandas(
        f"SELECT parent_asin, rating FROM {REVIEWS} WHERE timestamp >= {cutoff}",
        data_dir,
    ).dropna()
    scored = holdout.merge(result.toPandas())
    is_negative = scored.rating <= 3
    ranks = scored.predicted_risk.rank()
    area_under_roc = (ranks[is_negative].mean() - (is_negative.sum() + 1) / 2) / (
        ~is_negative
    ).sum()
    assert area_under_roc >= 0.57
    assert abs(scored.predicted_risk.mean() - is_negative.mean()) <= 0.08


def _count_by_stratum(sample: list[tuple]) -> Counter:
    """Count rows overall and separately by category, product, year and rating."""
    years = pd.to_datetime([row[4] for row in sample], unit="ms").year.fillna(0)
    return Counter(
        stratum
        for row, year in zip(sample, years)
        for stratum in enumerate((row[0], row[1], year, row[5], "all"))
    )


@pytest.mark.parametrize(
    "query, fraction, allowed_error",
    [
        (cleaning.bernoulli_review_sample, 0.1, lambda size: 2 * size**0.5 + 3),
        (cleaning.exact_half_sample, 0.5, lambda size: 3 * size**0.5),
    ],
)
def test_samples_are_representative_by_category_product_year_and_rating(
    spark, data_dir, query, fraction, allowed_error
):
    result = query(spark, data_dir)
    sampled = rows(result)
    population = table_rows(
        run_sql(f"SELECT {', '.join(result.columns)} FROM {REVIEWS}", data_dir)
    )
    assert Counter(sampled) <= Counter(population)
    counts = _count_by_stratum(sampled)
    assert all(
        abs(counts[stratum] - fraction * size) <= allowed_error(size)
        for stratum, size in _count_by_stratum(population).items()
    )


def test_training_sample_returns_all_rows_shuffled_for_small_population(
    spark, data_dir
):
    result = cleaning.risk_training_sample(spark, data_dir)
    sql = f"SELECT source_category, {FINAL_TEXT}, rating, asin, parent_asin, timestamp FROM reviews WHERE rating <= 3"
    assert_rows(result.drop("draw_order"), table_rows(run_sql(sql, data_dir)))
    for _, sampled in (
        result.toPandas().sort_values("draw_order").groupby("source_category")
    ):
        assert sampled.draw_order.tolist() == list(range(1, len(sampled) + 1))
        for indicator in (
            sampled.rating == 1,
            sampled.timestamp > sampled.timestamp.median(),
        ):
            assert (
                abs(indicator.expanding().mean() - indicator.mean())
                <= 3 / np.sqrt(sampled.draw_order)
            ).all()


@pytest.fixture(scope="module")
def half_kpis(spark, data_dir):
    """Return KPIs for the same 50% review sample, tagged by keywords and by learned topics."""
    queries = {"cued": risk.half_sample_risk_kpis, "learned": risk.learned_risk_kpis}
    return {name: query(spark, data_dir).toPandas() for name, query in queries.items()}


def test_learned_risk_drivers_match_held_out_keyword_drivers(half_kpis):
    expected, learned = (
        kpis.set_index("parent_asin").dominant_risk_driver.sort_index()
        for kpis in half_kpis.values()
    )
    has_keyword_driver, has_learned_driver = (
        ~drivers.isin([schemas.SAFE_LABEL, schemas.NO_DEFECTS])
        for drivers in (expected, learned)
    )
    eval_mask = has_keyword_driver & has_learned_driver
    assert eval_mask.sum() >= 0.7 * has_keyword_driver.sum() > 30
    assert brute_force.purity(learned[eval_mask], expected[eval_mask]) >= 0.7


@pytest.mark.parametrize("tagging", ["cued", "learned"])
def test_half_sample_kpis_cover_all_products_with_proportional_counts(
    data_dir, half_kpis, tagging
):
    full = sql_to_pandas(risk.PRODUCT_RISK_KPIS_SQL, data_dir)
    sampled = half_kpis[tagging]
    joined = full.merge(
        sampled, on="parent_asin", suffixes=("_whole", ""), validate="1:1"
    )
    assert len(joined) == len(full) == len(sampled)
    for name in ("analyzed_review_count", "defect_count"):
        sample_counts = joined[name]
        totals = joined[f"{name}_whole"]
        assert (sample_counts <= totals).all() and (
            abs(sample_counts - totals / 2) <= 3 * np.sqrt(totals)
        ).all()
        assert abs(sample_counts.sum() - totals.sum() / 2) <= 3 * np.sqrt(totals.sum())
    smoothed_risk = (sampled.defect_count + 1) / (sampled.analyzed_review_count + 3)
    np.testing.assert_allclose(
        sampled.risk_probability,
        smoothed_risk.where(sampled.analyzed_review_count > 0, 0),
    )
    assert sampled.sentiment_velocity.between(-1, 1).all()
    assert set(sampled.dominant_risk_driver) > {schemas.SAFE_LABEL, schemas.NO_DEFECTS}


def test_full_refresh_metrics_match_individual_jobs(spark, data_dir):
    result = risk.full_risk_refresh(spark, data_dir)
    metrics_df = result.drop("dominant_risk_driver")
    expected_sql = f"""
        WITH risks AS (
            SELECT parent_asin, count(*) FILTER (rating <= 3) AS defect_count,
                   if(count(rating) = 0, 0, (defect_count + 1) / (count(rating) + 3)) AS risk_probability,
                   if(isfinite(corr(rating, timestamp)), corr(rating, timestamp), 0) AS sentiment_velocity,
                   count(rating) > 2 * defect_count AS is_liked
            FROM {PARSED_REVIEWS} GROUP BY parent_asin
        )
        SELECT *, average_rating AS product_avg_rating FROM ({raw_files.PRODUCT_DIMENSION_JOB_SQL})
        LEFT JOIN ({raw_files.REVIEW_KPI_JOB_SQL}) USING (parent_asin) LEFT JOIN risks USING (parent_asin)
    """
    expected = run_sql(expected_sql, data_dir)
    assert_rows(metrics_df, table_rows(expected.select(metrics_df.columns)))
    majority_positive_asins = set(
        expected.filter(expected["is_liked"])["parent_asin"].to_pylist()
    )
    labels = rows(result.select("parent_asin", "dominant_risk_driver"))
    assert {label for key, label in labels if key in majority_positive_asins} == {
        schemas.SAFE_LABEL
    }


def assert_near_quartiles(estimates, values: pd.Series) -> None:
    for name, probability in QUARTILES.items():
        assert estimates[name] in set(values)
        assert (values < estimates[name]).sum() <= (probability + 0.001) * len(
            values
        ) + 1
        assert (values <= estimates[name]).sum() >= (probability - 0.001) * len(
            values
        ) - 1


def test_approximate_length_quartiles_are_within_rank_tolerance(spark, data_dir):
    actual = review_profile.approx_length_quartiles(spark, data_dir).collect()
    sql = f"SELECT source_category, rating, list(length(text)) FROM {REVIEWS} WHERE text IS NOT NULL GROUP BY ALL"
    lengths = {
        (category, rating): values
        for category, rating, values in table_rows(run_sql(sql, data_dir))
    }
    assert {row[:2]: row.review_count for row in actual} == {
        group: len(values) for group, values in lengths.items()
    }
    for row in actual:
        assert_near_quartiles(row, pd.Series(lengths[row[:2]]))


def test_approximate_catalog_quartiles_are_within_rank_tolerance(spark, data_dir):
    actual = {
        row.measure: row
        for row in product_profile.approx_product_quartiles(spark, data_dir).collect()
    }
    expected = sql_to_pandas(
        product_profile.PRODUCT_NUMERIC_SUMMARY_SQL, data_dir
    ).set_index("measure")
    assert {
        measure: row.value_count for measure, row in actual.items()
    } == expected.value_count.to_dict()
    measures_sql = f"SELECT {NUMERIC_PRICE} AS price, length(title) AS title_length, rating_number FROM products"
    for measure, values in sql_to_pandas(measures_sql, data_dir).items():
        assert_near_quartiles(actual[measure], values.dropna())


def test_approximate_distinct_counts_are_within_tolerance(spark, data_dir):
    actual = {
        category: counts
        for category, *counts in rows(
            review_profile.approx_distinct_counts(spark, data_dir)
        )
    }
    expected_sql = """
        SELECT source_category, count(*), count(DISTINCT user_id), count(DISTINCT parent_asin), count(DISTINCT asin)
        FROM reviews GROUP BY ROLLUP (source_category)
    """
    assert actual == {
        category: [
            row_count,
            *(pytest.approx(count, rel=0.05, abs=3) for count in distinct_counts),
        ]
        for category, row_count, *distinct_counts in table_rows(
            run_sql(expected_sql, data_dir)
        )
    }


def test_catalog_shape_matches_source_table(spark, data_dir):
    source = run_sql("FROM products", data_dir)
    expected = [
        (pos, name, source.num_columns, source.num_rows)
        for pos, name in enumerate(source.column_names, start=1)
    ]
    assert_rows(
        product_profile.catalog_table_shape(spark, data_dir).drop("data_type"), expected
    )
