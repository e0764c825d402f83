"""Queries for discovering, describing and assigning complaint topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrisk.learning.topic_model import assign_topics, topic_vectors
from shelfrisk.operators import terms
from shelfrisk.operators.reviews import curate_reviews
from shelfrisk.operators.tagging import label_topics
from shelfrisk.plans import topics
from shelfrisk.plans.categories import score_categories
from shelfrisk.plans.result import finish_job
from shelfrisk.sources.files import read_parquet, write_parquet
from shelfrisk.sources.tables import load_repartitioned, load_table
from shelfrisk.sources.workspace import new_scratch_path


def _term_occurrences_sql(complaints: str) -> str:
    return f"""(
        WITH words AS (
            SELECT complaint_id, topic_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS position
            FROM (SELECT *, regexp_extract_all(lower(final_text), '[a-z0-9]+') AS parts FROM {complaints})
        ),
        kept AS (
            SELECT *, word || ' ' || lead(word) OVER (PARTITION BY complaint_id ORDER BY position) AS pair
            FROM words ANTI JOIN stop_words USING (word) WHERE len(word) > 1
        )
        SELECT complaint_id, topic_id, word AS term FROM kept
        UNION ALL SELECT complaint_id, topic_id, pair FROM kept WHERE pair IS NOT NULL
    )"""


def _vocabulary_sql(occurrences: str) -> str:
    return f"""
        SELECT term, count(*) AS term_count, count(DISTINCT complaint_id) AS document_count FROM {occurrences}
        GROUP BY ALL HAVING document_count >= 15 ORDER BY term_count DESC, term LIMIT 50000
    """


def _load_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "complaints")


def _load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "stop_words")


def ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pruned unigram and bigram vocabulary of the complaints.

    Keeps the 50,000 most frequent terms that occur in at least 15 complaints. A bigram may span a removed stop word.
    """
    return terms.ngram_counts(
        load_repartitioned(spark, data_dir, "complaints"),
        "final_text",
        _load_stop_words(spark, data_dir),
    )


NGRAM_VOCABULARY_SQL = _vocabulary_sql(_term_occurrences_sql("complaints"))


def topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive unigrams and bigrams of each manually assigned topic.

    Terms are weighted by class-based TF-IDF, which favours those frequent in the topic and rare across all topics.
    """
    return terms.topic_terms(
        load_repartitioned(spark, data_dir, "complaints"),
        "final_text",
        _load_stop_words(spark, data_dir),
    )


_TERM_WEIGHTS_CTES = f"""
    occurrences AS MATERIALIZED {_term_occurrences_sql("(FROM complaints WHERE topic_id IS NOT NULL)")},
    counts AS (
        SELECT topic_id, term, count(*) AS n, term_count AS overall
        FROM occurrences JOIN ({_vocabulary_sql("occurrences")}) USING (term) GROUP BY ALL
    ),
    rated AS (SELECT *, ln(1 + (SELECT sum(n) / count(DISTINCT topic_id) FROM counts) / overall) AS rarity FROM counts),
    weighted AS (SELECT *, n / sum(n) OVER (PARTITION BY topic_id) * rarity AS weight FROM rated)
"""

TOPIC_TERMS_SQL = f"""
    WITH {_TERM_WEIGHTS_CTES}
    SELECT topic_id, row_number() OVER (PARTITION BY topic_id ORDER BY weight DESC, term)::INTEGER AS rank, term,
           n AS term_count, weight
    FROM weighted QUALIFY rank <= 10
"""


def representative_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most representative complaint texts of each manually assigned topic, to help label it.

    Texts are ranked by the cosine similarity between their term weights and those of their topic.
    """
    complaints = load_repartitioned(spark, data_dir, "complaints")
    return terms.representative_texts(
        complaints, "complaint_id", "final_text", _load_stop_words(spark, data_dir)
    )


REPRESENTATIVE_COMPLAINTS_SQL = f"""
    WITH {_TERM_WEIGHTS_CTES},
    candidates AS (SELECT topic_id, final_text, min(complaint_id) AS complaint_id FROM complaints GROUP BY ALL),
    entries AS (
        SELECT topic_id, complaint_id, final_text, term, weight, sum(rarity) AS entry
        FROM candidates JOIN occurrences USING (topic_id, complaint_id) JOIN weighted USING (topic_id, term)
        GROUP BY ALL
    ),
    lengths AS (SELECT topic_id, sum(weight * weight) AS square FROM weighted GROUP BY ALL),
    scored AS (
        SELECT topic_id, complaint_id, final_text,
               sum(entry * weight) / sqrt(sum(entry * entry) * max(square)) AS similarity
        FROM entries JOIN lengths USING (topic_id) GROUP BY ALL
    )
    SELECT topic_id,
           row_number() OVER (PARTITION BY topic_id ORDER BY round(similarity, 9) DESC, complaint_id)::INTEGER AS rank,
           complaint_id, final_text, similarity
    FROM scored QUALIFY rank <= 3
"""


def topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complaints in each manually assigned topic, excluding noise."""
    return terms.topic_distribution(
        _load_complaints(spark, data_dir)
    ).withColumnRenamed("size", "complaint_count")


TOPIC_DISTRIBUTION_SQL = """
    SELECT topic_id, count(*) AS complaint_count FROM complaints WHERE topic_id <> -1 GROUP BY ALL
"""


def topic_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 largest topics with their size, share, label and a name built from their top terms.

    Used as a reference when labelling topics manually.
    """
    largest_topics = terms.topic_info(
        terms.topic_sizes(_load_complaints(spark, data_dir))
    )
    named_topics = terms.name_topics(
        largest_topics, topic_terms(spark, data_dir)
    ).withColumnRenamed("size", "complaint_count")
    return label_topics(
        named_topics,
        load_table(spark, data_dir, "topic_labels"),
        topic_col="topic_id",
        output="label",
    )


TOPIC_OVERVIEW_SQL = f"""
    WITH sizes AS (SELECT topic_id, count(*) AS n FROM complaints WHERE topic_id IS NOT NULL GROUP BY ALL),
    best AS (
        SELECT topic_id, string_agg(term, '_' ORDER BY rank) AS terms FROM ({TOPIC_TERMS_SQL})
        WHERE rank <= 4 GROUP BY ALL
    )
    SELECT topic_id, n AS complaint_count,
           CASE WHEN topic_id <> -1 THEN n / (SELECT count(*) FROM complaints WHERE topic_id <> -1) END AS share,
           concat_ws('_', topic_id, terms) AS topic_name, coalesce(label, 'General Risk') AS label
    FROM sizes LEFT JOIN best USING (topic_id) LEFT JOIN topic_labels USING (topic_id)
    ORDER BY n DESC, topic_id LIMIT 30
"""


def one_star_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring topic terms for one-star complaints.

    A term's score is its topic weight times the topic's one-star complaint count, summed over all non-noise topics.
    """
    complaints = _load_complaints(spark, data_dir)
    top_terms = terms.weighted_topic_words(complaints, topic_terms(spark, data_dir))
    return finish_job(
        "one-star words",
        top_terms,
        one_star_complaints=complaints.filter(col("rating") == 1).count(),
    ).table


ONE_STAR_TOPIC_WORDS_SQL = f"""
    WITH one_star AS (SELECT topic_id, count(*) AS n FROM complaints WHERE rating = 1 AND topic_id <> -1 GROUP BY ALL)
    SELECT row_number() OVER (ORDER BY sum(n * weight) DESC, term)::INTEGER AS rank, term, sum(n * weight) AS score
    FROM (SELECT * EXCLUDE (rank) FROM ({TOPIC_TERMS_SQL})) JOIN one_star USING (topic_id)
    GROUP BY term QUALIFY rank <= 10
"""


def assign_topics_by_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the centroid of each manually assigned topic, then assign every complaint to the nearest one.

    Uses cosine similarity. Noise also has a centroid, so an ambiguous complaint is not forced into a topic.
    """
    complaints = _load_complaints(spark, data_dir)
    model_path = new_scratch_path(spark, "topic_vectors")
    write_parquet(topic_vectors(complaints, "embedding"), model_path)
    assignments = assign_topics(
        complaints, read_parquet(spark, model_path), "embedding"
    )
    labels = load_table(spark, data_dir, "topic_labels")
    return label_topics(
        assignments.select("complaint_id", "predicted_topic", "similarity"), labels
    )


ASSIGN_TOPICS_BY_CENTROID_SQL = """
    WITH means AS (
        SELECT topic_id, position, avg(x) AS x
        FROM (SELECT topic_id, generate_subscripts(embedding, 1) position, unnest(embedding)::DOUBLE x FROM complaints)
        WHERE topic_id IS NOT NULL GROUP BY ALL
    ),
    centres AS (SELECT topic_id, list(x ORDER BY position) AS vector FROM means GROUP BY ALL HAVING max(abs(x)) > 0),
    best AS (
        SELECT complaint_id, coalesce(c.topic_id, -1) AS predicted_topic,
               list_cosine_similarity(embedding::DOUBLE[], vector) AS similarity
        FROM complaints LEFT JOIN centres c ON list_dot_product(embedding, embedding) > 0
        QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY similarity DESC, c.topic_id) = 1
    )
    SELECT best.*, coalesce(label, 'General Risk') AS risk_category
    FROM best LEFT JOIN topic_labels ON topic_id = predicted_topic
"""


def fit_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a topic model on the complaint embeddings and texts, and assign a topic to each complaint.

    The number of topics is inferred. A topic is a dense cluster of at least 80 complaints; all other complaints are
    noise.
    """
    model_path = new_scratch_path(spark, "topic_model")
    return topics.fit_topic_model(
        _load_complaints(spark, data_dir), _load_stop_words(spark, data_dir), model_path
    ).table


def discover_review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in the raw low-rated reviews using only their text, and assign one to each review.

    Word vectors and topics are trained on a random sample of 150,000 texts; every review then gets the nearest topic.
    """
    reviews = load_repartitioned(spark, data_dir, "reviews")
    model_path = new_scratch_path(spark, "topic_model")
    return topics.discover_review_topics(
        reviews, _load_stop_words(spark, data_dir), model_path
    ).table


def category_topic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a complaint topic model for each category, and tag its rated reviews with the reloaded model.

    Failure modes differ by category, so each model is trained on all negative reviews of its own category only.
    Tagged reviews and risk KPIs are written to a separate directory per category.
    """
    scratch_dir = new_scratch_path(spark, "category_topics")
    write_parquet(
        curate_reviews(load_repartitioned(spark, data_dir, "reviews")),
        f"{scratch_dir}/curated",
    )
    return score_categories(
        spark,
        f"{scratch_dir}/curated",
        _load_stop_words(spark, data_dir),
        f"{scratch_dir}/scored",
    ).table


def classify_complaint_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the manually labelled complaints and predict a reason for all unlabelled ones.

    Only the text is used. The job reports its accuracy on a holdout set of labelled complaints.
    """
    complaints = load_repartitioned(spark, data_dir, "complaints")
    labels = load_table(spark, data_dir, "topic_labels")
    model_path = new_scratch_path(spark, "reason_model")
    return topics.classify_complaints(
        complaints, labels, _load_stop_words(spark, data_dir), model_path
    ).table
