"""Jobs that fit, save and apply text models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfrisk.functions.ratings import is_negative
from shelfrisk.learning.classifiers import NaiveBayes, spelling_features
from shelfrisk.learning.embedding import TextEncoder
from shelfrisk.learning.topic_model import (
    TopicModel,
    TopicSettings,
    discover_topics,
    fit_topics,
    save_topic_model,
)
from shelfrisk.operators.joins import left_join_lookup
from shelfrisk.operators.reviews import (
    low_rating_corpus,
    risk_training_sample,
    with_final_text,
)
from shelfrisk.operators.tagging import label_topics
from shelfrisk.operators.terms import tokenize_content_words, topic_info
from shelfrisk.plans.result import JobResult, finish_job
from shelfrisk.schemas import DEFAULT_SEED, NOISE_TOPIC
from shelfrisk.sources.workspace import materialize

DISCOVERY_SAMPLE_SIZE = 150_000

_HOLDOUT_FRACTION = 0.2


def fit_topic_model(
    complaints: DataFrame,
    stop_words: DataFrame,
    model_path: str,
    settings: TopicSettings = TopicSettings(),
) -> JobResult:
    """Fit a topic model on complaints with an `embedding`, save it and assign a topic to each complaint."""
    model, assignments = fit_topics(
        complaints, "complaint_id", "final_text", "embedding", stop_words, settings
    )
    save_topic_model(model, model_path)
    named_assignments = left_join_lookup(
        assignments, model.topics.select("topic_id", "topic_name"), "topic_id"
    )
    largest_topics = topic_info(model.topics).select("topic_name", "size").collect()
    table = named_assignments.select(
        "complaint_id", col("topic_id").alias("topic"), "topic_name"
    )
    return finish_job("fit topics", table, largest_topics=dict(largest_topics))


def _summarize_largest_topics(model: TopicModel) -> dict[int, dict]:
    """Return the size and terms of the largest topics. The saved model contains these for all topics."""
    ranked_terms = sort_array(
        collect_list(when(isnotnull("term"), struct("rank", "term")))
    )["term"]
    topic_terms = topic_info(model.topics).join(model.terms, "topic_id", "left")
    topics = topic_terms.groupBy("topic_id", "size").agg(ranked_terms.alias("terms"))
    return {
        row.topic_id: {"size": row.size, "terms": row.terms}
        for row in sorted(topics.collect())
    }


def train_topic_model(
    reviews: DataFrame,
    stop_words: DataFrame,
    model_path: str,
    sample_size: int | None = None,
    encoder: TextEncoder | None = None,
    settings: TopicSettings = TopicSettings(),
) -> JobResult:
    """Train and save a topic model on all negative reviews, or on `sample_size` of them if set.

    The result table lists the topics to label.
    """
    if sample_size is None:
        complaints = with_final_text(reviews.filter(is_negative()))
    else:
        complaints = risk_training_sample(reviews, sample_size, settings.seed, by=())
    model = discover_topics(
        complaints, "final_text", stop_words, encoder=encoder, settings=settings
    )
    save_topic_model(model, model_path)
    return finish_job(
        "train topics",
        model.topics.drop("vector"),
        sample_size=sample_size,
        topics=_summarize_largest_topics(model),
    )


def discover_review_topics(
    reviews: DataFrame,
    stop_words: DataFrame,
    model_path: str,
    sample_size: int | None = DISCOVERY_SAMPLE_SIZE,
    encoder: TextEncoder | None = None,
    settings: TopicSettings = TopicSettings(),
) -> JobResult:
    """Train and save a topic model on a sample of the low-rating corpus, then assign a `topic` to every corpus row."""
    corpus = materialize(low_rating_corpus(reviews))
    model = discover_topics(corpus, "text", stop_words, sample_size, encoder, settings)
    save_topic_model(model, model_path)
    assignments = model.assigner()(corpus.withColumn("final_text", col("text")))
    table = assignments.select(*corpus.columns, col("predicted_topic").alias("topic"))
    return finish_job("discover topics", table, topics=_summarize_largest_topics(model))


def classify_complaints(
    complaints: DataFrame, labels: DataFrame, stop_words: DataFrame, model_path: str
) -> JobResult:
    """Train a classifier on complaints with a `topic_id`, save it and predict topics for the unlabelled complaints.

    Accuracy is measured on a 20% holdout of the labelled texts, with duplicate texts kept in the same
    split. The saved model is then trained on all labelled texts.
    """
    tokenized = tokenize_content_words(
        complaints.select("complaint_id", "topic_id", "final_text"),
        "final_text",
        stop_words,
    )
    hash_fraction = (
        shiftrightunsigned(xxhash64(lit(DEFAULT_SEED), "final_text"), 11) / 2**53
    )
    examples = materialize(
        tokenized.withColumn("held_out", hash_fraction < _HOLDOUT_FRACTION).drop(
            "final_text"
        )
    )
    features = array_distinct("words")

    def predict_topic(model: NaiveBayes):
        return coalesce(model.predict(features), lit(NOISE_TOPIC)).alias(
            "predicted_topic"
        )

    eval_model = NaiveBayes.fit(examples.filter(~col("held_out")), features, "topic_id")
    holdout_predictions = examples.filter(
        col("held_out") & isnotnull("topic_id")
    ).select("topic_id", predict_topic(eval_model))
    is_correct = (col("predicted_topic") == col("topic_id")).cast("int")
    holdout_count, accuracy = holdout_predictions.agg(
        count("*"), avg(is_correct)
    ).first()

    model = NaiveBayes.fit(examples, features, "topic_id")
    model.save(complaints.sparkSession, model_path)
    predictions = examples.filter(isnull("topic_id")).select(
        "complaint_id", predict_topic(model)
    )
    return finish_job(
        "classify complaints",
        label_topics(predictions, labels),
        held_out=holdout_count,
        accuracy=accuracy,
    )


def learn_languages(
    samples: DataFrame, reviews: DataFrame, model_path: str
) -> JobResult:
    """Train and save a language classifier on `samples` (`text`, `lang`), then classify each distinct review text."""
    model = NaiveBayes.fit(samples, spelling_features("text"), "lang")
    model.save(samples.sparkSession, model_path)
    text_counts = (
        reviews.filter(isnotnull("text"))
        .groupBy("text")
        .agg(count("*").alias("review_count"))
    )
    detected_language = model.predict(spelling_features("text")).alias(
        "detected_language"
    )
    table = text_counts.select("text", detected_language, "review_count")
    return finish_job("learn languages", table, languages=model.labels.to_pylist())
