"""Tag each rated review with a complaint topic, a risk label and a high-risk flag."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, split, when

from shelfrisk.functions.ratings import is_negative, is_rated
from shelfrisk.operators.filters import split_by_rating
from shelfrisk.operators.joins import left_join_lookup
from shelfrisk.operators.lookups import vote_by_words
from shelfrisk.operators.reviews import with_final_text
from shelfrisk.schemas import GENERAL_RISK, NOISE_TOPIC, SAFE_LABEL, SAFE_TOPIC

# Takes a DataFrame with a `final_text` column and adds a `predicted_topic` column.
TopicAssigner = Callable[[DataFrame], DataFrame]


def make_keyword_assigner(keywords: DataFrame) -> TopicAssigner:
    """Build an assigner that picks the topic with the highest total keyword weight in each text.

    `keywords` holds a `weight` per `word` and `topic_id`. Ties are broken by lowest topic id.
    Texts with no matching keyword get the noise topic.
    """
    keyword_weights = keywords.select(
        "word", col("topic_id").cast("bigint").alias("choice"), "weight"
    )

    def assign(texts: DataFrame) -> DataFrame:
        predictions = vote_by_words(
            texts, split("final_text", " "), keyword_weights, "predicted_topic"
        )
        return predictions.withColumn(
            "predicted_topic", coalesce("predicted_topic", lit(NOISE_TOPIC))
        )

    return assign


def label_topics(
    df: DataFrame,
    labels: DataFrame,
    default: str = GENERAL_RISK,
    topic_col: str = "predicted_topic",
    output: str = "risk_category",
) -> DataFrame:
    """Add each row's topic label from `labels`, falling back to `default`. Multiple topics may share a label."""
    label_lookup = labels.select(
        col("topic_id").alias(topic_col), col("label").alias("_label")
    )
    labelled = left_join_lookup(df, label_lookup, topic_col)
    return labelled.select(*df.columns, coalesce("_label", lit(default)).alias(output))


def tag_negative_reviews(
    reviews: DataFrame, assign: TopicAssigner, labels: DataFrame
) -> DataFrame:
    """Return the negative reviews, adding `predicted_topic` and `risk_category` and setting `is_high_risk` to 1."""
    negative_reviews, _ = split_by_rating(reviews)
    assigned = assign(with_final_text(negative_reviews)).select(
        *reviews.columns, "predicted_topic"
    )
    return label_topics(assigned, labels).withColumn("is_high_risk", lit(1))


def tag_reviews(
    reviews: DataFrame, assign: TopicAssigner, labels: DataFrame
) -> DataFrame:
    """Add risk tags to every review. Unrated reviews get null tags.

    `is_high_risk` depends only on the rating, so only negative review text is normalised and passed to `assign`.
    """
    backup_cols = {"final_text": "_own_text"} if "final_text" in reviews.columns else {}
    with_text = with_final_text(
        reviews.withColumns({backup: col(name) for name, backup in backup_cols.items()})
    )
    masked = with_text.withColumn(
        "final_text", when(is_negative(), col("final_text")).otherwise("")
    )

    def tag_by_rating(negative_value: Column | int, safe_value: str | int) -> Column:
        return when(is_negative(), negative_value).when(is_rated(), safe_value)

    return label_topics(assign(masked), labels).select(
        *(col(backup_cols.get(name, name)).alias(name) for name in reviews.columns),
        tag_by_rating(col("predicted_topic"), SAFE_TOPIC).alias("predicted_topic"),
        tag_by_rating(col("risk_category"), SAFE_LABEL).alias("risk_category"),
        tag_by_rating(1, 0).alias("is_high_risk"),
    )


def tag_risk(reviews: DataFrame, assign: TopicAssigner, labels: DataFrame) -> DataFrame:
    """Return the rated reviews, tagged with `predicted_topic`, `risk_category` and `is_high_risk`."""
    return tag_reviews(reviews.filter(is_rated()), assign, labels)
