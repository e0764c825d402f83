"""Lexicon-based emotion detection for reviews, and each emotion's association with negative ratings."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    split,
    try_divide,
)

from shelfrisk.functions.numbers import nan_to_null
from shelfrisk.functions.ratings import is_negative, is_rated
from shelfrisk.functions.text import normalize_for_topics
from shelfrisk.operators.distributions import share_within
from shelfrisk.operators.lookups import vote_by_words

NEUTRAL = "neutral"

# A small general-purpose lexicon of English cue words per emotion.
EMOTION_CUES = {
    "anger": "angry annoyed annoying dismissive frustrated frustrating furious hate hated infuriating insulting "
    "outrageous overpriced ridiculous ripoff rude scam unacceptable unhelpful",
    "disappointment": "cheap disappointed disappointing disappointment hoped letdown mediocre meh poor regret sadly "
    "shame shoddy underwhelming unfortunately unhappy useless waste",
    "disgust": "awful disgusting dreadful filthy foul gross horrible musty nasty nausea rancid reek reeked revolting "
    "smelly stank stench terrible vile",
    "fear": "afraid alarming beware careful dangerous frightening hazard nervous risky scared scary unsafe warning "
    "worried worrying",
    "joy": "adore adores amazing awesome delighted enjoy enjoyed enjoys excellent fantastic glad great happy likes "
    "love loved lovely loves perfect pleased superb thrilled wonderful",
    "surprise": "amazed astonished oddly shocked strangely suddenly surprised surprising surprisingly unexpected wow",
    "trust": "dependable durable honest keeper recommend recommended recommends reliable solid sturdy trust trusted",
}

# Matches a negation and up to three following words in the same clause, as in "don't expect a great fit".
NEGATED_PHRASE = r"(?:\b(?:no|not|never|hardly|without)|n['’]t)(?: +[a-z]+){1,3}"


def default_emotion_lexicon(spark: SparkSession) -> DataFrame:
    """Return `EMOTION_CUES` as a DataFrame with `word` and `emotion` columns."""
    pairs = [
        (word, emotion)
        for emotion, words in EMOTION_CUES.items()
        for word in words.split()
    ]
    return spark.createDataFrame(pd.DataFrame(pairs, columns=["word", "emotion"]))


def detect_emotion(reviews: DataFrame, lexicon: DataFrame | None = None) -> DataFrame:
    """Add the `emotion` with the most cue words in the title and body, or `neutral`. Negated cues are ignored."""
    cues = default_emotion_lexicon(reviews.sparkSession) if lexicon is None else lexicon
    word_weights = cues.select(
        "word", col("emotion").alias("choice"), lit(1).alias("weight")
    )
    non_negated_text = regexp_replace(
        lower(concat_ws("\n", "title", "text")), NEGATED_PHRASE, " "
    )
    labeled = vote_by_words(
        reviews,
        split(normalize_for_topics(non_negated_text), " "),
        word_weights,
        "emotion",
    )
    return labeled.withColumn("emotion", coalesce("emotion", lit(NEUTRAL)))


def emotion_risk(reviews: DataFrame, by: str = "source_category") -> DataFrame:
    """Compute the review count, mean rating and share of negative ratings per group and `emotion`.

    `negative_lift` is that share divided by the group's baseline share; values above 1 indicate elevated risk.
    """
    emotion_stats = reviews.groupBy(by, "emotion").agg(
        count("*").alias("review_count"),
        avg(nan_to_null("rating")).alias("avg_rating"),
        count_if(is_rated()).alias("rated_count"),
        count_if(is_negative()).alias("negative_count"),
    )
    group_window = Window.partitionBy(by)
    negative_share = try_divide("negative_count", "rated_count")
    baseline_share = try_divide(
        F.sum("negative_count").over(group_window),
        F.sum("rated_count").over(group_window),
    )
    return emotion_stats.select(
        "*",
        share_within("review_count", [by]),
        negative_share.alias("negative_share"),
        try_divide(negative_share, baseline_share).alias("negative_lift"),
    )
