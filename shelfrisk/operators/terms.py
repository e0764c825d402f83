"""Extract the unigrams and bigrams that describe each topic, without concatenating its documents into one value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    get,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from shelfrisk.functions.text import find_all, with_word_pairs
from shelfrisk.operators.joins import broadcast_if_small, left_join_lookup
from shelfrisk.operators.lookups import drop_listed_words
from shelfrisk.operators.ranking import top_k
from shelfrisk.schemas import NOISE_TOPIC
from shelfrisk.sources.workspace import materialize, row_count

MIN_DOCUMENTS = 15
MAX_TERMS = 50_000

_TERMS_IN_NAME = 4


def tokenize_content_words(
    df: DataFrame, col: str, stop_words: DataFrame, output: str = "words"
) -> DataFrame:
    """Add an array of lowercase alphanumeric tokens, excluding single characters and stop words.

    Null text produces an empty array.
    """
    return drop_listed_words(
        df, find_all(lower(coalesce(col, lit(""))), "[a-z0-9]{2,}"), stop_words, output
    )


def count_terms(
    df: DataFrame,
    col: str,
    stop_words: DataFrame,
    by: Sequence[str] = (),
    by_is_unique: bool = False,
) -> DataFrame:
    """Compute the term frequency (`term_count`) and document frequency (`document_count`) of unigrams and bigrams.

    Sorting each document's terms makes duplicates adjacent, so document frequency needs no id or second shuffle.
    Set `by_is_unique` only if `by` uniquely identifies each row; this avoids the shuffle entirely.
    """
    terms = tokenize_content_words(df, col, stop_words).select(
        *by, sort_array(with_word_pairs(F.col("words"))).alias("term")
    )
    if by_is_unique:
        return _count_terms_per_row(terms, by)
    previous_terms = array_prepend("term", lit("")).alias("previous")
    return (
        terms.select(*by, inline(arrays_zip("term", previous_terms)))
        .filter(isnotnull("term"))
        .groupBy(*by, "term")
        .agg(
            count("*").alias("term_count"),
            count_if(F.col("term") != F.col("previous")).alias("document_count"),
        )
    )


def _count_terms_per_row(terms: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count terms within each row by run-length encoding its sorted `term` array."""

    def mark_run_end(term: Column, index: Column) -> Column:
        return when(~term.eqNullSafe(get("terms", index + 1)), index)

    def encode_run(end_index: Column, run_index: Column) -> Column:
        run_length = end_index - coalesce(get("ends", run_index - 1), lit(-1))
        return struct(
            get("terms", end_index).alias("term"),
            run_length.cast("bigint").alias("term_count"),
        )

    run_ends = array_compact(transform("terms", mark_run_end))
    return (
        terms.withColumnRenamed("term", "terms")
        .withColumn("ends", run_ends)
        .select(
            *by,
            inline(transform("ends", encode_run)),
            lit(1).cast("bigint").alias("document_count"),
        )
    )


def _prune_vocabulary(counts: DataFrame, min_df: int, max_features: int) -> DataFrame:
    return (
        counts.filter(F.col("document_count") >= min_df)
        .orderBy(desc("term_count"), "term")
        .limit(max_features)
    )


def ngram_counts(
    df: DataFrame,
    col: str,
    stop_words: DataFrame,
    min_df: int = MIN_DOCUMENTS,
    max_features: int = MAX_TERMS,
) -> DataFrame:
    """Return counts for the `max_features` most frequent terms that appear in at least `min_df` documents."""
    return _prune_vocabulary(count_terms(df, col, stop_words), min_df, max_features)


def compute_term_weights(
    df: DataFrame,
    col: str,
    stop_words: DataFrame,
    min_df: int = MIN_DOCUMENTS,
    max_features: int = MAX_TERMS,
) -> DataFrame:
    """Compute `term_count`, IDF (`rarity`) and `weight` for each vocabulary term per non-null `topic_id`.

    The weight is the term's relative frequency in the topic times its IDF, ln(1 + A / f), where A is the mean
    number of terms per topic and f is the term's count across all topics (class-based TF-IDF; Grootendorst, 2022).
    """
    counts = materialize(
        count_terms(df.filter(isnotnull("topic_id")), col, stop_words, ["topic_id"])
    )
    term_totals = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("term_count", "document_count"))
    )
    vocabulary = _prune_vocabulary(term_totals, min_df, max_features).select(
        "term", F.col("term_count").alias("overall_count")
    )
    vocabulary_counts = counts.join(broadcast(vocabulary), "term")
    topic_totals = vocabulary_counts.groupBy("topic_id").agg(
        F.sum("term_count").alias("topic_total")
    )
    idf = log(
        1 + topic_totals.agg(avg("topic_total")).scalar() / F.col("overall_count")
    )
    weight = (F.col("term_count") / F.col("topic_total") * F.col("rarity")).alias(
        "weight"
    )
    with_idf = vocabulary_counts.join(topic_totals, "topic_id").withColumn(
        "rarity", idf
    )
    return with_idf.select("topic_id", "term", "term_count", "rarity", weight)


def topic_terms(
    df: DataFrame,
    col: str,
    stop_words: DataFrame,
    top_n: int = 10,
    min_df: int = MIN_DOCUMENTS,
    max_features: int = MAX_TERMS,
) -> DataFrame:
    """Return the `top_n` terms per non-null `topic_id`, ranked by their weight from `compute_term_weights`."""
    weights = compute_term_weights(df, col, stop_words, min_df, max_features).drop(
        "rarity"
    )
    return top_k(weights, top_n, [desc("weight"), "term"], ["topic_id"])


def representative_texts(
    df: DataFrame,
    id_col: str,
    col: str,
    stop_words: DataFrame,
    k: int = 3,
    min_df: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return each topic's `k` most representative distinct texts, keeping the lowest id among duplicates.

    `similarity` is the cosine similarity between the topic's weights from `compute_term_weights` and the text's
    TF-IDF vector. It is rounded to nine decimal places for ranking, with ties broken by lowest id.
    Texts with no vocabulary terms are excluded.
    """
    weights = materialize(
        compute_term_weights(df, col, stop_words, min_df).drop("term_count")
    )
    by_text = df.filter(isnotnull("topic_id")).groupBy("topic_id", col)
    candidates = materialize(by_text.agg(F.min(id_col).alias(id_col)))
    ids_are_unique = candidates.select(
        "topic_id", id_col
    ).distinct().count() == row_count(candidates)
    tf_idf = F.col("term_count") * F.col("rarity")
    projections = (
        count_terms(
            candidates,
            col,
            stop_words,
            ["topic_id", id_col],
            by_is_unique=ids_are_unique,
        )
        .join(broadcast_if_small(weights), ["topic_id", "term"])
        .groupBy("topic_id", id_col)
        .agg(
            (F.sum(tf_idf * F.col("weight")) / sqrt(F.sum(tf_idf * tf_idf))).alias(
                "projection"
            )
        )
    )
    topic_norms = materialize(
        weights.groupBy("topic_id").agg(
            sqrt(F.sum(F.col("weight") ** 2)).alias("length")
        )
    )
    cosine_similarity = F.col("projection") / F.col("length")
    scored = left_join_lookup(projections, topic_norms, "topic_id").withColumn(
        "similarity", cosine_similarity
    )
    top_ids = broadcast_if_small(
        materialize(
            top_k(scored, k, [F.round("similarity", 9).desc(), id_col], ["topic_id"])
        )
    )
    return top_ids.join(candidates, ["topic_id", id_col]).select(
        "topic_id", "rank", id_col, col, "similarity"
    )


def topic_sizes(assignments: DataFrame) -> DataFrame:
    """Count documents (`size`) per non-null `topic_id`, including the noise topic."""
    return (
        assignments.filter(isnotnull("topic_id"))
        .groupBy("topic_id")
        .agg(count("*").alias("size"))
    )


def topic_distribution(assignments: DataFrame) -> DataFrame:
    """Count documents (`size`) per topic, excluding the noise topic."""
    return topic_sizes(assignments.filter(F.col("topic_id") != NOISE_TOPIC))


def name_topics(topics: DataFrame, terms: DataFrame) -> DataFrame:
    """Add `topic_name`: the topic id and its top four `terms`, joined by underscores."""
    top_terms = (
        terms.filter(F.col("rank") <= _TERMS_IN_NAME)
        .groupBy("topic_id")
        .agg(sort_array(collect_list(struct("rank", "term")))["term"].alias("_best"))
    )
    topic_name = concat_ws("_", F.col("topic_id").cast("string"), "_best")
    return topics.join(top_terms, "topic_id", "left").select(
        *topics.columns, topic_name.alias("topic_name")
    )


def topic_info(topics: DataFrame, k: int = 30) -> DataFrame:
    """Return the `k` largest topics, each with its `share` of all non-noise documents."""
    non_noise_size = when(F.col("topic_id") != NOISE_TOPIC, F.col("size"))
    largest_topics = topics.orderBy(desc("size"), "topic_id").limit(k)
    return largest_topics.withColumn(
        "share", non_noise_size / topics.agg(F.sum(non_noise_size)).scalar()
    )


def weighted_topic_words(
    assignments: DataFrame, terms: DataFrame, rating: float = 1, k: int = 10
) -> DataFrame:
    """Return the `k` highest-scoring terms for documents with the given `rating`.

    A term's score is its weight in a topic times that topic's matching document count, summed over non-noise topics.
    """
    scores = (
        topic_distribution(assignments.filter(F.col("rating") == rating))
        .join(terms, "topic_id")
        .groupBy("term")
        .agg(F.sum(F.col("size") * F.col("weight")).alias("score"))
    )
    return top_k(scores, k, [desc("score"), "term"])
