"""Topic modelling for complaints: dimensionality reduction, density-based clustering and term extraction."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from shelfrisk.learning.embedding import CorpusEncoder, TextEncoder
from shelfrisk.learning.hierarchy import hierarchical_cluster
from shelfrisk.learning.matrices import distance_blocks, to_matrix, normalize_rows
from shelfrisk.learning.projection import reduce_dimensions
from shelfrisk.operators.sampling import sample_n, with_random_ids
from shelfrisk.operators.tagging import TopicAssigner
from shelfrisk.operators.terms import name_topics, topic_terms
from shelfrisk.schemas import DEFAULT_SEED, NOISE_TOPIC
from shelfrisk.sources.files import read_parquet, write_parquet
from shelfrisk.sources.folders import is_write_complete
from shelfrisk.sources.workspace import materialize, release

# Maximum number of topic vectors sent to tasks in one pass.
TOPICS_PER_PASS = 50_000


@dataclass(frozen=True)
class TopicSettings:
    """Hyperparameters for fitting a topic model.

    The dimensionality reduction is linear, so `dimensions` should be roughly the number of topics to separate.
    If `texts_per_topic` is set, only the N largest topics are kept, where N is the text count divided by it.
    """

    dimensions: int = 20
    min_topic_size: int = 80
    min_samples: int = 10
    seed: int = DEFAULT_SEED
    texts_per_topic: int | None = None


@dataclass(frozen=True)
class TopicModel:
    """A fitted model. `topics` has `topic_id`, `size`, `vector` and `topic_name`; `terms` has their weighted terms.

    `encoder` embeds new texts. It is None if the model was fitted on precomputed vectors.
    """

    topics: DataFrame
    terms: DataFrame
    encoder: TextEncoder | None = None

    def labels(self, manual_labels: DataFrame | None = None) -> DataFrame:
        """Return a `label` for each non-noise topic from `manual_labels`, falling back to the topic name."""
        topics = self.topics.filter(col("topic_id") != NOISE_TOPIC)
        if manual_labels is None:
            return topics.select("topic_id", col("topic_name").alias("label"))
        joined = topics.join(manual_labels, "topic_id", "left")
        return joined.select("topic_id", coalesce("label", "topic_name").alias("label"))

    def assigner(self) -> TopicAssigner:
        """Return a transform for tagging reviews that adds `predicted_topic` based on `final_text`."""
        if self.encoder is None:
            raise ValueError(
                "This model was fitted on ready-made vectors; give it the encoder that made them"
            )

        def assign(texts: DataFrame) -> DataFrame:
            encoded = texts.withColumn(
                "_vector", self.encoder.encode(col("final_text"))
            )
            return assign_topics(encoded, self.topics, "_vector").drop(
                "_vector", "similarity"
            )

        return assign


def topic_vectors(assigned: DataFrame, vector_col: str) -> DataFrame:
    """Compute the `size` and mean `vector` of each non-null `topic_id`."""
    return (
        assigned.filter(isnotnull("topic_id"))
        .select("topic_id", posexplode(vector_col).alias("position", "value"))
        .groupBy("topic_id", "position")
        .agg(count("*").alias("size"), avg("value").alias("mean"))
        .groupBy("topic_id")
        .agg(
            F.max("size").alias("size"),
            sort_array(collect_list(struct("position", "mean")))["mean"].alias(
                "vector"
            ),
        )
    )


def assign_topics(df: DataFrame, topics: DataFrame, vector_col: str) -> DataFrame:
    """Add the nearest topic as `predicted_topic` with its cosine `similarity`, breaking ties by lowest id.

    Zero vectors never match; unmatched rows get the noise topic and a null similarity. Rows are not shuffled.
    A model with more than `TOPICS_PER_PASS` topics requires multiple passes over the rows.
    """
    nonzero_topics = topics.filter(exists("vector", lambda value: value != 0)).select(
        "topic_id", "vector"
    )
    noise = lit(NOISE_TOPIC).cast("bigint")
    null_similarity = lit(None).cast("double")
    matched = df.withColumn(
        "_best",
        struct(noise.alias("predicted_topic"), null_similarity.alias("similarity")),
    )
    while (
        topic_batch := nonzero_topics.orderBy("topic_id")
        .limit(TOPICS_PER_PASS)
        .toArrow()
    ).num_rows:
        is_still_best = F.round("_best.similarity", 12) >= F.round(
            "_match.similarity", 12
        )
        best = when(is_still_best, col("_best")).otherwise(col("_match"))
        matched = matched.withColumn(
            "_match", _most_similar(topic_batch, vector_col)
        ).withColumn("_best", best)
        if topic_batch.num_rows < TOPICS_PER_PASS:
            break
        matched = matched if matched.isStreaming else materialize(matched)
        nonzero_topics = nonzero_topics.filter(
            col("topic_id") > topic_batch["topic_id"][-1].as_py()
        )
    return matched.select(*df.columns, "_best.*")


def _most_similar(topics: pa.Table, vector_col: str) -> Column:
    ids = topics["topic_id"].to_numpy().astype(np.int64)
    centres = normalize_rows(to_matrix(topics["vector"]))

    @arrow_udf("predicted_topic bigint, similarity double")
    def find_nearest_topic(vectors: pa.Array) -> pa.Array:
        normalized = normalize_rows(to_matrix(vectors))
        # Round so that equidistant topics tie regardless of summation order.
        best = np.concatenate(
            [
                block.round(12).argmin(axis=1)
                for _, block in distance_blocks(normalized, centres)
            ]
        )
        is_zero = ~normalized.any(axis=1)
        similarity = (normalized * centres[best]).sum(axis=1)
        columns = [
            np.where(is_zero, NOISE_TOPIC, ids[best]),
            pa.array(similarity, mask=is_zero),
        ]
        return pa.StructArray.from_arrays(columns, ["predicted_topic", "similarity"])

    return find_nearest_topic(vector_col)


def fit_topics(
    df: DataFrame,
    id_col: str,
    text_col: str,
    vector_col: str,
    stop_words: DataFrame,
    settings: TopicSettings = TopicSettings(),
) -> tuple[TopicModel, DataFrame]:
    """Fit topics on embedded texts, inferring the number of topics. Return the model and each id's `topic_id`."""
    documents = df.select(id_col, text_col, vector_col)
    nonzero_docs = documents.filter(
        (array_min(vector_col) != 0) | (array_max(vector_col) != 0)
    )
    reduced, _ = reduce_dimensions(nonzero_docs, vector_col, settings.dimensions)
    clusters = hierarchical_cluster(
        reduced,
        id_col,
        "coordinates",
        settings.min_topic_size,
        settings.min_samples,
        settings.seed,
    )
    if settings.texts_per_topic:
        clusters = clusters.filter(
            col("cluster") < documents.count() // settings.texts_per_topic
        )
    topic_id = coalesce("cluster", lit(NOISE_TOPIC)).alias("topic_id")
    # Term extraction reads only the texts and averaging only the vectors, so neither is materialized again.
    assigned = documents.join(materialize(clusters), id_col, "left").select(
        *documents.columns, topic_id
    )
    terms = materialize(topic_terms(assigned, text_col, stop_words))
    topics = materialize(name_topics(topic_vectors(assigned, vector_col), terms))
    return TopicModel(topics, terms), assigned.select(id_col, "topic_id")


def discover_topics(
    df: DataFrame,
    text_col: str,
    stop_words: DataFrame,
    sample_size: int | None = None,
    encoder: TextEncoder | None = None,
    settings: TopicSettings = TopicSettings(),
) -> TopicModel:
    """Embed the texts and fit a topic model, using a random sample of `sample_size` rows if given.

    Use the model's `assigner` to predict topics for any text.
    """
    corpus = materialize(df.select(text_col))
    if sample_size is None:
        texts = materialize(with_random_ids(corpus, "draw_order", settings.seed))
    else:
        texts = materialize(sample_n(corpus, sample_size, seed=settings.seed))
    encoder = encoder or CorpusEncoder.fit(
        texts, text_col, stop_words, seed=settings.seed
    )
    encoded = materialize(texts.withColumn("_vector", encoder.encode(col(text_col))))
    release(corpus, texts)
    model, _ = fit_topics(
        encoded, "draw_order", text_col, "_vector", stop_words, settings
    )
    release(encoded)
    return replace(model, encoder=encoder)


def save_topic_model(model: TopicModel, path: str) -> None:
    """Overwrite the model's tables under `path`. Custom encoders are not saved."""
    has_word_vectors = isinstance(model.encoder, CorpusEncoder)
    if has_word_vectors:
        model.encoder.save(model.topics.sparkSession, path)
    write_parquet(model.terms, f"{path}/terms")
    write_parquet(
        model.topics.withColumn("has_word_vectors", lit(has_word_vectors)),
        f"{path}/topics",
    )


def is_saved_topic_model(spark: SparkSession, path: str) -> bool:
    """Return whether `save_topic_model` finished writing to `path`."""
    return is_write_complete(spark, f"{path}/topics")


def load_topic_model(
    spark: SparkSession, path: str, encoder: TextEncoder | None = None
) -> TopicModel:
    """Load a saved model. Pass `encoder` if the model was fitted with a custom encoder."""
    topics = read_parquet(spark, f"{path}/topics")
    uses_external_vectors = not topics.filter(~col("has_word_vectors")).isEmpty()
    if (
        encoder is None
        and not uses_external_vectors
        and is_write_complete(spark, f"{path}/word_vectors")
    ):
        encoder = CorpusEncoder.load(spark, path)
    return TopicModel(
        topics.drop("has_word_vectors"), read_parquet(spark, f"{path}/terms"), encoder
    )
