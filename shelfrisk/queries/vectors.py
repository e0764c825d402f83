"""Queries for complaint embeddings, nearest-neighbour search and clustering."""

from pyspark.sql import DataFrame, SparkSession

from shelfrisk.learning.density import density_cluster
from shelfrisk.learning.embedding import embed_text
from shelfrisk.learning.hierarchy import hierarchical_cluster
from shelfrisk.learning.neighbours import cosine_neighbours
from shelfrisk.learning.projection import reduce_dimensions
from shelfrisk.sources.tables import load_repartitioned, load_table
from shelfrisk.sources.workspace import new_scratch_path


def embed_complaint_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an embedding for each complaint from text alone, so complaints about the same defect lie close together."""
    complaints = load_repartitioned(spark, data_dir, "complaints")
    stop_words = load_table(spark, data_dir, "stop_words")
    return embed_text(complaints, "final_text", stop_words).select(
        "complaint_id", "vector"
    )


def complaint_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 15 nearest neighbours of each complaint by cosine similarity.

    The search is approximate, with a recall of about 93% or higher. The similarities are exact.
    """
    return cosine_neighbours(
        load_table(spark, data_dir, "complaints"), "complaint_id", "embedding"
    )


def reduce_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each complaint embedding to five dimensions and save the projection for transforming new vectors."""
    reduced, projection = reduce_dimensions(
        load_table(spark, data_dir, "complaints"), "embedding"
    )
    projection.save(spark, new_scratch_path(spark, "projection"))
    return reduced.select("complaint_id", "coordinates")


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster complaints by density with a radius (`eps`) of 0.2, labelling unclustered complaints as noise.

    A core point has at least ten complaints within the radius, and the minimum cluster size is 80.
    """
    return density_cluster(
        load_table(spark, data_dir, "complaints"), "complaint_id", "embedding", eps=0.2
    )


def hierarchical_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most stable complaint clusters across density levels, labelling unclustered complaints as noise.

    No radius is required. The minimum cluster size is 80, and the whole table is never returned as a single cluster.
    """
    return hierarchical_cluster(
        load_table(spark, data_dir, "complaints"), "complaint_id", "embedding"
    )
