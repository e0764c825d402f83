"""Vectors prepared for neighbour search and clustering."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from shelfrisk.functions.nested import digest
from shelfrisk.operators.joins import (
    anti_join_lookup,
    fits_broadcast,
    left_join_lookup,
    left_join_skewed,
)
from shelfrisk.operators.ranking import (
    compute_bucket_offsets,
    with_running_total,
    top_k,
)
from shelfrisk.schemas import NOISE_TOPIC
from shelfrisk.sources.workspace import materialize, row_count


@dataclass(frozen=True)
class PointCloud:
    """Weighted vectors with a cap on the number of duplicates of each.

    A k-nearest-neighbour search needs at most k copies of a vector, so the rest can be dropped.
    `points` has `id`, `vector` and `weight`; the first point of each duplicate group also carries the weight
    of the dropped copies. `to_rows` joins each group's result back to the original rows.
    `repeated` has the `digest`, `count` and `first` id of each group of two or more.
    """

    rows: DataFrame
    repeated: DataFrame
    points: DataFrame
    size: int
    weight: int

    @classmethod
    def of(
        cls, df: DataFrame, id_col: str, vector: Column, copies: int
    ) -> "PointCloud":
        """Build a point cloud with at most `copies` rows per distinct vector. `id_col` must be a unique integer.

        Each vector is computed and materialized once. Only vectors in groups over the cap are shuffled.
        """
        rows = df.select(col(id_col).cast("bigint").alias("id"), vector.alias("vector"))
        rows = materialize(rows.withColumn("digest", digest("vector")))
        groups = rows.groupBy("digest").agg(
            count("*").alias("count"), F.min("id").alias("first")
        )
        duplicates = materialize(groups.filter(col("count") > 1))
        oversized = duplicates.filter(col("count") > copies)
        unit_weight = lit(1).cast("bigint").alias("weight")
        num_rows = row_count(rows)
        num_dropped = oversized.agg(F.sum(col("count") - copies)).first()[0]
        if not num_dropped:
            return cls(
                rows.drop("vector"),
                duplicates,
                rows.select("id", "vector", unit_weight),
                num_rows,
                num_rows,
            )

        oversized = materialize(oversized)
        rows_to_cap = left_join_lookup(rows, oversized, "digest").filter(
            isnotnull("count")
        )
        weight = (
            when(col("rank") == 1, col("count") - (copies - 1))
            .otherwise(unit_weight)
            .alias("weight")
        )
        capped = materialize(
            top_k(rows_to_cap, copies, ["id"], ["digest"]).select(
                "id", "vector", weight
            )
        )
        points = (
            anti_join_lookup(rows, oversized, "digest")
            .select("id", "vector", unit_weight)
            .union(capped)
        )
        points = points if fits_broadcast(oversized) else materialize(points)
        return cls(
            rows.drop("vector"), duplicates, points, num_rows - num_dropped, num_rows
        )

    def to_rows(self, results: DataFrame) -> DataFrame:
        """Join per-point `results` back to every original `id` with the same vector."""
        if self.size == self.weight:
            return results
        with_groups = left_join_lookup(self.rows, self.repeated, "digest")
        id_mapping = with_groups.select("id", coalesce("first", "id").alias("first"))
        group_results = results.withColumnRenamed("id", "first")
        return left_join_skewed(
            id_mapping, group_results, "first", key_counts=self.repeated
        ).drop("first")


def sample_points(
    points: DataFrame, num_points: int, sample_size: int, seed: int
) -> pa.Table:
    """Collect a deterministic sample of up to `sample_size` points, selected by hashing their ids."""
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "id"), 11) / 2**53
    candidates = points.filter(uniform_hash <= (2 * sample_size + 64) / num_points)
    return candidates.orderBy(uniform_hash, "id").limit(sample_size).toArrow()


def number_clusters(members: DataFrame, min_size: int) -> DataFrame:
    """Replace each point's `group` with a `cluster`, numbered from 0 by descending total `weight`, then lowest `id`.

    Points without a group, and groups with a total weight below `min_size`, are labelled as noise.
    """
    aggregates = (
        count("*").alias("count"),
        F.sum("weight").alias("size"),
        F.min("id").alias("id"),
    )
    groups = materialize(members.groupBy("group").agg(*aggregates))
    eligible = groups.filter(isnotnull("group") & (col("size") >= min_size)).withColumn(
        "bucket", -col("size")
    )
    ranked = with_running_total(
        eligible, compute_bucket_offsets(eligible, (), lit(1)), (), ["id"], lit(1)
    )
    cluster_ids = ranked.select("group", (col("running") - 1).alias("cluster"))
    labelled = left_join_skewed(members, cluster_ids, "group", key_counts=groups)
    return labelled.fillna(NOISE_TOPIC, ["cluster"]).drop("group", "weight")
