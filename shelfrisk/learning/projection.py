"""Dimensionality reduction by principal component analysis (PCA) of L2-normalized vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from shelfrisk.learning.matrices import (
    leading_eigenvectors,
    sum_over_batches,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from shelfrisk.sources.files import read_parquet, write_single_file


@dataclass(frozen=True)
class Projection:
    """A PCA projection. `axes` has one principal component per row, and `origin` is the projected mean."""

    axes: np.ndarray
    origin: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, vector_col: str, k: int = 5) -> "Projection":
        """Fit `k` principal components on all rows in one pass. The fit is deterministic and needs no seed."""
        size_row = df.select(size(vector_col)).first()
        if size_row is None:
            return cls(np.zeros((k, 1)), np.zeros(k))

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            # Append a column of ones so that one matrix product gives the count, sums and second moments.
            augmented = np.pad(
                normalize_rows(to_matrix(batch[0])), ((0, 0), (0, 1)), constant_values=1
            )
            return augmented.T @ augmented

        sums = sum_over_batches(
            df.select(vector_col), compute_moments, (size_row[0] + 1, size_row[0] + 1)
        )
        moments = sums / sums[-1, -1]
        mean = moments[-1, :-1]
        _, axes = leading_eigenvectors(moments[:-1, :-1] - np.outer(mean, mean), k)
        return cls(axes.T, mean @ axes)

    def coordinates(self, vector: Column | str) -> Column:
        """Project a vector onto the principal components. It need not come from the training data."""

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            # Unlike a matrix product, row-wise sums give bit-identical results for equal vectors.
            normalized = normalize_rows(to_matrix(vectors))
            return to_vectors(
                np.column_stack([(normalized * axis).sum(axis=1) for axis in self.axes])
                - self.origin
            )

        return project(vector)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the projection as Parquet with one row per component, overwriting `path`."""
        table = pa.table(
            {
                "position": np.arange(len(self.axes)),
                "axis": to_vectors(self.axes),
                "origin": self.origin,
            }
        )
        write_single_file(spark.createDataFrame(table), path, "parquet")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Projection":
        """Load a projection written by `save`."""
        table = read_parquet(spark, path).toArrow().sort_by("position")
        return cls(to_matrix(table["axis"]), table["origin"].to_numpy())


def reduce_dimensions(
    df: DataFrame, vector_col: str, k: int = 5
) -> tuple[DataFrame, Projection]:
    """Return `df` with a `k`-dimensional `coordinates` column, along with the fitted projection."""
    projection = Projection.fit(df, vector_col, k)
    return df.withColumn("coordinates", projection.coordinates(vector_col)), projection
