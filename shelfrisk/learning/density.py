"""Exact density-based clustering with a fixed radius (DBSCAN; Ester, Kriegel, Sander and Xu, 1996).

In dense data the number of neighbouring pairs grows quadratically with the number of points, so pairs
are never materialized. Instead:

1. Cluster overlapping cells independently. This identifies most points in dense areas as core points
   and groups them into components.
2. For the unassigned points only, count neighbours in every cell within range. Random grids filter out
   isolated points first; the probability of misclassifying any point is below one in a billion.
3. For core points, search for edges only in cells that contain a component with a lower label, which
   skips most work for data that is already connected. For other points, find the nearest core point.

Cells are pruned only when the triangle inequality rules out a neighbour.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from shelfrisk.learning import cells
from shelfrisk.learning.graphs import connected_components, label_components
from shelfrisk.learning.isolation import find_isolated_points
from shelfrisk.learning.matrices import (
    distance_blocks,
    may_have_neighbour,
    nearest_rows,
    squared_distances,
    to_lists,
    to_matrix,
    to_vectors,
)
from shelfrisk.learning.points import PointCloud, number_clusters
from shelfrisk.operators.joins import left_join_skewed
from shelfrisk.schemas import DEFAULT_SEED
from shelfrisk.sources.workspace import materialize, release

_OVERLAP = 2
_ROUNDING_TOLERANCE = 1e-6
_NO_COMPONENT = np.iinfo(np.int64).max


def density_cluster(
    df: DataFrame,
    id_col: str,
    vector_col: str,
    eps: float,
    min_cluster_size: int = 80,
    min_samples: int = 10,
) -> DataFrame:
    """Run DBSCAN and return each row's `cluster` label and `is_core` flag.

    A core point has at least `min_samples` points, itself included, within Euclidean distance `eps`.
    Connected core points form a cluster, and border points join the cluster of their nearest core neighbour.
    Clusters are numbered by descending size; noise and clusters below `min_cluster_size` are labelled -1.
    """
    cloud = PointCloud.of(df, id_col, col(vector_col), copies=min_samples)
    if not cloud.size:
        return df.sparkSession.createDataFrame(
            [], f"{id_col} bigint, cluster bigint, is_core boolean"
        )
    centroids, _ = cells.fit_cells(cloud, DEFAULT_SEED)
    points = _cluster_within_cells(cloud.points, centroids, eps, min_samples)
    candidates = _find_candidate_neighbours(points, eps)
    resolved = _resolve_unassigned_points(
        points, candidates, centroids, eps, min_samples
    )
    clustered = number_clusters(
        _link_across_cells(resolved, centroids, eps), min_cluster_size
    )
    release(points, candidates, resolved)
    return cloud.to_rows(clustered).select(
        col("id").alias(id_col), "cluster", "is_core"
    )


def _cluster_within_cells(
    points: DataFrame, centroids: np.ndarray, eps: float, min_samples: int
) -> DataFrame:
    """Add the nearest cell (`home`), the distance to its centroid (`offset`) and, for known core points, `component`."""

    @arrow_udf("cells array<bigint>, offset double")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        nearest, distances = nearest_rows(to_matrix(vectors), centroids, _OVERLAP)
        return pa.StructArray.from_arrays(
            [to_vectors(nearest), distances[:, 0]], ["cells", "offset"]
        )

    with_cells = materialize(
        points.withColumn("place", assign_cells("vector")).select(
            "id", "vector", "weight", "place.*"
        )
    )
    members = with_cells.select("id", "vector", explode("cells").alias("cell"))
    local_components = cells.apply_in_salted_groups(
        members,
        partial(_find_local_core_components, eps, min_samples),
        "id bigint, piece bigint",
    )
    # A point that is a core point in both of its cells connects their local components.
    edges = materialize(
        local_components.groupBy("id").agg(
            F.min("piece").alias("a"), F.max("piece").alias("b")
        )
    )
    components = connected_components(
        edges.select("a", "b").distinct()
    ).withColumnRenamed("node", "a")
    return materialize(
        with_cells.join(edges.join(components, "a"), "id", "left").select(
            "id",
            "vector",
            "weight",
            get("cells", 0).alias("home"),
            "offset",
            "component",
        )
    )


def _find_local_core_components(
    eps: float, min_samples: int, members: pa.Table
) -> pa.Table:
    """Find core points using only `members` and label each with the minimum id in its connected component."""
    vectors = to_matrix(members["vector"])
    ids = members["id"].to_numpy()
    adjacency = np.vstack(
        [block <= eps * eps for _, block in distance_blocks(vectors, vectors)]
    )
    is_core = adjacency.sum(axis=1) >= min_samples
    labels, unvisited = ids.copy(), is_core.copy()
    while unvisited.any():
        start = unvisited.argmax()
        frontier = [start]
        while len(frontier):
            labels[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.table({"id": ids[is_core], "piece": labels[is_core]})


def _find_candidate_neighbours(points: DataFrame, eps: float) -> DataFrame:
    """Return the candidate neighbours of points that have no component yet."""
    unassigned = points.filter(isnull("component"))
    non_isolated = unassigned.join(
        find_isolated_points(unassigned, eps, DEFAULT_SEED), "id", "left_anti"
    )
    return materialize(points.filter(isnotnull("component")).unionByName(non_isolated))


def _resolve_unassigned_points(
    points: DataFrame,
    candidates: DataFrame,
    centroids: np.ndarray,
    eps: float,
    min_samples: int,
) -> DataFrame:
    """Count `neighbours` for unassigned points and give each one that reaches `min_samples` its own component."""

    def count_neighbours(probes: pa.Table, members: pa.Table) -> pa.Table:
        blocks = distance_blocks(
            to_matrix(probes["vector"]), to_matrix(members["vector"])
        )
        counts = np.concatenate(
            [(block <= eps * eps).sum(axis=1) for _, block in blocks]
        )
        counts -= np.isin(probes["id"].to_numpy(), members["id"].to_numpy())
        return pa.table({"id": probes["id"], "found": counts}).filter(counts > 0)

    unassigned = points.filter(isnull("component"))
    tile_counts = _search_within_radius(
        unassigned,
        candidates,
        centroids,
        eps,
        count_neighbours,
        "id bigint, found bigint",
    )
    totals = tile_counts.groupBy("id").agg((1 + F.sum("found")).alias("neighbours"))
    component = coalesce("component", when(col("neighbours") >= min_samples, col("id")))
    return materialize(
        points.join(totals, "id", "left")
        .fillna(1, ["neighbours"])
        .withColumn("component", component)
    )


def _link_across_cells(
    points: DataFrame, centroids: np.ndarray, eps: float
) -> DataFrame:
    """Merge components across cells and return each point's `id`, `weight`, `is_core` and `group` (null for noise)."""
    is_core = isnotnull("component")
    probes = points.filter(is_core | (col("neighbours") > 1))
    schema = "a bigint, b bigint, square double, neighbour bigint"
    edges = materialize(
        _search_within_radius(
            probes,
            points.filter(is_core),
            centroids,
            eps,
            partial(_find_tile_links, eps),
            schema,
        )
    )
    border_assignments = (
        edges.filter(isnotnull("neighbour"))
        .groupBy(col("a").alias("id"))
        .agg(min_by("b", struct("square", "neighbour")).alias("adopted"))
    )
    members = points.join(border_assignments, "id", "left").select(
        "id",
        "weight",
        is_core.alias("is_core"),
        coalesce("component", "adopted").alias("node"),
    )
    labelled = left_join_skewed(
        members, connected_components(edges.filter(isnull("neighbour"))), "node"
    )
    return materialize(
        labelled.select(
            "id", "weight", "is_core", coalesce("component", "node").alias("group")
        )
    )


def _find_tile_links(eps: float, probes: pa.Table, cores: pa.Table) -> pa.Table:
    """Return a tile's edges (`a`, `b`) between components and from border points to components.

    For a border point `a`, `neighbour` is its nearest core point and `b` is that point's component.
    """
    is_core = probes["component"].is_valid().to_numpy()
    probe_labels = probes["component"].fill_null(0).to_numpy()
    core_labels = cores["component"].to_numpy()
    nearest = np.empty(len(probes), np.int64)
    sq_distances = np.empty(len(probes))
    a = b = np.empty(0, np.int64)
    for rows, block in distance_blocks(
        to_matrix(probes["vector"]), to_matrix(cores["vector"])
    ):
        nearest[rows], sq_distances[rows] = block.argmin(axis=1), block.min(axis=1)
        probe_idx, core_idx = np.nonzero(
            (block <= eps * eps)
            & is_core[rows, None]
            & (probe_labels[rows, None] > core_labels)
        )
        a, b = label_components(
            np.append(a, probe_labels[rows][probe_idx]),
            np.append(b, core_labels[core_idx]),
        )
    neighbours = cores["id"].take(nearest)
    border_edges = pa.table(
        {
            "a": probes["id"],
            "b": core_labels[nearest],
            "square": sq_distances,
            "neighbour": neighbours,
        }
    )
    core_edges = pa.table({"a": a, "b": b})
    return pa.concat_tables(
        [border_edges.filter(~is_core & (sq_distances <= eps * eps)), core_edges],
        promote_options="default",
    )


def _search_within_radius(
    probes: DataFrame,
    points: DataFrame,
    centroids: np.ndarray,
    eps: float,
    tile_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `tile_func` to tiles that pair each probe with every point within `eps`.

    A probe that has a component only needs to be paired with points that have a lower component label.
    A cell's core and non-core points form separate *regions*, because core points lie much closer to
    the centroid.
    """
    flagged_points = points.withColumn("is_dense", isnotnull("component"))
    regions = (
        flagged_points.groupBy("is_dense", "home")
        .agg(
            count("*").alias("size"),
            F.max("offset").alias("radius"),
            F.min("component").alias("lowest"),
        )
        .toArrow()
        .sort_by([("is_dense", "ascending"), ("home", "ascending")])
    )
    if not regions.num_rows:
        return probes.sparkSession.createDataFrame([], schema)
    cumulative_sizes = np.cumsum(regions["size"].to_numpy())
    packs = cumulative_sizes // cells.rows_per_pack(points, cumulative_sizes[-1])
    pack_ids, pack_starts = np.unique(packs, return_index=True)
    region_centroids = centroids[regions["home"].to_numpy()]
    radii = regions["radius"].to_numpy()
    min_labels = regions["lowest"].fill_null(0).to_numpy()
    search_radius = eps + _ROUNDING_TOLERANCE

    @arrow_udf("array<bigint>")
    def find_candidate_packs(
        vectors: pa.Array, cell_ids: pa.Array, offsets: pa.Array, components: pa.Array
    ) -> pa.Array:
        probe_cells = cell_ids.to_numpy()
        probe_offsets = offsets.to_numpy()
        probe_labels = components.fill_null(_NO_COMPONENT).to_numpy()
        pack_lists = []
        for rows, sq_distances in distance_blocks(to_matrix(vectors), region_centroids):
            centroid_distances = np.sqrt(
                squared_distances(centroids[probe_cells[rows]], region_centroids)
            )
            within_radius_bound = sq_distances <= (radii + search_radius) ** 2
            within_bisector_bound = (
                sq_distances - probe_offsets[rows, None] ** 2
                <= 2 * search_radius * centroid_distances + _ROUNDING_TOLERANCE
            )
            is_candidate = np.logical_or.reduceat(
                within_radius_bound
                & within_bisector_bound
                & (probe_labels[rows, None] > min_labels),
                pack_starts,
                1,
            )
            pack_lists.append(
                to_lists(
                    pack_ids[np.nonzero(is_candidate)[1]], is_candidate.sum(axis=1)
                )
            )
        return pa.concat_arrays(pack_lists)

    def prefilter_and_apply(tile_probes: pa.Table, tile_points: pa.Table) -> pa.Table:
        is_candidate = may_have_neighbour(
            to_matrix(tile_probes["vector"]), to_matrix(tile_points["vector"]), eps
        )
        return (
            tile_func(tile_probes.filter(is_candidate), tile_points)
            if is_candidate.any()
            else pa.table({})
        )

    payload_cols = ("id", "vector", "component")
    candidate_packs = find_candidate_packs("vector", "home", "offset", "component")
    routed_probes = materialize(
        probes.select(*payload_cols, candidate_packs.alias("packs"))
    )
    pack_lookup = probes.sparkSession.createDataFrame(
        regions.select(["is_dense", "home"]).append_column("pack", [packs])
    )
    return cells.compare_in_tiles(
        routed_probes.select(*payload_cols, explode("packs").alias("pack")),
        flagged_points.join(broadcast(pack_lookup), ["is_dense", "home"]).select(
            *payload_cols, "pack"
        ),
        prefilter_and_apply,
        schema,
    )
