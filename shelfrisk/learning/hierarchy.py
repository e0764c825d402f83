"""Hierarchical density-based clustering (HDBSCAN; Campello, Moulavi and Sander, 2013).

The *level* of an edge is the mutual reachability distance of its endpoints: the maximum of their distance
and their two core distances. The hierarchy describes how connected components merge as the level increases.

1. A sparse graph approximates the complete graph: k-nearest-neighbour edges, plus long-range edges through
   sampled landmarks, which determine the level at which distant clusters merge. If the graph exceeds one band,
   each task sparsifies its edges to a spanning forest, which preserves connectivity at every level.
2. Joins contract the graph into *fragments*. A fragment below the minimum cluster size can merge along its
   minimum edge without changing the hierarchy, provided each point records the level at which it merged.
   In a large graph, most points merge in the task that lists their neighbours, before any edge is shuffled.
3. The merge tree over the fragments is condensed bottom-up, in *bands* of the lowest-level remaining edges.
   Points and unfinished branches stay in DataFrames; only a band's edges and a few aggregates per node are
   collected to the driver. Larger inputs add bands but never coarsen the hierarchy.
"""

from collections.abc import Iterator
from dataclasses import astuple
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    struct,
    when,
)

from shelfrisk.learning.graphs import (
    symmetrize_edges,
    connected_components,
    contract_edges,
    label_components,
    spanning_forest,
)
from shelfrisk.learning.matrices import distance_blocks, to_lists, to_matrix
from shelfrisk.learning.merge_tree import Branch, MergeTree
from shelfrisk.learning.neighbours import nearest_points
from shelfrisk.learning.points import PointCloud, number_clusters, sample_points
from shelfrisk.operators.joins import left_join_lookup
from shelfrisk.schemas import DEFAULT_SEED, NOISE_TOPIC
from shelfrisk.sources.workspace import materialize, release, row_count

LANDMARKS = 2_048
BAND_EDGES = 250_000
# Approximate number of edges a task reduces to a spanning forest at a time.
FOREST_EDGES = 1_000_000

_GRAPH_NEIGHBOURS = 16
# Lower bound on levels: duplicate vectors are at distance 0, which would give infinite density.
_LOWEST_LEVEL = 1e-9
# Points in a tree node are aggregated into logarithmic level bins with this base.
_LEVEL_STEP = 1.2
# A band's cost scales with its fragment count, which is about this many times higher for sparsified edges.
_THINNING = 8
# Multiplicative tolerance for floating-point error between two computations of the same distance.
_ROUNDING = 1.0001
_SETTLED = (
    "id bigint, weight bigint, level double, fragment bigint, is_open boolean, "
    "edges array<struct<b: bigint, level: double, b_fragment: bigint, a_may_follow: boolean, b_may_follow: boolean>>"
)
_BRANCHES = "fragment bigint, size bigint, mass double, stability_below double"


def hierarchical_cluster(
    df: DataFrame,
    id_col: str,
    vector_col: str,
    min_cluster_size: int = 80,
    min_samples: int = 10,
    seed: int = DEFAULT_SEED,
    recall: float = 0.85,
) -> DataFrame:
    """Assign each row a `cluster` label, numbered by descending cluster size, or -1 for noise.

    A point's core distance is the distance to its `min_samples`-th nearest neighbour, counting itself.
    The most stable clusters are selected; the whole dataset is never selected as a single cluster.
    The neighbour search is widened until its measured recall reaches `recall`.
    """
    num_neighbours = max(_GRAPH_NEIGHBOURS, min_samples)
    cloud = PointCloud.of(df, id_col, col(vector_col), copies=num_neighbours)
    if cloud.weight < max(2 * min_cluster_size, min_samples):
        return df.select(
            col(id_col).cast("bigint"), lit(NOISE_TOPIC).cast("bigint").alias("cluster")
        )

    core_distance = greatest(
        get("nearest.distance", min_samples - 1).cast("double"), lit(_LOWEST_LEVEL)
    )
    points = nearest_points(cloud, num_neighbours, seed, recall).withColumn(
        "level", core_distance
    )
    is_thinned = cloud.size * num_neighbours > BAND_EDGES
    points = materialize(
        _assign_initial_fragments(points, num_neighbours, min_cluster_size)
        if is_thinned
        else points
    )
    landmarks = sample_points(
        points.drop("nearest", "edges"), cloud.size, LANDMARKS, seed
    )
    landmark_edges = _landmark_edges(cloud, points.select("id", "level"), landmarks)
    if is_thinned:
        members = points.drop("is_open", "edges")
        edges = _fragment_edges(points, landmarks, landmark_edges)
    else:
        members = points.withColumn("fragment", col("id"))
        edges = _neighbour_edges(points).unionByName(landmark_edges)
    members, edges = _grow_fragments(
        members, materialize(edges), min_cluster_size, is_thinned
    )
    release(points)
    clustered = number_clusters(
        _choose_groups(members, edges, min_cluster_size), min_cluster_size
    )
    return cloud.to_rows(clustered).select(col("id").alias(id_col), "cluster")


def _neighbour_edges(points: DataFrame) -> DataFrame:
    neighbours = points.select(
        col("id").alias("a"), col("level").alias("own_level"), inline("nearest")
    )
    return (
        neighbours.filter(col("a") != col("id"))
        .join(points.select("id", "level"), "id")
        .select(
            "a",
            col("id").alias("b"),
            greatest("own_level", "level", "distance").alias("level"),
        )
    )


def _assign_initial_fragments(
    points: DataFrame, num_neighbours: int, fragment_size: int
) -> DataFrame:
    """Assign each point an initial `fragment` and replace `nearest` with a pruned list of `edges`.

    An edge's level is at least the core distance of either endpoint, so a task can merge a point locally along an
    edge at that point's core distance. `is_open` marks points that have yet to merge along an edge; each fragment
    has at most one. An edge to a point in another chunk has a null `b_fragment`, and its `level` is a lower bound.
    """
    assign_fragments = partial(_assign_batch_fragments, fragment_size)
    chunk_size = max(1, FOREST_EDGES // num_neighbours)
    return points.mapInArrow(
        lambda batches: map(assign_fragments, _runs(batches, chunk_size)), _SETTLED
    )


def _assign_batch_fragments(fragment_size: int, run: pa.Table) -> pa.RecordBatch:
    run = run.sort_by("id")
    ids, weights, core_distances = (
        run[name].to_numpy() for name in ("id", "weight", "level")
    )
    adjacency = pc.list_flatten(run["nearest"])
    distances, neighbour_ids = (
        pc.struct_field(adjacency, name).to_numpy() for name in ("distance", "id")
    )
    a = np.repeat(
        np.arange(len(ids), dtype=np.int32),
        pc.list_value_length(run["nearest"]).to_numpy(),
    )
    b = np.searchsorted(ids[:-1], neighbour_ids).astype(np.int32)
    is_external = ids[b] != neighbour_ids
    b[is_external] = a[is_external]
    levels = np.maximum(np.maximum(core_distances[a], core_distances[b]), distances)
    mask = is_external | spanning_forest(a, b, levels, len(ids))
    a, b, neighbour_ids, levels, is_external = (
        column[mask] for column in (a, b, neighbour_ids, levels, is_external)
    )

    is_open = weights < fragment_size
    fragments = np.arange(len(ids))
    a_candidates, b_candidates = _flag_min_edge_candidates(
        ids, a, b, neighbour_ids, levels, is_external
    )
    can_merge = is_open & (
        np.bincount(a[a_candidates & is_external], minlength=len(ids)) == 0
    )
    a_merges, b_merges = (
        flags & can_merge[end] & (levels == core_distances[end])
        for flags, end in ((a_candidates, a), (b_candidates, b))
    )
    nodes, roots = label_components(a[a_merges | b_merges], b[a_merges | b_merges])
    is_open[a[a_merges]], is_open[b[b_merges]], fragments[nodes] = False, False, roots
    edges = {
        "b": neighbour_ids,
        "level": levels,
        "b_fragment": pa.array(ids[fragments[b]], mask=is_external),
        "a_may_follow": a_candidates & is_open[a],
        "b_may_follow": b_candidates & is_open[b],
    }

    # The minimum edge from a fragment to a point stays minimal regardless of that point's core distance.
    min_indices = _argmin_by_key(
        np.unique(neighbour_ids, return_inverse=True)[1] * len(ids) + fragments[a],
        levels,
        a,
    )
    mask = edges["a_may_follow"] | edges["b_may_follow"]
    mask[min_indices] |= (is_external | (fragments[a] != fragments[b]))[min_indices]
    adjacency = to_lists(
        pa.record_batch(edges).filter(mask).to_struct_array(),
        np.bincount(a[mask], minlength=len(ids)),
    )
    columns = {
        "id": ids,
        "weight": weights,
        "level": core_distances,
        "fragment": ids[fragments],
        "is_open": is_open,
    }
    return pa.record_batch({**columns, "edges": adjacency})


def _flag_min_edge_candidates(
    ids: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    neighbour_ids: np.ndarray,
    levels: np.ndarray,
    is_external: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the edges that could be the minimum edge of endpoint `a` and of endpoint `b`.

    An edge qualifies if the endpoint has no lower-level edge within the chunk. Ties are broken by lowest neighbour id.
    """
    endpoints = np.concatenate([a, b])
    is_internal = np.tile(~is_external, 2)
    ranks = np.lexsort(
        (np.concatenate([neighbour_ids, ids[a]]), np.tile(levels, 2))
    ).argsort()
    min_ranks = np.full(len(ids), len(ranks))
    np.minimum.at(min_ranks, endpoints[is_internal], ranks[is_internal])
    a_candidates, b_candidates = np.split(ranks <= min_ranks[endpoints], 2)
    return a_candidates, b_candidates & ~is_external


def _argmin_by_key(
    keys: np.ndarray, levels: np.ndarray, tiebreakers: np.ndarray
) -> np.ndarray:
    """Return the index of the minimum level for each key, breaking ties by the lowest `tiebreakers` value."""
    order = np.lexsort((tiebreakers, levels, keys))
    return order[np.unique(keys[order], return_index=True)[1]]


def _fragment_edges(
    points: DataFrame, landmarks: pa.Table, landmark_edges: DataFrame
) -> DataFrame:
    """Reduce neighbour and landmark edges to a sparse fragment graph with the same connectivity at every level.

    `points` is the output of `_assign_initial_fragments`. Edges with a non-null `target` are merge candidates
    for the open point of fragment `a`; `target` is the endpoint in fragment `b`.
    """

    def endpoint_columns(endpoint: str) -> tuple[Column, ...]:
        aliases = {
            "id": endpoint,
            "fragment": f"{endpoint}_fragment",
            "is_open": f"{endpoint}_may_follow",
        }
        return tuple(col(name).alias(alias) for name, alias in aliases.items())

    knn_edges = points.select(
        col("id").alias("a"), col("fragment").alias("a_fragment"), inline("edges")
    )
    external_edges = knn_edges.filter(isnull("b_fragment")).drop(
        "b_fragment", "b_may_follow"
    )
    landmark_edges = landmark_edges.join(
        broadcast(
            points.sparkSession.createDataFrame(landmarks).select(
                *endpoint_columns("a")
            )
        ),
        "a",
    )
    resolved_edges = (
        external_edges.unionByName(landmark_edges)
        .join(points.select(*endpoint_columns("b"), col("level").alias("b_level")), "b")
        .withColumn("level", greatest("level", "b_level"))
    )
    edges = knn_edges.filter(isnotnull("b_fragment")).unionByName(
        resolved_edges.drop("b_level")
    )
    chunk_size = FOREST_EDGES // 2
    schema = "a bigint, b bigint, level double, target bigint"
    return edges.mapInArrow(
        lambda batches: map(_reduce_fragment_edges, _runs(batches, chunk_size)), schema
    )


def _reduce_fragment_edges(run: pa.Table) -> pa.RecordBatch:
    """Reduce a chunk of edges to a spanning forest of its fragments, followed by each open point's minimum edge."""

    def concat_columns(first: str, second: str) -> np.ndarray:
        return np.concatenate([run[first].to_numpy(), run[second].to_numpy()])

    forest = np.flatnonzero(
        _spanning_forest_mask(
            *(run[name].to_numpy() for name in ("a_fragment", "b_fragment", "level"))
        )
    )
    a = concat_columns("a_fragment", "b_fragment")
    b = concat_columns("b_fragment", "a_fragment")
    levels = concat_columns("level", "level")
    targets = concat_columns("b", "a")
    candidates = np.flatnonzero(concat_columns("a_may_follow", "b_may_follow"))
    selected = np.concatenate(
        [
            forest,
            candidates[
                _argmin_by_key(a[candidates], levels[candidates], targets[candidates])
            ],
        ]
    )
    targets = pa.array(targets[selected], mask=np.arange(len(selected)) < len(forest))
    return pa.record_batch(
        {
            "a": a[selected],
            "b": b[selected],
            "level": levels[selected],
            "target": targets,
        }
    )


def _spanning_forest_mask(
    a: np.ndarray, b: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    return spanning_forest(
        *endpoints.astype(np.int32).reshape(2, -1), levels, len(nodes)
    )


def _runs(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Combine consecutive batches into chunks of at least `rows` rows. The last chunk may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce each chunk of edges to a spanning forest."""
    chunk_size = FOREST_EDGES // 2

    def sparsify(run: pa.Table) -> pa.RecordBatch:
        a, b, levels = (run[name].to_numpy() for name in ("a", "b", "level"))
        in_forest = _spanning_forest_mask(a, b, levels)
        return pa.record_batch(
            {"a": a[in_forest], "b": b[in_forest], "level": levels[in_forest]}
        )

    return edges.mapInArrow(
        lambda batches: map(sparsify, _runs(batches, chunk_size)),
        "a bigint, b bigint, level double",
    )


def _landmark_edges(
    cloud: PointCloud, levels: DataFrame, landmarks: pa.Table
) -> DataFrame:
    """Build sparse edges that connect points at the same levels as edges from every landmark `a` to every point.

    Each point is linked to its nearest landmark by mutual reachability. Its edge to any other landmark is treated
    as an edge between the two landmarks, and each task keeps only a minimum spanning tree of those edges.

    A point's core distance matters only if a landmark lies within it. There are only a few such points per landmark
    regardless of table size, so their core distances are joined in as a lookup, which avoids shuffling the vectors.
    """
    landmark_ids = landmarks["id"].to_numpy()
    sq_levels = landmarks["level"].to_numpy() ** 2
    points = cloud.points.select("id", "vector")
    sample = points.join(
        broadcast(points.sparkSession.createDataFrame(landmarks.select(["id"]))), "id"
    ).toArrow()
    landmark_vectors = to_matrix(
        sample["vector"].take(pc.index_in(landmarks["id"], sample["id"]))
    )

    def compute_landmark_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = distance_blocks(to_matrix(batch["vector"]), landmark_vectors)
            sq_dists = np.concatenate(
                [
                    np.maximum(block, sq_levels, out=block).min(axis=1)
                    for _, block in blocks
                ]
            )
            yield pa.record_batch({"id": batch["id"], "to_landmark": np.sqrt(sq_dists)})

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = np.full((len(landmark_ids), len(landmark_ids)), np.inf)
        for batch in batches:
            point_ids = batch["id"].to_numpy()
            core_distances = batch["level"].to_numpy()
            for rows, sq_dists in distance_blocks(
                to_matrix(batch["vector"]), landmark_vectors
            ):
                np.maximum(sq_dists, sq_levels, out=sq_dists)
                np.maximum(sq_dists, core_distances[rows, None] ** 2, out=sq_dists)
                nearest = sq_dists.argmin(axis=1)
                for landmark, point_costs in zip(nearest, sq_dists):
                    np.minimum(costs[landmark], point_costs, out=costs[landmark])
                yield pa.record_batch(
                    {
                        "a": landmark_ids[nearest],
                        "b": point_ids[rows],
                        "level": np.sqrt(sq_dists.min(axis=1)),
                    }
                )
        if np.isfinite(costs[:, 0]).any():
            parents, sq_dists = _dense_spanning_tree(np.minimum(costs, costs.T))
            yield pa.record_batch(
                {
                    "a": landmark_ids[1:],
                    "b": landmark_ids[parents[1:]],
                    "level": np.sqrt(sq_dists[1:]),
                }
            )

    distances = points.mapInArrow(
        compute_landmark_distances, "id bigint, to_landmark double"
    ).join(levels, "id")
    level_lookup = materialize(
        distances.filter(col("to_landmark") < col("level") * _ROUNDING).select(
            "id", "level"
        )
    )
    with_levels = left_join_lookup(points, level_lookup, "id").fillna(0.0, ["level"])
    return with_levels.mapInArrow(
        build_edges, "a bigint, b bigint, level double"
    ).filter(col("a") != col("b"))


def _dense_spanning_tree(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run Prim's algorithm and return each node's parent and edge cost. Entry 0 is the root and should be ignored."""
    parents = np.zeros(len(costs), np.int64)
    min_costs = costs[0].copy()
    unvisited = np.arange(len(costs)) > 0
    for _ in range(len(costs) - 1):
        node = np.where(unvisited, min_costs, np.inf).argmin()
        unvisited[node] = False
        improved = unvisited & (costs[node] < min_costs)
        parents[improved], min_costs[improved] = node, costs[node, improved]
    return parents, min_costs


def _contract_fragment_edges(
    edges: DataFrame, mapping: DataFrame, is_thinned: bool = False
) -> DataFrame:
    """Contract `edges` by `mapping`, materialize the minimum edge per fragment pair, and release the input edges."""
    min_edges = (
        contract_edges(edges, mapping)
        .groupBy("a", "b")
        .agg(F.min("level").alias("level"))
    )
    min_edges = materialize(_sparsify_edges(min_edges) if is_thinned else min_edges)
    release(edges)
    return min_edges


def _grow_fragments(
    members: DataFrame, edges: DataFrame, fragment_size: int, is_thinned: bool
) -> tuple[DataFrame, DataFrame]:
    """Merge small fragments and return the updated points and the minimum edges between fragments.

    In each iteration, every fragment with weight below `fragment_size` merges along its minimum edge, which at least
    doubles the minimum weight. This is only an optimization, so it stops early once the edges fit into one band.
    In a sparsified graph, only the open points still need the first iteration.
    """
    weights = members.select("fragment", "weight")
    for iteration in range(fragment_size.bit_length()):
        if is_thinned and iteration == 0:
            candidates = edges.filter(isnotnull("target"))
            min_edges = candidates.groupBy("a").agg(
                F.min(struct("level", "target", "b")).alias("edge")
            )
        else:
            small_fragments = weights.filter(col("weight") < fragment_size).select(
                col("fragment").alias("a")
            )
            min_edges = (
                symmetrize_edges(edges)
                .groupBy("a")
                .agg(F.min(struct("level", "b")).alias("edge"))
            )
            min_edges = min_edges.join(small_fragments, "a", "left_semi")
        merge_edges = materialize(min_edges.select("a", "edge.level", "edge.b"))
        merge_levels = merge_edges.select(
            col("a").alias("node"), col("level").alias("lift")
        )
        mapping = materialize(
            connected_components(merge_edges).join(merge_levels, "node", "left")
        )
        merged = left_join_lookup(
            members, mapping.withColumnRenamed("node", "fragment"), "fragment"
        ).select(
            "id",
            "weight",
            greatest("level", "lift").alias("level"),
            coalesce("component", "fragment").alias("fragment"),
        )
        previous = members
        members = materialize(merged)
        edges = _contract_fragment_edges(edges, mapping, is_thinned)
        release(previous, merge_edges, mapping)
        if row_count(edges) * (_THINNING if is_thinned else 1) <= BAND_EDGES:
            break
        weights = members.groupBy("fragment").agg(F.sum("weight").alias("weight"))
    return members, edges


def _choose_groups(
    members: DataFrame, edges: DataFrame, min_cluster_size: int
) -> DataFrame:
    """Select clusters band by band and return each point's `id`, `weight` and `group` (null for noise).

    A point's `level` is set to null once it has been aggregated into a branch. A cluster selected in a later
    band overrides the assignments of its descendant clusters.
    """
    materialized = [members]
    members = members.withColumn("group", lit(None).cast("bigint"))
    branches = members.sparkSession.createDataFrame([], _BRANCHES).limit(0)
    for band in count():
        band_edges = (
            edges.select("a", "b", "level")
            .orderBy("level", "a", "b")
            .limit(BAND_EDGES)
            .toArrow()
        )
        if not band_edges.num_rows:
            break
        tree = MergeTree.of(*(column.to_numpy() for column in band_edges.columns))
        members, branches, mapping = _merge_level_band(
            members, branches, tree, band, min_cluster_size
        )
        if band_edges.num_rows < BAND_EDGES:
            break
        members = materialize(members)
        branches = materialize(branches)
        edges = _contract_fragment_edges(edges, mapping)
        release(*materialized)
        materialized = [members, branches]
    release(edges)
    return members.select("id", "weight", "group")


def _merge_level_band(
    members: DataFrame,
    branches: DataFrame,
    tree: MergeTree,
    band: int,
    min_cluster_size: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply one band's merges and return the updated points, unfinished branches and fragment-to-successor mapping."""
    spark = members.sparkSession
    is_root = np.isinf(tree.tops)

    @arrow_udf("node bigint, arrives boolean")
    def locate(fragments: pa.Array, levels: pa.Array) -> pa.Array:
        nodes = tree.locate(fragments.to_numpy(), levels.fill_null(0).to_numpy())
        joins_in_band = (
            (nodes >= 0)
            & ~is_root[nodes]
            & levels.is_valid().to_numpy(zero_copy_only=False)
        )
        return pa.StructArray.from_arrays([nodes, joins_in_band], ["node", "arrives"])

    located = members.withColumn("place", locate("fragment", "level")).select(
        *members.columns, "place.*"
    )
    level_bin = when(col("arrives"), floor(log(_LEVEL_STEP, "level"))).alias("step")
    point_bins = located.groupBy("node", level_bin).agg(
        (F.sum(col("weight") / col("level")) / F.sum("weight")).alias("density"),
        F.sum("weight").alias("weight"),
    )
    successors = pa.table(
        {"node": tree.fragments, "component": tree.successors[: len(tree.fragments)]}
    )
    mapping = broadcast(spark.createDataFrame(successors))
    join_condition = col("fragment") == col("node")
    clusters, unfinished = tree.condense(
        {
            fragment: Branch(*stats)
            for fragment, *stats in branches.join(
                mapping, join_condition, "left_semi"
            ).collect()
        },
        [
            (node, density, weight)
            for node, level_bin, density, weight in point_bins.collect()
            if level_bin is not None
        ],
        min_cluster_size,
    )

    nodes = range(len(tree.parents))
    cluster_ids = pa.array([clusters.get(node) for node in nodes], pa.int64())
    node_lookup = pa.table(
        {"node": pa.array(nodes), "successor": tree.successors, "chosen": cluster_ids}
    )
    updated_members = located.join(
        broadcast(spark.createDataFrame(node_lookup)), "node", "left"
    ).select(
        "id",
        "weight",
        when(~col("arrives"), col("level")).alias("level"),
        coalesce("successor", "fragment").alias("fragment"),
        coalesce(col("chosen") + (band << 32), "group").alias("group"),
    )
    root_branches = spark.createDataFrame(
        [(fragment, *astuple(branch)) for fragment, branch in unfinished.items()],
        _BRANCHES,
    )
    return (
        updated_members,
        branches.join(mapping, join_condition, "left_anti").union(root_branches),
        mapping,
    )
