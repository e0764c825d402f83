"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (after Li, Yu and Koudas, 2021).

1. Documents with identical shingle sets are deduplicated into one node. Nodes that provably have no match are pruned.
2. The remaining nodes are partitioned by MinHash into groups of bounded size, each stored with its union of shingles.
3. These unions form the shingle-by-group matrix. A set's rarest shingles determine its candidate groups.
4. Overlap with a group's union is an upper bound on overlap with any member. Only groups that pass it are verified.

MinHash only determines which group stores a set, so the result is exact. Large clusters of near duplicates (`crowd`)
are linked to a pivot member up front, and their groups are never compared with each other, which keeps the cost linear.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfrisk.learning.graphs import connected_components
from shelfrisk.learning.matrices import to_lists
from shelfrisk.llm.documents import id_and_text
from shelfrisk.llm.shingles import (
    link_to_group,
    select_prefix_shingles,
    meets_jaccard_threshold,
    set_digest,
    shingle_sets,
    unpack_groups,
)
from shelfrisk.llm.words import iter_chunks, odd_multipliers
from shelfrisk.operators.joins import (
    bloom_filter,
    broadcast_if_small,
    join_bloom_filter,
    left_join_lookup,
    left_join_skewed,
)
from shelfrisk.sources.workspace import materialize, release, unique_name

_MIN_HASHES = 4
_SET_OVERHEAD = 256
_GROUPS_PER_TASK = 16
_SALTS = 64


def similarity_components(
    documents: DataFrame,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    group_size: int = 256,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest id in its connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents are linked if their shingle sets have a
    Jaccard similarity of at least `threshold`, compared without rounding. A text with fewer words than a shingle
    becomes a single shingle. `group_size` is the target maximum number of sets per group, reduced for large sets.
    It affects performance only, never the result.

    `count_links` adds `n_links`, the number of other documents that each document is linked to. Pairs are still not
    materialized, but the groups within a near-duplicate cluster then have to be compared with each other.

    A text that is null or has no words has no shingles and no links. Duplicate rows each get a result, and rows that
    share an id may be connected through it. A row with a null id never connects other rows; it gets the results of a
    document with the same set, or a null component if there is none. Texts are never truncated, other columns are
    ignored, and empty input gives empty output.
    """
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < exact_threshold <= 1 or words_per_shingle < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs at least one word"
        )
    texts = id_and_text(documents)
    summaries = materialize(_count_shingles(texts, words_per_shingle))
    by_digest = summaries.dropna().groupBy("digest", "n_shingles")
    nodes = materialize(
        by_digest.agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
    )

    sets = _find_candidate_sets(texts, nodes, words_per_shingle, exact_threshold)
    clusters = _link_hot_buckets(
        sets.limit(0) if count_links else sets, exact_threshold, group_size
    )
    groups = _group_similar_sets(sets, clusters, group_size)
    release(sets)
    pairs = _find_candidate_group_pairs(groups, exact_threshold)
    edges = materialize(
        _open_groups(groups, pairs, exact_threshold).union(
            clusters.select("crowd", "node", lit(0))
        )
    )
    release(groups, pairs, clusters)

    node_results = nodes.join(connected_components(edges), "node", "left")
    output_cols = {"component_id": coalesce("component", "node", "doc_id")}
    if count_links:
        link_counts = edges.groupBy(col("b").alias("node")).agg(
            F.sum("links").alias("links")
        )
        node_results = node_results.join(link_counts, "node", "left")
        output_cols["n_links"] = coalesce(col("copies") - 1, lit(0)) + coalesce(
            "links", lit(0)
        )
    set_results = materialize(node_results.drop("n_shingles"))
    release(edges, nodes)
    return (
        left_join_skewed(summaries, set_results, "digest")
        .withColumns(output_cols)
        .select("doc_id", "n_shingles", *output_cols)
    )


def drop_near_duplicates(
    documents: DataFrame, words_per_shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest id in each component from `similarity_components`, with all its columns.

    Rows that share an id are deduplicated to the one whose text sorts first. Rows with a null id are kept,
    as are texts with no words.
    """
    components = similarity_components(documents, words_per_shingle, threshold)
    duplicate_col = unique_name("copy")
    rank_col = unique_name("rank")
    is_duplicate = col("doc_id") != col("component_id")
    duplicate_ids = materialize(
        components.filter(is_duplicate).select(col("doc_id").alias(duplicate_col))
    )
    id_window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    ranked = documents.filter(col("doc_id").isNotNull()).withColumn(
        rank_col, row_number().over(id_window)
    )
    deduplicated = (
        ranked.filter(col(rank_col) == 1)
        .drop(rank_col)
        .join(duplicate_ids, col("doc_id") == col(duplicate_col), "left_anti")
    )
    return deduplicated.union(documents.filter(col("doc_id").isNull()))


def _map_sets(
    texts: DataFrame,
    words_per_shingle: int,
    build_columns: Callable[[pa.RecordBatch, list[np.ndarray]], dict],
    schema: str,
) -> DataFrame:
    """Apply `build_columns` to each chunk of rows and their shingle sets.

    The sets are computed on demand because they are larger than the texts.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                sets = shingle_sets(batch["text"][chunk], words_per_shingle)
                digests = pa.array(map(set_digest, sets), pa.binary())
                yield pa.record_batch(
                    {"digest": digests, **build_columns(batch[chunk], sets)}
                )

    return texts.mapInArrow(map_batches, f"digest binary, {schema}")


def _to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_lists(np.concatenate(sets), [len(shingles) for shingles in sets])


def _count_shingles(texts: DataFrame, words_per_shingle: int) -> DataFrame:
    def build_count_columns(batch: pa.RecordBatch, sets: list[np.ndarray]) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
        }

    return _map_sets(
        texts,
        words_per_shingle,
        build_count_columns,
        "doc_id bigint, n_shingles bigint",
    )


def _find_candidate_sets(
    texts: DataFrame, nodes: DataFrame, words_per_shingle: int, threshold: Fraction
) -> DataFrame:
    """Materialize `node`, `copies`, `shingles`, `min_hashes` and `own_share` for every set that may have a match.

    A set cannot match if more than `1 - threshold` of its shingles are unique to it. A slice of the hash range is
    enough to prove this for most sets, so only that slice is counted. Sets that are not pruned are returned in full.
    """
    max_sampled_hash = (
        int(min(1, Fraction(5, 2) * (1 - threshold)) * (2**64 - 1)) - 2**63
    )

    def sample_shingles(_: pa.RecordBatch, sets: list[np.ndarray]) -> dict:
        return {
            "shingles": _to_list_array(
                [shingles[shingles <= max_sampled_hash] for shingles in sets]
            )
        }

    sampled = _map_sets(
        texts.select("text"),
        words_per_shingle,
        sample_shingles,
        "shingles array<bigint>",
    )
    postings = sampled.select(
        xxhash64("digest").alias("owner"), explode("shingles").alias("shingle")
    )
    owner_ranges = postings.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    unique_counts = (
        owner_ranges.filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .agg(count("*").alias("own"))
    )
    node_stats = nodes.join(
        unique_counts, xxhash64("digest") == col("owner"), "left"
    ).fillna({"own": 0})
    max_overlap = col("n_shingles") - col("own")
    eligible_nodes = node_stats.filter(
        meets_jaccard_threshold(max_overlap, col("n_shingles") + max_overlap, threshold)
    )
    unique_ratio = (col("own") / col("n_shingles")).alias("own_share")
    candidates = materialize(
        eligible_nodes.select(
            "node", "copies", col("digest").alias("wanted"), unique_ratio
        )
    )

    def build_set_columns(batch: pa.RecordBatch, sets: list[np.ndarray]) -> dict:
        multipliers = odd_multipliers(_MIN_HASHES).view(np.int64)[:, None]
        min_hashes = [
            (shingles * multipliers).min(axis=1, initial=2**63 - 1) for shingles in sets
        ]
        passthrough_cols = {
            name: batch[name] for name in ("node", "copies", "wanted", "own_share")
        }
        return {
            **passthrough_cols,
            "shingles": _to_list_array(sets),
            "min_hashes": _to_list_array(min_hashes),
        }

    candidate_texts = (
        texts.withColumnRenamed("doc_id", "node")
        .join(broadcast_if_small(candidates), "node")
        .distinct()
    )
    schema = "node bigint, copies bigint, wanted binary, own_share double"
    sets = _map_sets(
        candidate_texts,
        words_per_shingle,
        build_set_columns,
        f"{schema}, shingles array<bigint>, min_hashes array<bigint>",
    )
    result = materialize(
        sets.filter(col("digest") == col("wanted")).drop("digest", "wanted")
    )
    release(candidates)
    return result


def _link_hot_buckets(
    sets: DataFrame, threshold: Fraction, group_size: int
) -> DataFrame:
    """Materialize a mapping from `node` to its cluster id `crowd`, the id of a node it is provably connected to.

    In a MinHash bucket with more than `group_size` sets, each set is compared with a pivot: the set with the lowest
    ratio of unique shingles. Buckets are salted into task-sized parts, and the pivot is replicated to each.
    """
    bucketed = sets.withColumn("min_hash", explode("min_hashes"))
    pivot = F.min(struct("own_share", "node"))["node"].alias("node")
    buckets = bucketed.groupBy("min_hash").agg(pivot, count("*").alias("size"))
    hot_buckets = materialize(buckets.filter(col("size") > group_size))
    num_salts = ceil(col("size") / (_GROUPS_PER_TASK * group_size))
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("salt")
    pivots = sets.join(broadcast_if_small(hot_buckets), "node").withColumn(
        "pivot", struct("node", "shingles")
    )
    hot_bucket_sets = left_join_lookup(
        bucketed, hot_buckets.drop("node"), "min_hash"
    ).dropna(subset="size")
    salted = hot_bucket_sets.withColumn("salt", pmod(xxhash64("node"), num_salts))
    pivot_pairs = salted.join(
        pivots.select("min_hash", "pivot", all_salts).hint("merge"),
        ["min_hash", "salt"],
    )
    overlap = size(array_intersect("shingles", "pivot.shingles")).cast("bigint")
    matches = pivot_pairs.filter(
        meets_jaccard_threshold(
            overlap, size("shingles") + size("pivot.shingles"), threshold
        )
    )
    edges = materialize(
        matches.select(col("pivot.node").alias("a"), col("node").alias("b"))
    )
    clusters = materialize(
        connected_components(edges).select("node", col("component").alias("crowd"))
    )
    release(hot_buckets, edges)
    return clusters


def _group_similar_sets(
    sets: DataFrame, clusters: DataFrame, group_size: int
) -> DataFrame:
    """Materialize groups of similar sets, each with its `group` id, `members`, shingle `union` and `side`.

    Groups from the same cluster share a `side` and are flagged `is_tied`. Every other group has its own `side`.
    """
    bucket_key = xxhash64("crowd", when(col("crowd").isNull(), col("min_hashes")[0]))
    bucketed = sets.join(broadcast_if_small(clusters), "node", "left").withColumn(
        "family", bucket_key
    )
    num_splits = ceil(
        F.sum(size("shingles") + _SET_OVERHEAD) / (group_size * _SET_OVERHEAD)
    ).alias("parts")
    large_buckets = materialize(
        bucketed.groupBy("family").agg(num_splits).filter(col("parts") > 1)
    )
    split_id = pmod(xxhash64("node"), coalesce("parts", lit(1)))
    grouped = left_join_lookup(bucketed, large_buckets, "family").groupBy(
        "crowd", xxhash64("family", split_id).alias("group")
    )
    groups = grouped.agg(
        collect_list(struct("node", "copies", "shingles")).alias("members")
    ).select(
        "group",
        coalesce("crowd", "group").alias("side"),
        col("crowd").isNotNull().alias("is_tied"),
        "members",
        sort_array(array_distinct(flatten("members.shingles"))).alias("union"),
    )
    result = materialize(groups)
    release(large_buckets)
    return result


def _find_candidate_group_pairs(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize pairs where `other` has a different `side` and may contain a match for a set in `group`."""
    matrix = groups.select("group", "side", explode("union").alias("shingle"))
    is_shared = (F.min("side") != F.max("side")).alias("is_shared")
    shingle_counts = matrix.groupBy("shingle").agg(
        count("*").alias("holders"), is_shared
    )
    shared_counts = materialize(shingle_counts.filter("is_shared").drop("is_shared"))
    entries = sort_array(collect_list(struct("shingle", "holders"))).alias("shared")
    prefiltered = join_bloom_filter(
        matrix, col("shingle"), bloom_filter(shared_counts, col("shingle"))
    )
    with_counts = left_join_skewed(
        prefiltered,
        shared_counts,
        "shingle",
        shared_counts.withColumnRenamed("holders", "count"),
    )
    shared_by_group = with_counts.dropna(subset="holders").groupBy("group").agg(entries)

    def select_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = zip(
                unpack_groups(batch["members"]),
                _to_numpy_arrays(batch["shingle"]),
                _to_numpy_arrays(batch["holders"]),
            )
            shingles, is_probe = zip(
                *(select_prefix_shingles(*row, threshold) for row in inputs)
            )
            row_indices = np.repeat(
                np.arange(batch.num_rows), [len(prefix) for prefix in shingles]
            )
            passthrough_cols = {
                name: batch[name].take(row_indices) for name in ("group", "side")
            }
            prefix_cols = {
                "shingle": np.concatenate(shingles),
                "looks_up": np.concatenate(is_probe),
            }
            yield pa.record_batch(passthrough_cols | prefix_cols)

    group_shingles = groups.join(shared_by_group, "group").select(
        "group", "side", "members", "shared.shingle", "shared.holders"
    )
    prefixes = materialize(
        group_shingles.mapInArrow(
            select_prefixes,
            "group bigint, side bigint, shingle bigint, looks_up boolean",
        )
    )
    inverted_index = prefixes.select(
        "shingle", col("side").alias("other_side"), col("group").alias("other")
    )
    # Join against distinct sides first so that groups in the same cluster are never paired, even in intermediate rows.
    side_matches = prefixes.filter("looks_up").join(
        inverted_index.drop("other").distinct(), "shingle"
    )
    group_matches = side_matches.filter(col("side") != col("other_side")).join(
        inverted_index, ["shingle", "other_side"]
    )
    pairs = materialize(group_matches.select("group", "other").distinct())
    release(shared_counts, prefixes)
    return pairs


def _open_groups(groups: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare sets within groups and across paired groups, returning edges (`a`, `b`) with a `links` count for `b`.

    The edges give the same connected components as the full list of matching pairs.
    """
    query_groups = groups.select("group", col("members").alias("queries"))
    target_groups = groups.select(col("group").alias("other"), "union", "members")
    inter_group = pairs
    for key, other_key, group_data in (
        ("group", "other", query_groups),
        ("other", "group", target_groups),
    ):
        # Salt the join so that a group in many pairs is replicated across tasks before it fans out to each pair.
        salt = pmod(other_key, lit(_SALTS)).alias("salt")
        replicated = group_data.join(
            broadcast_if_small(pairs.select(key, salt).distinct()), key
        )
        inter_group = (
            inter_group.select("*", salt)
            .join(replicated.hint("merge"), [key, "salt"])
            .drop("salt")
        )
    unclustered = groups.filter(~col("is_tied") & (size("members") > 1))
    intra_group = unclustered.select(
        col("members").alias("queries"), "union", "members"
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                unpack_groups(batch["queries"]),
                _to_numpy_arrays(batch["union"]),
                unpack_groups(batch["members"]),
            )
            edges = np.concatenate([link_to_group(*row, threshold) for row in rows])
            yield pa.record_batch(list(edges.T), ["a", "b", "links"])

    return intra_group.union(inter_group.select(*intra_group.columns)).mapInArrow(
        build_edges, "a bigint, b bigint, links bigint"
    )


def _to_numpy_arrays(list_array: pa.ListArray) -> np.ndarray:
    return list_array.to_numpy(zero_copy_only=False)
