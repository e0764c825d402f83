"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two strings within edit distance `k` become equal when up to `k` characters are deleted from each (Bocek, Hunt and
Stiller, 2007). Candidate pairs come from a join on the hashes of these deletion variants, and are then verified by
edit distance. Only built-in Spark functions are used.

Generating a variant per character would produce many times the size of the corpus. A single edit changes only one
span of a line, so lines are first pruned to the short spans whose prefix and suffix match another line's, and only
those spans generate variants. This pruning loses no matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    left,
    levenshtein,
    lit,
    overlay,
    posexplode,
    right,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from shelfrisk.functions.nested import digest, let
from shelfrisk.llm.documents import document_key, id_and_text, join_findings
from shelfrisk.operators.joins import (
    bloom_filter,
    broadcast_if_small,
    join_bloom_filter,
    left_join_lookup,
)
from shelfrisk.sources.workspace import materialize, release

_MAX_SHORT_SPAN_LENGTH = 32
_FAN_OUT = 32


def find_repeated_lines(
    documents: DataFrame, max_edits: int = 1, min_chars: int = 16
) -> DataFrame:
    """Return the `document` key, zero-based `line_no` and `is_exact` flag of each line that duplicates an earlier one.

    Text is split on line feeds, and lines are trimmed of spaces, tabs and carriage returns before comparison. Two
    lines of at least `min_chars` characters are duplicates if their Levenshtein distance is at most `max_edits`.
    Shorter lines must match exactly, as one character can change their meaning. Lines are ordered by `doc_id`, then by
    line number; an earlier line counts as a match even if it is a duplicate itself.

    The cost is linear in the text size for `max_edits` of 0 or 1. Above that, lines cannot be pruned and each has
    `length ** max_edits` variants, which is practical only for corpora of short lines.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    lines = _explode_lines(documents)
    is_long = F.length("line") >= min_chars
    occurrences = materialize(
        lines.select(
            "digest", "place", when(is_long, _half_line_hashes()).alias("half_keys")
        )
    )
    by_line = occurrences.groupBy("digest")
    line_stats = materialize(
        by_line.agg(
            F.min("place").alias("first"),
            count("*").alias("uses"),
            _any_value("half_keys"),
        )
    )

    if max_edits == 1:
        spans = _find_candidate_spans(lines, line_stats)
    else:
        distinct_lines = _distinct_lines(lines.filter(is_long & lit(max_edits > 0)))
        spans = materialize(distinct_lines.withColumn("context", lit(0)))
    near_duplicates = _find_near_duplicate_lines(spans, max_edits).withColumn(
        "is_near", lit(True)
    )
    flagged_lines = line_stats.join(near_duplicates, "digest", "left").filter(
        (col("uses") > 1) | col("is_near")
    )
    duplicate_lookup = materialize(flagged_lines.select("digest", "first", "is_near"))
    release(line_stats, spans)

    is_exact = col("place") != col("first")
    duplicates = left_join_lookup(occurrences, duplicate_lookup, "digest").filter(
        is_exact | col("is_near")
    )
    result = materialize(duplicates.select("place.*", is_exact.alias("is_exact")))
    release(occurrences, duplicate_lookup)
    return result


def dedup_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_chars: int = 16,
    count_col: str = "lines_removed",
) -> DataFrame:
    """Remove the lines found by `find_repeated_lines` from each `text`, and add the number removed as `count_col`.

    Every row is kept, even if all its lines are removed. Blank lines are never duplicates, and null and empty texts are
    unchanged. Rows with the same id and text are treated as one document and get the same result. Null ids sort first,
    and different texts with the same id are ordered by hash. Lines may be of any length, and empty input gives empty
    output. An existing `count_col` column is overwritten, and all other columns are preserved.
    """
    duplicates = find_repeated_lines(documents, max_edits, min_chars)
    joined, findings_col = join_findings(
        documents,
        duplicates.groupBy("document").agg(collect_set("line_no").alias("numbers")),
    )
    removed_indices = col(findings_col)["numbers"]

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(
            transform(retained_indices, lambda index: get(lines, index)), "\n"
        )

    text = when(removed_indices.isNull(), col("text")).otherwise(
        let(split("text", "\n"), rebuild_text)
    )
    return joined.withColumns(
        {"text": text, count_col: coalesce(array_size(removed_indices), lit(0))}
    ).drop(findings_col)


def _any_value(col_name: str) -> Column:
    return any_value(col_name).alias(col_name)


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with its `length`, `digest` and position in the corpus (`place`)."""
    keyed = id_and_text(documents).select(document_key().alias("document"), "text")
    lines = keyed.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    position = struct("document", "line_no").alias("place")
    trimmed = lines.select(position, btrim("line", lit(" \t\r")).alias("line"))
    return trimmed.filter(col("line") != "").withColumns(
        {"digest": digest("line"), "length": F.length("line")}
    )


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by digest, keeping the earliest `place` and using the full line as the span (`stretch`)."""
    return lines.groupBy("digest").agg(
        any_value("line").alias("stretch"), F.min("place").alias("place")
    )


def _half_line_hashes() -> Column:
    """Hash both halves of a line into blocking keys, for matching lines of equal length or one character shorter.

    A single edit leaves one half intact, so two lines at edit distance 1 always share a key.
    """
    keys = []
    for length_diff in (0, 1):
        length = col("length") - length_diff
        half = shiftright(length, 1)
        keys += [
            xxhash64(length, left("line", half)),
            xxhash64(-length, right("line", length - half)),
        ]
    return array(*keys)


def _find_candidate_spans(lines: DataFrame, line_stats: DataFrame) -> DataFrame:
    """Materialize the short spans of distinct lines whose `context` (prefix and suffix hash) matches another line's."""
    blocking_keys = line_stats.select("digest", explode("half_keys").alias("key"))
    shared_keys = materialize(
        blocking_keys.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    candidates = materialize(
        blocking_keys.join(broadcast_if_small(shared_keys), "key", "left_semi")
        .select("digest")
        .distinct()
    )
    # Deduplicate before the exact join so that very frequent lines cannot skew it.
    bloom_key = xxhash64("digest")
    prefiltered = _distinct_lines(
        join_bloom_filter(lines, bloom_key, bloom_filter(candidates, bloom_key))
    )
    candidate_lines = prefiltered.join(candidates, "digest")
    # `surplus` is 1 when the line is treated as the side of a pair that has one extra character.
    full_spans = candidate_lines.select(
        "*", lit(0).alias("context"), explode(array(lit(0), lit(1))).alias("surplus")
    )
    spans = _refine_candidate_spans(full_spans)
    release(shared_keys, candidates)
    while not spans.filter(
        F.length("stretch") - col("surplus") > _MAX_SHORT_SPAN_LENGTH
    ).isEmpty():
        previous_spans = spans
        spans = _refine_candidate_spans(spans)
        release(previous_spans)
    return spans


def _refine_candidate_spans(spans: DataFrame) -> DataFrame:
    """Split spans into subspans, and materialize those whose prefix and suffix match another line's."""
    length = (F.length("stretch") - col("surplus")).cast("bigint")
    width = greatest(lit(_MAX_SHORT_SPAN_LENGTH), ceil(col("length") / _FAN_OUT))
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), width)
    exploded = spans.withColumn("length", length).withColumn("start", explode(starts))
    start = col("start").cast("int")
    end = (col("start") + width + col("surplus")).cast("int")
    context = xxhash64(
        "context", "length", left("stretch", start), substr("stretch", end + 1)
    )
    substring = substr("stretch", start + 1, end - start)
    subspans = materialize(
        exploded.select(
            "digest",
            "place",
            "surplus",
            context.alias("context"),
            substring.alias("stretch"),
        )
    )
    contexts = subspans.groupBy("context").agg(
        ((count("*") > 1) & (F.min("surplus") == 0)).alias("is_shared")
    )
    shared_contexts = materialize(contexts.filter("is_shared").select("context"))
    result = materialize(
        subspans.join(broadcast_if_small(shared_contexts), "context", "left_semi")
    )
    release(subspans, shared_contexts)
    return result


def _find_near_duplicate_lines(spans: DataFrame, max_edits: int) -> DataFrame:
    """Return the `digest` of each distinct line that is within `max_edits` of an earlier line.

    Lines that produce a variant by deleting the same positions are interchangeable, so each line is verified
    only against the earliest of them. This avoids an all-pairs comparison within a cluster of similar lines.
    """
    variants = spans.withColumns(
        {"variant": col("stretch"), "cuts": lit(0), "cut": F.length("stretch") + 1}
    )
    for _ in range(max_edits):
        # Delete from right to left so that each set of positions is generated once. Position 0 means no deletion.
        variants = variants.withColumn(
            "cut", explode(sequence(lit(0), greatest(col("cut") - 1, lit(0))))
        )
        variant = when(col("cut") > 0, overlay("variant", lit(""), "cut", 1)).otherwise(
            col("variant")
        )
        variants = variants.withColumns(
            {"variant": variant, "cuts": xxhash64("cuts", "cut")}
        )
    keyed = variants.select(
        xxhash64("context", "variant").alias("key"),
        "cuts",
        "digest",
        "place",
        "stretch",
    )
    earliest = (
        keyed.groupBy("key", "cuts")
        .agg(F.min(struct("place", "stretch")).alias("other"))
        .drop("cuts")
    )
    candidates = keyed.join(earliest, "key").filter(col("other.place") < col("place"))
    return (
        candidates.filter(levenshtein("stretch", "other.stretch", max_edits) >= 0)
        .select("digest")
        .distinct()
    )
