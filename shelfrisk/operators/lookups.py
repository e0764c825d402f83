"""Look up each row's words in a manually maintained table, such as a glossary, keyword list or stop word list.

Tables of up to `MAX_INLINE_WORDS` rows are inlined in the query plan, so the lookup needs no shuffle
or Python UDF and supports streaming. Larger tables are joined instead, with the same result.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    from_json,
    get,
    isnotnull,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from shelfrisk.functions.nested import digest
from shelfrisk.operators.columns import compute_once
from shelfrisk.operators.joins import left_join_skewed
from shelfrisk.sources.workspace import materialize

MAX_INLINE_WORDS = 20_000

# Up to this many word sets, counting matches per set is cheaper than looking up every word.
_MAX_COUNTED_SETS = 8


def look_up_words(
    df: DataFrame, words: Column, dictionary: DataFrame, output: str
) -> DataFrame:
    """Add `output`: an array of the `entry` in `dictionary` for each of `words`, with null for unmatched words.

    `dictionary` must have one row per `word`.
    """
    lookup = dictionary.filter(isnotnull("word")).select("word", "entry")
    inline_rows = _collect_if_small(lookup)
    if inline_rows is None:
        return _look_up_by_join(df, words, lookup, output)
    entries = {
        (row.hash, row.word): row.asDict(recursive=True)["entry"] for row in inline_rows
    }
    return df.withColumn(
        output, _look_up_inline(words, entries, lookup.schema["entry"].dataType)
    )


def drop_listed_words(
    df: DataFrame, words: Column, excluded_words: DataFrame, output: str
) -> DataFrame:
    """Add `output`: the `words` not in the `word` column of `excluded_words`, preserving order and duplicates."""
    exclusions = excluded_words.select("word").dropna()
    tokenized = df.withColumn("_words", words)
    inline_rows = _collect_if_small(exclusions)
    if inline_rows is not None:
        return tokenized.withColumn(
            output, _filter_words((row.word for row in inline_rows), keep=False)
        ).drop("_words")
    flags = exclusions.distinct().withColumn("entry", lit(True))
    flagged = _look_up_by_join(tokenized, col("_words"), flags, "_is_listed")
    masked_words = zip_with(
        "_words",
        "_is_listed",
        lambda word, is_excluded: when(is_excluded.isNull(), word),
    )
    return flagged.withColumn(output, array_compact(masked_words)).drop(
        "_words", "_is_listed"
    )


def vote_by_words(
    df: DataFrame,
    words: Column,
    word_weights: DataFrame,
    output: str,
    tie_break: Callable[[Column], Column] = lambda choice: choice,
) -> DataFrame:
    """Add `output`: the `choice` in `word_weights` with the highest total `weight` over all occurrences of `words`.

    A word may vote for several choices. Ties are broken by the lowest `tie_break` value, then by the
    lowest choice. The output is null if no word matches.
    """
    weights = word_weights.select("word", "choice", "weight").dropna()
    tokenized = df.withColumn("_words", words)
    dictionary = weights.groupBy("word").agg(
        collect_set(struct("choice", "weight")).alias("entry")
    )
    inline_rows = _collect_if_small(weights)
    if inline_rows is None:
        joined = _look_up_by_join(tokenized, col("_words"), dictionary, "_votes")
        with_votes = joined.withColumn("_votes", flatten(array_compact("_votes")))
    else:
        with_votes = tokenized.withColumn(
            "_votes", _votes_inline(inline_rows, dictionary.schema["entry"].dataType)
        )

    def build_sort_key(choice: Column) -> Column:
        choice_votes = F.filter("_votes", lambda vote: vote["choice"] == choice)
        negated_score = aggregate(
            choice_votes, lit(0.0), lambda acc, vote: acc - vote["weight"]
        )
        return struct(
            negated_score.alias("deficit"),
            tie_break(choice).alias("tie_break"),
            choice.alias("choice"),
        )

    top_choice = array_min(transform(array_distinct("_votes.choice"), build_sort_key))[
        "choice"
    ]
    return compute_once(with_votes, output, top_choice).drop("_words", "_votes")


def _collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect the rows with the Spark `hash` of each `word`, or return None if they exceed `MAX_INLINE_WORDS`."""
    rows = df.withColumn("hash", F.hash("word")).limit(MAX_INLINE_WORDS + 1).collect()
    return rows if len(rows) <= MAX_INLINE_WORDS else None


def _filter_words(vocabulary: Iterable[str], keep: bool = True) -> Column:
    """Keep or drop the elements of `_words` that are in `vocabulary`. Spark evaluates the IN list as a hash set."""
    # A single SQL expression is much faster to build than one Column per word, and hex literals need no escaping.
    literals = ", ".join(
        f"CAST(X'{word.encode().hex()}' AS STRING)" for word in sorted(vocabulary)
    )
    predicate = f"word IN ({literals})" if literals else "FALSE"
    return expr(f"filter(_words, word -> {'' if keep else 'NOT '}({predicate}))")


def _votes_inline(word_weights: Sequence[Row], votes_type: ArrayType) -> Column:
    """Build an inline expression for the array of (choice, weight) votes from the `_words` column."""
    word_sets = defaultdict(set)
    entries = defaultdict(list)
    for word, choice, weight, word_hash in sorted(set(word_weights)):
        word_sets[choice, weight].add(word)
        entries[word_hash, word].append({"choice": choice, "weight": weight})
    if 0 < len(word_sets) <= _MAX_COUNTED_SETS:
        return _votes_by_counting(word_sets, votes_type.elementType["choice"].dataType)
    matched_words = _filter_words(word for _, word in entries)
    return flatten(_look_up_inline(matched_words, entries, votes_type))


def _votes_by_counting(
    word_sets: Mapping[tuple, set[str]], choice_type: DataType
) -> Column:
    """Return one vote per (choice, weight) with matching words, multiplying the weight by the match count."""

    def count_matches(choice: str | int, weight: float) -> Column:
        hits = size(_filter_words(word_sets[choice, weight])).alias("hits")
        return struct(
            lit(choice).cast(choice_type).alias("choice"),
            lit(weight).alias("weight"),
            hits,
        )

    def to_vote(tally: Column) -> Column:
        return struct(
            tally["choice"].alias("choice"),
            (tally["weight"] * tally["hits"]).alias("weight"),
        )

    tallies = array(*(count_matches(*key) for key in sorted(word_sets)))
    return transform(F.filter(tallies, lambda tally: tally["hits"] > 0), to_vote)


def _look_up_inline(
    words: Column, entries: Mapping[tuple[int, str], object], entry_type: DataType
) -> Column:
    # Spark map lookups are linear scans, so bucket the words by hash into many small maps.
    maps = [{} for _ in range(len(entries) + 1)]
    for (word_hash, word), entry in entries.items():
        maps[word_hash % len(maps)][word] = entry
    hash_table = from_json(
        lit(json.dumps(maps)), ArrayType(MapType(StringType(), entry_type))
    )
    return transform(
        words,
        lambda word: try_element_at(
            get(hash_table, pmod(F.hash(word), len(maps))), word
        ),
    )


def _look_up_by_join(
    df: DataFrame, words: Column, dictionary: DataFrame, output: str
) -> DataFrame:
    """Look up each distinct word array once and join the results back to the input rows."""
    if df.isStreaming:
        raise ValueError(
            f"Look words up inside foreachBatch if their table has over {MAX_INLINE_WORDS} rows"
        )
    keyed = df.withColumn("_listed", words).withColumn(
        "_list_key", digest(to_json("_listed"))
    )
    word_list_counts = materialize(keyed.groupBy("_list_key", "_listed").count())
    exploded_words = word_list_counts.select(
        "_list_key", posexplode("_listed").alias("position", "word")
    )
    lookup_results = (
        left_join_skewed(exploded_words, dictionary, "word")
        .groupBy("_list_key")
        .agg(
            sort_array(collect_list(struct("position", "entry")))["entry"].alias(
                "_found"
            )
        )
    )
    return (
        left_join_skewed(
            keyed, lookup_results, "_list_key", key_counts=word_list_counts
        )
        .withColumn(
            output, transform("_listed", lambda _, position: get("_found", position))
        )
        .select(*dict.fromkeys([*df.columns, output]))
    )
