"""Detect benchmark contamination in a corpus, including items whose numbers, names and units have been changed.

Each text is encoded both verbatim and as a template that replaces those three token types with typed placeholders.
Texts with multi-word names or numbers get a third encoding with a single placeholder for each. Hashed sliding windows
of all encodings are joined with those of the benchmark. A template match counts only if its slot substitutions are
consistent, as they are in a re-parameterised question. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfrisk.functions.nested import let
from shelfrisk.llm.documents import (
    document_key,
    id_and_text,
    join_findings,
    text_or_empty,
)
from shelfrisk.operators.joins import (
    bloom_filter,
    broadcast_if_small,
    join_bloom_filter,
    join_salted,
)
from shelfrisk.sources.workspace import materialize, release, unique_name

# English numbers that are written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, currency, etc.: full names (also matched with a plural s) and short forms.
UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram ton tonne ounce pound
    milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro rupee
    degree
""".split()
UNIT_FORMS = """
    mm cm m km inch inches ft foot feet mi
    mg g kg oz lb lbs
    ml l gal
    ms sec min h hr hrs
    $ € £ ¥ ₹ usd eur gbp yen
    ° % percent mph kph
""".split()
# Common English sentence openers, which are not treated as names even when capitalised.
SENTENCE_OPENERS = """
    a an the this that these those each every all some he she it we they you his her its their there
    how what when where which who why if then and but or so after before at by for from in of on to with
    is are was were do does did can will find calculate compute suppose let given
""".split()

# Approximate number of rows per salt bucket when joining on a skewed window key.
WINDOWS_PER_SHARE = 50_000

_TOKEN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+)*+|[\p{N}\p{Sc}°%]"
_CAPITALISED = r"^\p{Lu}\p{M}*\p{Ll}"
# Placeholder codes in an encoding. Ordinary words are encoded as their hash.
_NUMBER, _UNIT, _NAME = 1, 2, 3
# Bit flags for the granularity of an encoding's entries. Two encodings are compared only if they share a flag.
_BY_TOKEN, _BY_VALUE = 1, 2


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Return one row per `document` key and leaked benchmark `item_id`, with `matched_tokens` and `is_verbatim`.

    Tokens are words, numbers and unit symbols; case and punctuation are ignored. An item has leaked if matching windows
    cover `min_tokens` of its tokens, or all of a shorter item. `is_verbatim` is true if exact matches alone give the
    same coverage. Windows with the same offset between document and item form one passage. A passage's template windows
    count only if each item value always has the same replacement and distinct names have distinct replacements.
    Passages are combined if this also holds across them; otherwise the longest is used. A name or number may be
    replaced by one with more or fewer words, such as `12` by `twenty-five`, and then counts as one token.

    At least half of a template window must be ordinary words. Items shorter than a window are matched in full, but are
    skipped if they have fewer than `min_item_tokens`, to avoid chance matches. Null and empty texts match nothing.
    Duplicate rows on either side count once, a null id is treated like any other id, and other columns are ignored.
    """
    item_key = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    items = _tokenize_texts(
        benchmark.select(item_key, text_or_empty().alias("text")).distinct()
    ).withColumn("size", size("words"))
    eligible_items = items.filter(col("size") >= min(window, min_item_tokens))
    item_windows = _explode_windows(
        eligible_items.withColumn("width", least("size", lit(window)))
    )
    item_grain = col("grain").alias("item_grain")
    kinds = _window_entries().alias("kinds")
    item_spans = item_windows.select(
        "key", "item", "size", "start", item_grain, kinds, *_window_source_span()
    )
    eligible_spans = item_spans.filter(
        2 * size(F.filter("kinds", _is_placeholder)) <= size("kinds")
    )
    index_rows = eligible_spans.withColumns(
        {"values": _window_entry_values(), "covered": _entry_start_positions()}
    )
    index = materialize(index_rows.drop("bounds", "words").distinct())
    widths = [width for (width,) in index.select(size("kinds")).distinct().collect()]

    texts = _tokenize_texts(
        id_and_text(documents).select(document_key().alias("document"), "text")
    )
    doc_windows = _explode_windows(
        texts.withColumn("width", explode(lit(widths).cast("array<int>")))
    )
    # Only windows that pass the Bloom filter are materialized and shuffled.
    prefiltered = join_bloom_filter(
        doc_windows, col("key"), bloom_filter(index, col("key"))
    )
    candidates = materialize(
        prefiltered.select(
            "key",
            "document",
            col("start").alias("place"),
            "grain",
            *_window_source_span(),
        )
    )
    candidate_values = candidates.withColumn("found", _window_entry_values()).drop(
        "bounds", "words"
    )
    matches = join_salted(
        candidate_values, index, "key", "inner", ["document"], WINDOWS_PER_SHARE
    )
    leaks = materialize(
        _verify_matches(
            matches.filter(col("grain").bitwiseAND(col("item_grain")) > 0), min_tokens
        )
    )
    release(index, candidates)
    return leaks


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Annotate each row with the results of `find_leaks`, called with `match_options`. All rows are kept.

    Adds `contaminated`, the `leaked_items` count, the count of `reparameterised_items` among them, and the lowest
    leaked id as `first_item_id`. Existing columns with those names are overwritten. An empty benchmark flags no
    documents, and empty input gives empty output.
    """
    leaks = find_leaks(documents, benchmark, **match_options)
    counts = {
        "leaked_items": F.count("*"),
        "reparameterised_items": count_if(~col("is_verbatim")),
    }
    aggs = [
        F.min("item_id").alias("item_id"),
        *(count.alias(name) for name, count in counts.items()),
    ]
    joined, findings_col = join_findings(
        documents, broadcast_if_small(materialize(leaks.groupBy("document").agg(*aggs)))
    )
    release(leaks)
    new_columns = {
        "contaminated": col(findings_col).isNotNull(),
        **{name: coalesce(col(findings_col)[name], lit(0)) for name in counts},
        "first_item_id": col(findings_col)["item_id"],
    }
    return joined.withColumns(new_columns).drop(findings_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Drop the rows in which `find_leaks`, called with `match_options`, finds a leak. The schema is unchanged."""
    leaks = find_leaks(documents, benchmark, **match_options)
    key_col = unique_name("leaked")
    contaminated_keys = broadcast_if_small(
        materialize(leaks.select(col("document").alias(key_col)).distinct())
    )
    release(leaks)
    return documents.join(
        contaminated_keys, document_key() == col(key_col), "left_anti"
    )


def _canonicalize_token(token: Column, word: Column) -> Column:
    """Return the placeholder code for `token`, or the hash of its lowercase form `word` if it is an ordinary word."""
    units = [*UNIT_FORMS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]
    starts_with_digit = (word >= "0") & (word < ":")
    return (
        when(starts_with_digit | word.isin(NUMBER_WORDS), _NUMBER)
        .when(word.isin(units), _UNIT)
        .when(
            (token != word) & ~word.isin(SENTENCE_OPENERS) & token.rlike(_CAPITALISED),
            _NAME,
        )
        .otherwise(xxhash64(word))
    )


def _is_placeholder(kind: Column) -> Column:
    return kind.between(_NUMBER, _NAME)


def _tokenize_texts(texts: DataFrame) -> DataFrame:
    """Replace `text` with its lowercase `words`, emitting one row per encoding (`reading`) with its `grain`.

    If entries can span multiple words, `bounds` holds each entry's 1-based start position, followed by the exclusive
    end of the last entry.
    """

    def build_encoding(
        entries: Column, grain: Column | int, bounds: Column | None = None
    ) -> Column:
        fields = (
            entries.alias("reading"),
            lit(grain).alias("grain"),
            lit(bounds).cast("array<int>").alias("bounds"),
        )
        return struct(*fields)

    def build_templates(kinds: Column) -> Column:
        def is_value_start(pos: Column) -> Column:
            kind = get(kinds, pos - 1)
            return ~(
                (kind == get(kinds, pos - 2)) & kind.isin(_NUMBER, _NAME)
            ).eqNullSafe(True)

        def encode_by_token_and_value(bounds: Column) -> Column:
            merged_kinds = transform(
                F.slice(bounds, 1, size(bounds) - 1), lambda pos: get(kinds, pos - 1)
            )
            separate_encodings = array(
                build_encoding(kinds, _BY_TOKEN),
                build_encoding(merged_kinds, _BY_VALUE, bounds),
            )
            shared_encoding = array(build_encoding(kinds, _BY_TOKEN | _BY_VALUE))
            return when(size(bounds) <= size(kinds), separate_encodings).otherwise(
                shared_encoding
            )

        return let(
            F.filter(sequence(lit(1), size(kinds) + 1), is_value_start),
            encode_by_token_and_value,
        )

    tokenized = texts.withColumn(
        "tokens", regexp_extract_all("text", lit(_TOKEN), 0)
    ).drop("text")
    lowercased = tokenized.withColumn(
        "words", transform("tokens", lambda token: lower(token))
    )
    verbatim_encoding = build_encoding(
        transform("words", lambda word: xxhash64(word)), _BY_TOKEN
    )
    encodings = concat(
        array(verbatim_encoding),
        let(zip_with("tokens", "words", _canonicalize_token), build_templates),
    )
    return lowercased.select("*", inline(encodings)).drop("tokens")


def _window_entries() -> Column:
    return F.slice("reading", col("start"), col("width"))


def _window_source_span() -> tuple[Column, Column]:
    """Return `bounds` and `words` sliced to the current window."""
    start, width = col("start"), col("width")
    bounds = coalesce(
        F.slice("bounds", start, width + 1), sequence(start, start + width)
    )
    span_start = get(bounds, 0)
    span_end = get(bounds, width)
    return bounds.alias("bounds"), F.slice(
        "words", span_start, span_end - span_start
    ).alias("words")


def _entry_start_positions() -> Column:
    return F.slice("bounds", 1, size("bounds") - 1)


def _window_entry_values() -> Column:
    """Return the source words of each window entry, using the columns from `_window_source_span`."""

    def get_entry_value(start: Column, i: Column) -> Column:
        return array_join(
            F.slice(
                "words", start - get("bounds", 0) + 1, get("bounds", i + 1) - start
            ),
            "_",
        )

    return transform(_entry_start_positions(), get_entry_value)


def _explode_windows(encodings: DataFrame) -> DataFrame:
    """Explode encodings into sliding windows of `width` entries, each with a 1-based `start` and its hash as `key`."""
    last_start = size("reading") - col("width") + 1
    windows = encodings.withColumn(
        "start", explode(when(last_start > 0, sequence(lit(1), last_start)))
    )
    return windows.withColumn("key", xxhash64(_window_entries()))


def _verify_matches(matches: DataFrame, min_tokens: int) -> DataFrame:
    """Group matching windows into passages, check slot consistency, and keep items with enough token coverage."""

    def union_arrays(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    def collect_substitutions(*kinds: int) -> Column:
        def format_substitution(kind: Column, i: Column) -> Column:
            return when(
                kind.isin(*kinds), concat_ws(" ", get("values", i), get("found", i))
            )

        return union_arrays(array_compact(transform("kinds", format_substitution)))

    def is_side_unique(col_name: str, side: int) -> Column:
        values = transform(
            col_name, lambda substitution: substring_index(substitution, " ", side)
        )
        return size(array_distinct(values)) == size(col_name)

    item_keys = ("document", "item", "size")
    covered = col("covered")
    encoding_keys = (*item_keys, "grain", "item_grain")
    is_consistent = is_side_unique("slots", 1) & is_side_unique("names", -1)
    passages = matches.groupBy(*encoding_keys, col("place") - col("start")).agg(
        sort_array(union_arrays(covered)).alias("covered"),
        union_arrays(when(col("values") == col("found"), covered)).alias("unchanged"),
        collect_substitutions(_NUMBER, _UNIT, _NAME).alias("slots"),
        collect_substitutions(_NAME).alias("names"),
    )
    encoding_coverage = passages.groupBy(*encoding_keys).agg(
        *(
            union_arrays(when(is_consistent, col(name))).alias(name)
            for name in ("covered", "slots", "names")
        ),
        F.max(when(is_consistent, struct(size(covered), covered)))["covered"].alias(
            "longest"
        ),
        union_arrays(col("unchanged")).alias("unchanged"),
    )
    verified_positions = concat(
        when(is_consistent, covered).otherwise(col("longest")), "unchanged"
    )
    item_coverage = encoding_coverage.groupBy(*item_keys).agg(
        size(union_arrays(verified_positions)).alias("matched_tokens"),
        size(union_arrays(col("unchanged"))).alias("unchanged_tokens"),
    )
    leaks = item_coverage.filter(
        col("matched_tokens") >= least("size", lit(min_tokens))
    )
    is_verbatim = (col("unchanged_tokens") == col("matched_tokens")).alias(
        "is_verbatim"
    )
    return leaks.select("document", "item.item_id", "matched_tokens", is_verbatim)
