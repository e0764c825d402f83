"""Measure, normalise and tokenize text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    concat,
    concat_ws,
    isnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    substring_index,
    trim,
    when,
    zip_with,
)

_LINE_FEED = r"\n"
_ANY_LINE_END = r"\n\r\x85\x{2028}\x{2029}"
_URL_PATTERN = r"(?U)(?:https?://|www\.)\S+"
_BRACKETED_PATTERN = r"\[[^\]\n]*+\]|\([^)\n]*+\)"


def _replace_tags(text: Column, replacement: str, line_terminators: str) -> Column:
    """Replace `<...>` tags, matching non-greedily within a single line.

    An unclosed `<` is captured with the rest of its line and preserved, so text with many
    unmatched `<` characters is scanned once rather than once per occurrence.
    """
    tag_body = f"[^>{line_terminators}]*+"
    return regexp_replace(text, f"<{tag_body}>|(<{tag_body})", f"$1{replacement}")


def text_length(text: Column | str) -> Column:
    """Return the length in code points, or null for null input."""
    return length(text)


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or only spaces. Tabs do not count as spaces."""
    return isnull(text) | (trim(text) == "")


def is_placeholder(text: Column | str) -> Column:
    """Return true if the text is blank or the literal string `null` (case-insensitive)."""
    return is_blank(text) | (lower(text) == "null")


def review_text(title: Column | str = "title", text: Column | str = "text") -> Column:
    """Concatenate the title and body with a space, skipping nulls."""
    return concat_ws(" ", title, text)


def normalize_letters(text: Column | str) -> Column:
    """Lowercase, remove tags and all characters except a-z and whitespace, and collapse whitespace.

    The result is not trimmed, and removed characters leave no separator: `don't` becomes `dont`.
    """
    lowered = lower(text)
    without_tags = when(
        lowered.contains("<"), _replace_tags(lowered, "", _ANY_LINE_END)
    ).otherwise(lowered)
    return regexp_replace(regexp_replace(without_tags, r"[^a-z\s]+", ""), r"\s+", " ")


def normalize_for_topics(text: Column | str) -> Column:
    """Normalise text to space-separated lowercase alphanumeric tokens without tags or URLs. Never returns null.

    Any character outside a-z and 0-9 acts as a delimiter: `don't` becomes `don t`.
    """
    lowered = lower(coalesce(text, lit("")))
    # Tags and URLs are rare, and substring checks are much cheaper than the two regexes.
    has_markup = (
        lowered.contains("<") | lowered.contains("://") | lowered.contains("www.")
    )
    plain_text = when(
        has_markup,
        regexp_replace(_replace_tags(lowered, " ", _LINE_FEED), _URL_PATTERN, " "),
    ).otherwise(lowered)
    return trim(regexp_replace(plain_text, "[^a-z0-9]+", " "))


def clean_key(key: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace from a key. Null becomes the empty string."""
    return regexp_replace(coalesce(key, lit("")), r"(?U)\A\s+|\s+\z", "")


def strip_brackets(text: Column | str) -> Column:
    """Remove `[...]` and `(...)` spans within a line, matching non-greedily from left to right."""
    return regexp_replace(text, _BRACKETED_PATTERN, "")


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all matches of `pattern`, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_on_white_space(text: Column | str) -> Column:
    """Split text into non-empty tokens on Unicode whitespace."""
    return find_all(text, r"(?U)\S+")


def with_word_pairs(words: Column) -> Column:
    """Append space-joined bigrams to an array of words."""
    next_words = F.slice(words, 2, size(words))
    bigrams = zip_with(
        words, next_words, lambda first, second: concat(first, lit(" "), second)
    )
    return concat(words, array_compact(bigrams))


def file_category(source_file: Column | str, prefix: str = "") -> Column:
    """Extract the category from a raw file's base name by stripping `prefix` and `.jsonl`."""
    return regexp_replace(
        substring_index(source_file, "/", -1), rf"\.jsonl\z|\A\Q{prefix}\E", ""
    )
