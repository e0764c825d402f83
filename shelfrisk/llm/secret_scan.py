"""Detect secrets in text, using regex rules for known formats and a model of token randomness.

Two character-level Markov models are trained on labelled tokens: one for random strings and one for ordinary words
and identifiers. A token is flagged as a secret if it is far more likely under the first. Both training and scanning
use only built-in Spark functions, and scanning requires no shuffle.
"""

import json
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shelfrisk.functions.nested import let, running_totals
from shelfrisk.llm.documents import text_or_empty

# Known formats: a credential assignment, an access key id, and a long hexadecimal string.
RULES = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6
MODEL_KIND = "random"

_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
_KNOWN_KEY_PATTERN = f"^(?:{RULES['access']}|{RULES['hex']})$"
_IDENTIFIER_PATTERN = r"^(?:[A-Za-z][a-z]{2,}+|[A-Z]{3,}+|[/_-])*+[0-9]*+$"

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
# State 0 represents both the start of a token and any character outside the alphabet.
_NUM_STATES = len(_ALPHABET) + 1
# Each model's interpolation weights for character bigrams, character class bigrams, and the uniform distribution.
# The samples cover only a few key formats, so the random-string model weights the uniform distribution most.
_MIXTURE_WEIGHTS = {True: (0.3, 0.1, 0.6), False: (0.7, 0.25, 0.05)}


@dataclass(frozen=True)
class SecretModel:
    """The log-likelihood ratio, secret versus identifier, of each state transition."""

    log_ratios: np.ndarray

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of a token being a random string rather than an identifier."""
        lookup = from_json(
            lit(json.dumps(self.log_ratios.round(3).ravel().tolist())), "array<double>"
        )
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, index: acc + get(lookup, index),
        )


def label_tokens(documents: DataFrame) -> DataFrame:
    """Heuristically label the distinct long tokens of an unlabelled corpus as samples for `train_secret_model`.

    Access keys and hexadecimal strings are secrets. Concatenated words with an optional numeric suffix are not.
    Tokens that match neither pattern are dropped.
    """
    tokens = documents.select(
        explode(regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)).alias("token")
    )
    is_secret = when(col("token").rlike(_KNOWN_KEY_PATTERN), True).when(
        col("token").rlike(_IDENTIFIER_PATTERN), False
    )
    return tokens.withColumn("is_secret", is_secret).dropna().distinct()


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov models on all (`token`, `is_secret`) rows. Only bigram counts are collected to the driver.

    Rows with a null are ignored and duplicates count each time. A label with no samples gets a uniform distribution,
    so a model trained on empty input detects nothing.
    """
    transitions = (
        samples.select("token", "is_secret")
        .dropna()
        .withColumn("step", explode(_transition_indices(col("token"))))
    )
    counts = {label: np.zeros((_NUM_STATES, _NUM_STATES)) for label in _MIXTURE_WEIGHTS}
    for label, index, count in (
        transitions.groupBy(col("is_secret").cast("boolean"), "step").count().collect()
    ):
        counts[label].flat[index] = count
    secret_probs, identifier_probs = (
        _transition_probabilities(counts[label], _MIXTURE_WEIGHTS[label])
        for label in (True, False)
    )
    return SecretModel(np.log(secret_probs / identifier_probs))


def scan_secrets(
    documents: DataFrame, model: SecretModel, min_log_ratio: float = 10.0
) -> DataFrame:
    """Scan each full text and add `secrets`, an array of spans with `start`, `end` and `kind`.

    Each of the `RULES` reports its leftmost non-overlapping matches; an assigned value needs at least six characters.
    The model reports, as `random`, any other token of 16 or more letters, digits and `+/_-` whose log-likelihood ratio
    is at least `min_log_ratio`. Offsets are zero-based code points, with `end` exclusive. Spans of different kinds may
    overlap. They are sorted by start, then by kind in the order listed.

    A null or empty text has no spans. All rows are preserved, including duplicates, and empty input gives empty output.
    An existing `secrets` column is overwritten, and all other columns are preserved.
    """

    def has_long_value(match: Column) -> Column:
        return length(regexp_extract(match, RULES["assign"], 2)) >= MIN_ASSIGNED_CHARS

    def is_random_token(token: Column) -> Column:
        return (model.log_likelihood_ratio(token) >= min_log_ratio) & ~token.rlike(
            _KNOWN_KEY_PATTERN
        )

    predicates = {"assign": has_long_value, MODEL_KIND: is_random_token}
    span_arrays = [
        _find_match_spans(
            text_or_empty(), pattern, predicates.get(kind, isnotnull), rank, kind
        )
        for rank, (kind, pattern) in enumerate(
            {**RULES, MODEL_KIND: _TOKEN_PATTERN}.items()
        )
    ]
    sorted_spans = sort_array(concat(*span_arrays))
    return documents.withColumn(
        "secrets", transform(sorted_spans, lambda span: span.dropFields("rank"))
    )


def _find_match_spans(
    text: Column,
    pattern: str,
    predicate: Callable[[Column], Column],
    rank: int,
    kind: str,
) -> Column:
    """Return the spans of the `pattern` matches that satisfy `predicate`.

    Spark does not report match offsets, so they are computed from cumulative gap and match lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        fields = (
            (end - length(match["text"])).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
        )
        return when(match["counts"], struct(*fields, lit(kind).alias("kind")))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running_totals(
            zip_with(
                gaps, matches, lambda gap, match: length(gap) + length(match["text"])
            )
        )
        spans = array_compact(zip_with(matches, ends, build_span))
        return when(exists(matches, lambda match: match["counts"]), spans).otherwise(
            array()
        )

    def evaluate_match(match: Column) -> Column:
        return struct(match.alias("text"), predicate(match).alias("counts"))

    return let(
        transform(regexp_extract_all(text, lit(pattern), 0), evaluate_match),
        locate_matches,
    )


def _transition_indices(token: Column) -> Column:
    """Return each character's flat index into the transition matrix: previous state * `_NUM_STATES` + current state."""

    def encode_bigrams(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        )

    return let(
        transform(split(token, ""), lambda char: position(char, lit(_ALPHABET))),
        encode_bigrams,
    )


def _transition_probabilities(
    counts: np.ndarray, weights: tuple[float, float, float]
) -> np.ndarray:
    """Estimate the transition probability matrix, backing off to character classes where counts are sparse."""
    class_sizes = np.array([1, *map(len, _CHARACTER_CLASSES)])
    membership = np.repeat(np.eye(len(class_sizes)), class_sizes, axis=0)
    class_probs = (
        membership @ (membership.T @ counts @ membership / class_sizes) @ membership.T
        + 1 / _NUM_STATES
    )
    class_probs /= class_probs.sum(axis=1, keepdims=True)
    char_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return weights[0] * char_probs + weights[1] * class_probs + weights[2] / _NUM_STATES
