"""Classify reviews by star rating and helpful vote count."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, isnotnull, when

from shelfrisk.schemas import MAX_NEGATIVE_RATING


def is_rated(rating: str = "rating") -> Column:
    """Return true if the rating is neither null nor NaN."""
    return isnotnull(rating) & ~isnan(rating)


def is_valid_rating(
    rating: str = "rating", min_rating: float = 1, max_rating: float = 5
) -> Column:
    """Return true if the rating is between `min_rating` and `max_rating`, inclusive."""
    return col(rating).between(min_rating, max_rating)


def is_negative(
    rating: str = "rating", threshold: float = MAX_NEGATIVE_RATING
) -> Column:
    """Return true if the rating is at most `threshold`. NaN gives false, as Spark orders it above every number."""
    return col(rating) <= threshold


def is_helpful(votes: str = "helpful_vote") -> Column:
    """Return true if the review has at least one helpful vote."""
    return col(votes) > 0


def sentiment(rating: str = "rating") -> Column:
    """Return `Positive` for ratings >= 4, `Neutral` for exactly 3 and `Negative` otherwise, including 3.5 and null."""
    stars = col(rating)
    return (
        when(is_rated(rating) & (stars >= 4), "Positive")
        .when(stars == 3, "Neutral")
        .otherwise("Negative")
    )
