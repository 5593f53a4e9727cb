"""Shared predicates for rating rows and rating events."""

from pyspark.sql import Column
from pyspark.sql.functions import bitwise_not, col, struct

from flickfactor.functions.numeric import is_finite

RATING_KEY_COLUMNS = ["user_id", "movie_id"]
LIKE_THRESHOLD = 4.0


def has_both_ids() -> Column:
    """Check that ``user_id`` and ``movie_id`` are both non-null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def is_usable_rating() -> Column:
    """Check that the row has both ids and a finite rating."""
    return has_both_ids() & is_finite(col("rating"))


def is_liked(threshold: float = LIKE_THRESHOLD) -> Column:
    """Check that the rating meets the threshold to count as liked, or as relevant during evaluation."""
    return col("rating") >= threshold


def favourite_sort_key() -> Column:
    """Build a sort key whose maximum is the favourite: highest rating, then most recent, then lowest ``movie_id``."""
    return struct(
        "rating", "rated_at", bitwise_not("movie_id").alias("reversed_id"), "movie_id"
    )


def is_rate_event() -> Column:
    """Check for a ``rate`` event with both ids, a finite rating and a timestamp. Never returns null."""
    return (
        col("event_kind").eqNullSafe("rate")
        & is_usable_rating()
        & col("rated_at").isNotNull()
    )


def is_remove_event() -> Column:
    """Check for a ``remove`` event with both ids and a timestamp. Never returns null."""
    return (
        col("event_kind").eqNullSafe("remove")
        & has_both_ids()
        & col("rated_at").isNotNull()
    )
