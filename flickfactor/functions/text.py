"""Tokenization and feature extraction for movie credits (genres, director and actors)."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    when,
)

CREDIT_COLUMNS = ("genres", "director", "actors")
LIST_SEPARATOR = r"\|"

FeatureSet = Literal["tokens", "terms", "words", "credits"]


def extract_features(feature_set: FeatureSet) -> Column:
    """Extract a movie's features as an array. For example, the actors ``Ann Lee|Bo Orr`` produce:

    * 'tokens' and 'terms': ``ann``, ``lee|bo`` and ``orr``. Only 'tokens' keeps the empty token from a double space.
    * 'words': ``ann``, ``lee``, ``bo`` and ``orr``.
    * 'credits': ``actors:ann lee`` and ``actors:bo orr``.
    """
    match feature_set:
        case "tokens":
            return tokenize(feature_text())
        case "terms":
            return extract_terms(feature_text())
        case "words":
            return extract_terms(translate(feature_text(), "|", " "))
        case "credits":
            return credit_features()
    raise ValueError(f"there is no feature set {feature_set!r}")


def feature_text() -> Column:
    """Concatenate a movie's credit columns into one space-separated string."""
    return concat_ws(" ", *CREDIT_COLUMNS)


def tokenize(text: Column) -> Column:
    """Lowercase the text and split on every ASCII whitespace character. Only trailing empty tokens are dropped."""
    trimmed = regexp_replace(text, r"(?<!\s)\s++\z", "")
    return when(trimmed != "", split(lower(trimmed), r"\s")).otherwise(
        array().cast("array<string>")
    )


def extract_terms(text: Column) -> Column:
    """Return the text's non-empty lowercase tokens, keeping duplicates."""
    return array_remove(split(lower(text), r"\s"), "")


def parse_genres(genres: Column) -> Column:
    """Parse a ``|``-delimited string into distinct, trimmed, lowercase genre names."""
    names = transform(split(lower(genres), LIST_SEPARATOR), lambda name: trim(name))
    return array_distinct(array_remove(names, ""))


def credit_features() -> Column:
    """Return a movie's distinct genres and full names, prefixed with the source column, e.g. ``director:ann lee``."""

    def add_prefix(column: str, values: Column) -> Column:
        normalized = transform(
            values, lambda x: trim(regexp_replace(lower(x), r"\s+", " "))
        )
        return transform(
            array_distinct(array_remove(normalized, "")),
            lambda x: concat(lit(f"{column}:"), x),
        )

    return concat(
        add_prefix("genres", split("genres", LIST_SEPARATOR)),
        add_prefix("director", array("director")),
        add_prefix("actors", split("actors", LIST_SEPARATOR)),
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")
