"""Whether users went on to rate the movie they had selected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from flickfactor.functions.ratings import RATING_KEY_COLUMNS
from flickfactor.functions.times import SECONDS_PER_DAY
from flickfactor.operators.frames import union_by_name
from flickfactor.operators.joins import join_lookup
from flickfactor.operators.ranking import with_running_total
from flickfactor.sources.scratch import materialize

# Tie-break order for events in the same second: window start, then ratings, then window end.
_OPENS, _RATES, _CLOSES = range(3)


def match_followup_ratings(
    requests: DataFrame, ratings: DataFrame, within: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return each request's follow-up rating count, along with the delay and value of the first follow-up.

    A follow-up has the same user and movie and occurs at most ``within`` seconds after ``asked_at`` (epoch seconds).
    A range join would pair every request for a user and movie with every rating. Instead, both are unioned into one
    timeline with a running count of ratings: the difference between a window's start and end is the number of
    follow-ups, and the count at its start identifies the first one.
    """
    events = [
        requests.withColumns({"at": col("asked_at"), "step": lit(_OPENS)}),
        ratings.withColumns({"at": col("rated_at"), "step": lit(_RATES)}),
        requests.withColumns({"at": col("asked_at") + within, "step": lit(_CLOSES)}),
    ]
    is_rating = col("step") == _RATES
    order_by = ["at", "step", "event_id", "request_id"]
    timeline = materialize(
        with_running_total(
            union_by_name(events),
            RATING_KEY_COLUMNS,
            order_by,
            is_rating.cast("int"),
            "nth",
        ),
        "timeline",
    )

    n_followups = F.max("nth") - F.min("nth")
    windows = timeline.filter(~is_rating).groupBy(
        "request_id", *RATING_KEY_COLUMNS, "asked_at"
    )
    windows = windows.agg(
        n_followups.alias("n_followups"),
        when(n_followups > 0, F.min("nth") + 1).alias("nth"),
    )
    numbered_ratings = timeline.filter(is_rating).select(
        *RATING_KEY_COLUMNS, "nth", "rated_at", "rating"
    )
    delay = (col("rated_at") - col("asked_at")).alias("delay_seconds")
    matched = join_lookup(
        windows, numbered_ratings, [*RATING_KEY_COLUMNS, "nth"], "left"
    )
    return matched.select(
        "request_id", *RATING_KEY_COLUMNS, "asked_at", "n_followups", delay, "rating"
    )
