"""Schema definitions for the input tables and feeds, and CSV column name mappings."""

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
MOVIES = "movie_id bigint, title string, genres string, director string, actors string"
LINES = "line_id bigint, file_name string, line_no bigint, line_text string"
RATING_EVENTS = f"event_id bigint, {RATINGS}, event_kind string, received_at timestamp"
MOVIE_CHANGES = f"change_id bigint, {MOVIES}, change_kind string, changed_at timestamp"
MOVIE_REQUESTS = (
    "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp"
)

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "rating_lines": LINES,
    "movie_lines": LINES,
    "rating_events": RATING_EVENTS,
    "movie_changes": MOVIE_CHANGES,
    "movie_requests": MOVIE_REQUESTS,
}

# Maps internal column names to CSV header names, for both uploads and saved outputs.
CSV_NAMES = {"user_id": "userId", "movie_id": "movieId", "rated_at": "timestamp"}

# Columns that are optional in CSV input and default to null when missing.
OPTIONAL_IN_CSV = frozenset({"rated_at", "director", "actors"})
