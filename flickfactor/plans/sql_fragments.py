"""Shared DuckDB common table expressions (CTEs) used to build the queries' reference SQL."""

CLEAN_RATINGS = """
clean AS (
    SELECT user_id, movie_id, rating, rated_at FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)"""

SPLIT = f"""{CLEAN_RATINGS},
slotted AS (SELECT *, (('0x' || md5('42|' || user_id || '|' || movie_id)[1:8])::BIGINT % 100)::INT AS slot FROM clean),
train AS (SELECT * FROM slotted WHERE slot < 80),
test AS (SELECT * FROM slotted WHERE slot >= 80),
relevant AS (SELECT user_id, movie_id FROM test WHERE rating >= 4)"""

OFFSETS = f"""{SPLIT},
overall AS (SELECT avg(rating) AS mean FROM train),
movie_offsets AS (
    SELECT movie_id, sum(rating - (SELECT mean FROM overall)) / (count(*) + 10) AS movie_offset FROM train GROUP BY 1
),
user_offsets AS (
    SELECT user_id, sum(rating - (SELECT mean FROM overall) - movie_offset) / (count(*) + 10) AS user_offset
    FROM train JOIN movie_offsets USING (movie_id) GROUP BY 1
),
ranked_movies AS (
    SELECT list((movie_id, movie_offset)::STRUCT(movie_id BIGINT, movie_offset DOUBLE)
                ORDER BY round(movie_offset, 9) DESC, movie_id) AS best
    FROM movie_offsets
)"""

CATALOG = """
catalog AS (
    SELECT * FROM (
        SELECT movie_id, title, coalesce(genres, '') AS genres, coalesce(director, '') AS director,
               coalesce(actors, '') AS actors
        FROM movies WHERE movie_id IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title NULLS LAST, genres, director, actors) = 1
)"""

MOVIE_GENRES = f"""{CATALOG},
movie_genres AS (
    SELECT DISTINCT movie_id, trim(piece, ' ') AS genre
    FROM (SELECT movie_id, unnest(string_split(lower(genres), '|')) AS piece FROM catalog) WHERE genre <> ''
)"""

WHITE_SPACE = r"[ \t\n\x0B\f\r]"

TOKENS = f"""{CATALOG},
tokenized AS (
    SELECT movie_id, genres || ' ' || director || ' ' || actors AS features,
           regexp_replace(lower(features), '{WHITE_SPACE}+$', '') AS trimmed,
           CASE WHEN trimmed = '' THEN [] ELSE string_split_regex(trimmed, '{WHITE_SPACE}') END AS tokens
    FROM catalog
),
occurrences AS (SELECT movie_id, unnest(tokens) AS token FROM tokenized)"""

# Compute the signed MurmurHash3_x86_32 hash (seed 42) of each distinct token.
TOKEN_HASHES = f"""{TOKENS},
token_bytes AS (
    SELECT token, octet_length(encode(token)) AS n, hex(encode(token)) || '00000000' AS digits
    FROM (SELECT DISTINCT token FROM occurrences)
),
token_words AS (
    SELECT token, n, [
        ('0x' || digits[i + 7:i + 8] || digits[i + 5:i + 6] || digits[i + 3:i + 4] || digits[i + 1:i + 2])::HUGEINT
        * 3432918353 % 4294967296 FOR i IN range(0, 2 * n + 1, 8)
    ] AS words
    FROM token_bytes
),
token_mixed AS (
    SELECT token, n, [(k * 32768 % 4294967296 + k // 131072) * 461845907 % 4294967296 FOR k IN words] AS mixed
    FROM token_words
),
token_states AS (
    SELECT token, xor(xor(mixed[-1], n), list_reduce(
        list_prepend(42::HUGEINT, mixed[1:n // 4]),
        lambda h, k: ((xor(h, k) * 8192 % 4294967296 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296
    )) AS h
    FROM token_mixed
),
token_hashes AS (
    SELECT token, (xor(h, h >> 16) + 2147483648) % 4294967296 - 2147483648 AS hash FROM (
        SELECT token, xor(h, h >> 13) * 3266489909 % 4294967296 AS h
        FROM (SELECT token, xor(h, h >> 16) * 2246822507 % 4294967296 AS h FROM token_states)
    )
)"""

TERM_COUNTS = f"""{TOKENS},
counts AS (SELECT movie_id, token AS term, count(*) AS tf FROM occurrences WHERE token <> '' GROUP BY ALL)"""

WORD_COUNTS = f"""{TOKENS},
counts AS (
    SELECT movie_id, term, count(*) AS tf
    FROM (SELECT movie_id, unnest(string_split(token, '|')) AS term FROM occurrences) WHERE term <> '' GROUP BY ALL
)"""

CREDIT_COUNTS = f"""{CATALOG},
pieces AS (
    SELECT movie_id, 'genres' AS field, unnest(string_split(genres, '|')) AS piece FROM catalog
    UNION ALL SELECT movie_id, 'director', director FROM catalog
    UNION ALL SELECT movie_id, 'actors', unnest(string_split(actors, '|')) FROM catalog
),
counts AS (
    SELECT DISTINCT movie_id, field || ':' || name AS term, 1 AS tf
    FROM (SELECT *, trim(regexp_replace(lower(piece), '{WHITE_SPACE}+', ' ', 'g'), ' ') AS name FROM pieces)
    WHERE name <> ''
)"""

BUCKET_COUNTS = f"""{TOKEN_HASHES},
counts AS (
    SELECT movie_id, ((hash % 1000 + 1000) % 1000)::INT AS term, count(*) AS tf
    FROM occurrences JOIN token_hashes USING (token) GROUP BY ALL
)"""

# Requires a preceding CTE named ``counts``.
VECTORS = """
weighted AS (
    SELECT *, tf * ln(((SELECT count(*) FROM catalog) + 1) / (count(*) OVER (PARTITION BY term) + 1)) AS tfidf
    FROM counts
),
vectors AS (
    SELECT *, coalesce(tfidf / nullif(sqrt(sum(tfidf * tfidf) OVER (PARTITION BY movie_id)), 0), 0) AS weight
    FROM weighted
),
cosines AS NOT MATERIALIZED (
    SELECT a.movie_id, b.movie_id AS similar_id, sum(a.weight * b.weight) AS similarity, count(*) AS n_shared
    FROM vectors a JOIN vectors b USING (term) GROUP BY ALL
)"""

TERM_VECTORS = f"{TERM_COUNTS},{VECTORS}"
BUCKET_VECTORS = f"{BUCKET_COUNTS},{VECTORS}"

USABLE_EVENTS = """
usable_events AS (
    SELECT DISTINCT * FROM rating_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
      AND (event_kind = 'remove' OR event_kind = 'rate' AND isfinite(rating))
),
live AS (SELECT * FROM usable_events WHERE event_kind = 'rate')"""

RATING_FIELDS = """
rating_fields AS (
    SELECT line_id, file_name,
           [nullif(regexp_replace(trim(f, ' '), '(?s)^"(.*)"$', '\\1'), '') FOR f IN string_split(line_text, ',')] AS f
    FROM rating_lines WHERE line_text NOT IN ('', 'userId,movieId,rating,timestamp')
),
rating_verdicts AS (
    SELECT *, CASE
        WHEN len(f) <> 4 THEN 'malformed'
        WHEN list_bool_or([NOT regexp_full_match(x, '-?[0-9]+') OR x IS NOT NULL AND try_cast(x AS BIGINT) IS NULL
                           FOR x IN [f[1], f[2], f[4]]])
          OR NOT regexp_full_match(f[3], '-?[0-9]+([.][0-9]+)?') THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM rating_fields
)"""

# Must follow the n_recommended, n_relevant and hits columns in the SELECT list.
RATIOS = """
    coalesce(hits / nullif(n_recommended, 0), 0) AS "precision",
    coalesce(hits / nullif(n_relevant, 0), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1"""
