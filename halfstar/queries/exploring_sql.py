"""DuckDB SQL equivalents of the `exploring` queries."""

from halfstar.queries._shared_sql import (
    DISTINCT_TOKENS,
    DISTINCT_TOKENS_OR_NULL,
    ENRICHED_CTE,
    RATED_DAY,
    SHORT_TITLE,
    TOKENS,
    TOKENS_OR_NULL,
    TOTALS_CTE,
    RELEASE_YEAR,
    histogram,
)

ENRICH_RATINGS = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

SPLIT_RELEASE_YEAR = f"""
SELECT movie_id, {SHORT_TITLE} AS title, {RELEASE_YEAR} AS year_released, genres FROM movies
"""

RATING_GENRE_ROWS = f"""
WITH {ENRICHED_CTE}
SELECT user_id, movie_id, rating, rated_ts, unnest({TOKENS_OR_NULL}) AS genre FROM enriched
"""

PREVIEW_RATINGS = f"""
WITH {ENRICHED_CTE}
SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id, rated_ts NULLS LAST, rating) AS INT)
           AS place, *
FROM enriched QUALIFY place <= 6
"""

_PROFILED_COLUMNS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_ts": "bigint",
    "title": "string",
    "genres": "string",
}
PROFILE_RATINGS = f"WITH {ENRICHED_CTE}" + " UNION ALL ".join(
    f"""
    SELECT {position} AS place, '{name}' AS column_name, '{data_type}' AS data_type,
           count(*) AS n_rows, count(*) - count({name}) AS n_null,
           CAST(min({name}) AS VARCHAR) AS example
    FROM enriched"""
    for position, (name, data_type) in enumerate(_PROFILED_COLUMNS.items(), 1)
)

DISTINCT_COUNTS = """
SELECT count(DISTINCT user_id) AS n_user, count(DISTINCT movie_id) AS n_movie FROM ratings
"""

GENRE_AUDIENCE = f"""
WITH {ENRICHED_CTE}
SELECT genre, count(DISTINCT user_id) AS n_user, count(DISTINCT movie_id) AS n_movie
FROM (SELECT *, unnest({DISTINCT_TOKENS_OR_NULL}) AS genre FROM enriched) GROUP BY genre
"""

MONTHLY_AUDIENCE = f"""
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', {RATED_DAY}) AS first_day
    FROM ratings WHERE rated_ts IS NOT NULL
), spaced AS (
    SELECT *, date_diff('month', lag(first_day) OVER own, first_day) AS pause
    FROM active WINDOW own AS (PARTITION BY user_id ORDER BY first_day)
)
SELECT year(first_day) * 100 + month(first_day) AS month, count(*) AS n_active,
       count(*) FILTER (pause IS NULL) AS n_new, count(*) FILTER (pause = 1) AS n_retained,
       count(*) FILTER (pause > 1) AS n_returning
FROM spaced GROUP BY first_day
"""

USER_COHORTS = f"""
WITH active AS (
    SELECT DISTINCT user_id, year({RATED_DAY}) AS rated_year FROM ratings WHERE rated_ts IS NOT NULL
), users AS (
    SELECT user_id, min(rated_year) AS first_year FROM active GROUP BY user_id
), cohorts AS (
    SELECT first_year, count(*) AS n_cohort FROM users GROUP BY first_year
)
SELECT first_year, rated_year, count(*) AS n_active, n_cohort, count(*) / n_cohort AS retention
FROM active JOIN users USING (user_id) JOIN cohorts USING (first_year)
GROUP BY first_year, rated_year, n_cohort
"""

DISTINCT_MOVIES = f"WITH {ENRICHED_CTE} SELECT DISTINCT movie_id, {SHORT_TITLE} AS title FROM enriched"

RATINGS_PER_MOVIE = "SELECT movie_id, count(*) AS n FROM ratings GROUP BY ALL"

RATINGS_PER_USER = "SELECT user_id, count(*) AS n FROM ratings GROUP BY ALL"

MOVIE_STATS = f"""
WITH {TOTALS_CTE}
SELECT movie_id, n, s, {SHORT_TITLE} AS title FROM totals LEFT JOIN movies USING (movie_id)
"""

TOP_MOVIES = f"""
SELECT movie_id, CAST(rank() OVER (ORDER BY n * s DESC) AS INT) AS place, n, s, title
FROM ({MOVIE_STATS}) QUALIFY place <= 10
"""

TOP_MOVIES_PER_GENRE = f"""
WITH {TOTALS_CTE}, entries AS (
    SELECT *, unnest({DISTINCT_TOKENS}) AS genre FROM totals JOIN movies USING (movie_id)
)
SELECT genre, movie_id, CAST(rank() OVER (PARTITION BY genre ORDER BY n * s DESC) AS INT) AS place,
       n, s, title
FROM entries QUALIFY place <= 10
"""

RATINGS_PER_RELEASE_YEAR = f"""
WITH {ENRICHED_CTE}, years AS (
    SELECT {RELEASE_YEAR} AS year_released, count(*) AS n_rating FROM enriched GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY n_rating DESC, year_released NULLS LAST) = 1 AS is_peak
FROM years
"""

PEAK_RELEASE_YEAR = (
    f"SELECT year_released FROM ({RATINGS_PER_RELEASE_YEAR}) WHERE is_peak"
)

GENRE_VOCABULARY = f"""
SELECT DISTINCT unnest({TOKENS}) AS genre FROM movies SEMI JOIN ratings USING (movie_id)
"""

RATINGS_PER_GENRE = (
    f"SELECT genre, count(*) AS n FROM ({RATING_GENRE_ROWS}) GROUP BY ALL"
)

GENRE_RANKING = f"""
SELECT *, CAST(row_number() OVER (ORDER BY n, genre NULLS LAST) AS INT) AS place
FROM ({RATINGS_PER_GENRE})
"""

GENRE_MATCH_COUNTS = f"""
WITH {ENRICHED_CTE}, lists AS (
    SELECT genres, count(*) AS n FROM enriched WHERE genres IS NOT NULL GROUP BY ALL
)
SELECT genre, CAST(sum(n * CAST(try(regexp_matches(genres, genre)) AS INT)) AS BIGINT) AS n
FROM ({GENRE_VOCABULARY}), lists GROUP BY genre
"""

_ACTIVITY = """
SELECT 'movie' AS side, count(*) AS n FROM ratings GROUP BY movie_id
UNION ALL SELECT 'user', count(*) FROM ratings GROUP BY user_id
"""
ACTIVITY_HISTOGRAMS = f"""
WITH {histogram(f"SELECT side, log10(n) AS x FROM ({_ACTIVITY})", "side", 20, "pow(10, {})")}
SELECT * FROM histogram
"""

RATING_GRAPH_COMPONENTS = """
WITH RECURSIVE homes AS (
    SELECT DISTINCT movie_id, min(movie_id) OVER (PARTITION BY user_id) AS home FROM ratings
), links AS (
    SELECT movie_id AS a, home AS b FROM homes UNION SELECT home, movie_id FROM homes
), reached(start, movie_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) >= a
    UNION
    SELECT start, b FROM reached JOIN links ON a = movie_id WHERE b > start
), labels AS (
    SELECT movie_id, min(start) AS component_id FROM reached GROUP BY ALL
)
SELECT component_id, count(DISTINCT user_id) AS n_user, count(DISTINCT movie_id) AS n_movie,
       count(*) AS n_rating
FROM ratings JOIN labels USING (movie_id) GROUP BY ALL
"""

EXPLORATION_REPORT = f"""
SELECT 'overview' AS section, 'ratings' AS label, count(*) AS n FROM ratings
UNION ALL SELECT 'overview', 'users', count(DISTINCT user_id) FROM ratings
UNION ALL SELECT 'overview', 'movies', count(DISTINCT movie_id) FROM ratings
UNION ALL SELECT 'top_movie', CAST(movie_id AS VARCHAR), n FROM ({TOP_MOVIES})
UNION ALL SELECT 'release_year', CAST(year_released AS VARCHAR), n_rating
    FROM ({RATINGS_PER_RELEASE_YEAR})
UNION ALL SELECT 'peak_year', CAST(year_released AS VARCHAR), n_rating
    FROM ({RATINGS_PER_RELEASE_YEAR}) WHERE is_peak
UNION ALL SELECT 'genre', genre, n FROM ({RATINGS_PER_GENRE})
UNION ALL SELECT side || '_activity', CAST(n AS VARCHAR), count(*) FROM ({_ACTIVITY}) GROUP BY ALL
"""
