"""DuckDB SQL equivalents of the `loading` queries."""

from halfstar.queries._shared_sql import (
    LOADED_MOVIES_CTE,
    LOADED_RATINGS_CTE,
    RELEASE_YEAR,
)

LOAD_RATINGS = f"WITH {LOADED_RATINGS_CTE} SELECT * FROM loaded_ratings"

LOAD_MOVIES = f"WITH {LOADED_MOVIES_CTE} SELECT * FROM loaded_movies"

REJECTED_LINES = f"""
WITH {LOADED_RATINGS_CTE}, {LOADED_MOVIES_CTE}
SELECT 'ratings' AS source, line_no, line, reason FROM checked_rating_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'movies', line_no, line, reason FROM checked_movie_lines WHERE reason IS NOT NULL
"""

SPLIT_FIXED = f"""
WITH {LOADED_MOVIES_CTE} SELECT line_no, raw_id AS movie_id, title, genres FROM movie_fields
"""

INPUT_AUDIT = f"""
SELECT 'surplus_copies' AS finding,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS n FROM ratings
UNION ALL SELECT 'repeated_pairs', count(*)
    FROM (SELECT 1 FROM ratings GROUP BY user_id, movie_id HAVING count(*) > 1)
UNION ALL SELECT 'undated', count(*) FROM ratings WHERE rated_ts IS NULL
UNION ALL SELECT 'uncatalogued', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'unrated', count(*) FROM movies ANTI JOIN ratings USING (movie_id)
UNION ALL SELECT 'no_year', count(*) FROM movies WHERE {RELEASE_YEAR} IS NULL
UNION ALL SELECT 'no_genres', count(*) FROM movies WHERE coalesce(genres, '') = ''
UNION ALL SELECT 'unknown_user', count(*) FROM probe_ratings ANTI JOIN ratings USING (user_id)
UNION ALL SELECT 'unknown_movie', count(*) FROM probe_ratings ANTI JOIN ratings USING (movie_id)
UNION ALL SELECT 'seen_pair', count(*)
    FROM probe_ratings SEMI JOIN ratings USING (user_id, movie_id)
"""
