"""DuckDB SQL equivalents of the `updating` queries, as of the end of the feed."""

from halfstar.queries._shared_sql import (
    DISTINCT_TOKENS_OR_NULL,
    EVENTS_CTE,
    LOADED_RATINGS_CTE,
    RATED_DAY,
    TERMS_CTE,
    fit,
    fit_folds,
    score,
)

MERGE_RATING_FEED = f"""
WITH {EVENTS_CTE}, offers AS (
    SELECT user_id, movie_id, rating, rated_ts, NULL AS event_id, 'stored' AS origin FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, rated_ts, event_id, 'feed' FROM events
)
SELECT * EXCLUDE (event_id) FROM offers
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_ts DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC
) = 1
"""

REFRESH_MODEL = f"""
WITH {EVENTS_CTE}, versions AS (
    SELECT 'old' AS fold, user_id, movie_id, rating FROM ratings
    UNION ALL SELECT 'new', user_id, movie_id, rating FROM ratings
    UNION ALL SELECT 'new', user_id, movie_id, rating FROM events
), {fit_folds("FROM versions")}, {TERMS_CTE}
SELECT effect, effect_key, max(b) FILTER (fold = 'old') AS b_old,
       max(b) FILTER (fold = 'new') AS b_new, max(n) FILTER (fold = 'new') AS n
FROM terms GROUP BY effect, effect_key
"""

STREAM_LOAD_RATINGS = f"WITH {LOADED_RATINGS_CTE} SELECT * FROM loaded_ratings"

STREAM_TOP_MOVIES = f"""
WITH {EVENTS_CTE}, totals AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM events GROUP BY ALL)
SELECT movie_id, CAST(rank() OVER (ORDER BY n * s DESC) AS INT) AS place, n, s, title
FROM totals LEFT JOIN movies USING (movie_id) QUALIFY place <= 10
"""

STREAM_DAILY_GENRE_COUNTS = f"""
WITH {EVENTS_CTE}, entries AS (
    SELECT *, unnest({DISTINCT_TOKENS_OR_NULL}) AS genre
    FROM events LEFT JOIN movies USING (movie_id) WHERE rated_ts IS NOT NULL
)
SELECT {RATED_DAY} AS rated_day, genre, count(*) AS n, avg(rating) AS mean_rating,
       count(*) FILTER (epoch_us(arrived_at) > (rated_ts + 86400) * 1000000) AS n_late
FROM entries GROUP BY ALL
"""

STREAM_SCORE_RATINGS = f"""
WITH {EVENTS_CTE}, {fit()}, {score("events")}
SELECT event_id, user_id, movie_id, rating, prediction, residual FROM scored
"""

STREAM_DAILY_RMSE = f"""
WITH {EVENTS_CTE}, {fit()}, {score("events")}
SELECT CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS arrival_day, count(*) AS n,
       count(residual) AS n_scored, sqrt(avg(residual ** 2)) AS rmse
FROM scored GROUP BY ALL
"""

STREAM_LATEST_RATINGS = f"""
WITH {EVENTS_CTE}
SELECT user_id, movie_id, event_id, rating, rated_ts,
       count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
FROM events
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_ts DESC NULLS LAST, event_id DESC
) = 1
"""

STREAM_USER_EFFECTS = f"""
WITH {EVENTS_CTE}, {fit()}, everything AS (
    SELECT user_id, movie_id, rating, false AS is_new FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, true FROM events
)
SELECT user_id, sum(rating - (SELECT mu FROM mean) - coalesce(b_i, 0)) / (count(*) + 2) AS b_u,
       count(*) AS n_u, count(*) FILTER (is_new) AS n_new
FROM everything LEFT JOIN bi USING (movie_id) GROUP BY user_id HAVING n_new > 0
"""
