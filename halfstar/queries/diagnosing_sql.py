"""DuckDB reference queries for `diagnosing`."""

from halfstar.queries._shared_sql import (
    DEFAULT_SCORES_CTE,
    DISTINCT_TOKENS_OR_NULL,
    KNOWN_CTE,
    SHORT_TITLE,
    TERMS_CTE,
    TOTALS_CTE,
    UNREGULARIZED_FIT_CTE,
    fit,
    histogram,
    score,
)

EFFECT_HISTOGRAMS = f"""
WITH {UNREGULARIZED_FIT_CTE}, {TERMS_CTE},
{histogram("SELECT effect, b AS x FROM terms WHERE effect <> 'mean'", "effect", 30)}
SELECT * FROM histogram
"""

LARGEST_RESIDUALS = f"""
WITH {KNOWN_CTE}, {UNREGULARIZED_FIT_CTE}, {score()}, misses AS (
    SELECT user_id, movie_id, rating, rating - mu - b_i AS residual, b_i FROM scored
)
SELECT CAST(row_number() OVER (ORDER BY round(abs(residual), 9) DESC, movie_id, user_id, rating)
            AS INT) AS place,
       user_id, movie_id, {SHORT_TITLE} AS title, residual, b_i
FROM misses LEFT JOIN movies USING (movie_id) QUALIFY place <= 10
"""

BEST_AND_WORST_MOVIES = f"""
WITH {UNREGULARIZED_FIT_CTE}
SELECT side,
       CAST(row_number() OVER (PARTITION BY side ORDER BY direction * round(b_i, 9), movie_id)
            AS INT) AS place,
       movie_id, {SHORT_TITLE} AS title, b_i, n_i AS n
FROM bi LEFT JOIN movies USING (movie_id),
     (VALUES ('best', -1), ('worst', 1)) sides(side, direction)
QUALIFY place <= 10
"""

SHRUNK_MOVIE_RANKING = f"""
WITH {TOTALS_CTE}, effects AS (
    SELECT movie_id, n, (s - n * mu) / n AS b_plain, (s - n * mu) / (n + 2) AS b_shrunk
    FROM totals, (SELECT avg(rating) AS mu FROM ratings)
)
SELECT *, rank() OVER (ORDER BY round(b_plain, 9) DESC) AS place_plain,
          rank() OVER (ORDER BY round(b_shrunk, 9) DESC) AS place_shrunk
FROM effects
"""

ERROR_BY_SUPPORT = f"""
WITH {KNOWN_CTE}, {fit("SELECT unnest([0e0, 2e0]) AS lam")}, {score()}, sides AS (
    SELECT lam, residual, unnest(['movie', 'user']) AS side, unnest([n_i, n_u]) AS support
    FROM scored
)
SELECT side, CAST(2 ** floor(log2(support)) AS BIGINT) AS band, count(*) FILTER (lam = 0) AS n,
       sqrt(avg(residual ** 2) FILTER (lam = 0)) AS rmse_plain,
       sqrt(avg(residual ** 2) FILTER (lam = 2)) AS rmse_shrunk
FROM sides GROUP BY ALL
"""

ERROR_BY_GENRE = f"""
WITH {DEFAULT_SCORES_CTE}
SELECT genre, count(*) AS n, avg(residual) AS mean_residual, sqrt(avg(residual ** 2)) AS rmse
FROM (SELECT residual, unnest({DISTINCT_TOKENS_OR_NULL}) AS genre FROM scored) GROUP BY ALL
"""

MOVIE_ERROR_RANGES = f"""
WITH {DEFAULT_SCORES_CTE}
SELECT movie_id, count(*) AS n, quantile_cont(residual, 0.05) AS p05,
       quantile_cont(residual, 0.25) AS p25, quantile_cont(residual, 0.5) AS p50,
       quantile_cont(residual, 0.75) AS p75, quantile_cont(residual, 0.95) AS p95
FROM scored GROUP BY movie_id
"""

PREDICTION_CALIBRATION = f"""
WITH {DEFAULT_SCORES_CTE}
SELECT floor(round(prediction, 9) * 2) / 2 AS band, count(*) AS n,
       avg(prediction) AS mean_prediction, avg(rating) AS mean_rating,
       sqrt(avg(residual ** 2)) AS rmse,
       sqrt(avg((rating - least(5, greatest(0.5, prediction))) ** 2)) AS rmse_clipped
FROM scored GROUP BY ALL
"""

COLD_START_SCORES = f"""
WITH {fit()}, {score("probe_ratings")}
SELECT CASE WHEN b_u IS NULL AND b_i IS NULL THEN 'both_new'
            WHEN b_u IS NULL THEN 'new_user'
            WHEN b_i IS NULL THEN 'new_movie'
            ELSE 'known' END AS segment,
       count(*) AS n, sqrt(avg((rating - lenient) ** 2)) AS rmse,
       sqrt(avg((rating - mu) ** 2)) AS rmse_mean
FROM scored GROUP BY ALL
"""
