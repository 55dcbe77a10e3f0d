"""DuckDB SQL equivalents of the `evaluating` queries. Each model is fitted separately, at row level."""

from halfstar.queries._shared_sql import (
    CURVES_CTE,
    DEFAULT_SCORES_CTE,
    LAMBDA_GRID_SQL,
    HOLDOUT_CURVES_CTE,
    KNOWN_CTE,
    LOADED_MOVIES_CTE,
    LOADED_RATINGS_CTE,
    RATED_DAY,
    RELEASE_YEAR,
    fit,
    fit_folds,
    holdout,
    score,
    score_folds,
)
from halfstar.queries.splitting_sql import build_split_ctes


def _flag_best(curve_sql: str, param_cols: str = "lam") -> str:
    return f"""
SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, {param_cols}) = 1 AS is_best
FROM ({curve_sql})"""


def _leaderboard(ratings_table: str, movies_table: str) -> str:
    return f"""
{build_split_ctes(ratings_table)},
{fit(LAMBDA_GRID_SQL, "sets WHERE split = 'train'", movies_table)},
{score("sets WHERE split = 'test'")},
{score("sets WHERE split = 'validation'", "validated")},
{CURVES_CTE}
SELECT 1 AS step, 'Average of Rating' AS method, CAST(NULL AS DOUBLE) AS lam, rmse_mean AS rmse
    FROM plain
UNION ALL SELECT 2, 'Movie Effect Model', lam, rmse_movie FROM plain
UNION ALL SELECT 3, 'Movie Effect and User Effect Model', lam, rmse_user FROM plain
UNION ALL SELECT 4, 'Movie Effect and User Effect and Genres Effect Model', lam, rmse_genres
    FROM plain
UNION ALL SELECT 5, 'Regularized Movie Effect Model', lam_movie, best_movie FROM best
UNION ALL SELECT 6, 'Regularized Movie Effect and User Effect Model', lam_user, best_user FROM best
UNION ALL SELECT 7, 'Regularized Movie Effect and User Effect and Genres Effect Model',
    lam_genres, best_genres FROM best
UNION ALL SELECT 8, 'Final RMSE', lam_genres, sqrt(avg(residual ** 2))
    FROM best LEFT JOIN validated ON lam = lam_genres GROUP BY lam_genres
"""


MEAN_MODEL = f"""
WITH {KNOWN_CTE}, mean AS (SELECT avg(rating) AS mu FROM ratings)
SELECT mu, count(rating) AS n_test, sqrt(avg((rating - mu) ** 2)) AS rmse
FROM mean LEFT JOIN known ON true GROUP BY mu
"""

LAMBDA_SWEEP_MOVIE = f"""
WITH {HOLDOUT_CURVES_CTE} {_flag_best("SELECT lam, rmse_movie AS rmse FROM curves")}
"""

LAMBDA_SWEEP_MOVIE_USER = f"""
WITH {HOLDOUT_CURVES_CTE} {_flag_best("SELECT lam, rmse_user AS rmse FROM curves")}
"""

LAMBDA_SWEEP_MOVIE_USER_GENRE = f"""
WITH {HOLDOUT_CURVES_CTE} {_flag_best("SELECT lam, rmse_genres AS rmse FROM curves")}
"""

BEST_LAMBDA = (
    f"WITH {HOLDOUT_CURVES_CTE} SELECT lam_genres AS lam, best_genres AS rmse FROM best"
)

_FINE_LAMBDA_GRID = """
SELECT round(coarse.lam + range / 100, 2) AS lam FROM coarse, range(-25, 26)
WHERE coarse.lam + range / 100 BETWEEN 0 AND 10
"""
REFINE_LAMBDA = f"""
WITH coarse AS MATERIALIZED ({BEST_LAMBDA}), {KNOWN_CTE}, {fit(_FINE_LAMBDA_GRID)}, {score()}, {CURVES_CTE}
SELECT coarse.lam AS grid_lam, coarse.rmse AS grid_rmse, lam_genres AS lam, best_genres AS rmse
FROM coarse, best
"""

SEPARATE_LAMBDA_SEARCH = f"""
WITH {KNOWN_CTE}, {fit("SELECT CAST(range AS DOUBLE) AS lam FROM range(11)")}, {score()},
settings AS (SELECT a.lam AS lam_i, b.lam AS lam_u FROM lambdas a, lambdas b),
errors AS (
    SELECT lam_i, lam_u,
           sqrt(avg((rating - mu - b_i - b_u * (n_u + lam) / (n_u + lam_u)) ** 2)) AS rmse
    FROM settings LEFT JOIN scored ON lam = lam_i GROUP BY ALL
)
{_flag_best("FROM errors", "lam_i, lam_u")}
"""

TUNED_MODELS = f"""
WITH {HOLDOUT_CURVES_CTE}
SELECT 'Regularized Movie Effect Model' AS method, lam_movie AS lam, best_movie AS rmse FROM best
UNION ALL SELECT 'Regularized Movie Effect and User Effect Model', lam_user, best_user FROM best
UNION ALL SELECT 'Regularized Movie Effect and User Effect and Genres Effect Model',
    lam_genres, best_genres FROM best
"""

MODEL_GAINS = f"""
WITH {HOLDOUT_CURVES_CTE}, additions AS (
    SELECT 'movie' AS addition, rmse_mean AS rmse_before, rmse_movie AS rmse_after FROM plain
    UNION ALL SELECT 'user', rmse_movie, rmse_user FROM plain
    UNION ALL SELECT 'genres', rmse_user, rmse_genres FROM plain
    UNION ALL SELECT 'shrinkage', rmse_genres, best_genres FROM plain, best
)
SELECT *, 100 * (rmse_before - rmse_after) / nullif(rmse_before, 0) AS gain_pct FROM additions
"""

EXTENDED_EFFECT_SCORES = f"""
WITH {DEFAULT_SCORES_CTE}, {score("ratings", "trained")},
dated AS (
    SELECT *, coalesce({RELEASE_YEAR}, -1) AS released,
           coalesce(strftime({RATED_DAY}, '%Y-%m'), '') AS rated
    FROM (SELECT *, true AS trains FROM trained UNION ALL SELECT *, false FROM scored)
    LEFT JOIN (SELECT movie_id, title FROM movies) USING (movie_id)
), with_year AS (
    SELECT *, sum(if(trains, residual, 0)) OVER w / (sum(CAST(trains AS INT)) OVER w + 2) AS b_y
    FROM dated WINDOW w AS (PARTITION BY released)
), with_month AS (
    SELECT *,
           sum(if(trains, residual - b_y, 0)) OVER w / (sum(CAST(trains AS INT)) OVER w + 2) AS b_t
    FROM with_year WINDOW w AS (PARTITION BY rated)
), tested AS (FROM with_month WHERE NOT trains)
SELECT 1 AS step, 'movie' AS effect, sqrt(avg((rating - mu - b_i) ** 2)) AS rmse FROM tested
UNION ALL SELECT 2, 'user', sqrt(avg((rating - mu - b_i - b_u) ** 2)) FROM tested
UNION ALL SELECT 3, 'genres', sqrt(avg(residual ** 2)) FROM tested
UNION ALL SELECT 4, 'release_year', sqrt(avg((residual - b_y) ** 2)) FROM tested
UNION ALL SELECT 5, 'rating_month', sqrt(avg((residual - b_y - b_t) ** 2)) FROM tested
"""

KFOLD_LAMBDA_CURVE = f"""
WITH folded AS (
    SELECT *, ((CAST(user_id AS HUGEINT) + movie_id) % 5 + 5) % 5 = fold AS held
    FROM ratings, range(5) folds(fold)
),
{fit_folds("FROM folded WHERE NOT held", LAMBDA_GRID_SQL)},
{score_folds("FROM folded WHERE held")},
errors AS (
    SELECT lam, sqrt(avg((rating - lenient) ** 2)) AS rmse
    FROM lambdas LEFT JOIN scored USING (lam) GROUP BY lam
)
{_flag_best("FROM errors")}
"""

YEARLY_BACKTEST = f"""
WITH dated AS (SELECT *, year({RATED_DAY}) AS rated_year FROM ratings WHERE rated_ts IS NOT NULL),
folded AS (FROM dated, (SELECT DISTINCT rated_year AS fold FROM dated)),
{fit_folds("FROM folded WHERE rated_year < fold")},
{score_folds("FROM folded WHERE rated_year = fold")}
SELECT CAST(fold AS INT) AS test_year, n_train, count(*) AS n_test,
       sqrt(avg((rating - lenient) ** 2)) AS rmse
FROM scored GROUP BY ALL
"""

_SEEDS = range(1, 6)
SPLIT_SEED_STABILITY = f"""
WITH {", ".join(holdout(f"draw_{seed}", "ratings", "outer", seed) for seed in _SEEDS)},
folded AS ({" UNION ALL ".join(f"SELECT {seed} AS fold, * FROM draw_{seed}" for seed in _SEEDS)}),
{fit_folds("FROM folded WHERE NOT held")},
{score_folds("FROM folded WHERE held")}
SELECT CAST(fold AS INT) AS seed, count(residual) AS n_holdout, sqrt(avg(residual ** 2)) AS rmse
FROM range(1, 6) seeds(fold) LEFT JOIN scored USING (fold) GROUP BY ALL
"""

MODEL_LEADERBOARD = f"WITH {_leaderboard('ratings', 'movies')}"

FINAL_VALIDATION = f"SELECT lam, rmse FROM ({MODEL_LEADERBOARD}) WHERE step = 8"

RUN_FULL_STUDY = f"""
WITH {LOADED_RATINGS_CTE}, {LOADED_MOVIES_CTE}, {_leaderboard("loaded_ratings", "loaded_movies")}
"""
