"""DuckDB SQL equivalents of the `fitting` queries."""

from halfstar.queries._shared_sql import (
    DEFAULT_SCORES_CTE,
    HOLDOUT_CURVES_CTE,
    TERMS_CTE,
    UNREGULARIZED_FIT_CTE,
    fit,
    score,
)

GLOBAL_MEAN = "SELECT avg(rating) AS mu FROM ratings"

MOVIE_EFFECTS = f"WITH {UNREGULARIZED_FIT_CTE} SELECT movie_id, b_i, n_i FROM bi"

USER_EFFECTS = f"WITH {UNREGULARIZED_FIT_CTE} SELECT user_id, b_u, n_u FROM bu"

GENRE_EFFECTS = f"WITH {UNREGULARIZED_FIT_CTE} SELECT genres, b_g, n_g FROM bg"

REG_MOVIE_EFFECTS = f"WITH {fit()} SELECT movie_id, b_i, n_i FROM bi"

REG_USER_EFFECTS = f"WITH {fit()} SELECT user_id, b_u, n_u FROM bu"

REG_GENRE_EFFECTS = f"WITH {fit()} SELECT genres, b_g, n_g FROM bg"

TRAIN_MODEL = f"""
WITH {HOLDOUT_CURVES_CTE}, {TERMS_CTE}
SELECT effect, effect_key, b, n, lam FROM terms
WHERE lam = (SELECT coalesce(lam_genres, 0) FROM best)
"""

SCORE_RATINGS = f"""
WITH {fit()}, {score("probe_ratings")}
SELECT user_id, movie_id, rating, rated_ts, b_i, b_u, b_g, prediction, residual FROM scored
"""

RESIDUAL_TERMS = f"""
WITH {DEFAULT_SCORES_CTE}
SELECT user_id, movie_id, rating, rated_ts, prediction, residual, abs(residual) AS abs_error,
       residual ** 2 AS sq_error
FROM scored
"""

RMSE = f"WITH {DEFAULT_SCORES_CTE} SELECT sqrt(avg(residual ** 2)) AS rmse FROM scored"
