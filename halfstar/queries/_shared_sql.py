"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

RELEASE_YEAR = r"try_cast(regexp_extract(title, '[/(]([0-9]{4})[/)]$', 1) AS INT)"
SHORT_TITLE = r"regexp_replace(title, '[/(][0-9]{4}[/)]$', '')"
TOKENS = "string_split(genres, '|')"
TOKENS_OR_NULL = f"coalesce({TOKENS}, [NULL])"
DISTINCT_TOKENS = f"list_distinct({TOKENS})"
DISTINCT_TOKENS_OR_NULL = f"coalesce({DISTINCT_TOKENS}, [NULL])"
RATED_DAY = "CAST(DATE '1970-01-01' + CAST(floor(rated_ts / 86400) AS INT) AS DATE)"
LAMBDA_GRID_SQL = "SELECT CAST(range AS DOUBLE) / 4 AS lam FROM range(41)"

ENRICHED_CTE = "enriched AS (FROM ratings LEFT JOIN movies USING (movie_id))"
TOTALS_CTE = "totals AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM ratings GROUP BY ALL)"
KNOWN_CTE = """
known AS (
    FROM probe_ratings
    WHERE user_id IN (SELECT user_id FROM ratings) AND movie_id IN (SELECT movie_id FROM ratings)
)"""
EVENTS_CTE = """
events AS (
    SELECT DISTINCT * FROM rating_feed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
)"""

LOADED_RATINGS_CTE = r"""
rating_fields AS (
    SELECT *, [trim(field, ' ') FOR field IN regexp_split_to_array(line, '::|\t')] AS f
    FROM rating_lines
), checked_rating_lines AS (
    SELECT *, CASE
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'user_id'
        WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'movie_id'
        WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[05]0*)?') THEN 'rating'
        WHEN NOT coalesce(try_cast(f[3] AS DOUBLE) BETWEEN 0.5 AND 5, false) THEN 'rating'
        WHEN NOT regexp_full_match(f[4], '[0-9]{0,18}') THEN 'rated_ts'
    END AS reason
    FROM rating_fields
), loaded_ratings AS (
    SELECT try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
           try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS rated_ts
    FROM checked_rating_lines WHERE reason IS NULL
)"""

LOADED_MOVIES_CTE = """
movie_fields AS (
    SELECT line_no, line, f[1] AS raw_id, coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres,
           CASE WHEN regexp_full_match(f[1], ' *[0-9]{1,18} *')
                THEN CAST(trim(f[1]) AS BIGINT) END AS movie_id
    FROM (SELECT *, string_split(line, '::') AS f FROM movie_lines)
), checked_movie_lines AS (
    SELECT *, CASE
        WHEN movie_id IS NULL THEN 'movie_id'
        WHEN row_number() OVER (PARTITION BY movie_id ORDER BY title, genres, line_no) > 1
            THEN 'repeated_id'
    END AS reason
    FROM movie_fields
), loaded_movies AS (
    SELECT movie_id, title, genres FROM checked_movie_lines WHERE reason IS NULL
)"""


def holdout(
    name: str, source: str, salt: str, seed: int = 1, extra: str = "NULL"
) -> str:
    """Build the CTE `name`, which adds `stratum`, `drawn` and `held` to the rows of `source`.

    `extra` is a SQL expression appended to each row's hash input.
    """
    return f"""
{name}_breaks AS (
    SELECT min(rating) AS lowest,
           list_distinct(quantile_cont(rating, [0.25, 0.5, 0.75])) AS quartiles
    FROM {source}
), {name}_hashed AS (
    SELECT user_id, movie_id, rating, rated_ts,
           CAST(len([q FOR q IN quartiles IF q > lowest AND q < rating]) AS INT) AS stratum,
           md5(concat_ws(':', '{salt}', {seed}, user_id, movie_id, CAST(rating * 2 AS INT),
                         rated_ts, {extra})) AS digest
    FROM {source}, {name}_breaks
), {name}_drawn AS MATERIALIZED (
    SELECT * EXCLUDE (digest),
           row_number() OVER (PARTITION BY stratum ORDER BY digest)
               <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS drawn
    FROM {name}_hashed
), {name} AS MATERIALIZED (
    SELECT *, drawn AND NOT bool_and(drawn) OVER (PARTITION BY user_id)
                    AND NOT bool_and(drawn) OVER (PARTITION BY movie_id) AS held
    FROM {name}_drawn
)"""


def fit(
    lambdas: str = "SELECT 2e0 AS lam", train: str = "ratings", movies: str = "movies"
) -> str:
    """Build the `fit_folds` CTEs for a single training set."""
    return fit_folds(f"SELECT 0 AS fold, * FROM {train}", lambdas, movies)


def fit_folds(
    train: str, lambdas: str = "SELECT 2e0 AS lam", movies: str = "movies"
) -> str:
    """Build the CTEs `mean`, `bi`, `bu` and `bg`, with one additive model per `fold` and `lam`."""
    return f"""
lambdas AS ({lambdas}),
catalogue AS (SELECT movie_id, genres FROM {movies}),
fitted AS (
    SELECT fold, lam, user_id, movie_id, genres, rating
    FROM ({train}) LEFT JOIN catalogue USING (movie_id), lambdas
), mean AS (
    SELECT fold, lam, avg(rating) AS mu, count(*) AS n FROM fitted GROUP BY ALL
), bi AS (
    SELECT fold, lam, movie_id, sum(rating - mu) / (count(*) + lam) AS b_i, count(*) AS n_i
    FROM fitted JOIN mean USING (fold, lam)
    GROUP BY fold, lam, movie_id
), bu AS (
    SELECT fold, lam, user_id, sum(rating - mu - b_i) / (count(*) + lam) AS b_u, count(*) AS n_u
    FROM fitted JOIN mean USING (fold, lam) JOIN bi USING (fold, lam, movie_id)
    GROUP BY fold, lam, user_id
), bg AS (
    SELECT fold, lam, genres, sum(rating - mu - b_i - b_u) / (count(*) + lam) AS b_g,
           count(*) AS n_g
    FROM fitted JOIN mean USING (fold, lam) JOIN bi USING (fold, lam, movie_id)
                JOIN bu USING (fold, lam, user_id)
    GROUP BY fold, lam, genres
)"""


def score(source: str = "known", name: str = "scored") -> str:
    """Build the `score_folds` CTE for the single-fold models defined by `fit`."""
    return score_folds(f"SELECT 0 AS fold, * FROM {source}", name)


def score_folds(source_sql: str, name: str = "scored") -> str:
    """Build the CTE `name`, which joins the input rows to each model's terms and scores them.

    For an unseen key, `prediction` and `residual` are null and `lenient` treats the effect as 0.
    """
    return f"""
{name} AS (
    SELECT known_terms.*, b_g, n_g,
           mu + b_i + b_u + b_g AS prediction, rating - prediction AS residual,
           mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(b_g, 0) AS lenient
    FROM (
        FROM ({source_sql}) LEFT JOIN catalogue USING (movie_id)
        JOIN (SELECT fold, lam, mu, n AS n_train FROM mean) USING (fold)
        LEFT JOIN bi USING (fold, lam, movie_id) LEFT JOIN bu USING (fold, lam, user_id)
    ) known_terms
    LEFT JOIN bg ON bg.fold = known_terms.fold AND bg.lam = known_terms.lam
                AND bg.genres IS NOT DISTINCT FROM known_terms.genres
)"""


TERMS_CTE = """
terms AS (
    SELECT fold, lam, 'mean' AS effect, CAST(NULL AS VARCHAR) AS effect_key, mu AS b, n FROM mean
    UNION ALL SELECT fold, lam, 'movie', CAST(movie_id AS VARCHAR), b_i, n_i FROM bi
    UNION ALL SELECT fold, lam, 'user', CAST(user_id AS VARCHAR), b_u, n_u FROM bu
    UNION ALL SELECT fold, lam, 'genres', genres, b_g, n_g FROM bg
)"""

CURVES_CTE = """
curves AS (
    SELECT lam,
           sqrt(avg((rating - mu) ** 2)) AS rmse_mean,
           sqrt(avg((rating - mu - b_i) ** 2)) AS rmse_movie,
           sqrt(avg((rating - mu - b_i - b_u) ** 2)) AS rmse_user,
           sqrt(avg(residual ** 2)) AS rmse_genres
    FROM lambdas LEFT JOIN scored USING (lam) GROUP BY lam
), plain AS (
    FROM curves WHERE lam = 0
), best AS (
    SELECT first(lam ORDER BY rmse_movie, lam) FILTER (rmse_movie IS NOT NULL) AS lam_movie,
           first(lam ORDER BY rmse_user, lam) FILTER (rmse_user IS NOT NULL) AS lam_user,
           first(lam ORDER BY rmse_genres, lam) FILTER (rmse_genres IS NOT NULL) AS lam_genres,
           min(rmse_movie) AS best_movie, min(rmse_user) AS best_user,
           min(rmse_genres) AS best_genres
    FROM curves
)"""

DEFAULT_SCORES_CTE = f"{KNOWN_CTE}, {fit()}, {score()}"
HOLDOUT_CURVES_CTE = f"{KNOWN_CTE}, {fit(LAMBDA_GRID_SQL)}, {score()}, {CURVES_CTE}"
UNREGULARIZED_FIT_CTE = fit("SELECT 0e0 AS lam")


def histogram(
    values_sql: str, series: str, num_bins: int, edge_template: str = "{}"
) -> str:
    """Build the `histogram` CTE from rows of (`series`, x).

    `edge_template` is a SQL template that converts a bin edge from the axis scale to output units.
    """
    return f"""
points AS ({values_sql}),
axes AS (
    SELECT {series}, min(x) AS lowest, max(x) AS highest,
           CASE WHEN highest - lowest >= 1e-9 THEN (highest - lowest) / {num_bins - 1} END AS w,
           floor(lowest / w + 0.5) AS k
    FROM points GROUP BY {series}
), filled AS (
    SELECT {series}, greatest(0, ceil(x / w - 0.5 - 1e-8) - k) AS bin, count(*) AS n
    FROM points JOIN axes USING ({series}) GROUP BY ALL
), histogram AS (
    SELECT {series}, CAST(bin AS INT) AS bin,
           {edge_template.format("coalesce((k + bin - 0.5) * w, lowest)")} AS lo,
           {edge_template.format("coalesce((k + bin + 0.5) * w, highest)")} AS hi,
           coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(if(w IS NULL, 1, {num_bins}))) AS bin FROM axes)
    LEFT JOIN filled USING ({series}, bin)
)"""
