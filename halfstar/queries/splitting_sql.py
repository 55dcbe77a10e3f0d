"""DuckDB SQL equivalents of the `splitting` queries."""

from halfstar.queries._shared_sql import (
    KNOWN_CTE,
    LOADED_MOVIES_CTE,
    LOADED_RATINGS_CTE,
    RELEASE_YEAR,
    holdout,
)


def build_split_ctes(ratings_table: str) -> str:
    """Build the CTEs defining `sets`, which labels each row of `ratings_table` with its `split`."""
    return f"""
{holdout("first_draw", ratings_table, "outer")},
dev AS (FROM first_draw WHERE NOT held),
{holdout("second_draw", "dev", "inner")},
sets AS (
    SELECT user_id, movie_id, rating, rated_ts, 'validation' AS split FROM first_draw WHERE held
    UNION ALL
    SELECT user_id, movie_id, rating, rated_ts, if(held, 'test', 'train') FROM second_draw
)"""


RATING_STRATA = """
WITH quantiles AS (
    SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS breaks
    FROM ratings
), placed AS (
    SELECT breaks, CAST(len([b FOR b IN breaks[2:] IF b < rating]) AS INT) AS stratum
    FROM ratings, quantiles
)
SELECT stratum, breaks[stratum + 1] AS lo, coalesce(breaks[stratum + 2], breaks[1]) AS hi,
       count(*) AS n, (count(*) + 9) // 10 AS quota
FROM placed GROUP BY stratum, breaks
"""

PRICE_STRATA = """
WITH prices AS (
    SELECT if(isfinite(l_extendedprice), l_extendedprice, NULL) AS price FROM lineitem
), quantiles AS (
    SELECT list_sort(list_distinct(quantile_cont(price, [0, 0.25, 0.5, 0.75, 1]))) AS breaks
    FROM prices
), placed AS (
    SELECT breaks, len([b FOR b IN breaks[2:] IF b < price]) AS passed,
           if(price IS NULL, NULL, CAST(passed AS INT)) AS stratum
    FROM prices, quantiles
)
SELECT stratum, breaks[stratum + 1] AS lo, coalesce(breaks[stratum + 2], lo) AS hi,
       count(*) AS n, (count(*) + 9) // 10 AS quota
FROM placed GROUP BY stratum, breaks
"""

STRATIFIED_DRAW = f"""
WITH numbered AS (
    SELECT *, '#' || row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_ts) AS ordinal
    FROM ratings
), {holdout("draw", "numbered", "outer", extra="ordinal")}
SELECT * EXCLUDE (held) FROM draw
"""

THREE_WAY_SPLIT = f"WITH {build_split_ctes('ratings')} SELECT * FROM sets"

PREPARE_DATASETS = f"""
WITH {LOADED_RATINGS_CTE}, {LOADED_MOVIES_CTE}, {holdout("draw", "loaded_ratings", "outer")}
SELECT user_id, movie_id, rating, rated_ts, title, genres, if(held, 'validation', 'dev') AS split
FROM draw LEFT JOIN loaded_movies USING (movie_id)
"""

HOLDOUT_SHIFT = f"""
WITH dated AS (
    SELECT *, {RELEASE_YEAR} AS year_released
    FROM (SELECT *, 0 AS held FROM ratings UNION ALL SELECT *, 1 FROM probe_ratings)
    LEFT JOIN movies USING (movie_id)
), measured AS (
    SELECT held, unnest(['rating', 'rated_ts', 'year_released']) AS column_name,
           unnest([rating, rated_ts, year_released]) AS x
    FROM dated
), sizes AS (
    SELECT column_name, count(x) FILTER (held = 0) AS n_train,
           count(x) FILTER (held = 1) AS n_holdout, nullif(n_train * n_holdout, 0) AS n_pairs
    FROM (VALUES ('rating'), ('rated_ts'), ('year_released')) AS compared(column_name)
    LEFT JOIN measured USING (column_name) GROUP BY column_name
), widest AS (
    SELECT DISTINCT ON (column_name) column_name, x,
           abs(sum(1 - held) OVER up_to * n_holdout - sum(held) OVER up_to * n_train) AS gap
    FROM measured JOIN sizes USING (column_name) WHERE x IS NOT NULL AND n_pairs > 0
    WINDOW up_to AS (PARTITION BY column_name ORDER BY x)
    ORDER BY column_name, gap DESC, x
)
SELECT column_name, n_train, n_holdout, gap / n_pairs AS distance, x AS widest_at,
       sqrt((n_train + n_holdout) / n_pairs * ln(2 / 0.01) / 2) AS threshold,
       distance > threshold AS shifted
FROM sizes LEFT JOIN widest USING (column_name)
"""

KNOWN_KEY_RATINGS = f"WITH {KNOWN_CTE} SELECT * FROM known"

UNMATCHED_RATINGS = """
SELECT p.* FROM probe_ratings p
ANTI JOIN ratings r ON p.user_id = r.user_id AND p.movie_id = r.movie_id AND p.rating = r.rating
                   AND p.rated_ts IS NOT DISTINCT FROM r.rated_ts
"""

REPAIR_HOLDOUT = """
WITH checked AS (
    SELECT *, user_id NOT IN (SELECT user_id FROM ratings)
              OR movie_id NOT IN (SELECT movie_id FROM ratings) AS moved
    FROM probe_ratings
)
SELECT *, 'train' AS split, false AS moved FROM ratings
UNION ALL
SELECT * EXCLUDE (moved), if(moved, 'train', 'holdout'), moved FROM checked
"""
