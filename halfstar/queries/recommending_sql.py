"""DuckDB SQL equivalents of the `recommending` queries, using brute force over all pairs."""

from halfstar.queries._shared_sql import DISTINCT_TOKENS, TOTALS_CTE, fit, score

RECOMMEND_MOVIES = f"""
WITH {fit()}, ranking AS (
    SELECT movie_id, b_i + b_g AS appeal,
           row_number() OVER (ORDER BY round(b_i + b_g, 9) DESC, movie_id) AS position
    FROM bi JOIN movies USING (movie_id) JOIN bg ON bg.genres IS NOT DISTINCT FROM movies.genres
), offers AS (
    SELECT user_id, movie_id, position, (SELECT mu FROM mean) + b_u + appeal AS prediction
    FROM bu JOIN ranking ON position <= n_u + 10
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY position) AS INT) AS place,
       movie_id, prediction
FROM offers ANTI JOIN ratings USING (user_id, movie_id) QUALIFY place <= 10
"""

RECOMMENDATION_QUALITY = f"""
WITH {TOTALS_CTE}, rankings AS (
    SELECT movie_id, unnest(['effect', 'popular']) AS ranker,
           unnest([round((s - n * mu) / (n + 2), 9), n * s]) AS merit
    FROM totals, (SELECT avg(rating) AS mu FROM ratings)
), liked AS (
    SELECT DISTINCT user_id, movie_id
    FROM probe_ratings ANTI JOIN ratings USING (user_id, movie_id)
    WHERE rating >= 4 AND user_id IN (SELECT user_id FROM ratings)
), likers AS (
    SELECT user_id, count(*) AS n_liked FROM liked GROUP BY ALL
), lists AS (
    SELECT ranker, user_id, movie_id, n_liked
    FROM (FROM likers, rankings) ANTI JOIN ratings USING (user_id, movie_id)
    QUALIFY row_number() OVER (PARTITION BY ranker, user_id ORDER BY merit DESC, movie_id) <= 10
), found AS (
    FROM lists SEMI JOIN liked USING (user_id, movie_id)
)
SELECT ranker, n_user, count(movie_id) AS hits,
       count(movie_id) / nullif(10 * n_user, 0) AS precision_at_10,
       coalesce(sum(1 / n_liked), 0) / nullif(n_user, 0) AS recall_at_10
FROM (SELECT unnest(['effect', 'popular']) AS ranker, (SELECT count(*) FROM likers) AS n_user)
LEFT JOIN found USING (ranker) GROUP BY ranker, n_user
"""

USER_GENRE_AFFINITY = f"""
WITH {fit()}, {score("ratings")}
SELECT user_id, genre, count(*) AS n, sum(rating - mu - b_i - b_u) / (count(*) + 2) AS affinity
FROM (SELECT *, unnest({DISTINCT_TOKENS}) AS genre FROM scored) GROUP BY ALL
"""

SIMILAR_MOVIES = """
WITH latest AS (
    FROM ratings
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_ts DESC NULLS LAST, rating DESC) = 1
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
           corr(a.rating, b.rating) AS similarity
    FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL
    HAVING count(*) >= 10 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id
                               ORDER BY round(similarity, 9) DESC, other_movie_id) AS INT) AS place,
       other_movie_id, n_common, similarity
FROM pairs WHERE round(similarity, 9) > 0 QUALIFY place <= 10
"""

NEIGHBOUR_PREDICTIONS = f"""
WITH {fit()}, {score("ratings", "trained")}, {score("probe_ratings")},
residuals AS (
    SELECT user_id, movie_id, avg(residual) AS e FROM trained GROUP BY ALL
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other,
           sum(a.e * b.e) / nullif(sqrt(sum(a.e ** 2) * sum(b.e ** 2)), 0)
               * count(*) / (count(*) + 100) AS similarity
    FROM residuals a JOIN residuals b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 10
), neighbours AS (
    FROM pairs WHERE round(similarity, 9) > 0
    QUALIFY row_number() OVER (PARTITION BY movie_id
                               ORDER BY round(similarity, 9) DESC, other) <= 40
), corrections AS (
    SELECT p.user_id, p.movie_id, count(*) AS n,
           sum(similarity * e) / (sum(similarity) + 0.2) AS correction
    FROM (SELECT DISTINCT user_id, movie_id FROM probe_ratings) p
    JOIN neighbours USING (movie_id)
    JOIN residuals r ON r.user_id = p.user_id AND r.movie_id = other
    GROUP BY ALL
)
SELECT user_id, movie_id, rating, rated_ts, lenient AS baseline, coalesce(n, 0) AS n_neighbours,
       least(5, greatest(0.5, lenient + coalesce(correction, 0))) AS prediction
FROM scored LEFT JOIN corrections USING (user_id, movie_id)
"""
