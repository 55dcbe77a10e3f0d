"""Select each user's top unrated movies from a global ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.ranking import (
    SortOrder,
    first_rows,
    first_rows_per_group,
    with_position,
)
from halfstar.operators.skew import Lookup
from halfstar.runtime.scratch import checkpoint
from halfstar.sources.schemas import RATING_KEY_COLUMNS

# Maximum number of top movies a user can have rated before falling back to the full ranking.
HEAD_SLACK = 1_000


def find_top_unrated(
    users: DataFrame, rated: DataFrame, movies: DataFrame, order: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` movies per user, excluding pairs in `rated`. `users` must be distinct.

    The result has `place` and the columns of `users` and `movies`. To avoid a cross join, most
    users are matched against only the top of the ranking. The few who have rated most of those
    movies fall back to the gaps between their rated movies in the full ranking.
    """
    limit = k + HEAD_SLACK
    top_movies = first_rows(movies, order, limit).withColumnRenamed("place", "position")
    candidates = F.broadcast(checkpoint(top_movies))
    rated_candidates = rated.select(*RATING_KEY_COLUMNS).join(candidates, "movie_id")
    seen = rated_candidates.groupBy("user_id").agg(
        F.collect_set("position").alias("seen")
    )
    seen_or_empty = F.coalesce("seen", F.array().cast("array<int>"))
    seen_by_user = checkpoint(
        users.join(seen, "user_id", "left").withColumn("seen", seen_or_empty)
    )
    search_depth = F.size("seen") + k
    unrated_positions = F.slice(
        F.array_except(F.sequence(F.lit(1), search_depth), "seen"), 1, k
    )
    top_k = (
        seen_by_user.where(search_depth <= limit)
        .select(
            *users.columns, F.posexplode(unrated_positions).alias("before", "position")
        )
        .join(candidates, "position")
        .select(*users.columns, (F.col("before") + 1).alias("place"), *movies.columns)
    )
    fallback_users = seen_by_user.where(search_depth > limit).drop("seen")
    if fallback_users.isEmpty():
        return top_k
    fallback_top_k = _find_unrated_from_gaps(
        fallback_users.select("user_id"), rated, movies, order, k
    )
    return top_k.unionByName(
        fallback_top_k.join(fallback_users, "user_id").select(*top_k.columns)
    )


def _find_unrated_from_gaps(
    users: DataFrame, rated: DataFrame, movies: DataFrame, order: SortOrder, k: int
) -> DataFrame:
    """Find each user's top `k` unrated movies in the full ranking.

    Each result is at most `k` positions after the start of the ranking or after a rated movie, so
    only those positions need to be checked.
    """
    ranking = checkpoint(with_position(movies, order, "position"))
    rated_pairs = checkpoint(
        Lookup(users, "user_id")
        .join(rated.select(*RATING_KEY_COLUMNS), "left_semi")
        .distinct()
    )
    rated_positions = Lookup(ranking.select("movie_id", "position"), "movie_id").join(
        rated_pairs, "inner"
    )
    gap_starts = rated_positions.select("user_id", "position").unionByName(
        users.withColumn("position", F.lit(0))
    )
    unrated_positions = (
        gap_starts.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(k))))
        .groupBy("user_id", (F.col("position") + F.col("step")).alias("position"))
        .agg(F.min("step").alias("step"))
        .where("step > 0")
    )
    top_k = checkpoint(
        first_rows_per_group(unrated_positions, ["user_id"], ["position"], k)
    )
    return Lookup(ranking, "position").join(top_k, "inner")
