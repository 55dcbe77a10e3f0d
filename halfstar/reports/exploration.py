"""Exploratory reports on ratings, movies, genres and user activity.

A `rated_movies` argument expects the per-movie output of `catalogue.aggregate_rated_movies`, so
several reports can share one scan of the ratings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import distinct_genre_tokens
from halfstar.functions.scores import popularity
from halfstar.functions.titles import extract_release_year, strip_release_year
from halfstar.operators.bitmaps import count_distinct_ids
from halfstar.operators.catalogue import explode_genres, join_catalogue
from halfstar.operators.histograms import compute_histogram
from halfstar.operators.patterns import count_matches
from halfstar.operators.profile import profile_table
from halfstar.operators.ranking import (
    first_rows,
    flag_lowest,
    top_with_ties,
    with_position,
)
from halfstar.runtime.frames import union_all
from halfstar.runtime.scratch import checkpoint
from halfstar.sources.schemas import RATING_COLUMNS

TOP_LIST_LENGTH = 10
ACTIVITY_BINS = 20
SIDE_KEY_COLUMNS = {"movie": "movie_id", "user": "user_id"}


def preview_ratings(ratings: DataFrame, movies: DataFrame, k: int = 6) -> DataFrame:
    """Return the first `k` ratings by user, movie, timestamp and rating, with title and genres."""
    order_by = ["user_id", "movie_id", F.asc_nulls_last("rated_ts"), "rating"]
    preview = first_rows(ratings.select(*RATING_COLUMNS), order_by, k)
    return join_catalogue(preview, movies).select(
        "place", *RATING_COLUMNS, "title", "genres"
    )


def profile_ratings(ratings: DataFrame, rated_movies: DataFrame) -> DataFrame:
    """Profile the columns of `ratings` as if title and genres had been joined to it."""
    text_profile = profile_table(
        rated_movies.select("title", "genres", "n"), "n", len(RATING_COLUMNS) + 1
    )
    return profile_table(ratings.select(*RATING_COLUMNS)).unionByName(text_profile)


def distinct_counts(ratings: DataFrame) -> DataFrame:
    """Return exact distinct counts of users and movies."""
    return count_distinct_ids(ratings, ["user_id", "movie_id"]).toDF(
        "n_user", "n_movie"
    )


def count_ratings_by(ratings: DataFrame, key: str) -> DataFrame:
    """Return the rating count `n` for each value of the `key` column."""
    return ratings.groupBy(key).agg(F.count("*").alias("n"))


def get_movie_stats(rated_movies: DataFrame) -> DataFrame:
    """Return each rated movie's rating count, rating sum and title without the release year."""
    return rated_movies.select(
        "movie_id", "n", "s", strip_release_year("title").alias("title")
    )


def top_movies(totals: DataFrame, k: int = TOP_LIST_LENGTH) -> DataFrame:
    """Return the `k` most popular movies in (movie_id, n, s). Ties can yield more than `k` rows."""
    return top_with_ties(totals, popularity(), k).select("movie_id", "place", "n", "s")


def get_top_movies_per_genre(
    rated_movies: DataFrame, k: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Return the `k` most popular movies in each genre, including ties."""
    exploded = rated_movies.withColumn(
        "genre", F.explode(distinct_genre_tokens("genres"))
    )
    ranked = top_with_ties(exploded, popularity(), k, by=["genre"])
    return ranked.select("genre", "movie_id", "place", "n", "s", "title")


def count_ratings_by_year(rated_movies: DataFrame) -> DataFrame:
    """Count ratings per release year, including null. `is_peak` flags the earliest peak year."""
    year = extract_release_year("title").alias("year_released")
    counts = rated_movies.groupBy(year).agg(F.sum("n").alias("n_rating"))
    sort_key = F.struct(-F.col("n_rating"), F.isnull("year_released"), "year_released")
    return flag_lowest(counts, sort_key, "is_peak")


def count_ratings_by_genre_list(rated_movies: DataFrame) -> DataFrame:
    """Count ratings per distinct genre list. There are far fewer lists than movies."""
    return rated_movies.groupBy("genres").agg(F.sum("n").alias("n"))


def count_ratings_by_genre(rated_movies: DataFrame) -> DataFrame:
    """Count ratings per genre token, including duplicate tokens. Missing lists fall under null."""
    return (
        explode_genres(rated_movies.select("genres", "n"))
        .groupBy("genre")
        .agg(F.sum("n").alias("n"))
    )


def rank_genres(rated_movies: DataFrame) -> DataFrame:
    """Return `count_ratings_by_genre` with each genre's `place`, from least to most rated."""
    ranked = with_position(
        count_ratings_by_genre(rated_movies), ["n", F.asc_nulls_last("genre")], "place"
    )
    return ranked.withColumn("place", F.col("place").cast("int"))


def get_distinct_genres(rated_movies: DataFrame) -> DataFrame:
    """Return the distinct `genre` tokens across all rated movies."""
    return rated_movies.select(
        F.explode(distinct_genre_tokens("genres")).alias("genre")
    ).distinct()


def count_genre_matches(rated_movies: DataFrame) -> DataFrame:
    """Count the ratings whose genre list matches each token, treated as a regular expression.

    Unlike `count_ratings_by_genre`, this also counts genres whose name contains the token.
    """
    genre_lists = checkpoint(
        count_ratings_by_genre_list(rated_movies.where(F.isnotnull("genres")))
    )
    counts = count_matches(
        get_distinct_genres(genre_lists).toDF("pattern"), genre_lists.toDF("text", "n")
    )
    return counts.withColumnRenamed("pattern", "genre")


def compute_activity_distribution(ratings: DataFrame) -> DataFrame:
    """Return the number of ids `n` for each `side` ('movie' or 'user') and rating count `value`."""
    counts = union_all(
        count_ratings_by(ratings, key).select(
            F.lit(side).alias("side"), F.col("n").alias("value")
        )
        for side, key in SIDE_KEY_COLUMNS.items()
    )
    return counts.groupBy("side", "value").agg(F.count("*").alias("n"))


def activity_histograms(counts: DataFrame, bins: int = ACTIVITY_BINS) -> DataFrame:
    """Bin the output of `compute_activity_distribution` on a log scale."""
    return compute_histogram(counts, "side", bins, logarithmic=True)
