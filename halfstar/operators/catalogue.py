"""Joins between ratings and the movie catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import genre_tokens
from halfstar.functions.titles import extract_release_year, strip_release_year
from halfstar.operators.rating_blocks import UnblockedRatings, Joinable
from halfstar.operators.skew import Lookup
from halfstar.runtime.scratch import checkpoint


def enrich_ratings(ratings: DataFrame | Joinable, movies: DataFrame) -> DataFrame:
    """Left join ratings to the catalogue. Unmatched movies get null catalogue columns."""
    layout = UnblockedRatings(ratings) if isinstance(ratings, DataFrame) else ratings
    return layout.attach(Lookup(movies, "movie_id"))


def split_release_year(movies: DataFrame) -> DataFrame:
    """Move the release year from `title` into a `year_released` column."""
    return movies.select(
        "movie_id",
        strip_release_year("title").alias("title"),
        extract_release_year("title").alias("year_released"),
        "genres",
    )


def explode_genres(df: DataFrame) -> DataFrame:
    """Explode `genres` into one row per `genre`. A null list yields one row with a null genre."""
    return df.withColumn("genre", F.explode_outer(genre_tokens("genres"))).drop(
        "genres"
    )


def rating_genre_rows(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per rating and genre. Genres are split once per movie, before the join."""
    movie_genres = movies.select("movie_id", genre_tokens("genres").alias("genre"))
    return enrich_ratings(ratings, movie_genres).withColumn(
        "genre", F.explode_outer("genre")
    )


def join_catalogue(top_rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join a top-k result to the catalogue.

    The preserved side of an outer join cannot be broadcast, so a semi join first filters the
    catalogue to the required ids. Ties can make the result large, so its size is checked before
    broadcasting.
    """
    top_rows = checkpoint(top_rows)
    matched_movies = Lookup(top_rows.select("movie_id"), "movie_id").join(
        movies, "semi"
    )
    return top_rows.join(matched_movies, "movie_id", "left")


def with_short_title(top_rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the movie title, without its release year, to a top-k result."""
    with_titles = join_catalogue(top_rows, movies.select("movie_id", "title"))
    return with_titles.withColumn("title", strip_release_year("title"))


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Return the rating count `n` and rating sum `s` for each movie."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("s")
    )


def aggregate_rated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute `movie_totals` and left join the result to the catalogue.

    Title and genre reports build on this so that strings are processed per movie, not per rating.
    """
    return movie_totals(ratings).join(movies, "movie_id", "left")
