"""Exploratory queries: ratings enriched with catalogue columns, and rating counts."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import catalogue
from halfstar.operators.components import find_connected_components
from halfstar.operators.matching import natural_left_join
from halfstar.plans.reporting import summarize_exploration, publish_exploration
from halfstar.reports import audiences, exploration
from halfstar.runtime.scratch import resolve_output_folder
from halfstar.sources.tables import read_table, read_tables


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to its movie's title and genres."""
    return catalogue.enrich_ratings(*read_tables(spark, data_dir, "ratings", "movies"))


def split_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with the release year split from the title into its own column."""
    return catalogue.split_release_year(read_table(spark, data_dir, "movies"))


def rating_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genre lists into one row per rating and genre."""
    return catalogue.rating_genre_rows(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six ratings in key order, with titles and genres."""
    return exploration.preview_ratings(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, null count and an example value for each column of the enriched ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    return exploration.profile_ratings(ratings, _load_rated_movies(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users and movies in the ratings."""
    return exploration.distinct_counts(read_table(spark, data_dir, "ratings"))


def genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of users and rated movies per genre."""
    return audiences.genre_audience(*read_tables(spark, data_dir, "ratings", "movies"))


def monthly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active users: new, retained from the prior month, and returning after a gap."""
    return audiences.compute_monthly_audience(read_table(spark, data_dir, "ratings"))


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly retention for user cohorts defined by the year of their first rating."""
    return audiences.compute_user_cohorts(read_table(spark, data_dir, "ratings"))


def distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rated movies, with the release year stripped from each title."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    titles = catalogue.split_release_year(movies).select("movie_id", "title")
    return natural_left_join(ratings.select("movie_id").distinct(), titles)


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per movie."""
    return exploration.count_ratings_by(
        read_table(spark, data_dir, "ratings"), "movie_id"
    )


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user."""
    return exploration.count_ratings_by(
        read_table(spark, data_dir, "ratings"), "user_id"
    )


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, rating sum and title of each rated movie."""
    return exploration.get_movie_stats(_load_rated_movies(spark, data_dir))


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by rating count times rating sum, including ties."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    top_ranked = exploration.top_movies(catalogue.movie_totals(ratings))
    return catalogue.with_short_title(top_ranked, movies)


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies in each individual genre, including ties."""
    return exploration.get_top_movies_per_genre(_load_rated_movies(spark, data_dir))


def ratings_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per movie release year and flag the year with the most ratings."""
    return exploration.count_ratings_by_year(_load_rated_movies(spark, data_dir))


def peak_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release year with the most ratings."""
    return (
        ratings_per_release_year(spark, data_dir)
        .where("is_peak")
        .select("year_released")
    )


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genres of the rated movies."""
    return exploration.get_distinct_genres(_load_rated_movies(spark, data_dir))


def ratings_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per exact genre token."""
    return exploration.count_ratings_by_genre(_load_rated_movies(spark, data_dir))


def genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by rating count in ascending order."""
    return exploration.rank_genres(_load_rated_movies(spark, data_dir))


def genre_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per genre by matching the genre name as a regex against the genre list."""
    return exploration.count_genre_matches(_load_rated_movies(spark, data_dir))


def activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log-scale histograms of rating counts per movie and per user."""
    ratings = read_table(spark, data_dir, "ratings")
    return exploration.activity_histograms(
        exploration.compute_activity_distribution(ratings)
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user-movie graph's connected components. Effects are only comparable within one."""
    return find_connected_components(read_table(spark, data_dir, "ratings"))


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all exploration tables in one run, and return their counts in long format."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return summarize_exploration(
        publish_exploration(ratings, movies, resolve_output_folder(spark, output))
    )


def _load_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.aggregate_rated_movies(
        *read_tables(spark, data_dir, "ratings", "movies")
    )
