"""Top-k recommendations from the additive model, and their evaluation on holdout ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import distinct_genre_tokens
from halfstar.functions.scores import round_for_comparison, popularity
from halfstar.models.effects import DEFAULT_LAMBDA, GENRES, MOVIE, USER, EffectModel
from halfstar.operators.catalogue import movie_totals
from halfstar.operators.skew import Grouped, Lookup
from halfstar.operators.unrated import find_top_unrated
from halfstar.runtime.frames import union_all
from halfstar.runtime.parallel import map_concurrently, run_concurrently
from halfstar.runtime.scratch import checkpoint
from halfstar.sources.schemas import RATING_KEY_COLUMNS

DEFAULT_TOP_K = 10
MIN_LIKED_RATING = 4.0


def recommend_movies(
    model: EffectModel, ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` catalogued movies for each user in the model, excluding pairs in `ratings`.

    Requires a model with all three effects. The user effect shifts all of a user's predictions
    equally, so one global ranking applies to every user.
    """
    rated_movies = model.table(MOVIE).join(
        movies.select("movie_id", "genres"), "movie_id"
    )
    score = (F.col("b_i") + F.zeroifnull("b_g")).alias("appeal")
    candidates = model.lookups[GENRES].join(rated_movies).select("movie_id", score)
    order = [round_for_comparison("appeal").desc(), "movie_id"]
    top_k = find_top_unrated(model.table(USER), ratings, candidates, order, k)
    prediction = (model.mu + F.col("appeal") + F.col("b_u")).alias("prediction")
    return top_k.select("user_id", "place", "movie_id", prediction)


def recommendation_quality(
    train: DataFrame,
    holdout: DataFrame,
    k: int = DEFAULT_TOP_K,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Compute precision and recall at `k`, ranking by regularized movie effect and by popularity.

    A hit is a recommended movie that the user liked in `holdout`. Users are evaluated only if they
    appear in `train` and liked a movie in `holdout` that they had not rated in `train`.
    """
    spark = train.sparkSession
    totals, relevant_pairs = run_concurrently(
        spark,
        lambda: checkpoint(movie_totals(train)),
        lambda: checkpoint(_get_relevant_holdout_pairs(train, holdout)),
    )
    relevant_counts = relevant_pairs.groupBy("user_id").agg(
        F.count("*").alias("n_liked")
    )
    users = checkpoint(
        relevant_counts.join(train.select("user_id").distinct(), "user_id", "left_semi")
    )
    mu = totals.agg(F.sum("s") / F.sum("n")).first()[0]
    rankers = {
        "effect": round_for_comparison(
            (F.col("s") - F.col("n") * mu) / (F.col("n") + lam)
        ),
        "popular": popularity(),
    }
    n_user = F.lit(users.count()).cast("long")

    def evaluate_ranker(ranker: str) -> DataFrame:
        recommendations = find_top_unrated(
            users, train, totals, [rankers[ranker].desc(), "movie_id"], k
        )
        return recommendations.join(
            relevant_pairs, list(RATING_KEY_COLUMNS), "left_semi"
        ).agg(
            F.lit(ranker).alias("ranker"),
            n_user.alias("n_user"),
            F.count("*").alias("hits"),
            F.try_divide(F.count("*"), k * n_user).alias(f"precision_at_{k}"),
            F.try_divide(F.zeroifnull(F.sum(1 / F.col("n_liked"))), n_user).alias(
                f"recall_at_{k}"
            ),
        )

    return union_all(map_concurrently(spark, evaluate_ranker, rankers))


def user_genre_affinity(
    model: EffectModel, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return each user's regularized mean residual per individual genre, after movie and user effects.

    The user effect is subtracted after aggregation to avoid joining it onto every rating. Ratings
    are partitioned by user before the explode, so each task aggregates only its own users' genres.
    """
    genre_tokens = movies.select(
        "movie_id", distinct_genre_tokens("genres").alias("tokens")
    )
    movie_lookup = Lookup.computed(
        model.table(MOVIE).join(genre_tokens, "movie_id"), "movie_id"
    )
    residual = F.col("rating") - model.mu - F.col("b_i")
    affinity = (F.col("total") - F.col("n") * F.col("b_u")) / (F.col("n") + model.lam)

    def compute_affinities(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("genre", F.explode("tokens"))
            .groupBy("user_id", "genre")
            .agg(F.count("*").alias("n"), F.sum("left").alias("total"))
            .join(model.table(USER).hint("merge"), "user_id")
            .select("user_id", "genre", "n", affinity.alias("affinity"))
        )

    residuals_df = movie_lookup.join(ratings, "inner").select(
        "user_id", "tokens", residual.alias("left")
    )
    return Grouped.sized(residuals_df, "user_id", like=ratings).summaries(
        compute_affinities
    )


def _get_relevant_holdout_pairs(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return the distinct (user, movie) pairs liked in `holdout` and absent from `train`."""
    liked = holdout.where(F.col("rating") >= MIN_LIKED_RATING).select(
        *RATING_KEY_COLUMNS, F.lit(True).alias("new")
    )
    pairs = liked.unionByName(
        train.select(*RATING_KEY_COLUMNS, F.lit(False).alias("new"))
    )
    return (
        pairs.groupBy(*RATING_KEY_COLUMNS)
        .agg(F.bool_and("new").alias("new"))
        .where("new")
        .drop("new")
    )
