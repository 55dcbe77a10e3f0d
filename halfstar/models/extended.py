"""The additive model extended with release-year and rating-month effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_month
from halfstar.functions.scores import rmse
from halfstar.models.effects import (
    DEFAULT_LAMBDA,
    EFFECTS,
    Effect,
    MovieTotals,
    fit_effects,
)
from halfstar.operators.catalogue import split_release_year
from halfstar.operators.rating_blocks import joinable
from halfstar.operators.skew import Lookup, attach
from halfstar.runtime.scratch import checkpoint
from halfstar.sources.schemas import RATING_KEY_COLUMNS

EXTENDED_EFFECTS = (
    Effect("release_year", "year_released", "b_y", "n_y"),
    Effect("rating_month", "rated_month", "b_t", "n_t"),
)


def evaluate_extended_effects(
    train: DataFrame, holdout: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Return the RMSE after each of the five effects, on holdout rows with a known user and movie.

    Rows with a null year or timestamp form their own group. Unseen groups have an effect of 0.
    """
    totals = MovieTotals.of(train, movies)
    year_lookup = Lookup(
        split_release_year(movies).select("movie_id", "year_released"), "movie_id"
    )
    columns = (
        *RATING_KEY_COLUMNS,
        "rating",
        utc_month(F.col("rated_ts")).alias("rated_month"),
    )
    with joinable(train.select(*columns), totals.n) as layout:
        model = fit_effects(train, movies, lam, totals, layout)
        movie_lookup, user_lookup, genre_lookup = (
            model.lookups[effect] for effect in EFFECTS
        )
        # Combine all movie-level columns so they can be added to the ratings in a single join.
        movie_terms = attach(movie_lookup.rows, genre_lookup, year_lookup)[
            "movie_id", "b_i", "b_g", "year_released"
        ]
        base_lookups = Lookup.computed(movie_terms, "movie_id"), user_lookup.only("b_u")
        prediction = (
            F.lit(model.mu).cast("double") + F.col("b_i") + F.col("b_u") + F.col("b_g")
        )

        def score_known(df: DataFrame) -> DataFrame:
            known_ratings = df.where(prediction.isNotNull())
            return known_ratings.withColumn("residual", F.col("rating") - prediction)

        extended_lookups = _fit_extended_effects(
            score_known(layout.attach(*base_lookups)), lam
        )
    residual, steps = F.col("rating") - model.mu, []
    for step, effect in enumerate((*EFFECTS, *EXTENDED_EFFECTS), 1):
        residual -= F.zeroifnull(effect.value)
        steps.append(F.struct(F.lit(step), F.lit(effect.name), rmse(residual)))
    scored_holdout = score_known(attach(holdout.select(*columns), *base_lookups))
    errors = attach(scored_holdout, *extended_lookups).agg(
        F.array(*steps).alias("steps")
    )
    return errors.select(F.inline("steps")).toDF("step", "effect", "rmse")


def _fit_extended_effects(scored: DataFrame, lam: float) -> list[Lookup]:
    """Fit the effects sequentially from one small table of residual sums by year and month."""
    n, residual_sum = F.col("n"), F.col("left")
    grouped = scored.groupBy(*(effect.key for effect in EXTENDED_EFFECTS))
    totals = checkpoint(
        grouped.agg(F.count("*").alias("n"), F.sum("residual").alias("left"))
    )
    lookups = []
    for effect in EXTENDED_EFFECTS:
        effect_df = totals.groupBy(effect.key).agg(
            (F.sum(residual_sum) / (F.sum(n) + lam)).alias(effect.value)
        )
        lookups.append(Lookup.computed(effect_df, effect.key, nulls_match=True))
        totals = (
            lookups[-1]
            .join(totals)
            .withColumn("left", residual_sum - n * F.col(effect.value))
        )
    return lookups
