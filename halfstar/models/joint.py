"""The additive model fitted to convergence.

The one-pass fit never revisits an effect, so it only approximates the minimum of
sum((rating - mu - b_i - b_u - b_g)^2) + lam * sum(b^2). Two subproblems have closed-form
solutions: the user effects given the rest, and the movie and genre effects given the user effects.
The latter needs only each movie's target, its sum of rating - mu - b_u, so the solver iterates on
the targets. Alternating between the two converges slowly when one user accounts for most of a
movie's ratings; conjugate gradients avoid this at the same cost of two passes per iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.models.effects import (
    DEFAULT_LAMBDA,
    GENRES,
    MOVIE,
    USER,
    EffectModel,
    fit_movie_effects,
    fit_user_effects,
    sum_user_effects_per_movie,
)
from halfstar.operators.gradients import Progress, conjugate_gradients
from halfstar.operators.rating_blocks import Joinable, joinable
from halfstar.operators.skew import Lookup
from halfstar.runtime.scratch import checkpoint
from halfstar.sources.schemas import RATING_KEY_COLUMNS


def fit_joint_effects(
    ratings: DataFrame,
    movies: DataFrame,
    lam: float = DEFAULT_LAMBDA,
    tolerance: float = 0.005,
) -> EffectModel:
    """Fit the effects jointly until each is within `tolerance` of its optimum given the others."""
    if lam <= 0:
        raise ValueError("The penalty must be positive for the effects to be unique.")
    base_model = fit_movie_effects(ratings, 0, movies)
    with joinable(
        ratings.select(*RATING_KEY_COLUMNS, "rating"), base_model.n
    ) as layout:
        return _fit_until_converged(layout, base_model, lam, tolerance)


def _fit_until_converged(
    ratings: Joinable, base_model: EffectModel, lam: float, tolerance: float
) -> EffectModel:
    movie_lookup = base_model.lookups[MOVIE]
    centred_rating = F.col("rating") - base_model.mu

    def solve_effects(
        state: DataFrame, target_col: str, residual: Column
    ) -> tuple[DataFrame, Lookup, Lookup]:
        """Solve the movie and genre effects for `target_col`, then fit user effects to `residual`."""
        movie_effects, genre_lookup = _solve_movies_and_genres(
            state, F.col(target_col), lam
        )
        ratings_with_offset = ratings.attach(
            movie_lookup.variant(movie_effects.select("movie_id", "offset"))
        )
        user_effects = checkpoint(
            fit_user_effects(ratings_with_offset.withColumn("residual", residual), lam)
        )
        return movie_effects, genre_lookup, USER.lookup(user_effects)

    def with_user_share(
        state: DataFrame, target_col: str, residual: Column
    ) -> DataFrame:
        movie_effects, _, user_lookup = solve_effects(state, target_col, residual)
        return movie_effects.join(
            sum_user_effects_per_movie(ratings, user_lookup), "movie_id"
        )

    def apply_operator(state: DataFrame) -> DataFrame:
        state_with_share = with_user_share(state, "direction", F.col("offset"))
        product_exprs = "offset AS step", "direction - user_share AS image"
        return state_with_share.selectExpr(*state.columns, *product_exprs)

    # Initialize from the one-pass fit, whose targets ignore user effects.
    rated_movies = movie_lookup.rows.where("n_i > 0")
    initial_targets = rated_movies.selectExpr(
        "movie_id", "genres", "n_i", "n_i * b_i AS solution"
    )
    rating_residual = centred_rating - F.col("offset")
    state_with_share = with_user_share(initial_targets, "solution", rating_residual)
    initial_state = checkpoint(
        state_with_share.selectExpr(*initial_targets.columns, "-user_share AS residual")
    )
    final_state = conjugate_gradients(
        initial_state,
        apply_operator,
        lambda state: _measure_convergence(state, lam),
        tolerance,
    )

    movie_effects, genre_lookup, user_lookup = solve_effects(
        final_state, "solution", rating_residual
    )
    all_movie_effects = movie_lookup.rows.drop("b_i").join(
        movie_effects.select("movie_id", "b_i"), "movie_id", "left"
    )
    lookups = {
        MOVIE: movie_lookup.variant(all_movie_effects),
        USER: user_lookup,
        GENRES: genre_lookup,
    }
    return EffectModel(base_model.mu, base_model.n, float(lam), lookups)


def _solve_movies_and_genres(
    movie_targets: DataFrame, target: Column, lam: float
) -> tuple[DataFrame, Lookup]:
    """Return movies with `b_i` and `offset` (b_i + b_g), and the genre effects, for the targets."""
    n = F.col("n_i")
    genre_effects = movie_targets.groupBy("genres").agg(
        _genre_effect(target, lam).alias("b_g"), F.sum(n).alias("n_g")
    )
    genre_lookup = GENRES.lookup(checkpoint(genre_effects))
    b_i = (target - n * F.col("b_g")) / (n + lam)
    return (
        genre_lookup.join(movie_targets).withColumns(
            {"b_i": b_i, "offset": b_i + F.col("b_g")}
        ),
        genre_lookup,
    )


def _genre_effect(target: Column, lam: float) -> Column:
    """Return the aggregate expression for b_g, with each movie's b_i eliminated by substitution."""
    n = F.col("n_i")
    return F.sum(target / (n + lam)) / (F.sum(n / (n + lam)) + 1)


def _measure_convergence(state: DataFrame, lam: float) -> Progress:
    """Compute the convergence metrics.

    The gap is the largest distance of any movie or genre effect from its optimum given the others.
    """
    n, residual = F.col("n_i"), F.col("residual")
    update = residual / (n + lam)
    energy = F.sum(residual * update) + lam * _genre_effect(residual, lam) * F.sum(
        update
    )
    gap = F.greatest(F.max(F.abs(update)), F.abs(F.sum(residual)) / (F.sum(n) + lam))
    genre_metrics = state.groupBy("genres").agg(
        energy.alias("energy"), gap.alias("gap")
    )
    return Progress(
        *genre_metrics.agg(F.sum("energy"), F.zeroifnull(F.max("gap"))).first()
    )
