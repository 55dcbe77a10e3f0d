"""The additive rating model: prediction = mu + b_i + b_u + b_g.

`mu` is the mean rating. The effects are fitted once each, in the order movie (b_i), user (b_u),
full genre list (b_g). Each is the sum of its group's residuals after the earlier terms, divided
by the group's row count plus `lam`. The regularization parameter `lam` shrinks effects estimated
from few ratings; 0 gives unregularized means.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.scores import shrunk_mean
from halfstar.operators.bucketed import BucketedLookup, attach_bucketed, bucket_by_key
from halfstar.operators.catalogue import movie_totals
from halfstar.operators.rating_blocks import Joinable, joinable
from halfstar.operators.skew import Lookup, attach
from halfstar.runtime.frames import union_all, create_literal_df
from halfstar.runtime.parallel import map_concurrently
from halfstar.runtime.scratch import checkpoint
from halfstar.sources.buckets import Bucketed
from halfstar.sources.outputs import Version
from halfstar.sources.schemas import RATING_KEY_COLUMNS

DEFAULT_LAMBDA = 2.0


@dataclass(frozen=True)
class Effect:
    """An effect's name and its table's columns: group key, effect value and support (row count)."""

    name: str
    key: str
    value: str
    support: str

    @property
    def table(self) -> str:
        """The name under which the effect's table is saved."""
        return f"{self.name}_effects"

    def lookup(self, rows: DataFrame) -> Lookup:
        """Wrap this effect's table in a `Lookup`. Null genre lists are matched as one group."""
        return Lookup(rows, self.key, nulls_match=self.key == "genres")


MOVIE = Effect("movie", "movie_id", "b_i", "n_i")
USER = Effect("user", "user_id", "b_u", "n_u")
GENRES = Effect("genres", "genres", "b_g", "n_g")
EFFECTS = (MOVIE, USER, GENRES)


@dataclass(frozen=True)
class EffectModel:
    """A fitted model: the mean of `n` ratings and a distributed lookup table for each effect.

    With a genre effect, the movie table also stores the genres of every catalogued movie, rated or
    not, so the model can score ratings without the catalogue.
    """

    mu: float | None
    n: int
    lam: float
    lookups: dict[Effect, Lookup]

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the model's tables."""
        return self.lookups[MOVIE].rows.sparkSession

    def table(self, effect: Effect) -> DataFrame:
        """Return the key, value and support of each group that has ratings."""
        rows = self.lookups[effect].rows.where(F.col(effect.support).isNotNull())
        return rows.select(effect.key, effect.value, effect.support)

    def up_to(self, last_effect: Effect) -> "EffectModel":
        """Return the submodel ending at `last_effect`. Later effects never change earlier ones."""
        included_effects = EFFECTS[: EFFECTS.index(last_effect) + 1]
        return replace(
            self, lookups={effect: self.lookups[effect] for effect in included_effects}
        )

    def listing(self, with_mean: bool = True) -> DataFrame:
        """Return all model terms as one DataFrame of (effect, effect_key, b, n)."""
        term_dfs = [
            self.table(effect).select(
                F.lit(effect.name).alias("effect"),
                F.col(effect.key).cast("string").alias("effect_key"),
                F.col(effect.value).alias("b"),
                F.col(effect.support).alias("n"),
            )
            for effect in self.lookups
        ]
        if with_mean:
            mean_rows = [("mean", None, self.mu, self.n)]
            schema = "effect STRING, effect_key STRING, b DOUBLE, n BIGINT"
            term_dfs.insert(0, create_literal_df(self.spark, mean_rows, schema))
        return union_all(term_dfs)

    def attach_effects(self, rows: DataFrame) -> DataFrame:
        """Join the effects and their support onto `rows`, with nulls for unseen keys."""
        return attach(rows, *self.lookups.values())

    def predict(self, rows: DataFrame, unseen_as_zero: bool = False) -> DataFrame:
        """Add the effect columns and `prediction`, which is not clipped to the rating scale.

        An unseen key makes the prediction null, unless `unseen_as_zero` is set.
        """
        prediction = F.lit(self.mu).cast("double")
        for effect in self.lookups:
            prediction += (
                F.zeroifnull(effect.value) if unseen_as_zero else F.col(effect.value)
            )
        return self.attach_effects(rows).withColumn("prediction", prediction)

    def score(self, ratings: DataFrame, unseen_as_zero: bool = False) -> DataFrame:
        """Run `predict` and add `residual`, the rating minus the prediction."""
        predicted = self.predict(ratings, unseen_as_zero)
        return predicted.withColumn("residual", F.col("rating") - F.col("prediction"))

    def score_known(self, ratings: DataFrame) -> DataFrame:
        """Score the ratings, keeping only those for which the model has every effect."""
        return self.score(ratings).where(F.col("prediction").isNotNull())

    def to_tables(self) -> dict[str, DataFrame | Bucketed]:
        """Return the tables to publish when saving the model, in a layout optimized for scoring.

        Movies and users are bucketed by id. The genre effect is denormalized into the movie table
        to avoid a join at scoring time.
        """
        scalars = [(self.mu, self.n, self.lam)]
        tables = {effect.table: lookup.rows for effect, lookup in self.lookups.items()}
        if GENRES in self.lookups:
            tables[MOVIE.table] = self.lookups[GENRES].join(tables[MOVIE.table])
        for effect in self.lookups.keys() - {GENRES}:
            tables[effect.table] = bucket_by_key(tables[effect.table], effect.key)
        mean_df = create_literal_df(
            self.spark, scalars, "mu DOUBLE, n BIGINT, lam DOUBLE"
        )
        return {"mean": mean_df, **tables}

    @staticmethod
    def load(version: Version) -> "EffectModel":
        """Load a model from a published version of its `to_tables` output, bucketed or not."""

        def load_lookup(effect: Effect) -> Lookup:
            if effect.table not in version.layouts:
                return effect.lookup(version.read(effect.table))
            return BucketedLookup(
                version.read_buckets(effect.table), version.layouts[effect.table]
            )

        scalars = version.read("mean").first().asDict()
        lookups = {
            effect: load_lookup(effect)
            for effect in EFFECTS
            if effect.table in version.schemas
        }
        if not isinstance(movies := lookups[MOVIE], BucketedLookup):
            return EffectModel(**scalars, lookups=lookups)
        movie_lookup = BucketedLookup(
            movies.rows.drop(GENRES.value, GENRES.support), movies.layout
        )
        return _BucketedModel(
            **scalars, lookups={**lookups, MOVIE: movie_lookup}, movies=movies
        )


@dataclass(frozen=True)
class _BucketedModel(EffectModel):
    """A saved model whose tables are never shuffled. `movies` includes the genre effects."""

    movies: BucketedLookup

    def attach_effects(self, rows: DataFrame) -> DataFrame:
        if GENRES not in self.lookups:
            return attach_bucketed(rows, *self.lookups.values())
        genre_columns = {
            name: F.when(F.isnull("genres"), value).otherwise(F.col(name))
            for name, value in self._without_genres.items()
        }
        return attach_bucketed(rows, self.movies, self.lookups[USER]).withColumns(
            genre_columns
        )

    @cached_property
    def _without_genres(self) -> dict[str, float]:
        """The effect and support for null genre lists, also used for unknown movies."""
        row = self.table(GENRES).where(F.isnull("genres")).drop("genres").first()
        return row.asDict() if row else {}


def global_mean(ratings: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the mean rating `mu`."""
    return ratings.agg(F.avg("rating").alias("mu"))


@dataclass(frozen=True)
class MovieTotals:
    """The overall rating count `n` and mean `mu`, with a lookup of count `n` and sum `s` per movie.

    These aggregates do not depend on `lam`, so all fits and sweeps on those ratings can share them.
    """

    n: int
    mu: float | None
    lookup: Lookup

    @classmethod
    def of(cls, ratings: DataFrame, movies: DataFrame | None = None) -> "MovieTotals":
        """Aggregate the ratings in one pass. If `movies` is given, include every movie's genres."""
        totals = movie_totals(ratings)
        if movies is not None:
            totals = totals.join(
                movies.select("movie_id", "genres"), "movie_id", "full"
            )
        lookup = Lookup.computed(totals, "movie_id")
        return cls(
            *lookup.measure_with(F.zeroifnull(F.sum("n")), F.sum("s") / F.sum("n")),
            lookup,
        )

    def fit(self, lam: float) -> EffectModel:
        """Fit a model with only the global mean and the movie effect."""
        if lam < 0:
            raise ValueError("The shrinkage must not be negative.")
        b_i = (F.col("s") - F.col("n") * self.mu) / (F.col("n") + float(lam))
        effects = self.lookup.rows.withColumns({"b_i": b_i, "n_i": F.col("n")}).drop(
            "n", "s"
        )
        return EffectModel(
            self.mu, self.n, float(lam), {MOVIE: self.lookup.variant(effects)}
        )


def fit_movie_effects(
    ratings: DataFrame, lam: float = DEFAULT_LAMBDA, movies: DataFrame | None = None
) -> EffectModel:
    """Fit the mean and the movie effect in one pass. If `movies` is given, include their genres."""
    return MovieTotals.of(ratings, movies).fit(lam)


def fit_effects(
    ratings: DataFrame,
    movies: DataFrame | None = None,
    lam: float = DEFAULT_LAMBDA,
    totals: MovieTotals | None = None,
    layout: Joinable | None = None,
) -> EffectModel:
    """Fit the movie and user effects, plus the genre effect if `movies` is given.

    Precomputed `totals` for the same ratings and movies, and an existing `layout` of the ratings,
    each save one pass over the data.
    """
    model = (totals or MovieTotals.of(ratings, movies)).fit(lam)
    residual = F.col("rating") - (F.lit(model.mu).cast("double") + F.col("b_i"))
    layout_context = (
        nullcontext(layout)
        if layout
        else joinable(ratings.select(*RATING_KEY_COLUMNS, "rating"), model.n)
    )
    with layout_context as joinable_ratings:
        scored = joinable_ratings.attach(model.lookups[MOVIE].only("b_i")).withColumn(
            "residual", residual
        )
        model = _add_effect(model, USER, fit_user_effects(scored, lam))
        return (
            model
            if movies is None
            else _add_effect(model, GENRES, _fit_genre_effects(joinable_ratings, model))
        )


def fit_effect_models(
    ratings: DataFrame, movies: DataFrame | None, lambdas: Sequence[float]
) -> list[EffectModel]:
    """Run `fit_effects` for each regularization value, reusing one layout of the ratings."""
    totals = MovieTotals.of(ratings, movies)
    with joinable(ratings.select(*RATING_KEY_COLUMNS, "rating"), totals.n) as layout:
        fit = partial(fit_effects, ratings, movies, totals=totals, layout=layout)
        return map_concurrently(ratings.sparkSession, fit, lambdas, totals.n)


def fit_user_effects(scored: DataFrame, lam: float) -> DataFrame:
    """Fit each user's effect as the regularized mean `residual` of their scored ratings."""
    return scored.groupBy("user_id").agg(
        shrunk_mean(F.col("residual"), lam).alias("b_u"), F.count("*").alias("n_u")
    )


def sum_user_effects_per_movie(ratings: Joinable, user_lookup: Lookup) -> DataFrame:
    """Sum the user effects over each movie's ratings, as `user_share`."""
    rows = ratings.attach(user_lookup.only("b_u"))
    return rows.groupBy("movie_id").agg(F.sum("b_u").alias("user_share"))


def _fit_genre_effects(ratings: Joinable, model: EffectModel) -> DataFrame:
    """Fit genre effects, pre-aggregating by movie to avoid joining genres onto every rating."""
    # Shrinkage leaves exactly lam * b_i of a movie's total deviation from mu unexplained.
    residual = model.lam * F.col("b_i") - F.col("user_share")
    return (
        sum_user_effects_per_movie(ratings, model.lookups[USER])
        .join(model.lookups[MOVIE].rows, "movie_id")
        .groupBy("genres")
        .agg(
            (F.sum(residual) / (F.sum("n_i") + model.lam)).alias("b_g"),
            F.sum("n_i").alias("n_g"),
        )
    )


def _add_effect(model: EffectModel, effect: Effect, rows: DataFrame) -> EffectModel:
    return replace(
        model, lookups={**model.lookups, effect: effect.lookup(checkpoint(rows))}
    )
