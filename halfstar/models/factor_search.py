"""Each user's best unrated movies under a factor model: exact, but without scoring all pairs.

1. A short list of promising movies gives each user a floor: an appeal that enough unrated movies
   are sure to reach.
2. By the Cauchy-Schwarz inequality, a movie's appeal b_i + p . q is at most b_i + |p| |q|. Users
   are grouped by |p|, and for each group the movies are sorted into levels by this ceiling.
3. A user is joined only to the levels at or above their floor, which rules out most movies unseen.

Users carry the few shelved movies that they have rated. So while the shelves can be broadcast, a
user's contenders arise, are sifted and are ranked in one task, and are never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scores import clip_to_scale, round_for_comparison
from halfstar.models.factors import FactorModel
from halfstar.models.recommend import DEFAULT_TOP_K
from halfstar.operators.ranking import first_rows_per_group
from halfstar.operators.skew import Grouped, Lookup
from halfstar.runtime.parallel import estimate_task_count
from halfstar.runtime.scratch import checkpoint, stage
from halfstar.sources.schemas import RATING_KEY_COLUMNS

SHORTLIST_SIZE = 512
# The short list is made for a user whose factors have this length.
TYPICAL_USER_NORM = 0.25
USER_NORM_BUCKET_WIDTH = 1 / 32
SCORE_BUCKET_WIDTH = 1 / 16
# Keeps floors below any appeal that differs from them only by floating-point error.
SCORE_TOLERANCE = 1e-8
# A user who has rated more shelved movies than this has them removed by a join instead.
MAX_CARRIED = 256
# For sizing tasks: about how many movies contend for each place in a list.
CANDIDATES_PER_SLOT = 3


def recommend_by_factors(
    model: FactorModel, ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """For each user of the model, the `k` best catalogued movies without a row in `ratings`.

    The order is by unclipped prediction, then by movie id. The reported `prediction` is clipped.
    """
    candidates = checkpoint(model.movies.rows.join(movies, "movie_id", "left_semi"))
    taste = (
        F.ceil(_l2_norm("p", model.rank) / USER_NORM_BUCKET_WIDTH)
        * USER_NORM_BUCKET_WIDTH
    )
    users = stage(
        _add_score_lower_bounds(model, ratings, candidates, k).withColumn(
            "taste", taste
        )
    )
    shelves = _build_candidate_buckets(candidates, users, model.rank)
    shelved = Lookup.computed(shelves.rows.select("movie_id").distinct(), "movie_id")
    by_user = Grouped.sized(shelved.join(ratings, "left_semi"), "user_id", like=ratings)
    own = F.collect_set("movie_id").alias("rated")
    rated = stage(by_user.summaries(lambda rows: rows.groupBy("user_id").agg(own)))
    tasks = estimate_task_count(
        ratings.sparkSession, users.count() * k * CANDIDATES_PER_SLOT
    )

    def contenders(some_users: DataFrame) -> DataFrame:
        return (
            shelves.join(_explode_user_buckets(some_users, shelves), "inner")
            .withColumns({"b_u": F.col("p")[0], "appeal": model.appeal()})
            .where(F.isnull("floor") | (F.col("appeal") >= F.col("floor")))
        )

    def best(unrated: DataFrame) -> DataFrame:
        order = [round_for_comparison("appeal").desc(), "movie_id"]
        picks = first_rows_per_group(
            unrated.select(*RATING_KEY_COLUMNS, "b_u", "appeal"), ["user_id"], order, k
        )
        prediction = clip_to_scale(model.mu + F.col("b_u") + F.col("appeal"))
        return picks.select(
            "user_id", "place", "movie_id", prediction.alias("prediction")
        )

    is_long = F.zeroifnull(F.array_size("rated")) > MAX_CARRIED
    carrying = users.repartition(tasks, "user_id").join(
        rated.hint("merge"), "user_id", "left"
    )
    is_new = F.isnull("rated") | ~F.array_contains("rated", F.col("movie_id"))
    lists = best(contenders(carrying.where(~is_long)).where(is_new))
    if (prolific := rated.where(is_long)).isEmpty():
        return lists
    theirs = prolific.select("user_id", F.explode("rated").alias("movie_id"))
    others = contenders(users.join(prolific, "user_id", "left_semi"))
    return lists.unionByName(
        best(others.join(theirs, list(RATING_KEY_COLUMNS), "left_anti"))
    )


def _add_score_lower_bounds(
    model: FactorModel, ratings: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """The users with their `floor`, which is null for those who rated nearly the whole short list.

    If a user rated r of the listed movies, at least k of their best k + r there are unrated.
    """
    promise = F.col("q")[0] + TYPICAL_USER_NORM * _l2_norm("q", model.rank)
    listed = candidates.orderBy(promise.desc(), "movie_id").take(SHORTLIST_SIZE + k)
    vectors = np.array([movie.q for movie in listed]).reshape(-1, model.rank + 1)

    @F.arrow_udf("double")
    def nth_best_appeal(p: pa.Array, n: pa.Array) -> pa.Array:
        factors = p.flatten().to_numpy().reshape(-1, vectors.shape[1])[:, 1:]
        ascending = np.sort(vectors[:, 0] + factors @ vectors[:, 1:].T)
        column = len(vectors) - n.to_numpy()
        found = np.flatnonzero(column >= 0)
        appeals = np.full(len(factors), np.nan)
        appeals[found] = ascending[found, column[found]]
        return pa.array(appeals, from_pandas=True)

    rated = ratings.where(F.col("movie_id").isin([movie.movie_id for movie in listed]))
    overlaps = rated.groupBy("user_id").agg(F.count_distinct("movie_id").alias("rated"))
    floor = nth_best_appeal("p", F.zeroifnull("rated") + k) - SCORE_TOLERANCE
    users = model.users.rows.join(overlaps, "user_id", "left")
    return users.select("user_id", "p", floor.alias("floor"))


def _build_candidate_buckets(
    candidates: DataFrame, users: DataFrame, rank: int
) -> Lookup:
    """For each `taste`, the movies that can reach some such user's floor, with their `level`.

    The penalty bounds the length of the factors, so there are only a few dozen tastes.
    """
    lowest = F.min(F.coalesce("floor", F.lit(float("-inf")))).alias("lowest")
    groups = (
        users.groupBy("taste")
        .agg(lowest)
        .agg(F.collect_list(F.struct("taste", "lowest")))
    )
    ceiling = F.col("q")[0] + F.col("taste") * _l2_norm("q", rank) + SCORE_TOLERANCE
    shelved = (
        candidates.withColumn("groups", groups.scalar())
        .select("movie_id", "q", F.inline("groups"))
        .where(ceiling >= F.col("lowest"))
        .select("taste", _score_bucket(ceiling).alias("level"), "movie_id", "q")
    )
    return Lookup.computed(shelved, "taste", "level")


def _explode_user_buckets(users: DataFrame, shelves: Lookup) -> DataFrame:
    """Each user once for every `level` from that of their floor to the top of their shelves."""
    extent = F.min("level").alias("bottom"), F.max("level").alias("top")
    first = F.greatest(_score_bucket(F.col("floor")), "bottom")
    return (
        Lookup.computed(shelves.rows.groupBy("taste").agg(*extent), "taste")
        .join(users, "inner")
        .where(first <= F.col("top"))
        .select(*users.columns, F.explode(F.sequence(first, "top")).alias("level"))
    )


def _l2_norm(vector: str, rank: int) -> Column:
    return F.sqrt(
        F.expr(" + ".join(f"{vector}[{j}] * {vector}[{j}]" for j in range(1, rank + 1)))
    )


def _score_bucket(appeal: Column) -> Column:
    return F.floor(appeal / SCORE_BUCKET_WIDTH)
