"""Tests for scoring with a saved model whose tables are too large to broadcast."""

import re

import pytest

from halfstar.models.effects import EffectModel, fit_effects
from halfstar.sources.outputs import Output
from tests.samples import make_edge_case_tables
from tests.support import assert_same_table, make_movies_df, make_ratings_df

EDGE_CASE_TABLES = make_edge_case_tables()


@pytest.fixture(scope="module")
def fitted(spark):
    return fit_effects(
        make_ratings_df(spark, EDGE_CASE_TABLES["ratings"]),
        make_movies_df(spark, EDGE_CASE_TABLES["movies"]),
    )


@pytest.fixture
def many(spark):
    """Return ratings skewed toward one user, one movie and null movie IDs, with some unseen IDs."""
    return spark.range(24_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 1, id % 907) AS user_id",
        "CASE id % 4 WHEN 0 THEN 3 WHEN 1 THEN NULL ELSE id % 911 END AS movie_id",
        "3D AS rating",
    )


def assert_same_scores(actual_df, expected_df):
    assert_same_table(
        actual_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


def test_loads_model_saved_without_bucketing(spark, fitted, many, tmp_path):
    tables = {effect.table: lookup.rows for effect, lookup in fitted.lookups.items()}
    version = Output(spark, str(tmp_path)).publish({**fitted.to_tables(), **tables})
    assert not version.layouts
    assert_same_scores(EffectModel.load(version).score(many), fitted.score(many))
