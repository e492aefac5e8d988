"""Tests for training and tuning on synthetic ratings generated from known latent factors."""

import datetime
import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from reelrank import schemas
from reelrank.operators.factors import FactorModel
from reelrank.sources.models import ModelTables
from tests.support import write_table

RATING_COLUMNS = ["uid", "mid", "score", "timestamp"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    scores = 3 + rng.standard_normal((80, 2)) @ rng.standard_normal((2, 50))
    rated_pairs = [*zip(*np.nonzero(rng.random(scores.shape) < 0.5)), *[(3, 4)] * 200]
    # IDs that share their low 32 bits must not collide.
    valid_rows = [
        (int(u) << 32, int(m) - 5, scores[u, m], int(u * m % 5) * 86_400)
        for u, m in rated_pairs
    ]
    return [
        *valid_rows,
        (-7, 1, 2.0, None),
        (1, 1, None, 0),
        (1, 999, np.nan, 0),
        (1, 1, np.inf, 0),
    ]


@pytest.fixture
def ratings(spark, tmp_path, rows):
    return write_table(tmp_path / "ratings", rows, schemas.RATINGS)


def collect_vectors(vectors_df):
    return {key: np.array(features) for key, features in vectors_df.collect()}


def test_failed_save_leaves_previous_model_intact(spark, output):
    def build_model(value, movie_value=None):
        users_df = spark.range(1).selectExpr(
            "id AS uid", f"array({value}D) AS features"
        )
        features_expr = f"array(double({movie_value or value})) AS features"
        return FactorModel(
            users_df, spark.range(1).selectExpr("id AS mid", features_expr), 1
        )

    def read_published_factors():
        current_model = tables.read(spark)
        return [
            df.first().features[0] for df in (current_model.users, current_model.movies)
        ]

    tables = ModelTables.within(output, 1)
    tables.user_factors.replace(build_model(1).users)
    tables.movie_factors.replace(build_model(1).movies)
    for value in (1, 2):
        with pytest.raises(PySparkException):
            tables.save(build_model(9, "if(id = 0, raise_error('stop'), 9)"))
        assert read_published_factors() == [value, value]
        tables.save(build_model(value + 1))
    assert read_published_factors() == [3, 3]
