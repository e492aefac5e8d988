"""Persistence for factor models, stored as user and movie factor tables.

Each save publishes both tables under the same version label, movie factors last. Readers resolve
the label from the movie factors, so they never mix two models, and an interrupted save leaves the
previous model in place.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas
from reelrank.operators.factors import FactorModel, filter_valid_vectors
from reelrank.sources import folders
from reelrank.sources.tables import Store, Table, label_of


@dataclass(frozen=True)
class ModelTables:
    """The tables that store a model's factor vectors.

    Attributes:
        user_factors: The table of ``uid, features``.
        movie_factors: The table of ``mid, features``.
        rank: Vector length. Vectors with a different length or non-finite values are ignored.
    """

    user_factors: Table
    movie_factors: Table
    rank: int

    @classmethod
    def within(cls, store: Store, rank: int) -> "ModelTables":
        """Return the model tables in ``store``, using the default table names."""
        return cls(store.table("user_factors"), store.table("movie_factors"), rank)

    @property
    def is_files(self) -> bool:
        """Whether both tables are file-based, which is required to replace them atomically."""
        return self.user_factors.is_files and self.movie_factors.is_files

    def exists(self, spark: SparkSession) -> bool:
        """Return whether a file-based model has been saved at this location."""
        path = self.movie_factors.current(spark)[1].path
        return folders.is_file(spark, path) or any(
            folders.iter_children(spark, path, "[^_.]*.*")
        )

    def current(self, spark: SparkSession) -> tuple["ModelTables", str]:
        """Return both tables pinned to the latest movie factors version, and its label."""
        latest_versions = self.movie_factors.versions(spark)[-1:]
        label = label_of(latest_versions[0]) if latest_versions else ""
        user_table, movie_table = (
            table.labelled(spark, label)
            for table in (self.user_factors, self.movie_factors)
        )
        return ModelTables(user_table, movie_table, self.rank), label

    def read(self, spark: SparkSession) -> FactorModel:
        """Read the valid user and movie vectors from a single, complete model version."""
        tables, _ = self.current(spark)
        user_vectors = filter_valid_vectors(
            tables.user_factors.read(spark, schemas.USER_FACTORS), self.rank
        )
        movie_vectors = read_movie_vectors(spark, tables.movie_factors, self.rank)
        return FactorModel(user_vectors, movie_vectors, self.rank)

    def save(self, model: FactorModel) -> FactorModel:
        """Publish both tables and return the model reloaded from storage."""
        label = uuid.uuid4().hex if self.is_files else ""
        user_vectors = self.user_factors.publish(model.users, label)
        return FactorModel(
            user_vectors, self.movie_factors.publish(model.movies, label), model.rank
        )


def read_movie_vectors(
    spark: SparkSession, movie_factors: Table, rank: int
) -> DataFrame:
    """Read a model's valid movie vectors as ``mid, features``.

    Raises:
        ValueError: If the table has non-empty vectors but none of length ``rank``.
    """
    vectors = movie_factors.read(spark, schemas.MOVIE_FACTORS)
    lengths = vectors.selectExpr("size(features) AS length").filter("length > 0")
    if lengths.filter(f"length = {rank}").isEmpty() and not lengths.isEmpty():
        raise ValueError(f"No vector in {movie_factors.path} has {rank} values.")
    return filter_valid_vectors(vectors, rank)
