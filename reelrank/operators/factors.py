"""Factor model inference: rating predictions, user recommendations and similar movies."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, isnull

from reelrank.execution import (
    NARROW_ROW_BYTES,
    SizedDataFrame,
    fits_broadcast,
    run_in_parallel,
    materialize,
)
from reelrank.functions.scores import finite_or_null, is_finite
from reelrank.functions.vectors import dot, is_nonzero_vector, is_valid_vector
from reelrank.operators import approximate, dense_search, lists
from reelrank.operators.joins import lookup_join
from reelrank.operators.lists import LIST_LENGTH
from reelrank.operators.neighbours import SIMILARITY_THRESHOLD
from reelrank.operators.pair_products import predict_ratings
from reelrank.operators.statistics import count_ratings_per_movie
from reelrank.operators.tiles import SelectionCriteria


@dataclass(frozen=True)
class FactorModel:
    """Latent factors (``uid, features`` and ``mid, features``) that predict by dot product."""

    users: DataFrame
    movies: DataFrame
    rank: int

    def predict(self, ratings: DataFrame) -> DataFrame:
        """Return ratings with a finite score and both factors, plus an unclipped ``prediction``."""
        predicted = self._predicted(ratings.filter(is_finite("score")))
        return predicted.filter("NOT (new_user OR new_movie)").select(
            *ratings.columns, "prediction"
        )

    def errors(self, ratings: DataFrame) -> DataFrame:
        """Return all ratings with ``new_user``, ``new_movie`` and ``error`` (null if undefined)."""
        error = (col("prediction") - finite_or_null("score")).alias("error")
        return self._predicted(ratings).select(
            *ratings.columns, "new_user", "new_movie", error
        )

    def _predicted(self, ratings: DataFrame) -> DataFrame:
        """Add ``new_user, new_movie, prediction``. No rating is shuffled with a vector attached."""
        users = self.users.selectExpr("uid", "features AS of_user")
        movies = self.movies.selectExpr("mid", "features AS of_movie")
        n_users, n_movies = run_in_parallel(
            ratings.sparkSession, users.count, movies.count
        )
        row_bytes = NARROW_ROW_BYTES + 8 * self.rank
        if not fits_broadcast(min(n_users, n_movies) * row_bytes):
            sized_factors = SizedDataFrame(self.users, n_users), SizedDataFrame(
                self.movies, n_movies
            )
            return predict_ratings(ratings, *sized_factors, self.rank)
        joined = ratings
        lookups = [(n_users, "uid", users), (n_movies, "mid", movies)]
        for n_rows, key, vectors in (
            lookups if n_users >= n_movies else reversed(lookups)
        ):
            joined = lookup_join(
                joined, vectors, key, n_rows * row_bytes, "left", ratings
            )
        return joined.withColumns(
            {
                "new_user": isnull("of_user"),
                "new_movie": isnull("of_movie"),
                "prediction": dot("of_user", "of_movie", self.rank),
            }
        )


def filter_valid_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Keep the rows whose ``features`` contain exactly ``rank`` values, all finite."""
    return vectors.filter(is_valid_vector("features", rank))


def user_lists(
    model: FactorModel,
    limit: int = LIST_LENGTH,
    seen: DataFrame | None = None,
    rounded: bool = False,
) -> DataFrame:
    """Return the top movies by positive predicted score per ``uid``, excluding ``seen`` pairs."""
    recommendations = dense_search.search(
        select_nonzero_vectors(model.users, "uid"),
        select_nonzero_vectors(model.movies, "mid"),
        SelectionCriteria(limit=limit, rounded=rounded),
        None if seen is None else seen.selectExpr("uid AS id", "mid"),
    )
    return recommendations.withColumnRenamed("id", "uid")


def similar_movies(
    movies: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    limit: int | None = None,
    rounded: bool = False,
) -> DataFrame:
    """Return the other movies with cosine similarity above ``threshold`` for each ``mid``."""
    vectors = select_nonzero_vectors(movies, "mid")
    selection = SelectionCriteria(
        threshold, limit, cosine=True, skip_self=True, rounded=rounded
    )
    return dense_search.search(vectors, vectors, selection).withColumnRenamed(
        "id", "mid"
    )


def approximate_user_lists(model: FactorModel, limit: int, recall: float) -> DataFrame:
    """Approximate ``user_lists`` by scoring a shortlist sized for the target ``recall``."""
    users = select_nonzero_vectors(model.users, "uid")
    movies = select_nonzero_vectors(model.movies, "mid")
    recommendations = approximate.top_product_lists(users, movies, limit, recall)
    return recommendations.withColumnRenamed("id", "uid")


def approximate_similar_movies(
    movies: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Approximate ``similar_movies`` by probing enough nearby cells for the target ``recall``."""
    neighbours = approximate.similar_lists(
        select_nonzero_vectors(movies, "mid"), threshold, recall
    )
    return neighbours.withColumnRenamed("id", "mid")


def select_nonzero_vectors(vectors: DataFrame, key: str) -> DataFrame:
    """Return ``id, features``, dropping zero vectors because they can never match."""
    return vectors.filter(is_nonzero_vector("features")).selectExpr(
        f"{key} AS id", "features"
    )


def with_popular_fallback(
    recommendations: DataFrame,
    users: DataFrame,
    ratings: DataFrame,
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """Return ``uid, recs, source``; users without ``recommendations`` get the most-rated movies."""
    most_rated = (
        count_ratings_per_movie(ratings).orderBy(desc("count"), "mid").limit(limit)
    )
    entry = "struct(mid, double(count) AS score) AS entry"
    popular = most_rated.selectExpr(
        f"sort_array(collect_list(struct(-count, {entry}))).entry"
    )
    return (
        users.select("uid")
        .distinct()
        .join(materialize(recommendations), "uid", "left")
        .select(
            "uid",
            coalesce("recs", popular.scalar()).alias("recs"),
            expr("if(recs IS NULL, 'popular', 'model') AS source"),
        )
    )


def compute_exposure(
    recommendations: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return each movie's recommendation count, first-place count, mean rank and rating count."""
    exposure = (
        lists.explode_ranked_lists(recommendations)
        .groupBy("mid")
        .agg(
            expr("count(*) AS n_lists"),
            expr("count_if(rank = 1) AS n_first"),
            expr("avg(rank) AS mean_rank"),
        )
    )
    rating_counts = count_ratings_per_movie(ratings).withColumnRenamed(
        "count", "n_ratings"
    )
    joined = (
        movies.select("mid")
        .join(exposure, "mid", "left")
        .join(rating_counts, "mid", "left")
    )
    return joined.fillna(0, ["n_lists", "n_first", "n_ratings"])
