"""Queries that load, merge, export and audit the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import audit, catalogue, joins
from reelrank.plans import loading
from reelrank.queries.data_folder import DataFolder


def load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three input files and return each search document with its rating count."""
    data = DataFolder(spark, data_dir)
    return loading.load_all(
        spark,
        data.movie_lines,
        data.rating_lines,
        data.tag_lines,
        data.output,
        data.search_export,
    )


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input catalogue file into a typed movie table."""
    data = DataFolder(spark, data_dir)
    return loading.load_movies(spark, data.movie_lines, data.output)


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input rating file into a typed rating table."""
    data = DataFolder(spark, data_dir)
    return loading.load_ratings(spark, data.rating_lines, data.output)


def load_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input tag file into a typed tag table."""
    data = DataFolder(spark, data_dir)
    return loading.load_tags(spark, data.tag_lines, data.output)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input line that fails validation, with the rejection reason."""
    data = DataFolder(spark, data_dir)
    return loading.validate_delivery(
        spark, data.movie_lines, data.rating_lines, data.tag_lines, data.output
    )


def movie_tag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each movie's distinct user tags into one searchable string."""
    return catalogue.tag_rollup(DataFolder(spark, data_dir).read_tags())


def movie_search_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the search export from the stored tables: one document per movie, with its tags."""
    data = DataFolder(spark, data_dir)
    return loading.export_search_documents(
        spark, data.movies, data.tags, data.search_export
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all stored ratings by user ID for the users active in the event stream."""
    data = DataFolder(spark, data_dir)
    indexed_ratings_df = loading.index_by_user(spark, data.ratings, data.output)
    return joins.filter_by_keys(indexed_ratings_df, data.read_events(), "uid")


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the input file into the catalogue and return each movie with its change type."""
    data = DataFolder(spark, data_dir)
    return loading.merge_catalogue(spark, data.movies, data.movie_lines, data.output)


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the input file into the ratings, keeping the latest score per user and movie."""
    data = DataFolder(spark, data_dir)
    return loading.merge_ratings(spark, data.ratings, data.rating_lines, data.output)


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows with duplicate keys, unknown movie IDs, or missing or invalid values."""
    data = DataFolder(spark, data_dir)
    return audit.audit_store(data.read_movies(), data.read_ratings(), data.read_tags())
