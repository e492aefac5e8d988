"""Upserts of incoming records into the stored catalogue and ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from reelrank.functions.scores import is_finite
from reelrank.operators.catalogue import delivered_versions, stored_versions
from reelrank.operators.ranking import top_k
from reelrank.schemas import MOVIE_TEXT_COLUMNS


def merge_movies(movies: DataFrame, incoming_lines: DataFrame) -> DataFrame:
    """Upsert movies into one row per ``mid``. An incoming record fully replaces the stored one.

    ``change`` holds the outcome: 'inserted', 'kept', 'unchanged' or 'updated'.
    """
    record_sql = f"struct({', '.join(MOVIE_TEXT_COLUMNS)})"
    stored_df = stored_versions(movies).selectExpr("mid", f"{record_sql} AS old")
    incoming_df = delivered_versions(incoming_lines).selectExpr(
        "mid", f"{record_sql} AS new"
    )
    merged_df = stored_df.join(incoming_df, "mid", "full").selectExpr(
        "mid",
        "coalesce(new, old) AS record",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                WHEN old = new THEN 'unchanged' ELSE 'updated' END AS change""",
    )
    return merged_df.select("mid", "record.*", "change")


def latest_ratings(versions: DataFrame, *order_columns: str) -> DataFrame:
    """Deduplicate on ``uid, mid``, keeping the highest row by ``order_columns`` (nulls lowest)."""
    return top_k(
        versions, ["uid", "mid"], [desc(name) for name in order_columns], 1
    ).drop("rank")


def merge_ratings(ratings: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the latest finite score per user and movie, with its ``source``: 'stored' or 'file'.

    Timestamp ties are broken in favour of the incoming file, then the higher score.
    """
    stored_df = ratings.filter(is_finite("score")).selectExpr("*", "false AS from_file")
    versions = stored_df.unionByName(
        incoming_df.selectExpr(*ratings.columns, "true AS from_file")
    )
    latest_df = latest_ratings(versions, "timestamp", "from_file", "score")
    return latest_df.selectExpr(
        *ratings.columns, "if(from_file, 'file', 'stored') AS source"
    )
