"""Transformations of published neighbour tables, which have the schema ``mid, recs``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelrank.operators import components, lists
from reelrank.operators.joins import filter_by_keys, lookup_narrow

# Movies are neighbours when their cosine similarity exceeds this threshold.
SIMILARITY_THRESHOLD = 0.6
# Neighbours above this threshold are near-duplicates and should not appear in the same list.
GROUP_THRESHOLD = 0.9


def edges(neighbours: DataFrame) -> DataFrame:
    """Explode neighbour lists into one ``mid, other_mid, sim`` row per entry."""
    return neighbours.selectExpr("mid", "inline(recs) AS (other_mid, sim)")


def sort_neighbours(neighbours: DataFrame) -> DataFrame:
    """Sort each ``recs`` array by descending score, then ``mid``, regardless of stored order."""
    sorted_sql = "sort_array(transform(recs, entry -> struct(-entry.score AS key, entry AS entry)))"
    return neighbours.withColumn("recs", expr(f"{sorted_sql}.entry"))


def top_k_neighbours(neighbours: DataFrame, limit: int) -> DataFrame:
    """Return ``mid, recs`` with the top ``limit`` entries of each non-empty list."""
    non_empty_df = sort_neighbours(neighbours.filter("size(recs) > 0"))
    return non_empty_df.selectExpr("mid", f"slice(recs, 1, {limit}) AS recs")


def edges_with_reverse_similarity(neighbours: DataFrame) -> DataFrame:
    """Return ``mid, rank, other_mid, sim, reverse_sim``, using 0 for a missing reverse edge."""
    reverse_edges = edges(neighbours).toDF("other_mid", "mid", "reverse_sim")
    ranked_edges = lists.explode_neighbours(sort_neighbours(neighbours))
    joined_df = ranked_edges.join(reverse_edges, ["mid", "other_mid"], "left")
    return joined_df.selectExpr(
        *ranked_edges.columns, "nvl(reverse_sim, 0) AS reverse_sim"
    )


def drop_unknown_movies(neighbours: DataFrame, movies: DataFrame) -> DataFrame:
    """Drop the lists and list entries whose ``mid`` is missing from the catalogue."""
    entries = filter_by_keys(neighbours, movies, "mid").selectExpr(
        "mid AS owner", "inline(recs)"
    )
    valid_entries = filter_by_keys(entries, movies, "mid")
    return lists.whole_lists(valid_entries, "owner").withColumnRenamed("owner", "mid")


def changes(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Compare two ``edges`` results, returning ``mid, n_kept, n_added, n_removed`` per movie."""
    pairs = old_edges.join(
        new_edges.withColumnRenamed("sim", "new"), ["mid", "other_mid"], "full"
    )
    return pairs.groupBy("mid").agg(
        expr("count(sim + new) AS n_kept"),
        expr("count_if(sim IS NULL) AS n_added"),
        expr("count_if(new IS NULL) AS n_removed"),
    )


def group_similar_movies(
    neighbours: DataFrame, threshold: float = GROUP_THRESHOLD
) -> DataFrame:
    """Return ``mid, group_id, group_size`` for connected components of edges above ``threshold``.

    ``group_id`` is the group's smallest ``mid``. A movie with no such edge forms its own group.
    """
    movies = neighbours.selectExpr(
        "explode(array_append(recs.mid, mid)) AS mid"
    ).distinct()
    strong_edges = (
        edges(neighbours).filter(col("sim") > threshold).select("mid", "other_mid")
    )
    memberships = components.connected_components(strong_edges).toDF("mid", "group_id")
    group_sizes = memberships.groupBy("group_id").agg(
        expr("count(*) + 1 AS group_size")
    )
    root_movies = group_sizes.selectExpr("*", "group_id AS mid")
    grouped_movies = lookup_narrow(memberships, group_sizes, "group_id").unionByName(
        root_movies
    )
    return movies.join(grouped_movies, "mid", "left").selectExpr(
        "mid", "nvl(group_id, mid) AS group_id", "nvl(group_size, 1) AS group_size"
    )
