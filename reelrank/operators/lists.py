"""Conversions between ranked rows and published lists.

A list is a single row whose ``recs`` array holds all of its entries in rank order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from reelrank.functions.scores import round_score_sql
from reelrank.operators.ranking import score_desc_order, top_k

LIST_LENGTH = 20

_ENTRY = ("mid", "score")


def collect_ranked_lists(
    ranked_df: DataFrame, by: Sequence[str], entry_columns: Sequence[str] = _ENTRY
) -> DataFrame:
    """Collect ``entry_columns`` into one list per group, ordered by ``rank``."""
    sorted_sql = f"sort_array(collect_list(struct(rank, struct({', '.join(entry_columns)}) AS entry)))"
    return ranked_df.groupBy(*by).agg(expr(f"{sorted_sql}.entry AS recs"))


def explode_ranked_lists(lists_df: DataFrame) -> DataFrame:
    """Explode ``recs`` into one row per entry: the parent columns, ``rank`` and entry fields."""
    parent_columns = [name for name in lists_df.columns if name != "recs"]
    entries = lists_df.selectExpr("*", "posexplode(recs) AS (place, entry)")
    return entries.selectExpr(*parent_columns, "place + 1 AS rank", "entry.*")


def explode_neighbours(lists_df: DataFrame) -> DataFrame:
    """Explode lists keyed by ``mid`` into ``mid, rank, other_mid, sim`` rows."""
    entries = explode_ranked_lists(lists_df.withColumnRenamed("mid", "owner"))
    renames = {"owner": "mid", "mid": "other_mid", "score": "sim"}
    return entries.toDF(*(renames.get(name, name) for name in entries.columns))


def top_k_lists(scored_df: DataFrame, key: str, limit: int) -> DataFrame:
    """Collect the top ``limit`` ``mid, score`` rows into one ranked list per ``key``."""
    return collect_ranked_lists(
        top_k(scored_df, [key], score_desc_order(), limit), [key]
    )


def merge_top_k_lists(partial_lists: DataFrame, key: str, limit: int) -> DataFrame:
    """Merge each ``key``'s lists and keep the top ``limit`` entries. Assumes a few short lists."""
    sort_key_sql = (
        f"entry -> struct(-{round_score_sql('entry.score')} AS key, entry AS entry)"
    )
    sorted_sql = f"sort_array(transform(flatten(collect_list(recs)), {sort_key_sql}))"
    return partial_lists.groupBy(key).agg(
        expr(f"slice({sorted_sql}, 1, {limit}).entry AS recs")
    )


def whole_lists(scored_df: DataFrame, key: str) -> DataFrame:
    """Collect all ``mid, score`` rows into one ranked list per ``key``."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*score_desc_order()))
    return collect_ranked_lists(scored_df.withColumn("rank", rank), [key])
