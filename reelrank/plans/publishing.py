"""Write ranked-list tables and log the number of lists published."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from reelrank.operators.lists import explode_neighbours, explode_ranked_lists
from reelrank.sources.tables import Table

log = logging.getLogger(__name__)

# Approximate cap on the list entries held in memory per batch when reading a neighbour table.
ENTRIES_AT_ONCE = 1_000_000


def publish_lists(lists_df: DataFrame, table: Table) -> DataFrame:
    """Overwrite a ranked-list table, read it back and return one row per list entry."""
    return explode_ranked_lists(_write_and_count(lists_df, table, table.replace))


def publish_neighbours(
    lists_df: DataFrame, table: Table, max_list_length: int | None = None
) -> DataFrame:
    """Publish a neighbour table, read it back and return ``mid, rank, other_mid, sim``.

    Writes a new table version because streaming jobs may be reading the current one. Repetitive
    lists take far more space in memory than on disk; pass ``max_list_length`` for such data.
    """
    table = table.for_long_rows(
        max(1, ENTRIES_AT_ONCE // max_list_length) if max_list_length else None
    )
    return explode_neighbours(_write_and_count(lists_df, table, table.publish))


def _write_and_count(
    lists_df: DataFrame, table: Table, write: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    observation = Observation()
    written_df = write(lists_df.observe(observation, expr("count(*) AS n_lists")))
    log.info("Published %d lists to %s", observation.get["n_lists"], table.path)
    return written_df
