"""Tests for the on-disk size of a table of unbounded neighbour lists."""

from reelrank.plans.publishing import publish_neighbours
from reelrank.sources.tables import Table
from tests.support import list_data_files


def test_default_codec_compresses_long_lists_better_than_snappy_override(
    spark, tmp_path
):
    entry_expr = "struct(bigint(pmod(hash(id, n), 3000)) AS mid, 1 - (n * 1e5D + id) / 1e9D AS score)"
    recs_expr = f"transform(sequence(1, 2000), n -> {entry_expr}) AS recs"
    lists_df = spark.range(0, 100_000, 499, 1).selectExpr("id AS mid", recs_expr)

    def publish_and_measure(table):
        rows = publish_neighbours(lists_df, table).orderBy("mid", "rank").toArrow()
        return rows, sum(
            file.stat().st_size for file in list_data_files(table.current(spark)[1])
        )

    default_rows, default_bytes = publish_and_measure(Table(str(tmp_path / "default")))
    snappy_rows, snappy_bytes = publish_and_measure(
        Table(str(tmp_path / "chosen"), options={"compression": "snappy"})
    )
    assert default_rows == snappy_rows
    assert default_bytes < 0.95 * snappy_bytes
