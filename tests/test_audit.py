"""Test that the audit's partition count scales with the size of the store."""

import re

from reelrank.operators import audit
from tests.support import get_physical_plan


def test_duplicate_checks_size_partitions_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(audit, "ROWS_PER_TASK", 100)
    movies = spark.range(9).selectExpr("id AS mid", "'War' AS genres")
    interactions = spark.range(700).selectExpr(
        "id % 70 AS uid", "id % 10 AS mid", "id % 140 AS timestamp"
    )
    tags = interactions.limit(1).selectExpr("*", "'' AS tag")
    report = audit.audit_store(
        movies, interactions.selectExpr("*", "3D AS score"), tags
    )
    assert (
        len(re.findall(r"hashpartitioning\(uid[^)]*, 7\)", get_physical_plan(report)))
        == 2
    )
    failure_counts = {
        row[1]: row.n_failed for row in report.collect() if row.table_name == "ratings"
    }
    assert failure_counts == {
        "repeated_row": 560,
        "repeated_pair": 630,
        "unknown_movie": 70,
        "bad_score": 0,
        "no_timestamp": 0,
    }
