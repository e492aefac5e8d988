"""Data quality checks for unenforced constraints: uniqueness, referential integrity, validity."""

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.execution import core_count

LOWEST_SCORE = 0.5
HIGHEST_SCORE = 5.0

# Approximate maximum number of rows aggregated by one task.
ROWS_PER_TASK = 1_000_000

# Each expression counts the failures in a group of `n_rows` identical rows.
_RATING_CHECKS = {
    "repeated_row": "n_rows - 1",
    "bad_score": f"if(score BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}, 0, n_rows)",
    "no_timestamp": "if(timestamp IS NULL, n_rows, 0)",
}
_TAG_CHECKS = {
    "repeated_row": "n_rows - 1",
    "no_tag": "if(nvl(tag, '') = '', n_rows, 0)",
}


def audit_store(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ``table_name, check_name, n_rows, n_failed`` for every check, even if it passes."""
    known_movies = movies.selectExpr("mid", "true AS known").distinct()

    def add_unknown_movie_check(counts: DataFrame) -> DataFrame:
        per_movie = _sum_by_keys(counts.drop("uid"), ["mid"])
        check_expr = "if(known, 0, n_rows) AS unknown_movie"
        return per_movie.join(known_movies, "mid", "left").selectExpr(
            *per_movie.columns, check_expr
        )

    movie_counts = movies.groupBy("mid").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(*) - 1 AS repeated_mid"),
        F.expr("count_if(nvl(genres, '') = '') AS no_genres"),
    )
    n_ratings = ratings.count()
    pair_counts = _sum_by_high_cardinality_keys(
        _evaluate_row_checks(ratings, _RATING_CHECKS, n_ratings),
        ["uid", "mid"],
        n_ratings,
    )
    pair_counts = pair_counts.selectExpr(
        "*", "n_rows - int(uid IS NOT NULL) AS repeated_pair"
    )
    return (
        _build_report("movies", movie_counts)
        .union(_build_report("ratings", add_unknown_movie_check(pair_counts)))
        .union(
            _build_report(
                "movie_tags",
                add_unknown_movie_check(
                    _evaluate_row_checks(tags, _TAG_CHECKS, tags.count())
                ),
            )
        )
    )


def _evaluate_row_checks(
    df: DataFrame, checks: Mapping[str, str], size: int
) -> DataFrame:
    row_counts = _sum_by_high_cardinality_keys(
        df.selectExpr("*", "1L AS n_rows"), df.columns, size
    )
    check_exprs = (f"{expr} AS {name}" for name, expr in checks.items())
    return row_counts.selectExpr("uid", "mid", "n_rows", *check_exprs)


def _sum_by_high_cardinality_keys(
    counts: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Apply ``_sum_by_keys`` to at most ``size`` rows whose ``keys`` may be nearly all distinct.

    A plain ``groupBy`` would hold every key of an input split before the shuffle. Pre-aggregating
    within each Arrow batch is enough to keep a hot key from overloading one task.
    """
    columns = counts.columns
    aggregations = [(name, "sum") for name in columns if name not in keys]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate(aggregations)
            )
            sums = sums.rename_columns(
                {f"{name}_sum": name for name, _ in aggregations}
            )
            yield from sums.select(columns).to_batches()

    n_partitions = max(core_count(counts.sparkSession), math.ceil(size / ROWS_PER_TASK))
    return _sum_by_keys(
        counts.mapInArrow(pre_aggregate, counts.schema).repartition(
            n_partitions, *keys
        ),
        keys,
    )


def _sum_by_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_columns = (name for name in counts.columns if name not in keys)
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )


def _build_report(table_name: str, per_movie: DataFrame) -> DataFrame:
    counts = per_movie.drop("mid")
    totals = counts.selectExpr(
        *(f"nvl(sum({name}), 0) AS {name}" for name in counts.columns)
    )
    per_check = totals.unpivot("n_rows", None, "check_name", "n_failed")
    return per_check.selectExpr(
        f"'{table_name}' AS table_name", "check_name", "n_rows", "n_failed"
    )
