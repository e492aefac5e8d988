"""Join and union helpers, mainly skew-safe joins against lookup tables with few rows per key."""

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, coalesce, expr
from pyspark.sql.types import ArrayType

from reelrank.execution import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    fits_broadcast,
    materialize,
    materialize_with_size,
    shuffle_partition_count,
)

# Target number of rows per salt value, and therefore per task, for a single join key.
ROWS_PER_SALT = 100_000

_MOST_SALTS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    lookup_bytes: int,
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table of known size, handling skew in the join ``key``.

    A small lookup table is broadcast. A large one is filtered to the keys in use, hot keys are
    salted across several tasks, and their lookup rows are replicated for each salt.

    ``origin`` is a source of ``df`` that is cheap to rescan for key counts. If it is omitted,
    ``df`` is materialized. ``how`` is 'inner', 'left', 'semi' or 'anti'.
    """
    if fits_broadcast(lookup_bytes):
        return df.join(broadcast(lookup_df), key, how)
    if origin is None:
        df = origin = materialize(df)
    n_partitions = shuffle_partition_count(df.sparkSession)
    n_salts = f"least(ceil(count(*) / {ROWS_PER_SALT}), {n_partitions * _MOST_SALTS_PER_PARTITION})"
    salt_counts, n_keys = materialize_with_size(
        origin.groupBy(key).agg(expr(f"{n_salts} AS n_salts"))
    )
    hot_keys = salt_counts.filter("n_salts > 1")
    # Derive the salt from the row's values and partition id so that task retries are deterministic.
    hash_expr = f"xxhash64(spark_partition_id(), {', '.join(origin.columns)})"
    salted = df.join(
        broadcast_if_small(hot_keys, hot_keys.count()), key, "left"
    ).selectExpr(*df.columns, f"pmod({hash_expr}, nvl(n_salts, 1)) AS salt")
    replicated_lookup = lookup_df.join(
        broadcast_if_small(salt_counts, n_keys), key
    ).selectExpr(*lookup_df.columns, "explode(sequence(0L, n_salts - 1)) AS salt")
    partitioned_lookup = replicated_lookup.repartition(n_partitions, key, "salt").hint(
        "merge"
    )
    return salted.join(partitioned_lookup, [key, "salt"], how).drop("salt")


def lookup_narrow(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Materialize a narrow lookup table and run ``lookup_join``. ``df`` must be cheap to rescan."""
    materialized, n_rows = materialize_with_size(lookup_df)
    return lookup_join(df, materialized, key, n_rows * NARROW_ROW_BYTES, how, df)


def filter_by_keys(
    df: DataFrame, keys: DataFrame, key: str, present: bool = True
) -> DataFrame:
    """Semi-join ``df`` with ``keys`` on ``key``, or anti-join if ``present`` is false."""
    filtered = lookup_narrow(
        df, keys.select(key).distinct(), key, "semi" if present else "anti"
    )
    return filtered.select(df.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def fill_null_arrays(df: DataFrame) -> DataFrame:
    """Replace null arrays with empty arrays, which Spark converts to Arrow much faster."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: coalesce(name, array()) for name in array_columns})
