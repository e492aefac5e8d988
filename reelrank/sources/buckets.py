"""Tables partitioned by a hash of the user ID, so user lookups scan only the matching buckets.

Partition directories are named ``bucket_of_<count>=<number>``, so readers need no other metadata.
Connector-backed tables and tables too small for two buckets are not bucketed.
"""

import dataclasses
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelrank.sources import folders
from reelrank.sources.tables import BUCKET_PREFIX, Table, cluster_by_keys

ROWS_PER_BUCKET = 1_000_000
# Caps the partition directories per table, and hence the bucket IDs collected to the driver.
MAX_BUCKETS = 65_536


def by_user(
    table: Table, df: DataFrame, n_rows: int, *sort_keys: str, uid: str = "uid"
) -> tuple[Table, DataFrame]:
    """Prepare ``table`` and ``df`` for a write bucketed by user and sorted by ``sort_keys``.

    ``n_rows`` is the approximate row count. ``uid`` is the SQL expression for the user ID.
    """
    n_buckets = min(math.ceil(n_rows / ROWS_PER_BUCKET), MAX_BUCKETS)
    if n_buckets < 2 or not table.is_files:
        return table, cluster_by_keys(df, *sort_keys)
    bucket_col = f"{BUCKET_PREFIX}{n_buckets}"
    partitioned = dataclasses.replace(
        table, options={**table.options, "partitionBy": bucket_col}
    )
    return partitioned, cluster_by_keys(
        df.withColumn(bucket_col, expr(_bucket_id_sql(uid, n_buckets))),
        bucket_col,
        *sort_keys,
    )


def get_bucket_paths(table: Table, users: DataFrame) -> list[str]:
    """Return the paths of a file-based table that may contain the ``uid`` values in ``users``."""
    spark = users.sparkSession
    bucket_col = next(
        folders.iter_children(spark, table.path, f"{BUCKET_PREFIX}*"), ""
    ).partition("=")[0]
    if not bucket_col:
        return [table.path]
    bucket_ids = users.selectExpr(
        _bucket_id_sql("uid", int(bucket_col.removeprefix(BUCKET_PREFIX)))
    ).distinct()
    bucket_ids_csv = ",".join(str(bucket_id) for (bucket_id,) in bucket_ids.collect())
    bucket_dirs = folders.iter_children(
        spark, table.path, f"{bucket_col}={{{bucket_ids_csv}}}"
    )
    return [f"{table.path}/{bucket_dir}" for bucket_dir in bucket_dirs]


def read_user_buckets(
    spark: SparkSession, table: Table, schema: str, users: DataFrame
) -> DataFrame:
    """Read the current buckets containing ``users``. The result may include other users' rows."""
    if not table.is_files:
        return table.read(spark, schema)
    paths = get_bucket_paths(table.current(spark)[1], users)
    return spark.read.load(paths, table.format, schema, **table.options)


def _bucket_id_sql(uid: str, n_buckets: int) -> str:
    return f"pmod(hash(bigint({uid})), {n_buckets})"
