"""Input normalization, lookup table and join helpers shared by all operators."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.execution import shuffle_partition_count


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``value`` for each key.

    Only the keys are shuffled unless there are duplicates.
    """
    keyed = df.where(col(key).isNotNull())
    if keyed.groupBy(key).count().where("count > 1").count() == 0:
        return keyed
    max_row = max_by(struct("*"), struct(value, struct("*").cast("string")))
    return keyed.groupBy(key).agg(max_row.alias("row")).select("row.*")


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id, text``, replace null text with '', and apply ``deduplicate_by_key``."""
    return deduplicate_by_key(
        documents.selectExpr("bigint(doc_id) AS doc_id", "nvl(text, '') AS text")
    )


def prepare_text_bytes(documents: DataFrame) -> DataFrame:
    """Apply ``prepare_texts`` and cast ``text`` to UTF-8 bytes."""
    return prepare_texts(documents).withColumn("text", col("text").cast("binary"))


def create_lookup_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a broadcast lookup table from tuples.

    The row count must be bounded by the caller's parameters, not by the size of the data.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return broadcast(spark.createDataFrame(table))


def salted_join(df: DataFrame, table: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Join ``df`` to a table of wide rows, salting ``key`` with a hash of the ``salt_by`` column.

    Each table row is replicated once per salt in use for its key. ``df`` is read twice.
    """
    n_salts = shuffle_partition_count(df.sparkSession)
    salted = df.withColumn("salt", pmod(xxhash64(salt_by), lit(n_salts)))
    replicated = salted.select(key, "salt").distinct().join(table.hint("merge"), key)
    return salted.join(replicated.hint("merge"), [key, "salt"]).drop("salt")
