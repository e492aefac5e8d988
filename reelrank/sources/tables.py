"""Table reads and writes for any location and format that Spark supports."""

import dataclasses
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.execution import materialize
from reelrank.sources import folders

# File-based formats. Any other format is treated as a connector.
FILE_FORMATS = frozenset({"avro", "csv", "json", "orc", "parquet", "text"})

# Prefix of the bucket partition column, which is not part of the table's schema.
BUCKET_PREFIX = "bucket_of_"

_VERSION_DIGITS = 8
_FORMATS_WITH_SCHEMA = frozenset({"avro", "orc", "parquet"})
_SMALL_ROW_GROUP_BYTES = 8 << 20
_ROWS_BETWEEN_SIZE_CHECKS = 16


@dataclass(frozen=True)
class Table:
    """A location, a Spark data source format and the options passed to that source."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_files(self) -> bool:
        """Whether the table is file-based rather than connector-backed."""
        return self.format in FILE_FORMATS

    def child(self, name: str) -> "Table":
        """Return the table in the subdirectory ``name``, with the same format and options."""
        return dataclasses.replace(self, path=f"{self.path}/{name}")

    def for_long_rows(self, rows_per_group: int | None = None) -> "Table":
        """Return this table with write options that keep rows with very large arrays readable.

        Spark reads Parquet in batches of thousands of rows regardless of row size, but a batch
        never spans row groups. Row groups are therefore kept small, with size checks starting at
        the first row. These tables are the largest, so they also use stronger compression.
        """
        if self.format != "parquet":
            return self
        parquet_options = {
            "parquet.compression": "zstd",
            "parquet.block.size": str(_SMALL_ROW_GROUP_BYTES),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(_ROWS_BETWEEN_SIZE_CHECKS),
        }
        if rows_per_group:
            parquet_options["parquet.block.row.count.limit"] = str(rows_per_group)
        return dataclasses.replace(self, options={**parquet_options, **self.options})

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the latest completed version, or the table itself if it is unversioned."""
        return self.current(spark)[1]._load(spark, schema)

    def snapshot(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Return a snapshot of the current rows that stays readable during a new publish."""
        df = self.read(spark, schema)
        return df if self.is_files else materialize(df)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows reloaded from storage.

        An unversioned table is overwritten in place. A versioned table gets a new version.
        """
        if self.versions(df.sparkSession):
            return self.publish(df)
        return self._overwrite(df)

    def publish(self, df: DataFrame, label: str = "") -> DataFrame:
        """Atomically replace the table's contents and return the rows reloaded from storage.

        Files are written to a new version directory that readers see only once it is complete.
        An interrupted run therefore leaves the previous version readable, and ``df`` may be
        derived from a snapshot of it. ``label`` is appended to the version name.
        Connector-backed tables use the connector's own overwrite semantics.
        """
        if not re.fullmatch(r"[\w.-]*", label):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-': {label!r}"
            )
        if not self.is_files:
            if label:
                raise ValueError(
                    f"Only file formats keep labelled versions, not {self.format!r}."
                )
            return self._overwrite(df)
        version = f"v{self.current(df.sparkSession)[0] + 1:0{_VERSION_DIGITS}d}"
        return self.child(f"{version}-{label}" if label else version)._overwrite(df)

    def versions(self, spark: SparkSession) -> list[str]:
        """Return the directory names of the completed versions, oldest first."""
        if not self.is_files:
            return []
        return folders.list_complete_children(
            spark, self.path, "v" + "[0-9]" * _VERSION_DIGITS + "*"
        )

    def current(self, spark: SparkSession) -> tuple[int, "Table"]:
        """Return the latest completed version's number and table, or ``(0, self)`` if none."""
        versions = self.versions(spark)
        if not versions:
            return 0, self
        return int(versions[-1].partition("-")[0].removeprefix("v")), self.child(
            versions[-1]
        )

    def labels(self, spark: SparkSession) -> set[str]:
        """Return the labels of all completed versions."""
        return set(map(label_of, self.versions(spark)))

    def labelled(self, spark: SparkSession, label: str) -> "Table":
        """Return the latest version with ``label``.

        An empty label falls back to the unversioned data if no version matches.
        """
        matching_versions = [
            version for version in self.versions(spark) if label_of(version) == label
        ]
        if label and not matching_versions:
            raise ValueError(f"{self.path} has no version {label!r}.")
        return (
            self.child(matching_versions[-1])
            if matching_versions
            else _UnversionedTable(**vars(self))
        )

    def shape_among(self, spark: SparkSession, *schemas: str) -> str:
        """Return the first of ``schemas`` whose columns all exist in the files.

        Without this check, missing columns would be read as null. Formats with no embedded schema
        are assumed to match the first.
        """
        if self.format not in _FORMATS_WITH_SCHEMA:
            return schemas[0]
        columns = self.current(spark)[1]._load(spark, None).columns
        for schema in schemas:
            if set(StructType.fromDDL(schema).names) <= set(columns):
                return schema
        raise ValueError(
            f"{self.path} has the columns {columns}, not {' or '.join(schemas)}."
        )

    def _load(self, spark: SparkSession, schema: StructType | str | None) -> DataFrame:
        df = spark.read.load(self.path or None, self.format, schema, **self.options)
        return df.drop(*(name for name in df.columns if name.startswith(BUCKET_PREFIX)))

    def _overwrite(self, df: DataFrame) -> DataFrame:
        df.write.save(self.path or None, self.format, "overwrite", **self.options)
        return self._load(df.sparkSession, df.schema)


class _UnversionedTable(Table):
    """The data stored directly in a table's directory, ignoring any versions added later."""

    def versions(self, spark: SparkSession) -> list[str]:
        return []


def label_of(version: str) -> str:
    """Return the label from a version name, or an empty string if it has none."""
    return version.partition("-")[2]


@dataclass(frozen=True)
class Store:
    """A collection of named tables that share a root path, format and options.

    The ``{table}`` placeholder in an option value is replaced with the table name, for connectors
    that take the name as an option rather than a path.
    """

    root: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str) -> Table:
        """Return the table called ``name``."""
        options = {
            key: value.replace("{table}", name) for key, value in self.options.items()
        }
        return Table(f"{self.root}/{name}" if self.root else name, self.format, options)


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort ``df`` so file statistics enable data skipping on the first key.

    The remaining keys, followed by the source partition ID, spread a hot key across several files.
    """
    partitioned = df.selectExpr("*", "spark_partition_id() origin").repartitionByRange(
        *keys, "origin"
    )
    return partitioned.drop("origin").sortWithinPartitions(*keys)
