"""Parsing of delimited records into typed columns, with a rejection reason for malformed records."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, split_part

from reelrank import schemas
from reelrank.functions.fields import (
    DECIMAL,
    EPOCH_SECONDS,
    INTEGER,
    TEXT,
    FieldType,
    trim_padding,
)

# Prefix that marks a rating event in the application log.
RATING_MARKER = "MOVIE_RATING_PREFIX:"


@dataclass(frozen=True)
class RecordFormat:
    """A delimited record format with no header or quoting. Extra fields are ignored.

    The methods accept a batch or streaming DataFrame with a string or UTF-8 binary ``value`` column.
    """

    separator: str
    fields: Mapping[str, FieldType]

    def well_formed(self, df: DataFrame) -> DataFrame:
        """Return the valid records, with ``value`` replaced by its typed fields."""
        return self.parse(df).filter("reason IS NULL").drop("value", "reason")

    def malformed(self, df: DataFrame) -> DataFrame:
        """Return the malformed records unchanged, with a ``reason`` of 'short' or 'number'."""
        return self.parse(df).filter("reason IS NOT NULL").select(*df.columns, "reason")

    def parse(self, df: DataFrame) -> DataFrame:
        """Return all records with their typed fields and a ``reason`` that is null when valid."""
        separator = re.escape(self.separator)
        n_fields = len(self.fields)
        field_patterns = (
            field_type.pattern or f"[^{separator}]*+"
            for field_type in self.fields.values()
        )
        record_pattern = rf"\A{separator.join(field_patterns)}(?:{separator}|\z)"
        typed_fields_sql = ", ".join(
            field_type.conversion.format(f"if(has_shape, get(parts, {index}), NULL)")
            + f" AS `{name}`"
            for index, (name, field_type) in enumerate(self.fields.items())
        )
        any_null_sql = " OR ".join(f"`{name}` IS NULL" for name in self.fields)
        reason_sql = f"""CASE WHEN parts IS NULL OR size(parts) < {n_fields} THEN 'short'
                          WHEN {any_null_sql} THEN 'number' END AS reason"""
        split_df = df.selectExpr(
            "*",
            f"split(string(value), r'{separator}', {n_fields + 1}) AS parts",
            f"string(value) RLIKE r'{record_pattern}' AS has_shape",
        )
        # The generator blocks predicate pushdown, so each record is split and cast only once.
        parsed_df = split_df.selectExpr(
            "*", f"inline(array(struct({typed_fields_sql})))"
        )
        return parsed_df.selectExpr("* EXCEPT (parts, has_shape)", reason_sql)


_RATING_FIELDS = {
    "uid": INTEGER,
    "mid": INTEGER,
    "score": DECIMAL,
    "timestamp": EPOCH_SECONDS,
}
_TAG_FIELDS = {"uid": INTEGER, "mid": INTEGER, "tag": TEXT, "timestamp": EPOCH_SECONDS}

MOVIE_LINE = RecordFormat(
    "^", {"mid": INTEGER, **dict.fromkeys(schemas.MOVIE_TEXT_COLUMNS, TEXT)}
)
RATING_LINE = RecordFormat(",", _RATING_FIELDS)
TAG_LINE = RecordFormat(",", _TAG_FIELDS)
RATING_EVENT = RecordFormat("|", _RATING_FIELDS)
RECENT_ENTRY = RecordFormat(":", {"mid": INTEGER, "score": DECIMAL})


def extract_payloads(log_df: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """Filter to log records that contain ``marker`` and replace ``value`` with the payload.

    The payload is the trimmed text after the first marker, up to the next one or the end.
    """
    value = col("value")
    payload = trim_padding(split_part(value, lit(marker), lit(2)))
    return log_df.filter(value.contains(marker)).withColumn("value", payload)
