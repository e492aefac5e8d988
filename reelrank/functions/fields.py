"""Field types for parsing delimited records."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr

# Every character up to U+0020 counts as padding; other Unicode spaces are data.
_PADDING = f"string(X'{bytes(range(0x21)).hex()}')"
_PADDED = r"[\x00-\x20]*+{}[\x00-\x20]*+"


class FieldType(NamedTuple):
    """The validation pattern and type conversion for a field.

    Attributes:
        pattern: A regular expression for the padded field, or None to accept any text.
        conversion: A SQL template that casts the matched text ``{0}``, giving null if out of range.
    """

    pattern: str | None
    conversion: str


# Casts already ignore padding, but without the patterns they would accept "4d" or "NaN".
TEXT = FieldType(None, f"btrim({{0}}, {_PADDING})")
INTEGER = FieldType(_PADDED.format("[+-]?[0-9]++"), "try_cast({0} AS bigint)")
DECIMAL = FieldType(
    _PADDED.format(r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"),
    "if(abs(try_cast({0} AS double)) < double('Infinity'), try_cast({0} AS double), NULL)",
)
# Allow at most ten significant digits, to distinguish seconds from milliseconds.
EPOCH_SECONDS = FieldType(_PADDED.format("[+-]?0*[0-9]{1,10}"), INTEGER.conversion)


def trim_padding(text: Column) -> Column:
    """Remove leading and trailing padding."""
    return btrim(text, expr(_PADDING))
