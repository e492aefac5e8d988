"""Genre labels, and tokenization of genres, plots and tags."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    when,
)

from reelrank.functions.fields import trim_padding

# Genres for which a per-genre chart is computed.
GENRE_LABELS = (
    "Action",
    "Adventure",
    "Animation",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Family",
    "Fantasy",
    "Foreign",
    "History",
    "Horror",
    "Music",
    "Mystery",
    "Romance",
    "Science",
    "Tv",
    "Thriller",
    "War",
    "Western",
)


def genre_terms(text: Column) -> Column:
    """Split text into terms on pipes and ASCII whitespace.

    Trailing empty terms are dropped and other empty terms are kept. An empty string yields one
    empty term, so movies without genres are similar to each other.
    """
    trimmed = regexp_replace(text, r"(?<![|\s])[|\s]++\z", "")
    only_separators = (trimmed == "") & (text != "")
    return when(only_separators, array()).otherwise(split(trimmed, r"[|\s]"))


def plot_terms(text: Column) -> Column:
    """Split text into non-empty terms on ASCII whitespace, keeping punctuation."""
    return array_remove(split(text, r"\s+"), "")


def tag_term(tag: Column) -> Column:
    """Normalize a tag to a single trimmed, lowercase term, or null if it is blank."""
    return nullif(lower(trim_padding(tag)), lit(""))


def fingerprint(*col_names: str) -> Column:
    """Aggregate distinct rows into an order-independent 128-bit hash."""
    hash_exprs = (
        f"bit_xor(xxhash64({salt}, {', '.join(col_names)}))" for salt in (1, 2)
    )
    return expr(f"struct({', '.join(hash_exprs)})")
