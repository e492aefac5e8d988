"""Explicit schemas for the stored tables and topics. Schema inference is never used."""

MOVIE_TEXT_COLUMNS = (
    "name",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "language",
    "genres",
    "actors",
    "directors",
)

MOVIES = "mid bigint, " + ", ".join(f"{name} string" for name in MOVIE_TEXT_COLUMNS)
RATINGS = "uid bigint, mid bigint, score double, timestamp bigint"
TAGS = "uid bigint, mid bigint, tag string, timestamp bigint"
SEARCH_DOCUMENTS = f"{MOVIES}, tags string"

# An ordered list of movies, best first.
RECS = "array<struct<mid: bigint, score: double>>"
NEIGHBOUR_LISTS = f"mid bigint, recs {RECS}"
USER_LISTS = f"uid bigint, recs {RECS}"
RECENT_LISTS = "key string, entries array<string>"

MOVIE_FACTORS = "mid bigint, features array<double>"
USER_FACTORS = "uid bigint, features array<double>"

LINES = "line_no bigint, value string"
# Sort keys for input lines. Only lines read from text files have the ``file`` column.
LINE_POSITION = ("file", "line_no")
LOG_RECORDS = "seq bigint, key string, value string, arrived_at timestamp"
MESSAGES = "seq bigint, value binary, arrived_at timestamp"
