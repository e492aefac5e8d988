"""Rules for comparing ratings, predictions and similarities."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A rating above this is a like; 3.0 itself is a dislike.
LIKE_THRESHOLD = 3.0

# Scores are compared at nine decimal places, so that summation order never breaks a tie.
DECIMALS = 9
# Scores that differ by more than this cannot tie.
TIE_MARGIN = 2e-9


def is_finite(col_name: str) -> Column:
    """Check that a value is neither NaN, which Spark sorts above all numbers, nor infinite."""
    return expr(f"abs({col_name}) < double('Infinity')")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null, so that aggregates skip them."""
    return expr(f"if(abs({col_name}) < double('Infinity'), {col_name}, NULL)")


def round_score(col_name: str) -> Column:
    """Round a column to the precision used for ranking and thresholds."""
    return expr(round_score_sql(col_name))


def round_score_sql(col_name: str) -> str:
    """Return ``round_score`` as a SQL string, for use inside a lambda."""
    scale = f"1e{DECIMALS}"
    return (
        f"if(abs({col_name}) < 1e15, rint({col_name} * {scale}) / {scale}, {col_name})"
    )
