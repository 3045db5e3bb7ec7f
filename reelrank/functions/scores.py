"""Score thresholds and validation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

MIN_SCORE = 0.5
MAX_SCORE = 5.0
LIKE_THRESHOLD = 3.0


def is_finite(col: Column | str) -> Column:
    """Return false for NaN and infinite values, and null for null input. Spark orders NaN above infinity."""
    col = F.col(col) if isinstance(col, str) else col
    return (col > float("-inf")) & (col < float("inf"))


def finite_or_null(col: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    col = F.col(col) if isinstance(col, str) else col
    return when(F.abs(col) < float("inf"), col)
