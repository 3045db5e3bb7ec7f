"""Strict parsing of text fields and extraction of rating payloads from log lines."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, contains, lit, split_part, when

from reelrank.functions.scores import finite_or_null

# Prefix that the web application writes before each rating in its log.
RATING_MARKER = "MOVIE_RATING_PREFIX:"

_TRIM_CHARS = "".join(chr(code) for code in range(0x21))
_PADDING = r"[\x00-\x20]*+"
_INTEGER_PATTERN = rf"\A{_PADDING}[+-]?[0-9]++{_PADDING}\z"
_DECIMAL_PATTERN = rf"\A{_PADDING}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING}\z"


def trimmed(text: Column) -> Column:
    """Remove spaces and control characters (U+0000 to U+0020) from both ends."""
    return btrim(text, lit(_TRIM_CHARS))


def to_integer(text: Column) -> Column:
    """Parse ASCII digits with optional sign and padding as a 64-bit integer. Return null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_score(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and padding. Return null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def extract_payload(line: Column | str, marker: str = RATING_MARKER) -> Column:
    """Return the trimmed text between the first marker and the next marker or end of line; null if no marker."""
    delimiter = lit(marker)
    return when(contains(line, delimiter), trimmed(split_part(line, delimiter, lit(2))))
