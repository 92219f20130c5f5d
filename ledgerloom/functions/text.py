"""Normalization of codes with inconsistent case and surrounding whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode White_Space property; Spark's trim only strips ASCII spaces.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace from a string column."""
    text = F.col(column)
    # Trimming with a character list is slow, so skip it when both ends are visible ASCII.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def normalize_code(column: str) -> Column:
    """Trim and uppercase a string column. Nulls stay null and blank strings become empty."""
    return F.upper(trim_whitespace(column))
