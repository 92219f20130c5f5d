"""Null-safe semi and anti joins on key columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``, using null-safe equality."""
    return filter_by_keys(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, using null-safe equality."""
    return filter_by_keys(df, other, keys, "left_anti")


def filter_by_keys(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = True,
) -> DataFrame:
    """Apply a semi or anti join on ``keys``. With ``null_safe``, null keys match each other."""
    operator = "<=>" if null_safe else "="
    join_condition = " AND ".join(
        f"own.`{key}` {operator} other.`{key}`" for key in keys
    )
    return df.alias("own").join(
        other.select(*keys).alias("other"), F.expr(join_condition), how
    )
