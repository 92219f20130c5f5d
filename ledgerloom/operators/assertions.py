"""Declarative column tests. Each returns its violations, so an empty result is a pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_lookup


def not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null."""
    return rows.filter(F.col(column).isNull())


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value with its ``row_count``."""
    grouped = rows.filter(F.col(column).isNotNull()).groupBy(column)
    return grouped.agg(F.count("*").alias("row_count")).filter("row_count > 1")


def accepted_values(rows: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Return the rows whose value is not in ``values``. Nulls pass."""
    return rows.filter(~F.col(column).isin(*values))


def find_orphan_keys(
    rows: DataFrame, column: str, parents: DataFrame, key: str
) -> DataFrame:
    """Return the distinct non-null foreign keys that are missing from the parent table."""
    foreign_keys = rows.select(column).filter(F.col(column).isNotNull()).distinct()
    return foreign_keys.join(
        parents.select(F.col(key).alias(column)).distinct(), column, "left_anti"
    )


def relationships(
    rows: DataFrame, column: str, parents: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose foreign key is missing from the parent table. Nulls pass."""
    return join_lookup(
        rows, find_orphan_keys(rows, column, parents, key), [column], "left_semi"
    )
