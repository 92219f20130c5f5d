"""Helpers for gap-filling sparse aggregates over every period up to the end of the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.storage.scratch import materialize


def with_global_max(df: DataFrame, column: str) -> DataFrame:
    """Add ``last_<column>``, the maximum of the column over all rows.

    The input is materialized first so that computing the maximum does not repeat the upstream scan.
    """
    materialized = materialize(df)
    return materialized.withColumn(
        f"last_{column}", materialized.select(F.max(column)).scalar()
    )
