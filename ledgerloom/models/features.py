"""Point-in-time user features as of a cutoff, with outcomes from the window that follows it.

All values are derived from distinct active dates, so duplicate rows and versions have no effect.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 30


def build_feature_snapshots(
    active_dates: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return one row per cutoff and user active before it. Cutoffs are at midnight UTC.

    The ``later_*`` columns are the outcomes and cover the 30 days starting at the cutoff. All
    other columns use only data from before the cutoff.
    """
    return (
        active_dates.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .filter(F.array_min("dates") < F.col("cutoff"))
        .select(
            "user_id",
            "cutoff",
            F.date_diff(
                "cutoff", F.array_max(_filter_dates_before_cutoff("dates"))
            ).alias("idle_days"),
            F.date_diff("cutoff", F.array_min("dates")).alias("tenure_days"),
            F.size(_filter_dates_before_cutoff("dates")).alias("active_days"),
            F.size(_filter_dates_in_window("dates", -30, -1)).alias("active_days_30d"),
            F.size(_filter_dates_in_window("dates", -7, -1)).alias("active_days_7d"),
            F.size(_filter_dates_before_cutoff("trade_dates")).alias("trade_days"),
            F.size(_filter_dates_before_cutoff("p2p_dates")).alias("transfer_days"),
            F.size(_filter_dates_in_window("dates", 0, HORIZON_DAYS - 1)).alias(
                "later_active_days"
            ),
            F.size(_filter_dates_in_window("trade_dates", 0, HORIZON_DAYS - 1)).alias(
                "later_trade_days"
            ),
        )
    )


def _filter_dates_before_cutoff(column: str) -> Column:
    return F.expr(f"filter({column}, day -> day < cutoff)")


def _filter_dates_in_window(column: str, start_offset: int, end_offset: int) -> Column:
    """Keep the dates ``start_offset`` to ``end_offset`` days after the cutoff, inclusive."""
    return F.expr(
        f"filter({column}, day -> date_diff(day, cutoff) BETWEEN {start_offset} AND {end_offset})"
    )
