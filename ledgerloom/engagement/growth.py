"""Active user growth metrics. Users are counted whether or not they have a profile.

Each metric first reduces a user's events to active dates or months and the gap to the next one.
Users with the same pattern are then aggregated, so only the counts are exploded across periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.core.activity import (
    collect_active_dates,
    filter_attributable_events,
    is_trade,
)
from ledgerloom.core.products import TRADES, TRANSFERS
from ledgerloom.functions.numbers import sum_if
from ledgerloom.functions.periods import Period, month_id
from ledgerloom.operators.calendars import with_global_max
from ledgerloom.operators.shares import share_of_group_total
from ledgerloom.storage.scratch import materialize

ANY_PRODUCT = "any"
INACTIVE = "inactive"


def count_rolling_active_users(
    events_df: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct users per product and date over trailing windows of ``window_days``.

    Only a user's latest active date in a window contributes, so each user is counted exactly once.
    """
    date_cols_by_product = {
        TRADES.name: "trade_dates",
        TRANSFERS.name: "p2p_dates",
        ANY_PRODUCT: "dates",
    }
    sorted_date_cols = [
        F.sort_array(date_col).alias(product)
        for product, date_col in date_cols_by_product.items()
    ]
    gaps_df = materialize(
        collect_active_dates(events_df)
        .unpivot([], sorted_date_cols, "product", "start")
        .withColumn("next", F.slice("start", 2, F.size("start")))
        .select("product", F.inline(F.arrays_zip("start", "next")))
        .withColumn(
            "gap", F.least(F.date_diff("next", "start"), F.lit(max(window_days)))
        )
        .groupBy("product", "start", "gap")
        .agg(F.count("*").alias("users"))
    )
    date_range_df = gaps_df.select(
        F.min("start").alias("start"),
        (F.date_diff(F.max("start"), F.min("start")) + 1).alias("gap"),
    )
    zero_fill_df = date_range_df.select(
        F.explode(F.lit(list(date_cols_by_product))).alias("product"),
        "start",
        "gap",
        F.lit(0).alias("users"),
    )
    return (
        gaps_df.unionByName(zero_fill_df)
        .withColumn("idle", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .groupBy(F.date_add("start", F.col("idle")).alias("date"), "product")
        .agg(
            F.bool_or(F.col("users") == 0).alias("in_range"),
            *[
                sum_if(F.col("idle") < days, "users").alias(f"users_{days}d")
                for days in window_days
            ],
        )
        .filter("in_range")
        .drop("in_range")
    )


def compute_growth_accounting(events_df: DataFrame) -> DataFrame:
    """Split monthly active users into new, retained and returning, and count churned users."""
    was_active = F.col("from_state") != INACTIVE
    is_active = F.col("to_state") != INACTIVE
    return (
        _count_monthly_transitions(events_df)
        .groupBy(month_id("month"))
        .agg(
            sum_if(is_active, "users").alias("active_users"),
            sum_if(F.col("from_state").isNull(), "users").alias("new_users"),
            sum_if(was_active & is_active, "users").alias("retained_users"),
            sum_if(~was_active & is_active, "users").alias("returning_users"),
            sum_if(was_active & ~is_active, "users").alias("churned_users"),
        )
    )


def product_mix_transitions(events_df: DataFrame) -> DataFrame:
    """Count transitions between trade-only, transfer-only, both and inactive, by month entered."""
    return (
        _count_monthly_transitions(events_df)
        .filter("from_state IS NOT NULL")
        .groupBy(month_id("month"), "from_state", "to_state")
        .agg(F.sum("users").alias("users"))
        .withColumn(
            "transition_share", share_of_group_total("users", "month_id", "from_state")
        )
    )


def _count_monthly_transitions(events_df: DataFrame) -> DataFrame:
    """Count ``users`` per ``month`` and state transition, through the last month in the data.

    ``from_state`` is null in a user's first month. The same transition may appear in multiple rows.
    """
    user_window = Window.partitionBy("user_id").orderBy("start")
    state = F.expr("if(sent, if(traded, 'both', 'p2p_only'), 'trade_only')")
    is_consecutive = (
        Period.MONTHLY.distance(F.lag("start").over(user_window), "start") == 1
    )
    previous_state = F.when(is_consecutive, F.lag("state").over(user_window)).when(
        ~is_consecutive, INACTIVE
    )
    state_counts_df = (
        filter_attributable_events(events_df)
        .groupBy("user_id", Period.MONTHLY.start(F.col("event_date")).alias("start"))
        .agg(
            F.bool_or(is_trade()).alias("traded"), F.bool_or(~is_trade()).alias("sent")
        )
        .withColumn("state", state)
        .withColumns(
            {
                "came_from": previous_state,
                "next_start": F.lead("start").over(user_window),
            }
        )
        .groupBy("start", "came_from", "state", "next_start")
        .agg(F.count("*").alias("users"))
    )
    end_month = F.coalesce(F.add_months("next_start", -1), F.col("last_start"))
    month_offsets = F.sequence(F.lit(0), Period.MONTHLY.distance("start", end_month))
    return (
        with_global_max(state_counts_df, "start")
        .withColumn("idle", F.explode(month_offsets))
        .selectExpr(
            "add_months(start, idle) AS month",
            f"if(idle = 0, came_from, if(idle = 1, state, '{INACTIVE}')) AS from_state",
            f"if(idle = 0, state, '{INACTIVE}') AS to_state",
            "users",
        )
    )
