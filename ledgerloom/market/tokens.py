"""Market concentration and rolling market share by token."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.periods import CALENDAR_PERIODS, explode_periods, period_id
from ledgerloom.market.volume import aggregate_trade_volume
from ledgerloom.operators.calendars import with_global_max
from ledgerloom.operators.shares import share_of_group_total


def concentration_index(trades: DataFrame) -> DataFrame:
    """Compute the Herfindahl index and top token market shares per day, week and month."""
    period_keys = ("period_type", "period_start")
    rank_window = Window.partitionBy(*period_keys).orderBy(F.desc("volume_usd"))
    share = F.col("share")
    return (
        aggregate_trade_volume(trades, "date", "token_id")
        .select(
            explode_periods(F.col("date"), CALENDAR_PERIODS), "token_id", "volume_usd"
        )
        .repartition(*period_keys)
        .groupBy(*period_keys, "token_id")
        .agg(F.sum("volume_usd").alias("volume_usd"))
        .withColumns(
            {
                "place": F.row_number().over(rank_window),
                "share": share_of_group_total("volume_usd", *period_keys),
            }
        )
        .groupBy(*period_keys)
        .agg(
            period_id(),
            F.count("*").alias("tokens"),
            F.sum("volume_usd").alias("market_volume_usd"),
            F.sum(share * share).alias("hhi"),
            F.max(share).alias("largest_share"),
            F.sum(F.when(F.col("place") <= 5, share)).alias("top_five_share"),
        )
        .drop("period_start")
    )


def compute_rolling_share(trades: DataFrame, days: int = 30) -> DataFrame:
    """Compute each token's volume and market share over a trailing window of ``days`` days.

    Each daily total is exploded into every window that contains it, so dates without trades also
    get rows.
    """
    volume_col = f"volume_{days}d_usd"
    daily_volumes = with_global_max(
        aggregate_trade_volume(trades, "date", "token_id"), "date"
    )
    day_offsets = F.sequence(
        F.lit(0), F.least(F.lit(days - 1), F.date_diff("last_date", "date"))
    )
    return (
        daily_volumes.withColumn("later", F.explode(day_offsets))
        .groupBy(F.date_add("date", F.col("later")).alias("date"), "token_id")
        .agg(F.sum("volume_usd").alias(volume_col))
        .withColumn(f"share_{days}d", share_of_group_total(volume_col, "date"))
    )
