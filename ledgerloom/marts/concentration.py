"""Trade volume and market share per token, used to measure concentration risk.

All trades with a timestamp and a value are included, regardless of status or sign; filter the input
to exclude any. Unlisted tokens are included, and null token ids form their own group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.periods import Period
from ledgerloom.functions.times import utc_date
from ledgerloom.operators.shares import share_of_group_total

PERIOD_COLUMNS = {
    Period.DAILY: "date",
    Period.WEEKLY: "week_id",
    Period.MONTHLY: "month_id",
}


def aggregate_token_volumes(trades: DataFrame, period_expr: Column) -> DataFrame:
    """Aggregate ``total_volume_usd`` by token and period.

    ``period_expr`` is an aliased expression derived from ``event_ts_utc``.
    """
    # Filter null values after the aggregation so that Spark parses each number only once.
    return (
        trades.filter("event_ts_utc IS NOT NULL")
        .groupBy(period_expr, "token_id")
        .agg(F.sum("trade_value_usd").alias("total_volume_usd"))
        .filter("total_volume_usd IS NOT NULL")
    )


def token_days(trades: DataFrame) -> DataFrame:
    """Aggregate volume by token and UTC date, which can be rolled up to longer periods."""
    return aggregate_token_volumes(trades, utc_date("event_ts_utc").alias("date"))


def with_market_share(volumes: DataFrame, period_col: str) -> DataFrame:
    """Add each token's share of its period's volume, null if that volume is zero."""
    return volumes.withColumn(
        "market_share", share_of_group_total("total_volume_usd", period_col)
    )


def compute_concentration_from_daily(volumes: DataFrame, period: Period) -> DataFrame:
    """Roll up :func:`token_days` to token volume and market share per day, ISO week or month."""
    period_col = PERIOD_COLUMNS[period]
    if period != Period.DAILY:
        label = period.label(period.start(F.col("date"))).alias(period_col)
        total_volume = F.sum("total_volume_usd").alias("total_volume_usd")
        # Each period has few daily rows, so one shuffle by period serves both the sum and the share.
        volumes = volumes.select(label, "token_id", "total_volume_usd").repartition(
            period_col
        )
        volumes = volumes.groupBy(period_col, "token_id").agg(total_volume)
    return with_market_share(volumes, period_col)


def compute_token_concentration(trades: DataFrame, period: Period) -> DataFrame:
    """Compute token volume and market share per day, ISO week or month."""
    return compute_concentration_from_daily(token_days(trades), period)
