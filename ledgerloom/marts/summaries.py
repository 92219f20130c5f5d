"""Trade count, trade value and successful trade count per user and period.

Trades of every status are included, null user IDs form their own group, and undated trades are
excluded. ``success_status`` is the status treated as successful. The marts use 'SUCCESS', but valid
trades end as 'FILLED', which :func:`compute_filled_summary` counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.facts import FILLED, SUCCESS, with_event_date
from ledgerloom.functions.periods import Period, explode_periods, period_id
from ledgerloom.operators.gathering import combine_and_repartition


def compute_user_summary(
    trades: DataFrame, period: Period, success_status: str = SUCCESS
) -> DataFrame:
    """Summarise trades for one period type. Duplicate rows add value but count as one trade."""
    totals = (
        with_event_date(trades)
        .groupBy("user_id", period.start(F.col("date")).alias("period_start"))
        .agg(
            F.count_distinct("trade_id").alias("total_trades"),
            *_row_agg_exprs(success_status),
        )
    )
    return _select_summary_columns(totals, period)


def user_days(
    trades: DataFrame, unique_ids: bool = False, success_status: str = SUCCESS
) -> DataFrame:
    """Compute daily totals per user that roll up to any period, so all summaries share one pass.

    Distinct counts are not additive if a trade has rows on several dates, so each period type has
    its own count, ``<period>_trades``, which counts a trade on its first date in the period. Set
    ``unique_ids`` only if there is exactly one row per trade; it skips the shuffle by trade.
    """
    if unique_ids:
        return _aggregate_unique_trades_daily(trades, success_status)

    # The date range bounds the size of each set, however many duplicates a trade has.
    by_trade = with_event_date(trades).groupBy("user_id", "trade_id")
    trade_days = by_trade.agg(
        F.sort_array(F.collect_set("date")).alias("dates")
    ).select("*", F.posexplode("dates").alias("place", "date"))
    previous_date = F.get("dates", F.col("place") - 1)
    date = F.col("date")
    first_date_flags = {
        f"{period}_trades": previous_date.isNull()
        | (period.start(previous_date) != period.start(date))
        for period in Period
    }
    return (
        trade_days.withColumns(first_date_flags)
        .unionByName(with_event_date(trades), allowMissingColumns=True)
        .groupBy("user_id", "date")
        .agg(
            *_row_agg_exprs(success_status),
            *[F.count_if(name).alias(name) for name in first_date_flags],
        )
    )


def compute_summary_from_daily(daily_totals: DataFrame, period: Period) -> DataFrame:
    """Roll up the output of :func:`user_days` to the same rows as :func:`compute_user_summary`."""
    totals = daily_totals.withColumns(
        {
            "period_start": period.start(F.col("date")),
            "total_trades": F.col(f"{period}_trades"),
        }
    )
    if period != Period.DAILY:
        totals = totals.groupBy("user_id", "period_start").agg(
            F.sum("total_trades").alias("total_trades"), *_rollup_agg_exprs()
        )
    return _select_summary_columns(totals, period)


def compute_filled_summary(latest_trades: DataFrame) -> DataFrame:
    """Compute total trades, filled trades and filled value per user for all four period types."""
    is_filled = F.col("status") == FILLED
    filled_value = F.when(is_filled, F.col("trade_value_usd"))
    measures = {
        "total_trades": F.count("*"),
        "filled_trades": F.count_if(is_filled),
        "filled_value_usd": F.sum(filled_value),
        "valued_rows": F.count(filled_value),
    }
    return (
        with_event_date(latest_trades)
        .groupBy("user_id", "date")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        # Each user has few dates; repartitioning before the explode avoids shuffling 4x the rows.
        .repartition("user_id")
        .select("user_id", explode_periods(F.col("date")), *measures)
        .groupBy("user_id", "period_type", "period_start")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            "user_id",
            "period_type",
            period_id(),
            "total_trades",
            "filled_trades",
            "filled_value_usd",
            F.try_divide("filled_value_usd", "valued_rows").alias(
                "avg_filled_value_usd"
            ),
        )
    )


def _aggregate_unique_trades_daily(trades: DataFrame, success_status: str) -> DataFrame:
    """Compute daily totals, partitioned and sorted by user so that rollups aggregate map-side."""

    def aggregate_daily(df: DataFrame) -> DataFrame:
        by_user_date = df.groupBy("user_id", "date")
        return by_user_date.agg(*_rollup_agg_exprs(), F.sum("trades").alias("trades"))

    trade_measures = with_event_date(trades).select(
        "user_id",
        "date",
        F.col("trade_value_usd").alias("total_value_usd"),
        F.isnotnull("trade_value_usd").cast("long").alias("valued_rows"),
        F.col("status")
        .eqNullSafe(success_status)
        .cast("long")
        .alias("successful_trades"),
        F.lit(1).alias("trades"),
    )
    daily_totals = combine_and_repartition(
        trade_measures, "user_id", aggregate_daily
    ).sortWithinPartitions("user_id", "date")
    counts = {f"{period}_trades": F.col("trades") for period in Period}
    return daily_totals.withColumns(counts).drop("trades")


def _row_agg_exprs(success_status: str) -> list[Column]:
    return [
        F.sum("trade_value_usd").alias("total_value_usd"),
        F.count("trade_value_usd").alias("valued_rows"),
        F.count_if(F.col("status") == success_status).alias("successful_trades"),
    ]


def _rollup_agg_exprs() -> list[Column]:
    names = ("total_value_usd", "valued_rows", "successful_trades")
    return [F.sum(name).alias(name) for name in names]


def _select_summary_columns(totals: DataFrame, period: Period) -> DataFrame:
    return totals.select(
        "user_id",
        F.lit(period.value).alias("period_type"),
        period.label(F.col("period_start")).alias("period_id"),
        "total_trades",
        "total_value_usd",
        F.try_divide("total_value_usd", "valued_rows").alias("avg_trade_value_usd"),
        "successful_trades",
    )
