"""Drift detection for each token's trade values, e.g. from a feed's unit change or bot activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.core.facts import with_event_date
from ledgerloom.functions.periods import Period, month_id

# Added to each bin's count so the log ratio is defined when a bin is empty in one month.
SMOOTHING_PSEUDOCOUNT = 0.5


def compute_value_drift(
    trades_df: DataFrame, threshold: float = 0.25, min_rows: int = 100
) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of each token's trade values.

    Positive values are binned by order of magnitude. The PSI is the sum over bins of the difference
    in shares times the logarithm of their ratio. ``has_drifted`` is true if the PSI exceeds
    ``threshold`` and both months have at least ``min_rows`` trades.
    """
    bin_counts_df = (
        with_event_date(trades_df)
        .groupBy(
            "token_id",
            Period.MONTHLY.start(F.col("date")).alias("month"),
            F.floor(F.log10("trade_value_usd")).alias("band"),
        )
        .count()
        .filter("band IS NOT NULL")
    )
    # Emit each count twice: once for its own month and once as the next month's baseline.
    stack_expr = "stack(2, month, count, 0L, add_months(month, 1), 0L, count)"
    comparison_df = (
        bin_counts_df.selectExpr(
            "token_id", "band", f"{stack_expr} AS (month, now, before)"
        )
        .repartition("token_id", "month")
        .groupBy("token_id", "month", "band")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    month_window = Window.partitionBy("token_id", "month")
    smoothed_counts = [
        F.col(name) + SMOOTHING_PSEUDOCOUNT for name in ("now", "before")
    ]
    share, baseline_share = (
        count / F.sum(count).over(month_window) for count in smoothed_counts
    )
    has_min_rows = F.least("trade_rows", "previous_rows") >= min_rows
    return (
        comparison_df.withColumn(
            "shift", (share - baseline_share) * F.log(share / baseline_share)
        )
        .groupBy("month", "token_id")
        .agg(
            F.sum("now").alias("trade_rows"),
            F.sum("before").alias("previous_rows"),
            F.sum("shift").alias("stability_index"),
        )
        .filter("trade_rows > 0 AND previous_rows > 0")
        .select(
            month_id("month"),
            "token_id",
            "trade_rows",
            "previous_rows",
            "stability_index",
            (has_min_rows & (F.col("stability_index") > threshold)).alias(
                "has_drifted"
            ),
        )
    )
