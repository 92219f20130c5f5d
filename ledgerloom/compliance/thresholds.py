"""Flag unusually large trades and transfers using quantile thresholds from recent activity.

A threshold is computed from the rows created at or after ``run_time`` minus ``days``, using an
exact quantile so that runs are reproducible. It is applied to the full history, including rows
with no timestamp.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.facts import with_event_date
from ledgerloom.core.ledger import Ledger
from ledgerloom.core.products import TRADES, TRANSFERS
from ledgerloom.functions.periods import Period, month_id
from ledgerloom.operators.joins import join_lookup
from ledgerloom.operators.quantiles import compute_exact_quantile

QUANTILE = 0.999
WINDOW_DAYS = 30
REVIEWED_QUANTILES = {
    "p50_usd": 0.5,
    "p90_usd": 0.9,
    "p99_usd": 0.99,
    "p999_usd": 0.999,
}


def compute_trade_threshold(
    ledger: Ledger,
    run_time: datetime,
    days: int = WINDOW_DAYS,
    quantile: float = QUANTILE,
) -> Column:
    """Return the trade value threshold as a literal, or null if there are no recent trades."""
    recent_trades = ledger.facts_since(TRADES, run_time - timedelta(days=days))
    row = compute_exact_quantile(
        recent_trades, [], "trade_value_usd", quantile, "threshold_usd"
    ).first()
    return F.lit(row[0] if row else None).cast("double")


def filter_large_trades(trades: DataFrame, threshold: Column) -> DataFrame:
    """Return trades valued strictly above the threshold, adding it as ``threshold_usd``."""
    return trades.filter(F.col("trade_value_usd") > threshold).withColumn(
        "threshold_usd", threshold
    )


def compute_transfer_thresholds(
    ledger: Ledger,
    run_time: datetime,
    days: int = WINDOW_DAYS,
    quantile: float = QUANTILE,
) -> DataFrame:
    """Compute the ``threshold`` amount for each token with recent transfers."""
    recent_transfers = ledger.facts_since(TRANSFERS, run_time - timedelta(days=days))
    valid_transfers = recent_transfers.filter("token_id IS NOT NULL")
    return compute_exact_quantile(
        valid_transfers, ["token_id"], "amount", quantile, "threshold"
    )


def filter_large_transfers(transfers: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return transfers whose amount is strictly above their token's ``threshold``."""
    return join_lookup(transfers, thresholds, ["token_id"]).filter("amount > threshold")


def estimate_value_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate percentiles of trade value per month and token, for choosing thresholds.

    Runs in a single pass, with a relative rank error of at most ``1 / accuracy`` per group.
    """
    percentiles = F.percentile_approx(
        "trade_value_usd", [*REVIEWED_QUANTILES.values()], accuracy
    )
    return (
        with_event_date(trades)
        .groupBy(Period.MONTHLY.start(F.col("date")).alias("month"), "token_id")
        .agg(
            F.count("trade_value_usd").alias("trade_rows"), percentiles.alias("values")
        )
        .filter("trade_rows > 0")
        .select(
            month_id("month"),
            "token_id",
            "trade_rows",
            *[
                F.col("values")[index].alias(name)
                for index, name in enumerate(REVIEWED_QUANTILES)
            ],
        )
    )
