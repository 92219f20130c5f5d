"""Token holdings derived from filled trades and successful transfers.

Opening balances are not known, so a net position may be negative.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.core.facts import (
    with_event_date,
    filter_filled_trades,
    filter_successful_transfers,
)
from ledgerloom.functions.numbers import sum_if
from ledgerloom.operators.joins import join_lookup
from ledgerloom.storage.scratch import materialize

# A position below this fraction of its gross flow is rounding error from a full sell-off.
DUST_THRESHOLD_RATIO = 1e-9


def compute_positions(
    latest_trades: DataFrame, latest_transfers: DataFrame
) -> DataFrame:
    """Compute cumulative inflow, outflow and net position per user, token and activity date."""
    running_window = Window.partitionBy("user_id", "token_id").orderBy("date")
    return (
        _aggregate_flows(latest_trades, latest_transfers, "date")
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("total_in", "total_out")
            }
        )
        .withColumn("net_position", F.col("total_in") - F.col("total_out"))
    )


def compute_holder_concentration(
    latest_trades: DataFrame, latest_transfers: DataFrame
) -> DataFrame:
    """Compute holder counts and concentration metrics per token from positive final positions."""
    holdings = materialize(
        _aggregate_flows(latest_trades, latest_transfers)
        .withColumn("held", F.col("total_in") - F.col("total_out"))
        .filter(
            F.col("held")
            > DUST_THRESHOLD_RATIO * (F.col("total_in") + F.col("total_out"))
        )
        .select("token_id", "held")
    )
    token_totals = holdings.groupBy("token_id").agg(
        F.count("*").alias("holders"), F.sum("held").alias("held_quantity")
    )
    # Square the shares rather than the holdings to avoid overflow and underflow.
    share = F.col("held") / F.col("held_quantity")
    token_metrics = (
        join_lookup(holdings, token_totals, ["token_id"])
        .groupBy(token_totals.columns)
        .agg(F.sum(share * share).alias("hhi"), F.max(share).alias("largest_share"))
    )
    # Spark applies the top-N limit within each task before shuffling by token.
    holder_rank = F.row_number().over(
        Window.partitionBy("token_id").orderBy(F.desc("held"))
    )
    top_ten = (
        holdings.withColumn("place", holder_rank)
        .filter("place <= 10")
        .groupBy("token_id")
        .agg(F.sum("held").alias("top_ten"))
    )
    return token_metrics.join(top_ten, "token_id").select(
        *token_metrics.columns,
        (F.col("top_ten") / F.col("held_quantity")).alias("top_ten_share")
    )


def _aggregate_flows(
    latest_trades: DataFrame, latest_transfers: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate ``total_in`` and ``total_out`` by user, token and ``extra_keys``.

    A transfer is an outflow for the sender and an inflow for the receiver.
    """
    filled_trades = with_event_date(filter_filled_trades(latest_trades)).filter(
        "side IN ('BUY', 'SELL')"
    )
    flows = filled_trades.selectExpr(
        "user_id", "side = 'BUY' AS incoming", "token_id", "date", "quantity AS size"
    ).unionByName(
        with_event_date(filter_successful_transfers(latest_transfers)).selectExpr(
            "stack(2, sender_id, false, receiver_id, true) AS (user_id, incoming)",
            "token_id",
            "date",
            "amount AS size",
        )
    )
    return (
        flows.filter("user_id IS NOT NULL AND token_id IS NOT NULL AND size > 0")
        .groupBy("user_id", "token_id", *extra_keys)
        .agg(
            sum_if(F.col("incoming"), "size").alias("total_in"),
            sum_if(~F.col("incoming"), "size").alias("total_out"),
        )
    )
