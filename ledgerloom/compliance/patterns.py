"""Detect patterns that indicate data quality issues, inflated activity or limit evasion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.facts import (
    with_event_date,
    filter_filled_trades,
    filter_successful_transfers,
)
from ledgerloom.functions.times import MICROS_PER_HOUR, utc_date
from ledgerloom.market.prices import filter_priced_trades
from ledgerloom.operators.joins import join_lookup
from ledgerloom.operators.quantiles import compute_exact_quantiles
from ledgerloom.operators.running import join_as_of, compute_running_sum
from ledgerloom.storage.scratch import materialize

MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def off_market_trades(
    trades: DataFrame, lower: float = 0.8, upper: float = 1.25, min_rows: int = 3
) -> DataFrame:
    """Return filled trades priced strictly outside a band around their token's daily median.

    Days with fewer than ``min_rows`` prices for a token are skipped, as the median is unreliable.
    """
    priced_trades = filter_priced_trades(trades)
    group_keys = ["token_id", "date"]
    medians = (
        compute_exact_quantiles(priced_trades, group_keys, "price_usd", [0.5])
        .filter(F.col("group_rows") >= min_rows)
        .select(*group_keys, F.col("value").alias("median_price_usd"))
    )
    return (
        join_lookup(priced_trades, medians, group_keys)
        .withColumn("price_ratio", F.col("price_usd") / F.col("median_price_usd"))
        .filter(~F.col("price_ratio").between(lower, upper))
    )


def find_transfer_bursts(
    latest_transfers: DataFrame, min_transfers: int = 10
) -> DataFrame:
    """Return the peak rolling 24-hour transfer count per sender and date.

    Each window ends at one of that date's transfers. Only peaks of at least ``min_transfers`` are
    returned, each with the earliest timestamp at which it was reached.
    """
    transfers = materialize(
        with_event_date(latest_transfers)
        .filter("sender_id IS NOT NULL")
        .select("sender_id", "date", F.unix_micros("event_ts_utc").alias("at"))
    )
    # A 24-hour window spans at most two dates, so daily counts alone can prune most senders.
    candidates = (
        transfers.select(
            "sender_id", F.explode(F.array("date", F.date_add("date", 1))).alias("date")
        )
        .groupBy("sender_id", "date")
        .count()
        .filter(F.col("count") >= min_transfers)
        .select(
            "sender_id", F.explode(F.array("date", F.date_sub("date", 1))).alias("date")
        )
    )
    # Emit +1 when a transfer enters the window and -1 when it expires, just over 24 hours later.
    deltas = join_lookup(
        transfers, candidates, ["sender_id", "date"], "left_semi"
    ).selectExpr(
        "sender_id",
        f"stack(2, at, 1, true, at + {MICROS_PER_DAY + 1}, -1, false) AS (position, value, wanted)",
    )
    event_ts = F.timestamp_micros("position")
    return (
        compute_running_sum(deltas, ["sender_id"])
        .filter(F.col("value") >= min_transfers)
        .groupBy("sender_id", utc_date(event_ts).alias("date"))
        .agg(
            F.max("value").alias("peak_transfers"),
            F.max_by(event_ts, F.struct("value", -F.col("position"))).alias("peak_ts"),
        )
    )


def find_round_trips(latest_transfers: DataFrame, hours: int = 24) -> DataFrame:
    """Return successful transfers whose receiver sends the same token back within ``hours``.

    Each is matched to its earliest return transfer, with ties broken by the smallest id.
    """
    join_keys = ["sender_id", "receiver_id", "token_id"]
    transfers = materialize(
        filter_successful_transfers(latest_transfers)
        .filter(
            "sender_id != receiver_id AND token_id IS NOT NULL AND event_ts_utc IS NOT NULL"
        )
        .select("transfer_id", *join_keys, "event_ts_utc")
    )
    return_transfers = transfers.selectExpr(
        "receiver_id AS sender_id",
        "sender_id AS receiver_id",
        "token_id",
        "event_ts_utc AS return_ts",
        "transfer_id AS return_transfer_id",
    )
    matched = join_as_of(
        transfers,
        return_transfers,
        join_keys,
        "event_ts_utc",
        "return_ts",
        carry="return_transfer_id",
        forward=True,
        strict=True,
        within_micros=hours * MICROS_PER_HOUR,
        how="inner",
    )
    return matched.select(*transfers.columns, "return_transfer_id", "return_ts")


def find_reversed_trades(latest_trades: DataFrame, minutes: int = 10) -> DataFrame:
    """Return filled trades whose user fills the opposite side of the same token within ``minutes``.

    Each is matched to its earliest reversal, which may have the same timestamp, with ties broken
    by the smallest id. Quantity and price are ignored.
    """
    position_keys = ["user_id", "token_id"]
    filled_trades = materialize(
        filter_filled_trades(latest_trades)
        .filter("side IN ('BUY', 'SELL')")
        .select("trade_id", *position_keys, "side", "event_ts_utc")
        .dropna()
    )
    reversals = filled_trades.selectExpr(
        *position_keys,
        "if(side = 'BUY', 'SELL', 'BUY') AS side",
        "event_ts_utc AS reversal_ts",
        "trade_id AS reversal_trade_id",
    )
    matched = join_as_of(
        filled_trades,
        reversals,
        [*position_keys, "side"],
        "event_ts_utc",
        "reversal_ts",
        carry="reversal_trade_id",
        forward=True,
        within_micros=minutes * MICROS_PER_HOUR // 60,
        how="inner",
    )
    return matched.select(*filled_trades.columns, "reversal_trade_id", "reversal_ts")


def select_receipts(transfers: DataFrame) -> DataFrame:
    """Select the id, receiver, token and timestamp of successful transfers, keeping duplicates."""
    receipts = filter_successful_transfers(transfers).selectExpr(
        "transfer_id", "receiver_id AS user_id", "token_id", "event_ts_utc"
    )
    return receipts.dropna()


def select_sales(trades: DataFrame) -> DataFrame:
    """Select the user, token and timestamp of filled sell trades, keeping duplicates."""
    sales = filter_filled_trades(trades).filter("side = 'SELL'")
    return sales.select("user_id", "token_id", "event_ts_utc").dropna()


def received_then_sold(receipts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return distinct receipts whose token the receiver sells within a day, with the first sale."""
    matched = join_as_of(
        receipts,
        sales.withColumnRenamed("event_ts_utc", "first_sold_ts"),
        ["user_id", "token_id"],
        "event_ts_utc",
        "first_sold_ts",
        forward=True,
        within_micros=MICROS_PER_DAY,
        how="inner",
    )
    return matched.distinct().selectExpr(
        "transfer_id",
        "user_id AS receiver_id",
        "token_id",
        "event_ts_utc AS received_ts",
        "first_sold_ts",
    )
