"""Jobs that list trades, transfers and accounts for compliance review."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.compliance import accounts, corridors, network, patterns, thresholds
from ledgerloom.core.ledger import LatestLedger, Ledger, Source
from ledgerloom.defaults import RUN_TIME

_TRADE_COLUMNS = ("trade_id", "user_id", "token_id", "event_ts_utc")
_TRANSFER_COLUMNS = (
    "transfer_id",
    "sender_id",
    "receiver_id",
    "token_id",
    "event_ts_utc",
)


def high_value_trades(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List the trades whose value exceeds the 99.9th percentile of the last 30 days."""
    ledger = Ledger.open(spark, source)
    outliers = thresholds.filter_large_trades(
        ledger.trades, thresholds.compute_trade_threshold(ledger, run_time)
    )
    return outliers.select(*_TRADE_COLUMNS, "trade_value_usd", "threshold_usd")


def high_p2p_transfers(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List the transfers that exceed their token's 99.9th percentile of the last 30 days."""
    ledger = Ledger.open(spark, source)
    token_thresholds = thresholds.compute_transfer_thresholds(ledger, run_time)
    outliers = thresholds.filter_large_transfers(ledger.transfers, token_thresholds)
    return outliers.select(*_TRANSFER_COLUMNS, "amount", "threshold")


def approx_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of trade value per token and month, to set and review thresholds."""
    return thresholds.estimate_value_quantiles(Ledger.open(spark, source).trades)


def off_market_trades(
    spark: SparkSession, source: Source, lower: float = 0.8, upper: float = 1.25
) -> DataFrame:
    """List filled trades priced far from their token's daily median price."""
    outliers = patterns.off_market_trades(
        Ledger.open(spark, source).trades, lower, upper
    )
    return outliers.select(
        *_TRADE_COLUMNS, "price_usd", "median_price_usd", "price_ratio"
    )


def transfer_bursts(
    spark: SparkSession, source: Source, min_transfers: int = 10
) -> DataFrame:
    """Find senders with many transfers in 24 hours, a sign of structuring to evade size limits."""
    return patterns.find_transfer_bursts(
        LatestLedger.open(spark, source).transfers, min_transfers
    )


def round_trip_transfers(
    spark: SparkSession, source: Source, hours: int = 24
) -> DataFrame:
    """Find transfers whose receiver sends the same token back within a day."""
    return patterns.find_round_trips(LatestLedger.open(spark, source).transfers, hours)


def reversed_trades(
    spark: SparkSession, source: Source, minutes: int = 10
) -> DataFrame:
    """Find filled trades reversed by the same user within minutes, a sign of wash trading."""
    return patterns.find_reversed_trades(
        LatestLedger.open(spark, source).trades, minutes
    )


def transfer_corridors(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly transfer value in USD by sender region and receiver region."""
    ledger = LatestLedger.open(spark, source)
    return corridors.aggregate_corridors(ledger.transfers, ledger.trades, ledger.users)


def transfer_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts by connected component in the graph of successful transfers."""
    return network.find_account_clusters(Ledger.open(spark, source).transfers)


def transfer_influence_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Score accounts by PageRank in the transfer graph."""
    return network.compute_account_pagerank(Ledger.open(spark, source).transfers)


def funds_trace(spark: SparkSession, source: Source) -> DataFrame:
    """Trace the largest transfers forward in time to all accounts they could have reached."""
    return network.trace_funds(Ledger.open(spark, source).transfers)


def suspicious_account_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank accounts for review by trade and transfer anomaly score, with reasons."""
    ledger = LatestLedger.open(spark, source)
    return accounts.rank_accounts(
        accounts.account_signals(ledger.trades, ledger.transfers)
    )
