"""Jobs that measure concentration risk, exposure and prices."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.core.ledger import LatestLedger, Ledger, Source
from ledgerloom.market import exposure, gains, holdings, prices, tokens, traders
from ledgerloom.sources.schemas import USER_EXTRACTS


def concentration_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Herfindahl index and top token market shares per day, week and month."""
    return tokens.concentration_index(Ledger.open(spark, source).trades)


def rolling_token_share(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Compute each token's market share over a rolling window, for every day."""
    return tokens.compute_rolling_share(Ledger.open(spark, source).trades, days)


def top_traders_per_token(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """List the top traders by volume for each token and month."""
    return traders.get_top_traders(Ledger.open(spark, source).trades, count)


def trader_volume_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cumulative share of monthly volume from the top 1%, 2%, ..., 100% of traders."""
    return traders.compute_volume_curve(Ledger.open(spark, source).trades)


def user_portfolio_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each user's trading concentration across tokens and their top token by volume."""
    return traders.compute_portfolio_concentration(Ledger.open(spark, source).trades)


def exposure_by_region_and_category(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly volume and trader counts by region and token category, with subtotals."""
    ledger = Ledger.open(spark, source)
    return exposure.aggregate_by_region_and_category(
        ledger.trades, ledger.users, ledger.tokens
    )


def volume_by_historical_region(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly trading by each user's region as of the trade date."""
    ledger = Ledger.open(spark, source)
    return exposure.aggregate_by_historical_region(
        ledger.trades, ledger.raw.read(USER_EXTRACTS)
    )


def user_token_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute running positions per user and token from filled trades and successful transfers."""
    ledger = LatestLedger.open(spark, source)
    return holdings.compute_positions(ledger.trades, ledger.transfers)


def token_holder_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the share of each token owned by its largest holders, who could move its price."""
    ledger = LatestLedger.open(spark, source)
    return holdings.compute_holder_concentration(ledger.trades, ledger.transfers)


def realized_gains(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the FIFO cost basis and realized gain of every sale for tax statements."""
    return gains.compute_realized_gains(LatestLedger.open(spark, source).trades)


def token_daily_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each token's daily open, high, low, close and volume-weighted price."""
    return prices.compute_daily_prices(LatestLedger.open(spark, source).trades)


def p2p_usd_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each transfer's USD value at its token's last traded price."""
    ledger = Ledger.open(spark, source)
    return prices.enrich_transfers_with_prices(ledger.transfers, ledger.trades).select(
        "transfer_id",
        "sender_id",
        "token_id",
        "event_ts_utc",
        "amount",
        "price_ts",
        "price_usd",
        "value_usd",
    )
