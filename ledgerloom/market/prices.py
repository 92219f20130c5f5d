"""Token prices derived from filled trades, and USD valuation of transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.facts import with_event_date, filter_filled_trades
from ledgerloom.operators.running import join_as_of


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Return filled trades that have an event date, a token id and a positive price."""
    return with_event_date(filter_filled_trades(trades)).filter(
        "token_id IS NOT NULL AND price_usd > 0"
    )


def compute_daily_prices(latest_trades: DataFrame) -> DataFrame:
    """Compute OHLC and volume-weighted average price (VWAP) per token and UTC date.

    Timestamp ties are broken by trade id. Outliers are not removed.
    """
    sort_key = F.struct("event_ts_utc", "trade_id", "price_usd")
    # Clamp the VWAP so that rounding error cannot push it outside the day's price range.
    raw_vwap = F.expr("sum(price_usd * quantity) / sum(quantity)")
    vwap = F.least(F.greatest(raw_vwap, F.min("price_usd")), F.max("price_usd"))
    return (
        filter_priced_trades(latest_trades)
        .filter("quantity > 0")
        .groupBy("token_id", "date")
        .agg(
            F.min(sort_key)["price_usd"].alias("open_usd"),
            F.max("price_usd").alias("high_usd"),
            F.min("price_usd").alias("low_usd"),
            F.max(sort_key)["price_usd"].alias("close_usd"),
            vwap.alias("vwap_usd"),
            F.sum("quantity").alias("total_quantity"),
            F.count("*").alias("trades"),
        )
    )


def enrich_transfers_with_prices(transfers: DataFrame, trades: DataFrame) -> DataFrame:
    """Add ``price_ts``, ``price_usd`` and ``value_usd`` using an as-of join to token prices.

    There is no staleness limit, and timestamp ties resolve to the highest price. A transfer with no
    earlier price gets nulls.
    """
    prices = filter_priced_trades(trades).selectExpr(
        "token_id", "event_ts_utc AS price_ts", "price_usd"
    )
    priced_transfers = join_as_of(
        transfers, prices, ["token_id"], "event_ts_utc", "price_ts", carry="price_usd"
    )
    return priced_transfers.withColumn(
        "value_usd", F.col("amount") * F.col("price_usd")
    )
