"""Market concentration by trader, and portfolio concentration per user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.periods import month_id
from ledgerloom.market.volume import aggregate_trade_volume
from ledgerloom.operators.quantiles import compute_exact_quantiles
from ledgerloom.operators.shares import share_of_group_total
from ledgerloom.storage.scratch import materialize


def get_top_traders(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` traders by volume per token and month, breaking ties by lowest user id.

    ``token_share`` is relative to the token's total volume, including trades with a null user id.
    """
    volumes = aggregate_trade_volume(
        trades.filter("token_id IS NOT NULL"), "month", "token_id", "user_id"
    )
    token_totals = volumes.groupBy("month", "token_id").agg(
        F.sum("volume_usd").alias("token_usd")
    )
    # The null user is ranked last rather than filtered, so that both branches share one shuffle.
    # Spark applies the top-N limit within each task before shuffling by month and token.
    rank_window = Window.partitionBy("month", "token_id").orderBy(
        F.isnull("user_id"), F.desc("volume_usd"), "user_id"
    )
    return (
        volumes.withColumn("trader_rank", F.row_number().over(rank_window))
        .filter((F.col("trader_rank") <= top_n) & F.col("user_id").isNotNull())
        .join(token_totals, ["month", "token_id"])
        .select(
            month_id("month"),
            "token_id",
            "trader_rank",
            "user_id",
            "volume_usd",
            (F.col("volume_usd") / F.col("token_usd")).alias("token_share"),
        )
    )


def compute_volume_curve(trades: DataFrame) -> DataFrame:
    """Compute the cumulative monthly volume of the top 1%, 2%, ..., 100% of traders.

    The sums are exact but do not require a full sort of each month's traders.
    """
    volumes = aggregate_trade_volume(
        trades.filter("user_id IS NOT NULL"), "month", "user_id"
    )
    negated_volumes = materialize(
        volumes.select("month", (-F.col("volume_usd")).alias("negated"))
    )
    quantiles = [percent / 100 for percent in range(1, 101)]
    cumulative_volume = -F.col("sum_through")
    return compute_exact_quantiles(
        negated_volumes, ["month"], "negated", quantiles
    ).select(
        month_id("month"),
        F.round(F.col("quantile") * 100).cast("int").alias("top_percent"),
        F.col("rank").alias("traders"),
        cumulative_volume.alias("volume_usd"),
        (
            cumulative_volume
            / F.max(cumulative_volume).over(Window.partitionBy("month"))
        ).alias("volume_share"),
    )


def compute_portfolio_concentration(trades: DataFrame) -> DataFrame:
    """Compute each user's token count, Herfindahl index of traded volume and top token."""
    valid_trades = trades.filter("user_id IS NOT NULL AND token_id IS NOT NULL")
    share = F.col("share")
    return (
        aggregate_trade_volume(valid_trades, "user_id", "token_id")
        .withColumn("share", share_of_group_total("volume_usd", "user_id"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("tokens"),
            F.sum("volume_usd").alias("volume_usd"),
            F.sum(share * share).alias("hhi"),
            F.min(F.struct(-share, "token_id"))["token_id"].alias("top_token_id"),
            F.max(share).alias("top_share"),
        )
    )
