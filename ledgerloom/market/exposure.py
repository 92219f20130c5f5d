"""Trading volume exposure by user region and token category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.core.activity import UNKNOWN, get_user_regions
from ledgerloom.functions.periods import month_id
from ledgerloom.market.volume import aggregate_trade_volume
from ledgerloom.operators.joins import join_lookup
from ledgerloom.operators.shares import share_of_group_total

# Subtotal level names, indexed by grouping id.
_GROUPING_LEVELS = ["region_category", "region", "category", "total"]


def aggregate_by_region_and_category(
    trades: DataFrame, users: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Aggregate monthly volume, traders and market share by region and category, with subtotals.

    If a user has multiple regions or a token has multiple categories, the minimum value is used to
    avoid double counting.
    """
    categories = tokens.groupBy("token_id").agg(
        F.min("category").alias("token_category")
    )
    trades_with_category = join_lookup(trades, categories, ["token_id"], "left")
    month = F.col("month")
    region = F.col("region")
    category = F.col("token_category")
    grouping_sets = [
        [month, region, category],
        [month, region],
        [month, category],
        [month],
    ]
    return (
        aggregate_trade_volume(
            trades_with_category, "month", "user_id", "token_category"
        )
        .join(get_user_regions(users), "user_id", "left")
        .fillna(UNKNOWN, ["region", "token_category"])
        .groupingSets(grouping_sets, month, region, category)
        .agg(
            F.get(F.lit(_GROUPING_LEVELS), F.grouping_id().cast("int")).alias("level"),
            F.sum("volume_usd").alias("volume_usd"),
            F.count_distinct("user_id").alias("traders"),
        )
        .select(
            month_id("month"),
            "level",
            "region",
            "token_category",
            "volume_usd",
            "traders",
            share_of_group_total("volume_usd", "month", "level").alias("market_share"),
        )
    )


def aggregate_by_historical_region(
    trades: DataFrame, user_extracts: DataFrame
) -> DataFrame:
    """Aggregate monthly trading by each user's region as of the trade date.

    A region is valid from its extract date until the next extract that contains the user (SCD Type
    2). The earliest region also applies to all prior dates. Trades are pre-aggregated by user and
    date before the join.
    """
    user_window = Window.partitionBy("user_id").orderBy("extract_date")
    is_first = F.row_number().over(user_window) == 1
    region_changed = ~F.lag("region").over(user_window).eqNullSafe(F.col("region"))
    region_history = (
        user_extracts.groupBy("user_id", "extract_date")
        .agg(F.max("region").alias("region"))
        .withColumns({"is_first": is_first, "moved": region_changed})
        .filter("is_first OR moved")
        .select(
            F.col("user_id").alias("resident"),
            "region",
            F.when(~F.col("is_first"), F.col("extract_date")).alias("since"),
            F.lead("extract_date").over(user_window).alias("until"),
        )
    )
    join_condition = F.expr(
        "user_id = resident AND (since IS NULL OR date >= since)"
        " AND (until IS NULL OR date < until)"
    )
    return (
        aggregate_trade_volume(trades, "user_id", "month", "date")
        .join(region_history, join_condition, "left")
        .fillna(UNKNOWN, ["region"])
        .groupBy("month", "region")
        .agg(
            F.sum("volume_usd").alias("volume_usd"),
            F.sum("trade_rows").alias("trade_rows"),
            F.count_distinct("user_id").alias("traders"),
        )
        .select(month_id("month"), "region", "volume_usd", "trade_rows", "traders")
    )
