"""Transfer volumes by origin and destination region, for cross-border flow reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.activity import UNKNOWN, get_user_regions
from ledgerloom.core.facts import with_event_date, filter_successful_transfers
from ledgerloom.functions.periods import Period, month_id
from ledgerloom.market.prices import enrich_transfers_with_prices
from ledgerloom.operators.joins import SkewedJoinInput
from ledgerloom.storage.scratch import materialize_if_large


def aggregate_corridors(
    latest_transfers: DataFrame, trades: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate successful transfer counts and value by month, sender region and receiver region.

    Transfers are valued at their token's last traded price; ``unpriced_transfers`` counts those
    with no such price or no positive amount. Missing regions default to 'unknown'.
    """
    regions = materialize_if_large(get_user_regions(users))
    transfers = with_event_date(filter_successful_transfers(latest_transfers)).select(
        "sender_id",
        "receiver_id",
        "token_id",
        "event_ts_utc",
        "amount",
        Period.MONTHLY.start(F.col("date")).alias("month"),
    )
    priced_transfers = enrich_transfers_with_prices(
        materialize_if_large(transfers), trades
    ).selectExpr(
        "month",
        "sender_id",
        "receiver_id",
        "if(value_usd > 0, value_usd, NULL) AS value_usd",
    )
    receiver_regions = regions.toDF("receiver_id", "receiver_region")
    # Pre-aggregate to one row per sender, month and region to avoid skew in the sender join.
    sender_totals = (
        SkewedJoinInput(materialize_if_large(priced_transfers), ["receiver_id"])
        .join(receiver_regions, "left")
        .fillna(UNKNOWN, ["receiver_region"])
        .groupBy("month", "sender_id", "receiver_region")
        .agg(
            F.count("*").alias("transfers"),
            F.count_if(F.isnull("value_usd")).alias("unpriced_transfers"),
            F.sum(F.coalesce("value_usd", F.lit(0.0))).alias("value_usd"),
        )
    )
    metrics = ("transfers", "unpriced_transfers", "value_usd")
    return (
        sender_totals.join(
            regions.toDF("sender_id", "sender_region"), "sender_id", "left"
        )
        .fillna(UNKNOWN, ["sender_region"])
        .groupBy(month_id("month"), "sender_region", "receiver_region")
        .agg(
            F.count("sender_id").alias("senders"),
            *[F.sum(name).alias(name) for name in metrics]
        )
    )
