"""Settlement reliability and latency metrics for trades and transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.facts import (
    TRADE_STATUSES,
    with_event_date,
    filter_filled_trades,
    is_unfilled,
    filter_successful_transfers,
)
from ledgerloom.core.products import TRADES, TRANSFERS, Product
from ledgerloom.functions.times import micros_between, utc_date
from ledgerloom.operators.quantiles import compute_exact_quantiles
from ledgerloom.storage.scratch import materialize

LATENCY_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}


def aggregate_unfilled_by_status(trades: DataFrame) -> DataFrame:
    """Aggregate unfilled trade count and value by date and status, flagging unaccepted statuses."""
    is_accepted = F.isnull("status") | F.col("status").isin(*TRADE_STATUSES)
    return (
        trades.filter(is_unfilled())
        .groupBy(utc_date("event_ts_utc").alias("snapshot_date"), "status")
        .agg(
            F.count("*").alias("cnt"),
            is_accepted.alias("accepted"),
            F.sum("trade_value_usd").alias("value_usd"),
        )
    )


def detect_unfilled_spikes(
    trades: DataFrame, baseline_days: int = 28, factor: int = 2
) -> DataFrame:
    """Compute daily unfilled rates and flag those above ``factor`` times the trailing baseline."""
    daily_counts = (
        with_event_date(trades)
        .groupBy("date")
        .agg(F.count("*").alias("rows"), F.count_if(is_unfilled()).alias("unfilled"))
    )
    # Explode each day's counts to its own date and every later date whose baseline includes it.
    with_baseline = (
        daily_counts.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
        )
        .groupBy(F.date_add("date", F.col("later")).alias("date"))
        .agg(
            F.expr("sum(rows) FILTER (WHERE later = 0)").alias("trade_rows"),
            F.expr("sum(unfilled) FILTER (WHERE later = 0)").alias("unfilled_rows"),
            F.expr("sum(rows) FILTER (WHERE later > 0)").alias("rows_before"),
            F.expr("sum(unfilled) FILTER (WHERE later > 0)").alias("unfilled_before"),
        )
        .filter("trade_rows IS NOT NULL")
    )
    # Cross-multiply to compare rates exactly. Use decimals, as the products can overflow 64 bits.
    scaled_current = F.col("unfilled_rows").cast("decimal(18)") * F.col("rows_before")
    scaled_baseline = F.col("unfilled_before").cast("decimal(18)") * F.col("trade_rows")
    return with_baseline.select(
        "date",
        "trade_rows",
        "unfilled_rows",
        F.expr("unfilled_rows / trade_rows").alias("unfilled_rate"),
        F.expr("unfilled_before / rows_before").alias("baseline_rate"),
        F.coalesce(scaled_current > scaled_baseline * factor, F.lit(False)).alias(
            "is_spike"
        ),
    )


def compute_latency_percentiles(
    latest_trades: DataFrame, latest_transfers: DataFrame
) -> DataFrame:
    """Compute exact daily percentiles of creation-to-completion microseconds for each product.

    Records with a negative delay are counted but excluded from the percentiles.
    """
    delays = materialize(
        _compute_delays(TRADES, filter_filled_trades(latest_trades)).unionByName(
            _compute_delays(TRANSFERS, filter_successful_transfers(latest_transfers))
        )
    )
    group_keys = ["product", "date"]
    counts = delays.groupBy(group_keys).agg(
        F.count("*").alias("completed"),
        F.count_if(F.col("delay") < 0).alias("negative_delays"),
    )
    quantiles = list(LATENCY_QUANTILES.values())
    delay_quantiles = compute_exact_quantiles(
        delays.filter("delay >= 0"), group_keys, "delay", quantiles
    )
    percentiles = delay_quantiles.groupBy(group_keys).agg(
        *[
            F.max(F.when(F.col("quantile") == quantile, F.col("value"))).alias(name)
            for name, quantile in LATENCY_QUANTILES.items()
        ]
    )
    return counts.join(percentiles, group_keys, "left")


def _compute_delays(product: Product, completed: DataFrame) -> DataFrame:
    delay = micros_between("event_ts_utc", product.unchanged[product.updated]).alias(
        "delay"
    )
    delays = with_event_date(completed).select(
        F.lit(product.name).alias("product"), "date", delay
    )
    return delays.filter("delay IS NOT NULL")
