"""Jobs that stream all unprocessed raw files into stored tables and return their contents.

When rerun with the same target, a job resumes from its checkpoint and reads only new files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.compliance.thresholds import compute_transfer_thresholds
from ledgerloom.core.facts import LOADED_AT
from ledgerloom.core.ledger import Ledger
from ledgerloom.core.products import TRADES
from ledgerloom.defaults import RUN_TIME
from ledgerloom.sources.raw import RawSource
from ledgerloom.sources.schemas import (
    RAW_TRADES,
    RAW_TRANSFERS,
    RAW_USERS,
    TRADE_BATCHES,
    TRANSFER_BATCHES,
    TRANSFER_MESSAGES,
)
from ledgerloom.storage.tables import Warehouse
from ledgerloom.streaming import aggregates, cohorts, ingest, monitoring
from ledgerloom.streaming.runner import StreamRunner


def stream_fact_trades(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each trade's latest version from raw trades and trade batches into the fact table."""
    raw = RawSource(spark, source)
    warehouse = Warehouse(spark, target)
    versions = raw.stream(RAW_TRADES).unionByName(
        raw.stream(TRADE_BATCHES).drop("batch_date")
    )
    ingest.start_fact_ingest(
        StreamRunner(warehouse), TRADES, versions
    ).awaitTermination()
    return warehouse.table(TRADES.table).read().drop(LOADED_AT)


def stream_p2p_messages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse JSON transfer messages into typed rows, and report the outcome of every message."""
    raw = RawSource(spark, source)
    warehouse = Warehouse(spark, target)
    ingest.start_message_ingest(
        StreamRunner(warehouse), raw.stream(TRANSFER_MESSAGES)
    ).awaitTermination()
    loaded_df = warehouse.table(ingest.MESSAGE_TRANSFERS).read().drop("received_at")
    rejected_df = (
        warehouse.table(ingest.QUARANTINED_MESSAGES)
        .read()
        .select("message_id", "outcome")
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_hourly_concentration(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain hourly token volume and market share, correcting them as late trades arrive."""
    trades = RawSource(spark, source).stream(RAW_TRADES)
    warehouse = Warehouse(spark, target)
    aggregates.start_hourly_concentration(
        StreamRunner(warehouse), trades
    ).awaitTermination()
    return warehouse.table(aggregates.HOURLY_CONCENTRATION).read()


def stream_user_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain each user's daily trade summary, deduplicating redelivered rows."""
    trades = RawSource(spark, source).stream(RAW_TRADES)
    warehouse = Warehouse(spark, target)
    aggregates.start_user_summary(StreamRunner(warehouse), trades).awaitTermination()
    return warehouse.table(aggregates.LIVE_USER_SUMMARY).read()


def stream_cohort_sizes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain cohort sizes and cross-product adoption.

    Users are reassigned when an earlier event arrives late.
    """
    raw = RawSource(spark, source)
    warehouse = Warehouse(spark, target)
    user_files = raw.files(RAW_USERS)
    inputs = raw.stream(RAW_TRADES), raw.stream(RAW_TRANSFERS), raw.read(RAW_USERS)
    cohorts.start_cohort_sizes(
        StreamRunner(warehouse), *inputs, user_files
    ).awaitTermination()
    return warehouse.table(cohorts.COHORT_SIZES).read()


def stream_high_transfer_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Raise one alert for each incoming transfer above its token's recent 99.9th percentile."""
    ledger = Ledger(spark, source)
    warehouse = Warehouse(spark, target)
    monitoring.start_transfer_alerts(
        StreamRunner(warehouse),
        ledger.raw.stream(TRANSFER_BATCHES),
        lambda: compute_transfer_thresholds(ledger, run_time),
    ).awaitTermination()
    return warehouse.table(monitoring.TRANSFER_ALERTS).read()


def stream_received_then_sold(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Match transfers with trades to find tokens that are received and sold within a day."""
    raw = RawSource(spark, source)
    warehouse = Warehouse(spark, target)
    streams = raw.stream(RAW_TRANSFERS), raw.stream(RAW_TRADES)
    monitoring.start_received_then_sold(
        StreamRunner(warehouse), *streams
    ).awaitTermination()
    return warehouse.table(monitoring.RECEIVED_THEN_SOLD).read()
