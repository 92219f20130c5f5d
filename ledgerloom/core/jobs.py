"""Jobs that build the staging views, fact tables and core tables used by downstream jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.core import activity, profiles, staging
from ledgerloom.core.facts import with_load_timestamp
from ledgerloom.core.ledger import Ledger, Source
from ledgerloom.core.loading import FactLoader
from ledgerloom.core.products import TRADES, TRANSFERS, Product
from ledgerloom.defaults import RUN_TIME
from ledgerloom.sources import schemas
from ledgerloom.sources.raw import RawSource
from ledgerloom.storage.tables import Warehouse


def stg_raw_trades(spark: SparkSession, source: str) -> DataFrame:
    """Register the staging view for trades, with normalized side and status codes."""
    return staging.register_view(RawSource(spark, source), "stg_raw_trades")


def stg_raw_p2p(spark: SparkSession, source: str) -> DataFrame:
    """Register the staging view for transfers, with the column names the fact table expects."""
    return staging.register_view(RawSource(spark, source), "stg_raw_p2p")


def stg_raw_users(spark: SparkSession, source: str) -> DataFrame:
    """Register the staging view for user profiles."""
    return staging.register_view(RawSource(spark, source), "stg_raw_users")


def stg_raw_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Register the staging view for tokens."""
    return staging.register_view(RawSource(spark, source), "stg_raw_tokens")


def fact_trades(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Fully load the trade fact table: every raw trade with an ID, typed and with its value."""
    facts_df = with_load_timestamp(Ledger(spark, source).trades, run_time)
    return Warehouse(spark, target).store(TRADES.table, facts_df)


def fact_p2p(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Fully load the transfer fact table: every raw transfer with an ID, with typed columns."""
    facts_df = with_load_timestamp(Ledger(spark, source).transfers, run_time)
    return Warehouse(spark, target).store(TRANSFERS.table, facts_df)


def fact_trades_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the latest version of each trade into the fact table, one batch at a time."""
    return _merge_daily(spark, source, target, run_time, TRADES)


def fact_p2p_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the latest version of each transfer into the fact table, one batch at a time."""
    return _merge_daily(spark, source, target, run_time, TRANSFERS)


def latest_trade_versions(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate raw trades to the latest version of each, with the raw row count per trade."""
    raw_df = (
        RawSource(spark, source).read(schemas.RAW_TRADES).filter("trade_id IS NOT NULL")
    )
    latest_df = raw_df.groupBy("trade_id").agg(
        F.max(F.struct(*TRADES.version_columns)).alias("version"),
        F.count("*").alias("rows_seen"),
    )
    return latest_df.select("trade_id", "version.*", "rows_seen").select(
        *raw_df.columns, "rows_seen"
    )


def first_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Find each user's first trade and first transfer, and derive their cohort."""
    return activity.first_activity(Ledger.open(spark, source).events)


def user_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Assign active users with a profile to retention cohorts, one row per user and region."""
    ledger = Ledger.open(spark, source)
    first_activity_df = activity.first_activity(
        activity.filter_attributable_events(ledger.events)
    )
    members_df = activity.join_user_profiles(first_activity_df, ledger.users, "region")
    return members_df.select("user_id", "region", "cohort_type", "cohort_date")


def activity_events(spark: SparkSession, source: Source) -> DataFrame:
    """Union trades and transfers into one event table, tagged with product and token category."""
    ledger = Ledger.open(spark, source)
    return activity.with_token_category(ledger.events, ledger.tokens).select(
        "activity",
        "event_id",
        "user_id",
        "token_id",
        "event_ts_utc",
        "event_date",
        "token_category",
    )


def user_profile_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 profile history: backfill older extracts, then apply the latest."""
    extracts_df = RawSource(spark, source).read(schemas.USER_EXTRACTS)
    history_table = Warehouse(spark, target).table(profiles.PROFILE_HISTORY)
    dates = profiles.get_extract_dates(extracts_df)
    profiles.apply_extracts(history_table, extracts_df, dates[:-1])
    profiles.apply_extracts(history_table, extracts_df, dates[-1:])
    return history_table.read()


def _merge_daily(
    spark: SparkSession,
    source: str,
    target: str | None,
    run_time: datetime,
    product: Product,
) -> DataFrame:
    raw_source = RawSource(spark, source)
    loader = FactLoader(Warehouse(spark, target), product)
    loader.load(raw_source, run_time, loader.awaited_batches(raw_source))
    loader.load_batches(raw_source, one_by_one=True)
    return loader.table.read()
