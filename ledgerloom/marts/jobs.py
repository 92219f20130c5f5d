"""Jobs that build a single mart, or a variant of it, directly from the raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.core.facts import filter_filled_trades, with_load_timestamp
from ledgerloom.core.ledger import LatestLedger, Ledger, Source
from ledgerloom.defaults import RUN_TIME
from ledgerloom.functions.periods import Period
from ledgerloom.functions.times import local_date
from ledgerloom.marts import catalog, concentration, funnel, summaries
from ledgerloom.marts.catalog import Run
from ledgerloom.storage.tables import Warehouse


def user_trx_summary_daily(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write trade count, value and success count per user and UTC day."""
    return _store_summary(spark, source, target, Period.DAILY)


def user_trx_summary_weekly(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write trade count, value and success count per user and ISO week."""
    return _store_summary(spark, source, target, Period.WEEKLY)


def user_trx_summary_monthly(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write trade count, value and success count per user and month."""
    return _store_summary(spark, source, target, Period.MONTHLY)


def user_trx_summary_lifetime(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write lifetime trade count, value and success count per user."""
    return _store_summary(spark, source, target, Period.LIFETIME)


def token_concentration_daily(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write each token's volume and market share per UTC day."""
    return _store_concentration(spark, source, target, run_time, Period.DAILY)


def token_concentration_weekly(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write each token's volume and market share per ISO week."""
    return _store_concentration(spark, source, target, run_time, Period.WEEKLY)


def token_concentration_monthly(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write each token's volume and market share per month."""
    return _store_concentration(spark, source, target, run_time, Period.MONTHLY)


def user_retention(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write active user counts by cohort, region, token category and days since the cohort date."""
    run = Run(Ledger.open(spark, source), run_time)
    return catalog.RETENTION.build(Warehouse(spark, target), run)


def cross_product_funnel(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write per-cohort counts of users who sent a transfer within 7 days and traded within 30."""
    run = Run(Ledger.open(spark, source), run_time)
    return catalog.FUNNEL.build(Warehouse(spark, target), run)


def data_quality_check(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write daily counts of duplicate and unfilled trades, and counts of high-value outliers."""
    run = Run(Ledger.open(spark, source), run_time)
    return catalog.QUALITY.build(Warehouse(spark, target), run)


def funnel_first_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the funnel with first-activity cohorts, consistent with the retention mart."""
    ledger = Ledger.open(spark, source)
    return funnel.build_funnel_by_first_activity(ledger.events, ledger.users)


def filled_trade_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise deduplicated trades per user for all four periods, counting FILLED as success."""
    return summaries.compute_filled_summary(LatestLedger.open(spark, source).trades)


def filled_token_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily volume and market share from only the trades whose latest version is filled."""
    filled_trades = filter_filled_trades(LatestLedger.open(spark, source).trades)
    shares = concentration.compute_token_concentration(filled_trades, Period.DAILY)
    return shares.withColumnRenamed("total_volume_usd", "filled_volume_usd")


def jakarta_day_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute volume and market share by the exchange's local day instead of the UTC day."""
    day = local_date("event_ts_utc").alias("local_date")
    volumes = concentration.aggregate_token_volumes(
        Ledger.open(spark, source).trades, day
    )
    return concentration.with_market_share(volumes, "local_date")


def _store_summary(
    spark: SparkSession, source: Source, target: str | None, period: Period
) -> DataFrame:
    df = summaries.compute_user_summary(Ledger.open(spark, source).trades, period)
    return Warehouse(spark, target).store(catalog.USER_SUMMARIES[period].table, df)


def _store_concentration(
    spark: SparkSession,
    source: Source,
    target: str | None,
    run_time: datetime,
    period: Period,
) -> DataFrame:
    df = concentration.compute_token_concentration(
        Ledger.open(spark, source).trades, period
    )
    table = catalog.TOKEN_CONCENTRATIONS[period].table
    return Warehouse(spark, target).store(table, with_load_timestamp(df, run_time))
