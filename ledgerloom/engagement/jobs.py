"""Jobs that measure retention, growth, cross-product adoption and activation."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.core.ledger import LatestLedger, Ledger, Source
from ledgerloom.engagement import activation, cohorts, growth, sketches, visits
from ledgerloom.storage.tables import Warehouse


def weekly_retention_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each weekly cohort's retention rate by week offset."""
    ledger = Ledger.open(spark, source)
    return cohorts.compute_weekly_retention(ledger.events, ledger.users)


def cohort_cumulative_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cumulative trade value per user for each monthly cohort."""
    ledger = Ledger.open(spark, source)
    return cohorts.compute_cumulative_value(ledger.events, ledger.users)


def cross_adoption_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cumulative second-product adoption rate by days since first activity."""
    ledger = Ledger.open(spark, source)
    return cohorts.compute_adoption_curve(ledger.events, ledger.users)


def rolling_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Count exact daily, 7-day and 30-day active users for trades, transfers and either product."""
    return growth.count_rolling_active_users(Ledger.open(spark, source).events)


def monthly_growth_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Split monthly active users into new, retained and returning, and count churned users."""
    return growth.compute_growth_accounting(Ledger.open(spark, source).events)


def product_mix_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly user transitions between trade-only, transfer-only, both and inactive."""
    return growth.product_mix_transitions(Ledger.open(spark, source).events)


def signup_activation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute activation counts and time to activation per signup month."""
    ledger = Ledger.open(spark, source)
    return activation.signup_activation(ledger.users, ledger.events)


def recipient_activation(spark: SparkSession, source: Source) -> DataFrame:
    """Count users who send or trade after receiving a transfer as their first interaction."""
    ledger = Ledger.open(spark, source)
    return activation.recipient_activation(ledger.transfers, ledger.events)


def activity_sessions(
    spark: SparkSession, source: Source, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each user's trades and transfers to show which products are used together."""
    return visits.sessionize_events(
        LatestLedger.open(spark, source).events, gap_minutes
    )


def dormant_reactivations(
    spark: SparkSession, source: Source, min_idle_days: int = 60
) -> DataFrame:
    """Find reactivations of dormant users, which may indicate a win-back or account takeover."""
    return visits.find_reactivations(
        LatestLedger.open(spark, source).events, min_idle_days
    )


def approx_active_users(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store daily HyperLogLog sketches per token and roll them up to estimate active users."""
    daily_sketches_df = sketches.build_daily_sketches(Ledger.open(spark, source).events)
    return sketches.estimate_active_users(
        Warehouse(spark, target).store(sketches.USER_SKETCHES, daily_sketches_df)
    )
