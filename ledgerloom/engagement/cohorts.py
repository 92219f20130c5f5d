"""Cohort metrics over time. Only users with a profile are included, and each is counted once."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.core.activity import (
    filter_attributable_events,
    aggregate_cohort_activity,
    first_activity,
    join_user_profiles,
)
from ledgerloom.functions.numbers import positive_or_null, sum_if
from ledgerloom.functions.periods import Period, month_id
from ledgerloom.functions.times import utc_date
from ledgerloom.operators.calendars import with_global_max


def compute_weekly_retention(events_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Compute each weekly cohort's retention rate for every week from its first to the latest."""
    return _build_cohort_matrix(events_df, users_df, Period.WEEKLY).selectExpr(
        "cohort_start AS cohort_week",
        "cohort_type",
        "age AS week_offset",
        "cohort_size",
        "active_users",
        "active_users / cohort_size AS retention_rate",
    )


def compute_cumulative_value(events_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Sum positive trade values per monthly cohort and month, with the running total per user."""
    trade_value = positive_or_null(F.col("trade_value_usd"))
    cumulative_value = F.sum("value_usd").over(_cohort_age_window())
    return _build_cohort_matrix(
        events_df, users_df, Period.MONTHLY, value_usd=trade_value
    ).select(
        month_id("cohort_start").alias("cohort_month"),
        "cohort_type",
        F.col("age").alias("month_offset"),
        "cohort_size",
        "value_usd",
        (cumulative_value / F.col("cohort_size")).alias("cumulative_value_per_user"),
    )


def compute_adoption_curve(events_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the second-product adoption rate by day offset.

    Users who have not adopted yet are right-censored at the latest event date, so that recent
    cohorts do not bias the estimate downward.
    """
    first_activity_df = first_activity(
        filter_attributable_events(events_df), F.max("event_date").alias("seen")
    )
    used_both_products = (
        F.col("first_p2p_ts").isNotNull() & F.col("first_trade_ts").isNotNull()
    )
    adoption_date = F.when(
        used_both_products, utc_date(F.greatest("first_p2p_ts", "first_trade_ts"))
    )
    user_counts_df = (
        join_user_profiles(first_activity_df, users_df)
        .groupBy("cohort_type", "cohort_date", adoption_date.alias("adoption_date"))
        .agg(F.count("*").alias("users"), F.max("seen").alias("seen"))
    )
    duration = F.date_diff(F.coalesce("adoption_date", "last_seen"), "cohort_date")
    day_asc_window = Window.partitionBy("cohort_type").orderBy("day_offset")
    day_desc_window = Window.partitionBy("cohort_type").orderBy(F.desc("day_offset"))
    survival = F.product(1 - F.col("adopted") / F.col("at_risk")).over(day_asc_window)
    return (
        with_global_max(user_counts_df, "seen")
        .groupBy("cohort_type", duration.alias("day_offset"))
        .agg(
            sum_if(F.isnotnull("adoption_date"), "users").alias("adopted"),
            sum_if(F.isnull("adoption_date"), "users").alias("censored"),
        )
        .withColumn(
            "at_risk", F.sum(F.col("adopted") + F.col("censored")).over(day_desc_window)
        )
        .withColumn("adoption_rate", 1 - survival)
        .select(
            "cohort_type",
            "day_offset",
            "at_risk",
            "adopted",
            "censored",
            "adoption_rate",
        )
    )


def _cohort_age_window() -> WindowSpec:
    return Window.partitionBy("cohort_start", "cohort_type").orderBy("age")


def _build_cohort_matrix(
    events_df: DataFrame, users_df: DataFrame, period: Period, **measures: Column
) -> DataFrame:
    """Count active users and sum ``measures`` per cohort and ``age`` in periods; zero-fill gaps."""
    period_start = period.start(F.col("event_date")).alias("start")
    sum_exprs = [F.sum(measure).alias(name) for name, measure in measures.items()]
    activity_df = (
        join_user_profiles(
            aggregate_cohort_activity(
                filter_attributable_events(events_df), [period_start], *sum_exprs
            ),
            users_df,
        )
        .groupBy(
            period.start(F.col("cohort_date")).alias("cohort_start"),
            "cohort_type",
            "start",
        )
        .agg(
            F.count("*").alias("active_users"),
            *[F.sum(name).alias(name) for name in measures]
        )
    )
    # To fill gaps, each cohort's first row also generates a zero row for every later age.
    row_age = period.distance("cohort_start", "start")
    max_age = F.when(row_age == 0, period.distance("cohort_start", "last_start"))
    ages = F.explode(F.sequence(row_age, max_age.otherwise(row_age)))
    is_original_row = F.col("age") == row_age
    return (
        with_global_max(activity_df, "start")
        .withColumn("age", ages)
        .repartition("cohort_start", "cohort_type")
        .groupBy("cohort_start", "cohort_type", "age")
        .agg(
            *[
                sum_if(is_original_row, name).alias(name)
                for name in ("active_users", *measures)
            ]
        )
        .withColumn("cohort_size", F.first("active_users").over(_cohort_age_window()))
    )
