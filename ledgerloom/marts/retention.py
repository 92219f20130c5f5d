"""Cohort retention: active users per cohort by number of days since their first activity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.activity import (
    filter_attributable_events,
    compact_events_before,
    first_activity,
    join_user_profiles,
    with_token_category,
)
from ledgerloom.functions.periods import on_or_after

RETENTION_KEYS = (
    "cohort_date",
    "cohort_type",
    "region",
    "token_category",
    "period_offset",
)
ACTIVE_USERS = "users_active_in_period"


def user_retention(
    events: DataFrame, users: DataFrame, tokens: DataFrame, since: date | None = None
) -> DataFrame:
    """Count distinct active users per cohort date and type, region, token category and day offset.

    Only users with a profile are counted, once in each of their regions. If ``since`` is set, only
    cohorts on or after that date are computed.
    """
    token_categories = tokens.select("token_id", "category").distinct()
    categorised = with_token_category(
        compact_events_before(filter_attributable_events(events), since),
        token_categories,
    )
    # A single shuffle by user yields both the cohort and the distinct (date, category) pairs. Tasks
    # aggregate map-side first, and the date range bounds the set size even for very active users.
    visits = F.collect_set(F.struct("event_date", "token_category"))
    user_cohorts = first_activity(categorised, visits.alias("visits"))
    return (
        join_user_profiles(
            user_cohorts.filter(on_or_after("cohort_date", since)), users, "region"
        )
        .select("cohort_date", "cohort_type", "region", F.inline("visits"))
        .withColumn("period_offset", F.date_diff("event_date", "cohort_date"))
        .groupBy(*RETENTION_KEYS)
        .agg(F.count("*").alias(ACTIVE_USERS))
    )


def diff_retention(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose count differs between two retention tables; missing rows count as 0."""
    old = before.selectExpr(*RETENTION_KEYS, f"{ACTIVE_USERS} AS before", "0L AS after")
    new = after.selectExpr(*RETENTION_KEYS, "0L AS before", f"{ACTIVE_USERS} AS after")
    change_type = (
        F.when(F.col("users_before") == 0, "insert")
        .when(F.col("users_after") == 0, "delete")
        .otherwise("update")
    )
    return (
        old.unionByName(new)
        .groupBy(*RETENTION_KEYS)
        .agg(F.sum("before").alias("users_before"), F.sum("after").alias("users_after"))
        .filter("users_before != users_after")
        .withColumn("change_type", change_type)
    )
