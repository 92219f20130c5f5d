"""SCD Type 2 history of user profiles, maintained from full extracts of the user table."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.storage.tables import UNDATED, Table, TableSpec

# Partitioned by valid_to: current versions go in the undated partition, and versions that expired
# long ago never change.
PROFILE_HISTORY = TableSpec(
    "user_profile_history", ("user_id", "valid_from"), lambda: F.col("valid_to")
)

_PROFILE_COLUMNS = ("region", "signup_date")
_APPLIED_EXTRACTS_KEY = "extracts"


def get_extract_dates(extracts_df: DataFrame) -> list[date]:
    """Return the distinct extract dates in ascending order."""
    return sorted(
        day for (day,) in extracts_df.select("extract_date").distinct().collect()
    )


def apply_extracts(
    history_table: Table, extracts_df: DataFrame, dates: Sequence[date]
) -> None:
    """Apply new or changed extracts for the given dates to the history table.

    Earlier extracts are not needed, because the versions they left open capture their state. If a
    previously applied extract has changed, the history is rebuilt from that date, which requires
    all later extracts.
    """
    applied_checksums = history_table.progress.get(_APPLIED_EXTRACTS_KEY, {})
    checksums = _compute_extract_checksums(extracts_df, dates)
    pending_dates = {
        day
        for day in dates
        if str(day) not in applied_checksums
        or applied_checksums[str(day)] != checksums.get(day)
    }
    if applied_checksums and not pending_dates:
        return
    latest_applied = max(applied_checksums, default="")
    if out_of_order_dates := [
        day
        for day in pending_dates
        if str(day) < latest_applied and str(day) not in applied_checksums
    ]:
        raise ValueError(
            f"The extract of {min(out_of_order_dates)} is older than that of {latest_applied}"
        )
    if replay_dates := {
        day
        for day in map(date.fromisoformat, applied_checksums)
        if day > min(pending_dates)
    }:
        checksums |= _compute_extract_checksums(extracts_df, replay_dates)
    dates = sorted(pending_dates | replay_dates)
    if missing_dates := [day for day in dates if day not in checksums]:
        raise ValueError(
            f"The history from {dates[0]} on needs the extract of {missing_dates[0]}"
        )

    intervals_df = _build_validity_intervals(extracts_df, dates)
    progress = {
        _APPLIED_EXTRACTS_KEY: applied_checksums
        | {str(day): checksums[day] for day in dates}
    }
    if not applied_checksums:
        history_table.overwrite(_merge_adjacent_intervals(intervals_df), progress)
        return

    def merge_with_history(existing_df: DataFrame) -> DataFrame:
        is_closed = (F.col("valid_to") < dates[0]).eqNullSafe(True)
        open_intervals_df = existing_df.filter(
            ~is_closed & (F.col("valid_from") < dates[0])
        ).select(
            "user_id",
            F.struct(*_PROFILE_COLUMNS).alias("profile"),
            "valid_from",
            F.lit(dates[0]).alias("valid_to"),
        )
        return _merge_adjacent_intervals(
            intervals_df.unionByName(open_intervals_df)
        ).unionByName(existing_df.filter(is_closed))

    history_table.rewrite(
        {UNDATED, *history_table.partitions_since(dates[0])},
        merge_with_history,
        progress=progress,
    )


def _compute_extract_checksums(
    extracts_df: DataFrame, dates: Collection[date]
) -> dict[date, str]:
    """Return a change-detection checksum for each of the given dates that has an extract."""
    row_hash = F.xxhash64(F.to_json(F.struct("user_id", *_PROFILE_COLUMNS))).cast(
        "decimal(20, 0)"
    )
    filtered_df = extracts_df.filter(F.col("extract_date").isin(list(dates)))
    return dict(
        filtered_df.groupBy("extract_date")
        .agg(F.sum(row_hash).cast("string"))
        .collect()
    )


def _build_validity_intervals(
    extracts_df: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Build one validity interval per user and extract, ending at the next extract date.

    Duplicate rows for a user within an extract are resolved by taking the maximum profile struct.
    """
    date_array = F.lit(list(dates)).cast("array<date>")
    position = F.array_position(date_array, F.col("valid_from")).cast("int")
    return (
        extracts_df.filter(
            F.col("user_id").isNotNull() & F.col("extract_date").isin(list(dates))
        )
        .groupBy("user_id", F.col("extract_date").alias("valid_from"))
        .agg(F.max(F.struct(*_PROFILE_COLUMNS)).alias("profile"))
        .withColumn("valid_to", F.try_element_at(date_array, position + 1))
    )


def _merge_adjacent_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each user's adjacent intervals that have the same profile."""
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    extends_previous = F.lag("profile").over(user_window).eqNullSafe(
        F.col("profile")
    ) & (F.lag("valid_to").over(user_window).eqNullSafe(F.col("valid_from")))
    return (
        intervals_df.withColumn("opens", ~extends_previous)
        .withColumn("version", F.count_if("opens").over(user_window))
        .groupBy("user_id", "version", "profile")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .select("user_id", "profile.*", "valid_from", "valid_to")
    )
