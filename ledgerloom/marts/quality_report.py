"""Data quality report: daily duplicate and unfilled trade counts, and high-value outlier counts."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.compliance.thresholds import filter_large_transfers
from ledgerloom.core.facts import is_unfilled
from ledgerloom.functions.periods import on_or_after
from ledgerloom.functions.times import utc_date


def build_quality_report(
    trades: DataFrame,
    transfers: DataFrame,
    trade_threshold: Column,
    transfer_thresholds: DataFrame,
    run_time: datetime,
    unique_ids: bool = False,
    since: date | None = None,
) -> DataFrame:
    """Return the results of all four checks as (``snapshot_date``, ``check_name``, ``cnt``).

    The daily checks emit no rows for days without violations; pending trades count as failed. The
    two high-value checks use the run date and emit a row even when the count is zero. Each fact
    table is scanned once, with an extra scan of trade ids for duplicates unless ``unique_ids`` is
    true. If ``since`` is set, only rows on or after that date are returned.
    """
    event_date = utc_date("event_ts_utc")
    run_date = utc_date(F.lit(run_time))
    high_trade_check = _make_check_struct(run_date, "high_value_trades")
    high_transfer_check = _make_check_struct(run_date, "high_p2p_transfers")
    is_high_value = F.col("trade_value_usd") > trade_threshold
    failed_trade_check = F.when(
        is_unfilled(), _make_check_struct(event_date, "failed_trades")
    )
    check_results = [
        _explode_checks(
            trades.sparkSession.sql("SELECT 1"),
            high_trade_check,
            high_transfer_check,
            count=0,
        ),
        _explode_checks(
            trades, failed_trade_check, F.when(is_high_value, high_trade_check)
        ),
        _explode_checks(
            filter_large_transfers(transfers, transfer_thresholds), high_transfer_check
        ),
    ]
    if not unique_ids:
        check_results.append(
            _explode_checks(
                _find_duplicate_ids(trades),
                _make_check_struct(event_date, "duplicate_trades"),
            )
        )
    return (
        reduce(DataFrame.unionByName, check_results)
        .filter(F.isnotnull("check_name") & on_or_after("snapshot_date", since))
        .groupBy("snapshot_date", "check_name")
        .agg(F.sum("cnt").alias("cnt"))
    )


def _find_duplicate_ids(trades: DataFrame) -> DataFrame:
    """Return duplicate trade ids with their earliest event timestamp."""
    id_counts = trades.groupBy("trade_id").agg(
        F.count("*").alias("row_count"), F.min("event_ts_utc").alias("event_ts_utc")
    )
    return id_counts.filter("row_count > 1")


def _make_check_struct(snapshot_date: Column, check_name: str) -> Column:
    return F.struct(
        snapshot_date.alias("snapshot_date"), F.lit(check_name).alias("check_name")
    )


def _explode_checks(df: DataFrame, *checks: Column, count: int = 1) -> DataFrame:
    return df.select(F.inline(F.array(*checks)), F.lit(count).alias("cnt"))
