"""Trade and transfer facts: staged rows with non-null ids, typed values and local timestamps."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import finite_or_null, parse_number
from ledgerloom.functions.times import utc_date, to_local_ntz

FILLED = "FILLED"
PENDING = "PENDING"
SUCCESS = "SUCCESS"
# Valid trade statuses after cleaning.
TRADE_STATUSES = (FILLED, "FAILED", "CANCELLED", PENDING)

LOADED_AT = "loaded_at_utc"


def trade_facts(staged: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build typed trade facts, keeping duplicate ids and passing through the ``carry`` columns.

    A price or quantity that is not a finite decimal number becomes null instead of raising an
    error, as does a trade value that overflows.
    """
    parsed = staged.filter("trade_id IS NOT NULL").withColumns(
        {
            "price_usd": parse_number(F.col("price_usd_raw")),
            "quantity": parse_number(F.col("quantity_raw")),
        }
    )
    return parsed.select(
        "trade_id",
        "user_id",
        "token_id",
        "side",
        "price_usd",
        "quantity",
        finite_or_null(F.col("price_usd") * F.col("quantity")).alias("trade_value_usd"),
        "status",
        F.col("trade_created_time_raw").alias("event_ts_utc"),
        F.col("trade_updated_time_raw").alias("trade_updated_ts_utc"),
        to_local_ntz("trade_created_time_raw").alias("event_dt_jkt"),
        to_local_ntz("trade_updated_time_raw").alias("updated_dt_jkt"),
        *carry,
    )


def transfer_facts(staged: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build typed transfer facts, keeping duplicate ids and passing through ``carry`` columns."""
    return staged.filter("transfer_id IS NOT NULL").select(
        "transfer_id",
        "sender_id",
        "receiver_id",
        "token_id",
        parse_number(F.col("amount_raw")).alias("amount"),
        normalize_transfer_status(F.col("status")).alias("status"),
        F.col("transfer_created_time_raw").alias("event_ts_utc"),
        F.col("transfer_updated_time_raw").alias("updated_at_utc"),
        to_local_ntz("transfer_created_time_raw").alias("event_dt_jkt"),
        to_local_ntz("transfer_updated_time_raw").alias("updated_dt_jkt"),
        *carry,
    )


def normalize_transfer_status(raw_status: Column) -> Column:
    """Map exactly 'success' to 'SUCCESS'; other spellings are kept and count as unsuccessful."""
    return F.when(raw_status == SUCCESS.lower(), SUCCESS).otherwise(raw_status)


def with_load_timestamp(
    df: DataFrame, run_time: datetime, column: str = LOADED_AT
) -> DataFrame:
    """Add a load timestamp column set to ``run_time``."""
    return df.withColumn(column, F.lit(run_time))


def with_event_date(facts: DataFrame) -> DataFrame:
    """Drop rows with a null event timestamp and add the UTC event ``date``."""
    return facts.filter("event_ts_utc IS NOT NULL").withColumn(
        "date", utc_date("event_ts_utc")
    )


def is_unfilled() -> Column:
    """Return a null-safe predicate that matches trades whose status is null or not FILLED."""
    return ~F.col("status").eqNullSafe(FILLED)


def filter_filled_trades(trades: DataFrame) -> DataFrame:
    """Return trades with status FILLED."""
    return trades.filter(F.col("status") == FILLED)


def filter_successful_transfers(transfers: DataFrame) -> DataFrame:
    """Return transfers with status SUCCESS."""
    return transfers.filter(F.col("status") == SUCCESS)
