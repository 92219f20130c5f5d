"""Staging views that prepare raw rows for the fact tables. Unparsed columns get a ``_raw`` suffix.

No rows are filtered or deduplicated here, and columns outside the raw schema are passed through.
"""

from pyspark.sql import DataFrame

from ledgerloom.functions.text import normalize_code
from ledgerloom.sources.raw import RawSource
from ledgerloom.sources.schemas import RAW_TOKENS, RAW_TRADES, RAW_TRANSFERS, RAW_USERS


def stage_trades(raw: DataFrame) -> DataFrame:
    """Stage raw trades, trimming and uppercasing side and status."""
    cleaned_df = raw.withColumns(
        {"side": normalize_code("side"), "status": normalize_code("status")}
    )
    return _add_raw_suffix(
        cleaned_df, "price_usd", "quantity", "trade_created_time", "trade_updated_time"
    )


def stage_transfers(raw: DataFrame) -> DataFrame:
    """Stage raw transfers. Unlike trade status, transfer status is not normalized."""
    return _add_raw_suffix(
        raw, "amount", "transfer_created_time", "transfer_updated_time"
    )


def stage_users(raw: DataFrame) -> DataFrame:
    """Stage user profiles, which provide each user's region."""
    return _add_raw_suffix(raw, "signup_date")


def stage_tokens(raw: DataFrame) -> DataFrame:
    """Stage the token lookup table, which provides each token's category."""
    return raw.select("token_id", "token_name", "category")


STAGING_VIEWS = {
    "stg_raw_trades": (RAW_TRADES, stage_trades),
    "stg_raw_p2p": (RAW_TRANSFERS, stage_transfers),
    "stg_raw_users": (RAW_USERS, stage_users),
    "stg_raw_tokens": (RAW_TOKENS, stage_tokens),
}


def register_view(raw: RawSource, name: str) -> DataFrame:
    """Validate a raw table's schema, stage it and register the result as a temporary view."""
    table, stage_fn = STAGING_VIEWS[name]
    staged_df = stage_fn(raw.read(table))
    staged_df.createOrReplaceTempView(name)
    return staged_df


def _add_raw_suffix(df: DataFrame, *columns: str) -> DataFrame:
    return df.toDF(*[f"{name}_raw" if name in columns else name for name in df.columns])
