"""Declared schemas of the raw tables.

The source systems enforce no key, type or referential constraints: all columns are nullable, rows
may be duplicated, and prices, quantities and amounts are strings.
"""

from dataclasses import dataclass

from pyspark.sql.types import DataType, DateType, LongType, StringType, TimestampType

TEXT = StringType()
INSTANT = TimestampType()
DATE = DateType()
NUMBER = LongType()


@dataclass(frozen=True, eq=False)
class RawTable:
    """A raw table's name and its ordered mapping of column names to data types."""

    name: str
    columns: dict[str, DataType]

    @property
    def instants(self) -> list[str]:
        """The names of the timestamp columns."""
        return [
            name for name, data_type in self.columns.items() if data_type == INSTANT
        ]


RAW_TRADES = RawTable(
    "raw_trades",
    {
        "trade_id": TEXT,
        "user_id": TEXT,
        "token_id": TEXT,
        "side": TEXT,
        "price_usd": TEXT,
        "quantity": TEXT,
        "status": TEXT,
        "trade_created_time": INSTANT,
        "trade_updated_time": INSTANT,
    },
)
RAW_TRANSFERS = RawTable(
    "raw_p2p_transfers",
    {
        "transfer_id": TEXT,
        "sender_id": TEXT,
        "receiver_id": TEXT,
        "token_id": TEXT,
        "amount": TEXT,
        "status": TEXT,
        "transfer_created_time": INSTANT,
        "transfer_updated_time": INSTANT,
    },
)
RAW_USERS = RawTable(
    "raw_users", {"user_id": TEXT, "region": TEXT, "signup_date": TEXT}
)
RAW_TOKENS = RawTable(
    "raw_tokens", {"token_id": TEXT, "token_name": TEXT, "category": TEXT}
)

# Source tables for the initial warehouse load.
BASE_TABLES = (RAW_TRADES, RAW_TRANSFERS, RAW_USERS, RAW_TOKENS)

# Incremental batches; batch_date is the date of the daily run that ingests each one.
TRADE_BATCHES = RawTable(
    "raw_trade_batches", {**RAW_TRADES.columns, "batch_date": DATE}
)
TRANSFER_BATCHES = RawTable(
    "raw_p2p_batches", {**RAW_TRANSFERS.columns, "batch_date": DATE}
)

USER_EXTRACTS = RawTable(
    "raw_user_extracts", {**RAW_USERS.columns, "extract_date": DATE}
)
TRADE_LINES = RawTable(
    "raw_trade_lines", {"line_id": NUMBER, "file_name": TEXT, "line_text": TEXT}
)
TRANSFER_MESSAGES = RawTable(
    "raw_p2p_messages", {"message_id": NUMBER, "received_at": INSTANT, "payload": TEXT}
)

ALL_TABLES = (
    *BASE_TABLES,
    TRADE_BATCHES,
    TRANSFER_BATCHES,
    USER_EXTRACTS,
    TRADE_LINES,
    TRANSFER_MESSAGES,
)
