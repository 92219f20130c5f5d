"""Streaming ingestion of trade versions into the fact table and JSON messages into transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.core.facts import LOADED_AT, normalize_transfer_status
from ledgerloom.core.loading import FactLoader
from ledgerloom.core.products import Product
from ledgerloom.functions.numbers import parse_number
from ledgerloom.functions.times import utc_date
from ledgerloom.sources.outcomes import LOADED
from ledgerloom.sources.schemas import RAW_TRANSFERS
from ledgerloom.sources.transfer_messages import parse_messages
from ledgerloom.storage.tables import TableSpec
from ledgerloom.streaming.runner import StreamRunner, append_once

MESSAGE_TRANSFERS = TableSpec(
    "message_transfers", ("message_id",), lambda: utc_date("received_at")
)
QUARANTINED_MESSAGES = TableSpec("quarantined_messages", ("message_id",))


def start_fact_ingest(
    runner: StreamRunner, product: Product, versions: DataFrame
) -> StreamingQuery:
    """Merge raw versions into the product's fact table. Older versions never replace newer ones."""
    loader = FactLoader(runner.warehouse, product)
    timestamped_df = versions.withColumn(LOADED_AT, F.current_timestamp())
    return runner.start(
        product.fact_name, timestamped_df, lambda batch_df, _: loader.merge(batch_df)
    )


def start_message_ingest(runner: StreamRunner, messages: DataFrame) -> StreamingQuery:
    """Append valid messages as typed transfers, and quarantine the rest with their raw payload."""
    transfers, quarantine = map(
        runner.warehouse.table, (MESSAGE_TRANSFERS, QUARANTINED_MESSAGES)
    )
    typed_columns = {
        "amount": parse_number(F.col("amount")),
        "status": normalize_transfer_status(F.col("status")),
    }
    is_loaded = F.col("outcome") == LOADED

    def append_messages(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_messages(batch_df).withColumns(typed_columns).persist()
        try:
            append_once(
                transfers, parsed_df.filter(is_loaded).drop("payload"), batch_id
            )
            append_once(
                quarantine,
                parsed_df.filter(~is_loaded).drop(*RAW_TRANSFERS.columns),
                batch_id,
            )
        finally:
            parsed_df.unpersist()

    return runner.start(MESSAGE_TRANSFERS.name, messages, append_messages)
