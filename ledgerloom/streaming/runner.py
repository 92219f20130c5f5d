"""Run checkpointed streaming queries that restart without losing or duplicating rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.storage.scratch import short_lived_scratch
from ledgerloom.storage.tables import Table, Warehouse

LAST_BATCH_KEY = "last stream batch"


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries that write their output and checkpoints to a warehouse.

    With a trigger ``interval`` such as "1 minute", a query runs indefinitely. Without one, it
    processes all available input and stops.
    """

    warehouse: Warehouse
    interval: str | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its batch ID.

        Spark replays the unfinished batch after a restart, so ``write_batch`` must be idempotent.
        """

        def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.warehouse.spark):
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/_streams/{name}")
            .foreachBatch(write_with_cleanup)
            .trigger(**trigger)
            .start()
        )


def append_once(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently, skipping it if it is the table's last committed batch."""
    if table.progress.get(LAST_BATCH_KEY) != batch_id:
        table.append(df, {LAST_BATCH_KEY: batch_id})
