"""Streaming queries that flag transfers for compliance review."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.compliance.patterns import (
    select_receipts,
    received_then_sold,
    select_sales,
)
from ledgerloom.compliance.thresholds import filter_large_transfers
from ledgerloom.core.products import TRADES, TRANSFERS
from ledgerloom.functions.times import utc_date
from ledgerloom.operators.joins import join_lookup
from ledgerloom.storage.merge import insert_new, upsert
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.tables import TableSpec
from ledgerloom.streaming.runner import StreamRunner, append_once

ALERT_THRESHOLDS = TableSpec("transfer_alert_thresholds", ("token_id",))
TRANSFER_ALERTS = TableSpec("transfer_alerts", ("transfer_id", "token_id", "amount"))
RECEIPTS_AND_SALES = TableSpec(
    "receipts_and_sales", (), lambda: utc_date("event_ts_utc")
)
RECEIVED_THEN_SOLD = TableSpec(
    "received_then_sold",
    ("transfer_id", "receiver_id", "token_id", "received_ts"),
    lambda: utc_date("received_ts"),
)


def start_transfer_alerts(
    runner: StreamRunner,
    raw_transfers: DataFrame,
    compute_thresholds: Callable[[], DataFrame],
) -> StreamingQuery:
    """Append one alert per (transfer, token, amount) that exceeds the token's threshold.

    Thresholds are computed and stored on the first run, so restarts use the same values.
    """
    thresholds, alerts = map(
        runner.warehouse.table, (ALERT_THRESHOLDS, TRANSFER_ALERTS)
    )
    if not thresholds.exists():
        thresholds.overwrite(compute_thresholds())

    def insert_alerts(batch_df: DataFrame, _: int) -> None:
        large_transfers = filter_large_transfers(batch_df, thresholds.read())
        insert_new(
            alerts,
            large_transfers.select(*TRANSFER_ALERTS.keys, "threshold").distinct(),
        )

    transfers = TRANSFERS.facts(raw_transfers).select(*TRANSFER_ALERTS.keys)
    return runner.start(TRANSFER_ALERTS.name, transfers, insert_alerts)


def start_received_then_sold(
    runner: StreamRunner, raw_transfers: DataFrame, raw_trades: DataFrame
) -> StreamingQuery:
    """Track receipts whose token the receiver sells within a day, regardless of arrival order.

    A stream-stream join would keep both histories in state and pair every receipt of a high-volume
    wallet with each of its sales. Instead, both are appended to one date-partitioned table, and
    each micro-batch rematches only its own users and tokens, one day either side of its events.
    """
    history, matches = map(
        runner.warehouse.table, (RECEIPTS_AND_SALES, RECEIVED_THEN_SOLD)
    )
    event_date = utc_date("event_ts_utc")
    join_keys = ["user_id", "token_id", "date"]

    def upsert_matches(batch_df: DataFrame, batch_id: int) -> None:
        history_existed = history.exists()
        append_once(history, batch_df, batch_id)
        events = history.scan()
        if history_existed:
            dates = F.explode(
                F.array(
                    F.date_sub(event_date, 1), event_date, F.date_add(event_date, 1)
                )
            )
            affected_keys = (
                batch_df.withColumn("date", dates).select(join_keys).distinct()
            )
            candidates = history.scan(
                history.partitions_of(affected_keys, F.col("date"))
            )
            events = materialize(
                join_lookup(
                    candidates.withColumn("date", event_date),
                    affected_keys,
                    join_keys,
                    "left_semi",
                )
            ).drop("date")
        receipts = events.filter("transfer_id IS NOT NULL")
        sales = events.filter("transfer_id IS NULL").drop("transfer_id")
        upsert(matches, received_then_sold(receipts, sales))

    events = select_receipts(TRANSFERS.facts(raw_transfers)).unionByName(
        select_sales(TRADES.facts(raw_trades)), allowMissingColumns=True
    )
    return runner.start(RECEIVED_THEN_SOLD.name, events, upsert_matches)
