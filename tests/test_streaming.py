"""Streaming jobs produce the same tables regardless of input order, batching and interruptions."""

import os
import random

import pytest

from ledgerloom.jobs import JOBS
from ledgerloom.sources import schemas
from ledgerloom.sources.raw import RawSource
from ledgerloom.streaming.aggregates import (
    HOURLY_CONCENTRATION,
    start_hourly_concentration,
)
from ledgerloom.streaming.runner import StreamRunner
from tests import awkward, brute_force
from tests.compare import assert_matches_reference_sql
from tests.rows import (
    append_raw_file,
    create_raw_df,
    trade,
    collect_tuples,
    write_source,
)

# Maps each job to the last table it writes in a micro-batch, followed by its raw source tables.
STREAMS = {
    "stream_fact_trades": ("fact_trades", schemas.RAW_TRADES, schemas.TRADE_BATCHES),
    "stream_p2p_messages": ("quarantined_messages", schemas.TRANSFER_MESSAGES),
    "stream_hourly_concentration": ("token_concentration_hourly", schemas.RAW_TRADES),
    "stream_user_summary": ("user_trx_summary_live", schemas.RAW_TRADES),
    "stream_cohort_sizes": ("cohort_sizes", schemas.RAW_TRADES, schemas.RAW_TRANSFERS),
    "stream_high_transfer_alerts": ("transfer_alerts", schemas.TRANSFER_BATCHES),
    "stream_received_then_sold": (
        "received_then_sold",
        schemas.RAW_TRADES,
        schemas.RAW_TRANSFERS,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_tolerates_out_of_order_input_and_mid_batch_failure(
    spark, tmp_path, warehouse, stop_before_publishing, name
):
    last_table, *source_tables = STREAMS[name]
    static_tables = awkward.tables()
    rows_by_table = {table: static_tables.pop(table.name) for table in source_tables}
    for rows in rows_by_table.values():
        random.Random(2).shuffle(rows)
    source = write_source(tmp_path / "raw", **static_tables)

    def append_chunk_and_run(chunk_index: int):
        for table, rows in rows_by_table.items():
            append_raw_file(source, table, rows[chunk_index::3])
        return JOBS[name](spark, source, warehouse.root)

    assert not append_chunk_and_run(0).isEmpty()
    with stop_before_publishing(last_table):
        append_chunk_and_run(1)
    result_df = append_chunk_and_run(2)

    if name == "stream_p2p_messages":
        messages = sorted(rows_by_table[schemas.TRANSFER_MESSAGES])
        assert collect_tuples(result_df) == [
            (key, *brute_force.parse_message(text)) for key, _, text in messages
        ]
    else:
        assert_matches_reference_sql(result_df, name, source)


@pytest.mark.parametrize("name", ["stream_user_summary", "stream_high_transfer_alerts"])
def test_replaying_all_input_is_idempotent(spark, tmp_path, warehouse, name):
    tables, (_, source_table) = awkward.tables(), STREAMS[name]
    source = write_source(tmp_path / "raw", **tables)
    rows_before = collect_tuples(JOBS[name](spark, source, warehouse.root))
    append_raw_file(source, source_table, tables[source_table.name])
    assert collect_tuples(JOBS[name](spark, source, warehouse.root)) == rows_before


def test_stream_reads_partitioned_directories_and_files_with_old_mtimes(
    spark, tmp_path, warehouse
):
    source = write_source(tmp_path / "raw")
    batches_dir = tmp_path / "raw" / "raw_trade_batches.parquet"

    def write_batch(day: str, mode: str):
        df = create_raw_df(spark, schemas.RAW_TRADES, [trade(day, day)])
        df = df.selectExpr("*", f"DATE '{day}' AS batch_date")
        df.write.mode(mode).partitionBy("batch_date").parquet(str(batches_dir))

    write_batch("2025-04-02", "overwrite")
    JOBS["stream_fact_trades"](spark, source, warehouse.root)
    write_batch("2025-04-03", "append")
    for file in batches_dir.glob("batch_date=2025-04-03/*"):
        os.utime(file, (10**9, 10**9))

    fact_df = JOBS["stream_fact_trades"](spark, source, warehouse.root)
    assert collect_tuples(fact_df, "trade_id") == [("2025-04-02",), ("2025-04-03",)]


def test_running_stream_updates_hourly_market_share_for_late_trade(
    spark, tmp_path, warehouse
):
    initial_trades = [trade("t1", "2025-01-01 10:00"), trade("t2", "2025-03-01 10:00")]
    source = write_source(tmp_path / "raw", raw_trades=initial_trades)
    trades_df = RawSource(spark, source).stream(schemas.RAW_TRADES, files_per_batch=1)
    query = start_hourly_concentration(StreamRunner(warehouse, "0 seconds"), trades_df)
    try:
        query.processAllAvailable()
        late_trade = trade("t3", "2025-01-01 10:59:59", token="ETH", price="30")
        append_raw_file(source, schemas.RAW_TRADES, [late_trade])
        query.processAllAvailable()
    finally:
        query.stop()
    shares = collect_tuples(
        warehouse.read(HOURLY_CONCENTRATION.name), "token_id", "market_share"
    )
    assert shares == [("BTC", 0.25), ("BTC", 1), ("ETH", 0.75)]
