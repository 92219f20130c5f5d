"""Tests for reading raw tables, CSV lines and JSON messages. The malformed input is synthetic."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.core import jobs as core
from ledgerloom.sources import trade_csv
from ledgerloom.sources.jobs import ingest_trade_csv
from ledgerloom.sources.raw import RawSource, SchemaError, conform_to_schema
from ledgerloom.sources.schemas import RAW_TRADES, TRADE_LINES, TRANSFER_MESSAGES
from ledgerloom.sources.transfer_messages import parse_messages
from ledgerloom.streaming.ingest import QUARANTINED_MESSAGES
from ledgerloom.streaming.jobs import stream_hourly_concentration, stream_p2p_messages
from tests import brute_force
from tests.rows import at, create_raw_df, trade, collect_tuples, write_source

VALID_LINE = (
    "t1,u1,BTC, buy ,1.5,2,FILLED,2025-01-18 13:58:06,2025-01-18T20:58:07.25+07:00"
)
LINES = {
    trade_csv.HEADER_LINE: "header",
    trade_csv.HEADER_LINE.upper(): "loaded",
    VALID_LINE: "loaded",
    '"t2","","a,b","say ""no""","""",,"1,000",2025-02-30 00:00:00,yesterday': "loaded",
    't3,u\\1,"\\",,,,,,': "loaded",
    f'" ",{"x" * 50_000},"{'y""' * 50_000}",,,,,,': "loaded",
    VALID_LINE.removeprefix("t1"): "no_id",
    '""' + VALID_LINE.removeprefix("t1"): "no_id",
    VALID_LINE + ",": "malformed",
    VALID_LINE + VALID_LINE: "malformed",
    VALID_LINE.rpartition(",")[0]: "malformed",
    VALID_LINE.replace(",", ";"): "malformed",
    VALID_LINE.replace("u1", '"u1'): "malformed",
    VALID_LINE.replace("u1", 'u"1"'): "malformed",
    VALID_LINE.replace("u1", '"u1" '): "malformed",
    "": "malformed",
    None: "malformed",
}
PAYLOADS = {
    '{"transfer_id": "p1", "amount": 1.5e-3, "status": "success", "more": {"amount": 9}}': "loaded",
    ' {"amount": " 12. ", "transfer_id": "", "Status": "x", "list": [1, {}]}\n': "loaded",
    '{"transfer_id": "\\u00e9\\"", "amount": 1e400, "transfer_created_time": "soon"}': "loaded",
    '{"transfer_id": "p", "amount": 123456789012345678901234567890123456789012345}': "loaded",
    '{"transfer_id": "p", "transfer_updated_time": "2025-01-18T13:58:06Z", "_seal": 1}': "loaded",
    "{}": "no_id",
    '{"transfer_id": null, "amount": "1"}': "no_id",
    '{"TRANSFER_ID": "p", "inner": {"transfer_id": "p"}}': "no_id",
    '[{"transfer_id": "p"}]': "malformed",
    '{"transfer_id": "p"} and more': "malformed",
    '{"transfer_id": "p"}{"transfer_id": "q"}': "malformed",
    '{"transfer_id": "p"},{"transfer_id": "q"}': "malformed",
    '{"transfer_id": "p"}]': "malformed",
    '{"transfer_id": "p", "amount": "1': "malformed",
    '{"transfer_id": "p", "list": [1': "malformed",
    '{"transfer_id": "p",}': "malformed",
    '{"transfer_id": "p", "amount": NaN}': "malformed",
    '{"transfer_id": "p", "amount": 01}': "malformed",
    '{"transfer_id": "p", "status": "a\tb"}': "malformed",
    '{"transfer_id": "p", "memo": "\\q"}': "malformed",
    "{'transfer_id': 'p'}": "malformed",
    '"p"': "malformed",
    '""': "malformed",
    "7": "malformed",
    "null": "malformed",
    "": "malformed",
    None: "malformed",
}


def test_missing_or_incompatible_column_raises_schema_error(spark):
    trades_df = create_raw_df(spark, RAW_TRADES, [trade("t1", "2025-01-01")])
    with pytest.raises(SchemaError, match="lacks the columns side"):
        conform_to_schema(trades_df.drop("side"), RAW_TRADES)
    with pytest.raises(SchemaError, match="trade_created_time is int"):
        conform_to_schema(
            trades_df.withColumn("trade_created_time", F.lit(1)), RAW_TRADES
        )


def test_casts_compatible_types_and_drops_extra_columns(strained_spark):
    row = trade("7", "2025-01-01 23:00")
    input_df = create_raw_df(strained_spark, RAW_TRADES, [row]).withColumns(
        {
            "trade_id": F.lit(7),
            "trade_created_time": F.lit("2025-01-02T06:00:00+07:00"),
            "trade_updated_time": F.expr("TIMESTAMP_NTZ '2025-01-01 23:00:00'"),
            "venue": F.lit("spot"),
        }
    )
    assert collect_tuples(conform_to_schema(input_df, RAW_TRADES)) == [row]


def test_staging_registers_view_over_raw_files(spark, awkward_source):
    staged_df = core.stg_raw_trades(spark, awkward_source)
    view_df = spark.table("stg_raw_trades")
    assert view_df.columns == staged_df.columns
    assert all(awkward_source in file for file in view_df.inputFiles())


def test_reads_raw_tables_from_catalog(spark):
    trades_df = create_raw_df(
        spark, RAW_TRADES, [trade("t1", "2025-01-01 10:30", quantity="3")]
    )
    spark.sql("CREATE DATABASE exchange_raw")
    trades_df.write.format("orc").saveAsTable("exchange_raw.raw_trades")

    source = "catalog:exchange_raw"
    assert collect_tuples(
        core.fact_trades(spark, source), "trade_id", "trade_value_usd"
    ) == [("t1", 30)]
    hourly_df = stream_hourly_concentration(spark, source)
    assert collect_tuples(hourly_df) == [(at("2025-01-01 10:00"), "BTC", 30, 1)]


def test_csv_lines_are_loaded_or_quarantined_individually(
    spark, tmp_path, sample_source
):
    sample_rows = collect_tuples(
        RawSource(spark, sample_source).read(TRADE_LINES), "line_text"
    )
    line_texts = [*LINES, *(text for (text,) in sample_rows)]
    lines = [(line_no, "export.csv", text) for line_no, text in enumerate(line_texts)]

    actual = collect_tuples(
        ingest_trade_csv(spark, write_source(tmp_path, raw_trade_lines=lines))
    )

    assert [row[1] for row in actual[: len(LINES)]] == list(LINES.values())
    assert actual == [
        (line_no, *brute_force.parse_csv_line(text))
        for line_no, text in enumerate(line_texts)
    ]


def test_csv_ingestion_is_idempotent_after_interruption(
    spark, warehouse, stop_before_publishing
):
    lines = [
        (1, "a.csv", VALID_LINE),
        (2, "a.csv", "cut,off"),
        (3, "b.csv", VALID_LINE),
    ]
    with stop_before_publishing(trade_csv.QUARANTINED_LINES.name):
        trade_csv.ingest_lines(warehouse, create_raw_df(spark, TRADE_LINES, lines[:2]))
    for _ in range(2):
        trade_csv.ingest_lines(warehouse, create_raw_df(spark, TRADE_LINES, lines))

    imported_df = warehouse.read(trade_csv.IMPORTED_TRADES.name)
    assert {
        field.name: field.dataType for field in imported_df.schema
    } == RAW_TRADES.columns
    assert collect_tuples(imported_df, "trade_id") == [("t1",), ("t1",)]
    assert collect_tuples(warehouse.read(trade_csv.QUARANTINED_LINES.name)) == [
        (*lines[1], "malformed")
    ]


def test_parses_json_numbers_of_arbitrary_length(spark):
    # Synthetic payloads with far more digits than any real producer would send.
    zeros = "0" * 1200
    expected_by_payload = {
        f'{{"transfer_id": "p1", "amount": 2.{zeros}}}': ("loaded", "p1", f"2.{zeros}"),
        f'{{"x": [-1{zeros}, 1e5], "transfer_id": "p2", "amount": 3{zeros} }}': (
            "loaded",
            "p2",
            f"3{zeros}",
        ),
        f'{{"transfer_id": "\\": 1{zeros},", "ok": true}}': (
            "loaded",
            f'": 1{zeros},',
            None,
        ),
        f'{{"transfer_id": "p3", "amount": {zeros}1}}': ("malformed", None, None),
        f'{{"transfer_id": "p4", 1{zeros}: 1}}': ("malformed", None, None),
    }
    messages = [
        (message_id, None, text) for message_id, text in enumerate(expected_by_payload)
    ]
    parsed_df = parse_messages(create_raw_df(spark, TRANSFER_MESSAGES, messages))
    actual = collect_tuples(parsed_df, "message_id", "outcome", "transfer_id", "amount")
    assert [row[1:] for row in actual] == list(expected_by_payload.values())


def test_messages_are_loaded_or_quarantined_individually(
    spark, tmp_path, warehouse, sample_source
):
    sample_rows = collect_tuples(
        RawSource(spark, sample_source).read(TRANSFER_MESSAGES), "payload"
    )
    payloads = [*PAYLOADS, *(text for (text,) in sample_rows)]
    messages = [
        (message_id, at("2025-04-01"), text) for message_id, text in enumerate(payloads)
    ]
    source = write_source(tmp_path, raw_p2p_messages=messages)

    actual = collect_tuples(stream_p2p_messages(spark, source, warehouse.root))

    assert [row[1] for row in actual[: len(PAYLOADS)]] == list(PAYLOADS.values())
    assert actual == [
        (message_id, *brute_force.parse_message(text))
        for message_id, text in enumerate(payloads)
    ]
    quarantine_df = warehouse.read(QUARANTINED_MESSAGES.name)
    assert collect_tuples(quarantine_df, "message_id", "outcome", "payload") == [
        (message_id, outcome, payloads[message_id])
        for message_id, outcome, *_ in actual
        if outcome != "loaded"
    ]
