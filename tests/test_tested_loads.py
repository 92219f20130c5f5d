"""Tests for per-load validation: outcome history, restarts, late-arriving rows and exit codes."""

from datetime import date

import pytest

from ledgerloom.cli import main
from ledgerloom.core.jobs import fact_trades_merge
from ledgerloom.plans.jobs import scheduled_load_tests
from ledgerloom.sources.schemas import TRADE_BATCHES
from tests.compare import assert_matches_reference_sql
from tests.rows import (
    append_raw_file,
    count_written_rows,
    trade,
    collect_tuples,
    write_source,
)


def make_ingested_trade(day, trade_id, user):
    return *trade(trade_id, "2025-01-01", user=user, updated=f"2025-04-0{day}"), date(
        2025, 4, day
    )


def get_test_history(outcomes_df, test_name):
    history_df = outcomes_df.filter(outcomes_df.test_name == test_name)
    return collect_tuples(history_df, "load_number", "rows_tested", "failures")


@pytest.fixture
def source(tmp_path):
    return write_source(
        tmp_path / "raw",
        raw_trades=[
            trade("t1", "2025-01-01", user="stranger"),
            trade(None, "2025-01-01"),
        ],
        raw_trade_batches=[
            make_ingested_trade(2, "t1", "u1"),
            make_ingested_trade(4, "t2", "stranger"),
        ],
        raw_users=[("u1", "ID", None)],
    )


def test_each_load_is_validated_against_its_own_snapshot(spark, source, warehouse):
    outcomes_df = scheduled_load_tests(spark, source, warehouse.root)
    assert get_test_history(outcomes_df, "fact_user_id_known") == [
        (0, 1, 1),
        (1, 1, 0),
        (2, 2, 1),
    ]
    assert get_test_history(outcomes_df, "stg_trade_id_unique") == [
        (0, 2, 0),
        (1, 3, 1),
        (2, 4, 1),
    ]
    assert collect_tuples(warehouse.read("failed_fact_user_id_known"), "trade_id") == [
        ("t2",)
    ]


def test_unchanged_trades_are_written_once(any_spark, tmp_path, warehouse):
    source = write_source(
        tmp_path / "many",
        raw_trades=[trade(f"t{n}", "2025-01-01") for n in range(100)],
        raw_trade_batches=[
            make_ingested_trade(day, f"t{day}", "stranger") for day in (2, 3)
        ],
        raw_users=[("u1", "ID", None)],
    )
    outcomes_df = scheduled_load_tests(any_spark, source, warehouse.root)
    assert get_test_history(outcomes_df, "fact_user_id_known") == [
        (0, 100, 0),
        (1, 100, 1),
        (2, 100, 2),
    ]
    # The initial load, two corrections, and one rewrite of the trade pending the second correction.
    assert count_written_rows(f"{warehouse.root}/fact_trades") == 103


@pytest.mark.parametrize("loads_on_record", [1, 2])
def test_restart_records_each_outcome_exactly_once(
    spark, source, warehouse, stop_before_publishing, loads_on_record
):
    with stop_before_publishing("load_test_outcomes", loads_on_record):
        scheduled_load_tests(spark, source, warehouse.root)
    outcomes_df = scheduled_load_tests(spark, source, warehouse.root)
    assert_matches_reference_sql(outcomes_df, "scheduled_load_tests", source)


def test_late_rows_update_latest_load_and_late_batch_date_is_rejected(
    spark, source, warehouse
):
    scheduled_load_tests(spark, source, warehouse.root)
    append_raw_file(source, TRADE_BATCHES, [make_ingested_trade(2, "t3", "stranger")])
    outcomes_df = scheduled_load_tests(spark, source, warehouse.root)
    assert get_test_history(outcomes_df, "fact_user_id_known") == [
        (0, 1, 1),
        (1, 1, 0),
        (2, 3, 2),
    ]

    append_raw_file(source, TRADE_BATCHES, [make_ingested_trade(3, "t4", "u1")])
    with pytest.raises(ValueError, match="batch dates"):
        scheduled_load_tests(spark, source, warehouse.root)


def test_loads_merged_by_another_job_cannot_be_validated_retroactively(
    spark, source, warehouse
):
    fact_trades_merge(spark, source, warehouse.root)
    with pytest.raises(ValueError, match="never tested"):
        scheduled_load_tests(spark, source, warehouse.root)


def test_exit_code_reflects_latest_load(warehouse, tmp_path):
    source = write_source(
        tmp_path / "clean", raw_trades=[trade("t1", "2025-01-01", user=None)]
    )
    command = ["load", "--source", source, "--target", warehouse.root]
    assert main(command) == 0
    append_raw_file(source, TRADE_BATCHES, [make_ingested_trade(2, "t2", "stranger")])
    assert main(command) == 1
