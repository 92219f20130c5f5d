"""Warehouse runs limit scans of large tables and stay correct on edge-case rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerloom.core.ledger import Ledger
from ledgerloom.core.loading import FactLoader
from ledgerloom.core.products import TRADES
from ledgerloom.defaults import REFRESH_TIME, RUN_TIME
from ledgerloom.marts.catalog import FUNNEL, RETENTION
from ledgerloom.operators.gathering import combine_and_repartition
from ledgerloom.plans.build import get_row_counts
from ledgerloom.plans.jobs import scheduled_load_tests
from ledgerloom.plans.layers import LAYERS
from ledgerloom.plans.refresh import refresh
from ledgerloom.quality.schema_tests import run_schema_tests
from ledgerloom.sources.raw import RawSource
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.tables import TableSpec
from tests.compare import assert_matches_reference_sql
from tests.rows import trade, transfer, collect_tuples, write_source

HISTORY_ROW_COUNT = 2_000
HISTORY = [trade(f"t{n}", "2025-01-01") for n in range(HISTORY_ROW_COUNT)]
USERS = [("u1", "ID", None), ("u2", "SG", None), ("u2", "SG", None), (None, "MY", None)]
# Synthetic rows that violate the declared constraints, or look invalid but satisfy them.
INVALID_TRADES = [
    *[trade(None, None, user="stranger", status="lost")] * 2,
    *[trade("copied", "2025-01-01", user="stranger", status="")] * 3,
    trade("anonymous", "2025-01-01", user=None, status=None),
    trade("", "2025-01-01", user="u2", status=" filled "),
]


def test_detects_hot_keys_among_many_rare_keys_in_one_scan(strained_spark, rows_read):
    key_expr = (
        "CASE id % 10 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END AS key"
    )
    df = materialize(strained_spark.range(100_000).selectExpr(key_expr))
    combiner_inputs = []

    def deduplicate(input_df):
        combiner_inputs.append(input_df)
        return input_df.distinct()

    assert rows_read(lambda: combine_and_repartition(df, "key", deduplicate)) == 100_000
    assert combiner_inputs[-1].count() == 80_002


def test_row_counts_do_not_require_table_scans(spark, warehouse, rows_read):
    expected_counts = {name: i * HISTORY_ROW_COUNT for i, name in enumerate(LAYERS)}
    actual_counts = {}
    for name, row_count in expected_counts.items():
        warehouse.store(TableSpec(name), spark.range(row_count, numPartitions=2))
    assert (
        rows_read(lambda: actual_counts.update(get_row_counts(warehouse)))
        < HISTORY_ROW_COUNT
    )
    assert list(actual_counts.items()) == list(expected_counts.items())


def test_cohort_marts_share_one_scan_per_refresh(tmp_path, warehouse, rows_read):
    edge_cases = [
        trade("a", None, user="u2"),
        trade("b", "2025-03-31", user=None),
        trade(None, None),
    ]
    late_trade = (*trade("c", "2025-04-01", user="u2", token=None), date(2025, 4, 2))
    source = write_source(
        tmp_path / "raw",
        raw_trades=HISTORY + edge_cases,
        raw_p2p_transfers=[transfer("p", "2025-03-31", sender="u2")] * 2,
        raw_trade_batches=[late_trade, late_trade],
        raw_users=USERS,
    )
    marts = RETENTION, FUNNEL
    refresh(warehouse, source, RUN_TIME, with_batches=False, marts=marts)
    refresh(warehouse, source, REFRESH_TIME, marts=())

    assert (
        rows_read(lambda: refresh(warehouse, source, REFRESH_TIME, marts=marts))
        // HISTORY_ROW_COUNT
        == 1
    )
    for name in (mart.table.name for mart in marts):
        assert_matches_reference_sql(warehouse.read(name), f"{name}_high_water", source)


def test_schema_tests_share_scans(any_spark, tmp_path, rows_read):
    source = write_source(
        tmp_path, raw_trades=HISTORY + INVALID_TRADES, raw_users=USERS
    )
    ledger, outcomes = Ledger(any_spark, source), []

    assert (
        rows_read(lambda: outcomes.append(run_schema_tests(ledger)))
        // HISTORY_ROW_COUNT
        == 3
    )

    (outcome,) = outcomes
    assert (
        list(outcome.rows_tested.values())
        == [HISTORY_ROW_COUNT + 7] * 3 + [HISTORY_ROW_COUNT + 5] * 2
    )
    assert list(outcome.failures.values()) == [2, 1, 5, 0, 3]
    assert {
        name: df.count() for name, df in outcome.failing_rows.items()
    } == outcome.failures


def test_empty_input_passes_all_schema_tests(any_spark, empty_source):
    outcome = run_schema_tests(Ledger(any_spark, empty_source))
    assert [*outcome.rows_tested.values(), *outcome.failures.values()] == [0] * 10


def test_each_validated_load_adds_one_history_scan(
    spark, tmp_path, warehouse, rows_read
):
    ids_by_day = {
        2: ["t1", "slow", "copied", None],
        3: ["t1", "twin", "twin"],
        5: ["slow", "t2", None],
    }
    batch_rows = [
        (
            *trade(trade_id, "2025-02-01", user="stranger", status=f"step {day}"),
            date(2025, 4, day),
        )
        for day, trade_ids in ids_by_day.items()
        for trade_id in trade_ids
    ]
    source = write_source(
        tmp_path / "raw",
        raw_trades=HISTORY + INVALID_TRADES,
        raw_trade_batches=batch_rows,
        raw_users=USERS,
    )

    scan_count = (
        rows_read(lambda: scheduled_load_tests(spark, source, warehouse.root))
        // HISTORY_ROW_COUNT
    )

    # One scan for the initial load, four for the staging tests and two for failing fact rows.
    assert scan_count <= 7 + len([None, *ids_by_day])
    assert_matches_reference_sql(
        warehouse.read("load_test_outcomes"), "scheduled_load_tests", source
    )
    duplicate_counts = dict(
        collect_tuples(warehouse.read("failed_stg_trade_id_unique"))
    )
    assert duplicate_counts == {"copied": 4, "slow": 2, "t1": 3, "t2": 2, "twin": 2}


@pytest.mark.parametrize("first_id", ["t0", "new"])
def test_merge_upserts_ids_not_declared_as_pending(
    spark, tmp_path, warehouse, first_id
):
    id_by_day = {2: first_id, 3: "t1"}
    batch_rows = [
        (*trade(trade_id, "2025-02-01"), date(2025, 4, day))
        for day, trade_id in id_by_day.items()
    ]
    source = write_source(
        tmp_path / "raw", raw_trades=HISTORY[:3], raw_trade_batches=batch_rows
    )
    raw = RawSource(spark, source)
    loader = FactLoader(warehouse, TRADES)
    first_df, late_df = (
        raw.read(TRADES.batches).filter(F.day("batch_date") == day) for day in id_by_day
    )

    loader.load(raw, RUN_TIME, awaited=first_df)
    loader.merge_batches(first_df, awaited=first_df)
    loader.merge_batches(first_df, awaited=late_df)
    loader.merge_batches(late_df)

    assert_matches_reference_sql(loader.table.read(), "fact_trades_merge", source)
