"""Tests for incremental loads: failure recovery, idempotency and late-arriving corrections."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerloom.core import jobs as core
from ledgerloom.core import profiles
from ledgerloom.core.ledger import StoredLedger
from ledgerloom.core.products import TRADES
from ledgerloom.defaults import REFRESH_TIME, RUN_TIME
from ledgerloom.market.jobs import token_daily_prices
from ledgerloom.marts import catalog
from ledgerloom.marts.retention import user_retention
from ledgerloom.plans import jobs as plans
from ledgerloom.plans.build import build
from ledgerloom.plans.layers import LAYERS, WarehouseError
from ledgerloom.plans.refresh import refresh
from ledgerloom.sources.raw import RawSource, SchemaError
from ledgerloom.sources.schemas import RAW_TRADES, TRADE_BATCHES, USER_EXTRACTS
from ledgerloom.storage.tables import Warehouse
from tests.compare import assert_matches_reference_sql, assert_same_rows
from tests.rows import (
    at,
    append_raw_file,
    count_written_rows,
    trade,
    collect_tuples,
    write_source,
)


def get_table_versions(warehouse: Warehouse) -> dict[str, int]:
    return {name: table.version for name, table in warehouse.tables().items()}


def test_interrupted_fact_merge_applies_remaining_batches_on_restart(
    spark, warehouse, awkward_source, stop_before_publishing
):
    with stop_before_publishing(TRADES.fact_name, after_changes=2):
        core.fact_trades_merge(spark, awkward_source, warehouse.root)
    ids = collect_tuples(warehouse.read(TRADES.fact_name), "trade_id")
    assert len(ids) == len(set(ids)) > 900

    for _ in range(2):
        merged_df = core.fact_trades_merge(spark, awkward_source, warehouse.root)
        assert get_table_versions(warehouse) == {TRADES.fact_name: 4}
    assert_matches_reference_sql(merged_df, "fact_trades_merge", awkward_source)


@pytest.mark.parametrize("loaded_earlier", [False, True])
def test_backlog_rewrites_fact_table_at_most_once(
    any_spark, tmp_path, warehouse, loaded_earlier
):
    base_rows = [
        trade(f"t{n}", ["2025-01-05", "2025-02-05", None][n % 3]) for n in range(150)
    ]
    source = write_source(tmp_path / "raw", raw_trades=base_rows)
    if loaded_earlier:
        core.fact_trades_merge(any_spark, source, warehouse.root)
    # Each batch updates a trade from every partition and moves t0 and a new trade between months.
    batches = [
        (
            *trade(f"t{n}", f"2025-0{day - 1}-09", updated=f"2025-04-0{day}"),
            date(2025, 4, day),
        )
        for day in (2, 3, 4)
        for n in (0, 999, 3 * day, 3 * day + 1, 3 * day + 2)
    ]
    stale_row = (*trade("t1", "2025-01-01"), date(2025, 4, 4))
    append_raw_file(source, TRADE_BATCHES, [*batches, stale_row])

    merged_df = core.fact_trades_merge(any_spark, source, warehouse.root)

    assert_matches_reference_sql(merged_df, "fact_trades_merge", source)
    table = warehouse.table(TRADES.table)
    assert count_written_rows(table.path) <= len(base_rows) * (
        1 + loaded_earlier
    ) + 2 * len(batches)
    recent_df = merged_df.filter(F.col("event_ts_utc") >= at("2025-02-01"))
    assert collect_tuples(table.read(date(2025, 2, 1)), "trade_id") == collect_tuples(
        recent_df, "trade_id"
    )


def test_merge_reprocesses_appended_inputs_and_breaks_ties_on_raw_strings(
    any_spark, tmp_path
):
    base_rows = [
        trade("t1", "2025-01-01", price="9"),
        trade("t2", "2025-01-01", status="filled"),
    ]
    # As strings, '10' < '9' and 'PENDING' < 'filled', so the base rows win both tie-breaks.
    conflicts = [
        trade("t1", "2025-01-01", price="10"),
        trade("t2", "2025-01-01", status="PENDING"),
    ]
    batch_date = date(2025, 4, 2)
    target = str(tmp_path / "warehouse")
    # A replayed row keeps its original load time even if its batch date is earlier.
    batch = [(*row, batch_date) for row in conflicts] + [
        (*base_rows[0], date(2025, 3, 1))
    ]
    source = write_source(
        tmp_path / "raw", raw_trades=base_rows, raw_trade_batches=batch
    )
    core.fact_trades_merge(any_spark, source, target)

    append_raw_file(source, RAW_TRADES, [trade("t3", "2025-02-01")])
    append_raw_file(source, TRADE_BATCHES, [(*trade("t4", None), batch_date)])
    merged_df = core.fact_trades_merge(any_spark, source, target, REFRESH_TIME)

    assert collect_tuples(
        merged_df, "trade_id", "price_usd", "status", "loaded_at_utc"
    ) == [
        ("t1", 9, "FILLED", RUN_TIME),
        ("t2", 10, "FILLED", RUN_TIME),
        ("t3", 10, "FILLED", REFRESH_TIME),
        ("t4", 10, "FILLED", at("2025-04-02")),
    ]


def test_profile_history_loads_incrementally_per_extract(
    spark, warehouse, awkward_source
):
    extracts_df = RawSource(spark, awkward_source).read(USER_EXTRACTS)
    for day in profiles.get_extract_dates(extracts_df):
        for _ in range(2):
            history = warehouse.table(profiles.PROFILE_HISTORY)
            profiles.apply_extracts(
                history, extracts_df.filter(F.col("extract_date") == day), [day]
            )
    assert_matches_reference_sql(history.read(), "user_profile_history", awkward_source)
    with pytest.raises(ValueError, match="older"):
        profiles.apply_extracts(history, extracts_df, [date(2020, 1, 1)])


def test_build_writes_nothing_when_raw_column_is_missing(spark, tmp_path, warehouse):
    source = write_source(tmp_path / "raw")
    spark.range(1).write.mode("overwrite").parquet(f"{source}/raw_tokens.parquet")
    with pytest.raises(SchemaError, match="raw_tokens"):
        build(warehouse, source, RUN_TIME)
    assert not (tmp_path / "warehouse").exists()


def test_restarted_refresh_skips_completed_tables(
    warehouse, awkward_source, stop_before_publishing
):
    refresh(warehouse, awkward_source, RUN_TIME, with_batches=False)
    with stop_before_publishing("user_retention"):
        refresh(warehouse, awkward_source, REFRESH_TIME)
    assert get_table_versions(warehouse) == dict.fromkeys(LAYERS, 2) | {
        "user_retention": 1
    }

    for _ in range(2):
        refresh(warehouse, awkward_source, REFRESH_TIME)
        assert get_table_versions(warehouse) == dict.fromkeys(LAYERS, 2)
    for table, query_name in {
        "fact_trades": "fact_trades_merge",
        "fact_p2p": "fact_p2p_merge",
        "user_retention": "user_retention_high_water",
        "cross_product_funnel": "cross_product_funnel_high_water",
        "data_quality_check": "data_quality_high_water",
    }.items():
        assert_matches_reference_sql(warehouse.read(table), query_name, awkward_source)


def test_restarted_refresh_job_matches_uninterrupted_run(
    spark, tmp_path, warehouse, awkward_source, stop_before_publishing
):
    baseline = Warehouse(spark, str(tmp_path / "undisturbed"))
    expected = collect_tuples(
        plans.refresh_warehouse(spark, awkward_source, baseline.root)
    )

    def fail_after_fact_refresh(*args, **kwargs):
        refresh(*args, **kwargs)
        if kwargs.get("marts") == ():
            raise OSError("Simulated outage")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(plans, "refresh", fail_after_fact_refresh)
        plans.refresh_warehouse(spark, awkward_source, warehouse.root)
    with stop_before_publishing("user_retention"):
        plans.refresh_warehouse(spark, awkward_source, warehouse.root)

    for _ in range(2):
        assert (
            collect_tuples(
                plans.refresh_warehouse(spark, awkward_source, warehouse.root)
            )
            == expected
        )
    for name in LAYERS:
        assert_same_rows(warehouse.read(name).toArrow(), baseline.read(name).toArrow())


def test_mart_never_reverts_to_earlier_run(spark, warehouse, awkward_source):
    expected = collect_tuples(
        plans.cross_product_funnel_high_water(spark, awkward_source, warehouse.root)
    )
    rerun_df = plans.cross_product_funnel_high_water(
        spark, awkward_source, warehouse.root
    )
    assert (collect_tuples(rerun_df), get_table_versions(warehouse)) == (
        expected,
        {"cross_product_funnel": 3},
    )
    with pytest.raises(WarehouseError, match="later run"):
        refresh(
            warehouse,
            awkward_source,
            RUN_TIME,
            with_batches=False,
            marts=(catalog.FUNNEL,),
        )


def test_old_cohorts_are_unchanged_unless_all_dates_are_merged(tmp_path, warehouse):
    source = write_source(
        tmp_path / "raw",
        raw_trades=[trade("t1", "2025-01-01"), trade("t2", "2025-03-31", user="u2")],
        raw_trade_batches=[
            (*trade("t3", "2025-01-11"), date(2025, 4, 2)),
            (*trade("t4", "2025-04-01", user="u2"), date(2025, 4, 2)),
        ],
        raw_users=[("u1", "ID", None), ("u2", "SG", None)],
    )

    def refresh_and_get_offsets(run_time, **kwargs):
        refresh(warehouse, source, run_time, marts=(catalog.RETENTION,), **kwargs)
        return collect_tuples(
            warehouse.read("user_retention"), "region", "period_offset"
        )

    assert refresh_and_get_offsets(RUN_TIME, with_batches=False) == [
        ("ID", 0),
        ("SG", 0),
    ]
    assert refresh_and_get_offsets(REFRESH_TIME) == [("ID", 0), ("SG", 0), ("SG", 1)]
    assert ("ID", 10) in refresh_and_get_offsets(
        REFRESH_TIME, mode=catalog.RefreshMode.ALL_DATES
    )


def test_trade_date_correction_leaves_stale_mart_rows_until_rebuild(
    spark, tmp_path, warehouse
):
    correction = (*trade("t1", "2025-01-02"), date(2025, 4, 2))
    source = write_source(
        tmp_path / "raw",
        raw_trades=[trade("t1", "2025-01-01")],
        raw_trade_batches=[correction],
    )
    stale_df = plans.mart_reconciliation(spark, source, warehouse.root).filter(
        "NOT agrees"
    )
    assert collect_tuples(stale_df) == [
        ("token_concentration_daily", "2025-01-01", 10, 0, False),
        ("user_trx_summary_daily", "2025-01-01", 10, 0, False),
    ]

    refresh(warehouse, source, REFRESH_TIME, mode=catalog.RefreshMode.REBUILD)

    assert (
        plans.mart_reconciliation(spark, source, warehouse.root)
        .filter("NOT agrees")
        .isEmpty()
    )


def test_restatement_matches_full_rebuild_and_is_idempotent(
    spark, warehouse, awkward_source
):
    assert plans.user_retention_restated(spark, awkward_source, warehouse.root).count()
    assert plans.user_retention_restated(
        spark, awkward_source, warehouse.root
    ).isEmpty()
    assert get_table_versions(warehouse) == {"user_retention": 2}

    refresh(warehouse, awkward_source, REFRESH_TIME, marts=())
    ledger = StoredLedger(warehouse, awkward_source)
    rebuilt_df = user_retention(ledger.events, ledger.users, ledger.tokens)
    assert collect_tuples(
        warehouse.read("user_retention").drop("loaded_at")
    ) == collect_tuples(rebuilt_df)


def test_refresh_deduplicates_full_load_facts_for_downstream_jobs(
    spark, warehouse, awkward_source
):
    core.fact_trades(spark, awkward_source, warehouse.root)
    with pytest.raises(ValueError, match="one row per id"):
        token_daily_prices(spark, StoredLedger(warehouse, awkward_source))

    refresh(warehouse, awkward_source, RUN_TIME, with_batches=False, marts=())

    prices_df = token_daily_prices(spark, StoredLedger(warehouse, awkward_source))
    assert_matches_reference_sql(prices_df, "token_daily_prices", awkward_source)
