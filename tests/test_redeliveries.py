"""Input modified in place propagates to warehouse tables, even if its size or date is unchanged."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.core import jobs as core
from ledgerloom.core import profiles
from ledgerloom.defaults import RUN_TIME
from ledgerloom.marts import catalog
from ledgerloom.plans.refresh import refresh
from ledgerloom.sources.raw import RawSource
from ledgerloom.sources.schemas import (
    RAW_TRADES,
    RAW_USERS,
    TRADE_BATCHES,
    USER_EXTRACTS,
)
from ledgerloom.streaming.jobs import stream_cohort_sizes
from tests.rows import (
    append_raw_file,
    overwrite_raw_file,
    trade,
    collect_tuples,
    write_source,
)

BATCH_DATE = date(2025, 4, 2)
JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def test_merges_corrections_with_same_file_size_and_row_count(
    any_spark, tmp_path, warehouse
):
    source = write_source(
        tmp_path / "raw",
        raw_trades=[trade("t1", "2025-01-01", price="10")],
        raw_trade_batches=[(*trade("t2", "2025-01-01"), BATCH_DATE)],
    )
    file_sizes = {file: file.stat().st_size for file in Path(source).glob("*/*")}
    core.fact_trades_merge(any_spark, source, warehouse.root)

    overwrite_raw_file(
        source,
        RAW_TRADES,
        [trade("t1", "2025-01-01", price="20", updated="2025-01-02")],
    )
    overwrite_raw_file(
        source, TRADE_BATCHES, [(*trade("t3", "2025-01-01"), BATCH_DATE)]
    )
    assert file_sizes == {file: file.stat().st_size for file in file_sizes}

    merged_df = core.fact_trades_merge(any_spark, source, warehouse.root)
    assert collect_tuples(merged_df, "trade_id", "price_usd") == [
        ("t1", 20),
        ("t2", 10),
        ("t3", 10),
    ]


def test_only_new_files_are_read(spark, tmp_path):
    source = write_source(tmp_path, raw_trades=[trade("t1", None)])
    seen_files = RawSource(spark, source).unseen(RAW_TRADES, {}).files
    assert not RawSource(spark, source).unseen(RAW_TRADES, seen_files).is_new
    append_raw_file(source, RAW_TRADES, [trade("t2", None)])
    assert collect_tuples(
        RawSource(spark, source).unseen(RAW_TRADES, seen_files).rows, "trade_id"
    ) == [("t2",)]


def test_stale_and_replayed_rows_write_no_data(strained_spark, tmp_path, warehouse):
    existing_trade = trade("t1", "2025-01-01", updated="2025-01-05")
    source = write_source(tmp_path / "raw", raw_trades=[existing_trade])
    core.fact_trades_merge(strained_spark, source, warehouse.root)
    files_before = set(Path(warehouse.root).rglob("*.parquet"))

    stale_trade = trade("t1", "2025-02-01", updated="2025-01-04")
    append_raw_file(
        source,
        TRADE_BATCHES,
        [(*existing_trade, BATCH_DATE), (*stale_trade, BATCH_DATE)],
    )
    core.fact_trades_merge(strained_spark, source, warehouse.root)

    assert set(Path(warehouse.root).rglob("*.parquet")) == files_before


def test_region_correction_propagates_to_marts_in_same_run(tmp_path, warehouse):
    source = write_source(
        tmp_path / "raw",
        raw_trades=[trade("t1", "2025-01-01")],
        raw_users=[("u1", "ID", None)],
    )
    marts = catalog.RETENTION, catalog.FUNNEL
    for region in ("ID", "SG"):
        overwrite_raw_file(source, RAW_USERS, [("u1", region, None)])
        refresh(
            warehouse, source, RUN_TIME, mode=catalog.RefreshMode.REBUILD, marts=marts
        )
        for mart in marts:
            assert collect_tuples(warehouse.read(mart.table.name), "region") == [
                (region,)
            ]


def test_cohort_stream_picks_up_user_changes_on_restart(spark, tmp_path, warehouse):
    trades = [trade("t1", "2025-01-01"), trade("t2", "2025-02-01", user="u2")]
    source = write_source(tmp_path / "raw", raw_trades=trades)
    for user, cohort_date in {"u1": JANUARY, "u2": FEBRUARY}.items():
        overwrite_raw_file(source, RAW_USERS, [(user, "ID", None)])
        sizes_df = stream_cohort_sizes(spark, source, warehouse.root)
        assert collect_tuples(sizes_df) == [(cohort_date, "trade_first", 1, 0)]


def test_late_extract_rows_require_reapplying_later_extracts(
    spark, tmp_path, warehouse
):
    extract_rows = [("u1", "ID", None, day) for day in (JANUARY, FEBRUARY, MARCH)]
    extract_rows += [
        ("u2", "SG", None, JANUARY),
        ("u2", "SG", None, MARCH),
        ("u3", "MY", None, JANUARY),
    ]
    source = write_source(tmp_path / "raw", raw_user_extracts=extract_rows)
    assert core.user_profile_history(spark, source, warehouse.root).count() == 4

    append_raw_file(source, USER_EXTRACTS, [("u2", "SG", None, FEBRUARY)])
    february_df = (
        RawSource(spark, source)
        .read(USER_EXTRACTS)
        .filter(F.month("extract_date") == 2)
    )
    with pytest.raises(ValueError, match="needs the extract of 2025-03-01"):
        profiles.apply_extracts(
            warehouse.table(profiles.PROFILE_HISTORY), february_df, [FEBRUARY]
        )

    history_df = core.user_profile_history(spark, source, warehouse.root)
    assert collect_tuples(history_df, "user_id", "valid_from", "valid_to") == [
        ("u1", JANUARY, None),
        ("u2", JANUARY, None),
        ("u3", JANUARY, FEBRUARY),
    ]
