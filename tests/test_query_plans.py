"""Physical plan properties that keep the jobs fast on large tables."""

import io
import re
from contextlib import redirect_stdout
from datetime import date
from threading import Lock

import pytest
from pyspark.sql import DataFrame

from ledgerloom.core.ledger import Ledger
from ledgerloom.core.products import TRADES
from ledgerloom.jobs import JOBS
from ledgerloom.marts.summaries import user_days
from ledgerloom.operators import running
from ledgerloom.sources.schemas import RAW_TRADES, TRADE_BATCHES
from tests.rows import append_raw_file, trade, collect_tuples, write_source

HISTORY = [
    trade(f"t{n}", f"2025-0{n % 3 + 1}-0{n % 4 + 1}", user=f"u{n}") for n in range(120)
]


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


@pytest.fixture
def writes(spark, monkeypatch):
    """Capture the physical plan and input files of every subsequent DataFrame write."""
    captured_writes = []
    df_class = type(spark.range(0))
    stdout_lock = Lock()
    make_writer = df_class.write.fget

    def capture_write(df: DataFrame):
        with stdout_lock, redirect_stdout(io.StringIO()) as plan:
            df.explain()
        captured_writes.append((plan.getvalue(), df.inputFiles()))
        return make_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_write))
    return captured_writes


def get_first_operators_after_scan(plan: str, scan_pattern: str) -> set[str]:
    """Return the first join, exchange, sort or aggregate downstream of each matching scan."""
    operators, ancestors = set(), {}
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {
            level: operator for level, operator in ancestors.items() if level < depth
        }
        if operator := re.match(r"\w*(Join|Exchange|Sort|Aggregate)\b", line[depth:]):
            ancestors[depth] = operator[0]
        elif re.match(f"FileScan parquet {scan_pattern}", line[depth:]):
            operators.add(ancestors[max(ancestors)])
    return operators


def get_scanned_columns(plan: str) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


def test_scan_prunes_columns_and_pushes_down_filters(spark, sample_source, final_plan):
    plan = final_plan(JOBS["jakarta_day_concentration"](spark, sample_source))
    required_columns = {
        "trade_id",
        "token_id",
        "price_usd",
        "quantity",
        "trade_created_time",
    }
    assert get_scanned_columns(plan) == [required_columns]
    assert "PushedFilters: [IsNotNull(trade_id), IsNotNull(trade_created_time)]" in plan


@pytest.mark.parametrize(
    "name", ["top_traders_per_token", "filled_token_concentration"]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample_source, final_plan, name
):
    plan = final_plan(JOBS[name](spark, sample_source))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert len(get_scanned_columns(plan)) == 1


def test_as_of_join_finds_matches_in_single_pass(
    spark, sample_source, final_plan, monkeypatch
):
    plans = []

    def capture_plan_and_join(df, lookup_df, keys, how):
        plans.append(final_plan(lookup_df))
        return df.join(lookup_df, keys, how)

    monkeypatch.setattr(running, "join_lookup", capture_plan_and_join)
    JOBS["p2p_usd_value"](spark, sample_source)
    assert [len(get_scanned_columns(plan)) for plan in plans] == [2]


@pytest.mark.parametrize(
    "name",
    [
        "activity_events",
        "high_p2p_transfers",
        "batch_change_audit",
        "duplicate_trade_ids",
    ],
)
def test_large_tables_are_not_broadcast(
    strained_spark, awkward_source, final_plan, name
):
    assert "Broadcast" not in final_plan(JOBS[name](strained_spark, awkward_source))


def test_initial_load_shuffles_once(strained_spark, tmp_path, warehouse, writes):
    source = write_source(tmp_path / "raw", raw_trades=HISTORY * 2)
    assert JOBS["fact_trades_merge"](
        strained_spark, source, warehouse.root
    ).count() == len(HISTORY)
    plan, _ = writes[-1]
    assert plan.partition("FileScan")[0].count("Exchange") == 1


def test_bucket_count_scales_with_initial_load_size(
    spark, tmp_path, warehouse, monkeypatch
):
    source = write_source(tmp_path / "raw", raw_trades=HISTORY)
    (file,) = (tmp_path / "raw" / "raw_trades.parquet").iterdir()
    cores = spark.sparkContext.defaultParallelism
    bytes_per_bucket = file.stat().st_size // (2 * cores)
    monkeypatch.setattr(
        "ledgerloom.storage.tables.BUCKET_INPUT_BYTES", bytes_per_bucket
    )

    assert JOBS["fact_trades_merge"](spark, source, warehouse.root).count() == len(
        HISTORY
    )
    assert warehouse.table(TRADES.table).buckets >= 2 * cores


def test_merge_does_not_shuffle_or_sort_unchanged_rows(
    strained_spark, tmp_path, warehouse, writes
):
    source = write_source(tmp_path / "raw", raw_trades=HISTORY)
    JOBS["fact_trades_merge"](strained_spark, source, warehouse.root)
    append_raw_file(
        source, TRADE_BATCHES, [(*trade("t0", "2025-03-05"), date(2025, 4, 2))]
    )
    writes.clear()

    assert JOBS["fact_trades_merge"](
        strained_spark, source, warehouse.root
    ).count() == len(HISTORY)

    (upserts_plan, _), (unchanged_plan, copied_files) = writes
    for plan in (upserts_plan, unchanged_plan):
        assert get_first_operators_after_scan(plan, "spark_catalog") == {
            "ShuffledHashJoin"
        }
    assert "Sort" not in unchanged_plan
    assert not any("2025-02-01" in file for file in copied_files)


def test_refresh_does_not_shuffle_final_summary_rows(
    strained_spark, tmp_path, warehouse, writes
):
    null_user_trades = [
        trade("a1", "2025-01-01", user=None),
        trade("a2", "2025-01-02", user=None),
    ]
    correction = (*trade("a2", "2025-01-03", user=None), date(2025, 4, 2))
    source = write_source(
        tmp_path / "raw", raw_trades=null_user_trades, raw_trade_batches=[correction]
    )

    report_df = JOBS["mart_reconciliation"](strained_spark, source, warehouse.root)

    assert collect_tuples(report_df.filter("NOT agrees")) == [
        ("token_concentration_daily", "2025-01-02", 10, 0, False),
        ("user_trx_summary_daily", "2025-01-02", 10, 0, False),
    ]
    summary_plans = [plan for plan, _ in writes if "avg_trade_value_usd" in plan]
    assert summary_plans
    assert not any(re.search("REBALANCE|SortMergeJoin", plan) for plan in summary_plans)


def test_audit_ranks_history_only_for_ids_in_batches(
    strained_spark, awkward_source, capsys
):
    JOBS["batch_change_audit"](strained_spark, awkward_source).explain()
    plan = re.sub(r"\b(Exchange|Sort) ", "", capsys.readouterr().out)
    assert get_first_operators_after_scan(plan, r"\[[^]]*updated_time#\d+\]") == {
        "SortMergeJoin"
    }


def test_user_summary_batch_reads_only_affected_partition(
    spark, tmp_path, warehouse, writes
):
    source = write_source(tmp_path / "raw", raw_trades=HISTORY)
    JOBS["stream_user_summary"](spark, source, warehouse.root)
    append_raw_file(source, RAW_TRADES, [trade("late", "2025-01-01", user="u0")])
    writes.clear()

    summary_df = JOBS["stream_user_summary"](spark, source, warehouse.root)

    partitions_read = {
        day
        for _, files in writes
        for day in re.findall(r"part=([-\d]+)", " ".join(files))
    }
    assert partitions_read == {"2025-01-01"}
    assert collect_tuples(
        summary_df.filter("total_trades > 1"), "user_id", "total_trades"
    ) == [("u0", 2)]


def test_cohort_stream_batch_does_not_shuffle_unaffected_members(
    strained_spark, tmp_path, warehouse, writes
):
    users = [(user, "ID", None) for _, user, *_ in HISTORY]
    source = write_source(tmp_path / "raw", raw_trades=HISTORY, raw_users=users)
    JOBS["stream_cohort_sizes"](strained_spark, source, warehouse.root)
    append_raw_file(source, RAW_TRADES, [trade("late", "2024-12-31", user="u0")])
    writes.clear()

    sizes_df = JOBS["stream_cohort_sizes"](strained_spark, source, warehouse.root)

    operators = {
        op
        for plan, _ in writes
        for op in get_first_operators_after_scan(plan, "spark_catalog")
    }
    assert operators == {"ShuffledHashJoin"}
    assert not any("raw_users" in file for _, files in writes for file in files)
    earliest_cohorts = collect_tuples(sizes_df, "cohort_date", "cohort_size")[:2]
    assert earliest_cohorts == [(date(2024, 12, 31), 1), (date(2025, 1, 1), 9)]


def test_daily_user_totals_shuffle_trades_once(spark, sample_source, final_plan):
    plan = final_plan(user_days(Ledger(spark, sample_source).trades))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\(user_id#\d+, (\w+)", plan)
    assert shuffle_keys == ["date", "trade_id"]


@pytest.mark.parametrize(
    ("name", "whole", "recent"),
    [("user_retention_high_water", 1, 0), ("data_quality_check", 2, 1)],
)
def test_writes_limit_raw_trade_scans(
    spark, sample_source, writes, name, whole, recent
):
    JOBS[name](spark, sample_source)
    scans = [
        scan
        for plan, _ in writes
        for scan in re.findall(r"FileScan.*raw_trades.*", plan)
    ]
    assert [" >= " in scan for scan in scans] == [True] * recent + [False] * whole
