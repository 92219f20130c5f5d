"""Tests for erasing deleted users: ID removal, preserved data, leftover files and restarts."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom.cli import main
from ledgerloom.core.jobs import fact_p2p_merge, fact_trades_merge
from ledgerloom.plans.jobs import user_erasure
from ledgerloom.sources.schemas import RAW_TRADES
from tests.rows import append_raw_file, trade, transfer, collect_tuples, write_source

EXPECTED_REPORT = [
    ("fact_p2p", 3, 2, 3, 2),
    ("fact_trades", 6, 3, 6, 4),
    ("user_trx_summary_daily", 5, 2, 4, 2),
    ("user_trx_summary_lifetime", 4, 1, 3, 1),
    ("user_trx_summary_monthly", 4, 1, 3, 1),
    ("user_trx_summary_weekly", 4, 1, 3, 1),
]


@pytest.fixture
def source(tmp_path):
    users = ["gone", "gone", " gone", "listed", None]
    extract_months = {"gone": 1, "listed": 1, None: 1, "recent": 2}
    return write_source(
        tmp_path / "raw",
        raw_trades=[
            *[
                trade(f"t{users.index(user)}", "2025-01-01", user=user)
                for user in users
            ],
            trade("t9", "2025-01-02", user="gone"),
        ],
        raw_p2p_transfers=[
            transfer("p1", "2025-01-01", sender="gone", receiver="gone"),
            transfer("p2", None, sender="recent", receiver="gone"),
            transfer("p3", "2025-02-01", sender="listed", receiver="recent"),
        ],
        raw_users=[("listed", "ID", None), (None, "ID", None)],
        raw_user_extracts=[
            (user, "ID", None, date(2025, m, 1)) for user, m in extract_months.items()
        ],
    )


def find_files_with_user(user_id, warehouse):
    files = Path(warehouse.root).rglob("*.parquet")
    rows_by_file = {
        str(file): pq.ParquetFile(file).read().to_pylist() for file in files
    }
    return [
        file
        for file in rows_by_file
        if any(user_id in row.values() for row in rows_by_file[file])
    ]


def get_table_versions(warehouse):
    return {name: table.version for name, table in warehouse.tables().items()}


def test_erasure_removes_ids_from_all_files_and_preserves_totals(
    any_spark, source, warehouse
):
    assert (
        collect_tuples(user_erasure(any_spark, source, warehouse.root))
        == EXPECTED_REPORT
    )
    assert find_files_with_user("listed", warehouse)
    assert not find_files_with_user("gone", warehouse)
    assert collect_tuples(
        warehouse.read("fact_p2p"), "transfer_id", "sender_id", "receiver_id"
    ) == [
        ("p1", None, None),
        ("p2", "recent", None),
        ("p3", "listed", "recent"),
    ]
    lifetime_df = warehouse.read("user_trx_summary_lifetime")
    assert collect_tuples(
        lifetime_df, "user_id", "total_trades", "total_value_usd"
    ) == [
        (" gone", 1, 10),
        ("listed", 1, 10),
        (None, 3, 40),
    ]

    versions_before = get_table_versions(warehouse)
    assert main(["erase", "--source", source, "--target", warehouse.root]) == 0
    assert get_table_versions(warehouse) == versions_before


def test_restart_completes_erasure_and_reports_orphaned_files(
    spark, source, warehouse, stop_before_publishing, capsys
):
    with stop_before_publishing("user_trx_summary_weekly", after_changes=1):
        user_erasure(spark, source, warehouse.root)
    assert (
        collect_tuples(user_erasure(spark, source, warehouse.root)) == EXPECTED_REPORT
    )
    assert set(get_table_versions(warehouse).values()) == {2}

    assert main(["erase", "--source", source, "--target", warehouse.root]) == 1
    reported_paths = tuple(
        line for line in capsys.readouterr().err.splitlines() if line.startswith("/")
    )
    orphaned_files = find_files_with_user("gone", warehouse)
    assert orphaned_files
    assert all(file.startswith(reported_paths) for file in orphaned_files)


def test_fact_table_supports_merge_after_erasure(spark, source, warehouse):
    for merge in (fact_trades_merge, fact_p2p_merge):
        merge(spark, source, warehouse.root)
    user_erasure(spark, source, warehouse.root)
    append_raw_file(source, RAW_TRADES, [trade("t3", "2025-01-03", user="recent")])
    assert collect_tuples(
        fact_trades_merge(spark, source, warehouse.root), "trade_id", "user_id"
    ) == [
        ("t0", None),
        ("t2", " gone"),
        ("t3", "recent"),
        ("t4", None),
        ("t9", None),
    ]
