"""Tests for the pending backlog against hand-computed results."""

from datetime import date

from ledgerloom.quality.jobs import pending_backlog
from tests.rows import trade, transfer, collect_tuples, write_source


def test_backlog_tracks_opened_overdue_closed_and_reopened_records(any_spark, tmp_path):
    pending_trade = trade("stuck", "2025-01-01", status=" pending\u3000")
    source = write_source(
        tmp_path,
        raw_trades=[
            pending_trade,
            pending_trade,
            trade("stuck", "2025-01-01", updated="2025-01-05"),
            trade("quick", "2025-01-02 08:00", status="PENDING"),
            trade("quick", "2025-01-02 08:00", updated="2025-01-02 23:59:59.999999"),
            trade("undated", None, status="PENDING", updated="2025-01-02"),
            trade("never updated", None, status="PENDING"),
            trade(None, "2024-12-01", status="PENDING"),
        ],
        raw_trade_batches=[
            (
                *trade("stuck", "2025-01-01", status=status, updated="2025-01-06"),
                date(2025, 4, 2),
            )
            for status in ("PENDING", "FILLED")
        ],
        raw_p2p_transfers=[transfer("stuck", "2025-02-01", status="Pending")],
    )
    assert collect_tuples(pending_backlog(any_spark, source, overdue_days=2)) == [
        ("p2p", date(2025, 2, 1), 1, 1, 0, 0),
        ("trade", date(2025, 1, 1), 1, 1, 0, 0),
        ("trade", date(2025, 1, 2), 2, 1, 0, 0),
        ("trade", date(2025, 1, 3), 2, 0, 0, 0),
        ("trade", date(2025, 1, 4), 2, 0, 0, 1),
        ("trade", date(2025, 1, 5), 1, 0, 1, 0),
        ("trade", date(2025, 1, 6), 2, 1, 0, 1),
    ]
