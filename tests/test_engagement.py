"""Boundary tests for sessions, dormancy and rolling windows against hand-computed results."""

from datetime import date

from ledgerloom.engagement import jobs
from tests.rows import at, trade, transfer, collect_tuples, write_source


def test_gap_equal_to_timeout_continues_session_across_products(spark, tmp_path):
    first = "2025-01-01 23:45"
    second = "2025-01-02 00:15"
    third = "2025-01-02 00:45:00.000001"
    source = write_source(
        tmp_path,
        raw_trades=[
            trade("t1", first),
            trade("t1", first),
            trade("t2", third, price="-1"),
        ],
        raw_p2p_transfers=[transfer("p1", second), transfer("p2", None)],
    )
    assert collect_tuples(jobs.activity_sessions(spark, source)) == [
        ("u1", 1, at(first), at(second), 1, 1, 10),
        ("u1", 2, at(third), at(third), 1, 0, 0),
    ]


def test_idle_days_exclude_both_active_dates(spark, tmp_path):
    return_dates = {"u1": "2025-03-02", "u2": "2025-03-03"}
    trades = [
        trade(user + day, day, user=user)
        for user, return_date in return_dates.items()
        for day in ("2025-01-01", return_date)
    ]
    result_df = jobs.dormant_reactivations(
        spark, write_source(tmp_path, raw_trades=trades)
    )
    assert collect_tuples(result_df, "user_id", "date", "idle_days") == [
        ("u2", date(2025, 3, 3), 60)
    ]


def test_rolling_window_counts_distinct_users_and_expires_old_activity(spark, tmp_path):
    days = ["2025-01-01", "2025-01-02", "2025-01-10"]
    source = write_source(tmp_path, raw_trades=[trade(day, day) for day in days])
    result_df = jobs.rolling_active_users(spark, source)
    users_7d = [
        users
        for _, users in collect_tuples(
            result_df.filter("product = 'any'"), "date", "users_7d"
        )
    ]
    assert users_7d == [1] * 8 + [0, 1]
    assert (
        collect_tuples(result_df.filter("product = 'p2p'"), "users_30d") == [(0,)] * 10
    )
