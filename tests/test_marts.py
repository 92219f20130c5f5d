"""Test fact tables and marts against hand-computed rows for a small synthetic exchange dataset."""

from datetime import date, datetime

import pytest

from ledgerloom.core.ledger import StoredLedger
from ledgerloom.functions.periods import Period
from ledgerloom.marts.funnel import build_funnel_by_first_activity
from ledgerloom.marts.jobs import cross_product_funnel
from ledgerloom.marts.summaries import compute_user_summary
from ledgerloom.plans.build import build
from ledgerloom.plans.reconcile import reconcile
from ledgerloom.quality.schema_tests import run_schema_tests
from ledgerloom.storage.tables import Warehouse
from tests.rows import at, trade, transfer, collect_tuples, write_source

TRADES = [
    trade(
        "t1",
        "2024-12-30 10:00",
        side=" buy",
        price="100",
        quantity="2",
        status=" filled ",
    ),
    trade("t2", "2024-12-30 11:00", price="abc", status="FAILED"),
    trade("t3", "2025-01-02 23:30", token="DOGE", price="0.5", quantity="100"),
    trade("t4", "2025-01-03 08:00", user="u2", price="1.5d", status=None),
    trade("t5", "2025-01-05", user="u2", token="XYZ", quantity="3", status="PENDING"),
    trade("t5", "2025-01-05", user="u2", token="XYZ", quantity="3"),
    trade("t6", "2025-01-06 12:00", user="u3", price="0", quantity="5"),
    trade("t7", "2024-12-30 12:00", user=None, price="5", status="SUCCESS"),
    trade("t8", None, user="u9", price="7"),
    trade(None, "2024-12-30 13:00"),
]
TRANSFERS = [
    transfer("p1", "2024-12-31 09:00", amount="5", status="success"),
    transfer(
        "p2", "2025-01-01", sender="u2", token="DOGE", amount="2", status=" Success "
    ),
    transfer(
        "p3", "2025-01-08", sender="u2", token="DOGE", amount="x", status="FAILED"
    ),
    transfer("p4", "2025-01-06 12:00", sender="u3"),
    transfer("p5", "2025-01-08", token="XYZ", amount="3", status=None),
]
USERS = [("u1", "ID", None), ("u2", "SG", None), ("u3", "ID", None), ("u4", "VN", None)]
TOKENS = [("BTC", "Bit", "major"), ("DOGE", "Doge", "meme")]


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


@pytest.fixture(scope="module")
def ledger(strained_spark, tmp_path_factory):
    source = write_source(
        tmp_path_factory.mktemp("tiny"),
        raw_trades=TRADES,
        raw_p2p_transfers=TRANSFERS,
        raw_users=USERS,
        raw_tokens=TOKENS,
    )
    warehouse = Warehouse(strained_spark)
    build(warehouse, source, at("2025-01-10"))
    return StoredLedger(warehouse, source)


@pytest.fixture
def stored(ledger):
    return lambda name: collect_tuples(
        ledger.warehouse.read(name).drop("loaded_at", "loaded_at_utc")
    )


def test_trade_fact_drops_null_ids_and_keeps_duplicates(ledger):
    assert collect_tuples(ledger.trades, "trade_id", "status", "trade_value_usd") == [
        ("t1", "FILLED", 200),
        ("t2", "FAILED", None),
        ("t3", "FILLED", 50),
        ("t4", None, None),
        ("t5", "FILLED", 30),
        ("t5", "PENDING", 30),
        ("t6", "FILLED", 0),
        ("t7", "SUCCESS", 5),
        ("t8", "FILLED", 7),
    ]
    assert collect_tuples(
        ledger.trades.filter("trade_id = 't3'"), "event_dt_jkt", "loaded_at_utc"
    ) == [(datetime(2025, 1, 3, 6, 30), at("2025-01-10"))]


def test_transfer_fact_normalizes_only_unpadded_success_status(ledger):
    assert collect_tuples(ledger.transfers, "transfer_id", "status", "amount") == [
        ("p1", "SUCCESS", 5),
        ("p2", " Success ", 2),
        ("p3", "FAILED", None),
        ("p4", "SUCCESS", 1),
        ("p5", None, 3),
    ]


def test_summaries_count_duplicate_trade_once_but_sum_its_value_twice(stored):
    assert stored("user_trx_summary_weekly") == [
        ("u1", "weekly", "2025-01", 3, 250, 125, 0),
        ("u2", "weekly", "2025-01", 2, 60, 30, 0),
        ("u3", "weekly", "2025-02", 1, 0, 0, 0),
        (None, "weekly", "2025-01", 1, 5, 5, 1),
    ]
    assert ("u2", "daily", "2025-01-03", 1, None, None, 0) in stored(
        "user_trx_summary_daily"
    )


def test_summary_success_status_is_configurable(ledger):
    summary_df = compute_user_summary(
        ledger.trades, Period.LIFETIME, success_status="FILLED"
    )
    success_counts = dict(collect_tuples(summary_df, "user_id", "successful_trades"))
    assert success_counts == {"u1": 2, "u2": 1, "u3": 1, None: 0}


def test_token_share_is_null_when_total_volume_is_zero(stored):
    assert stored("token_concentration_weekly") == [
        ("2025-01", "BTC", 205, 205 / 315),
        ("2025-01", "DOGE", 50, 50 / 315),
        ("2025-01", "XYZ", 60, 60 / 315),
        ("2025-02", "BTC", 0, None),
    ]


def test_retention_labels_ties_trade_first_and_unmatched_tokens_unknown(stored):
    cohorts = {
        (parse_date("2024-12-30"), "trade_first", "ID"): {
            "major": [0, 1],
            "meme": [3],
            "unknown": [9],
        },
        (parse_date("2025-01-01"), "p2p_first", "SG"): {
            "major": [2],
            "meme": [0, 7],
            "unknown": [4],
        },
        (parse_date("2025-01-06"), "trade_first", "ID"): {"major": [0]},
    }
    assert stored("user_retention") == [
        (*cohort, category, offset, 1)
        for cohort, categories in cohorts.items()
        for category, offsets in categories.items()
        for offset in offsets
    ]


def test_funnel_mart_uses_first_transfer_as_cohort_date(ledger, stored):
    common_rows = [
        (parse_date("2025-01-01"), "p2p_first", "SG", 1, 1, 1, 2),
        (parse_date("2025-01-06"), "trade_first", "ID", 1, 1, 1, 0),
    ]
    by_transfer = (parse_date("2024-12-31"), "trade_first", "ID", 1, 1, 1, -1)
    by_activity = (parse_date("2024-12-30"), "trade_first", "ID", 1, 1, 1, 0)
    assert stored("cross_product_funnel") == [by_transfer, *common_rows]
    assert collect_tuples(
        build_funnel_by_first_activity(ledger.events, ledger.users)
    ) == [by_activity, *common_rows]


def test_funnel_window_has_inclusive_midnight_boundaries(spark, tmp_path):
    expected = {
        "2025-01-09 23:59:59.999999": 0,
        "2025-01-10 00:00:00": 1,
        "2025-02-09 00:00:00": 1,
        "2025-02-09 00:00:00.000001": 0,
    }
    # Use each trade timestamp as the user ID and region so every case gets its own output row.
    source = write_source(
        tmp_path,
        raw_trades=[trade(ts, ts, user=ts) for ts in expected],
        raw_p2p_transfers=[
            transfer(ts, "2025-01-10 15:00", sender=ts) for ts in expected
        ],
        raw_users=[(ts, ts, None) for ts in expected],
    )
    assert (
        dict(
            collect_tuples(
                cross_product_funnel(spark, source), "region", "did_trade_30d"
            )
        )
        == expected
    )


def test_quality_report_omits_clean_days_but_keeps_zero_high_value_counts(stored):
    assert stored("data_quality_check") == [
        (parse_date("2024-12-30"), "failed_trades", 2),
        (parse_date("2025-01-03"), "failed_trades", 1),
        (parse_date("2025-01-05"), "duplicate_trades", 1),
        (parse_date("2025-01-05"), "failed_trades", 1),
        (parse_date("2025-01-10"), "high_p2p_transfers", 0),
        (parse_date("2025-01-10"), "high_value_trades", 0),
    ]


def test_all_schema_tests_run_and_return_failing_rows(ledger):
    result = run_schema_tests(ledger)
    assert not result.passed
    assert {
        name: collect_tuples(df, "trade_id") for name, df in result.failing_rows.items()
    } == {
        "stg_trade_id_not_null": [(None,)],
        "stg_trade_id_unique": [("t5",)],
        "stg_status_accepted": [("t7",)],
        "fact_trade_id_not_null": [],
        "fact_user_id_known": [("t8",)],
    }


def test_newly_built_marts_reconcile_with_fact_table(ledger):
    assert set(collect_tuples(reconcile(ledger.warehouse), "agrees")) == {(True,)}
