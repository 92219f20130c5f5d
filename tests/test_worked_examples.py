"""Test job boundary conditions and tie-breaking on small synthetic tables with hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from ledgerloom.defaults import RUN_TIME
from ledgerloom.jobs import JOBS
from tests.rows import at, trade, transfer, collect_tuples, write_source

parse_date = date.fromisoformat
JAN = "2025-01-15"
FEB = "2025-02-15"
MAR = "2025-03-15"
USERS = [("u1", "ID", None), ("u1", "SG", None), ("u2", "SG", None), ("u3", None, None)]

# The 30-day lookback window starts on March 2, so the threshold is 50.
LARGE_TRANSACTION_CASES = {
    "in the window": ("2025-03-20", "10"),
    "exactly 30 days old": ("2025-03-02", "50"),
    "just too old": ("2025-03-01 23:59:59.999999", "51"),
    "at the threshold": (JAN, "50"),
    "undated": (None, "70"),
}
LARGE_TRANSACTION_ROWS = {
    "raw_trades": [
        trade(key, time, price=price)
        for key, (time, price) in LARGE_TRANSACTION_CASES.items()
    ],
    "raw_p2p_transfers": [
        *[
            transfer(key, time, amount=amount)
            for key, (time, amount) in LARGE_TRANSACTION_CASES.items()
        ],
        transfer("small token", MAR, token="ETH", amount="1"),
        transfer("large for it", JAN, token="ETH", amount="2"),
        transfer("no window", JAN, token="SOL", amount="999"),
    ],
}

# Maps each job name to its raw input tables, followed by the expected rows in sorted order.
EXAMPLES = {
    "data_quality_check": (
        LARGE_TRANSACTION_ROWS,
        (RUN_TIME.date(), "high_p2p_transfers", 3, RUN_TIME),
        (RUN_TIME.date(), "high_value_trades", 2, RUN_TIME),
    ),
    "high_value_trades": (
        LARGE_TRANSACTION_ROWS,
        ("just too old", "u1", "BTC", at("2025-03-01 23:59:59.999999"), 51, 50),
        ("undated", "u1", "BTC", None, 70, 50),
    ),
    "high_p2p_transfers": (
        LARGE_TRANSACTION_ROWS,
        ("just too old", "u1", "u2", "BTC", at("2025-03-01 23:59:59.999999"), 51, 50),
        ("large for it", "u1", "u2", "ETH", at(JAN), 2, 1),
        ("undated", "u1", "u2", "BTC", None, 70, 50),
    ),
    "concentration_index": (
        {
            "raw_trades": [
                *[trade("t", "2024-12-30", token=token) for token in "ABCDE"],
                trade("t", "2024-12-30", token=None, price="50"),
                trade("t", "2024-12-30", token="F", price="-5"),
            ]
        },
        ("daily", "2024-12-30", 6, 100, 0.3, 0.5, 0.9),
        ("monthly", "2024-12", 6, 100, 0.3, 0.5, 0.9),
        ("weekly", "2025-01", 6, 100, 0.3, 0.5, 0.9),
    ),
    "rolling_token_share": (
        {
            "raw_trades": [
                trade("t1", "2025-01-01"),
                trade("t2", "2025-01-30", token=None, price="30"),
                trade("t3", "2025-01-31", token=None, price="5"),
            ]
        },
        *[(date(2025, 1, day), "BTC", 10, 1) for day in range(1, 30)],
        (parse_date("2025-01-30"), "BTC", 10, 0.25),
        (parse_date("2025-01-30"), None, 30, 0.75),
        (parse_date("2025-01-31"), None, 35, 1),
    ),
    "top_traders_per_token": (
        {
            "raw_trades": [
                *[trade("t", JAN, user=user) for user in "kjihgfedcbak"],
                trade("t", JAN, user=None, price="80"),
                trade("t", JAN, token=None),
            ]
        },
        ("2025-01", "BTC", 1, "k", 20, 0.1),
        *[
            ("2025-01", "BTC", rank, user, 10, 0.05)
            for rank, user in enumerate("abcdefghi", 2)
        ],
    ),
    "trader_volume_curve": (
        {
            "raw_trades": [
                trade("t", JAN, user=user) for user in ["a", "a", "b", "c", None]
            ]
        },
        *[("2025-01", percent, 1, 20, 0.5) for percent in range(1, 34)],
        *[("2025-01", percent, 2, 30, 0.75) for percent in range(34, 67)],
        *[("2025-01", percent, 3, 40, 1) for percent in range(67, 101)],
    ),
    "user_portfolio_concentration": (
        {
            "raw_trades": [
                trade("t", JAN, token=token)
                for token in ["b", "b", "B", "B", "A", None]
            ]
        },
        ("u1", 3, 50, 0.36, "B", 0.4),
    ),
    "exposure_by_region_and_category": (
        {
            "raw_trades": [trade("t1", JAN), trade("t2", JAN, user=None, price="30")],
            "raw_users": USERS,
            "raw_tokens": [
                ("BTC", None, "wrapped"),
                ("BTC", None, "layer1"),
                ("BTC", None, None),
            ],
        },
        ("2025-01", "category", None, "layer1", 40, 1, 1),
        ("2025-01", "region", "ID", None, 10, 1, 0.25),
        ("2025-01", "region", "unknown", None, 30, 0, 0.75),
        ("2025-01", "region_category", "ID", "layer1", 10, 1, 0.25),
        ("2025-01", "region_category", "unknown", "layer1", 30, 0, 0.75),
        ("2025-01", "total", None, None, 40, 1, 1),
    ),
    "volume_by_historical_region": (
        {
            "raw_trades": [
                trade("before any extract", JAN),
                trade("eve of the move", "2025-02-28 23:59"),
                trade("day of the move", "2025-03-01"),
                trade("never listed", MAR, user="u9"),
            ],
            "raw_user_extracts": [
                ("u1", "ID", None, parse_date("2025-02-01")),
                ("u1", "MY", None, parse_date("2025-03-01")),
                ("u1", "SG", None, parse_date("2025-03-01")),
            ],
        },
        ("2025-01", "ID", 10, 1, 1),
        ("2025-02", "ID", 10, 1, 1),
        ("2025-03", "SG", 10, 1, 1),
        ("2025-03", "unknown", 10, 1, 1),
    ),
    "user_token_positions": (
        {
            "raw_trades": [
                trade("t1", JAN, quantity="5"),
                trade("t2", FEB, side=" sell", quantity="7"),
                trade("t3", FEB, side="HOLD"),
            ],
            "raw_p2p_transfers": [
                transfer("to self", MAR, receiver="u1", amount="2"),
                transfer("misspelt", MAR, status="Success"),
            ],
        },
        ("u1", "BTC", parse_date(JAN), 5, 0, 5),
        ("u1", "BTC", parse_date(FEB), 5, 7, -2),
        ("u1", "BTC", parse_date(MAR), 7, 9, -2),
    ),
    "token_holder_concentration": (
        {
            "raw_trades": [
                trade("t1", JAN, quantity="3"),
                trade("t2", JAN, user="u2"),
                trade("t3", JAN, user="u3", side="SELL"),
                trade("t4", JAN, token="HUGE", quantity="1e200"),
                trade("t5", JAN, token="TINY", quantity="1e-200"),
            ]
        },
        ("BTC", 2, 4, 0.625, 0.75, 1),
        ("HUGE", 1, 1e200, 1, 1, 1),
        ("TINY", 1, 1e-200, 1, 1, 1),
    ),
    "token_daily_prices": (
        {
            "raw_trades": [
                trade("t2", JAN, price="40"),
                trade("t10", JAN, price="20", quantity="2"),
                trade("t1", f"{JAN} 23:59", price="4"),
                trade("cancelled", JAN, price="99"),
                trade("cancelled", JAN, price="99", status="CANCELLED", updated=FEB),
            ]
        },
        ("BTC", parse_date(JAN), 20, 40, 4, 4, 21, 4, 3),
    ),
    "p2p_usd_value": (
        {
            "raw_trades": [
                *[trade("tied", FEB, price=price) for price in ("10", "9")],
                trade("no quote", MAR, price="0"),
            ],
            "raw_p2p_transfers": [
                transfer(time, time, amount="2") for time in (JAN, FEB, MAR)
            ],
        },
        (JAN, "u1", "BTC", at(JAN), 2, None, None, None),
        (FEB, "u1", "BTC", at(FEB), 2, at(FEB), 10, 20),
        (MAR, "u1", "BTC", at(MAR), 2, at(FEB), 10, 20),
    ),
    "weekly_retention_rates": (
        {
            "raw_trades": [
                trade("monday", "2025-01-06"),
                trade("sunday", "2025-01-12 23:59", user="u2"),
                trade("two weeks on", "2025-01-20"),
                trade("unlisted", MAR, user="u9"),
            ],
            "raw_users": USERS,
        },
        (parse_date("2025-01-06"), "trade_first", 0, 2, 2, 1),
        (parse_date("2025-01-06"), "trade_first", 1, 2, 0, 0),
        (parse_date("2025-01-06"), "trade_first", 2, 2, 1, 0.5),
    ),
    "cohort_cumulative_value": (
        {
            "raw_trades": [
                trade("t1", JAN),
                trade("t2", JAN, user="u2", price="-3"),
                *[trade("repeated", MAR)] * 2,
            ],
            "raw_users": USERS,
        },
        ("2025-01", "trade_first", 0, 2, 10, 5),
        ("2025-01", "trade_first", 1, 2, 0, 5),
        ("2025-01", "trade_first", 2, 2, 20, 15),
    ),
    "cross_adoption_curve": (
        {
            "raw_trades": [
                trade("t1", "2025-01-01"),
                trade("t2", "2025-01-01", user="u2"),
                trade("t3", "2025-01-03", user="u3"),
            ],
            "raw_p2p_transfers": [
                transfer("a tie", "2025-01-01"),
                transfer("p2", "2025-01-05", sender="u2"),
            ],
            "raw_users": USERS,
        },
        ("trade_first", 0, 3, 1, 0, 1 / 3),
        ("trade_first", 2, 2, 0, 1, 1 / 3),
        ("trade_first", 4, 1, 1, 0, 1),
    ),
    "monthly_growth_accounting": (
        {
            "raw_trades": [trade("t1", "2024-12-31 23:59"), trade("t2", "2025-01-01")],
            "raw_p2p_transfers": [
                transfer("p1", MAR),
                transfer("p2", MAR, sender="u2"),
            ],
        },
        ("2024-12", 1, 1, 0, 0, 0),
        ("2025-01", 1, 0, 1, 0, 0),
        ("2025-02", 0, 0, 0, 0, 1),
        ("2025-03", 2, 1, 0, 1, 0),
    ),
    "product_mix_transitions": (
        {
            "raw_trades": [
                trade("t1", JAN),
                trade("t2", FEB),
                trade("t3", JAN, user="u2"),
            ],
            "raw_p2p_transfers": [transfer("p1", FEB), transfer("p2", MAR)],
        },
        ("2025-02", "trade_only", "both", 1, 0.5),
        ("2025-02", "trade_only", "inactive", 1, 0.5),
        ("2025-03", "both", "p2p_only", 1, 1),
        ("2025-03", "inactive", "inactive", 1, 1),
    ),
    "signup_activation": (
        {
            "raw_trades": [
                trade("day 7", "2025-01-22 23:59", user="a"),
                trade("day 8", "2025-01-23", user="b"),
                trade("the day before", "2025-01-14", user="c"),
                trade("no signup day", JAN, user="e"),
            ],
            "raw_users": [
                *[(user, None, f" {JAN}") for user in "abcd"],
                ("a", None, FEB),
                ("e", None, "2025-02-30"),
            ],
        },
        ("2025-01", 4, 3, 1, 1, 7),
        (None, 1, 1, 0, 0, None),
    ),
    "recipient_activation": (
        {
            "raw_trades": [
                trade("at 720 hours", "2025-02-14", user="a"),
                trade("just after", "2025-02-14 00:00:00.000001", user="b"),
                trade("with the receipt", JAN, user="c"),
            ],
            "raw_p2p_transfers": [
                *[transfer("gift", JAN, receiver=user) for user in "abcd"],
                transfer("attempt", "2025-01-16", sender="b", status="FAILED"),
            ],
        },
        ("2025-01", 3, 1, 1, 1),
    ),
    "batch_change_audit": (
        {
            "raw_trades": [
                trade(key, FEB) for key in ("corrected", "replayed", "stale", "quiet")
            ],
            "raw_trade_batches": [
                (*trade("corrected", FEB, price="11"), parse_date("2025-04-02")),
                (*trade("replayed", FEB), parse_date("2025-04-02")),
                (*trade("stale", JAN), parse_date("2025-04-02")),
                *[(*trade("on time", "2025-04-01"), parse_date("2025-04-02"))] * 2,
                (*trade("late", "2025-03-31 23:59"), parse_date("2025-04-02")),
                (*trade("undated", None), parse_date("2025-04-02")),
                (*trade(None, MAR), parse_date("2025-04-02")),
                (*trade("corrected", FEB, price="11"), parse_date("2025-04-03")),
                (*trade("late", "2025-04-01"), parse_date("2025-04-03")),
            ],
        },
        ("trade", parse_date("2025-04-02"), 8, 1, 3, 1, 2, 1),
        ("trade", parse_date("2025-04-03"), 2, 0, 0, 1, 1, 0),
    ),
    "duplicate_trade_ids": (
        {
            "raw_trades": [
                *[trade("copied", JAN)] * 2,
                *[trade("rivals", None, price=price) for price in ("1", "2")],
                *[trade("updated", time) for time in (JAN, FEB, FEB)],
                *[trade(None, JAN)] * 2,
                trade("single", JAN),
            ]
        },
        ("copied", 2, 1, parse_date(JAN), "copy"),
        ("rivals", 2, 2, None, "conflict"),
        ("updated", 3, 2, parse_date(JAN), "versions"),
    ),
    "orphan_references": (
        {
            "raw_trades": [trade("t", time, user="U1") for time in (JAN, FEB, None)],
            "raw_p2p_transfers": [
                transfer("p1", None, sender=None, receiver="u2 ", token="ETH"),
                transfer(None, JAN, sender="u9"),
            ],
            "raw_users": USERS,
            "raw_tokens": [("BTC", None, None), (None, None, None)],
        },
        ("trade_user", "U1", 3, at(JAN), at(FEB)),
        ("transfer_receiver", "u2 ", 1, None, None),
        ("transfer_token", "ETH", 1, None, None),
    ),
    "settlement_latency": (
        {
            "raw_trades": [
                trade(f"{n}", JAN, updated=f"{JAN} 00:00:00.{n:06}") for n in range(20)
            ],
            "raw_p2p_transfers": [transfer("p1", FEB, updated=JAN)],
        },
        ("p2p", parse_date(FEB), 1, 1, None, None, None),
        ("trade", parse_date(JAN), 20, 0, 9, 18, 19),
    ),
    "unfilled_rate_spikes": (
        {
            "raw_trades": [
                *[
                    trade("t", "2025-01-01", status=status)
                    for status in ("FILLED", "filled", None)
                ],
                *[
                    trade("t", "2025-01-29", status=status)
                    for status in ("FILLED", "FAILED", "")
                ],
                trade("29 days on", "2025-02-27"),
                trade("t", "2025-02-28", status="PENDING"),
            ]
        },
        (parse_date("2025-01-01"), 3, 1, 1 / 3, None, False),
        (parse_date("2025-01-29"), 3, 2, 2 / 3, 1 / 3, False),
        (parse_date("2025-02-27"), 1, 0, 0, None, False),
        (parse_date("2025-02-28"), 1, 1, 1, 0, True),
    ),
    "unfilled_trades_by_status": (
        {
            "raw_trades": [
                *[
                    trade("t", JAN, status=status)
                    for status in ("pending", "\tPENDING", " ", "filled")
                ],
                trade("t", None, status=None, price="N/A"),
            ]
        },
        (parse_date(JAN), "", 1, False, 10),
        (parse_date(JAN), "PENDING", 2, True, 20),
        (None, None, 1, True, None),
    ),
    "schema_test_failures": (
        {
            "raw_trades": [
                *[trade("t1", JAN, user="u9", status="done")] * 2,
                trade(None, JAN, user="u8", status="done"),
                trade("t2", JAN, user=None, status=None),
            ],
            "raw_users": USERS,
        },
        ("fact_user_id_known", "user_id", "u9", 2),
        ("stg_status_accepted", "status", "DONE", 3),
        ("stg_trade_id_not_null", "trade_id", None, 1),
        ("stg_trade_id_unique", "trade_id", "t1", 2),
    ),
    "off_market_trades": (
        {
            "raw_trades": [
                *[
                    trade(price, JAN, price=price)
                    for price in "79 80 100 101 125 126".split()
                ],
                *[trade("too few", FEB, price=price) for price in ("1", "100")],
            ]
        },
        ("126", "u1", "BTC", at(JAN), 126, 100, 1.26),
        ("79", "u1", "BTC", at(JAN), 79, 100, 0.79),
    ),
    "round_trip_transfers": (
        {
            "raw_p2p_transfers": [
                transfer("out", JAN),
                transfer("too early", "2025-01-13 23:59:59.999999"),
                transfer("at once", JAN, sender="u2", receiver="u1"),
                transfer(
                    "other token",
                    f"{JAN} 01:00",
                    sender="u2",
                    receiver="u1",
                    token="ETH",
                ),
                transfer("back 2", "2025-01-16", sender="u2", receiver="u1"),
                transfer("back 10", "2025-01-16", sender="u2", receiver="u1"),
            ]
        },
        ("out", "u1", "u2", "BTC", at(JAN), "back 10", at("2025-01-16")),
    ),
    "transfer_corridors": (
        {
            "raw_trades": [trade("t1", JAN)],
            "raw_p2p_transfers": [
                transfer("p1", JAN, amount="3"),
                transfer("before any price", "2025-01-14"),
                transfer("failed", JAN, status="FAILED"),
                transfer("p2", JAN, sender="u3", receiver="u9"),
            ],
            "raw_users": USERS,
        },
        ("2025-01", "ID", "SG", 1, 2, 1, 30),
        ("2025-01", "unknown", "unknown", 1, 1, 0, 10),
    ),
    "latest_trade_versions": (
        {
            "raw_trades": [
                *[trade("t1", JAN, price=price) for price in ("10", "9", "9", None)],
                trade("t1", None, price="99"),
                trade(None, JAN),
            ]
        },
        (*trade("t1", JAN, price="9"), 5),
    ),
    "user_cohorts": (
        {
            "raw_trades": [trade("t", FEB, user=user) for user in ("u1", "u2", "u9")],
            "raw_p2p_transfers": [
                transfer("p1", JAN),
                transfer("a tie", FEB, sender="u2"),
            ],
            "raw_users": USERS + USERS,
        },
        ("u1", "ID", "p2p_first", parse_date(JAN)),
        ("u1", "SG", "p2p_first", parse_date(JAN)),
        ("u2", "SG", "trade_first", parse_date(FEB)),
    ),
    "filled_trade_summary": (
        {
            "raw_trades": [
                *[trade("t1", "2024-12-31")] * 2,
                trade("t2", "2024-12-31", price=""),
                trade("t3", "2025-01-01", status="FAILED"),
            ]
        },
        ("u1", "daily", "2024-12-31", 2, 2, 10, 10),
        ("u1", "daily", "2025-01-01", 1, 0, None, None),
        ("u1", "lifetime", "all_time", 3, 2, 10, 10),
        ("u1", "monthly", "2024-12", 2, 2, 10, 10),
        ("u1", "monthly", "2025-01", 1, 0, None, None),
        ("u1", "weekly", "2025-01", 3, 2, 10, 10),
    ),
    "filled_token_concentration": (
        {
            "raw_trades": [
                trade("t1", JAN),
                trade("t2", JAN, token=None, price="-10"),
                trade("t3", FEB),
                trade("undone", FEB, token="ETH"),
                trade("undone", FEB, token="ETH", status="CANCELLED", updated=MAR),
            ]
        },
        (parse_date(JAN), "BTC", 10, None),
        (parse_date(JAN), None, -10, None),
        (parse_date(FEB), "BTC", 10, 1),
    ),
    "jakarta_day_concentration": (
        {
            "raw_trades": [
                trade("t1", f"{JAN} 16:59:59.999999"),
                trade("t2", f"{JAN} 17:00"),
                trade("t3", "2025-01-16", token=None, price="30", status="FAILED"),
            ]
        },
        (parse_date(JAN), "BTC", 10, 1),
        (parse_date("2025-01-16"), "BTC", 10, 0.25),
        (parse_date("2025-01-16"), None, 30, 0.75),
    ),
}


def up_to_rounding(value):
    return (
        pytest.approx(value, rel=1e-12, abs=0) if type(value) in (int, float) else value
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since one job on small tables leaves most cores idle."""

    def run_job(name, source_dir):
        return collect_tuples(
            JOBS[name](spark, write_source(source_dir, **EXAMPLES[name][0]))
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    _, *expected = EXAMPLES[name]
    assert results[name].result() == [
        tuple(map(up_to_rounding, row)) for row in expected
    ]
