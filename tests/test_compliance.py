"""Tests for account risk ranking and time window boundaries in suspicious pattern detection."""

import random

import numpy as np
import pytest

from ledgerloom.compliance import accounts
from ledgerloom.compliance.jobs import (
    reversed_trades,
    suspicious_account_scores,
    transfer_bursts,
)
from tests.compare import assert_matches_reference_sql
from tests.rows import at, trade, transfer, collect_tuples, write_source


def test_score_is_sum_of_negative_log_tail_probabilities(spark, awkward_source):
    ranked_df = suspicious_account_scores(spark, awkward_source)
    signals_df = ranked_df.drop("review_rank", "score", "reasons")
    assert_matches_reference_sql(signals_df, "account_signals", awkward_source)

    actual = ranked_df.toPandas()
    with np.errstate(divide="ignore"):
        log_values = np.log2(actual[list(accounts.SIGNALS)].to_numpy(float))
    bins = np.floor(log_values * accounts.BINS_PER_DOUBLING)
    tail_probs = (bins[None, :] >= bins[:, None]).mean(axis=1)
    assert actual.score.to_numpy() == pytest.approx(
        -np.log(tail_probs).sum(axis=1), abs=1e-6
    )


def test_injected_abusive_accounts_rank_highest_with_expected_reasons(spark, tmp_path):
    # All accounts and their activity are synthetic.
    rng = random.Random(4)
    users = [f"u{n}" for n in range(300)]

    def random_timestamp() -> str:
        return f"2025-01-{rng.randint(1, 28):02d} {rng.randint(0, 23):02d}:00"

    trades = [
        trade(f"t{n}", random_timestamp(), user=rng.choice(users)) for n in range(1_500)
    ]
    trades += [
        trade(f"rig{n}", random_timestamp(), user="rigger", price="900")
        for n in range(10)
    ]
    transfers = [
        transfer(
            f"p{n}",
            random_timestamp(),
            sender=rng.choice(users),
            receiver=rng.choice(users),
        )
        for n in range(600)
    ]
    for n, user in enumerate(users[:20]):
        transfers.append(
            transfer(f"out{n}", "2025-01-05 10:00", sender="washer", receiver=user)
        )
        transfers.append(
            transfer(f"back{n}", "2025-01-05 11:00", sender=user, receiver="washer")
        )
    source = write_source(tmp_path, raw_trades=trades, raw_p2p_transfers=transfers * 2)

    accounts = {
        row.user_id: row for row in suspicious_account_scores(spark, source).collect()
    }

    assert {user for user, row in accounts.items() if row.review_rank <= 2} == {
        "washer",
        "rigger",
    }
    assert set(accounts["rigger"].reasons.split(",")) == {
        "largest_trade_usd",
        "off_market_share",
    }
    assert {"returned_share", "peak_daily_transfers"} <= set(
        accounts["washer"].reasons.split(",")
    )
    assert accounts["washer"].transfers == 20
    for row in accounts.values():
        assert row.review_rank == 1 + sum(
            other.score > row.score for other in accounts.values()
        )


def test_burst_window_includes_24_hour_boundary_across_midnight(spark, tmp_path):
    last_timestamps = {
        "inside": "2025-01-02 18:00",
        "outside": "2025-01-02 18:00:00.000001",
    }
    transfers = [
        transfer(f"{sender}{n}", timestamp, sender=sender)
        for sender, last_timestamp in last_timestamps.items()
        for n, timestamp in enumerate(["2025-01-01 18:00"] * 9 + [last_timestamp])
    ]
    bursts_df = transfer_bursts(
        spark, write_source(tmp_path, raw_p2p_transfers=transfers * 2)
    )
    peak_time = at(last_timestamps["inside"])
    assert collect_tuples(bursts_df) == [("inside", peak_time.date(), 10, peak_time)]


def test_reversal_is_first_opposite_fill_within_ten_minutes(spark, tmp_path):
    trades = [
        trade("too early", "2025-01-01 09:59:59.999999"),
        trade("opening", "2025-01-01 10:00"),
        trade("unfilled", "2025-01-01 10:01", side="SELL", status="FAILED"),
        trade("other token", "2025-01-01 10:02", side="SELL", token="ETH"),
        trade("other user", "2025-01-01 10:03", side="SELL", user="u2"),
        trade("closing b", "2025-01-01 10:10", side="SELL"),
        trade("closing a", "2025-01-01 10:10", side="sell"),
    ]
    result_df = reversed_trades(spark, write_source(tmp_path, raw_trades=trades))
    assert collect_tuples(result_df, "trade_id", "reversal_trade_id") == [
        ("opening", "closing a")
    ]
