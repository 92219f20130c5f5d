"""Test realized gains against hand-computed rows and a FIFO reference using exact fractions."""

import random
from collections import defaultdict, deque
from fractions import Fraction

import pytest

from ledgerloom.core.ledger import LatestLedger
from ledgerloom.market.gains import MAX_TRADES_PER_TASK, compute_realized_gains
from tests.rows import trade, collect_tuples, write_source

RESULT_COLUMNS = ("trade_id", "covered_quantity", "cost_basis_usd", "gain_usd")

pytestmark = pytest.mark.parametrize(
    "per_task", [MAX_TRADES_PER_TASK, 2], ids=["whole", "spread"]
)


def collect_gains(spark, source, per_task):
    return collect_tuples(
        compute_realized_gains(LatestLedger(spark, source).trades, per_task),
        *RESULT_COLUMNS,
    )


def make_account_trades(*trade_specs):
    """Build one user's daily trades from (quantity, price) pairs; a negative quantity is a sale."""
    return [
        trade(
            f"t{day}",
            f"2025-01-0{day}",
            side="BUY" if quantity > 0 else "SELL",
            quantity=str(abs(quantity)),
            price=str(price),
        )
        for day, (quantity, price) in enumerate(trade_specs, 1)
    ]


def assert_matches_fifo_reference(spark, source, per_task):
    columns = (
        "event_ts_utc trade_id user_id token_id side status price_usd quantity".split()
    )
    lot_queues, expected = defaultdict(deque), {}
    for row in collect_tuples(
        LatestLedger(spark, source).trades, *columns, "trade_value_usd"
    ):
        _, trade_id, user, token, side, status, price, quantity, _ = row
        if None in row or status != "FILLED" or min(price, quantity) <= 0:
            continue
        lots = lot_queues[user, token]
        covered = 0
        cost = 0
        if side == "BUY":
            lots.append((Fraction(quantity), Fraction(price)))
        elif side == "SELL":
            while lots and covered < quantity:
                lot_quantity, lot_price = lots.popleft()
                matched_quantity = min(lot_quantity, Fraction(quantity) - covered)
                covered = covered + matched_quantity
                cost = cost + matched_quantity * lot_price
                if matched_quantity < lot_quantity:
                    lots.appendleft((lot_quantity - matched_quantity, lot_price))
            is_dust = covered < 1.5e-6 * quantity
            expected[trade_id] = (
                (0, 0, price) if is_dust else (float(covered), float(cost), price)
            )

    actual = collect_gains(spark, source, per_task)
    assert expected
    assert [row[0] for row in actual] == sorted(expected)
    for trade_id, *amounts, gain in actual:
        covered, cost, price = expected[trade_id]
        assert amounts == pytest.approx([covered, cost], rel=1e-7, abs=0)
        assert gain == pytest.approx(
            covered * price - cost, abs=1e-7 * (covered * price + cost)
        )


def test_sales_consume_lots_fifo_without_carrying_shortfall_forward(
    spark, tmp_path, per_task
):
    trades = make_account_trades(
        (-1, 50), (2, 10), (3, 20), (-3, 30), (-4, 15), (5, 40), (-1, 41)
    )
    assert collect_gains(
        spark, write_source(tmp_path, raw_trades=trades * 2), per_task
    ) == [
        ("t1", 0, 0, 0),
        ("t4", 3, 40, 50),
        ("t5", 2, 40, -10),
        ("t7", 1, 40, 1),
    ]


def test_timestamp_ties_are_broken_by_trade_id(spark, tmp_path, per_task):
    sides = {"a": "SELL", "b": "BUY", "c": "SELL"}
    trades = [
        trade(trade_id, "2025-01-01", side=side) for trade_id, side in sides.items()
    ]
    source = write_source(tmp_path, raw_trades=trades)
    assert collect_gains(spark, source, per_task) == [("a", 0, 0, 0), ("c", 1, 10, 0)]


def test_floating_point_residue_does_not_cover_a_sale(spark, tmp_path, per_task):
    source = write_source(
        tmp_path, raw_trades=make_account_trades((0.1, 1), (0.2, 1), (-0.3, 1), (-1, 1))
    )
    assert collect_gains(spark, source, per_task)[1] == ("t4", 0, 0, 0)


def test_later_sales_keep_precision_after_extreme_quantity_or_price(
    spark, tmp_path, per_task
):
    trades = make_account_trades((1, 1e30), (-1e40, 1), (2, 3), (2, 5), (-3, 10))
    source = write_source(tmp_path, raw_trades=trades)
    assert collect_gains(spark, source, per_task) == [
        ("t2", 0, 0, 0),
        ("t5", 3, 11, 19),
    ]


def test_random_trades_match_fifo_reference(strained_spark, tmp_path, per_task):
    rng = random.Random(7)
    trades = [
        trade(
            f"t{i}",
            f"2025-01-01 0{rng.randrange(9)}:{rng.randrange(10, 60)}",
            user=rng.choice(["busy", None, f"u{rng.randrange(200)}"]),
            side=rng.choice(["BUY", "SELL"]),
            price=str(rng.uniform(1, 100)),
            quantity=str(rng.choice([0, 1, 2, 0.1, rng.uniform(0, 30)])),
        )
        for i in range(2000)
    ]
    source = write_source(tmp_path, raw_trades=trades)
    assert_matches_fifo_reference(strained_spark, source, per_task)


def test_sample_data_matches_fifo_reference(spark, sample_source, per_task):
    assert_matches_fifo_reference(spark, sample_source, per_task)
