"""Cost basis and realized gains of sales, using first-in, first-out (FIFO) lot matching.

Instead of iterating over a queue of lots, running sums map each purchase and sale to an interval of
the account's cumulative purchased quantity. A sale's cost basis is the cost of the purchased units
that its interval overlaps.

Interval offsets are doubles, accurate to about 1e-16 of the account's cumulative traded quantity.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.facts import filter_filled_trades
from ledgerloom.operators.running import (
    BIN_WIDTH_MICROS,
    with_preceding,
    with_preceding_in_slots,
)
from ledgerloom.storage.keys import semi_join, anti_join
from ledgerloom.storage.scratch import materialize, materialize_with_metrics

ACCOUNT_KEYS = ["user_id", "token_id"]
SALE_COLUMNS = ["trade_id", "event_ts_utc", "quantity"]
# A covered quantity below this fraction of a sale is rounding error from an earlier full sell-off.
DUST_SHARE = 1.5e-6
MAX_TRADES_PER_TASK = 250_000
BINS_PER_DOUBLING = 4096


def compute_realized_gains(
    latest_trades: DataFrame, max_trades_per_task: int = MAX_TRADES_PER_TASK
) -> DataFrame:
    """Return each filled sale's quantity covered by earlier purchases, cost basis and gain.

    An account is a (user, token) pair with a zero opening balance. Its trades are ordered by time
    and id, and a later purchase never covers an earlier shortfall. Trades without an account, a
    timestamp, a value or a positive price and quantity are excluded. Skewed accounts with more than
    ``max_trades_per_task`` trades are split across tasks using the same calculation; all others are
    shuffled only once.
    """
    trades = materialize(
        filter_filled_trades(latest_trades)
        .filter("side IN ('BUY', 'SELL') AND price_usd > 0 AND quantity > 0")
        .dropna(subset=[*ACCOUNT_KEYS, "event_ts_utc", "trade_value_usd"])
        .select(
            *ACCOUNT_KEYS,
            *SALE_COLUMNS,
            "price_usd",
            (F.col("side") == "BUY").alias("is_buy"),
        )
    )
    trade_counts = trades.groupBy(ACCOUNT_KEYS).count()
    skewed_keys, metrics = materialize_with_metrics(
        trade_counts.filter(F.col("count") > max_trades_per_task), accounts=F.count("*")
    )
    if not metrics["accounts"]:
        return _compute_fifo_gains(trades, with_preceding)
    non_skewed_gains = _compute_fifo_gains(
        anti_join(trades, skewed_keys, ACCOUNT_KEYS), with_preceding
    )
    return non_skewed_gains.unionByName(
        _compute_fifo_gains(
            semi_join(trades, skewed_keys, ACCOUNT_KEYS), with_preceding_in_slots
        )
    )


def _compute_fifo_gains(
    trades: DataFrame, preceding_fn: Callable[..., DataFrame]
) -> DataFrame:
    overlaps = _match_sales_to_purchases(
        _build_quantity_intervals(trades, preceding_fn), preceding_fn
    )
    sales = overlaps.groupBy(*ACCOUNT_KEYS, "sale").agg(
        F.sum("cost").alias("cost_basis_usd")
    )
    return sales.selectExpr(
        "sale.trade_id",
        *ACCOUNT_KEYS,
        "sale.event_ts_utc",
        "sale.quantity",
        "sale.units AS covered_quantity",
        "cost_basis_usd",
        "sale.units * sale.price_usd - cost_basis_usd AS gain_usd",
    )


def _build_quantity_intervals(
    trades: DataFrame, preceding_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Add the offset (``start``) and length (``units``) of each trade's quantity interval.

    A sale's offset is the cumulative quantity sold before it, minus the largest prior shortfall.
    """

    def with_preceding_agg(df: DataFrame, name: str, agg_expr: str) -> DataFrame:
        order_by = ["event_ts_utc", "trade_id"]
        return preceding_fn(
            df, ACCOUNT_KEYS, order_by, {name: F.expr(agg_expr)}
        ).fillna(0, [name])

    df = trades.selectExpr(
        "*",
        f"unix_micros(event_ts_utc) DIV {BIN_WIDTH_MICROS} AS slot",
        "if(is_buy, quantity, 0) AS bought",
    )
    # Cap each sale at the total bought so far, so one outlier cannot ruin later sums' precision.
    capped_quantity = F.expr("if(is_buy, 0, least(quantity, bought))")
    df = with_preceding_agg(df, "bought", "sum(bought)").withColumns(
        {"asked": capped_quantity, "sold": capped_quantity}
    )
    shortfall = F.expr("greatest(sold + asked - bought, 0)")
    df = with_preceding_agg(df, "sold", "sum(sold)").withColumn("shortfall", shortfall)
    df = with_preceding_agg(df, "shortfall", "max(shortfall)")
    covered_quantity = "least(asked, bought - (sold - shortfall))"
    return df.selectExpr(
        *trades.columns,
        "if(is_buy, bought, greatest(sold - shortfall, 0)) AS start",
        f"if(is_buy, quantity, if({covered_quantity} < {DUST_SHARE} * quantity, 0, {covered_quantity})) AS units",
    )


def _match_sales_to_purchases(
    intervals: DataFrame, preceding_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Return the ``cost`` of each overlap between a ``sale`` and a purchase lot.

    Each pair is matched once, at the later of their start offsets. Every sale has at least one row.
    """
    interval_starts = intervals.selectExpr(
        *ACCOUNT_KEYS,
        "start",
        "NOT is_buy AS is_sale",
        f"floor(log2(greatest(start, 1e-300)) * {BINS_PER_DOUBLING}) AS slot",
        "if(is_buy, struct(start, units, price_usd), NULL) AS lot",
        f"if(is_buy, NULL, struct(start, units, price_usd, {', '.join(SALE_COLUMNS)})) AS sale",
    ).withColumns(
        {
            "open_lot": F.col("lot"),
            "open_sale": F.expr("if(sale.units > 0, sale, NULL)"),
        }
    )
    forward_fill_aggs = {name: F.max(name) for name in ("open_lot", "open_sale")}
    matches = preceding_fn(
        interval_starts, ACCOUNT_KEYS, ["start", "is_sale"], forward_fill_aggs
    ).withColumns(
        {"lot": F.coalesce("lot", "open_lot"), "sale": F.coalesce("sale", "open_sale")}
    )
    overlap_units = (
        "least(lot.units - (start - lot.start), sale.units - (start - sale.start))"
    )
    return matches.filter("sale IS NOT NULL").selectExpr(
        *ACCOUNT_KEYS, "sale", f"greatest({overlap_units} * lot.price_usd, 0) AS cost"
    )
