"""Rank accounts for review by anomaly score.

Each account is measured on signals where higher values are more suspicious. A value's surprisal is
the negative log of its empirical tail probability (the fraction of accounts at or above it), and an
account's score is the sum of its surprisals. The method is unsupervised, nonparametric and robust
to individual outliers, and the largest surprisals explain the score. (Based on Li et al., "ECOD:
Unsupervised outlier detection using empirical cumulative distribution functions", IEEE TKDE 2022.)
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.compliance import patterns
from ledgerloom.core.facts import (
    with_event_date,
    is_unfilled,
    filter_successful_transfers,
)
from ledgerloom.operators.joins import join_lookup
from ledgerloom.operators.running import compute_running_sum
from ledgerloom.parallel import run_concurrently
from ledgerloom.storage.scratch import materialize

SIGNALS = (
    "largest_trade_usd",
    "unfilled_share",
    "off_market_share",
    "peak_daily_transfers",
    "returned_share",
    "receivers",
    "senders",
)
# Pseudocount added to ratio denominators so that low-activity accounts do not look extreme.
SMOOTHING_PRIOR_ROWS = 5
# Log-scale bins about 9% wide keep the histograms small; values in a bin have the same surprisal.
BINS_PER_DOUBLING = 8
# A signal is reported as a reason if its tail probability is at most this threshold.
REASON_SHARE_THRESHOLD = 0.02
SCORE_DIGITS = 6

_TRADE_COLUMNS = (
    "user_id",
    "token_id",
    "status",
    "event_ts_utc",
    "price_usd",
    "trade_value_usd",
)
_TRANSFER_COLUMNS = (
    "transfer_id",
    "sender_id",
    "receiver_id",
    "token_id",
    "status",
    "event_ts_utc",
)


def account_signals(latest_trades: DataFrame, latest_transfers: DataFrame) -> DataFrame:
    """Return activity counts and signals for each account that trades, sends or receives."""
    trade_dfs, transfer_dfs = run_concurrently(
        latest_trades.sparkSession,
        lambda: _aggregate_trade_signals(
            materialize(latest_trades.select(*_TRADE_COLUMNS))
        ),
        lambda: _aggregate_transfer_signals(
            materialize(latest_transfers.select(*_TRANSFER_COLUMNS))
        ),
    )
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [*trade_dfs, *transfer_dfs],
    )
    metric_columns = [name for name in metrics.columns if name != "user_id"]
    return (
        metrics.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *[F.coalesce(F.max(name), F.lit(0)).alias(name) for name in metric_columns]
        )
        .withColumns(
            {
                "unfilled_share": F.col("unfilled")
                / (F.col("trades") + SMOOTHING_PRIOR_ROWS),
                "off_market_share": F.col("off_market")
                / (F.col("trades") + SMOOTHING_PRIOR_ROWS),
                "returned_share": F.col("returned")
                / (F.col("transfers") + SMOOTHING_PRIOR_ROWS),
            }
        )
        .select("user_id", "trades", "transfers", *SIGNALS)
    )


def rank_accounts(signals: DataFrame) -> DataFrame:
    """Add ``score``, ``review_rank`` (1 is most anomalous; ties share a rank) and ``reasons``."""
    signals = materialize(signals)
    surprisals = F.sort_array(F.array(*_compute_surprisal_scores(signals)), asc=False)
    reasons = F.filter(
        "surprises",
        lambda item: item["surprise"] >= -F.log(F.lit(REASON_SHARE_THRESHOLD)),
    )
    total_surprisal = F.aggregate(
        "surprises", F.lit(0.0), lambda acc, item: acc + item["surprise"]
    )
    scored = materialize(
        signals.withColumn("surprises", surprisals)
        .withColumn("score", F.round(total_surprisal, SCORE_DIGITS))
        .withColumn("reasons", F.array_join(reasons["signal"], ","))
        .withColumn(
            "position", F.round(F.col("score") * -(10**SCORE_DIGITS)).cast("long")
        )
        .drop("surprises")
    )
    # Each account adds 1 at position + 1, so the running sum counts only strictly higher scores.
    rank_deltas = scored.selectExpr(
        "0 AS everyone",
        "stack(2, position, 0, true, position + 1, 1, false) AS (position, value, wanted)",
    )
    higher_counts = compute_running_sum(
        rank_deltas, ["everyone"], slot_width=10 ** (SCORE_DIGITS - 1)
    )
    ranks = higher_counts.select("position", (F.col("value") + 1).alias("review_rank"))
    return join_lookup(scored, ranks, ["position"]).select(
        "user_id", "review_rank", "score", "reasons", *signals.drop("user_id").columns
    )


def _aggregate_trade_signals(trades: DataFrame) -> list[DataFrame]:
    totals = trades.groupBy("user_id").agg(
        F.count("*").alias("trades"),
        F.count_if(is_unfilled()).alias("unfilled"),
        F.max(F.abs("trade_value_usd")).alias("largest_trade_usd"),
    )
    return [
        totals,
        _count_by_account(patterns.off_market_trades(trades), "user_id", "off_market"),
    ]


def _aggregate_transfer_signals(transfers: DataFrame) -> list[DataFrame]:
    daily_counts = (
        with_event_date(transfers)
        .groupBy(F.col("sender_id").alias("user_id"), "date")
        .count()
    )
    pairs = filter_successful_transfers(transfers).filter("sender_id != receiver_id")
    pairs = pairs.select("sender_id", "receiver_id").distinct()
    return [
        _count_by_account(transfers, "sender_id", "transfers"),
        daily_counts.groupBy("user_id").agg(
            F.max("count").alias("peak_daily_transfers")
        ),
        _count_by_account(
            patterns.find_round_trips(transfers), "sender_id", "returned"
        ),
        _count_by_account(pairs, "sender_id", "receivers"),
        _count_by_account(pairs, "receiver_id", "senders"),
    ]


def _count_by_account(
    df: DataFrame, account_column: str, count_column: str
) -> DataFrame:
    return df.groupBy(F.col(account_column).alias("user_id")).agg(
        F.count("*").alias(count_column)
    )


def _histogram_bin(signal: str) -> Column:
    """Return a signal's log-scale histogram bin, or null for zero, which is never anomalous."""
    return F.floor(F.log2(signal) * BINS_PER_DOUBLING)


def _compute_surprisal_scores(signals: DataFrame) -> list[Column]:
    """Return one (``surprise``, ``signal``) struct column per signal.

    The histograms are collected to the driver and inlined as map literals. The range of a double
    bounds the number of bins, regardless of the number of accounts.
    """
    bins = signals.select(*[_histogram_bin(signal).alias(signal) for signal in SIGNALS])
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc_nulls_last("cell")))
    bin_scores = (
        bins.unpivot([], list(SIGNALS), "signal", "cell")
        .groupBy("signal", "cell")
        .count()
        .withColumn("surprise", F.log(F.sum("count").over(signal_window) / tail_count))
        .filter("cell IS NOT NULL")
        .collect()
    )
    columns = []
    for signal in SIGNALS:
        entries = [
            f"{row.cell}L, {row.surprise!r}D"
            for row in bin_scores
            if row.signal == signal
        ]
        surprisal_by_bin = F.expr(f"map({', '.join(entries)})").cast(
            "map<bigint, double>"
        )
        surprisal = F.coalesce(surprisal_by_bin[_histogram_bin(signal)], F.lit(0.0))
        columns.append(
            F.struct(surprisal.alias("surprise"), F.lit(signal).alias("signal"))
        )
    return columns
