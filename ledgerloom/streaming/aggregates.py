"""Streaming queries that maintain aggregates and correct them when late data arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.core.products import TRADES
from ledgerloom.functions.periods import Period
from ledgerloom.functions.times import utc_date, utc_hour
from ledgerloom.marts.concentration import aggregate_token_volumes, with_market_share
from ledgerloom.marts.summaries import compute_user_summary
from ledgerloom.operators.joins import join_lookup
from ledgerloom.storage.keys import semi_join, anti_join
from ledgerloom.storage.merge import upsert
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.tables import TableSpec
from ledgerloom.streaming.runner import StreamRunner

HOURLY_CONCENTRATION = TableSpec(
    "token_concentration_hourly",
    ("hour_start", "token_id"),
    lambda: utc_date("hour_start"),
)
# These two tables are partitioned by day, so a micro-batch only touches the dates it contains.
DISTINCT_TRADE_ROWS = TableSpec(
    "distinct_trade_rows",
    tuple(TRADES.raw.columns),
    lambda: utc_date(TRADES.created),
    period=Period.DAILY,
)
LIVE_USER_SUMMARY = TableSpec(
    "user_trx_summary_live",
    ("user_id", "period_id"),
    lambda: F.col("period_id").try_cast("date"),
    period=Period.DAILY,
)


def start_hourly_concentration(
    runner: StreamRunner, raw_trades: DataFrame
) -> StreamingQuery:
    """Start a query that maintains volume and market share per hour and token.

    Running volumes are kept in Spark's state store. Each micro-batch emits the changed volumes, and
    market share is then recomputed for all tokens in the affected hours.
    """
    table = runner.warehouse.table(HOURLY_CONCENTRATION)

    def upsert_concentration(volumes: DataFrame, _: int) -> None:
        if table.exists():
            updates = materialize(volumes)
            existing_volumes = table.scan(table.partitions_of(updates)).drop(
                "market_share"
            )
            affected_volumes = existing_volumes.join(updates, "hour_start", "left_semi")
            volumes = updates.unionByName(
                anti_join(affected_volumes, updates, table.spec.keys)
            )
        upsert(table, with_market_share(volumes, "hour_start"))

    hour_start = utc_hour("event_ts_utc").alias("hour_start")
    running_volumes = aggregate_token_volumes(TRADES.facts(raw_trades), hour_start)
    return runner.start(
        HOURLY_CONCENTRATION.name, running_volumes, upsert_concentration, "update"
    )


def start_user_summary(runner: StreamRunner, raw_trades: DataFrame) -> StreamingQuery:
    """Start a query that maintains daily user summaries, dropping exact duplicates however late.

    Unbounded deduplication needs every row ever seen, which is too much for the state store. Rows
    are kept in a date-partitioned table instead, from which affected user-days are reaggregated.
    """
    history, summaries = map(
        runner.warehouse.table, (DISTINCT_TRADE_ROWS, LIVE_USER_SUMMARY)
    )
    user_day_hash = F.xxhash64("user_id", utc_date(TRADES.created))

    def upsert_summaries(batch_df: DataFrame, _: int) -> None:
        trades = new_trades = materialize(batch_df.distinct())
        if history.exists():
            # Hashing lets null user IDs match. A collision only recomputes an extra full user-day.
            existing_trades = history.scan(history.partitions_of(trades)).withColumn(
                "user_day", user_day_hash
            )
            affected_keys = trades.select(user_day_hash.alias("user_day")).distinct()
            affected_trades = join_lookup(
                existing_trades, affected_keys, ["user_day"], "left_semi"
            ).drop("user_day")
            duplicate_candidates = semi_join(existing_trades, trades, [TRADES.id])
            new_trades = materialize(
                anti_join(trades, duplicate_candidates, history.spec.keys)
            )
            trades = affected_trades.unionByName(new_trades)
        history.append(new_trades)
        upsert(
            summaries,
            compute_user_summary(TRADES.facts(trades), Period.DAILY).drop(
                "period_type"
            ),
        )

    valid_trades = raw_trades.dropna(subset=[TRADES.id, TRADES.created])
    return runner.start(LIVE_USER_SUMMARY.name, valid_trades, upsert_summaries)
