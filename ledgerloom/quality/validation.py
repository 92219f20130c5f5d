"""Validate raw trades and split them into clean and quarantined rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.facts import TRADE_STATUSES
from ledgerloom.functions.numbers import parse_number
from ledgerloom.functions.text import normalize_code
from ledgerloom.operators.assertions import find_orphan_keys
from ledgerloom.operators.joins import SkewedJoinInput
from ledgerloom.parallel import run_concurrently
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.tables import TableSpec, Warehouse

CLEAN_TRADES = TableSpec("clean_trades")
QUARANTINED_TRADES = TableSpec("quarantined_trades")


class RowCountError(RuntimeError):
    """The clean and quarantined row counts do not sum to the input row count."""


def with_reasons(
    raw_trades: DataFrame, users: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed validation rules (empty for valid rows)."""
    flagged_trades = raw_trades
    for key, dimension in (("token_id", tokens), ("user_id", users)):
        # Join on the orphan keys: far smaller than the dimension, so more likely to be broadcast.
        orphan_keys = materialize(find_orphan_keys(raw_trades, key, dimension, key))
        orphan_flags = orphan_keys.withColumn(f"no_{key}", F.lit(True))
        flagged_trades = SkewedJoinInput(flagged_trades, [key]).join(
            orphan_flags, "left"
        )
    rules = {
        "null_id": F.isnull("trade_id"),
        "unknown_user": F.col("no_user_id"),
        "unknown_token": F.col("no_token_id"),
        "bad_price": parse_number(F.col("price_usd")).isNull(),
        "bad_quantity": parse_number(F.col("quantity")).isNull(),
        "bad_status": ~normalize_code("status").isin(*TRADE_STATUSES),
        "null_time": F.isnull("trade_created_time"),
        "time_order": F.col("trade_updated_time") < F.col("trade_created_time"),
    }
    reasons = F.concat_ws(
        ",", *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    return flagged_trades.select(*raw_trades.columns, reasons.alias("reasons"))


def split_trades(
    warehouse: Warehouse, raw_trades: DataFrame, users: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Write trades to the clean and quarantine tables, and return the quarantined rows.

    Neither table is published unless their combined row count matches the input.
    """
    validated = with_reasons(raw_trades, users, tokens)
    clean = warehouse.table(CLEAN_TRADES)
    quarantine = warehouse.table(QUARANTINED_TRADES)
    staged_clean, staged_quarantine, input_count = run_concurrently(
        warehouse.spark,
        lambda: clean.stage(validated.filter("reasons = ''").drop("reasons")),
        lambda: quarantine.stage(validated.filter("reasons != ''")),
        raw_trades.count,
    )
    output_count = (
        clean.rows_of(staged_clean)
        .union(quarantine.rows_of(staged_quarantine).drop("reasons"))
        .count()
    )
    if output_count != input_count:
        raise RowCountError(
            f"{input_count} trades were read but {output_count} written"
        )
    clean.replace(staged_clean)
    quarantine.replace(staged_quarantine)
    return quarantine.read()
