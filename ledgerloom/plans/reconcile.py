"""Reconciliation of stored mart totals against the trade fact table.

A refresh retains stale mart rows that the fact tables no longer produce, for example after a
trade's date or user is corrected. Over time, a mart may therefore overstate a period's total.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.facts import with_event_date
from ledgerloom.core.products import TRADES
from ledgerloom.marts.catalog import TOKEN_CONCENTRATIONS, USER_SUMMARIES
from ledgerloom.marts.concentration import PERIOD_COLUMNS
from ledgerloom.storage.tables import Warehouse

# Marts that aggregate trade value, as (mart, period granularity, period column, value column).
VALUE_MARTS = [
    *[
        (mart, period, "period_id", "total_value_usd")
        for period, mart in USER_SUMMARIES.items()
    ],
    *[
        (mart, period, PERIOD_COLUMNS[period], "total_volume_usd")
        for period, mart in TOKEN_CONCENTRATIONS.items()
    ],
]


def reconcile(warehouse: Warehouse, tolerance: float = 1e-9) -> DataFrame:
    """Return the mart total, the fact table total and whether they match, per mart and period.

    Floating-point sums are order-dependent, so the totals may differ by up to ``tolerance`` times
    the sum of the period's absolute values.
    """
    date = F.col("date")
    period_structs = [
        F.struct(
            F.lit(mart.table.name).alias("table_name"),
            period.label(period.start(date)).alias("period_id"),
        )
        for mart, period, _, _ in VALUE_MARTS
    ]
    fact_totals_df = (
        with_event_date(warehouse.read(TRADES.fact_name))
        .groupBy(date)
        .agg(
            F.sum("trade_value_usd").alias("fact"),
            F.sum(F.abs("trade_value_usd")).alias("gross"),
        )
        .select(
            F.inline(F.array(*period_structs)),
            F.lit(0.0).alias("stored"),
            "fact",
            "gross",
        )
    )
    mart_dfs = [
        warehouse.read(mart.table.name).selectExpr(
            f"'{mart.table.name}' AS table_name",
            f"string({period_col}) AS period_id",
            f"{value_col} AS stored",
            "0D AS fact",
            "0D AS gross",
        )
        for mart, _, period_col, value_col in VALUE_MARTS
    ]
    return (
        reduce(DataFrame.unionByName, mart_dfs, fact_totals_df)
        .fillna(0.0)
        .groupBy("table_name", "period_id")
        .agg(
            F.sum("stored").alias("mart_value_usd"),
            F.sum("fact").alias("fact_value_usd"),
            (
                F.abs(F.sum("stored") - F.sum("fact")) <= tolerance * F.sum("gross")
            ).alias("agrees"),
        )
    )
