"""Erasure of departed users' IDs from the stored fact tables and user summaries.

Their trades and transfers are retained with null user IDs, so market totals do not change. Raw
tables are never modified: while they still contain a departed user, rerun erasure after every load.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.facts import with_load_timestamp
from ledgerloom.core.ledger import StoredLedger
from ledgerloom.core.products import PRODUCTS, TRADES, TRANSFERS, Product
from ledgerloom.functions.periods import Period
from ledgerloom.marts import summaries
from ledgerloom.marts.catalog import USER_SUMMARIES, Mart, Run
from ledgerloom.operators.joins import SkewedJoinInput
from ledgerloom.parallel import run_concurrently
from ledgerloom.plans.layers import write_layers
from ledgerloom.sources.schemas import RAW_USERS, USER_EXTRACTS
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.tables import Table, Warehouse

_LAST_ERASURE_KEY = "last_erasure"
_USER_COLUMNS = {TRADES: ["user_id"], TRANSFERS: ["sender_id", "receiver_id"]}


class ErasureResult(NamedTuple):
    """Row counts from a table's most recent erasure."""

    table_name: str
    rows_before: int
    erased_rows: int
    rows_after: int
    anonymous_rows: int


class _ErasureCounts(NamedTuple):
    rows: int
    departed: int
    anonymous: int


def find_departed_users(extracts_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return distinct IDs in older extracts that are in neither the latest one nor ``users_df``."""
    (latest_extract_date,) = extracts_df.select(F.max("extract_date")).first()
    return (
        extracts_df.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.max("extract_date").alias("last_listed"))
        .filter(F.col("last_listed") < F.lit(latest_extract_date))
        .join(users_df.select("user_id").distinct(), "user_id", "left_anti")
        .select("user_id")
    )


class Erasure:
    """A single erasure run over a warehouse's two fact tables and four user summaries."""

    def __init__(self, warehouse: Warehouse, source: str):
        self.spark = warehouse.spark
        self.ledger = StoredLedger(warehouse, source)
        specs = [dataset.table for dataset in (*PRODUCTS, *USER_SUMMARIES.values())]
        self.tables = {spec.name: warehouse.table(spec) for spec in specs}
        raw = self.ledger.raw
        self.departed = materialize(
            find_departed_users(raw.read(USER_EXTRACTS), raw.read(RAW_USERS))
        )

    def store_absent(self, run_time: datetime) -> None:
        """Create any of the six tables that are missing, using the same logic as a full build."""
        context = Run(self.ledger, run_time)

        def write_fact_if_missing(product: Product) -> None:
            if not (table := self.tables[product.fact_name]).exists():
                table.overwrite(
                    with_load_timestamp(
                        product.facts(self.ledger.raw.read(product.raw)), run_time
                    )
                )

        def write_mart_if_missing(mart: Mart) -> None:
            if not (table := self.tables[mart.table.name]).exists():
                table.overwrite(mart.compute(context))

        write_layers(
            self.spark,
            write_fact_if_missing,
            write_mart_if_missing,
            tuple(USER_SUMMARIES.values()),
        )

    def erase(self) -> list[ErasureResult]:
        """Erase departed users from the fact tables, then the summaries, and verify the writes.

        Each table is updated atomically. Tables with no departed users are skipped, so a restart
        rewrites only unfinished tables. Superseded files are deleted only if this run wrote them;
        see :meth:`leftovers` for the rest.
        """
        fact_results = run_concurrently(
            self.spark, *[partial(self._erase_fact, p) for p in PRODUCTS]
        )
        anonymous_trades_df = self.ledger.facts(TRADES).filter("user_id IS NULL")
        anonymous_daily_df = materialize(
            summaries.user_days(anonymous_trades_df, self.ledger.unique_ids)
        )
        steps = [
            partial(self._erase_summary, period, anonymous_daily_df)
            for period in USER_SUMMARIES
        ]
        return fact_results + run_concurrently(self.spark, *steps)

    def leftovers(self) -> list[str]:
        """List superseded folders written by other runs.

        These may contain departed users' IDs until their owner deletes them.
        """
        return [
            path for table in self.tables.values() for path in table.unused_folders()
        ]

    def _erase_fact(self, product: Product) -> ErasureResult:
        user_cols = _USER_COLUMNS[product]

        def anonymize(df: DataFrame) -> DataFrame:
            masked_cols = {
                name: F.when(F.isnull(f"{name}_departed"), F.col(name))
                for name in user_cols
            }
            return (
                self._marked(df, user_cols).withColumns(masked_cols).select(df.columns)
            )

        return self._erase_table(self.tables[product.fact_name], user_cols, anonymize)

    def _erase_summary(
        self, period: Period, anonymous_daily_df: DataFrame
    ) -> ErasureResult:
        def anonymize(df: DataFrame) -> DataFrame:
            identified_input = SkewedJoinInput(
                df.filter("user_id IS NOT NULL"), ["user_id"]
            )
            anonymous_df = summaries.compute_summary_from_daily(
                anonymous_daily_df, period
            )
            return identified_input.join(self.departed, "left_anti").unionByName(
                anonymous_df
            )

        table = self.tables[USER_SUMMARIES[period].table.name]
        return self._erase_table(table, ["user_id"], anonymize)

    def _erase_table(
        self,
        table: Table,
        user_cols: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> ErasureResult:
        before = after = self._census(table, user_cols)
        if before.departed:
            metadata = {
                _LAST_ERASURE_KEY: [table.version + 1, before.rows, before.departed]
            }
            table.replace(
                table.stage_addition(transform(table.scan())),
                {**table.progress, **metadata},
            )
            table.remove_own_replaced()
            after = self._census(table, user_cols)
        if after.departed:
            raise RuntimeError(
                f"{after.departed} rows of {table.path} still name departed users"
            )
        version, *counts = table.progress.get(_LAST_ERASURE_KEY, [None])
        rows_before, erased_rows = (
            counts if version == table.version else (before.rows, 0)
        )
        return ErasureResult(
            table.spec.name, rows_before, erased_rows, after.rows, after.anonymous
        )

    def _census(self, table: Table, user_cols: Sequence[str]) -> _ErasureCounts:
        def count_if_any(condition_template: str) -> Column:
            return F.count_if(
                F.expr(" OR ".join(map(condition_template.format, user_cols)))
            )

        counts_df = self._marked(table.read().select(*user_cols), user_cols).select(
            F.count("*"), count_if_any("{}_departed"), count_if_any("{} IS NULL")
        )
        return _ErasureCounts(*counts_df.first())

    def _marked(self, df: DataFrame, user_cols: Sequence[str]) -> DataFrame:
        """Add a ``<column>_departed`` flag (true or null) for each user ID column."""
        for name in user_cols:
            flags_df = self.departed.selectExpr(
                f"user_id AS {name}", f"true AS {name}_departed"
            )
            df = SkewedJoinInput(df, [name]).join(flags_df, "left")
        return df
