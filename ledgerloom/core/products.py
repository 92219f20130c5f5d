"""Definitions of the exchange's two products, with a common interface for loading and auditing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.facts import trade_facts, transfer_facts
from ledgerloom.core.staging import stage_trades, stage_transfers
from ledgerloom.functions.times import utc_date
from ledgerloom.operators.versions import get_first_per_key
from ledgerloom.sources import schemas
from ledgerloom.storage.tables import TableSpec


@dataclass(frozen=True, eq=False)
class Product:
    """A product's source tables and the transformations that build its fact table.

    Raw rows with the same ID are versions of one record. ``unchanged`` maps raw pass-through
    columns to their names in the fact table.
    """

    name: str
    fact_name: str
    raw: schemas.RawTable
    batches: schemas.RawTable
    id: str
    created: str
    updated: str
    unchanged: dict[str, str]
    stage: Callable[[DataFrame], DataFrame]
    type_staged: Callable[[DataFrame, Sequence[str]], DataFrame]

    @property
    def table(self) -> TableSpec:
        """The spec of the fact table, which is partitioned by UTC event date."""
        partition_fn = partial(utc_date, "event_ts_utc")
        return TableSpec(
            self.fact_name,
            (self.id,),
            partition_fn,
            keys_move=True,
            in_date_order=True,
            sorted_by="event_ts_utc",
        )

    @property
    def version_columns(self) -> list[str]:
        """Columns that order a record's versions: update time, then other columns as tiebreakers.

        Versions are sorted descending with nulls last, so arrival order never affects the result.
        """
        tiebreakers = [
            name for name in self.raw.columns if name not in (self.id, self.updated)
        ]
        return [self.updated, *tiebreakers]

    def facts(
        self, raw_df: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Transform raw rows into fact rows, retaining ``passthrough_cols``."""
        return self.type_staged(self.stage(raw_df), passthrough_cols)

    def latest(self, raw_df: DataFrame, *tiebreakers: Column) -> DataFrame:
        """Return the latest raw version per ID, ordering identical versions by ``tiebreakers``."""
        order_by = [*map(F.desc_nulls_last, self.version_columns), *tiebreakers]
        return get_first_per_key(
            raw_df.filter(F.col(self.id).isNotNull()), [self.id], order_by
        )


TRADES = Product(
    name="trade",
    fact_name="fact_trades",
    raw=schemas.RAW_TRADES,
    batches=schemas.TRADE_BATCHES,
    id="trade_id",
    created="trade_created_time",
    updated="trade_updated_time",
    unchanged={
        "trade_id": "trade_id",
        "user_id": "user_id",
        "token_id": "token_id",
        "trade_created_time": "event_ts_utc",
        "trade_updated_time": "trade_updated_ts_utc",
    },
    stage=stage_trades,
    type_staged=trade_facts,
)
TRANSFERS = Product(
    name="p2p",
    fact_name="fact_p2p",
    raw=schemas.RAW_TRANSFERS,
    batches=schemas.TRANSFER_BATCHES,
    id="transfer_id",
    created="transfer_created_time",
    updated="transfer_updated_time",
    unchanged={
        "transfer_id": "transfer_id",
        "sender_id": "sender_id",
        "receiver_id": "receiver_id",
        "token_id": "token_id",
        "transfer_created_time": "event_ts_utc",
        "transfer_updated_time": "updated_at_utc",
    },
    stage=stage_transfers,
    type_staged=transfer_facts,
)
PRODUCTS = (TRADES, TRANSFERS)
