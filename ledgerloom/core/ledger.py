"""Fact and dimension tables for analytics jobs, built from raw tables or read from a warehouse."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.core.activity import union_events
from ledgerloom.core.loading import is_merged
from ledgerloom.core.products import PRODUCTS, TRADES, TRANSFERS, Product
from ledgerloom.core.staging import stage_tokens, stage_users
from ledgerloom.sources.raw import RawSource
from ledgerloom.sources.schemas import RAW_TOKENS, RAW_USERS
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.tables import Warehouse

# Input to an analytics job: a directory of raw tables, or a ledger (e.g. backed by a warehouse).
type Source = str | Ledger


class Ledger:
    """Facts derived lazily from the raw tables, including all record versions and duplicates."""

    unique_ids = False

    def __init__(self, spark: SparkSession, source: str):
        self.raw = RawSource(spark, source)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> "Ledger":
        """Create a ledger from a directory, or return ``source`` if it is a compatible ledger."""
        if not isinstance(source, Ledger):
            return cls(spark, source)
        if cls.unique_ids and not source.unique_ids:
            raise ValueError(
                "This job needs facts with one row per id, as a refresh stores them"
            )
        return source

    def facts(self, product: Product) -> DataFrame:
        """Return the product's fact rows."""
        return product.facts(self.raw.read(product.raw))

    def facts_since(self, product: Product, start_time: datetime) -> DataFrame:
        """Return the fact rows for events at or after ``start_time``."""
        return self.facts(product).filter(F.col("event_ts_utc") >= start_time)

    @cached_property
    def trades(self) -> DataFrame:
        """The trade fact table."""
        return self.facts(TRADES)

    @cached_property
    def transfers(self) -> DataFrame:
        """The transfer fact table."""
        return self.facts(TRANSFERS)

    @cached_property
    def events(self) -> DataFrame:
        """The union of trades and sent transfers."""
        return union_events(self.trades, self.transfers)

    @cached_property
    def users(self) -> DataFrame:
        """Staged user profiles."""
        return stage_users(self.raw.read(RAW_USERS))

    @cached_property
    def tokens(self) -> DataFrame:
        """The staged token lookup table."""
        return stage_tokens(self.raw.read(RAW_TOKENS))


class LatestLedger(Ledger):
    """Lazily derived facts, deduplicated to the latest version of each record.

    Deduplicates the raw tables unless ``get_latest`` supplies each product's latest records.
    """

    unique_ids = True

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        get_latest: Callable[[Product], DataFrame] | None = None,
    ):
        super().__init__(spark, source)
        self._latest = get_latest or (
            lambda product: product.latest(self.raw.read(product.raw))
        )

    def facts(self, product: Product) -> DataFrame:
        """Return the product's fact rows, one per ID."""
        return product.facts(self._latest(product))


class StoredLedger(Ledger):
    """Facts read from a warehouse, which avoids parsing and deduplicating the raw data again."""

    def __init__(self, warehouse: Warehouse, source: str):
        super().__init__(warehouse.spark, source)
        self.warehouse = warehouse

    @property
    def unique_ids(self) -> bool:
        """Whether all fact tables were merged, rather than fully loaded without deduplication."""
        return all(
            is_merged(self.warehouse.table(product.table)) for product in PRODUCTS
        )

    def facts(self, product: Product) -> DataFrame:
        """Read the product's fact table from the warehouse."""
        return self.warehouse.table(product.table).read()

    def facts_since(self, product: Product, start_time: datetime) -> DataFrame:
        """Read fact rows at or after ``start_time``, pruning earlier partitions before listing."""
        recent_df = self.warehouse.table(product.table).read(
            start_time.astimezone(UTC).date()
        )
        return recent_df.filter(F.col("event_ts_utc") >= start_time)


def build_pre_and_post_batch_ledgers(
    spark: SparkSession, source: str
) -> tuple[Ledger, Ledger]:
    """Build latest-version ledgers before and after the batches, ranking versions only once."""
    raw_source = RawSource(spark, source)

    @cache
    def get_latest_versions(product: Product) -> DataFrame:
        version = F.struct(*product.version_columns)
        loaded_df = raw_source.read(product.raw).withColumn("is_loaded", F.lit(True))
        loaded_version = F.when(F.col("is_loaded"), version)
        latest_df = (
            loaded_df.unionByName(
                raw_source.read(product.batches), allowMissingColumns=True
            )
            .filter(F.isnotnull(product.id))
            .groupBy(product.id)
            .agg(F.max(loaded_version).alias("old"), F.max(version).alias("new"))
        )
        # Versions unchanged by the batches are stored once and shared by both ledgers.
        stack_expr = "stack(2, old, true, old <=> new, nullif(new, old), false, true)"
        versions_df = latest_df.selectExpr(
            product.id, f"{stack_expr} AS (version, before, after)"
        )
        return materialize(
            versions_df.dropna().select(product.id, "version.*", "before", "after")
        )

    return (
        LatestLedger(
            spark, source, lambda product: get_latest_versions(product).filter("before")
        ),
        LatestLedger(
            spark, source, lambda product: get_latest_versions(product).filter("after")
        ),
    )
