"""Incremental loads that upsert the latest version of each record into a fact table."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.facts import LOADED_AT, with_load_timestamp
from ledgerloom.core.products import Product
from ledgerloom.functions.times import utc_midnight
from ledgerloom.operators.gathering import combine_and_repartition
from ledgerloom.sources.raw import RawSource
from ledgerloom.storage.keys import anti_join
from ledgerloom.storage.merge import stored_matches, upsert
from ledgerloom.storage.sizes import estimate_size_bytes
from ledgerloom.storage.tables import Progress, Table, Warehouse, choose_bucket_count


def is_merged(fact_table: Table) -> bool:
    """Return whether the table has one row per ID; full loads keep all versions and duplicates."""
    return fact_table.buckets > 0


def get_batch_dates(batches_df: DataFrame) -> list[date]:
    """Return the distinct batch dates in ascending order."""
    return sorted(
        day for (day,) in batches_df.select("batch_date").distinct().collect()
    )


class FactLoader:
    """Upserts raw record versions into a product's fact table, which is bucketed by ID.

    Merges are idempotent: a stale or duplicate version never changes an existing row. Input files
    are checkpointed in the table along with their rows, so later runs read only new or modified
    files.

    When processing a backlog, each step can receive the rows of later steps as ``awaited``. The
    result is the same, but the table is rewritten at most once rather than at every step. If the
    backlog starts with the initial load, later steps also read only the table's awaited parts.
    """

    def __init__(self, warehouse: Warehouse, product: Product):
        self.product = product
        self.table = warehouse.table(product.table)
        # Versions are ranked by raw values, so retain the original strings of cleaned columns.
        self._kept_text = {
            name: f"_raw_{name}"
            for name in product.raw.columns
            if name not in product.unchanged
        }
        # Rows whose IDs are known to be either in the awaited parts or absent from the table.
        self._set_apart: DataFrame | None = None

    def load(
        self, source: RawSource, run_time: datetime, awaited: DataFrame | None = None
    ) -> None:
        """Merge the product's raw table, replacing the fact table if a full load built it."""
        delivery = source.unseen(self.product.raw, self.table.progress)
        incoming_df = with_load_timestamp(delivery.rows, run_time)
        if not is_merged(self.table):
            self._create(incoming_df, delivery.files, awaited)
        elif delivery.is_new:
            self.merge(incoming_df, delivery.files, awaited)

    def awaited_batches(self, source: RawSource) -> DataFrame | None:
        """Return the rows of batch files not yet merged, or None if there are no such files."""
        delivery = source.unseen(self.product.batches, self.table.progress)
        return delivery.rows if delivery.is_new else None

    def load_batches(self, source: RawSource, one_by_one: bool = False) -> None:
        """Merge the product's batches, using UTC midnight of each batch date as the load time.

        Batches are merged together, or date by date with ``one_by_one``. The result is the same.
        """
        delivery = source.unseen(self.product.batches, self.table.progress)
        if not delivery.is_new:
            return
        batches_df = delivery.rows
        batch_date = F.col("batch_date")
        if not one_by_one:
            self.merge_batches(batches_df, delivery.files)
            return
        dates = get_batch_dates(batches_df)
        for day in dates:
            current_batch_df = batches_df.filter(batch_date == day)
            if day == dates[-1]:
                self.merge_batches(current_batch_df, delivery.files)
            else:
                self.merge_batches(
                    current_batch_df, awaited=batches_df.filter(batch_date > day)
                )

    def merge_batches(
        self,
        batches_df: DataFrame,
        progress: Progress | None = None,
        awaited: DataFrame | None = None,
    ) -> None:
        """Merge batch rows in one step, using UTC midnight of each batch date as the load time."""
        incoming_df = batches_df.withColumn(LOADED_AT, utc_midnight("batch_date"))
        self.merge(incoming_df.drop("batch_date"), progress, awaited)

    def merge(
        self,
        incoming_df: DataFrame,
        progress: Progress | None = None,
        awaited: DataFrame | None = None,
    ) -> None:
        """Upsert raw rows, which must include ``loaded_at_utc``, into the fact table.

        Only existing rows that match an incoming ID are ranked, and only incoming rows that rank
        first are parsed and written. Partitions with superseded rows are rewritten per bucket.
        """
        if not self.table.exists():
            self._create(incoming_df, progress, awaited)
            return
        if not is_merged(self.table):
            raise ValueError(f"{self.table.path} holds repeated ids; refresh it first")
        parts_to_scan = (
            self.table.awaited_parts()
            if self._are_set_apart(incoming_df, awaited)
            else None
        )
        ids_df = incoming_df.select(self.product.id).distinct()
        with stored_matches(self.table, ids_df, parts_to_scan) as matched_df:
            existing_df = self._as_delivered(matched_df).withColumn(
                "is_stored", F.lit(True)
            )
            candidates_df = existing_df.unionByName(
                incoming_df, allowMissingColumns=True
            )
            latest_df = self.product.latest(
                candidates_df, F.desc_nulls_last("is_stored"), F.asc(LOADED_AT)
            )
            upserts_df = self._as_facts(latest_df.filter("is_stored IS NULL"))
            upsert(
                self.table,
                upserts_df,
                progress=progress,
                awaited=awaited,
                within=parts_to_scan,
            )
        self._set_apart = None if parts_to_scan is None else awaited

    def _are_set_apart(self, incoming_df: DataFrame, awaited: DataFrame | None) -> bool:
        """Return whether the previous step's ``awaited`` rows cover all incoming and awaited IDs.

        Files that arrived after that step may contain other IDs.
        """
        if self._set_apart is None:
            return False
        key = self.product.id
        ids_df = incoming_df.select(key)
        if awaited is not None:
            ids_df = ids_df.union(awaited.select(key))
        return anti_join(
            ids_df.distinct(), self._set_apart.select(key).distinct(), [key]
        ).isEmpty()

    def _create(
        self,
        incoming_df: DataFrame,
        progress: Progress | None,
        awaited: DataFrame | None,
    ) -> None:
        # Deduplicate within each bucket to avoid a second shuffle of the wider fact rows.
        num_buckets = choose_bucket_count(
            self.table.spark, estimate_size_bytes(incoming_df)
        )
        latest_df = combine_and_repartition(
            incoming_df.filter(F.isnotnull(self.product.id)),
            self.product.id,
            lambda df: self.product.latest(df, F.asc(LOADED_AT)),
            num_buckets,
        )
        self.table.replace(
            self.table.stage(self._as_facts(latest_df), num_buckets, awaited), progress
        )
        self._set_apart = awaited

    def _as_facts(self, latest_df: DataFrame) -> DataFrame:
        with_raw_df = latest_df.withColumns(
            {
                stored_col: F.col(raw_col)
                for raw_col, stored_col in self._kept_text.items()
            }
        )
        return self.product.facts(with_raw_df, [LOADED_AT, *self._kept_text.values()])

    def _as_delivered(self, stored_df: DataFrame) -> DataFrame:
        column_mapping = {**self.product.unchanged, **self._kept_text}
        return stored_df.select(
            *[
                F.col(stored_col).alias(raw_col)
                for raw_col, stored_col in column_mapping.items()
            ],
            LOADED_AT,
        )
