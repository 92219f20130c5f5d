"""Scheduled incremental refresh of the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.facts import with_load_timestamp
from ledgerloom.core.ledger import StoredLedger
from ledgerloom.core.loading import FactLoader
from ledgerloom.core.products import Product
from ledgerloom.marts.catalog import (
    FUNNEL,
    MARTS,
    RETENTION,
    RUN_TIME_KEY,
    Mart,
    RefreshMode,
    Run,
)
from ledgerloom.marts.retention import ACTIVE_USERS, RETENTION_KEYS, diff_retention
from ledgerloom.plans.layers import write_layers
from ledgerloom.storage.merge import upsert
from ledgerloom.storage.scratch import materialize_with_metrics
from ledgerloom.storage.tables import Warehouse


def refresh(
    warehouse: Warehouse,
    source: str,
    run_time: datetime,
    *,
    with_batches: bool = True,
    mode: RefreshMode = RefreshMode.HIGH_WATER,
    marts: tuple[Mart, ...] = MARTS,
) -> None:
    """Merge new data into the fact tables, then refresh the marts, creating any missing tables.

    Each table commits its progress metadata atomically with its data. A fact table records its
    input files; a mart records the run time, its fact table versions and its reference table files.
    Rerunning an interrupted call therefore processes only unfinished tables. A mart rejects a run
    older than the one it last committed.
    """
    ledger = StoredLedger(warehouse, source)
    context = Run(ledger, run_time, share_events=RETENTION in marts and FUNNEL in marts)
    reference_tables = {table.name: table for mart in marts for table in mart.lists}
    reference_files = {
        name: ledger.raw.files(table) for name, table in reference_tables.items()
    }

    def merge_fact(product: Product) -> None:
        loader = FactLoader(warehouse, product)
        loader.load(ledger.raw, run_time)
        if with_batches:
            loader.load_batches(ledger.raw)

    def merge_mart(mart: Mart) -> None:
        inputs = {
            fact.fact_name: warehouse.table(fact.table).version for fact in mart.reads
        }
        inputs |= {table.name: reference_files[table.name] for table in mart.lists}
        inputs |= {RUN_TIME_KEY: run_time.isoformat(), "mode": mode}
        # Always refresh if a reference table's files are unknown, since it may have changed.
        if None in inputs.values() or warehouse.table(mart.table).progress != inputs:
            mart.refresh(warehouse, context, mode, inputs)

    write_layers(warehouse.spark, merge_fact, merge_mart, marts)


def restate_retention(warehouse: Warehouse, context: Run) -> DataFrame:
    """Restate all stored retention cohorts in a single commit, and return the changed cells.

    Scheduled refreshes leave old cohorts unchanged, so this is how late-arriving and corrected
    events are backfilled.
    """
    table = warehouse.table(RETENTION.table)
    changes_df, metrics = materialize_with_metrics(
        diff_retention(table.read(), RETENTION.compute(context)), cells=F.count("*")
    )
    if metrics["cells"]:
        upserts_df = changes_df.filter("users_after > 0").select(
            *RETENTION_KEYS, F.col("users_after").alias(ACTIVE_USERS)
        )
        deletes_df = changes_df.filter("users_after = 0")
        upsert(
            table,
            with_load_timestamp(upserts_df, context.time, "loaded_at"),
            deleting=deletes_df,
        )
    return changes_df
