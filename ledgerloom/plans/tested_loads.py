"""Batch-by-batch loading of trades, with schema test results recorded after each load."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.core.ledger import StoredLedger
from ledgerloom.core.loading import FactLoader, get_batch_dates
from ledgerloom.core.products import TRADES
from ledgerloom.operators.literals import create_literal_df
from ledgerloom.parallel import run_concurrently
from ledgerloom.quality.schema_tests import SchemaTestResults, run_schema_tests
from ledgerloom.quality.staged_loads import StagedLoadResults
from ledgerloom.storage.merge import upsert
from ledgerloom.storage.tables import TableSpec, Warehouse

LOAD_TEST_OUTCOMES = TableSpec("load_test_outcomes", ("load_number", "test_name"))

_TESTED_LOADS_KEY = "tested_loads"


def load_and_test(
    warehouse: Warehouse, source: str, load_time: datetime
) -> SchemaTestResults:
    """Merge and test every pending load, and return the test results of the last one.

    Load 0 is the raw table, followed by one load per batch date. Test failures do not block loads.
    Rows that fail after the last load are written to a ``failed_<test>`` table for each test.

    A load is complete once its test results are stored; until then, a restart repeats its merge,
    which is idempotent. The last load is rerun on every call, so late-arriving rows for a completed
    date are also merged and tested, while earlier results are unchanged. A new date between two
    completed dates is rejected because it would renumber the loads.
    """
    ledger = StoredLedger(warehouse, source)
    loader = FactLoader(warehouse, TRADES)
    results_table = warehouse.table(LOAD_TEST_OUTCOMES)
    batches_df = ledger.raw.read(TRADES.batches)
    batch_dates = [None, *get_batch_dates(batches_df)]
    labels = [batch_date and batch_date.isoformat() for batch_date in batch_dates]
    tested_labels = results_table.progress.get(_TESTED_LOADS_KEY, [])
    if tested_labels != labels[: len(tested_labels)]:
        raise ValueError(
            f"The batch dates no longer begin with those tested in {results_table.path}"
        )

    last_load = len(batch_dates) - 1
    first_load = min(len(tested_labels), last_load)
    loader.load(ledger.raw, load_time, loader.awaited_batches(ledger.raw))
    unprocessed = ledger.raw.unseen(TRADES.batches, loader.table.progress)
    if first_load < last_load and not unprocessed.is_new:
        raise ValueError(
            f"{loader.table.path} already holds batches that were never tested"
        )
    staged_results = StagedLoadResults(ledger, batches_df, batch_dates[first_load:])
    for load_number, batch_date in enumerate(batch_dates[first_load:], first_load):
        within_cutoff = F.col("batch_date") <= F.lit(batch_date)
        if batch_date and unprocessed.is_new:
            batch_filter = (
                within_cutoff
                if load_number == first_load
                else F.col("batch_date") == batch_date
            )
            if load_number == last_load:
                loader.merge_batches(
                    unprocessed.rows.filter(batch_filter), unprocessed.files
                )
            else:
                loader.merge_batches(
                    unprocessed.rows.filter(batch_filter),
                    awaited=unprocessed.rows.filter(~within_cutoff),
                )
        test_results = run_schema_tests(
            ledger,
            batches_df.filter(within_cutoff).drop("batch_date"),
            known=staged_results.counts[batch_date],
        )
        if load_number == last_load:
            _store_failing_rows(
                warehouse, test_results.failing_rows | staged_results.failing_rows
            )
        report_df = _build_load_report(
            warehouse.spark, load_number, batch_date, test_results
        )
        upsert(
            results_table,
            report_df,
            progress={_TESTED_LOADS_KEY: labels[: load_number + 1]},
        )
    return test_results


def _store_failing_rows(
    warehouse: Warehouse, failing_rows: dict[str, DataFrame]
) -> None:
    writes = [
        partial(warehouse.store, TableSpec(f"failed_{test_name}"), df)
        for test_name, df in failing_rows.items()
    ]
    run_concurrently(warehouse.spark, *writes)


def _build_load_report(
    spark: SparkSession,
    load_number: int,
    batch_date: date | None,
    results: SchemaTestResults,
) -> DataFrame:
    rows = [
        (name, results.rows_tested[name], count)
        for name, count in results.failures.items()
    ]
    counts_df = create_literal_df(
        spark, rows, "test_name string, rows_tested bigint, failures bigint"
    )
    return counts_df.select(
        F.lit(load_number).alias("load_number"),
        F.lit(batch_date).cast("date").alias("batch_date"),
        "*",
        (F.col("failures") == 0).alias("passed"),
    )
