"""Jobs that run a full build, or an initial load and refresh of the warehouse or selected marts.

In each refresh job, the first run loads the latest version of every record in the raw tables, and
the second merges all batches. For a production warehouse, schedule the ``refresh`` command instead.
"""

import json
import logging
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.core.ledger import build_pre_and_post_batch_ledgers
from ledgerloom.defaults import REFRESH_TIME, RUN_TIME
from ledgerloom.marts import catalog
from ledgerloom.marts.catalog import Mart, Run
from ledgerloom.marts.concentration import PERIOD_COLUMNS
from ledgerloom.operators.literals import create_literal_df
from ledgerloom.parallel import run_concurrently
from ledgerloom.plans.build import build, get_row_counts
from ledgerloom.plans.erasure import ErasureResult, Erasure
from ledgerloom.plans.layers import LAYERS
from ledgerloom.plans.reconcile import VALUE_MARTS, reconcile
from ledgerloom.plans.refresh import refresh, restate_retention
from ledgerloom.plans.tested_loads import LOAD_TEST_OUTCOMES, load_and_test
from ledgerloom.storage.files import Folder
from ledgerloom.storage.tables import Warehouse

log = logging.getLogger(__name__)


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build and test all views, fact tables and marts, and return each table's row count."""
    warehouse = Warehouse(spark, target)
    test_results = build(warehouse, source, run_time)
    log.log(
        logging.INFO if test_results.passed else logging.WARNING, "%s", test_results
    )
    rows = [
        (name, LAYERS[name], count) for name, count in get_row_counts(warehouse).items()
    ]
    return create_literal_df(
        spark, rows, "table_name string, layer string, row_count bigint"
    )


def refresh_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = RUN_TIME,
    run_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Load and then refresh all fact tables and marts, and return row counts before and after.

    The refresh stops after writing the fact tables and then restarts, simulating outage recovery.
    The job itself is idempotent and can be rerun after an interruption at any point.
    """
    warehouse = Warehouse(spark, target)
    initial_counts = _ensure_initial_load(warehouse, source, load_time)
    refresh(warehouse, source, run_time, marts=())
    refresh(warehouse, source, run_time)
    rows = [
        (name, initial_counts[name], count)
        for name, count in get_row_counts(warehouse).items()
    ]
    return create_literal_df(
        spark, rows, "table_name string, rows_before bigint, rows_after bigint"
    )


def user_trx_summary_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load and then refresh the four user summaries, and return their union."""
    contexts = _create_run_contexts(spark, source, RUN_TIME, REFRESH_TIME)
    mart_dfs = _merge_runs(
        Warehouse(spark, target), contexts, *catalog.USER_SUMMARIES.values()
    )
    return reduce(DataFrame.unionByName, mart_dfs)


def token_concentration_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = RUN_TIME,
    run_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Load and then refresh the three concentration marts, and return their union."""
    marts = catalog.TOKEN_CONCENTRATIONS
    contexts = _create_run_contexts(spark, source, load_time, run_time)
    mart_dfs = _merge_runs(Warehouse(spark, target), contexts, *marts.values())
    labeled_dfs = [
        df.select(
            F.lit(period.value).alias("period_type"),
            F.col(PERIOD_COLUMNS[period]).cast("string").alias("period_id"),
            *df.drop(PERIOD_COLUMNS[period]).columns,
        )
        for period, df in zip(marts, mart_dfs, strict=True)
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def user_retention_high_water(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = RUN_TIME,
    run_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Load the retention mart, then refresh only cohorts on or after its latest cohort date."""
    contexts = _create_run_contexts(spark, source, load_time, run_time)
    return _merge_runs(Warehouse(spark, target), contexts, catalog.RETENTION)[0]


def cross_product_funnel_high_water(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = RUN_TIME,
    run_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Load the funnel mart, then refresh only cohorts on or after its latest cohort date."""
    contexts = _create_run_contexts(spark, source, load_time, run_time)
    return _merge_runs(Warehouse(spark, target), contexts, catalog.FUNNEL)[0]


def data_quality_high_water(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = RUN_TIME,
    run_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Load the data quality report, then refresh it from its latest snapshot date onward."""
    contexts = _create_run_contexts(spark, source, load_time, run_time)
    return _merge_runs(Warehouse(spark, target), contexts, catalog.QUALITY)[0]


def user_retention_restated(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = RUN_TIME,
    run_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Restate all retention cohorts with the batches applied, and return the changed cells.

    If the mart does not exist yet, it is first loaded without the batches.
    """
    warehouse = Warehouse(spark, target)
    initial_context, refresh_context = _create_run_contexts(
        spark, source, load_time, run_time
    )
    if not warehouse.table(catalog.RETENTION.table).exists():
        catalog.RETENTION.build(warehouse, initial_context)
    return restate_retention(warehouse, refresh_context)


def mart_reconciliation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = RUN_TIME,
    run_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Reconcile stored mart totals against the trade fact table for each period.

    If any of the marts is missing, an initial load and a refresh are run first.
    """
    warehouse = Warehouse(spark, target)
    marts = tuple(mart for mart, *_ in VALUE_MARTS)
    if not all(warehouse.table(mart.table).exists() for mart in marts):
        refresh(warehouse, source, load_time, with_batches=False, marts=marts)
        refresh(warehouse, source, run_time, marts=marts)
    return reconcile(warehouse)


def scheduled_load_tests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge each batch of trades, run the schema tests after each, and return all test results.

    The final result is logged; the ``load`` command converts it to an exit code.
    """
    warehouse = Warehouse(spark, target)
    test_results = load_and_test(warehouse, source, load_time)
    log.log(
        logging.INFO if test_results.passed else logging.WARNING, "%s", test_results
    )
    return warehouse.read(LOAD_TEST_OUTCOMES.name)


def user_erasure(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Erase departed users from the fact tables and user summaries, and return per-table counts.

    Missing tables are built first. Superseded folders written by other runs are logged, not
    deleted; the ``erase`` command fails while any remain.
    """
    erasure = Erasure(Warehouse(spark, target), source)
    erasure.store_absent(run_time)
    results = erasure.erase()
    for path in erasure.leftovers():
        log.warning(
            "Remove %s, which is replaced but may still name departed users", path
        )
    counts_schema = ", ".join(f"{name} bigint" for name in ErasureResult._fields[1:])
    return create_literal_df(spark, results, f"table_name string, {counts_schema}")


def _ensure_initial_load(
    warehouse: Warehouse, source: str, load_time: datetime
) -> dict[str, int]:
    """Run the initial load unless its row counts are already recorded, and return those counts."""
    loads_folder = Folder(warehouse.spark, f"{warehouse.root}/_loads")
    filename = f"{load_time.astimezone(UTC):%Y%m%dT%H%M%S%f}.json"
    if filename not in loads_folder.names():
        refresh(warehouse, source, load_time, with_batches=False)
        loads_folder.publish_text(filename, json.dumps(get_row_counts(warehouse)))
    return json.loads(loads_folder.read_text(filename))


def _create_run_contexts(
    spark: SparkSession, source: str, load_time: datetime, run_time: datetime
) -> tuple[Run, Run]:
    pre_batch_ledger, post_batch_ledger = build_pre_and_post_batch_ledgers(
        spark, source
    )
    return Run(pre_batch_ledger, load_time), Run(post_batch_ledger, run_time)


def _merge_runs(
    warehouse: Warehouse, contexts: Iterable[Run], *marts: Mart
) -> list[DataFrame]:
    """Apply each run to the marts, skipping any already past it, and return their final contents."""
    for context in contexts:
        pending_marts = [
            mart for mart in marts if not mart.is_past(warehouse, context.time)
        ]
        run_concurrently(
            warehouse.spark,
            *[partial(mart.refresh, warehouse, context) for mart in pending_marts],
        )
    return [warehouse.read(mart.table.name) for mart in marts]
