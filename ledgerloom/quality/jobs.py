"""Jobs that test, validate, profile and audit the raw data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.core.ledger import LatestLedger, Ledger, Source
from ledgerloom.core.products import PRODUCTS
from ledgerloom.operators.literals import create_literal_df
from ledgerloom.quality import (
    backlog,
    deliveries,
    drift,
    integrity,
    settlement,
    validation,
)
from ledgerloom.quality.schema_tests import find_failing_values, run_schema_tests
from ledgerloom.sources.raw import RawSource
from ledgerloom.sources.schemas import BASE_TABLES, RAW_TRADES
from ledgerloom.storage.tables import Warehouse

log = logging.getLogger(__name__)


def schema_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Run the five schema tests on trades and report the failure count for each.

    The overall result is logged. ``run_schema_tests`` returns it, and the ``test`` command converts
    it to an exit code.
    """
    results = run_schema_tests(Ledger.open(spark, source))
    log.log(logging.INFO if results.passed else logging.WARNING, "%s", results)
    report = create_literal_df(
        spark, results.failures.items(), "test_name string, failures bigint"
    )
    return report.withColumn("passed", F.col("failures") == 0)


def schema_test_failures(spark: SparkSession, source: Source) -> DataFrame:
    """List the values that fail each schema test so that data owners can correct them."""
    return find_failing_values(Ledger.open(spark, source))


def trade_row_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write clean and quarantined trades; return the quarantined rows with all failure reasons."""
    ledger = Ledger(spark, source)
    warehouse = Warehouse(spark, target)
    raw_trades = ledger.raw.read(RAW_TRADES)
    return validation.split_trades(warehouse, raw_trades, ledger.users, ledger.tokens)


def duplicate_trade_ids(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate trade ids, classified as exact copies, successive versions or conflicts."""
    return integrity.duplicate_trade_ids(RawSource(spark, source).read(RAW_TRADES))


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find user and token ids in trades and transfers that are missing from the dimensions."""
    ledger = Ledger.open(spark, source)
    return integrity.orphan_references(
        ledger.trades, ledger.transfers, ledger.users, ledger.tokens
    )


def raw_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count null, distinct and duplicate values in every column of the four raw tables."""
    raw = RawSource(spark, source)
    return integrity.profile_columns(
        {table.name: raw.read(table) for table in BASE_TABLES}
    )


def batch_change_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the inserted, updated, unchanged and late-arriving ids in each daily batch."""
    raw = RawSource(spark, source)
    trade_audit, transfer_audit = (
        deliveries.audit_batches(
            product, raw.read(product.raw), raw.read(product.batches)
        )
        for product in PRODUCTS
    )
    return trade_audit.unionByName(transfer_audit)


def unfilled_trades_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate unfilled trades by date and status, flagging statuses that are not accepted."""
    return settlement.aggregate_unfilled_by_status(Ledger.open(spark, source).trades)


def unfilled_rate_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Flag days whose unfilled trade rate is more than twice that of the preceding four weeks."""
    return settlement.detect_unfilled_spikes(Ledger.open(spark, source).trades)


def trade_value_drift(
    spark: SparkSession, source: Source, limit: float = 0.25
) -> DataFrame:
    """Flag tokens whose trade values have drifted from the previous month."""
    return drift.compute_value_drift(Ledger.open(spark, source).trades, limit)


def pending_backlog(
    spark: SparkSession, source: str, overdue_days: int = 7
) -> DataFrame:
    """Count pending and overdue trades and transfers at the end of each day."""
    raw, backlogs = RawSource(spark, source), []
    for product in PRODUCTS:
        raw_records = raw.read(product.raw).unionByName(
            raw.read(product.batches).drop("batch_date")
        )
        backlogs.append(
            backlog.compute_pending_backlog(product, raw_records, overdue_days)
        )
    return DataFrame.unionByName(*backlogs)


def settlement_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact daily settlement latency percentiles for trades and transfers."""
    ledger = LatestLedger.open(spark, source)
    return settlement.compute_latency_percentiles(ledger.trades, ledger.transfers)
