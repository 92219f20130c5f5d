"""Full build of the warehouse from the four raw tables."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.core.facts import with_load_timestamp
from ledgerloom.core.ledger import StoredLedger
from ledgerloom.core.products import Product
from ledgerloom.core.staging import STAGING_VIEWS, register_view
from ledgerloom.marts.catalog import Run
from ledgerloom.parallel import run_concurrently
from ledgerloom.plans.layers import LAYERS, write_layers
from ledgerloom.quality.schema_tests import SchemaTestResults, run_schema_tests
from ledgerloom.storage.tables import Warehouse


def build(warehouse: Warehouse, source: str, run_time: datetime) -> SchemaTestResults:
    """Register the staging views, write both fact tables, build all marts and run the schema tests.

    Nothing is written unless all raw tables match their schemas. Schema test failures are returned,
    not raised. The fact tables are full loads and retain all record versions and duplicates.
    """
    ledger = StoredLedger(warehouse, source)
    run_concurrently(
        warehouse.spark, *[partial(register_view, ledger.raw, v) for v in STAGING_VIEWS]
    )

    def write_fact(product: Product) -> None:
        fact_df = product.facts(ledger.raw.read(product.raw))
        warehouse.table(product.table).overwrite(with_load_timestamp(fact_df, run_time))

    context = Run(ledger, run_time)
    write_layers(
        warehouse.spark, write_fact, lambda mart: mart.build(warehouse, context)
    )
    return run_schema_tests(ledger)


def get_row_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return the row count of each fact table and mart, read from its stored files."""
    pushdown_warehouse = Warehouse(
        _create_count_pushdown_session(warehouse.spark), warehouse.root
    )
    count_dfs = [
        pushdown_warehouse.read(name).select(F.lit(name), F.count("*"))
        for name in LAYERS
    ]
    # Empty files report no count, so an empty table's count is null.
    return {
        name: count or 0 for name, count in reduce(DataFrame.union, count_dfs).collect()
    }


def _create_count_pushdown_session(spark: SparkSession) -> SparkSession:
    """Clone the session with aggregate pushdown, so counts use Parquet footers instead of scans."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session
