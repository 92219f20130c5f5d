"""Jobs that ingest data from other formats into the raw schemas."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.raw import RawSource
from ledgerloom.sources.schemas import TRADE_LINES
from ledgerloom.sources.trade_csv import ingest_lines
from ledgerloom.storage.tables import Warehouse


def ingest_trade_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load CSV trade exports into the raw trade schema, quarantining invalid lines."""
    return ingest_lines(
        Warehouse(spark, target), RawSource(spark, source).read(TRADE_LINES)
    )
