"""SparkSession factory with the recommended configuration for these jobs.

These settings do not affect results: every job returns the same rows in any session or time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and incremental merges reuse more generated classes than the default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the legacy INT96 default, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let tasks that write only a few partitions keep a writer open for each instead of sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # The streams accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` extending or overriding the defaults."""
    builder = SparkSession.builder.appName("ledgerloom")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()
