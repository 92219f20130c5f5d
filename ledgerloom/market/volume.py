"""Trade volume for risk metrics: trades of any status with an event date and a positive value.

Excluding zero and negative values keeps every share between zero and one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.facts import with_event_date
from ledgerloom.functions.numbers import positive_or_null
from ledgerloom.functions.periods import Period


def aggregate_trade_volume(trades: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``volume_usd`` and ``trade_rows`` by ``keys``.

    The keys may include the derived ``date`` and ``month`` columns.
    """
    positive_value = positive_or_null(F.col("trade_value_usd"))
    # Filter nulls after the aggregation so that Spark parses each number only once.
    return (
        with_event_date(trades)
        .withColumn("month", Period.MONTHLY.start(F.col("date")))
        .groupBy(*keys)
        .agg(
            F.sum(positive_value).alias("volume_usd"),
            F.count(positive_value).alias("trade_rows"),
        )
        .filter("volume_usd IS NOT NULL")
    )
