"""DataFrame size estimates, from the optimizer statistics that Spark uses to plan joins.

PySpark only prints these statistics (``explain("cost")``), so they are read from the JVM plan.
"""

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate size from the source files, scaled to the selected columns; huge if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows lie within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
