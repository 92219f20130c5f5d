"""Audit of the changes that each daily batch makes to a fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.core.products import Product
from ledgerloom.functions.numbers import sum_if
from ledgerloom.functions.times import utc_date


def audit_batches(
    product: Product, raw_df: DataFrame, batches_df: DataFrame, late_after_days: int = 1
) -> DataFrame:
    """Count the inserted, updated and ignored IDs and the late-arriving inserts in each batch.

    All batches are audited in one pass by comparing each ID's latest version in a batch with its
    latest version across the raw table and earlier batches. Only raw rows whose ID appears in a
    batch are compared.
    """
    id_col = product.id
    raw_df = raw_df.join(batches_df.select(id_col).distinct(), id_col, "left_semi")
    preceding_window = (
        Window.partitionBy(id_col)
        .orderBy(F.asc_nulls_first("batch_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    versions_df = (
        batches_df.unionByName(raw_df, allowMissingColumns=True)
        .groupBy(id_col, "batch_date")
        .agg(
            F.max(F.struct(*product.version_columns)).alias("offer"),
            F.count("*").alias("rows"),
        )
        .withColumn("held", F.max("offer").over(preceding_window))
        .filter("batch_date IS NOT NULL")
    )
    has_id = F.isnotnull(id_col)
    incoming_version = F.col("offer")
    existing_version = F.col("held")
    is_insert = has_id & existing_version.isNull()
    is_late = (
        F.date_diff("batch_date", utc_date(incoming_version[product.created]))
        > late_after_days
    )
    return versions_df.groupBy(F.lit(product.name).alias("product"), "batch_date").agg(
        F.sum("rows").alias("delivered_rows"),
        sum_if(~has_id, "rows").alias("null_id_rows"),
        F.count_if(is_insert).alias("inserted_ids"),
        F.count_if(has_id & (incoming_version > existing_version)).alias("updated_ids"),
        F.count_if(has_id & (incoming_version <= existing_version)).alias(
            "ignored_ids"
        ),
        F.count_if(is_insert & is_late).alias("late_ids"),
    )
