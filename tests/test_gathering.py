"""Tests for aggregating rows by key in a single shuffle without task skew from hot keys."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.gathering import combine_and_repartition
from tests.rows import collect_tuples


@pytest.mark.parametrize("hot_key", [-1, None])
def test_hot_key_rows_are_pre_aggregated_before_shuffle(strained_spark, hot_key):
    key = F.when(F.col("id") < 10, F.col("id") % 5).otherwise(hot_key)
    skewed_df = strained_spark.range(3000).select(
        key.alias("key"), F.lit(1).alias("total")
    )
    combiner_inputs = []

    def sum_by_key(df):
        combiner_inputs.append(df)
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    totals_df = combine_and_repartition(skewed_df, "key", sum_by_key, partitions=5)

    assert dict(collect_tuples(totals_df)) == dict.fromkeys(range(5), 2) | {
        hot_key: 2990
    }
    assert totals_df.rdd.getNumPartitions() == 5
    assert combiner_inputs[-1].count() == 11
