"""Tests for the DataFrame transformations shared by the corpus operators."""

from collections import Counter

from ledgerloom.llm import rows
from ledgerloom.operators.literals import create_literal_df
from tests.rows import collect_tuples


def test_repeat_rows_distributes_copies_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(rows, "FAN_OUT", 10)
    counts = {"crowd": 1003, "none": 0, "single": 1}
    counts_df = create_literal_df(spark, counts.items(), "name string, copies long")

    repeated_df = rows.repeat_rows(counts_df, "copies", "copy", key="name")

    actual = collect_tuples(
        repeated_df.selectExpr("name", "copy", "spark_partition_id() AS task")
    )
    assert [row[:2] for row in actual] == [
        (name, n) for name in counts for n in range(counts[name])
    ]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 300
