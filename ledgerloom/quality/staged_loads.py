"""Staging schema tests for a series of loads, at roughly the cost of testing only the last one.

Staged trades are append-only, so the counts for an earlier load equal the final counts minus the
deltas from subsequent batches. Those deltas can be computed from the batches themselves.
"""

from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.core.ledger import Ledger
from ledgerloom.core.staging import stage_trades
from ledgerloom.parallel import run_concurrently
from ledgerloom.quality.schema_tests import (
    SchemaTestCounts,
    SchemaTest,
    build_schema_tests,
)
from ledgerloom.storage.scratch import materialize

_ROW_COUNT_KEY = "rows"


class StagedLoadResults:
    """Staging test results: ``counts`` after each load and ``failing_rows`` after the final load.

    ``days`` lists successive batch dates in ascending order; None represents the initial load.
    """

    def __init__(self, ledger: Ledger, batches: DataFrame, days: Sequence[date | None]):
        loaded_batches = batches.filter(F.col("batch_date") <= F.lit(days[-1])).drop(
            "batch_date"
        )
        tests = {
            test.name: test
            for test in build_schema_tests(ledger, loaded_batches)
            if test.is_staged
        }
        tasks = [partial(materialize, test.failing_rows) for test in tests.values()]
        self.failing_rows = dict(
            zip(tests, run_concurrently(ledger.raw.spark, *tasks), strict=True)
        )

        (staged,) = {test.rows for test in tests.values()}
        staged_batches = stage_trades(
            batches.filter(F.col("batch_date").isin(*days[1:]))
        )
        new_failures = {
            name: self._new_failures(test, staged_batches)
            for name, test in tests.items()
        }
        deltas = _sizes({_ROW_COUNT_KEY: staged_batches, **new_failures}, "batch_date")
        totals = Counter(dict(_sizes({_ROW_COUNT_KEY: staged, **self.failing_rows})))

        self.counts: dict[date | None, dict[str, SchemaTestCounts]] = {}
        for day in reversed(days):
            self.counts[day] = {
                name: SchemaTestCounts(totals[_ROW_COUNT_KEY], totals[name])
                for name in tests
            }
            totals.subtract(
                {name: count for name, batch_date, count in deltas if batch_date == day}
            )

    def _new_failures(self, test: SchemaTest, staged_batches: DataFrame) -> DataFrame:
        """Return one row per failure introduced by ``staged_batches``, with its batch date."""
        if not test.compares_rows:
            return test.failing(staged_batches)
        # A duplicate value counts as one failure, on the batch date of its second occurrence.
        latest_first = Window.partitionBy(test.column).orderBy(F.desc("batch_date"))
        return (
            staged_batches.groupBy(test.column, "batch_date")
            .agg(F.count("*").alias("added"))
            .join(self.failing_rows[test.name], test.column)
            .withColumn(
                "earlier", F.col("row_count") - F.sum("added").over(latest_first)
            )
            .filter("earlier < 2 AND earlier + added >= 2")
        )


def _sizes(tables: dict[str, DataFrame], *group_keys: str) -> list[tuple]:
    """Collect row counts by table name and ``group_keys``, omitting empty groups."""
    tagged_dfs = [
        df.select(F.lit(name).alias("name"), *group_keys) for name, df in tables.items()
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("name", *group_keys)
        .count()
        .collect()
    )
