"""The five schema tests for staged trades and the trade fact table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.facts import TRADE_STATUSES
from ledgerloom.core.ledger import Ledger
from ledgerloom.core.products import TRADES
from ledgerloom.core.staging import stage_trades
from ledgerloom.operators.assertions import (
    accepted_values,
    not_null,
    relationships,
    unique,
)
from ledgerloom.sources.schemas import RAW_TRADES
from ledgerloom.storage.scratch import materialize_with_metrics


@dataclass(frozen=True)
class SchemaTest:
    """A single-column test with lazily evaluated input rows and failing rows."""

    name: str
    column: str
    rows: DataFrame
    assertion: Callable[..., DataFrame]
    arguments: Sequence[Any]

    @property
    def is_staged(self) -> bool:
        """Whether the test runs on staged rows rather than the fact table."""
        return self.name.startswith("stg_")

    @property
    def compares_rows(self) -> bool:
        """Whether the test compares rows with each other rather than checking each one alone."""
        return self.assertion is unique

    @cached_property
    def failing_rows(self) -> DataFrame:
        """The failures in the test's own input rows."""
        return self.failing(self.rows)

    def failing(self, df: DataFrame) -> DataFrame:
        """Apply the assertion to any DataFrame with the tested column and return the failures."""
        return self.assertion(df, self.column, *self.arguments)


class SchemaTestCounts(NamedTuple):
    """The input row count and failure count for one test."""

    rows: int
    failures: int


@dataclass(frozen=True)
class SchemaTestResults:
    """Row and failure counts for each test, with lazy access to the failing rows."""

    rows_tested: Mapping[str, int]
    failures: Mapping[str, int]
    tests: Sequence[SchemaTest]

    @property
    def failing_rows(self) -> dict[str, DataFrame]:
        """The failing rows, keyed by test name."""
        return {test.name: test.failing_rows for test in self.tests}

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return not any(self.failures.values())

    def __str__(self) -> str:
        failed = [f"{name} ({count})" for name, count in self.failures.items() if count]
        return (
            f"Schema tests failed: {', '.join(failed)}"
            if failed
            else "Schema tests passed"
        )


def build_schema_tests(ledger: Ledger, *trade_batches: DataFrame) -> list[SchemaTest]:
    """Build the tests for the trade fact and staged trades, adding ``trade_batches`` to staging."""
    raw_trades = reduce(
        DataFrame.unionByName, trade_batches, ledger.raw.read(RAW_TRADES)
    )
    staged = stage_trades(raw_trades)
    fact = ledger.facts(TRADES)
    test_specs = {
        "stg_trade_id_not_null": (not_null, staged, "trade_id"),
        "stg_trade_id_unique": (unique, staged, "trade_id"),
        "stg_status_accepted": (accepted_values, staged, "status", TRADE_STATUSES),
        "fact_trade_id_not_null": (not_null, fact, "trade_id"),
        "fact_user_id_known": (relationships, fact, "user_id", ledger.users, "user_id"),
    }
    return [
        SchemaTest(name, column, df, assertion, arguments)
        for name, (assertion, df, column, *arguments) in test_specs.items()
    ]


def run_schema_tests(
    ledger: Ledger,
    *trade_batches: DataFrame,
    known: Mapping[str, SchemaTestCounts] | None = None,
) -> SchemaTestResults:
    """Run every test without precomputed counts in ``known``, continuing past failing tests."""
    tests, counts = build_schema_tests(ledger, *trade_batches), dict(known or {})
    if pending_tests := [test for test in tests if test.name not in counts]:
        counts |= _count_failures(pending_tests)
    return SchemaTestResults(
        {test.name: counts[test.name].rows for test in tests},
        {test.name: counts[test.name].failures for test in tests},
        tests,
    )


def find_failing_values(ledger: Ledger) -> DataFrame:
    """Return the failing values for each test, with their row counts."""
    reports = []
    for test in build_schema_tests(ledger):
        row_count = (
            F.sum("row_count")
            if "row_count" in test.failing_rows.columns
            else F.count("*")
        )
        grouped_failures = test.failing_rows.groupBy(
            F.lit(test.name).alias("test_name"),
            F.lit(test.column).alias("column_name"),
            F.col(test.column).alias("failing_value"),
        )
        reports.append(grouped_failures.agg(row_count.alias("row_count")))
    return reduce(DataFrame.unionByName, reports)


def _count_failures(tests: Sequence[SchemaTest]) -> dict[str, SchemaTestCounts]:
    """Count rows and failures per test. Row-level tests share one aggregation pass per table."""
    row_counts, failure_dfs = {}, []
    for df in dict.fromkeys(test.rows for test in tests):
        table_tests = [test for test in tests if test.rows is df]
        value_counts, metrics = materialize_with_metrics(
            _count_value_combinations(df, table_tests), size=F.sum("row_count")
        )
        for test in table_tests:
            row_counts[test.name] = metrics["size"] or 0
            if test.compares_rows:
                failure_dfs.append(test.failing_rows.select(F.lit(test.name), F.lit(1)))
            else:
                failure_dfs.append(
                    test.failing(value_counts).select(F.lit(test.name), "row_count")
                )
    totals = (
        reduce(DataFrame.union, failure_dfs)
        .toDF("name", "failures")
        .groupBy("name")
        .sum("failures")
    )
    failures = dict(totals.collect())
    return {
        name: SchemaTestCounts(count, failures.get(name, 0))
        for name, count in row_counts.items()
    }


def _count_value_combinations(df: DataFrame, tests: Sequence[SchemaTest]) -> DataFrame:
    """Count rows per combination of tested values, grouping only by nullness for not-null tests."""
    group_cols = {}
    for test in tests:
        if test.assertion is not_null:
            group_cols.setdefault(test.column, F.when(F.isnotnull(test.column), True))
        elif not test.compares_rows:
            group_cols[test.column] = F.col(test.column)
    return (
        df.withColumns(group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("row_count"))
    )
