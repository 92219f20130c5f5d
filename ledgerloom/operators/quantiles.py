"""Exact quantiles for groups that are too large to sort or hold in memory in one task.

A per-group histogram locates the narrow value range containing each target rank. Ranges with too
many rows are subdivided, and only the distinct values in the final ranges are sorted. Every pass
aggregates map-side, so raw rows are never shuffled, and the histogram size is bounded by the range
of a double regardless of group size.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import SkewedJoinInput
from ledgerloom.storage.scratch import materialize_with_metrics

BINS_PER_DOUBLING = 32
BINS_PER_RANGE = 4_096
MAX_ROWS_TO_SORT = 500_000


def compute_exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float]
) -> DataFrame:
    """Return one row per group and quantile q in (0, 1], at ascending rank ``ceil(q * n)``.

    Besides the keys, the columns are ``quantile``, ``group_rows`` (n, the number of non-null
    values), ``rank``, the ``value`` at that rank, and ``sum_through``, the sum of the values up to
    and including that rank. Values must be finite. Null keys form groups, and without keys all
    rows are one group. ``rows`` is read at least twice.
    """
    group_key = F.struct(*keys) if keys else F.lit(0)
    values = rows.select(group_key.alias("group"), F.col(value).alias("value"))
    values = values.withColumn("cell", _log_bin_index(F.col("value")))

    histogram = (
        values.groupBy("group", "cell").agg(*_bin_agg_exprs()).filter("cell_rows > 0")
    )
    ranges = _filter_bins_with_ranks(
        _add_cumulative_totals(
            histogram.withColumns({"rows_below": F.lit(0), "sum_below": F.lit(0.0)})
        )
        .withColumn("group_rows", F.sum("cell_rows").over(Window.partitionBy("group")))
        .withColumn("ranks", _compute_target_ranks(quantiles))
    )
    binned_values = SkewedJoinInput(values, ["group", "cell"])
    while True:
        needs_split = (F.col("cell_rows") > MAX_ROWS_TO_SORT) & (
            F.col("low") < F.col("high")
        )
        ranges, metrics = materialize_with_metrics(
            ranges, crowded=F.count_if(needs_split)
        )
        if not metrics["crowded"]:
            break
        fraction = F.expr("try_divide(value - low, high - low)")
        ranges = _refine_ranges(
            binned_values, ranges, F.floor(fraction * BINS_PER_RANGE)
        )

    ranked_values = _refine_ranges(binned_values, ranges, F.col("value")).select(
        "*", F.inline("ranks")
    )
    return ranked_values.select(
        *[F.col("group")[key].alias(key) for key in keys],
        "quantile",
        "group_rows",
        "rank",
        F.col("low").alias("value"),
        F.expr("sum_below + (rank - rows_below) * double(low)").alias("sum_through"),
    )


def compute_exact_quantile(
    rows: DataFrame, keys: Sequence[str], value: str, quantile: float, name: str
) -> DataFrame:
    """Return each group's keys and its value at ``quantile``, aliased as ``name``."""
    return compute_exact_quantiles(rows, keys, value, [quantile]).select(
        *keys, F.col("value").alias(name)
    )


def _log_bin_index(value: Column) -> Column:
    """Return a signed log-scale bin index. The offset covers the smallest double, 2 ** -1074."""
    magnitude = F.floor((F.log2(F.abs(value)) + 1_100) * BINS_PER_DOUBLING)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _bin_agg_exprs() -> list[Column]:
    return [
        F.count("value").alias("cell_rows"),
        F.sum(F.col("value").cast("double")).alias("cell_sum"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _compute_target_ranks(quantiles: Sequence[float]) -> Column:
    """Pair each quantile with its rank. Uses integer arithmetic, as 0.07 * 100 > 7 in doubles."""
    ranks = []
    for quantile in quantiles:
        if not 0 < quantile <= 1:
            raise ValueError(f"A quantile must lie in (0, 1], not at {quantile}")
        numerator, denominator = (
            Fraction(str(quantile)).limit_denominator(10**6).as_integer_ratio()
        )
        rank = f"greatest(1, (group_rows * {numerator} + {denominator - 1}) DIV {denominator})"
        ranks.append(f"struct({float(quantile)}D AS quantile, {rank} AS rank)")
    return F.expr(f"array({', '.join(ranks)})")


def _filter_bins_with_ranks(cells: DataFrame) -> DataFrame:
    """Filter each bin's ``ranks`` to those it contains, and drop bins that contain none."""
    ranks_in_bin = F.expr(
        "filter(ranks, it -> it.rank - rows_below BETWEEN 1 AND cell_rows)"
    )
    return cells.withColumn("ranks", ranks_in_bin).filter("size(ranks) > 0")


def _add_cumulative_totals(cells: DataFrame, *within: str) -> DataFrame:
    """Add the totals of all preceding bins to each bin's ``rows_below`` and ``sum_below``."""
    preceding_bins = (
        Window.partitionBy("group", *within)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return cells.withColumns(
        {
            total_column: F.col(total_column)
            + F.coalesce(F.sum(bin_column).over(preceding_bins), F.lit(0))
            for total_column, bin_column in (
                ("rows_below", "cell_rows"),
                ("sum_below", "cell_sum"),
            )
        }
    )


def _refine_ranges(
    values: SkewedJoinInput, ranges: DataFrame, bin_expr: Column
) -> DataFrame:
    """Split each range into sub-bins by ``bin_expr`` and keep those containing a target rank."""
    group_columns = ["group", "cell", "group_rows", "ranks", "rows_below", "sum_below"]
    values_in_range = values.join(ranges).filter("value BETWEEN low AND high")
    sub_bins = (
        values_in_range.groupBy(*group_columns, bin_expr.alias("part"))
        .agg(*_bin_agg_exprs())
        .drop("part")
    )
    return _filter_bins_with_ranks(_add_cumulative_totals(sub_bins, "rows_below"))
