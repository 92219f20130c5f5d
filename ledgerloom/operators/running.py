"""Running aggregates and as-of joins that handle skew by partitioning each key into time bins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.times import MICROS_PER_HOUR
from ledgerloom.operators.joins import join_lookup
from ledgerloom.storage.scratch import materialize

BIN_WIDTH_MICROS = MICROS_PER_HOUR // 4


def compute_running_aggregate(
    points: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    among_equals: Mapping[str, Column] | None = None,
    slot_width: int = BIN_WIDTH_MICROS,
) -> DataFrame:
    """Compute running aggregates per key, up to and including each requested position.

    ``points`` must contain the keys, an integer ``position``, a boolean ``wanted`` that flags the
    positions to return, and the columns named in ``aggregates``. Each aggregate must support
    re-aggregating its partial results, as sum and max do; ``among_equals`` overrides it for points
    tied on position. The result contains the keys, ``position`` and the aggregates.

    A window partitioned only by key would send a hot key to a single task. Instead, points are
    pre-aggregated by position and split into bins of ``slot_width`` positions. One window runs over
    each key's bin totals, and another runs within each bin, seeded with the total of earlier bins.
    """

    def aggregate_by(
        df: DataFrame, group_col: str, overrides: Mapping[str, Column]
    ) -> DataFrame:
        # This column order gives both windows the same pre-aggregation, so Spark computes it once.
        agg_exprs = {"wanted": F.max("wanted"), **aggregates, **overrides}
        return df.groupBy(*keys, group_col).agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )

    def build_running_exprs(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: expr.over(frame) for name, expr in aggregates.items()}

    bin_id = F.expr(f"position DIV {slot_width}")
    binned_df = aggregate_by(points, "position", among_equals or {}).withColumn(
        "slot", bin_id
    )
    seed_df = (
        aggregate_by(binned_df, "slot", {})
        .withColumns(build_running_exprs(Window.partitionBy(*keys).orderBy("slot"), -1))
        .filter("wanted")
        .dropna(how="all", subset=list(aggregates))
    )
    # Seed rows have a null position, so they sort first within their bin.
    bin_window = Window.partitionBy(*keys, "slot").orderBy(
        F.asc_nulls_first("position")
    )
    return (
        binned_df.unionByName(seed_df.drop("wanted"), allowMissingColumns=True)
        .withColumns(build_running_exprs(bin_window, Window.currentRow))
        .filter("wanted")
        .select(*keys, "position", *aggregates)
    )


def compute_running_sum(
    points: DataFrame, keys: Sequence[str], slot_width: int = BIN_WIDTH_MICROS
) -> DataFrame:
    """Compute a running sum of the ``value`` column using :func:`compute_running_aggregate`."""
    return compute_running_aggregate(
        points, keys, {"value": F.sum("value")}, slot_width=slot_width
    )


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key. Each key runs in a single task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )


def with_preceding_in_slots(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Compute :func:`with_preceding`, partitioning by key and ``slot`` to reduce skew.

    ``slot`` must be non-decreasing in the sort order, and the ``order`` columns must not be null.
    Each aggregate must overwrite its input column and support re-aggregating its partial results,
    as sum and max do.
    """
    rows = materialize(rows)
    bin_totals_df = rows.groupBy(*keys, "slot").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    seed_df = with_preceding(bin_totals_df, keys, ["slot"], aggregates)
    # Seed rows have nulls in the ordering columns, so they sort first within their bin.
    combined_df = rows.unionByName(seed_df, allowMissingColumns=True)
    return with_preceding(combined_df, [*keys, "slot"], order, aggregates).filter(
        F.isnotnull(order[0])
    )


def join_as_of(
    rows: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    candidate_time_col: str,
    *,
    carry: str | None = None,
    forward: bool = False,
    strict: bool = False,
    within_micros: int | None = None,
    how: str = "left",
) -> DataFrame:
    """Join each row to the latest candidate with the same key at or before the row's timestamp.

    Adds the candidate's timestamp and its ``carry`` column. ``forward`` matches the earliest
    candidate at or after the timestamp instead, ``strict`` excludes exact timestamp matches, and
    ``within_micros`` sets the tolerance. Ties resolve to the largest ``carry`` in a backward join
    and the smallest in a forward join. Null keys and timestamps never match. Row-candidate pairs
    are never enumerated, but both inputs may be scanned several times.
    """
    direction = -1 if forward else 1
    carry_cols = [carry] if carry else []
    candidate_position = F.unix_micros(candidate_time_col) * direction
    candidate_points_df = candidates_df.dropna(
        subset=[*keys, candidate_time_col]
    ).select(
        *keys,
        (candidate_position + int(strict)).alias("position"),
        F.lit(False).alias("wanted"),
        candidate_position.alias("found"),
        *carry_cols,
    )
    query_points_df = rows.dropna(subset=[*keys, row_time_col]).select(
        *keys,
        (F.unix_micros(row_time_col) * direction).alias("position"),
        F.lit(True).alias("wanted"),
    )
    points = candidate_points_df.unionByName(query_points_df, allowMissingColumns=True)
    nearest_df = compute_running_aggregate(
        (
            points
            if within_micros is None
            else _prefilter_by_tolerance(points, keys, within_micros)
        ),
        keys,
        {
            "found": F.max("found"),
            **{name: F.max_by(name, "found") for name in carry_cols},
        },
        among_equals={
            name: F.min(name) if forward else F.max(name) for name in carry_cols
        },
    )
    distance = F.col("position") - F.col("found")
    is_match = (
        distance.isNotNull() if within_micros is None else distance <= within_micros
    )
    matches_df = nearest_df.filter(is_match).select(
        *keys,
        F.timestamp_micros(F.col("position") * direction).alias(row_time_col),
        F.timestamp_micros(F.col("found") * direction).alias(candidate_time_col),
        *carry_cols,
    )
    return join_lookup(rows, matches_df, [*keys, row_time_col], how)


def _prefilter_by_tolerance(
    points: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Keep only points that could have a match within ``tolerance``, usually a small fraction.

    Time is split into bins of width ``tolerance``; a candidate can match in its own bin or the
    next. Hashing the key and bin is safe because a collision only retains a few extra points.
    """
    current_bin, next_bin = (
        F.xxhash64(*keys, F.expr(f"position DIV {max(tolerance, 1)} + {offset}"))
        for offset in (0, 1)
    )
    bins = F.when(F.col("wanted"), F.array(current_bin)).otherwise(
        F.array(current_bin, next_bin)
    )
    binned_df = points.withColumn("stretch", F.explode(bins))
    bin_flags_df = binned_df.groupBy("stretch").agg(
        F.expr("any(wanted) AND any(NOT wanted)").alias("mixed")
    )
    return join_lookup(
        binned_df, bin_flags_df.filter("mixed"), ["stretch"], "left_semi"
    ).drop("stretch")
