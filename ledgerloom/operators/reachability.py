"""Earliest-arrival reachability in a temporal graph, where paths must move forward in time."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import SkewedJoinInput, join_lookup
from ledgerloom.operators.running import join_as_of
from ledgerloom.storage.scratch import materialize, materialize_with_metrics, release

PASSES_BEFORE_SHORTCUTS = 12


def compute_earliest_arrivals(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from the seeds, with its earliest ``arrival``.

    ``edges`` has ``source``, ``target`` and the timestamp ``at``, and is read once per iteration.
    ``seeds`` has ``node`` and ``arrival``. An edge can be traversed only if its timestamp is
    strictly after the arrival at its source.

    Each iteration expands only the frontier: the nodes whose arrival just improved. Slow
    convergence indicates long chains, so shortcut edges of doubling length are then added (pointer
    jumping), and a chain of n edges takes about log n further iterations.
    """
    direct_edges = edges.selectExpr(
        "source", "at AS departs", "target", "at AS arrives"
    )
    routes = SkewedJoinInput(direct_edges, ["source"])
    arrivals, improved_count = _merge_arrivals(
        seeds.selectExpr("node", "arrival", "true AS is_new")
    )
    shortcuts = None
    for iteration in count(1):
        if not improved_count:
            break
        if iteration > PASSES_BEFORE_SHORTCUTS:
            shortcuts = _double_shortcuts(
                shortcuts or _build_single_hop_shortcuts(edges, arrivals)
            )
            routes = SkewedJoinInput(
                routes.rows.unionByName(shortcuts.drop("onward")), ["source"]
            )
        frontier = arrivals.filter("is_new").selectExpr(
            "node AS source", "arrival AS since"
        )
        previous_arrivals = arrivals
        frontier = materialize(frontier)
        candidates = (
            routes.join(frontier)
            .filter("departs > since")
            .selectExpr("target AS node", "arrives AS arrival", "true AS is_new")
        )
        arrivals, improved_count = _merge_arrivals(
            candidates.unionByName(previous_arrivals.withColumn("is_new", F.lit(False)))
        )
        release(previous_arrivals, frontier)
    return arrivals.drop("is_new")


def _merge_arrivals(candidates: DataFrame) -> tuple[DataFrame, int]:
    """Keep each node's earliest arrival, and flag and count those that are new or improved."""
    earliest = candidates.groupBy("node").agg(
        F.min("arrival").alias("arrival"),
        F.expr("NOT min(arrival) <=> min(arrival) FILTER (WHERE NOT is_new)").alias(
            "is_new"
        ),
    )
    materialized, metrics = materialize_with_metrics(
        earliest, improved=F.count_if("is_new")
    )
    return materialized, metrics["improved"]


def _build_single_hop_shortcuts(edges: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return edges that could still improve an arrival, with the next such departure as ``onward``.

    One edge per source and timestamp is enough: shortcuts only speed up convergence and do not
    change the result.
    """
    target_arrivals = arrivals.selectExpr("node AS target", "arrival")
    hops = materialize(
        join_lookup(edges, target_arrivals, ["target"], "left")
        .filter("arrival IS NULL OR at < arrival")
        .groupBy("source", F.col("at").alias("departs"))
        .agg(F.min("target").alias("target"))
        .withColumn("arrives", F.col("departs"))
    )
    departures = hops.selectExpr("source AS target", "departs AS onward")
    return materialize(
        join_as_of(
            hops, departures, ["target"], "arrives", "onward", forward=True, strict=True
        )
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Double each shortcut's length by joining it to the one starting at its onward departure."""
    successors = shortcuts.selectExpr(
        "source AS target",
        "departs AS onward",
        "struct(target, arrives, onward) AS end",
    )
    joined = join_lookup(
        shortcuts.filter("onward IS NOT NULL"), successors, ["target", "onward"]
    )
    return materialize(joined.select("source", "departs", "end.*"))
