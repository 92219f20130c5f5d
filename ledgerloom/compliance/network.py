"""Graph analysis of successful transfers between accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.compliance.thresholds import QUANTILE
from ledgerloom.core.facts import filter_successful_transfers
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import join_lookup
from ledgerloom.operators.pagerank import pagerank
from ledgerloom.operators.quantiles import compute_exact_quantile
from ledgerloom.operators.reachability import compute_earliest_arrivals
from ledgerloom.storage.scratch import materialize


def find_account_clusters(transfers: DataFrame) -> DataFrame:
    """Return each account's connected component id (its smallest account id) and size."""
    return connected_components(_build_edges(transfers)).selectExpr(
        "node AS user_id", "component AS cluster_id", "component_size AS cluster_size"
    )


def compute_account_pagerank(
    transfers: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each account's PageRank, weighted by distinct transfer count, and its sender count."""
    edges = materialize(
        _build_edges(transfers)
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count_distinct("transfer_id").alias("weight"))
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).count()
    scored = pagerank(edges, damping, tolerance).join(in_degrees, "node", "left")
    return scored.selectExpr(
        "node AS user_id", "score", "coalesce(count, 0) AS senders"
    )


def trace_funds(transfers: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Return the accounts reachable from the largest transfers, with earliest arrival times.

    A transfer is flagged if its amount is at or above the given quantile for its token. Funds
    propagate from its receiver through any later transfer, regardless of token or amount.
    ``direct`` marks the receivers of flagged transfers.
    """
    edges = materialize(
        _build_edges(transfers)
        .filter("token_id IS NOT NULL AND event_ts_utc IS NOT NULL AND amount > 0")
        .selectExpr("source", "target", "event_ts_utc AS at", "token_id", "amount")
    )
    thresholds = compute_exact_quantile(
        edges, ["token_id"], "amount", quantile, "threshold"
    )
    seeds = materialize(
        join_lookup(edges, thresholds, ["token_id"])
        .filter("amount >= threshold")
        .groupBy(F.col("target").alias("node"))
        .agg(F.min("at").alias("arrival"))
    )
    return (
        compute_earliest_arrivals(edges.select("source", "target", "at"), seeds)
        .join(seeds.selectExpr("node", "true AS direct"), "node", "left")
        .selectExpr(
            "node AS user_id", "arrival AS reached_ts", "direct IS NOT NULL AS direct"
        )
    )


def _build_edges(transfers: DataFrame) -> DataFrame:
    edges = filter_successful_transfers(transfers).filter(
        "sender_id IS NOT NULL AND receiver_id IS NOT NULL"
    )
    return edges.withColumnsRenamed({"sender_id": "source", "receiver_id": "target"})
