"""Weighted PageRank with a guaranteed error bound.

Iteratively solves ``mass = 1 + damping * (incoming mass)`` and normalises the result to sum to one.
This equals PageRank with the mass of dangling nodes redistributed uniformly, but needs no global
sum between iterations, so several iterations run as one Spark query.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import SkewedJoinInput
from ledgerloom.storage.scratch import materialize, materialize_with_metrics, release
from ledgerloom.storage.sizes import fits_broadcast

ITERATIONS_PER_QUERY = 3
# A hub's edges are salted into buckets of about this size, and its mass is replicated to each.
EDGES_PER_SALT = 50_000


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``; the L1 error is at most ``tolerance``.

    ``edges`` must have one row per ``source`` and ``target``, with a positive ``weight``. It is
    read several times.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "Damping must lie in [0, 1) and the tolerance must be positive"
        )
    nodes, metrics = materialize_with_metrics(
        edges.selectExpr("stack(2, source, weight, target, NULL) AS (node, weight)")
        .groupBy("node")
        .agg(
            F.lit(1.0).alias("mass"),
            F.ceil(F.count("weight") / EDGES_PER_SALT).alias("salts"),
            F.sum("weight").alias("outgoing"),
        ),
        nodes=F.count("*"),
        hubs=F.count_if(F.col("salts") > 1),
    )
    # Without salting, the join reuses the aggregation's partitioning: one shuffle per iteration.
    join_keys = ["source", "salt"] if metrics["hubs"] else ["source"]
    source_nodes = nodes.selectExpr("node AS source", "salts", "outgoing")
    transitions = (
        SkewedJoinInput(edges, ["source"])
        .join(source_nodes)
        .select(
            "source",
            F.pmod(F.xxhash64("target"), "salts").alias("salt"),
            "target",
            (damping * F.col("weight") / F.col("outgoing")).alias("share"),
        )
    )
    transitions = materialize(transitions)
    if not fits_broadcast(transitions):
        # Partition and cache the edges once, so each iteration only shuffles the masses.
        transitions = (
            transitions.repartition(*join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )

    masses = initial_masses = nodes.drop("outgoing")
    total = metrics["nodes"]
    decay = damping**ITERATIONS_PER_QUERY
    to_release = []
    try:
        while total:
            for _ in range(ITERATIONS_PER_QUERY):
                masses = _step(masses, transitions, initial_masses, join_keys)
            masses, metrics = materialize_with_metrics(masses, total=F.sum("mass"))
            release(*to_release)
            to_release = [masses]
            previous_total, total = total, metrics["total"]
            # Masses only grow, and each query adds at most `decay` times the previous increase.
            # Normalising to a sum of one can at most double the remaining relative error.
            error_bound = (total - previous_total) * decay / (1 - decay)
            if 2 * error_bound <= tolerance * total:
                break
    finally:
        transitions.unpersist()
    return masses.select("node", (F.col("mass") / (total or 1)).alias("score"))


def _step(
    masses: DataFrame,
    transitions: DataFrame,
    initial_masses: DataFrame,
    join_keys: list[str],
) -> DataFrame:
    source_nodes = masses.withColumnRenamed("node", "source")
    if "salt" in join_keys:
        source_nodes = source_nodes.withColumn(
            "salt", F.expr("explode(sequence(0, greatest(salts - 1, 0)))")
        )
    return (
        transitions.join(source_nodes, join_keys)
        .selectExpr("target AS node", "share * mass AS mass", "0L AS salts")
        .unionByName(initial_masses)
        .groupBy("node")
        .agg(F.sum("mass").alias("mass"), F.max("salts").alias("salts"))
    )
