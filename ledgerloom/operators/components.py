"""Connected components by iterative graph contraction.

In each iteration, every node finds its lowest-hash neighbour and takes the lowest-hash node in that
neighbour's closed neighbourhood as its representative. The graph is then contracted to the edges
between representatives. Rehashing removes a constant fraction of the nodes per iteration regardless
of topology, so a chain of n edges takes about log n iterations rather than n, and all the leaves
of a hub merge at once.
(Based on Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.)
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import SkewedJoinInput, join_lookup
from ledgerloom.storage.scratch import materialize, materialize_with_metrics, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (its minimum node ID) and ``component_size``.

    ``edges`` must have non-null ``source`` and ``target``. Direction and duplicates are ignored,
    and a node with only a self-loop forms a component of size one.
    """
    current_edges, edge_count = _materialize_edges(edges)
    nodes = current_edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    mappings: list[DataFrame] = []
    while edge_count:
        mapping = _choose_representatives(current_edges, seed=len(mappings))
        mappings.append(mapping)
        contracted = _map_to_representatives(
            _map_to_representatives(current_edges, "source", mapping), "target", mapping
        )
        previous, (current_edges, edge_count) = current_edges, _materialize_edges(
            contracted.filter("source != target")
        )
        # Keep the initial edges, because `nodes` still depends on them.
        if len(mappings) > 1:
            release(previous)

    # Compose mappings from the last (smallest) one, so each join is only as large as its iteration.
    composed = mappings.pop() if mappings else None
    for mapping in reversed(mappings):
        previous = composed
        composed = materialize(_map_to_representatives(mapping, "leader", composed))
        release(previous, mapping)
    members = nodes.withColumn("leader", F.col("node"))
    members = materialize(
        members
        if composed is None
        else _map_to_representatives(members, "leader", composed)
    )
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return join_lookup(members, components, ["leader"]).drop("leader")


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct undirected edges and count those that are not self-loops."""
    endpoints = ("source", "target")
    undirected = (
        edges.select(F.least(*endpoints), F.greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )
    materialized, metrics = materialize_with_metrics(
        undirected, open=F.expr("count_if(source != target)")
    )
    return materialized, metrics["open"]


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a representative (``leader``) at most two hops away."""
    hashed_node, hashed_neighbour = (
        F.struct(F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("id"))
        for name in ("node", "other")
    )
    candidates = materialize(
        edges.filter("source != target")
        .selectExpr("stack(2, source, target, target, source) AS (node, other)")
        .groupBy("node")
        .agg(
            F.min(hashed_neighbour)["id"].alias("leader"),
            F.least(hashed_node, F.min(hashed_neighbour))["id"].alias("lowest"),
        )
    )
    neighbourhood_minima = candidates.select("node", F.col("lowest").alias("leader"))
    mapping = materialize(
        _map_to_representatives(
            candidates.drop("lowest"), "leader", neighbourhood_minima
        )
    )
    release(candidates)
    return mapping


def _map_to_representatives(
    df: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative in a materialized mapping, if any."""
    lookup = mapping.select(F.col("node").alias(column), F.col("leader").alias("next"))
    joined = SkewedJoinInput(df, [column]).join(lookup, "left")
    return joined.withColumn(column, F.coalesce("next", column)).drop("next")
