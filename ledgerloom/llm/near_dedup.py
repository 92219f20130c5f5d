"""Group near-duplicate documents with circulant MinHash, LSH banding and exact Jaccard checks.

Documents with identical shingle sets collapse into one node. Nodes that share no LSH bucket need no
further work, and their texts are never shuffled. Every other node is verified against one pivot,
the most central node it shares a bucket with, so a group of n copies costs n comparisons.
Unresolved buckets are handled exactly in ``mixed_buckets``. Groups are the connected components.

A text that is null or has no words has an empty shingle set, matches nothing and is always kept.
Long texts are shingled without truncation. Each group keeps the row with the smallest ``doc_id``,
with nulls sorted last. Duplicate ids and rows are allowed, and empty input produces no rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.bloom import BloomFilter
from ledgerloom.llm.minhash import SKETCH_TYPE, CirculantMinHash
from ledgerloom.llm.mixed_buckets import find_cross_cluster_edges
from ledgerloom.llm.rows import document_key
from ledgerloom.llm.shingles import JaccardSimilarity
from ledgerloom.llm.texts import map_texts
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import SkewedJoinInput
from ledgerloom.storage.scratch import materialize


def mark_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity(), seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and rows with that
    id are kept. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _with_canonical_keys(docs, similarity, seed).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "coalesce(winner, key).doc_id AS component_id",
        "key.doc_id <=> coalesce(winner, key).doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity(), seed: int = 0
) -> DataFrame:
    """Keep exactly one row per group, preserving all columns regardless of their names."""
    duplicates = _with_canonical_keys(docs, similarity, seed).filter(
        "winner IS NOT NULL"
    )
    keep_flags = materialize(
        duplicates.selectExpr("key", "key = winner AS stays").distinct()
    )
    key = document_key("text")
    candidate_docs, unique_docs = BloomFilter.of(keep_flags, F.col("key.hash")).split(
        docs, key["hash"]
    )
    flagged = candidate_docs.select(key.alias("key"), F.struct("*").alias("row"))
    flagged = flagged.join(keep_flags, "key", "left").filter("stays IS NOT FALSE")
    deduplicated = (
        flagged.filter("stays")
        .dropDuplicates(["key"])
        .union(flagged.filter("stays IS NULL"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _with_canonical_keys(
    docs: DataFrame, similarity: JaccardSimilarity, seed: int
) -> DataFrame:
    """Return each row's ``size``, ``key`` and its group's canonical key (``winner``), if any."""
    docs = docs.select(document_key("text").alias("key"), "text")
    sketch = map_texts(CirculantMinHash(similarity, seed).sketch, SKETCH_TYPE, "text")
    sketches = docs.select("key", sketch.alias("sketch")).select("key", "sketch.*")
    sketches = materialize(sketches.withColumn("node", F.monotonically_increasing_id()))
    min_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))
    nodes = materialize(
        sketches.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(
            F.min("node").alias("node"),
            min_key.alias("key"),
            F.first("buckets").alias("buckets"),
            F.count("*").alias("rows"),
        )
    )
    components = connected_components(_links(nodes, docs, similarity))
    node_components = materialize(
        nodes.join(components, "node", "left").select(
            "fingerprint",
            "key",
            "rows",
            F.coalesce("component", "node").alias("component"),
        )
    )
    groups = node_components.groupBy("component").agg(
        min_key.alias("winner"), F.sum("rows").alias("rows")
    )
    groups = materialize(groups.filter("rows > 1").drop("rows"))
    canonical_keys = materialize(
        node_components.join(groups, "component").select("fingerprint", "winner")
    )
    doc_fingerprints = sketches.select("key", "size", "fingerprint")
    return SkewedJoinInput(doc_fingerprints, ["fingerprint"]).join(
        canonical_keys, "left"
    )


def _links(
    nodes: DataFrame, docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return enough verified edges to connect all matching nodes that share a bucket."""
    candidates = _with_pivots(nodes)
    candidate_keys = materialize(
        nodes.join(candidates, "node").select("node", "key", "pivot")
    )
    candidate_docs, _ = BloomFilter.of(candidate_keys, F.col("key.hash")).split(
        docs, F.col("key.hash")
    )
    texts = materialize(
        candidate_docs.dropDuplicates(["key"])
        .join(candidate_keys, "key")
        .select("node", "pivot", F.make_valid_utf8("text").alias("text"))
    )

    pivots = materialize(candidates.select("pivot").distinct())
    pivot_texts = texts.selectExpr("node AS pivot", "text AS pivot_text").join(
        pivots, "pivot"
    )
    pairs = SkewedJoinInput(texts.filter("node != pivot"), ["pivot"]).join(
        materialize(pivot_texts)
    )
    comparison = map_texts(
        similarity.compare,
        "struct<linked: boolean, extra: array<long>>",
        "text",
        "pivot_text",
    )
    verified = pairs.select("node", comparison.alias("outcome")).select(
        "node", "outcome.*"
    )

    # A pivot is the root of its own cluster, even if it matches another pivot.
    pivot_flags = pivots.selectExpr("pivot AS node", "true AS leads")
    in_pivot_cluster = "linked AND leads IS NULL"
    members = materialize(
        candidates.join(verified, "node", "left")
        .join(pivot_flags, "node", "left")
        .withColumn("root", F.expr(f"if({in_pivot_cluster}, pivot, node)"))
        .withColumn("extra", F.expr(f"if({in_pivot_cluster}, extra, NULL)"))
    )
    pivot_edges = members.filter("linked").selectExpr(
        "node AS source", "pivot AS target"
    )
    return pivot_edges.union(find_cross_cluster_edges(members, texts, similarity))


def _with_pivots(nodes: DataFrame) -> DataFrame:
    """Return nodes that share ``buckets``, each with the most central node in them as ``pivot``.

    Centrality is the total size of a node's shared buckets, so originals outrank edited copies.
    """
    memberships = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        memberships.groupBy("bucket").count().filter("count > 1")
    )
    prefiltered, _ = BloomFilter.of(shared_buckets, F.col("bucket")).split(
        memberships, F.col("bucket")
    )
    candidates = materialize(
        prefiltered.join(shared_buckets, "bucket")
        .groupBy("node", "size")
        .agg(F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets"))
    )
    memberships = candidates.select(
        "node", "company", F.explode("buckets").alias("bucket")
    )
    most_central = F.max(F.struct("company", "node")).alias("best")
    pivots = (
        memberships.join(
            materialize(memberships.groupBy("bucket").agg(most_central)), "bucket"
        )
        .groupBy("node")
        .agg(F.max("best")["node"].alias("pivot"))
    )
    return materialize(candidates.drop("company").join(pivots, "node"))
