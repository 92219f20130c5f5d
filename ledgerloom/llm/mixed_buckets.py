"""Find the remaining near-duplicate edges in LSH buckets that span multiple clusters.

A cluster is a root text plus the texts verified against it. In a bucket with several clusters, any
two texts from different clusters might match, and there can be millions of them, e.g. when they
share a passage. All such pairs are covered without being enumerated:

1. Count each text's shingles that occur in no other cluster. The remainder is an upper bound on its
   overlap with any text outside its cluster. This prunes nearly all texts that only share a
   passage, as well as heavily edited copies.
2. Partition the remaining texts into small cells. Each pair of cells that may contain a match is
   compared in one task, which computes all overlaps by matrix multiplication and returns at most
   one edge per text.

Only step 2 can scale superlinearly, with the number of borderline texts in a group.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.shingles import JaccardSimilarity
from ledgerloom.llm.texts import map_texts
from ledgerloom.storage.scratch import materialize

# Approximate target number of shingles, and maximum number of texts, per cell.
SHINGLES_PER_CELL = 1 << 18
CELL_TEXTS = 512


def find_cross_cluster_edges(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return (``source``, ``target``) edges connecting all matching texts that share a bucket.

    ``members`` has each ``node``'s ``size``, ``buckets``, ``pivot``, cluster ``root``, and the
    ``extra`` shingles missing from that root. ``texts`` has the ``text`` of each ``node``.
    """
    memberships = _explode_buckets(members)
    bucket_flags = memberships.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("mixed")
    )
    mixed_buckets = materialize(bucket_flags.filter("mixed").select("bucket"))
    roots = materialize(
        memberships.join(mixed_buckets, "bucket").select("root").distinct()
    )
    bounded_members = _with_max_match_size(
        members.join(roots, "root"), roots, texts, similarity
    )
    candidates = _filter_candidates(bounded_members)
    return _find_edges_by_cell(_assign_cells(candidates), texts, similarity)


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _with_max_match_size(
    members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Add ``reach``: the maximum size of a text in another cluster that a member could match."""
    all_shingles = map_texts(similarity.listed, "array<long>", "text").alias("extra")
    root_shingles = texts.join(roots, F.col("node") == F.col("root")).select(
        "node", "root", all_shingles
    )
    # Shingles shared with the root are emitted only by the root, which avoids most of the shuffle.
    node_shingles = root_shingles.union(members.select("node", "root", "extra"))
    exclusive_counts = materialize(
        node_shingles.select("node", "root", F.explode("extra").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("node").alias("node"),
            (F.min("root") == F.max("root")).alias("private"),
        )
        .filter("private")
        .groupBy("node")
        .count()
    )
    overlap_ratio = similarity.overlap_share
    root_sizes = members.filter("node = root").join(exclusive_counts, "node", "left")
    root_overlaps = materialize(
        root_sizes.selectExpr("root", "size - coalesce(count, 0) AS root_shared")
    )
    extra_overlap = "if(node = root, 0, size(extra) - coalesce(count, 0))"
    max_overlap = f"least(size, root_shared + {extra_overlap})"
    max_match_size = f"{max_overlap} * {overlap_ratio.denominator} div {overlap_ratio.numerator} - size"
    return materialize(
        members.join(exclusive_counts, "node", "left")
        .join(root_overlaps, "root")
        .filter(f"{max_match_size} >= {max_overlap}")
        .selectExpr(
            "node", "root", "pivot", "size", "buckets", f"{max_match_size} AS reach"
        )
    )


def _match_bounds_agg() -> Column:
    """Aggregate the bounds used to check whether two groups of texts can contain a match."""
    return F.struct(
        F.min("root").alias("first_root"),
        F.max("root").alias("last_root"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )


def _may_link(left: Column, right: Column) -> Column:
    spans_clusters = F.least(left.first_root, right.first_root) < F.greatest(
        left.last_root, right.last_root
    )
    return (
        spans_clusters & (left["size"] <= right.reach) & (right["size"] <= left.reach)
    )


def _filter_candidates(bounded_members: DataFrame) -> DataFrame:
    """Keep each text only in the buckets whose bounds allow a cross-cluster match."""
    memberships = _explode_buckets(bounded_members)
    bucket_bounds = materialize(
        memberships.groupBy("bucket").agg(_match_bounds_agg().alias("all"))
    )
    node_bounds = F.expr("struct(root AS first_root, root AS last_root, size, reach)")
    # Texts with the same pivot tend to share buckets, so few cell pairs need to be compared.
    family_key = F.xxhash64("pivot", F.col("root") == F.col("pivot")).alias("family")
    return materialize(
        memberships.join(bucket_bounds, "bucket")
        .filter(_may_link(node_bounds, F.col("all")))
        .groupBy("node", "root", "size", "reach", family_key)
        .agg(F.collect_list("bucket").alias("buckets"))
    )


def _assign_cells(candidates: DataFrame) -> DataFrame:
    cell_fraction = F.greatest(F.col("size") / SHINGLES_PER_CELL, F.lit(1 / CELL_TEXTS))
    cell_counts = materialize(
        candidates.groupBy("family").agg(F.ceil(F.sum(cell_fraction)).alias("cells"))
    )
    cell_id = F.xxhash64("family", F.pmod(F.xxhash64("node"), F.col("cells")))
    return materialize(
        candidates.join(cell_counts, "family").withColumn("cell", cell_id)
    )


def _find_edges_by_cell(
    candidates: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    cell_bounds = (
        _explode_buckets(candidates)
        .groupBy("bucket", "cell")
        .agg(_match_bounds_agg().alias("all"))
    )
    cell_pairs = (
        cell_bounds.toDF("bucket", "left", "of_left")
        .join(cell_bounds.toDF("bucket", "right", "of_right"), "bucket")
        .filter(
            (F.col("left") <= F.col("right"))
            & _may_link(F.col("of_left"), F.col("of_right"))
        )
        .select("left", "right")
        .distinct()
        .withColumn("cell", F.explode(F.array_distinct(F.array("left", "right"))))
    )
    pair_members = candidates.select("node", "cell").join(
        materialize(cell_pairs), "cell"
    )

    def find_pair_edges(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        cells = group["cell"].to_numpy()
        left_mask, right_mask = (
            cells == group[side].to_numpy() for side in ("left", "right")
        )
        targets = nodes[
            similarity.connect(group["text"].combine_chunks(), left_mask, right_mask)
        ]
        return pa.table({"source": nodes, "target": targets}).filter(nodes != targets)

    grouped = pair_members.join(texts.select("node", "text"), "node").groupBy(
        "left", "right"
    )
    return grouped.applyInArrow(find_pair_edges, "source long, target long")
