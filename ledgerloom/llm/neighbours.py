"""Approximate nearest neighbour search by Euclidean distance, using a distributed kd-tree.

The top of the tree is fitted on a bounded sample of the projected vectors and splits the space into
cells. Each vector is assigned to its cell, and oversized cells (e.g. from a repeated vector) are
hash-partitioned by id. A task builds the subtree for one partition at a time and streams query
blocks through it. Each query first searches one partition of its own cell. The stopping criterion
then uses the distance found there to select which other cells to probe. Distances are exact.

Rows with a null id are dropped, as are vectors that are null, all zero, not of the most common
length, or contain a null or non-finite value. Duplicate ids keep the greatest vector. Ties are
broken by the smaller id, other columns are ignored, and empty input produces no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_positions,
    mix64,
)
from ledgerloom.llm.kd_tree import KdTree
from ledgerloom.llm.projected_search import LEAF_SIZE, PartitionIndex, Projection
from ledgerloom.storage.scratch import materialize

# Limits on the query values, and query-partition or query-leaf pairs, that a task holds at once.
VALUES_PER_BLOCK = 1 << 19
PAIRS_PER_BLOCK = 1 << 19


@dataclass(frozen=True)
class IndexSettings:
    """Index settings. ``recall`` is the minimum probability of finding each true neighbour.

    ``projections`` must be even. Higher values leave fewer vectors to verify but make tree pruning
    less effective. The top of the tree has at least ``min_cells`` cells and is fitted on at most
    ``sample_vectors`` vectors.
    """

    recall: float = 0.98
    projections: int = 16
    piece_bytes: int = 32 << 20
    min_cells: int = 16
    sample_vectors: int = 1 << 16
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``distance`` of the k nearest vectors.

    Both inputs have ``vec_id`` and ``embedding``. A query never matches the vector with its own id.
    """
    vectors = _filter_valid_vectors(vectors)
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dimensions, num_vectors = length_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    vectors = _deduplicate_vectors(vectors, dimensions)
    queries = _deduplicate_vectors(_filter_valid_vectors(queries), dimensions)
    tree = _PartitionTree.fit(vectors, dimensions, num_vectors, settings)
    partition_id = F.arrow_udf(tree.own_piece, "long")("vec_id", "embedding")
    indexed = materialize(vectors.withColumn("piece", partition_id))

    def search(probes: DataFrame) -> DataFrame:
        return (
            indexed.unionByName(probes, allowMissingColumns=True)
            .repartitionById(tree.pieces, F.col("piece").cast("int"))
            .sortWithinPartitions("piece", F.isnotnull("limit"), "vec_id")
            .mapInArrow(
                partial(_search_partitions, projection=tree.projection, k=k),
                "query_id long, vec_id long, distance double",
            )
        )

    queries = queries.withColumn("piece", partition_id)
    local_top_k = materialize(
        _select_top_k(search(queries.withColumn("limit", F.lit(np.inf))), k)
    )
    max_distances = local_top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "distance AS limit"
    )
    bounded_queries = materialize(
        queries.join(max_distances, "vec_id", "left").fillna({"limit": np.inf})
    )
    find_partitions = F.arrow_udf(
        tree.pieces_within, "array<long>"
    ).asNondeterministic()
    other_partition = F.explode(
        F.array_remove(find_partitions("embedding", "limit"), F.col("piece"))
    )
    return _select_top_k(
        local_top_k.drop("rank").union(
            search(bounded_queries.withColumn("piece", other_partition))
        ),
        k,
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
    return ranked.filter(F.col("rank") <= k)


@dataclass(frozen=True)
class _PartitionTree:
    """The top-level kd-tree, mapping each leaf cell to a contiguous range of partition ids."""

    projection: Projection
    tree: KdTree
    piece_bounds: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        dimensions: int,
        num_vectors: int,
        settings: IndexSettings,
    ):
        projection = Projection.draw(
            dimensions, settings.projections, settings.recall, settings.seed
        )

        def project(embeddings: pa.Array) -> pa.Array:
            projected = projection(_to_matrix(embeddings, dimensions))
            return to_list_array(
                projected.ravel(), np.arange(len(projected) + 1) * settings.projections
            )

        sample_modulus = max(-(-num_vectors // settings.sample_vectors), 1)
        sampled_vectors = vectors.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(sample_modulus)) == 0
        )
        sample = sampled_vectors.select(
            "vec_id", F.arrow_udf(project, "array<double>")("embedding")
        )
        sample = sample.orderBy("vec_id").limit(settings.sample_vectors).toArrow()
        points = _to_matrix(sample[1].combine_chunks(), settings.projections)

        vectors_per_partition = max(
            settings.piece_bytes // (8 * (dimensions + settings.projections)), 1
        )
        tree, _ = KdTree.fit(
            points, max(settings.min_cells, num_vectors / vectors_per_partition)
        )
        cell_tree = cls(projection, tree, np.arange(tree.leaves + 1))
        cell_col = F.arrow_udf(cell_tree.own_piece, "long")(
            "vec_id", "embedding"
        ).alias("cell")
        partition_counts = np.ones(tree.leaves, np.int64)
        for cell_id, cell_size in (
            vectors.select(cell_col).groupBy("cell").count().collect()
        ):
            partition_counts[cell_id] = -(-cell_size // vectors_per_partition)
        return cls(projection, tree, lengths_to_offsets(partition_counts))

    @property
    def pieces(self) -> int:
        return int(self.piece_bounds[-1])

    def own_piece(self, ids: pa.Array, embeddings: pa.Array) -> pa.Array:
        cell_ids = self.tree.leaf_of(self._project(embeddings))
        id_hashes = mix64(ids.to_numpy().view(np.uint64)).view(np.int64)
        return pa.array(
            self.piece_bounds[cell_ids]
            + id_hashes % np.diff(self.piece_bounds)[cell_ids]
        )

    def pieces_within(
        self, batches: Iterator[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.Array]:
        block_size = max(PAIRS_PER_BLOCK // self.pieces, 1)
        for embeddings, max_distances in batches:
            for start in range(0, len(max_distances), block_size):
                projected = self._project(embeddings.slice(start, block_size))
                search_bounds = self.projection.horizon(
                    projected, max_distances.slice(start, block_size).to_numpy()
                )
                query_indices, cell_ids, _ = self.tree.leaves_within(
                    projected, search_bounds
                )
                counts = np.diff(self.piece_bounds)[cell_ids]
                offsets = lengths_to_offsets(counts)
                partition_ids = np.repeat(
                    self.piece_bounds[cell_ids], counts
                ) + segment_positions(offsets)
                yield to_list_array(
                    partition_ids,
                    offsets[
                        np.searchsorted(
                            query_indices, np.arange(len(search_bounds) + 1)
                        )
                    ],
                )

    def _project(self, embeddings: pa.Array) -> np.ndarray:
        return self.projection(_to_matrix(embeddings, len(self.projection.directions)))


def _search_partitions(
    batches: Iterator[pa.RecordBatch], projection: Projection, k: int
) -> Iterator[pa.RecordBatch]:
    """Search a stream in which each partition's vectors are followed by its queries."""
    dimensions = len(projection.directions)
    max_queries = VALUES_PER_BLOCK // (dimensions + k + LEAF_SIZE)
    loaded_id = None
    index = None
    for (partition_id, is_query), group in groupby(
        _split_batches_by_key(batches), _get_batch_key
    ):
        if not is_query:
            rows = pa.concat_batches(list(group))
            vectors = _to_matrix(rows["embedding"], dimensions)
            loaded_id = partition_id
            index = PartitionIndex(rows["vec_id"].to_numpy(), vectors, projection)
        elif partition_id == loaded_id:
            block_size = max(min(max_queries, PAIRS_PER_BLOCK // index.leaves), 1)
            for block in (
                batch.slice(start, block_size)
                for batch in group
                for start in range(0, len(batch), block_size)
            ):
                query_ids = block["vec_id"].to_numpy()
                max_distances = block["limit"].to_numpy()
                neighbours = index.search(
                    query_ids,
                    _to_matrix(block["embedding"], dimensions),
                    max_distances,
                    k,
                )
                yield pa.record_batch(
                    list(neighbours), ["query_id", "vec_id", "distance"]
                )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = 2 * batch["piece"].to_numpy() + np.asarray(batch["limit"].is_valid())
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _get_batch_key(run: pa.RecordBatch) -> tuple[int, bool]:
    return run["piece"][0].as_py(), run["limit"][0].is_valid


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def _deduplicate_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    valid_df = df.filter(F.size("embedding") == dimensions)
    return materialize(
        valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    )
