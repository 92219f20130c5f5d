"""Mix corpus sources to target weights, in fixed-size token blocks.

Each source's documents are concatenated in a seeded order, and the token stream is split into
blocks. A schedule assigns a block to every slot of every output shard and is joined to the blocks
on source and block index. Token offsets are prefix sums over small buckets and each join key is a
single block, so a source that dominates the corpus does not cause skew.

Null is treated as a separate source. Null or empty texts have no tokens and are never sampled; long
texts span multiple blocks. Duplicate rows count as separate documents, and ids may be duplicated or
null. The mix is deterministic and independent of other columns and of partitioning. Empty input
produces no rows.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerloom.llm.mix_schedule import SLOT_COLUMNS, Schedule, compute_capped_targets
from ledgerloom.llm.rows import document_key, repeat_rows, with_offsets
from ledgerloom.llm.texts import text_or_empty
from ledgerloom.operators.literals import create_literal_df
from ledgerloom.storage.scratch import materialize

# Sources are weighted individually, so they are collected and broadcast. Exceeding this raises.
MAX_SOURCES = 200_000
DOCUMENTS_PER_BUCKET = 128


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``weigh`` maps the sources (sorted by code point, null last) to their weights.

    The mix has ``scale`` times the corpus's token count, capped at ``max_epochs`` per source.
    """

    weigh: Callable[[list[str | None]], Sequence[float]]
    scale: float = 1.0
    max_epochs: float = 4.0
    block_tokens: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


def words() -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"), 0)


class CorpusMix:
    """A mix of documents with ``doc_id``, ``text`` and ``source``, planned on construction.

    ``tokens`` is an array column that depends only on the text, such as BPE ids; it defaults to
    the words. Each source contributes exactly its target token count, rounded down.
    """

    def __init__(
        self, docs: DataFrame, config: MixConfig, tokens: Column | None = None
    ):
        spark = docs.sparkSession
        self._docs = docs
        self._block_tokens = config.block_tokens
        self._tokens = words() if tokens is None else tokens
        self._key = document_key("source", "text", seed=config.seed).alias("key")
        token_count = (
            F.coalesce(F.array_size(self._tokens), F.lit(0)).cast("long").alias("size")
        )
        doc_sizes = docs.select(self._key, F.col("source").cast("string"), token_count)
        doc_sizes = materialize(
            doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("copies"))
        )

        totals = _collect_source_totals(doc_sizes)
        sizes = [row.size for row in totals]
        weights = config.weigh([row.source for row in totals])
        targets = compute_capped_targets(
            sizes, weights, config.scale, config.max_epochs
        )
        source_rows = [
            (
                row.source,
                source_id,
                row.size,
                float(target),
                -(-row.rows // DOCUMENTS_PER_BUCKET),
            )
            for source_id, (row, target) in enumerate(zip(totals, targets))
        ]
        schema = (
            "source string, number long, source_size long, target double, buckets long"
        )
        self._sources = F.broadcast(create_literal_df(spark, source_rows, schema))
        self._layout = materialize(_assign_token_offsets(doc_sizes, self._sources))

        quotas = np.array([math.floor(target) for target in targets], np.int64)
        schedule = Schedule(
            np.array(sizes, np.int64),
            quotas,
            config.block_tokens,
            config.shard_blocks,
            config.seed,
        )
        # Materialize so the planner sees the slots' actual size rather than that of the shard list.
        slots = spark.range(schedule.shards).mapInArrow(schedule.slots, SLOT_COLUMNS)
        self._slots = materialize(slots)

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard``, ``position``, ``source`` and ``tokens``."""
        doc_tokens = self._distinct_documents().select("key", "row.text")
        doc_tokens = doc_tokens.select("key", self._tokens.alias("tokens"))
        token_slice = F.struct(
            "start", F.expr("slice(tokens, int(skipped) + 1, int(taken)) AS tokens")
        )
        return (
            doc_tokens.join(self._pieces(), "key")
            .groupBy("shard", "position", "number")
            .agg(
                F.flatten(F.sort_array(F.collect_list(token_slice))["tokens"]).alias(
                    "tokens"
                )
            )
            .join(self._sources, "number")
            .select("shard", "position", "source", "tokens")
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole rows, emitting a row each time its first token is sampled.

        Within each source, the tokens gained and lost by not splitting documents average out.
        """
        first_slices = self._pieces().filter("skipped = 0")
        sample_counts = first_slices.groupBy("key").agg(F.count("*").alias("draws"))
        sampled_docs = self._distinct_documents().join(sample_counts, "key")
        return repeat_rows(sampled_docs, "draws", "draw").select("row.*")

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size`` and number of tokens ``taken``, including repeats.

        The other columns describe its ``source``: the ``source_size`` and the ``target``.
        """
        doc_cols = ["key", "copy", "number", "size"]
        zero_usage = self._layout.select(*doc_cols, F.lit(0))
        return (
            self._pieces()
            .select(*doc_cols, "taken")
            .union(zero_usage)
            .groupBy(*doc_cols)
            .agg(F.sum("taken").alias("taken"))
            .join(self._sources, "number")
            .select("key.doc_id", "size", "source_size", "target", "taken", "source")
        )

    def _pieces(self) -> DataFrame:
        """Return each slot's document slices, with token offset ``skipped`` and length ``taken``."""
        block_size = self._block_tokens
        block_range = (
            f"sequence(start div {block_size}, (start + size - 1) div {block_size})"
        )
        block_offset = F.col("block") * block_size - F.col("start")
        return (
            self._layout.filter("size > 0")
            .withColumn("block", F.explode(F.expr(block_range)))
            .join(self._slots, ["number", "block"])
            .withColumn("skipped", F.greatest(block_offset, F.lit(0)))
            .withColumn(
                "taken",
                F.least(block_offset + F.col("length"), "size") - F.col("skipped"),
            )
            .filter("taken > 0")
        )

    def _distinct_documents(self) -> DataFrame:
        return self._docs.select(self._key, F.struct("*").alias("row")).dropDuplicates(
            ["key"]
        )


def _collect_source_totals(doc_sizes: DataFrame) -> list[Row]:
    totals = doc_sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("size"), F.count("*").alias("rows")
    )
    rows = totals.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"A mix can weigh at most {MAX_SOURCES} sources; group them first"
        )
    return sorted(rows, key=lambda row: (row.source is None, row.source))


def _assign_token_offsets(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each document's source ``number`` and ``start`` offset in that source's token stream."""
    joined = doc_sizes.join(sources, doc_sizes.source.eqNullSafe(sources.source))
    derived_cols = "size * copies AS span", "pmod(key.hash, buckets) AS bucket"
    bucketed = joined.selectExpr("key", "size", "copies", "number", *derived_cols)
    bucket_totals = bucketed.groupBy("number", "bucket").agg(
        F.sum("span").alias("total")
    )
    running_total = F.sum("span").over(
        Window.partitionBy("number", "bucket").orderBy("key")
    )
    doc_offsets = bucketed.join(
        with_offsets(bucket_totals, ["number"]), ["number", "bucket"]
    ).withColumn("start", F.col("offset") + running_total - F.col("span"))
    return repeat_rows(doc_offsets, "copies", "copy").selectExpr(
        "key", "copy", "number", "size", "start + copy * size AS start"
    )
