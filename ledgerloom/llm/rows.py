"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from ledgerloom.storage.scratch import materialize

# Maximum number of rows in a window sum, and maximum length of an array of copy indices.
FAN_OUT = 1 << 14


def row_hash(rows: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of all columns that distinguishes null from any other value."""
    hash_inputs = []
    for field in rows.schema:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        is_nested = isinstance(
            field.dataType, ArrayType | MapType | StructType | VariantType
        )
        hash_inputs += [column.isNull(), F.to_json(column) if is_nested else column]
    return F.xxhash64(F.lit(seed), *hash_inputs)


def document_key(*columns: str, seed: int = 0) -> Column:
    """Build a (``doc_id``, ``hash``) join key for documents whose ids may be duplicated or null.

    The hash covers the id and the given columns. Unlike joins on raw ids, joins on this key are
    null-safe.
    """
    hash_inputs = [
        expr for name in ("doc_id", *columns) for expr in (F.isnull(name), F.col(name))
    ]
    # Match the exact type of a stored key, so joining to one needs no cast or extra shuffle.
    return F.struct("doc_id", F.xxhash64(F.lit(seed), *hash_inputs)).cast(
        "struct<doc_id:long,hash:long>"
    )


def repeat_rows(
    rows: DataFrame, count: str, number: str, key: str | None = None
) -> DataFrame:
    """Replicate each row by its ``count`` column, with a 0-based copy index in column ``number``.

    If a ``key`` column is given, blocks of copies are repartitioned before they are exploded, so
    no single task has to generate every copy of a heavily repeated row.
    """
    block_starts = F.sequence(
        F.lit(0).cast("long"), F.col(count) - 1, F.lit(FAN_OUT).cast("long")
    )
    blocks = rows.filter(F.col(count) > 0).withColumn(number, F.explode(block_starts))
    if key:
        # Blocks are small until exploded; an explicit partition count stops Spark coalescing them.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        blocks = blocks.repartition(num_partitions, key, number)
    copy_indices = F.sequence(
        number, F.least(F.col(number) + FAN_OUT, F.col(count)) - 1
    )
    return blocks.withColumn(number, F.explode(copy_indices))


def with_offsets(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``total`` per key, ordered by ``bucket`` number.

    The sum is computed within blocks of buckets and across the blocks, so no single task has to
    process all the buckets of a key.
    """

    def exclusive_prefix_sum(
        partition_cols: Sequence[str | Column], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.sum("total").over(window) - F.col("total")

    totals = materialize(totals).withColumn("run", F.expr(f"bucket div {FAN_OUT}"))
    blocks = totals.groupBy(*keys, "run").agg(F.sum("total").alias("total"))
    blocks = blocks.select(
        *keys, "run", exclusive_prefix_sum(keys, "run").alias("offset")
    )
    offset = F.col("offset") + exclusive_prefix_sum([*keys, "run"], "bucket")
    return materialize(
        totals.join(blocks, [*keys, "run"]).withColumn("offset", offset).drop("run")
    )
