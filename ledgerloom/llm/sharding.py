"""Random shuffling of a corpus into shards of equal row counts, using only SQL functions.

This is a two-pass external shuffle. Seeded hashes distribute the records uniformly into buckets
that fit in memory; each bucket is then loaded, permuted with Fisher-Yates and written by one task.
The concatenated buckets form a random permutation of the corpus, which is split evenly into shards.
Records cross the network once, after an aggregation over their hashes has determined the number
and sizes of the buckets.

The order depends on row content and the seed, not on the input partitioning. Every row is output
exactly once with all its columns, including duplicates and rows with nulls. A text that exceeds
the bucket size just enlarges its bucket. Input columns named ``shard`` or ``slot`` are replaced.
Empty input produces empty output.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.bloom import BloomFilter
from ledgerloom.llm.rows import repeat_rows, row_hash, with_offsets
from ledgerloom.llm.texts import text_or_empty
from ledgerloom.storage.scratch import materialize, materialize_with_metrics

BYTES_PER_BUCKET = 16 << 20
# Spark schedules millions of tasks poorly, so above this limit a task handles several buckets.
MAX_TASKS = 200_000
# Memory used by a record in addition to its text.
RECORD_OVERHEAD_BYTES = 256
# A record is displaced about once on average; the probability of this many moves is below 1e-20.
MAX_MOVES = 64


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BYTES_PER_BUCKET,
) -> DataFrame:
    """Write the shuffled rows to a new directory as ``shard=<n>/*.parquet`` and read them back."""
    shuffled = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sorted_docs = shuffled.sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BYTES_PER_BUCKET,
) -> DataFrame:
    """Assign each row a random ``shard`` and a contiguous, 0-based ``slot`` within that shard.

    Shard row counts differ by at most 1.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    docs = docs.drop("shard", "slot")
    records = docs.select(
        row_hash(docs, seed).alias("hash"),
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "bytes"
        ),
        F.struct("*").alias("record"),
    )
    is_hot_key = (F.col("copies") > 1) & (F.col("bytes") > bucket_bytes / 2)
    hash_stats, metrics = materialize_with_metrics(
        records.groupBy("hash").agg(
            F.count("*").alias("copies"), F.sum("bytes").alias("bytes")
        ),
        count=F.sum("copies"),
        bytes=F.sum("bytes"),
        crowds=F.count_if(is_hot_key),
    )
    records = records.drop("bytes")
    if metrics["crowds"]:
        records, hash_stats = _salt_duplicate_rows(
            records, hash_stats, hash_stats.filter(is_hot_key), seed
        )

    num_buckets = math.ceil((metrics["bytes"] or 1) / bucket_bytes)
    bucket = F.pmod("hash", F.lit(num_buckets)).cast("int").alias("bucket")
    offsets = with_offsets(
        hash_stats.groupBy(bucket).agg(F.sum("copies").alias("total"))
    )
    num_partitions = min(num_buckets, MAX_TASKS)
    bucketed = (
        records.select(bucket, F.struct("hash", "record").alias("entry"))
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .agg(F.collect_list("entry").alias("entries"))
        # Co-partition the offsets with the records to avoid shuffling the records again.
        .join(
            offsets.repartitionById(num_partitions, "bucket").hint("shuffle_hash"),
            "bucket",
        )
    )
    # Sorting first makes the result independent of the order in which the records arrived.
    sorted_entries = (
        "array_sort(entries, (a, b) -> int(a.hash > b.hash) - int(a.hash < b.hash))"
    )
    permuted = with_fisher_yates(bucketed, seed).selectExpr(
        "offset", f"inline(arrays_zip({sorted_entries}, places)) AS (entry, place)"
    )
    num_rows = metrics["count"] or 1
    shard = f"(offset + place) * {num_shards} div {num_rows}"
    shard_start = f"(({shard}) * {num_rows} + {num_shards - 1}) div {num_shards}"
    return permuted.selectExpr(
        "entry.record.*",
        f"offset + place - {shard_start} AS slot",
        f"int({shard}) AS shard",
    )


def with_fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Add ``places``, the Fisher-Yates shuffled positions of each ``bucket``'s ``total`` records.

    Step k of the shuffle picks a random position from 0 to k, writes record k there, and moves the
    displaced record to position k. SQL arrays are immutable, so each swap would copy the bucket.
    Instead, all writes (``arrivals``) are sorted by position and step: a record is displaced by the
    next write to its position, if any. Following these moves takes O(n log n) for n records.
    """
    random_position = f"pmod(xxhash64({seed}, bucket, k), k + 1)"
    # Arrival k is the write of record k; arrival total + k is the write of the record it displaces.
    arrivals_sql = f"""sort_array(flatten(transform(sequence(0L, total - 1), k -> array(
        struct(k AS place, k AS step, false AS is_new, total + k AS arrival),
        struct({random_position} AS place, k AS step, true AS is_new, k AS arrival)))))"""
    # Each write points to its record's next write, or holds the complement of its final position.
    moves_sql = """sort_array(transform(arrivals, (own, i) -> struct(
        own.arrival,
        if(get(arrivals, i + 1).place = own.place, total + arrivals[i + 1].step, ~own.place) AS next
    ))).next"""
    places_sql = f"""transform(slice(moves, 1, int(total)), first -> aggregate(
        sequence(1, {MAX_MOVES}), first, (at, _) -> if(at < 0, at, moves[int(at)]),
        at -> if(at < 0, ~at, raise_error('A record moved too often; take another seed'))))"""
    return (
        buckets.withColumn("arrivals", F.expr(arrivals_sql))
        .withColumn("moves", F.expr(moves_sql))
        .withColumn("places", F.expr(places_sql))
        .drop("arrivals", "moves")
    )


def _salt_duplicate_rows(
    records: DataFrame, hash_stats: DataFrame, crowds: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``crowds`` so each duplicate has its own hash in records and stats."""
    hot_key_filter = BloomFilter.of(crowds, F.col("hash"))
    skewed_records, other_records = hot_key_filter.split(records, F.col("hash"))
    _, other_counts = hot_key_filter.split(
        hash_stats.select("hash", "copies"), F.col("hash")
    )
    # With billions of rows, 64-bit hashes can collide. A second hash separates the distinct rows.
    skewed_records = skewed_records.select("record.*")
    distinct_records = materialize(
        skewed_records.select(
            row_hash(skewed_records, seed),
            row_hash(skewed_records, ~seed),
            F.struct("*"),
        )
        .toDF("hash", "second", "record")
        .groupBy("hash", "second")
        .agg(F.first("record").alias("record"), F.count("*").alias("copies"))
    )
    replicated = repeat_rows(distinct_records, "copies", "copy", key="hash")
    salted_hash = F.xxhash64("hash", "second", "copy")
    return (
        other_records.union(replicated.select(salted_hash, "record")),
        other_counts.union(replicated.select(salted_hash, F.lit(1))),
    )
