"""Exact deduplication in two passes, with SQL functions alone.

The first pass counts the hashes of all texts into a Bloom filter and keeps the cells that were hit
twice. The second probes that filter: a row that it does not hold is certainly unique and passes
straight through. Only the others are shuffled, after each task has merged its own copies, and are
told apart by SHA-256.

Texts are equal if their bytes are; null equals the empty text. Of equal texts the row with the
largest ``doc_id`` stays, and a null id is the smallest. Exactly one row stays even if ids tie or
whole rows repeat. A text's length does not matter, and an empty table gives no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.bloom import MAX_PAGES, BloomFilter
from ledgerloom.llm.rows import row_hash
from ledgerloom.llm.texts import text_or_empty
from ledgerloom.operators.joins import join_lookup
from ledgerloom.storage.scratch import materialize_with_metrics


def drop_exact_duplicates(
    docs: DataFrame, max_filter_pages: int = MAX_PAGES
) -> DataFrame:
    """One row for each distinct ``text``, with all its columns, whatever their names."""
    key = F.xxhash64(text_or_empty())
    repeats = BloomFilter.of_repeats(docs, key, docs.count(), max_filter_pages)
    suspects, unique = repeats.split(docs, key)
    winner = F.max_by(F.struct("*"), F.struct("doc_id", row_hash(docs)))
    winners = suspects.groupBy(_text_digest().alias("digest")).agg(winner.alias("row"))
    return unique.union(winners.select("row.*"))


def mark_exact_duplicates(
    docs: DataFrame, max_filter_pages: int = MAX_PAGES
) -> DataFrame:
    """Say of every row which row stays in its place. Other columns than the two are ignored.

    Returns ``doc_id``, the ``keep_id`` of that row, the ``group_size``, whether the row itself is
    ``kept``, and ``text_sha256``. The texts are read once; both passes run over their digests.
    """
    digests = docs.select("doc_id", _text_digest().alias("digest"))
    digests, measured = materialize_with_metrics(
        digests.withColumn("row", F.monotonically_increasing_id()), count=F.count("*")
    )
    key = F.xxhash64("digest")
    repeats = BloomFilter.of_repeats(digests, key, measured["count"], max_filter_pages)
    suspects, unique = repeats.split(digests, key)
    own = F.struct("doc_id", "row")
    groups = suspects.groupBy("digest").agg(
        F.max(own).alias("winner"), F.count("*").alias("group_size")
    )
    alone = unique.withColumns({"winner": own, "group_size": F.lit(1).cast("long")})
    return alone.unionByName(join_lookup(suspects, groups, ["digest"])).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("winner.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))
