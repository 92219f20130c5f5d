"""Shards are balanced and contain every row once, in a reproducible Fisher-Yates order."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from ledgerloom.llm import jobs, rows, sharding
from ledgerloom.llm.corpus import Corpus
from ledgerloom.llm.sharding import shuffle_into_shards, with_fisher_yates, write_shards
from ledgerloom.operators.literals import create_literal_df
from tests.llm.corpora import documents, with_clashing_columns
from tests.rows import collect_tuples


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int) -> None:
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert np.ptp([counts[shard] for shard in range(num_shards)]) <= 1


def test_positions_match_sequential_fisher_yates(spark):
    buckets_df = create_literal_df(
        spark, enumerate([1, 2, 3, 10, 5000]), "bucket int, total long"
    )
    swaps_expr = (
        "transform(sequence(0L, total - 1), k -> pmod(xxhash64(7, bucket, k), k + 1))"
    )
    for swaps, positions in (
        with_fisher_yates(buckets_df, 7).selectExpr(swaps_expr, "places").collect()
    ):
        order = list(range(len(swaps)))
        for i, j in enumerate(swaps):
            order[i], order[j] = order[j], order[i]
        assert [order[pos] for pos in positions] == list(range(len(swaps)))


def test_manifest_lists_each_document_once_in_shuffled_order(spark, sample_source):
    manifest_df = jobs.shard_manifest(spark, sample_source)
    docs = collect_tuples(Corpus(spark, sample_source).documents, "doc_id", "text")
    assert collect_tuples(manifest_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assignments = collect_tuples(manifest_df, "shard", "slot", "doc_id")
    assert_balanced_and_contiguous([row[:2] for row in assignments], 40)
    assert (
        abs(
            np.corrcoef(
                [doc_id for *_, doc_id in assignments], range(len(assignments))
            )[0, 1]
        )
        < 0.1
    )


def test_write_shards_preserves_and_balances_duplicate_and_edge_case_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(rows, "FAN_OUT", 4)
    records = [(doc_id, f"text {doc_id}") for doc_id in range(600)] + [
        (1, "the same row")
    ] * 300
    records += [(None, None, None, None)] * 2 + [(2, ""), (3, "long " * 30_000)]
    docs = with_clashing_columns(documents(spark, records)).selectExpr(
        "*", "'old' AS shard"
    )

    written_df = write_shards(docs, str(tmp_path / "shards"), 3, bucket_bytes=30_000)

    assert dict(written_df.dtypes) == dict(docs.dtypes) | {
        "shard": "int",
        "slot": "bigint",
    }
    assert collect_tuples(written_df, "doc_id", "text", "hash") == collect_tuples(
        docs, "doc_id", "text", "hash"
    )
    assert_balanced_and_contiguous(collect_tuples(written_df, "shard", "slot"), 3)
    for file in tmp_path.glob("shards/*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots) and len(slots) < 150


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    def colliding_hash(docs, seed):
        return rows.row_hash(docs, seed) % 3 if seed == 0 else rows.row_hash(docs, seed)

    monkeypatch.setattr(sharding, "row_hash", colliding_hash)
    docs = documents(
        spark, [(i, f"text {i}") for i in range(40)] + [(1, "the same")] * 60
    )
    shuffled_df = shuffle_into_shards(docs, 3, bucket_bytes=5000)
    assert collect_tuples(shuffled_df, "doc_id", "text") == collect_tuples(
        docs, "doc_id", "text"
    )
    assert_balanced_and_contiguous(collect_tuples(shuffled_df, "shard", "slot"), 3)


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, [(i % 20, f"text {i}") for i in range(30)])
    baseline, repartitioned, reseeded = (
        collect_tuples(
            shuffle_into_shards(docs.repartition(num_partitions), 40, seed),
            "shard",
            "slot",
            "text",
        )
        for num_partitions, seed in [(1, 0), (5, 0), (1, 1)]
    )
    assert baseline == repartitioned != reseeded
    assert_balanced_and_contiguous([row[:2] for row in baseline], 40)


def test_records_are_shuffled_once_without_python_udfs(
    strained_spark, monkeypatch, capsys
):
    docs = documents(strained_spark, [(i, f"text {i}") for i in range(100)])
    expected = collect_tuples(shuffle_into_shards(docs, 3, bucket_bytes=3000))
    monkeypatch.setattr(sharding, "MAX_TASKS", 2)

    shuffled_df = shuffle_into_shards(docs, 3, bucket_bytes=3000)

    shuffled_df.explain()
    assert not re.search("hashpartitioning|Python|Arrow", capsys.readouterr().out)
    assert collect_tuples(shuffled_df) == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards"), 4).isEmpty()
