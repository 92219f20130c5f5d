"""Corpus mixing samples whole blocks, meets token targets exactly, and is deterministic."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import bpe, jobs, mix_schedule, mixing, rows
from ledgerloom.llm.corpus import Corpus
from ledgerloom.llm.mix_schedule import (
    Schedule,
    compute_capped_targets,
    draw_counts,
    permute,
)
from ledgerloom.llm.mixing import CorpusMix, MixConfig
from tests.llm.corpora import documents, with_clashing_columns
from tests.rows import collect_tuples

SMALL_BLOCKS = replace(jobs.TRAINING_MIX, block_tokens=16, shard_blocks=10)


def compute_expected_targets(sizes: list[int], weights: list[int]) -> list[float]:
    """Compute training mix targets, redistributing the excess until no source exceeds its cap."""
    capped: dict[int, int] = {}
    while True:
        uncapped = [source for source in range(len(sizes)) if source not in capped]
        scale = (1.5 * sum(sizes) - sum(capped.values())) / sum(
            weights[i] for i in uncapped
        )
        over_cap = {
            i: 2 * sizes[i] for i in uncapped if scale * weights[i] > 2 * sizes[i]
        }
        if not over_cap:
            return [
                capped.get(source, scale * weight)
                for source, weight in enumerate(weights)
            ]
        capped |= over_cap


def test_targets_are_capped_and_excess_is_redistributed():
    assert compute_capped_targets([12, 100, 100, 0], [5, 2, 1, 5], 1.5, 2) == [
        24,
        196,
        98,
        0,
    ]
    assert compute_capped_targets([10, 10, 10], [1, 0, 1], 5, 2) == [20, 0, 20]


def test_source_mix_meets_word_count_targets(spark, sample_source):
    docs = collect_tuples(
        Corpus(spark, sample_source).documents, "doc_id", "source", "text"
    )
    sizes, sampled_words = Counter(), Counter()
    for _, source, text in docs:
        sizes[source] += len(text.encode().split())
    sources = sorted(sizes)
    weights = ([5, 2, 1] * len(sources))[: len(sources)]
    targets = dict(
        zip(
            sources,
            compute_expected_targets([sizes[source] for source in sources], weights),
        )
    )

    actual = collect_tuples(jobs.source_mix(spark, sample_source))

    for (doc_id, source, text), (*metadata, word_count, _) in zip(
        docs, actual, strict=True
    ):
        size = len(text.encode().split())
        assert metadata == [doc_id, size, sizes[source], pytest.approx(targets[source])]
        assert 0 <= word_count <= 2 * size
        sampled_words[source] += word_count
    assert sampled_words == pytest.approx(targets, abs=1)


def test_blocks_documents_and_usage_are_consistent(strained_spark, monkeypatch):
    monkeypatch.setattr(rows, "FAN_OUT", 2)
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_BUCKET", 5)
    rng = random.Random(7)
    sources = ["a", "a", "a", "B", "é", None]
    lengths = [rng.randrange(1, 40) for _ in range(90)] + [700]
    texts = [
        " ".join(f"{doc_id}:{pos}" for pos in range(n))
        for doc_id, n in enumerate(lengths)
    ]
    records = [
        (doc_id, text, "en", rng.choice(sources)) for doc_id, text in enumerate(texts)
    ]
    records += [records[0]] * 4 + [
        (None, "None:0", None, "a"),
        (91, None),
        (92, " \n", "en", "a"),
    ]
    docs = with_clashing_columns(documents(strained_spark, records))

    mix = CorpusMix(docs, SMALL_BLOCKS)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    mixed_df = mix.documents()

    tokens = [token.split(":") for block in blocks for token in block.tokens]
    tokens_per_doc = Counter(str(row.doc_id) for row in usage for _ in range(row.taken))
    assert len(usage) == len(records) and all(
        row.taken <= 2 * row.size for row in usage
    )
    assert Counter(doc_id for doc_id, _ in tokens) == tokens_per_doc
    tokens_per_source = Counter(block.source for block in blocks for _ in block.tokens)
    assert tokens_per_source == Counter(
        {row.source: math.floor(row.target) for row in usage}
    )
    assert sorted(block[:2] for block in blocks) == [
        divmod(n, 10) for n in range(len(blocks))
    ]
    assert (
        max(
            Counter(
                block.source for block in blocks if len(block.tokens) != 16
            ).values()
        )
        <= 2
    )
    assert mixed_df.dtypes == docs.dtypes
    first_tokens = Counter(doc_id for doc_id, pos in tokens if pos == "0")
    assert (
        Counter(str(doc_id) for (doc_id,) in collect_tuples(mixed_df, "doc_id"))
        == first_tokens
    )
    rerun_df = CorpusMix(
        documents(strained_spark, records[::-1]).coalesce(1), SMALL_BLOCKS
    ).usage()
    assert Counter(rerun_df.collect()) == Counter(usage)


def test_blocks_support_bpe_token_ids(spark):
    byte_vocab = bpe.Vocabulary.of({bytes([code]): code for code in range(256)})
    docs = documents(
        spark, [(1, "abcde", "en", "books"), (2, "fghij", "en", "unwanted")]
    )
    config = MixConfig(lambda sources: [1, 0], block_tokens=3)
    blocks = CorpusMix(docs, config, bpe.encode("text", byte_vocab)).blocks().collect()
    assert sorted(bytes(block.tokens) for block in blocks) == [
        b"abc",
        b"abc",
        b"de",
        b"de",
    ]


def test_empty_input_returns_no_rows(spark):
    mix = CorpusMix(documents(spark, []), SMALL_BLOCKS)
    assert (
        mix.usage().isEmpty() and mix.blocks().isEmpty() and mix.documents().isEmpty()
    )


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_permute_returns_key_dependent_permutation(size):
    first, second = (
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or first != second


def test_counts_have_multinomial_variance_and_sum_to_quotas():
    quotas = np.array([150_000, 0, 50_000])
    counts = np.array(list(draw_counts(quotas, 100, np.random.default_rng(8))))
    assert counts.sum(axis=0).tolist() == quotas.tolist() and set(
        counts.sum(axis=1)
    ) == {100}
    assert counts[:, 0].var() == pytest.approx(100 * 0.75 * 0.25, rel=0.15)


def test_independently_computed_shards_use_each_block_once_per_epoch(monkeypatch):
    monkeypatch.setattr(mix_schedule, "SHARDS_PER_GROUP", 3)
    schedule = Schedule(np.array([205, 400]), np.array([410, 600]), 10, 7, seed=0)
    batches = [
        next(schedule.slots([pa.record_batch({"id": [n]})]))
        for n in range(schedule.shards)
    ]
    slots = pa.Table.from_batches(batches).to_pylist()
    block_counts = Counter((slot["number"], slot["block"]) for slot in slots)
    assert [block_counts[0, block] for block in range(21)] == [2] * 21
    assert sorted(block_counts[1, block] for block in range(40)) == [1] * 20 + [2] * 20
