"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from ledgerloom.llm import bpe, jobs
from ledgerloom.llm.byte_merges import SHORT_PIECE_BYTES, ByteMerger, merge_bytes
from ledgerloom.llm.corpus import Corpus
from ledgerloom.llm.perfect_hash import PerfectHash
from ledgerloom.operators.literals import create_literal_df
from tests.llm.corpora import documents, with_clashing_columns
from tests.rows import collect_tuples

SINGLE_BYTES = {bytes([code]): code for code in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = dict(zip(vocabulary.tokens.to_pylist(), vocabulary.ids.tolist()))
    settings = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("multilingual", **settings).encode_ordinary


def test_token_digests_job_matches_tiktoken(spark, sample_source, expected_ids):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = collect_tuples(Corpus(spark, sample_source).documents, "doc_id", "text")
    assert collect_tuples(jobs.token_digests(spark, sample_source)) == [
        (
            doc_id,
            len(ids := expected_ids(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in docs
    ]


def test_edge_case_texts_round_trip_without_truncation(spark, vocabulary, expected_ids):
    rng = random.Random(4)
    alphabet = "ab'stl 1²\n\r\t\0\x1c\x85\xa0 ​﻿́éß中ー٣🙂!."
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(500)]
    texts += [
        None,
        "",
        "twice",
        "twice",
        "<|endoftext|>",
        "IT'S it's",
        "a" * 20_001,
        " " * 5000,
    ]
    texts += ["word by word, " * 100_000]
    docs_df = with_clashing_columns(documents(spark, enumerate(texts)))

    encoded_df = docs_df.select("doc_id", bpe.encode("text", vocabulary).alias("ids"))
    actual = encoded_df.select(
        "*", bpe.decode("ids", vocabulary).cast("string")
    ).collect()

    expected = [
        (doc_id, expected_ids(text or ""), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(map(tuple, actual)) == expected
    round_trip_df = docs_df.select(
        "doc_id", bpe.round_trip("text", vocabulary).alias("trip")
    )
    actual = round_trip_df.selectExpr(
        "doc_id", "trip.ids", "string(trip.decoded)"
    ).collect()
    assert sorted(map(tuple, actual)) == expected


def test_recently_assigned_letters_and_digits_split_as_symbols(
    spark, vocabulary, expected_ids
):
    # Unicode 17 added these letters and this digit. Only symbols are grouped with the apostrophe.
    texts = [
        f"{character}'s a{character}b" for character in "\u088f\U000323b0\U00011de0"
    ]
    texts += ["".join(f"{chr(code)}'s " for code in range(0x10000, 0x40000, 7))]
    encoded_df = documents(spark, enumerate(texts)).select(
        "doc_id", bpe.encode("text", vocabulary)
    )
    assert sorted(map(tuple, encoded_df.collect())) == list(
        enumerate(map(expected_ids, texts))
    )


def test_decode_returns_null_for_unknown_ids_and_empty_bytes_for_no_ids(spark):
    rows = [([104, 105],), ([104, 999],), ([None],), ([],), (None,)]
    ids_df = create_literal_df(spark, rows, "ids array<int>")
    decoded = ids_df.select(
        bpe.decode("ids", bpe.Vocabulary.of(SINGLE_BYTES))
    ).collect()
    assert [row[0] for row in decoded] == [b"hi", None, None, b"", b""]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert documents(spark, []).select(bpe.encode("text", vocabulary)).collect() == []


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = SINGLE_BYTES | {b"bc": 256, b"ab": 257, b"aa": 258}
    assert merge_bytes(b"abc", ranks) == (ord("a"), 256)
    assert merge_bytes(b"aaa", ranks) == (258, ord("a"))


@pytest.mark.parametrize("seed", range(20))
def test_vectorized_merge_matches_scalar_merge(seed):
    rng = random.Random(seed)

    def generate_piece(max_length: int) -> bytes:
        return bytes(rng.choices(b"ab\0"[: 1 + seed % 3], k=rng.randint(1, max_length)))

    # With random ranks a token may rank below its parts, so new pairs can get top merge priority.
    tokens = sorted({generate_piece(6) for _ in range(10 * seed)} | SINGLE_BYTES.keys())
    ranks = dict(zip(tokens, rng.sample(range(2**31 - 1), len(tokens))))
    pieces = [generate_piece(SHORT_PIECE_BYTES + 3) for _ in range(300)]
    merged = ByteMerger(ranks).merge(pa.array(pieces)).to_pylist()
    assert merged == [list(merge_bytes(piece, ranks)) for piece in pieces]


def test_vocabulary_rejects_capture_groups_and_missing_bytes():
    with pytest.raises(ValueError, match="groups"):
        bpe.Vocabulary.of(SINGLE_BYTES, r" ?(\w+)")
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.of({b"a": 0})


@pytest.mark.parametrize("size", [1, 2, 3, 7, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(size))
