"""Near-duplicate clusters match a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import jobs, minhash, mixed_buckets
from ledgerloom.llm.corpus import Corpus
from ledgerloom.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from ledgerloom.llm.shingles import JaccardSimilarity
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_words,
    with_clashing_columns,
)
from tests.rows import collect_tuples


def shingles(text: str | None, ngram_size: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + ngram_size])
        for i in range(max(len(words) - ngram_size, 0) + 1)
    } - {()}


def brute_force_dedup(rows: list[tuple], similarity: JaccardSimilarity) -> list[tuple]:
    """Compute the expected result by comparing all pairs. Document IDs must be unique."""
    shingle_sets = {doc_id: shingles(text, similarity.words) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    numerator, denominator = Fraction(str(similarity.threshold)).as_integer_ratio()
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        min_size, max_size = sorted([len(left_set), len(right_set)])
        if (
            not min_size
            or min_size * denominator < max_size * numerator
            or right_id in clusters[left_id]
        ):
            continue
        overlap = len(left_set & right_set)
        if overlap * denominator >= (min_size + max_size - overlap) * numerator:
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    min_ids = {doc_id: min(cluster) for doc_id, cluster in clusters.items()}
    return [
        (key, len(shingle_sets[key]), min_ids[key], key == min_ids[key])
        for key in sorted(shingle_sets)
    ]


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    original, held_out, shared_prefix, chained = (
        generate_words(rng, 120) for _ in range(4)
    )
    word_lists = [original] * 20 + [
        apply_random_edits(rng, original, rng.randrange(9)) for _ in range(300)
    ]
    # Variants of a held-out text are sparsely connected, with similarities near the threshold.
    word_lists += [apply_random_edits(rng, held_out, 2) for _ in range(150)]
    word_lists += [
        shared_prefix + generate_words(rng, rng.randrange(8, 60)) for _ in range(150)
    ]
    word_lists += [chained := apply_random_edits(rng, chained, 2) for _ in range(40)]
    long_doc = generate_words(rng, 60_000)
    # Two long texts differ only at the end; a third shares only their first half.
    word_lists += [
        long_doc,
        long_doc[:-50],
        long_doc[:30_000] + generate_words(rng, 30_000),
    ]
    # An overlap of 17/20 shingles is exactly at the threshold, and 16/19 is just below it.
    at_threshold = generate_words(rng, 22)
    below_threshold = generate_words(rng, 21)
    word_lists += [
        at_threshold,
        at_threshold[:19],
        below_threshold,
        below_threshold[:18],
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One",
        "ONE ",
        "one two",
        "one\ttwo",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts = [*map(" ".join, word_lists), *edge_cases, "x " * 50, "x x x"]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force_on_edge_cases(strained_spark, monkeypatch):
    monkeypatch.setattr(mixed_buckets, "CELL_TEXTS", 40)
    rows = list(enumerate(make_edge_case_texts(), -5))
    similarity = JaccardSimilarity(3, 0.85)
    docs = with_clashing_columns(documents(strained_spark, rows))
    assert collect_tuples(mark_near_duplicates(docs, similarity)) == brute_force_dedup(
        rows, similarity
    )


def test_near_duplicates_job_matches_brute_force(spark, sample_source):
    rows = collect_tuples(Corpus(spark, sample_source).documents, "doc_id", "text")
    expected = brute_force_dedup(rows, JaccardSimilarity(3, 0.85))
    assert collect_tuples(jobs.near_duplicates(spark, sample_source)) == expected
    assert not all(is_canonical for *_, is_canonical in expected)


def test_keeps_one_full_row_per_cluster_with_duplicate_ids_and_rows(spark):
    rng = random.Random(2)
    first, second, third = (" ".join(generate_words(rng, 100)) for _ in range(3))
    rows = [(None, first), (2, f"{first} more"), (2, f"{first} more"), (3, first)]
    rows += [(2, second), (None, third), (None, third), (7, None), (7, None), (8, "")]
    docs = with_clashing_columns(documents(spark, rows))

    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.dtypes == docs.dtypes
    assert sorted(collect_tuples(deduped_df, "doc_id", "text"), key=str) == sorted(
        [
            (2, f"{first} more"),
            (2, second),
            (None, third),
            (7, None),
            (7, None),
            (8, ""),
        ],
        key=str,
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_minhash_signatures_estimate_jaccard_similarity():
    hasher = minhash.CirculantMinHash(JaccardSimilarity())
    rng = np.random.default_rng(3)
    estimates = []
    for values in rng.integers(-(2**63), 2**63, (60, 1000)):
        estimates.append(
            np.mean(hasher.signature(values[:800]) == hasher.signature(values[200:]))
        )
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.01)


@pytest.mark.parametrize("threshold", [0.7, 0.8, 0.85, 1])
def test_band_count_bounds_false_negative_rate_at_threshold(threshold):
    miss_rate = (1 - threshold**minhash.BAND_ROWS) ** minhash.min_bands_for_threshold(
        threshold
    )
    assert miss_rate <= minhash.MISS_PROBABILITY


def test_connect_uses_only_cross_cell_edges():
    texts = pa.array(["a b c d", "a b c d", "x y", "x y z", "y z", "q"])
    left = np.array([True, True, True, False, True, False])
    assert JaccardSimilarity(1, 0.6).connect(texts, left, ~left).tolist() == [
        0,
        1,
        2,
        2,
        2,
        5,
    ]
