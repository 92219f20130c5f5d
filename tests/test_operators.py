"""Test operators against brute-force references.

Thresholds are lowered so that small inputs exercise the code paths for large data.
"""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import joins, quantiles, reachability
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.literals import create_literal_df
from ledgerloom.operators.pagerank import pagerank
from ledgerloom.operators.running import join_as_of, compute_running_sum
from tests import brute_force
from tests.rows import at, collect_tuples


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.fixture
def skewed_rows(strained_spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 100)
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 50) END AS key"
    return strained_spark.range(0, 2_400, numPartitions=2).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(strained_spark, skewed_rows, how):
    lookup_rows = [("hot", 1), ("hot", 2), ("7", 3), ("unused", 4), (None, 5)]
    lookup_df = create_literal_df(strained_spark, lookup_rows, "key string, found int")
    joined_df = joins.join_lookup(skewed_rows, lookup_df, ["key"], how)
    assert collect_tuples(joined_df) == collect_tuples(
        skewed_rows.join(lookup_df, "key", how)
    )


def test_hot_keys_including_null_span_multiple_partitions(skewed_rows):
    joined_df = joins.join_lookup(
        skewed_rows, skewed_rows.select("key").distinct(), ["key"], "left"
    )
    partition_counts = Counter(
        key for key, _ in set(joined_df.select("key", F.spark_partition_id()).collect())
    )
    assert {key for key in partition_counts if partition_counts[key] > 1} == {
        "hot",
        None,
    }


@pytest.mark.parametrize("rows_to_sort", [20, 10**6])
def test_exact_quantiles_match_sort_based_reference(
    spark, dice, monkeypatch, rows_to_sort
):
    monkeypatch.setattr(quantiles, "MAX_ROWS_TO_SORT", rows_to_sort)
    groups = {
        "wide": [
            dice.choice([-1, 1, 1]) * 10 ** dice.uniform(-9, 9) for _ in range(700)
        ],
        "pegged": [1 + dice.randrange(300) * 2.0**-40 for _ in range(1_000)] + [1.01],
        "copies": [5.0] * 400 + [0.0, 7.0],
        "hundred": [float(value) for value in range(100)],
        "single": [-3.0],
        None: [2.0, 1.0],
    }
    probabilities = [0.001, 0.07, 0.5, 0.501, 0.999, 1]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rows = create_literal_df(
        spark, [*rows, ("no values", None)], "key string, x double"
    )

    actual = quantiles.compute_exact_quantiles(
        rows, ["key"], "x", probabilities
    ).collect()

    assert Counter((row.key, row.quantile) for row in actual) == Counter(
        (key, quantile) for key in groups for quantile in probabilities
    )
    for row in actual:
        ordered = sorted(groups[row.key])
        rank = math.ceil(Fraction(str(row.quantile)) * len(ordered))
        assert (row.group_rows, row.rank, row.value) == (
            len(ordered),
            rank,
            ordered[rank - 1],
        )
        assert row.sum_through == pytest.approx(math.fsum(ordered[:rank]))


def test_running_sum_accumulates_across_buckets(spark, dice):
    rows = [
        (
            dice.choice("aab"),
            dice.randrange(-200, 200),
            dice.randrange(-5, 9),
            dice.random() < 0.3,
        )
        for _ in range(400)
    ]
    df = create_literal_df(
        spark, rows, "key string, position long, value long, wanted boolean"
    )
    expected = {
        (
            key,
            position,
            sum(row[2] for row in rows if row[0] == key and row[1] <= position),
        )
        for key, position, _, is_requested in rows
        if is_requested
    }
    assert collect_tuples(compute_running_sum(df, ["key"], slot_width=7)) == sorted(
        expected
    )


@pytest.mark.parametrize(("strict", "within"), [(False, None), (True, 20)])
@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_the_nearest_candidate(spark, dice, forward, strict, within):
    def sample_key_and_ts():
        ts = at("1970-01-01") + timedelta(minutes=5 * dice.randrange(-60, 60))
        return dice.choice(["a", "a", "b", None]), dice.choice([ts] * 9 + [None])

    rows = [(row_id, *sample_key_and_ts()) for row_id in range(300)]
    candidates = [(*sample_key_and_ts(), dice.randrange(100)) for _ in range(150)]

    def find_nearest(key, ts):
        matches = [
            (quote_ts, price)
            for quote_key, quote_ts, price in candidates
            if key and ts and quote_ts and quote_key == key
            for minutes in [
                (quote_ts - ts if forward else ts - quote_ts) / timedelta(minutes=1)
            ]
            if (minutes > 0 if strict else minutes >= 0)
            and minutes <= (within or math.inf)
        ]
        return (min if forward else max)(matches, default=(None, None))

    joined_df = join_as_of(
        create_literal_df(spark, rows, "id int, key string, time timestamp"),
        create_literal_df(spark, candidates, "key string, quoted timestamp, price int"),
        ["key"],
        "time",
        "quoted",
        carry="price",
        forward=forward,
        strict=strict,
        within_micros=within and within * 60 * 10**6,
    )
    expected = [(row_id, *find_nearest(key, ts)) for row_id, key, ts in rows]
    assert collect_tuples(joined_df, "id", "quoted", "price") == expected


def test_connected_components_handles_chains_stars_and_isolated_nodes(spark, dice):
    node_ids = dice.sample(range(10_000), 4_000)
    chain = node_ids[:1_500]
    spokes = node_ids[1_500:3_000]
    other_nodes = node_ids[3_000:]
    edges = list(zip(chain, chain[1:])) + [(spoke, spokes[0]) for spoke in spokes]
    edges += [tuple(dice.choices(other_nodes, k=2)) for _ in range(450)] + [
        (-1, -1),
        (-1, -1),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for edge in edges:
        smaller, larger = sorted((components[node] for node in edge), key=len)
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))

    components_df = connected_components(
        create_literal_df(spark, edges, "source int, target int")
    )

    expected = [
        (node, min(members), len(members))
        for node, members in sorted(components.items())
    ]
    assert (
        collect_tuples(components_df, "node", "component", "component_size") == expected
    )


def test_pagerank_meets_tolerance_with_cycles_and_dangling_nodes(
    strained_spark, dice, monkeypatch
):
    monkeypatch.setattr("ledgerloom.operators.pagerank.EDGES_PER_SALT", 10)
    weights = {(node, node + 1): 1 for node in range(20)} | {(20, 19): 1}
    weights |= {(100, node): dice.randint(1, 9) for node in range(60)} | {(50, 100): 1}
    edges = [(*edge, weight) for edge, weight in weights.items()]
    edges = create_literal_df(
        strained_spark, edges, "source int, target int, weight long"
    )

    scores = dict(pagerank(edges, tolerance=0.01).collect())

    expected = brute_force.pagerank(weights)
    assert scores.keys() == expected.keys()
    assert sum(abs(scores[node] - expected[node]) for node in expected) <= 0.01


def test_earliest_arrivals_follow_time_respecting_paths_of_any_length(
    spark, dice, monkeypatch
):
    monkeypatch.setattr(reachability, "PASSES_BEFORE_SHORTCUTS", 1)
    timestamps = [at("2025-01-01") + timedelta(minutes=minute) for minute in range(400)]
    edges = [(node, node + 1, timestamps[node + 1]) for node in range(120)]
    edges += [
        (120, 500, timestamps[120]),
        (120, 501, timestamps[3]),
        (7, 7, timestamps[300]),
    ]
    edges += [(dice.randrange(200), dice.randrange(121, 200), ts) for ts in timestamps]
    expected = {0: timestamps[0]}
    for source, target, ts in sorted(edges, key=lambda edge: edge[2]):
        if source in expected and expected[source] < ts:
            expected.setdefault(target, ts)

    arrivals_df = reachability.compute_earliest_arrivals(
        create_literal_df(spark, edges, "source int, target int, at timestamp"),
        create_literal_df(spark, [(0, timestamps[0])], "node int, arrival timestamp"),
    )

    assert collect_tuples(arrivals_df, "node", "arrival") == sorted(expected.items())
    assert not {500, 501} & expected.keys()
