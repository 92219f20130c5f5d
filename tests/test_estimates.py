"""Approximate results stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from ledgerloom.compliance.jobs import approx_value_quantiles, transfer_influence_rank
from ledgerloom.compliance.thresholds import REVIEWED_QUANTILES
from ledgerloom.engagement import sketches
from ledgerloom.engagement.jobs import approx_active_users
from ledgerloom.sources.raw import RawSource
from ledgerloom.sources.schemas import RAW_TRANSFERS
from tests import brute_force
from tests.compare import run_reference_sql
from tests.rows import collect_tuples


@pytest.fixture(params=["large_source", "awkward_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_active_users_are_estimated_from_stored_sketches_only(spark, warehouse, source):
    estimates_df = approx_active_users(spark, source, warehouse.root)
    assert all(
        sketches.USER_SKETCHES.name in file for file in estimates_df.inputFiles()
    )

    estimates = {row[:3]: row[3] for row in collect_tuples(estimates_df)}
    rows = [
        tuple(row.values())
        for row in run_reference_sql("exact_active_users", source).to_pylist()
    ]
    exact = {row[:3]: row[3] for row in rows}
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )
    assert min(estimates.values()) >= 1


def test_approx_quantiles_are_observed_values_within_rank_error(spark, source):
    groups = run_reference_sql("sorted_trade_values", source).to_pylist()
    groups = {(row["month_id"], row["token_id"]): row["trade_values"] for row in groups}
    actual = approx_value_quantiles(spark, source).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row.month_id, row.token_id]
        assert row.trade_rows == len(values)
        for name, quantile in REVIEWED_QUANTILES.items():
            min_rank, max_rank = (
                math.ceil((quantile + eps) * len(values)) for eps in (-5e-4, 5e-4)
            )
            assert row[name] in values[min_rank - 1 : max_rank]


@pytest.mark.parametrize("tables", ["sample_source", "awkward_source"])
def test_influence_matches_exact_pagerank_within_tolerance(spark, request, tables):
    source = request.getfixturevalue(tables)
    valid_transfers = {
        row[:3]
        for row in collect_tuples(RawSource(spark, source).read(RAW_TRANSFERS))
        if row[5] in ("SUCCESS", "success") and None not in row[:3] and row[1] != row[2]
    }
    weights = Counter((sender, receiver) for _, sender, receiver in valid_transfers)
    exact = brute_force.pagerank(weights)
    in_degree = Counter(receiver for _, receiver in weights)

    actual = transfer_influence_rank(spark, source).collect()

    assert {row.user_id: row.senders for row in actual} == {
        user: in_degree[user] for user in exact
    }
    assert sum(abs(row.score - exact[row.user_id]) for row in actual) <= 1e-3
    assert sum(row.score for row in actual) == pytest.approx(1)
