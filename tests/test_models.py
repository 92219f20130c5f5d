"""Tests for propensity and segmentation models: holdout accuracy, data leakage and model reuse."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerloom.core.ledger import Ledger
from ledgerloom.models import jobs, propensity, segments
from ledgerloom.operators.literals import create_literal_df
from ledgerloom.storage.tables import Warehouse
from tests import awkward, brute_force
from tests.compare import run_reference_sql
from tests.rows import at, trade, transfer, write_source

CUTOFF = at(str(jobs.CUTOFF))
MONTH = timedelta(days=30)


@pytest.fixture(scope="module")
def simulated_source(tmp_path_factory) -> str:
    """Simulate users with random signup, activity rate and churn; some adopt trading weeks later."""
    rng, tables = random.Random(6), awkward.tables()
    trades = tables["raw_trades"]
    transfers = tables["raw_p2p_transfers"]
    for i in range(1_500):
        user = f"sim{i}"
        signup_day = rng.randrange(180)
        activity_rate = rng.uniform(0.1, 0.5)
        adoption_day = signup_day + rng.choice([0, rng.randrange(10, 40), 999])
        for day in range(
            signup_day, min(182, signup_day + 40 + int(rng.expovariate(1 / 40)))
        ):
            ts = str(date(2024, 10, 1) + timedelta(days=day))
            if day >= adoption_day and rng.random() < activity_rate:
                trades.append(trade(f"{user} {day}", ts, user=user))
            elif rng.random() < activity_rate:
                transfers.append(transfer(f"{user} {day}", ts, sender=user))
    # Add users who transfer at a window boundary and trade just after the last window closes.
    for ts in (
        "2025-01-30 23:59:59.999999",
        "2025-01-31",
        "2025-03-01 23:59:59",
        "2025-03-02",
    ):
        transfers.append(transfer(ts, ts, sender=ts))
        trades.append(trade(ts, "2025-04-01", user=ts))
    source_dir = tmp_path_factory.mktemp("simulated")
    return write_source(source_dir, raw_trades=trades, raw_p2p_transfers=transfers)


@pytest.fixture(scope="module", params=["simulated_source", "large_source"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(source) -> pd.DataFrame:
    return run_reference_sql("user_events", source).to_pandas(date_as_object=False)


def is_active_after_cutoff(users: pd.Index, events: pd.DataFrame) -> np.ndarray:
    return users.isin(
        events[events.event_ts_utc.between(CUTOFF, CUTOFF + MONTH, "left")].user_id
    )


def assert_accurate(
    scores_df, metrics, labels: np.ndarray, baseline: pd.Series
) -> None:
    """Assert that the scores cover the baseline's users and meet the accuracy thresholds.

    ROC AUC may trail the baseline only slightly, and MSE must beat the best constant predictor.
    """
    scores_df = scores_df.toPandas().set_index("user_id", verify_integrity=True)
    assert set(scores_df.index) == set(baseline.index)
    probabilities, reported_labels = (
        scores_df.loc[baseline.index, name].to_numpy() for name in scores_df
    )
    assert (reported_labels == labels).all()

    auc = brute_force.roc_auc(probabilities, labels)
    mse = np.mean((probabilities - labels) ** 2)
    assert auc >= brute_force.roc_auc(baseline.to_numpy(), labels) - 0.05
    assert mse <= 0.9 * labels.var()
    assert metrics.roc_auc == pytest.approx(auc, abs=1e-3)
    assert metrics.mean_squared_error == pytest.approx(mse)


def test_churn_model_is_accurate_on_holdout_month(spark, warehouse, source, events):
    last_seen = (
        events[events.event_ts_utc < CUTOFF].groupby("user_id").event_ts_utc.max()
    )
    inactivity_rank = last_seen[last_seen >= CUTOFF - MONTH].rank(ascending=False)
    scores_df = jobs.churn_scores(spark, source, warehouse.root)
    churned = ~is_active_after_cutoff(inactivity_rank.index, events)
    assert_accurate(
        scores_df, warehouse.read("churn_quality").first(), churned, inactivity_rank
    )


def test_adoption_model_is_accurate_on_holdout_month(spark, warehouse, source, events):
    trades = events[events.activity == "trade"]
    traders = trades[trades.event_ts_utc < CUTOFF].user_id
    non_trader_events = events[
        (events.event_ts_utc < CUTOFF) & ~events.user_id.isin(traders)
    ]
    first_seen_rank = non_trader_events.groupby("user_id").event_ts_utc.min().rank()
    scores_df = jobs.trade_adoption_scores(spark, source, warehouse.root)
    adopted = is_active_after_cutoff(first_seen_rank.index, trades)
    assert_accurate(
        scores_df, warehouse.read("adoption_quality").first(), adopted, first_seen_rank
    )


def test_events_at_or_after_cutoff_do_not_leak_into_scores(spark, sample_source):
    def compute_scores(df):
        scores_df = propensity.train_and_score(
            propensity.CHURN, Warehouse(spark), df, jobs.CUTOFF
        )
        return dict(scores_df.drop("churned").collect())

    all_events_df = Ledger(spark, sample_source).events
    pre_cutoff_df = all_events_df.where(F.col("event_ts_utc") < CUTOFF)
    assert compute_scores(all_events_df) == pytest.approx(
        compute_scores(pre_cutoff_df), abs=1e-9
    )


def test_segmentation_cost_is_near_best_of_ten_kmeans_runs(
    spark, warehouse, source, events
):
    counts = (
        events.groupby(["user_id", "activity"]).event_id.nunique().unstack(fill_value=0)
    )
    dates = events.groupby("user_id").event_date
    idle_days = (events.event_date.max() - dates.max()).dt.days
    features = np.column_stack(
        [counts["trade"], counts["p2p"], dates.nunique(), idle_days]
    )

    segments_df = jobs.user_segments(spark, source, warehouse.root).toPandas()

    segments_df = segments_df.set_index("user_id", verify_integrity=True).sort_index()
    assert list(segments_df.index) == list(counts.index)
    assert (segments_df[list(segments.SEGMENT_FEATURES)].to_numpy() == features).all()
    assert set(segments_df.segment) == set(range(6))
    points, labels = np.log1p(features), segments_df.segment.to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = [points[labels == label] for label in range(6)]
    cost = sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
    assert cost <= 1.2 * brute_force.best_k_means_cost(points, 6)

    schema = ", ".join(f"{name} long" for name in segments.SEGMENT_FEATURES)
    new_users_df = create_literal_df(spark, features[:50].tolist(), schema)
    assigned_df = segments.assign_segments(
        new_users_df, warehouse.read(segments.SEGMENT_MODEL.name)
    )
    assert [row.segment for row in assigned_df.collect()] == list(labels[:50])


def test_identical_users_share_one_segment(spark, tmp_path):
    trades = [trade(f"t{i}", "2025-01-01", user=f"u{i}") for i in range(3)]
    segments_df = jobs.user_segments(spark, write_source(tmp_path, raw_trades=trades))
    assert [row.segment for row in segments_df.collect()] == [0, 0, 0]
